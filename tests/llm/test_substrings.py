"""Test substring deduplication against a brute-force index of every window in every earlier document."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.anchors import AnchorSelector
from martwright.llm.jobs import substring_dedup
from martwright.llm.parcels import FAN_OUT, ShuffleRoute
from martwright.llm.ragged import Ragged
from martwright.llm.substrings import SuffixShuffle, remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    add_extra_columns,
)
from tests.support import override_spark_conf, read_source, rows


def brute_force_substrings(
    ids: list[int | None], texts: list[str | None], window_size: int
) -> list[tuple]:
    bodies = [(text or "").encode() for text in texts]
    first_doc_by_window = {}
    for doc_id, body in sorted(
        pair for pair in zip(ids, bodies) if pair[0] is not None
    ):
        for start in range(len(body) - window_size + 1):
            first_doc_by_window.setdefault(body[start : start + window_size], doc_id)
    expected = []
    for doc_id, body in zip(ids, bodies):
        removal_mask = bytearray(len(body))
        for start in range(len(body) - window_size + 1 if doc_id is not None else 0):
            if first_doc_by_window[body[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        expected.append(
            (
                doc_id,
                len(body),
                spans,
                bytes(byte for byte, removed in zip(body, removal_mask) if not removed),
            )
        )
    return expected


def assert_matches_brute_force(
    spark,
    ids: list[int | None],
    texts: list[str | None],
    window_size: int = 50,
    **options,
) -> None:
    docs_df = add_extra_columns(
        make_documents_df(spark, texts, ids), "body", "version", "matches"
    )
    result = remove_repeated_substrings(docs_df, window_size, **options).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in result
    ]
    assert Counter(actual) == Counter(brute_force_substrings(ids, texts, window_size))


def test_removes_only_full_window_matches_from_later_documents(spark):
    shared = "".join(generate_random_words(1, 20))[:50]
    texts = [
        f"<{shared}>",
        f"({shared}) and ({shared})",
        f"[{shared[:49]}]",
        shared[:25],
        shared[25:],
    ]
    result = remove_repeated_substrings(
        make_documents_df(spark, texts, [7, 3, 8, 9, 10])
    ).collect()
    assert {row.doc_id: row.kept_bytes.decode() for row in result} == dict(
        zip([7, 3, 8, 9, 10], ["<>", *texts[1:]])
    )


@pytest.mark.parametrize(
    "size, fan_out",
    [(1, FAN_OUT), (7, FAN_OUT), (18, FAN_OUT), (50, FAN_OUT), (7, 2), (50, 3)],
)
def test_spliced_texts_match_brute_force(spark, size, fan_out):
    rng = random.Random(size)
    texts = ["".join(generate_random_words(0, 100))]
    for _ in range(150):
        fragments = [
            text[rng.randrange(len(text)) :][: rng.randrange(120)]
            for text in rng.choices(texts, k=3)
        ]
        texts.append(
            "".join(
                part + "".join(rng.choices("abé\0", k=rng.randrange(1, 40)))
                for part in fragments
            )
        )
    assert_matches_brute_force(
        spark,
        rng.sample(range(-500, 500), len(texts)),
        texts,
        size,
        shard_bytes=500,
        fan_out=fan_out,
    )


@pytest.mark.parametrize("fan_out", [FAN_OUT, 3])
def test_handles_hot_keys_edge_cases_and_long_periodic_texts(
    spark, as_if_large, fan_out
):
    shared_line = " ".join(generate_random_words(2, 14))
    duplicate_text = " ".join(generate_random_words(3, 90))
    long_text = " ".join(generate_random_words(4, 60_000))
    texts = [
        f"{' '.join(generate_random_words(seed % 150, 9))} {shared_line} {seed % 7} {' '.join(generate_random_words(seed, 9))}"
        for seed in range(400)
    ]
    texts += [
        *[duplicate_text] * 200,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[1000:] + "!",
        "ab" * 100_000,
        "b" + "ab" * 40_000 + "c",
    ]
    ids = random.Random(5).sample(range(len(texts)), len(texts))
    ids = [*ids, None, None, 2**62, 2**62, 2**62]
    texts = [
        *texts,
        duplicate_text,
        shared_line,
        duplicate_text,
        duplicate_text,
        f"new {shared_line}",
    ]
    assert_matches_brute_force(spark, ids, texts, fan_out=fan_out)


def test_handles_hot_key_visible_only_in_intermediate_shuffle_stages(spark):
    shared_line = " ".join(generate_random_words(2, 14))
    texts = [
        f"{' '.join(generate_random_words(seed, 6))} {shared_line} {seed}"
        for seed in range(1500)
    ]
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1500"}
    ):
        assert_matches_brute_force(
            spark, random.Random(6).sample(range(1500), 1500), texts, fan_out=3
        )


def test_handles_empty_table_and_texts_shorter_than_window(spark):
    assert_matches_brute_force(spark, [], [])
    assert_matches_brute_force(spark, [1, 2, 3], ["short", "short", None])


def test_phrase_shared_by_all_documents_does_not_skew_shards():
    phrase = "a phrase of some forty bytes in every text"
    bodies = pa.array(
        [
            f"{' '.join(generate_random_words(seed, 8))} {phrase} {seed:030}".encode()
            for seed in range(3000)
        ]
    )
    shuffle = SuffixShuffle(AnchorSelector(50, ShuffleRoute(64)))
    anchors, counts = np.unique(
        shuffle.anchoring.stretches(Ragged.of_bytes(bodies)).anchor, return_counts=True
    )
    hot_anchors = [
        {"anchor": anchor, "crowded": True} for anchor in anchors[counts > 2000]
    ]
    batch = pa.record_batch(
        {
            "doc_id": range(3000),
            "body": bodies,
            "shared": [hot_anchors] * 3000,
            "version": [0] * 3000,
        }
    )
    shard_sizes = np.bincount(
        np.concatenate([piece.buckets for piece in shuffle.pieces(batch)]), minlength=64
    )
    assert shard_sizes.max() < 1.5 * shard_sizes.mean()


def test_substring_dedup_job_matches_brute_force(spark, tables):
    documents = read_source(tables, "documents")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_substrings(
            list(documents.doc_id), list(documents.text), 50
        )
    ]
    assert sorted(rows(substring_dedup(spark, tables))) == sorted(expected)
