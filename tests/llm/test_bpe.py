"""Test BPE encoding and decoding against the tokenizers library, and token statistics against a sort-based reference."""

import hashlib
import math
import os
import random
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.bpe import (
    count_tokens,
    decode,
    encode,
    encode_texts,
    forced_token_boundaries,
)
from martwright.llm.inputs import TOKENIZER_FILE, load_vocabulary
from martwright.llm.jobs import bpe_round_trip, token_length_histogram
from martwright.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, add_extra_columns
from tests.support import keyed, read_source, rows

EDGE_CASE_FRAGMENTS = [
    *"'stremvld S1!é漢😀\n\t \x85\x1c",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "the",
    "=" * 70,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_encode_texts_matches_reference_tokenizer(vocabulary, library, texts):
    assert [row.tolist() for row in encode_texts(texts, vocabulary).rows()] == [
        encode_with_reference(library, text) for text in texts
    ]


def test_forced_boundaries_split_words_only_between_tokens(vocabulary, library):
    word = "這是一個沒有空格的句子ciónñqzxjw"
    boundaries = set(
        np.flatnonzero(
            forced_token_boundaries(np.frombuffer(word.encode(), np.uint8), vocabulary)
        )
    )
    assert len(boundaries) > 10 and boundaries <= {
        0,
        *np.cumsum(vocabulary.tokens.lengths()[encode_with_reference(library, word)]),
    }


def test_round_trip_preserves_edge_case_long_and_duplicate_rows(
    spark, vocabulary, library
):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        long_word,
        " " * 5000,
        "so it goes. " * 200_000,
        "x<|endoftext|>",
        "x",
    ]
    docs = add_extra_columns(
        make_documents_df(spark, texts, [None, *[1] * (len(texts) - 1)]),
        "token_ids",
        "n_tokens",
    )
    actual = decode(encode(docs, vocabulary), vocabulary).toArrow().to_pylist()
    assert [row["text"] for row in actual] == texts
    for row in actual:
        assert row["token_ids"] == encode_with_reference(library, row["text"]) and row[
            "n_tokens"
        ] == len(row["token_ids"])
        assert row["decoded_text"] == (row["text"] or "")
    assert count_tokens(docs, vocabulary).toArrow()["n_tokens"].to_pylist() == [
        row["n_tokens"] for row in actual
    ]
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = random.Random(2)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(size)]
        for size in range(200)
    ]
    decoded_df = decode(
        spark.createDataFrame(
            zip([*id_lists, None, [None, 64, -1]]), "token_ids array<int>"
        ),
        vocabulary,
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded_text for row in decoded_df.collect()] == [*expected, "", "a"]


def test_load_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_round_trip_and_histogram_jobs_match_reference(spark, tables, library):
    actual = keyed(bpe_round_trip(spark, tables), "doc_id")
    lengths = []
    for doc in read_source(tables, "documents").itertuples():
        ids = encode_with_reference(library, doc.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text)
        )
        assert actual[doc.doc_id][1:] == (len(ids), *digests)
        lengths.append(len(ids))
    lengths = np.array(lengths)
    histogram = keyed(token_length_histogram(spark, tables), "n_tokens")
    assert set(histogram) == set(lengths)
    for limit, row in histogram.items():
        tail_lengths = lengths[lengths >= limit]
        assert row[1:6] == (
            (lengths == limit).sum(),
            len(tail_lengths),
            tail_lengths.sum(),
            len(lengths),
            lengths.sum(),
        )
        assert row[6:] == ((lengths <= limit).mean(), np.minimum(lengths, limit).sum())


def test_quantiles_and_truncated_totals_match_reference(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        "hot": [rng.choice([7, rng.randrange(900)]) for _ in range(400)],
        None: list(range(100)),
        "one": [None],
    }
    records = [(name, length) for name, lengths in groups.items() for length in lengths]
    counts_df = add_extra_columns(
        spark.createDataFrame(records, "docs string, n_tokens int"), "n_docs"
    )
    histogram = length_histogram(counts_df, ["docs"])
    probabilities = [0, 0.07, 0.5, 0.999, 1]
    limits = [0, 6, 7, 512, 2**40]
    quantiles = keyed(
        length_quantiles(histogram, probabilities, ["docs"]), "docs", "share"
    )
    totals = keyed(
        truncated_totals(histogram, limits, ["docs"]), "docs", "context_limit"
    )
    for name, lengths in groups.items():
        lengths = sorted(length or 0 for length in lengths)
        for probability in probabilities:
            rank = max(math.ceil(Fraction(str(probability)) * len(lengths)), 1)
            assert quantiles[name, probability].n_tokens == lengths[rank - 1]
        for limit in limits:
            retained_tokens = sum(min(length, limit) for length in lengths)
            assert totals[name, limit][2:] == (
                sum(length > limit for length in lengths),
                retained_tokens,
                sum(lengths) - retained_tokens,
            )
    empty_histogram = length_histogram(counts_df.limit(0))
    assert (
        rows(empty_histogram)
        == rows(length_quantiles(empty_histogram, probabilities))
        == rows(truncated_totals(empty_histogram, limits))
        == []
    )
