"""Test secret scanning against Python regexes and a naive entropy calculation. All credentials are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters

import pytest

from martwright.llm.jobs import secret_scan
from martwright.llm.secrets import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    add_extra_columns,
)
from tests.support import keyed, read_source, rows

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "Zq8vR2mXk4Lp9TnB7wYc3HdF6gJs1VeA5uNo0KiQ"

RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def find_high_entropy_spans(text: str) -> list[tuple]:
    spans = []
    for char_class in CHARACTER_CLASSES:
        for run in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text):
            masked = re.sub(
                "|".join(ALLOW_LIST), lambda match: " " * len(match[0]), run[0]
            )
            windows = (
                masked[i : i + char_class.window]
                for i in range(len(masked) - char_class.window + 1)
            )
            if any(
                " " not in window
                and compute_entropy(window) >= char_class.min_bits - 1e-9
                for window in windows
            ):
                spans.append((char_class.kind, *run.span()))
    return spans


def detect_secret_spans(spark, texts: list[str | None], **options) -> list[list[tuple]]:
    rows_by_id = keyed(
        scan_secrets(make_documents_df(spark, texts), **options), "doc_id"
    )
    return [
        [span[:3] for span in rows_by_id[doc_id].secrets]
        for doc_id in range(len(texts))
    ]


def test_pattern_matches_use_code_point_offsets(spark):
    fragments = [
        "Token",
        "API_key",
        "apikey",
        "toKen",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "abcde",
        "f",
    ]
    fragments += [
        "AKIA",
        "0123456789012345",
        "X" * 15,
        HEX_TOKEN[:12],
        HEX_TOKEN[:23],
        "passwd=",
        "secret: ",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    actual = [
        [span for span in spans if span[0] in RULES]
        for spans in detect_secret_spans(spark, texts)
    ]
    assert actual == list(map(find_pattern_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(RULES)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_max_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(2)
    window_size = characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[-size:], k=window_size + size % 7 * 9))
        for size in range(1, 70)
    ]
    docs = make_documents_df(spark, texts)
    for text, max_entropy in docs.select(
        "text", max_window_entropy(docs.text, characters)
    ).collect():
        windows = (
            text[i : i + window_size] for i in range(len(text) - window_size + 1)
        )
        assert max_entropy == pytest.approx(
            max(map(compute_entropy, windows)), abs=1e-8
        )


def test_entropy_detects_unlabelled_keys_unless_allow_listed(spark):
    padded_token = "x" * 500 + ALPHANUMERIC_TOKEN + "x" * 500
    integrity_hash = f"sha256-{ALPHANUMERIC_TOKEN}"
    non_secrets = [
        integrity_hash,
        "TheQuickBrownFoxJumpsOverTheLazyDog",
        "3f2b8c1e-9d47-4a60-b5e3-7c0d1f8a2e94",
        "Ab1" * 30,
    ]
    assert detect_secret_spans(
        spark, [f"see {ALPHANUMERIC_TOKEN}.", padded_token, *non_secrets]
    ) == [
        [("entropy_mixed", 4, 44)],
        [("entropy_mixed", 0, 1040)],
        *[[]] * len(non_secrets),
    ]
    assert detect_secret_spans(spark, [integrity_hash], allow_list=()) == [
        [("entropy_mixed", 0, 47)]
    ]
    assert detect_secret_spans(spark, [HEX_TOKEN]) == [
        [("hex", 0, 40), ("entropy_hex", 0, 40)]
    ]
    assert detect_secret_spans(spark, [HEX_TOKEN], allow_list=[HEX_TOKEN]) == [
        [("hex", 0, 40)]
    ]


def test_redacts_keys_next_to_allow_listed_words_and_letter_only_keys(spark):
    random_letters = "".join(random.Random(3).sample(ascii_letters, 40))
    non_secrets = [
        "docs/a/XMLHttpRequest_QUICK-brownFoxJumpsOverLazyDog",
        f"{ALPHANUMERIC_TOKEN[:25]}EXAMPLE{ALPHANUMERIC_TOKEN[25:]}",
    ]
    docs = make_documents_df(
        spark,
        [
            f"hooks/live/{ALPHANUMERIC_TOKEN}",
            f"hooks/example/{ALPHANUMERIC_TOKEN}",
            random_letters,
            *non_secrets,
        ],
    )
    assert rows(redact_secrets(docs)) == list(
        enumerate([*["[REDACTED]"] * 3, *non_secrets])
    )


def test_job_spans_match_brute_force_scan(spark, tmp_path):
    rng = random.Random(4)

    def generate_fragment() -> str:
        noise = "".join(
            rng.choices(rng.choice(CHARACTER_CLASSES).alphabet, k=rng.randrange(10, 45))
        )
        return rng.choice(
            [
                noise,
                noise,
                " ",
                " é😀 ",
                "/",
                "example",
                "01234567",
                "sha256-",
                "token=",
                "SomeWords",
            ]
        )

    texts = ["".join(generate_fragment() for _ in range(25)) for _ in range(200)]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_id = keyed(secret_scan(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(texts):
        expected = sorted(
            find_pattern_spans(text) + find_high_entropy_spans(text),
            key=lambda span: span[1],
        )
        assert rows_by_id[doc_id].spans == ",".join(
            ":".join(map(str, span)) for span in expected
        )
    assert sum(row.n_entropy for row in rows_by_id.values()) > 200


def test_redaction_replaces_only_secret_values(spark):
    cases = {
        f'﻿😀 token = "{HEX_TOKEN}" é': '﻿😀 token = "[REDACTED]" é',
        f"{ALPHANUMERIC_TOKEN}﻿{HEX_TOKEN}": "[REDACTED]﻿[REDACTED]",
        f"password: x.{HEX_TOKEN}.y and token=short": "password: [REDACTED] and token=short",
    } | {text: text for text in EDGE_CASE_TEXTS}
    docs = add_extra_columns(make_documents_df(spark, cases), "secrets")
    redacted_df = redact_secrets(docs.union(docs))
    assert redacted_df.columns == docs.columns
    assert Counter(rows(redacted_df, "doc_id", "text")) == Counter(
        2 * list(enumerate(cases.values()))
    )
    assert scan_secrets(docs).schema["secrets"].dataType.typeName() == "array"
    assert (
        redact_secrets(make_documents_df(spark, [])).count()
        == scan_secrets(make_documents_df(spark, [])).count()
        == 0
    )


def test_long_texts_with_many_secrets_and_long_runs(spark):
    many_secrets = f"é token={HEX_TOKEN[:9]} " * 20_000
    long_run = "0" * 100_000 + HEX_TOKEN
    assert detect_secret_spans(spark, [many_secrets, long_run]) == [
        find_pattern_spans(many_secrets),
        [("hex", 0, 100_040), ("entropy_hex", 0, 100_040)],
    ]
    assert (
        redact_secrets(make_documents_df(spark, [many_secrets])).first().text
        == "é token=[REDACTED] " * 20_000
    )


def test_job_scans_corpus_without_python_udfs_or_shuffle(spark, tables):
    result_df = secret_scan(spark, tables)
    rows_by_id = keyed(result_df, "doc_id")
    for doc in read_source(tables, "documents").itertuples():
        expected = [":".join(map(str, span)) for span in find_pattern_spans(doc.text)]
        row = rows_by_id[doc.doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(
            row.spans.split(",")
        ) and row.n_assign + row.n_access + row.n_hex == len(expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
