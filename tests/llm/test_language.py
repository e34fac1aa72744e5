"""Test language identification against a naive trigram encoder and check its accuracy on held-out documents."""

import random
import re
import zlib

import numpy as np
import pytest

from martwright.llm import language
from martwright.llm.jobs import language_identification
from martwright.llm.language import (
    identify_languages,
    character_hypervectors,
    compute_text_profiles,
    train_language_model,
)
from martwright.operators.checks import DataError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    add_extra_columns,
)
from tests.support import keyed, read_source, rows

# Synthetic sentences written for these tests.
SAMPLES = {
    "en": "the weather is nice and the children are playing in the garden",
    "ru": "погода хорошая и дети играют в саду",
    "ko": "날씨가 좋고 아이들이 정원에서 놀고 있습니다",
}


def compute_reference_profile(text: str, dimensions: int) -> np.ndarray:
    letters = "".join(
        character if character.isalpha() else " " for character in f" {text.lower()} "
    )
    code_points = np.array(list(map(ord, re.sub(" +", " ", letters))))
    vectors = 1 - 2 * np.unpackbits(
        character_hypervectors(code_points, dimensions), axis=1
    ).astype(int)
    return (
        np.roll(vectors[:-2], 16, axis=1)
        * np.roll(vectors[1:-1], 8, axis=1)
        * vectors[2:]
    ).sum(axis=0)


def test_profile_is_sum_of_trigram_hypervectors():
    mixed_script_text = " ".join(generate_random_words(1, 900)).translate(
        str.maketrans("0123456789", "abcdeéгдж漢")
    )
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *SAMPLES.values(),
        mixed_script_text,
        "",
    ]
    expected = np.array([compute_reference_profile(text, 256) for text in texts])
    assert (compute_text_profiles(texts, 256) == expected).all()
    assert (
        compute_text_profiles(texts, 256, together=True) == expected.sum(axis=0)
    ).all()
    assert not compute_text_profiles(["", "12"], 256).any()


def test_profile_depends_on_character_order():
    forward, backward = compute_text_profiles(["abc", "cba"], 4096)
    assert abs(forward @ backward) < 0.1 * (forward @ forward)


def test_handles_edge_cases_long_texts_and_ties(spark):
    examples = [
        *SAMPLES.items(),
        ("zz", SAMPLES["en"]),
        (None, "ignored"),
        ("digits", "123"),
        ("none", None),
    ]
    model = train_language_model(
        spark.createDataFrame(examples, "lang string, text string")
    )
    assert rows(model.prototypes, "place", "lang") == list(
        enumerate(["en", "ko", "ru", "zz"], 1)
    )
    cases = {
        "ДЕТИ В САДУ": "ru",
        "아이들이 놀고": "ko",
        "дети " * 9 + "the garden " * 200_000: "en",
        SAMPLES["en"]: "en",
    }
    cases |= {None: "und", "": "und", "12 + 3 😀": "und"}
    docs = add_extra_columns(
        make_documents_df(spark, [*cases, *cases], [None] * 2 * len(cases)),
        "lang",
        "score",
        "lang_pred",
    )
    predictions = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == 2 * list(cases.values())
    assert all(
        0 < row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in predictions
    )
    assert predictions[3].score == pytest.approx(1)

    empty_model = train_language_model(docs.limit(0))
    assert set(rows(identify_languages(docs, empty_model), "lang_pred", "score")) == {
        ("und", 0.0)
    }
    assert identify_languages(docs.limit(0), model).count() == 0


def test_many_labels_match_brute_force_cosine_search(spark, monkeypatch):
    monkeypatch.setattr(language, "BLOCK_BYTES", 1 << 18)
    rng = random.Random(1)
    examples = [
        (f"l{i % 9000:04}", "".join(rng.choices("abcdefgh ", k=14)))
        for i in range(9300)
    ]
    examples.append(("twin", examples[500][1]))
    model = train_language_model(
        spark.createDataFrame(examples, "lang string, text string"), 64
    )
    texts = [*(text for _, text in examples[::100]), *SAMPLES.values()]
    predictions = keyed(
        identify_languages(make_documents_df(spark, texts), model, block_bytes=2 << 20),
        "doc_id",
    )

    prototypes = {}
    for lang, text in examples:
        prototypes[lang] = prototypes.get(lang, 0) + compute_reference_profile(text, 64)
    matrix = np.array(list(prototypes.values()))
    for doc_id, profile in enumerate(
        compute_reference_profile(text, 64) for text in texts
    ):
        cosines = (
            matrix @ profile / np.linalg.norm(matrix, axis=1) / np.linalg.norm(profile)
        )
        assert predictions[doc_id][-2:] == (
            list(prototypes)[cosines.argmax()],
            pytest.approx(cosines.max()),
        )
    assert predictions[5].lang_pred == "l0500" and predictions[89].lang_pred == "l8900"


def test_job_requires_lang_column(spark, tmp_path):
    make_documents_df(spark, ["text"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(DataError, match="lang"):
        language_identification(spark, str(tmp_path))


def test_accuracy_on_held_out_documents(spark, tables):
    predictions = keyed(language_identification(spark, tables), "doc_id")
    docs = read_source(tables, "documents")
    held_out = docs[
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id]
    ]
    assert len(predictions) == len(docs) and {
        key for key, row in predictions.items() if row.held_out
    } == set(held_out.doc_id)
    assert (
        np.mean(
            [
                predictions[doc.doc_id].lang_pred == doc.lang
                for doc in held_out.itertuples()
            ]
        )
        >= 0.97
    )
