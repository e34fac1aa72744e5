"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Synthetic edge cases: null and blank texts, control characters and unusual Unicode.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\0\0 \0",
    "﻿İ ǅ ß K ſ 😀 漢字 é\x85\x1c",
    "?!… 123",
]


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with sequential IDs from 0 unless ``ids`` is given."""
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    ).coalesce(3)


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's own columns, plus one whose name needs quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "a.b c")))


def generate_random_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
