"""Readers for the corpus tables, block lists and tokenizer that the jobs use."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.vocabulary import Vocabulary
from martwright.operators.checks import require_columns

TOKENIZER_FILE = "byte_bpe_50k.json"

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url"),
    "benchmark": ("item_id", "text"),
}


def read_corpus(
    spark: SparkSession,
    source_dir: str,
    name: str = "documents",
    needed: Sequence[str] = (),
) -> DataFrame:
    """Read all columns of ``<name>.parquet``. Raise if any of its ``REQUIRED_COLUMNS`` or ``needed`` is missing."""
    df = spark.read.parquet(f"{source_dir}/{name}.parquet")
    require_columns(df.columns, (*REQUIRED_COLUMNS[name], *needed), name)
    return df


def read_block_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``url`` column of a ``.parquet`` table, or one URL per line from text files, skipping ``#`` comments.

    Published lists often omit the scheme, so a line without one defaults to HTTP.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("url")
    lines = (
        spark.read.text(path)
        .selectExpr("trim(value) AS line")
        .where("line RLIKE '^[^#]'")
    )
    return lines.selectExpr(
        "if(line RLIKE '^[A-Za-z]+://', line, 'http://' || line) AS url"
    )


def load_vocabulary(tokenizer_path: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
