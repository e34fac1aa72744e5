"""Pipeline from raw documents to training tokens.

The stages are quality filtering, near-deduplication, decontamination, secret redaction and tokenisation. Each takes
``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the source tables, and processes the full output of the
previous stage. All but the last preserve the input columns, whatever their names, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martwright.llm.bpe import encode
from martwright.llm.decontamination import drop_contaminated, split_items
from martwright.llm.inputs import load_vocabulary, read_corpus
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.quality import drop_low_quality
from martwright.llm.secrets import redact_secrets
from martwright.llm.texts import unique_column_name, text_of
from martwright.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty ones."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, split_items(read_corpus(spark, sf_dir, "benchmark")))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` on the changed rows. No rows are dropped."""
    original_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_col, col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = col("text") != col(original_col)
        redacted_df = redacted_df.withColumn(
            "n_chars", when(is_changed, length).otherwise(col("n_chars"))
        )
    return redacted_df.drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``round_trip_ok`` flags whether decoding restores the text.

    No rows are dropped, and a null or empty text has no tokens.
    """
    encoded_df = encode(docs, load_vocabulary(), decoded=True)
    return encoded_df.withColumn(
        "round_trip_ok", col("decoded_text") == text_of()
    ).drop("text", "decoded_text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet under ``spark.checkpoint.dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
