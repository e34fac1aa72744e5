"""Jobs that run each corpus operator on a full table. Large outputs are hashed so that runs can be compared."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from martwright.llm.bpe import count_tokens, encode
from martwright.llm.decontamination import report_contamination, split_items
from martwright.llm.divergence import (
    top_overrepresented_terms,
    profile_sources,
    source_distances,
)
from martwright.llm.inputs import load_vocabulary, read_block_list, read_corpus
from martwright.llm.language import identify_languages, train_language_model
from martwright.llm.markov import score_texts, train_markov_model
from martwright.llm.near_duplicates import group_near_duplicates
from martwright.llm.quality import evaluate_quality
from martwright.llm.secrets import SECRET_PATTERNS, scan_secrets
from martwright.llm.shingles import SimilarityRule
from martwright.llm.spelling import group_spelling_variants, word_occurrences
from martwright.llm.substrings import remove_repeated_substrings
from martwright.llm.token_counts import length_histogram
from martwright.llm.urls import classify_pages
from martwright.llm.warc import read_warc, write_warc
from martwright.runtime import new_scratch_path


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts and a digest of those matching a known pattern."""
    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(read_corpus(spark, source_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(array_compact("secrets.entropy")).cast("long").alias("n_entropy"),
        array_max("secrets.entropy").alias("max_entropy"),
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, which would inflate a model's test score."""
    items = split_items(read_corpus(spark, source_dir, "benchmark"))
    return report_contamination(read_corpus(spark, source_dir), items)


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return encode(
        read_corpus(spark, source_dir), load_vocabulary(tokenizer_path), decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def token_length_histogram(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count documents by token length, with the fraction that fits and the tokens remaining at each length limit."""
    return length_histogram(
        count_tokens(read_corpus(spark, source_dir), load_vocabulary(tokenizer_path))
    )


def near_duplicate_groups(
    spark: SparkSession, source_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return group_near_duplicates(
        read_corpus(spark, source_dir), SimilarityRule(shingle_words, threshold)
    )


def substring_dedup(
    spark: SparkSession, source_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove substrings seen in earlier documents, returning the bytes removed and a digest of the remaining text."""
    removed_bytes = aggregate(
        "removed_spans", lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return remove_repeated_substrings(read_corpus(spark, source_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repetition_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and report whether it passes the quality rules."""
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    repetition_cols = (
        "n_maximal_repeats",
        "longest_repeat",
        "covered_fraction",
        "reject_reason",
    )
    return evaluate_quality(read_corpus(spark, source_dir)).select(
        "doc_id", *base_cols, "kept", *repetition_cols
    )


def warc_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back each record's metadata.

    Files are written to a new ``archives`` directory under ``output_dir``; existing archives are never overwritten.
    """
    archive_dir = (
        f"{output_dir}/archives" if output_dir else new_scratch_path(spark, "archives")
    )
    write_warc(read_corpus(spark, source_dir, "pages", needed=["html"]), archive_dir)
    records = read_warc(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(
    spark: SparkSession, source_dir: str, block_list: str | None = None
) -> DataFrame:
    """Allow or block each page using the site rules, falling back to a URL block list of any size.

    ``block_list`` is a Parquet table or a text file with one URL per line. It defaults to ``block_list.parquet`` in
    ``source_dir``.
    """
    blocked_urls = read_block_list(
        spark, block_list or f"{source_dir}/block_list.parquet"
    )
    return classify_pages(read_corpus(spark, source_dir, "pages"), blocked_urls)


def language_identification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of all, flagging the held-out ones."""
    docs = read_corpus(spark, source_dir, needed=["lang"]).withColumn(
        "held_out", _is_held_out(one_in=4)
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a hidden Markov model on six sevenths of the documents and score all, flagging the held-out ones."""
    docs = read_corpus(spark, source_dir)
    held_out = _is_held_out(one_in=7)
    model = train_markov_model(docs.where(~held_out))
    train_tokens = lit(model.words.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by distance and list its most overrepresented terms."""
    profiles = profile_sources(
        read_corpus(spark, source_dir, needed=["lang", "source"])
    )

    def format_ranking(part_name: str, ranking: DataFrame, item_col: str) -> DataFrame:
        return ranking.select(
            "lang",
            "source",
            lit(part_name).alias("part"),
            col(item_col).alias("item"),
            "value",
            "rank",
        )

    pairs = format_ranking("pair", source_distances(profiles), "other_source")
    return pairs.union(
        format_ranking("term", top_overrepresented_terms(profiles), "term")
    )


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each long word in the corpus to a much more frequent spelling at edit distance 1, if there is one."""
    return group_spelling_variants(word_occurrences(read_corpus(spark, source_dir)))


def _is_held_out(one_in: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % one_in).eqNullSafe(2)
