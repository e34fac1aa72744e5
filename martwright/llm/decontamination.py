"""Benchmark decontamination: find the training documents that contain test set items.

The items are indexed with BM25. Every passage of every document is run as a query, and all items above a score
threshold are retrieved. Each is then verified by the overlap of its question and answer with the passage's context.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    floor,
    inline_outer,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substr,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.bloom import BloomFilter, bloom_filter_join
from martwright.llm.bm25 import min_required_weight
from martwright.llm.item_index import (
    MATCH_SCHEMA,
    SHARD_BYTES,
    ContaminationRule,
    Shard,
    build_shards,
    term_hashes,
    word_hashes,
)
from martwright.llm.texts import (
    Columns,
    limit_arrow_batch_bytes,
    text_metrics_struct,
    unique_column_name,
    text_of,
    text_slices,
)
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import first_per_key
from martwright.runtime import materialize

# Broadcast threshold: an index up to this size is loaded in full by every task.
MEMORY_BYTES = 96 << 20

# With a larger index, each task searches about this much text against a single shard.
ROUTED_TASK_BYTES = 32 << 20

_MATCHES_SCHEMA = f"matches array<struct<{MATCH_SCHEMA}>>"


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` and return ``item_id``, ``question`` and ``answer``.

    The question ends at the last question mark that is followed by a word. A text without one is treated as a
    completion task, with its last third as the answer.
    """
    text = text_of()
    question = regexp_extract(text, r"(?s)^(.*\?)[^?\p{L}\p{N}]*[\p{L}\p{N}]", 1)
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    n_prompt_words = size(words) - floor(size(words) / 3).cast("int")
    return benchmark.select(
        "item_id",
        when(question != "", question)
        .otherwise(array_join(F.slice(words, 1, n_prompt_words), " "))
        .alias("question"),
        when(question != "", substr(text, length(question) + 1))
        .otherwise(array_join(F.slice(words, n_prompt_words + 1, size(words)), " "))
        .alias("answer"),
    )


def match_items(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Return one row per item retrieved for a document: ``doc_id``, ``item_id`` and the metrics of its best passage.

    The metrics are ``score``, ``question_overlap``, ``answer_overlap`` and the ``leaked`` flag. ``items`` has an
    integer ``item_id``, a ``question`` and an ``answer``; a part that is null or has no words is not verified and has a
    null overlap. Every item with at least one word is searched for, and duplicate items count once. Each row is matched
    on its own text, regardless of its id. A null or empty text, or an empty test set, produces no matches.

    An index of up to ``memory_bytes`` is broadcast, and the documents are read once without a shuffle. With a larger
    index, texts are routed to the shards that their terms could match. Neither size setting affects the results.
    """
    matches_df, matches_col = _with_matches(
        docs.select("doc_id", "text"), items, rule, shard_bytes, memory_bytes
    )
    # Use an outer generator so the optimiser does not add an empty-array filter, which would run the search twice.
    return matches_df.select("doc_id", inline_outer(matches_col)).where(
        "score IS NOT NULL"
    )


def report_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_retrieved``, ``n_leaked`` and the best match's metrics for every row.

    Matches are ranked with leaked items first, then by descending score, then by ascending id with nulls first.
    See ``match_items`` for details.
    """
    matches_df, matches_col = _with_matches(docs.select("doc_id", "text"), items, rule)
    ranked = transform(
        matches_col,
        lambda match: struct(~match["leaked"], -match["score"], match.alias("match")),
    )
    return matches_df.select(
        "doc_id",
        _has_leak(matches_col).alias("contaminated"),
        size(matches_col).cast("long").alias("n_retrieved"),
        size(F.filter(matches_col, lambda match: match["leaked"]))
        .cast("long")
        .alias("n_leaked"),
        array_min(ranked)["match"].dropFields("leaked").alias("best"),
    ).selectExpr("* EXCEPT (best)", "best.*")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents that contain a leaked item, preserving the schema. Each row is matched on its own text."""
    matches_df, matches_col = _with_matches(docs, items, rule)
    return matches_df.where(~_has_leak(matches_col)).drop(matches_col)


def _has_leak(matches_col: str) -> Column:
    return exists(matches_col, lambda match: match["leaked"])


def _with_matches(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> tuple[DataFrame, str]:
    """Add an array column of each document's matches, and return the DataFrame and that column's name."""
    limit_arrow_batch_bytes(docs.sparkSession)
    shards = build_shards(items, rule, shard_bytes)
    matches_col = unique_column_name(docs, "matches")
    if (shards.agg(F.sum("size")).first()[0] or 0) <= memory_bytes:
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(
            shards.select("content").toArrow()["content"].to_pylist()
        )
        shard_cache = []

        def search(texts: pa.Array) -> Columns:
            shard_cache[:] = shard_cache or map(
                Shard.from_bytes, broadcast_shards.value
            )
            return {"matches": _search_shards(shard_cache, texts, rule)}

        return (
            docs.withColumn(
                matches_col, text_metrics_struct(search, _MATCHES_SCHEMA)["matches"]
            ),
            matches_col,
        )

    join_key = unique_column_name(docs, "digest")
    digest = unhex(sha2(text_of(), 256))
    texts = docs.select(digest.alias("digest"), text_of().alias("text"))
    matches_df = materialize(
        _search_routed(texts, shards, rule).toDF(join_key, matches_col)
    )
    candidates_df, unmatched_df = BloomFilter.of(matches_df.select(join_key)).split(
        docs, digest
    )
    result_df = (
        candidates_df.join(matches_df, digest == col(join_key), "left")
        .drop(join_key)
        .union(unmatched_df.withColumn(matches_col, lit(None)))
    )
    return (
        result_df.withColumn(matches_col, coalesce(matches_col, array())),
        matches_col,
    )


def _search_shards(
    shards: Sequence[Shard], texts: pa.Array, rule: ContaminationRule
) -> list[list[tuple]]:
    words = word_hashes(texts.to_pylist())
    matches_by_row = [[] for _ in range(len(texts))]
    for shard in shards:
        for row, match in shard.matches(words, rule):
            matches_by_row[row].append(match)
    return matches_by_row


def _search_routed(
    texts: DataFrame, shards: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``digest`` and ``matches`` for each distinct text with a match. Hot shards are replicated across tasks."""
    schema = StructType.fromDDL(f"digest binary, {_MATCHES_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        loaded_shards = [Shard.from_bytes(shard["content"][0].as_py())]
        query_texts = queries["text"].combine_chunks()
        matches = [
            hits
            for rows in text_slices(query_texts)
            for hits in _search_shards(loaded_shards, query_texts[rows], rule)
        ]
        return pa.table({"digest": queries["digest"], "matches": matches}, arrow_schema)

    routes = (
        route_texts(texts, shards, rule)
        .groupBy("digest")
        .agg(collect_set("shard").alias("shard"))
    )
    routed = first_per_key(
        bloom_filter_join(texts, routes, "digest"), ["digest"], [lit(0)]
    )
    routed = materialize(routed).withColumn("shard", explode("shard"))
    salt_counts = materialize(
        routed.groupBy("shard").agg(
            ceil(F.sum(octet_length("text")) / ROUTED_TASK_BYTES).alias("shares")
        )
    )
    salted = lookup_join(routed, salt_counts, ["shard"]).withColumn(
        "share", expr("pmod(xxhash64(digest), shares)")
    )
    replicas = materialize(
        salt_counts.selectExpr("shard", "explode(sequence(0, shares - 1)) AS share")
    ).join(shards, "shard")
    matches_df = (
        salted.groupBy("shard", "share")
        .cogroup(replicas.groupBy("shard", "share"))
        .applyInArrow(search, schema)
    )
    return (
        matches_df.where(size("matches") > 0)
        .groupBy("digest")
        .agg(flatten(collect_list("matches")))
    )


def route_texts(
    texts: DataFrame, shards: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``digest`` and ``shard`` for every shard that might match a ``text``. May contain duplicates.

    Non-essential terms contribute at most half of the required score to any index entry, so a passage must get the
    other half from a shard's essential terms. Each of those is upper-bounded by its maximum weight in the shard.
    """
    min_weight = min_required_weight(rule.min_score)

    def extract_essential_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, content in (
            row for batch in batches for row in zip(batch["shard"], batch["content"])
        ):
            terms, weights = Shard.from_bytes(content.as_py()).index.telling_terms(
                min_weight // 2
            )
            shard_ids = pa.repeat(shard, len(terms))
            yield pa.record_batch(
                {"term": terms.view(np.int64), "shard": shard_ids, "weight": weights}
            )

    terms = texts.mapInArrow(
        partial(_extract_terms, rule), "digest binary, stride long, term long"
    )
    return (
        bloom_filter_join(
            terms,
            shards.mapInArrow(
                extract_essential_terms, "term long, shard long, weight long"
            ),
            "term",
        )
        .withColumn("passage", expr("explode(array(stride - 1, stride))"))
        .groupBy("digest", "passage", "shard")
        .agg(F.sum("weight").alias("bound"))
        .where(col("bound") >= min_weight - min_weight // 2)
        .select("digest", "shard")
    )


def _extract_terms(
    rule: ContaminationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        words = word_hashes(texts["text"].to_pylist())
        for ngram_size in range(1, rule.term_words + 1):
            ngrams = term_hashes(words, ngram_size, rule)
            rows, terms = ngrams.owners(), ngrams.values.view(np.int64)
            strides = (np.arange(len(terms)) - ngrams.bounds[rows]) // rule.stride_words
            yield pa.record_batch(
                {"digest": texts["digest"].take(rows), "stride": strides, "term": terms}
            )
