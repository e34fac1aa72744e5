"""Group near-duplicate documents using bottom-k MinHash sketches.

1. Convert each text to a set of shingle hashes with a single hash function, and keep the k smallest as its sketch.
2. Link documents with identical sets to the first of them, and use only that representative in later steps.
3. Build inverted lists of sketch values to find pairs with overlapping sketches. Members of an oversized list are
   paired only with its head, so the number of pairs is linear in the size of the group.
4. Estimate each pair's similarity from the sketch of its union, then verify the likely pairs on their full sets.
5. Resolve members of an oversized list that are still unconnected by exact comparison; see ``crowds``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from martwright.llm.bloom import BloomFilter, bloom_filter_join
from martwright.llm.components import connected_components
from martwright.llm.crowds import find_cross_component_edges
from martwright.llm.shingles import SimilarityRule, shingle_sets
from martwright.llm.texts import unique_column_name
from martwright.operators.ordered import first_per_key
from martwright.runtime import materialize

# An inverted list with more members than this is treated as oversized.
MAX_SHORT_LIST_SIZE = 8


def group_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms a single shingle;
    a null or wordless text has no shingles and matches nothing. ``component_id`` is the smallest id in the connected
    component of near duplicates, and ``kept`` is true for that document.

    Rows that share an id are treated as one document with the edges of all its texts. A row with a null id matches
    nothing, is kept, and has a null ``component_id``. Other columns are ignored.
    """
    sketches = materialize(shingle_sets(docs, rule.shingle_words, rule.sketch_size))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(first_per_key(valid_sketches, ["digest"], ["doc_id"]))
    exact_duplicates = valid_sketches.join(
        representatives.select("digest", col("doc_id").alias("first_id")), "digest"
    )

    min_overlap = least(rule.least_overlap(size("hashes")), lit(rule.least_agreement))
    inverted_lists = build_inverted_lists(representatives, min_overlap)
    candidate_docs = bloom_filter_join(
        docs.select(col("doc_id").cast("long"), "text"),
        _distinct_doc_ids(inverted_lists),
        "doc_id",
        "left_semi",
    )
    full_sets = materialize(
        first_per_key(
            shingle_sets(candidate_docs, rule.shingle_words),
            ["doc_id", "digest"],
            ["n_shingles"],
        )
    )

    likely_pairs = _filter_pairs(
        generate_candidate_pairs(inverted_lists), representatives, rule.sketches_agree
    )
    edges = _filter_pairs(likely_pairs, full_sets, rule.sets_agree)
    components = connected_components(
        edges.union(exact_duplicates.select("doc_id", "first_id"))
    )
    components = _resolve_oversized_lists(inverted_lists, full_sets, components, rule)
    return _with_component_ids(sketches, components).select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one document per group from ``group_near_duplicates``, with its columns unchanged.

    If several rows share the kept id, the one whose text sorts first is retained. All rows with a null id are retained.
    Only rows that a Bloom filter flags as possible duplicates are shuffled.
    """
    duplicate_ids = materialize(
        group_near_duplicates(docs, rule)
        .groupBy("doc_id")
        .agg(count("*").alias("n_rows"), bool_and("kept").alias("kept"))
        .where("NOT kept OR n_rows > 1")
    )
    candidate_docs, passthrough_docs = BloomFilter.of(
        duplicate_ids.select("doc_id")
    ).split(docs, col("doc_id"))
    drop_id_col = unique_column_name(docs, "loser")
    row_number_col = unique_column_name(docs, "position")
    ids_to_drop = duplicate_ids.where("NOT kept").select(
        col("doc_id").alias(drop_id_col)
    )
    return passthrough_docs.union(
        candidate_docs.join(ids_to_drop, col("doc_id") == col(drop_id_col), "left_anti")
        .withColumn(
            row_number_col,
            row_number().over(
                Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
            ),
        )
        .where(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def build_inverted_lists(sketches: DataFrame, min_overlap: Column) -> DataFrame:
    """Return postings (``value``, ``doc_id``, ``n_shingles``, ``ahead``) in which similar documents share a value.

    Uses prefix filtering. ``ahead`` ranks each document's values from most to least frequent. If two documents share
    ``min_overlap`` values, the rarest of those has at least that rank in both, so a document's most frequent values
    need not be indexed. This keeps boilerplate from forming lists unless it makes up most of a document. Values that
    occur in only one document are omitted.
    """
    postings = sketches.select(
        "doc_id",
        "n_shingles",
        min_overlap.alias("least"),
        explode("hashes").alias("value"),
    )
    shared_values = (
        postings.groupBy("value").agg(count("*").alias("holders")).where("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "value")
    ranked = bloom_filter_join(postings, shared_values, "value").withColumn(
        "ahead", row_number().over(frequency_window)
    )
    return materialize(
        ranked.where("ahead >= least").select("value", "doc_id", "n_shingles", "ahead")
    )


def generate_candidate_pairs(inverted_lists: DataFrame) -> DataFrame:
    """Return distinct (``doc_id``, ``other_id``) pairs: all pairs in short lists, and a star per oversized list.

    A star pairs each member with the list's head. The head is the member with the most shared values, which in a group
    of copies is the least edited.
    """
    head = F.min(struct(-col("ahead"), "doc_id"))["doc_id"]
    list_stats = materialize(
        inverted_lists.groupBy("value")
        .agg(count("*").alias("members"), head.alias("head"))
        .where("members > 1")
    )
    postings = inverted_lists.select("value", "doc_id").join(list_stats, "value")
    short_lists = (
        postings.where(col("members") <= MAX_SHORT_LIST_SIZE)
        .groupBy("value")
        .agg(collect_set("doc_id").alias("ids"))
    )
    pairs = (
        short_lists.select(sort_array("ids").alias("ids"))
        .distinct()
        .select(explode("ids").alias("doc_id"), "ids")
        .select(
            "doc_id",
            explode(F.filter("ids", lambda other_id: other_id < col("doc_id"))).alias(
                "other_id"
            ),
        )
    )
    star_edges = postings.where(
        (col("members") > MAX_SHORT_LIST_SIZE) & (col("doc_id") != col("head"))
    )
    return pairs.union(
        star_edges.select(greatest("doc_id", "head"), least("doc_id", "head"))
    ).distinct()


def _filter_pairs(pairs: DataFrame, doc_hashes: DataFrame, predicate) -> DataFrame:
    return (
        pairs.join(doc_hashes.select("doc_id", "hashes"), "doc_id")
        .join(
            doc_hashes.select(
                col("doc_id").alias("other_id"), col("hashes").alias("other_hashes")
            ),
            "other_id",
        )
        .where(predicate(col("hashes"), col("other_hashes")))
        .select("doc_id", "other_id")
    )


def _resolve_oversized_lists(
    inverted_lists: DataFrame,
    full_sets: DataFrame,
    components: DataFrame,
    rule: SimilarityRule,
) -> DataFrame:
    """Merge components using the edges that stars miss: those between list members that are not similar to the head.

    Their inverted lists are rebuilt from full shingle sets, where the required overlap is exact and prunes far more.
    """
    spans_components = (count("*") > MAX_SHORT_LIST_SIZE) & (
        F.min("component_id") < F.max("component_id")
    )
    unresolved_values = (
        _with_component_ids(inverted_lists, components)
        .groupBy("value")
        .agg(spans_components.alias("is_divided"))
        .where("is_divided")
    )
    unresolved_values = materialize(unresolved_values)
    if unresolved_values.isEmpty():
        return components
    unresolved_sets = full_sets.join(
        _distinct_doc_ids(inverted_lists.join(unresolved_values, "value", "left_semi")),
        "doc_id",
        "left_semi",
    )
    exact_lists = build_inverted_lists(
        materialize(unresolved_sets), rule.least_overlap(col("n_shingles"))
    )
    merged = connected_components(
        find_cross_component_edges(
            _with_component_ids(exact_lists, components), full_sets, rule
        )
    )
    remapped = components.join(merged.toDF("root", "new_root"), "root", "left")
    return remapped.select("node", coalesce("new_root", "root")).union(merged)


def _distinct_doc_ids(inverted_lists: DataFrame) -> DataFrame:
    return inverted_lists.select("doc_id").distinct()


def _with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "root"), "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("root", "doc_id")).drop("root")
