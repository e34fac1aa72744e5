"""Group the spelling variants in a corpus under their dominant forms.

Two words are neighbours if their edit distance is 1 (one insertion, deletion or substitution). They then share the
prefix before the edit and the suffix after it. Numbering the nodes of a forward and a reversed trie turns each edit
position into an integer (prefix, suffix) key. Words are neighbours exactly when they share a key, so no hashing or
verification step is needed.
"""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from martwright.llm.texts import text_of
from martwright.llm.tries import BLOCK_CHARACTERS, shared_prefix_paths
from martwright.operators.forest import find_roots
from martwright.operators.ordered import add_running_totals
from martwright.runtime import run_in_parallel, materialize

# The letters of ASCII and the upper half of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

# Shorter words are one edit away from too many unrelated ones.
MIN_LENGTH = 7


def word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, lowercasing only A to Z.

    Null or empty text yields no rows, duplicate input rows are not deduplicated, and other columns are ignored.
    """
    matches = regexp_extract_all(
        text_of(), lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word`` in the input.

    Words that are null, shorter than ``min_length`` or seen fewer than ``min_count`` times are excluded. A word's
    ``form`` is its most frequent neighbour (ties broken by code point order) if that is at least ``dominance`` times as
    frequent, and null otherwise. Following forms transitively gives the ``root``, which identifies the word's group.

    Occurrences are pre-aggregated before the shuffle. Word pairs are never generated: an edit key is shared by at most
    one word per letter plus one, and each of those words reads only the key's count and its most frequent word.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or following forms would never end"
        )
    word_counts = (
        occurrences.where(length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = _with_ids(materialize(word_counts.where(col("n") >= min_count)))
    neighbour_stats = materialize(_find_similar_words(words, block_characters))
    edges = neighbour_stats.where(col("best.n") >= dominance * col("n")).selectExpr(
        "id", "-best.negated_id AS form_id"
    )
    forms = words.selectExpr("id AS form_id", "word AS form", "n AS form_n")
    # Counts grow geometrically along a chain of forms, so every root is reached in a few iterations.
    roots = (
        find_roots(edges)
        .toDF("id", "root_id")
        .join(words.selectExpr("id AS root_id", "word AS root"), "root_id")
    )
    variants = edges.join(forms, "form_id").join(roots, "id")
    return (
        words.join(neighbour_stats.select("id", "n_near"), "id", "left")
        .join(variants, "id", "left")
        .selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "form_n",
        )
    )


def _with_ids(words: DataFrame) -> DataFrame:
    """Assign each word an ID equal to the total length of all preceding words, so IDs follow code point order."""
    with_totals = add_running_totals(
        words.withColumn("size", length("word")), [], ["word"], ["size"]
    )
    return materialize(
        with_totals.selectExpr("size_running - size AS id", "word", "size", "n")
    )


def _find_similar_words(words: DataFrame, block_characters: int) -> DataFrame:
    """Return the neighbour count (``n_near``) and ``best`` match for each word that shares an edit key.

    ``best`` is the most frequent word across those keys, which may be the word itself.
    """

    def build_trie_paths(spelling_expr: str, output_col: str) -> DataFrame:
        spellings = words.selectExpr("id", f"{spelling_expr} AS spelling")
        return materialize(
            shared_prefix_paths(spellings, block_characters).selectExpr(
                "id", f"array_prepend(nodes, 0L) AS {output_col}"
            )
        )

    trie_tasks = (
        partial(build_trie_paths, "word", "prefixes"),
        partial(build_trie_paths, "reverse(word)", "suffixes"),
    )
    prefix_paths, suffix_paths = run_in_parallel(words.sparkSession, trie_tasks)
    edit_key_window = Window.partitionBy("prefix", "suffix")
    # Deleting any character in a run of the same letter gives the same word, so only the first counts as a deletion.
    n_substitutions, n_deletions, n_insertions = (
        count_if(expr(condition)).over(edit_key_window)
        for condition in ("skips", "drops", "NOT skips")
    )
    return (
        _edit_positions(words.join(prefix_paths, "id").join(suffix_paths, "id"))
        .select(
            "id",
            "n",
            when(
                col("skips"),
                n_substitutions - 1 + n_insertions * col("drops").cast("int"),
            )
            .otherwise(n_deletions)
            .alias("n_near"),
            F.max(struct("n", (-col("id")).alias("negated_id")))
            .over(edit_key_window)
            .alias("best"),
        )
        .where("n_near > 0")
        .groupBy("id", "n")
        .agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    )


def _edit_positions(words: DataFrame) -> DataFrame:
    """Return one row per character that could be substituted or deleted (``skips``) and one per insertion point.

    ``prefix`` and ``suffix`` are the trie nodes on either side. Positions with a node unique to this word are omitted.
    """
    return (
        words.withColumns({"letters": split("word", ""), "width": explode(lit([0, 1]))})
        .withColumn("earliest", expr("greatest(size - width - size(suffixes) + 1, 0)"))
        .withColumn("latest", expr("least(size - width, size(prefixes) - 1)"))
        .where("earliest <= latest")
        .selectExpr(
            "id",
            "n",
            """inline(transform(sequence(earliest, latest), at -> named_struct(
                'prefix', prefixes[at],
                'suffix', suffixes[size - width - at],
                'skips', width = 1,
                'drops', width = 1 AND NOT letters[at] <=> get(letters, at - 1))))""",
        )
    )
