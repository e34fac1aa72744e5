"""Data reconciliation: diff two sources by key, and match records between sources that have no common ID."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    col,
    concat_ws,
    count_if,
    expr,
    first,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, NumericType

from martwright.functions.rules import first_matching_rule
from martwright.operators.joins import broadcast_if_small
from martwright.operators.ordered import add_row_numbers
from martwright.operators.reshape import union_all, union_tagged

NUMERIC_TOLERANCE = 1e-6

# Maximum number of records per key to sort in a single task. Larger keys are split across tasks.
HOT_KEY_THRESHOLD = 100_000


def align_by_key(
    df: DataFrame, key_cols: Sequence[str], side_col: str, sides: Sequence[str]
) -> DataFrame:
    """Return one row per key with a struct column for each of ``sides``, null where that side lacks the key.

    This is a validated one-to-one full outer join in a single shuffle: the job fails if a side has duplicate keys.
    """
    record = struct(
        *(column for column in df.columns if column not in (*key_cols, side_col))
    )
    side_filters = {name: col(side_col) == name for name in sides}
    aligned = df.groupBy(*key_cols).agg(
        greatest(*map(count_if, side_filters.values())).alias("_copies"),
        *(
            first(when(condition, record), ignorenulls=True).alias(name)
            for name, condition in side_filters.items()
        ),
    )
    error_msg = concat_ws(" ", lit("sources do not match one to one at key"), *key_cols)
    return (
        aligned.where(assert_true(col("_copies") <= 1, error_msg).isNull())
        .where("_copies > 0")
        .drop("_copies")
    )


def compare_sides(
    aligned: DataFrame,
    left: str,
    right: str,
    flags: Mapping[str, str],
    tolerance: float = NUMERIC_TOLERANCE,
) -> DataFrame:
    """Filter ``align_by_key`` output to unmatched or differing rows, adding ``presence`` and a mismatch flag per field.

    ``flags`` maps each flag column to the field it compares. Numeric fields may differ by up to ``tolerance``, with
    null treated as 0. Other fields use null-safe equality. Flags are null where a side is missing.
    """
    record_schema = aligned.schema[left].dataType

    def is_mismatch(field: str) -> Column:
        a, b = col(left)[field], col(right)[field]
        if isinstance(record_schema[field].dataType, NumericType):
            return F.abs(zeroifnull(a) - zeroifnull(b)) > tolerance
        return ~a.eqNullSafe(b)

    presence = first_matching_rule(
        [
            (f"`{right}` IS NULL", f"{left}_only"),
            (f"`{left}` IS NULL", f"{right}_only"),
        ],
        "both",
    )
    return (
        aligned.withColumn("presence", presence)
        .withColumns(
            {
                flag: when(expr("presence = 'both'"), is_mismatch(field))
                for flag, field in flags.items()
            }
        )
        .where(" OR ".join(["presence != 'both'", *flags]))
    )


def diff_table_versions(
    versions: Mapping[str, DataFrame],
    key_cols: Sequence[str],
    tolerance: float | None = None,
) -> DataFrame:
    """Return the differences between two named versions of a table, in long format.

    A key present in only one version yields a row with ``column_name`` '*' and ``difference`` '<name>_only'. A modified
    cell yields a 'changed' row with both values, in ``<name>_number`` or ``<name>_text``. If ``tolerance`` is set,
    doubles may differ by up to that amount, with null treated as 0. All other comparisons use null-safe equality.
    """
    left, right = versions
    aligned = align_by_key(
        union_tagged(versions, "_side"), key_cols, "_side", list(versions)
    )
    in_both = col(left).isNotNull() & col(right).isNotNull()

    def build_diff(
        column: str,
        difference: Column,
        kind: str = "",
        values: Sequence[Column] = (None, None),
    ) -> Column:
        value_cols = (
            lit(value if kind == suffix else None)
            .cast(data_type)
            .alias(f"{side}_{suffix}")
            for suffix, data_type in (("text", "string"), ("number", "double"))
            for side, value in zip(versions, values, strict=True)
        )
        return struct(
            lit(column).alias("column_name"),
            difference.alias("difference"),
            *value_cols,
        )

    diffs = [
        when(
            ~in_both,
            build_diff(
                "*",
                when(col(right).isNull(), f"{left}_only").otherwise(f"{right}_only"),
            ),
        )
    ]
    for field in aligned.schema[left].dataType:
        a, b = (col(side)[field.name] for side in versions)
        use_tolerance = tolerance is not None and isinstance(field.dataType, DoubleType)
        is_changed = (
            F.abs(zeroifnull(a) - zeroifnull(b)) > tolerance
            if use_tolerance
            else ~a.eqNullSafe(b)
        )
        kind = "number" if isinstance(field.dataType, NumericType) else "text"
        diffs.append(
            when(
                in_both & is_changed,
                build_diff(field.name, lit("changed"), kind, (a, b)),
            )
        )
    return aligned.select(
        concat_ws("|", *key_cols).alias("row_key"), inline(array_compact(array(*diffs)))
    )


def symmetric_difference(
    dfs: Mapping[str, DataFrame], side_col: str = "side"
) -> DataFrame:
    """Return the distinct rows found in only one of the named DataFrames: a two-way ``EXCEPT`` in a single shuffle."""
    tagged = union_tagged(dfs, side_col)
    columns = tagged.columns[1:]
    grouped = tagged.groupBy(*columns).agg(
        F.min(side_col).alias(side_col), F.max(side_col).alias("_last_side")
    )
    return grouped.where(col(side_col) == col("_last_side")).select(side_col, *columns)


def match_records(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Match two sources one-to-one on the ``on`` columns, returning the struct columns ``left`` and ``right``.

    Records with the same join key are paired in ascending ID order, so duplicate keys never cause fan-out. Unmatched
    records, including those with a null in the join key, get their own row with null on the other side.
    """
    records = union_all(
        df.select(
            *on,
            lit(side).alias("_side"),
            col(id_col).alias("_id"),
            struct("*").alias(side),
        )
        for side, df, id_col in (("left", left, left_id), ("right", right, right_id))
    )
    has_null_key = expr(" OR ".join(f"`{column}` IS NULL" for column in on))
    matchable = records.where(~has_null_key)
    key_cols = list(on)
    hot_keys = (
        matchable.groupBy(*key_cols).count().where(col("count") > hot_key_threshold)
    )
    hot_key_dfs = []
    if not hot_keys.isEmpty():
        hot_keys = broadcast_if_small(hot_keys)
        hot_key_dfs.append(
            add_row_numbers(
                matchable.join(hot_keys, key_cols, "left_semi"),
                [*key_cols, "_side"],
                ["_id"],
                "_turn",
            )
        )
        matchable = matchable.join(hot_keys, key_cols, "left_anti")
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols, "_side").orderBy("_id")
    )
    pairs = (
        union_all(
            [
                *hot_key_dfs,
                matchable.repartition(*key_cols).withColumn("_turn", row_number),
            ]
        )
        .groupBy(*key_cols, "_turn")
        .agg(*(first(side, ignorenulls=True).alias(side) for side in ("left", "right")))
    )
    return pairs.select("left", "right").union(
        records.where(has_null_key).select("left", "right")
    )
