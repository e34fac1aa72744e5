"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, struct

from martwright.runtime import estimate_size_bytes, materialize


def join_nullsafe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner or left join: null keys match each other, as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def attach_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row via a scalar subquery. They are null if it is empty."""
    subquery = scalars_df.select(struct("*")).scalar()
    return (
        df.withColumn("_scalars", subquery)
        .selectExpr("*", "_scalars.*")
        .drop("_scalars")
    )


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` that is unique on ``keys``. Null keys match each other.

    ``facts`` is computed once, regardless of the size of the table; see ``broadcast_if_small``.
    """
    return (
        join_nullsafe(facts, broadcast_if_small(table), keys, how)
        if keys
        else attach_scalars(facts, table)
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Prepare the lookup side of a many-to-one join.

    The table is broadcast only if its estimated size, or failing that its materialised size, is within
    ``spark.sql.autoBroadcastJoinThreshold``. A larger table is read back from storage, so both sides of the join are
    plain shuffles. Adaptive execution needs that to split a hot key across tasks; it cannot apply skew join
    optimisation directly on top of an aggregate.
    """
    if not fits_broadcast(table):
        table = materialize(table)
    return broadcast(table) if fits_broadcast(table) else table


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes. A negative value means it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
