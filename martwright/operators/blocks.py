"""Compare rows with their matching block of vectors without materializing a row per pair."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.operators.joins import get_broadcast_threshold, lookup_join
from martwright.operators.passes import Batch, to_batch
from martwright.runtime import repartition_for_compute, materialize

# Number of rows compared with a block at a time, and the minimum target number of rows per salt bucket.
ROWS_PER_SHARE = 4096

# Maps (rows, block) to row indices, which may repeat, and new columns with one value per index.
BlockComparator = Callable[[Batch, Batch], tuple[np.ndarray, dict]]


class BlockedTable:
    """A materialized table grouped into one block of bounded size per ``cell`` value.

    If its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``, the table is serialized with each task and
    the input rows are not shuffled. Otherwise each cell's input rows are salted and its block is replicated per salt
    bucket (``share``). This avoids hot keys, and the extra replicas never total more rows than the input.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        value_count_sql = " + ".join(
            f"size(`{name}`)" if dtype.startswith("array") else "1"
            for name, dtype in table.dtypes
        )
        estimated_bytes = (
            8 * table.selectExpr(f"coalesce(sum({value_count_sql}), 0)").first()[0]
        )
        self.held = (
            table.toArrow()
            if estimated_bytes <= get_broadcast_threshold(table.sparkSession)
            else None
        )

    def meet(
        self,
        df: DataFrame,
        compare: BlockComparator,
        keep: Sequence[str],
        result_ddl: str,
    ) -> DataFrame:
        """Compare each row with the block for its ``cell``. Return the ``keep`` columns and those in ``result_ddl``."""
        schema = StructType(
            [*df.select(*keep).schema, *StructType.fromDDL(result_ddl)]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)
        local_table = self.held

        def compare_in_chunks(rows: pa.Table, block: Batch) -> Iterator[pa.Table]:
            for start in range(0, len(rows), ROWS_PER_SHARE):
                chunk = rows.slice(start, ROWS_PER_SHARE)
                indices, columns = compare(to_batch(chunk), block)
                yield pa.table(
                    {name: chunk[name].take(indices) for name in keep} | columns,
                    arrow_schema,
                )

        def compare_map_side(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = {cell: to_batch(block) for cell, block in _iter_cells(local_table)}
            for batch in batches:
                for cell, rows in _iter_cells(pa.table(batch)):
                    for result in compare_in_chunks(rows, blocks[cell]):
                        yield from result.to_batches()

        def compare_cogroup(rows: pa.Table, block: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [arrow_schema.empty_table(), *compare_in_chunks(rows, to_batch(block))]
            )

        if local_table is not None:
            return df.mapInArrow(compare_map_side, schema)
        salted, replicas = self._shares(materialize(df))
        return (
            salted.groupBy("cell", "share")
            .cogroup(replicas.groupBy("cell", "share"))
            .applyInArrow(compare_cogroup, schema)
        )

    def _shares(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        row_counts = df.groupBy("cell").agg(F.count("*").alias("asking"))
        n_salts = ceil(col("asking") / greatest("count", lit(ROWS_PER_SHARE))).alias(
            "shares"
        )
        salt_counts = materialize(
            row_counts.join(self.table.groupBy("cell").count(), "cell").select(
                "cell", n_salts
            )
        )
        salted = lookup_join(df, salt_counts, ["cell"]).withColumn(
            "share", pmod(xxhash64(*df.columns), "shares")
        )
        cell_salts = materialize(
            salt_counts.selectExpr("cell", "explode(sequence(0, shares - 1)) AS share")
        )
        return salted.drop("shares"), repartition_for_compute(self.table).join(
            cell_salts, "cell"
        )


def _iter_cells(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    table = table.sort_by("cell")
    cells, starts, counts = np.unique(
        table["cell"].to_numpy(), return_index=True, return_counts=True
    )
    return (
        (cell, table.slice(start, count))
        for cell, start, count in zip(cells.tolist(), starts, counts)
    )
