"""A blocked Bloom filter built from Spark SQL expressions, and joins that use it to filter rows before the shuffle."""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    explode_outer,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from martwright.llm.texts import unique_column_name
from martwright.operators.joins import fits_broadcast
from martwright.runtime import materialize

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word of its block.
_WORDS_PER_BLOCK = 8

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A set membership filter with no false negatives and a false positive rate of about 0.1% at 16 bits per key."""

    blocks: DataFrame
    block_count: int
    key_type: DataType

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "BloomFilter":
        """Build a filter from a single-column DataFrame, which is scanned twice.

        Tasks pre-aggregate their keys per block, and only the blocks are collected and sent to the executors. The size
        is capped at ``max_bytes``: beyond that the false positive rate rises, which affects speed but not correctness.
        """
        (key_field,) = keys.schema
        block_count = max(
            1,
            min(keys.count() * bits_per_key // 8, max_bytes) // (8 * _WORDS_PER_BLOCK),
        )
        key_hash = col("hash")
        words = (
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
            for bit in _bit_positions(key_hash)
        )
        sparse_blocks = (
            keys.select(xxhash64(keys[0]).alias("hash"))
            .groupBy(_block(key_hash, block_count).alias("block"))
            .agg(array(*words).alias("words"))
            .toArrow()
        )
        dense_blocks = np.zeros((block_count, _WORDS_PER_BLOCK), np.int64)
        dense_blocks[sparse_blocks["block"].to_numpy()] = (
            sparse_blocks["words"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _WORDS_PER_BLOCK)
        )
        blocks = pa.ListArray.from_arrays(
            np.arange(block_count + 1) * _WORDS_PER_BLOCK, dense_blocks.ravel()
        )
        single_row_table = pa.table(
            {"blocks": pa.ListArray.from_arrays([0, block_count], blocks)}
        )
        return cls(
            keys.sparkSession.createDataFrame(single_row_table),
            block_count,
            key_field.dataType,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the set and rows whose key is null or definitely absent."""
        hash_col = unique_column_name(df, "hash")
        block_col = unique_column_name(df, "block")
        # Exploding a one-element array stops the optimiser from inlining the key expression into all eight bit checks.
        probed_df = df.withColumn(
            hash_col, when(key.isNotNull(), xxhash64(key.cast(self.key_type)))
        ).withColumn(
            block_col,
            explode_outer(
                array(
                    get(self.blocks.scalar(), _block(col(hash_col), self.block_count))
                )
            ),
        )
        bit_checks = (
            getbit(get(block_col, word), bit) == 1
            for word, bit in enumerate(_bit_positions(col(hash_col)))
        )
        might_contain = coalesce(reduce(operator.and_, bit_checks), lit(False))
        return probed_df.where(might_contain).drop(
            hash_col, block_col
        ), probed_df.where(~might_contain).drop(hash_col, block_col)


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or semi join, pre-filtering ``df`` with a Bloom filter if ``lookup_df`` is too large to broadcast.

    Intended for joins where few rows of ``df`` match, so most are dropped before the shuffle.
    """
    lookup_df = materialize(lookup_df)
    if not fits_broadcast(lookup_df):
        df, _ = BloomFilter.of(lookup_df.select(join_key)).split(df, col(join_key))
    return df.join(lookup_df, join_key, how)


def _block(key_hash: Column, block_count: int) -> Column:
    return pmod(key_hash, lit(block_count)).cast("int")


def _bit_positions(key_hash: Column) -> list[Column]:
    return [
        shiftright(xxhash64(key_hash), 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    ]
