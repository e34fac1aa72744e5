"""Test that the multi-hop shuffle delivers every record and that partial aggregation limits skew from hot keys."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.parcels import ShuffleRoute, ShuffleBatch, shuffle_records
from tests.support import rows


@pytest.mark.parametrize(
    "buckets, hops", [(1, 1), (4096, 1), (4097, 2), (13_000_000, 2), (4096**2 + 1, 3)]
)
def test_each_hop_respects_fan_out_limit(buckets, hops):
    widths = ShuffleRoute(buckets, 4096).widths()
    assert len(widths) == hops and widths[-1] == 1
    assert all(before <= 4096 * after for before, after in pairwise([buckets, *widths]))


def test_route_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        ShuffleRoute(8, 1)


@pytest.mark.parametrize("fan_out, most_arrivals", [(60, 500), (8, 8), (4, 4)])
def test_partial_aggregation_bounds_records_received_for_hot_key(
    spark, fan_out, most_arrivals
):
    record_dtype = np.dtype([("key", np.int64), ("count", np.int64)])

    def send(batch):
        for sender in batch["id"].to_pylist():
            records = np.array([(0, 1), (sender, 1)], record_dtype)
            yield ShuffleBatch(records["key"] % 60, records)

    def combine(records, data, buckets):
        keys, first_indices, group_ids = np.unique(
            records["key"], return_index=True, return_inverse=True
        )
        return ShuffleBatch(
            buckets[first_indices],
            np.array(
                list(zip(keys, np.bincount(group_ids, records["count"]))), record_dtype
            ),
        )

    def receive(records, data):
        keys, group_ids, record_counts = np.unique(
            records["key"], return_inverse=True, return_counts=True
        )
        return pa.table(
            {
                "key": keys,
                "total": np.bincount(group_ids, records["count"]),
                "arrivals": record_counts,
            }
        )

    schema = "key long, total double, arrivals long"
    result_df = shuffle_records(
        spark.range(1, 501, 1, 3),
        ShuffleRoute(60, fan_out),
        send,
        combine,
        receive,
        record_dtype,
        schema,
    )
    assert sorted(rows(result_df)) == [
        (0, 500, most_arrivals),
        *((key, 1, 1) for key in range(1, 501)),
    ]
