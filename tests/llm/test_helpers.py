"""Tests for the expression, join and shuffle helpers shared by the operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from meterline.llm import exchange, summaries
from meterline.llm.expressions import running_totals
from meterline.session import session_settings
from tests.helpers import assert_rows, table


def test_running_totals_handles_varying_array_lengths(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 3, 7, 8, 9, 1000)]
    totals_df = table(spark, "n array<int>", zip(arrays)).select(
        running_totals(F.col("n"))
    )
    assert [row[0] for row in totals_df.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_summary_join_spreads_hot_and_null_keys_across_partitions(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(summaries, "HOT_GROUPS", 10)
    keys = [0] * 1000 + [None] * 1000 + list(range(1, 1001))
    df = table(spark, "row long, key long", enumerate(keys))
    group_sizes = {0: 1000} | dict.fromkeys(range(1, 900), 1)
    summary_df = table(spark, "key long, members long", group_sizes.items())
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = summaries.join_group_summary(df, summary_df, "key", "row")
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("members"))
            .collect()
        )
    assert_rows(
        joined_df,
        [(row_id, key, group_sizes.get(key)) for row_id, key in enumerate(keys)],
    )
    assert max(stats[1] for stats in partition_stats) < 500


def test_multi_stage_shuffle_colocates_equal_keys(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 4)

    def emit_entries(batches):
        return (
            np.column_stack(np.divmod(batch["id"].to_numpy(), 500)[::-1])
            for batch in batches
        )

    def count_by_key(batches):
        for entries in exchange.iter_buckets(batches):
            keys, counts = np.unique(entries[:, 0], return_counts=True)
            is_balanced = np.full(len(keys), len(keys) < 20)
            yield pa.record_batch({"key": keys, "count": counts, "even": is_balanced})

    shuffled_df = exchange.shuffle_by_key(
        spark.range(10_000, numPartitions=5), emit_entries, buckets=50
    )
    result_df = shuffled_df.mapInArrow(
        count_by_key, "key long, count long, even boolean"
    )
    assert_rows(result_df, [(key, 20, True) for key in range(500)])
