"""Tests for the reusable operators against Python reference results and under data skew."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.operators import cleaning, encoding, indicators
from meterline.operators.graphs import connected_components
from meterline.operators.joins import (
    BROADCAST_SETTING,
    HotKeys,
    is_small,
    lookup_join,
    require_unique,
)
from meterline.operators.ordering import (
    exact_quantile,
    with_row_number,
    with_rank_ranges,
)
from meterline.schema import SchemaError
from meterline.session import session_settings
from meterline.sources.tables import read_table
from tests.helpers import assert_rows, get_query_plan, collect_sorted_rows, table


@pytest.mark.usefixtures("either_join")
def test_lookup_join_preserves_fact_rows_and_is_null_safe(spark):
    facts_df = table(spark, "a string, b string", [("x", None), ("y", "x")] * 500)
    lookup_df = table(
        spark, "key string, value int", [("x", 1), (None, 2), ("unused", 3)]
    )
    joined_df = lookup_join(
        facts_df, lookup_df, "key", {"a": {"value": "of_a"}, "b": {"value": "of_b"}}
    )
    assert_rows(joined_df, [("x", None, 1, 2), ("y", "x", None, 1)] * 500)


@pytest.mark.usefixtures("either_join")
def test_lookup_join_matches_equal_keys_of_different_types(spark):
    facts_df = spark.range(2000).selectExpr(
        "cast(id % 2 AS int) AS code", "double('-0') AS part"
    )
    lookup_df = table(
        spark, "part double, code bigint, name string", [(0.0, 0, "a"), (0.0, 1, "b")]
    )
    joined_df = lookup_join(
        facts_df, lookup_df, "code", {"code": {"name": "name"}}, within=["part"]
    )
    assert collect_sorted_rows(joined_df.groupBy("name").count()) == [
        ("a", 1000),
        ("b", 1000),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_shuffle_join_spreads_duplicate_hot_key_rows_across_partitions(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    facts_df = spark.range(200_000, numPartitions=16).select(key.alias("key"))
    lookup_df = spark.range(200_000).select("id", (F.col("id") + 1).alias("next"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(facts_df, lookup_df, "id", {"key": {"next": "next"}})
        assert "Broadcast" not in get_query_plan(joined_df)
        match_count = F.count_if(F.col("next") == F.col("key") + 1)
        partition_counts = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id())
            .agg(match_count)
            .collect()
        ]
    assert sum(partition_counts) == 200_000
    assert max(partition_counts) < 0.35 * 200_000


def test_fact_rows_with_only_hot_keys_are_not_shuffled(spark):
    def make_skewed_key(interval):
        return F.when(F.col("id") % interval == 0, F.col("id")).otherwise(
            F.col("id") % 5
        )

    facts_df = spark.range(100_000).select(
        make_skewed_key(20).alias("a"), make_skewed_key(30).alias("b")
    )
    lookup_df = spark.range(90_000).select("id", (F.col("id") + 1).alias("next"))
    with session_settings(spark, {BROADCAST_SETTING: "100000"}):
        joined_df = lookup_join(
            facts_df,
            lookup_df,
            "id",
            {"a": {"next": "a_next"}, "b": {"next": "b_next"}},
        )
    hot_branch = get_query_plan(joined_df).partition("Union")[2].partition("Range")[0]
    assert hot_branch.count("BroadcastHashJoin") == 2 and "Exchange" not in hot_branch
    expected_columns = {
        f"{n}_next": F.when(F.col(n) < 90_000, F.col(n) + 1) for n in "ab"
    }
    assert Counter(joined_df.collect()) == Counter(
        facts_df.withColumns(expected_columns).collect()
    )


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark):
    facts_df = spark.range(5000, numPartitions=4).withColumn("key", F.lit("hot"))
    hot_keys = HotKeys(facts_df, [["key"]])
    reordered_df = facts_df.sortWithinPartitions(F.desc("id"))
    assert collect_sorted_rows(
        hot_keys.spread(reordered_df, ["key"])
    ) == collect_sorted_rows(hot_keys.spread(facts_df, ["key"]))


def test_is_small_uses_byte_size_not_row_count(spark):
    long_text = F.repeat(F.col("id").cast("string"), 1_000_000)
    assert is_small(spark.range(100))
    assert not is_small(spark.range(100).select(long_text))
    assert not is_small(spark.range(100).select(F.array(long_text)))


def test_require_unique_reports_duplicate_key(spark):
    with pytest.raises(SchemaError, match="cities must be unique.*Quay"):
        require_unique(
            table(spark, "city string", [("Quay",), ("Quay",)]), ["city"], "cities"
        )


def test_quantiles_are_exact_across_partitions(spark):
    rng = random.Random(1)
    groups = defaultdict(list)
    for _ in range(3000):
        groups[rng.choice(["hot", "hot", None, str(rng.randrange(400))])].append(
            float(rng.randrange(-50, 300))
        )
    counts = [
        (g, v, n) for g, values in groups.items() for v, n in Counter(values).items()
    ]
    counts_df = table(spark, "g string, v double, n long", counts)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_rank_ranges(counts_df, ["g"], ["v"], "n")
    quantiles = (0.0, 0.25, 0.5, 0.9, 1.0)
    assert_rows(
        ranked_df.groupBy("g").agg(
            *[exact_quantile("v", quantile) for quantile in quantiles]
        ),
        [(g, *np.quantile(values, quantiles).tolist()) for g, values in groups.items()],
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(
            spark.range(0, 15_000, 3).repartition(5), [], [F.desc("id")], "at"
        )
    assert collect_sorted_rows(numbered_df) == [
        (value, 4999 - value // 3) for value in range(0, 15_000, 3)
    ]


def test_encode_decode_round_trip(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_trips")
    categories_df = raw_df.select(
        "rate_type", "pu_location", "do_location", "payment_type"
    )
    codes_df = encoding.fit_codes(categories_df)
    decoded_df = encoding.decode(
        encoding.encode(categories_df, codes_df), codes_df, encoding.FITTED_DOMAINS
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(categories_df)


def test_normalize_names_does_not_trim_and_rejects_collisions(spark):
    assert cleaning.normalize_names(spark.range(1).toDF(" PU Location")).columns == [
        "_pu_location"
    ]
    with pytest.raises(SchemaError, match="tip_amount"):
        cleaning.normalize_names(table(spark, "`Tip Amount` int, tip_amount int", []))


def test_repair_signs_changes_only_floating_point_columns(spark):
    df = table(
        spark, "`a.b` double, c float, d int, e string", [(-1.5, -2.0, -3, "-4")]
    )
    assert collect_sorted_rows(cleaning.repair_signs(df)) == [(1.5, 2.0, -3, "-4")]


def test_nan_to_null_preserves_column_types(spark):
    df = table(spark, "a double, b float", [(float("nan"), float("nan"))])
    assert collect_sorted_rows(cleaning.nan_to_null(df)) == [(None, None)]
    assert cleaning.nan_to_null(df).dtypes == df.dtypes


def test_drop_columns_strict_raises_on_missing_column(spark):
    with pytest.raises(SchemaError, match="surcharge"):
        cleaning.drop_columns_strict(spark.range(1), "surcharge")


def test_indicator_names_avoid_collisions():
    names = indicators.indicator_names(
        "vendor", ["", "A", "Extra", "a", "vendor_a"], ["extra"]
    )
    assert names == ["vendor_", "A", "vendor_Extra", "vendor_a", "vendor_vendor_a"]


def test_indicator_values_supports_high_cardinality(spark):
    assert indicators.indicator_values(spark.range(1001), "id") == list(range(1001))


def test_hot_key_replication_is_proportional_to_frequency(spark):
    key = F.when(F.col("id") % 10 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(100_000).select(key)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "250"}):
        replicated_df = HotKeys(facts_df, [["key"]]).copy(facts_df.distinct(), ["key"])
    assert collect_sorted_rows(
        replicated_df.groupBy("key").count().filter("count > 1")
    ) == [(0, 128)]


@pytest.mark.usefixtures("either_join")
def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    chain, star = range(600), range(1000, 1300)
    edges = [(n, n + 1) for n in chain[:-1]] + [(n, star[0]) for n in star]
    nodes_df = table(spark, "node long", [(n,) for n in (*chain, *star, -1, -2)])
    components = defaultdict(list)
    for node, label in collect_sorted_rows(
        connected_components(table(spark, "source long, target long", edges), nodes_df)
    ):
        components[label].append(node)
    assert sorted(components.values()) == [[-2], [-1], list(chain), list(star)]
