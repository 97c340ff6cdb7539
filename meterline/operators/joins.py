"""Null-safe and skew-aware join operators."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName, any_of, column, fingerprint, total
from meterline.schema import SchemaError
from meterline.session import get_shuffle_partitions

# Default maximum size of a broadcast table, and the config key that overrides it.
BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
BROADCAST_SETTING = "spark.meterline.broadcastBytes"

# Any key outside the 1000 most frequent accounts for less than 0.1% of the rows.
HOT_KEY_COUNT = 1000
HOT_KEY_SAMPLE_FRACTION = 0.01

# At or above this hot key share, scanning the fact table twice is cheaper than a full shuffle.
HOT_SHARE_THRESHOLD = 0.75

# Salts are hash-partitioned, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 4
MAX_SALTS = 32_768
SALT_COLUMN = "_salt"

_ROW_OVERHEAD_BYTES = 32
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")
_EXACT_TYPES = ("string", "int", "bigint", "date", "timestamp_ntz")


def can_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether the session allows broadcasts and the size is within the threshold."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return size_in_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(BROADCAST_THRESHOLD_BYTES))
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's broadcast size in bytes."""
    var_width_cols = [
        column(name)
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    lengths = [
        F.coalesce(F.octet_length(col.cast("string")), F.lit(0))
        for col in var_width_cols
    ]
    return total(
        [F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long"), *lengths]
    )


def is_small(df: DataFrame) -> bool:
    """Estimate the size of `df` and return whether it can be broadcast."""
    if not can_broadcast(df.sparkSession, 0):
        return False
    return can_broadcast(
        df.sparkSession, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    )


def require_unique(df: DataFrame, key: Sequence[str], description: str) -> None:
    """Raise `SchemaError` on duplicate keys, which would fan out rows in a lookup join."""
    duplicate = df.groupBy(*key).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise SchemaError(
            f"{description} must be unique, but found {duplicate.asDict()}"
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, key, how)`, but with null-safe key equality."""
    right_aliases = {name: f"_right_{index}" for index, name in enumerate(key)}
    conditions = [
        column(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {n: F.coalesce(column(n), alias) for n, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `left` with no null-safe key match in `right`."""
    return null_safe_join(left, right.select(*map(column, key)), key, "left_anti")


def prefilter_by_batch_keys(
    df: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose key is in `batch`, or all rows if the batch is large.

    This avoids shuffling an entire large table when joining it with a small batch.
    """
    key_hashes = batch.select(fingerprint(key).alias("_wanted"))
    if not is_small(key_hashes):
        return df
    return df.join(
        F.broadcast(key_hashes), fingerprint(key) == F.col("_wanted"), "left_semi"
    )


class HotKeys:
    """Detects the most frequent values of one or more join keys and salts joins on them.

    Hot keys are detected by sampling, which affects a join's partitioning but never its result.
    `share` is the fraction of sampled values that are hot. Values are identified by hash, so a
    key must have the same data types in every call.
    """

    def __init__(
        self, facts: DataFrame, keys: Sequence[Sequence[ColumnOrName]]
    ) -> None:
        hashes = F.explode(F.array(*map(fingerprint, keys))).alias("value")
        # The rollup adds a grand total row, which has a null value and sorts first.
        counts = (
            facts.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
            .select(hashes)
            .rollup("value")
            .count()
        )
        top_counts = dict(
            counts.orderBy(F.desc("count"), "value").take(HOT_KEY_COUNT + 1)
        )
        sample_size = top_counts.pop(None, 1)
        self.share = sum(top_counts.values()) / sample_size
        self._fingerprints = list(top_counts)
        # Allocate salts in proportion to each key's frequency, rounded up to a power of two.
        total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
        self._by_salts = defaultdict(list)
        for key_hash, count in top_counts.items():
            # A single occurrence in the sample is not evidence of skew.
            if (num_salts := total_salts * (count - 1) / sample_size) > 1:
                self._by_salts[
                    min(2 ** math.ceil(math.log2(num_salts)), MAX_SALTS)
                ].append(key_hash)

    def spread(self, facts: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
        """Add a `SALT_COLUMN` that distributes each hot key's rows, including identical rows."""
        # Salts must be deterministic across task retries. That rules out random numbers, and also
        # doubles, which may be sums whose last digits depend on the summation order.
        stable_cols = [
            column(name) for name, dtype in facts.dtypes if dtype in _EXACT_TYPES
        ]
        salt = F.pmod(F.hash(F.spark_partition_id(), *stable_cols), self._salts(key))
        return facts.withColumn(SALT_COLUMN, salt)

    def copy(self, df: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
        """Add a `SALT_COLUMN`, replicating each hot key's rows once per salt value."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts(key) - 1))
        )

    def is_hot(self, key: Sequence[ColumnOrName]) -> Column:
        return fingerprint(key).isin(self._fingerprints)

    def _salts(self, key: Sequence[ColumnOrName]) -> Column:
        tiers = [
            F.when(fingerprint(key).isin(hashes), n)
            for n, hashes in self._by_salts.items()
        ]
        return F.coalesce(*tiers, F.lit(1))


def skew_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting keys that are skewed on either or both sides."""
    hot_left = HotKeys(left, [key])
    hot_right = HotKeys(right, [key])
    left = hot_left.spread(left, key).withColumnRenamed(SALT_COLUMN, "_left_salt")
    right = hot_left.copy(right, key).withColumnRenamed(SALT_COLUMN, "_left_salt")
    salt_cols = ["_left_salt", SALT_COLUMN]
    return (
        hot_right.copy(left, key)
        .join(hot_right.spread(right, key), [*key, *salt_cols])
        .drop(*salt_cols)
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    output_cols: Mapping[str, Mapping[str, str]],
    *,
    within: Sequence[str] = (),
    small: bool | None = None,
    skewed_like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add lookup columns to a fact table using null-safe left joins.

    `output_cols` maps each foreign key column in `facts` to the columns to fetch for it, as
    {lookup column: output column}. `within` lists additional join keys present on both sides.
    A fact row that matches several lookup rows is returned once per match.

    A small lookup table is broadcast to avoid shuffling the facts; pass `small` to skip the size
    check. Otherwise the join is salted using the `HotKeys` of `facts`, or of `skewed_like`, a
    DataFrame with the same hot keys that is cheaper to sample. If most fact rows have only hot
    keys (most trips run between a few zones), those rows are broadcast-joined to the hot subset
    of the lookup table and only the rest are shuffled. Pass `hot` to reuse precomputed hot keys.
    """
    key_types = [lookup.schema[name].dataType for name in (*within, key)]
    fact_keys = {
        fact_col: [
            column(n).try_cast(dtype)
            for n, dtype in zip((*within, fact_col), key_types, strict=True)
        ]
        for fact_col in output_cols
    }

    def apply_lookups(
        df: DataFrame, lookup: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        for fact_col, aliases in output_cols.items():
            join_keys = [*within, fact_col]
            value_cols = [
                column(name).alias(new_name) for name, new_name in aliases.items()
            ]
            right = lookup.select(*within, column(key).alias(fact_col), *value_cols)
            if hot_keys is None:
                df = null_safe_join(df, F.broadcast(right), join_keys, "left")
            else:
                salted = hot_keys.spread(df, fact_keys[fact_col])
                replicated = hot_keys.copy(right, join_keys)
                df = null_safe_join(
                    salted, replicated, [*join_keys, SALT_COLUMN], "left"
                ).drop(SALT_COLUMN)
        return df

    if is_small(lookup) if small is None else small:
        return apply_lookups(facts, lookup)

    hot = hot or HotKeys(
        facts if skewed_like is None else skewed_like, list(fact_keys.values())
    )
    hot_lookup = lookup.filter(hot.is_hot((*within, key)))
    if hot.share < HOT_SHARE_THRESHOLD or not is_small(hot_lookup):
        return apply_lookups(facts, lookup, hot)
    has_cold_key = any_of(~hot.is_hot(key_cols) for key_cols in fact_keys.values())
    cold_joined = apply_lookups(facts.filter(has_cold_key), lookup, hot)
    return apply_lookups(facts.filter(~has_cold_key), hot_lookup).union(cold_joined)
