"""A Bloom filter of the stored records, persisted as a table so it can scale beyond one machine.

Each row is a block of eight 64-bit words, and a record sets one bit in every word of one block.
Building the filter is an aggregation by block, and testing a record is a single lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import any_of, fingerprint
from meterline.operators.cleaning import nan_to_null
from meterline.operators.joins import lookup_join
from meterline.schema import TRIP_COLUMNS
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_table

# Two bytes per record, which gives a false positive rate of about 1 in 1,000.
RECORDS_PER_BLOCK = 32
WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))


def bloom_filter_output(spark: SparkSession, path: str) -> VersionedOutput:
    return VersionedOutput(spark, path, ("blocks", "shape"))


def _hash_records(
    records: DataFrame, block_count: int, *passthrough_cols: str
) -> DataFrame:
    """Compute each record's hash (`code`) and Bloom filter block index (`block`)."""
    hashed = nan_to_null(records).select(
        *passthrough_cols, fingerprint(TRIP_COLUMNS).alias("code")
    )
    return hashed.withColumn("block", F.pmod("code", F.lit(block_count)))


def _bit_mask(record_hash: Column, word: str) -> Column:
    """Return the mask of the bit that a record's hash sets in one word of its block."""
    bit_index = F.pmod(
        F.xxhash64(record_hash, F.lit(WORD_COLUMNS.index(word))), 64
    ).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def save_bloom_filter(records: DataFrame, output: VersionedOutput) -> VersionedOutput:
    """Build a Bloom filter from raw records and save it to a `bloom_filter_output`.

    Only hashes are shuffled. Each block collects a few dozen, regardless of duplicate records.
    """

    def build_word(word: str) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            "codes", zero, lambda acc, x: acc.bitwiseOR(_bit_mask(x, word))
        )

    block_count = records.count() // RECORDS_PER_BLOCK + 1
    hashes = (
        _hash_records(records, block_count)
        .groupBy("block")
        .agg(F.collect_set("code").alias("codes"))
    )
    blocks = hashes.select(
        "block", *[build_word(word).alias(word) for word in WORD_COLUMNS]
    )
    shape = output.spark.range(1, numPartitions=1).select(
        F.lit(block_count).alias("block_count")
    )
    return output.save(blocks, shape)


def probe_bloom_filter(arrivals: DataFrame, bloom_filter: VersionedOutput) -> DataFrame:
    """Flag each arrival that may be in a saved Bloom filter. There are no false negatives."""
    hashed = _hash_records(
        arrivals, bloom_filter.read("shape").first()["block_count"], "arrival_id"
    )
    lookup_cols = {"block": {word: word for word in WORD_COLUMNS}}
    probed = lookup_join(hashed, bloom_filter.read("blocks"), "block", lookup_cols)
    unset = [
        F.zeroifnull(word).bitwiseAND(_bit_mask(F.col("code"), word)) == 0
        for word in WORD_COLUMNS
    ]
    return probed.select("arrival_id", (~any_of(unset)).alias("maybe_stored"))


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe a Bloom filter of the raw trips with the arrivals, so few need an exact check."""
    output = bloom_filter_output(spark, new_scratch_path(spark, "seen"))
    bloom_filter = save_bloom_filter(read_table(spark, data_dir, "raw_trips"), output)
    return probe_bloom_filter(
        read_table(spark, data_dir, "trip_arrivals"), bloom_filter
    )
