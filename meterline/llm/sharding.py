"""Shard assignment using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards take turns
claiming their next free slot (Eisenbud et al., "Maglev", 2016). This distributes slots evenly and
leaves most assignments unchanged when a shard is added or removed. Each row's key is hashed to a
slot, which is mapped to a shard with a broadcast join.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import column

# Limits the broadcast size to 2^22 slots of two integers each.
MAX_SLOTS = 4_194_304

ShardSpec = int | Sequence[int] | Mapping[int, float]


def lookup_table(shards: ShardSpec, slots: int = 65_537) -> list[int]:
    """Build the lookup table that maps each slot to a shard.

    `shards` is a shard count, a sequence of shard ids, or a mapping from id to positive weight;
    slots are allocated in proportion to weight. `slots` must be prime and should be at least 100
    times the number of shards. Keep it constant when the shards change.
    """
    if not isinstance(shards, Mapping):
        shards = dict.fromkeys(
            range(shards) if isinstance(shards, int) else shards, 1.0
        )
    if not shards or not all(weight > 0 for weight in shards.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    if not len(shards) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"slots must be a prime between the number of shards and {MAX_SLOTS}"
        )

    permutations = {shard: _slot_permutation(shard, slots) for shard in shards}
    shard_heap = sorted((0.5 / weight, shard, 0) for shard, weight in shards.items())
    slot_to_shard = [None] * slots
    for _ in range(slots):
        _, shard, num_assigned = shard_heap[0]
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot_to_shard[slot] is None)
        ] = shard
        heapq.heapreplace(
            shard_heap, ((num_assigned + 1.5) / shards[shard], shard, num_assigned + 1)
        )
    return slot_to_shard


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return a shard's slot order. Any stride visits each slot once because `slots` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    stride = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def assign_shards(
    df: DataFrame, shards: ShardSpec, *, key: str = "doc_id", slots: int = 65_537
) -> DataFrame:
    """Add or replace a `shard` column with each row's shard id, without a shuffle.

    The key is cast to a string before hashing, so 7 and "7" map to the same shard. Equal keys,
    including nulls, share a shard. All rows are preserved, including duplicates.
    """
    slot_to_shard = pa.array(lookup_table(shards, slots), pa.int32())
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": range(slots), "shard": slot_to_shard})
    )
    slot = F.pmod(F.xxhash64(column(key).cast("string")), F.lit(slots))
    input_columns = [column(name) for name in df.drop("shard").columns]
    # Wrap the row in a struct to avoid column name collisions in the join.
    wrapped_df = df.select(F.struct(*input_columns).alias("row"), slot.alias("slot"))
    return wrapped_df.join(F.broadcast(lookup_df), "slot", "left").select(
        "row.*", "shard"
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: ShardSpec,
    *,
    key: str = "doc_id",
    slots: int = 65_537,
) -> None:
    """Write the rows as Parquet to a new directory, partitioned by `shard`.

    The rebalance hint splits a shard skewed by a hot key across write tasks according to its size.
    """
    sharded_df = assign_shards(df, shards, key=key, slots=slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
