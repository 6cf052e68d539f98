"""Consistent sharding with a Maglev lookup table, using built-in Spark functions.

Each shard has its own preference order over the slots of a prime-sized table, and the shards claim
their next free slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts therefore
differ by at most one between shards, and adding or removing a shard reassigns few other slots. A
row is assigned to the shard that owns the slot its key hashes to.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

TABLE_SIZE = 65_537
# The lookup table is broadcast, so cap its size at about 50 MB.
MAX_TABLE_SIZE = 1 << 21


def compute_slot_owners(
    shards: Sequence[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard that owns each slot. The result is independent of the order of shards."""
    if not 0 < len(shards) == len(set(shards)) <= table_size:
        raise ValueError(
            "expected distinct shards, at least one and at most one per slot"
        )
    if table_size > MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(f"the table size must be a prime below {MAX_TABLE_SIZE}")
    round_robin = itertools.cycle(
        [(shard, _preferences(shard, table_size)) for shard in sorted(shards)]
    )
    shard_by_slot: dict[int, int] = {}
    for shard, preferences in itertools.islice(round_robin, table_size):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(table_size)]


def build_lookup_table(
    spark: SparkSession, shards: Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Build a DataFrame that maps each ``slot`` to its ``shard``."""
    slot_owners = split(
        lit(",".join(map(str, compute_slot_owners(shards, table_size)))), ","
    )
    return spark.range(1, numPartitions=1).select(
        posexplode(slot_owners.cast("array<int>")).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    The input is not shuffled. Rows with equal ``keys``, including null keys, go to the same shard,
    so choose high-cardinality keys to avoid skew.
    """
    lookup_df = build_lookup_table(df.sparkSession, shards, table_size)
    slot = pmod(xxhash64(*keys), lit(table_size)).cast("int")
    other_columns = [
        f"`{name.replace('`', '``')}`" for name in df.drop("slot", "shard").columns
    ]
    return (
        df.select(*other_columns, slot.alias("slot"))
        .join(broadcast(lookup_df), "slot")
        .select(*other_columns, "slot", "shard")
    )


def write_shards(
    df: DataFrame,
    output_dir: str,
    shards: Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write ``df`` to a new directory as Parquet partitioned by ``shard``, and read it back.

    Small shards are coalesced and large ones are split across tasks to keep file sizes even.
    """
    sharded_df = assign_shards(df, shards, keys, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _preferences(shard: int, table_size: int) -> Iterator[int]:
    """Yield all slots in the shard's preference order. With a prime size, any stride covers all."""
    shard_hash = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    shard_hash, offset = divmod(shard_hash, table_size)
    stride = shard_hash % (table_size - 1) + 1
    return ((offset + i * stride) % table_size for i in range(table_size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
