"""Assign rows to shards with Maglev consistent hashing.

Each shard has a preference list over the slots of a prime-sized lookup table, defined by an offset and a step
hashed from its name. Shards claim their most preferred free slot round-robin, so their slot counts differ by at
most one, and adding or removing a shard remaps few of the others' slots (Eisenbud et al., NSDI 2016). A row's key
is hashed to a slot, and a broadcast join on the table gives its shard without a shuffle.
"""

import hashlib
import itertools
import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.rows import pack_row, unpack_row

TABLE_SIZE = 65_537
# Caps the broadcast size. 100 slots per shard keep shards balanced within 1%, so this supports 50,000 shards.
MAX_TABLE_SIZE = 5_000_000


def generate_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of ``shards``."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shards) == len(set(shards)) <= size:
        raise ValueError(f"there must be 1 to {size} shards, all named differently")
    table = [None] * size
    round_robin = itertools.cycle(
        [(shard, _iter_slot_preferences(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferences in itertools.islice(round_robin, size):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def _iter_slot_preferences(shard: str, size: int) -> Iterator[int]:
    """Iterate over slots in preference order. Each appears once because any step is coprime with a prime size."""
    quotient, offset = divmod(
        int.from_bytes(hashlib.sha256(shard.encode()).digest()), size
    )
    step = quotient % (size - 1) + 1
    return ((offset + rank * step) % size for rank in range(size))


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's ``key`` columns hash to, and that slot's ``shard``.

    Assignment depends only on the key, the set of shards and the table size; keep the size fixed when resharding.
    Equal keys, including those of duplicate rows, map to the same shard, and null is a valid key. Other columns
    pass through unchanged, except that ``slot`` and ``shard`` are overwritten. Empty input returns no rows.
    """
    shard_by_slot = F.from_json(
        F.lit(json.dumps(build_lookup_table(shards, table_size))), "array<string>"
    )
    lookup_table = df.sparkSession.range(1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(*key), F.lit(table_size)).cast("int")
    return unpack_row(
        df.select(pack_row(), slot.alias("slot")).join(
            F.broadcast(lookup_table), "slot"
        ),
        "slot",
        "shard",
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to the new directory ``path``. Large shards are split across files."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
