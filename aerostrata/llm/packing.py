"""Pack documents into training sequences using best-fit bin packing, in bulk-synchronous rounds.

Each round range-sorts the pending chunks together with the gaps (remaining capacity) of the open sequences, largest
first. Assignment then reduces to bracket matching: a gap opens a bracket and a chunk closes one, which matches each
chunk to the smallest gap that fits it and is not taken by an earlier chunk. Brackets match within their nesting
level, so levels are processed in parallel, and no level has more than two rows per size. Each gap then shrinks by
the size of its assigned chunks. New sequences are opened only when the longest pending chunks provably need them,
which saves the short chunks for filling gaps exactly.

Each round shuffles only keys and sizes, and collects one count per size and sorted partition to the driver.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerostrata.llm.batches import lengths_to_offsets, ship_library, split_batch, spread
from aerostrata.llm.rows import pack_row, unpack_row
from aerostrata.llm.tokenizing import DocumentEncoder, ids_as_bytes
from aerostrata.sources.scratch import Staged, materialize

MAX_SEQUENCE_LENGTH = 2048
# A round opens sequences for chunks above this fraction of the longest. Higher values pack tighter in more rounds.
_LEADING_SHARE = 0.75
# monotonically_increasing_id stores the partition id above this many low-order bits.
_ROW_BITS = 33


def tokenize_and_chunk(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text`` into chunks of at most ``capacity`` token ids.

    Each chunk has a ``doc_id``, an index ``piece``, a ``start`` offset in the document, a ``length``, and ``ids``
    as little-endian unsigned 32-bit integers. Only documents longer than ``capacity`` are split, and only their
    first chunk can be shorter. Null and empty texts produce just the end token. Null ids and duplicate rows are
    treated like any other document. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    ship_library(documents.sparkSession)
    chunk_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType(documents.select("doc_id").schema.fields + chunk_schema.fields)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in split_batch(batch, 1)
        ):
            ids, offsets = encoder.encode(sub_batch[1])
            counts = -(-np.diff(offsets) // capacity)
            doc_index = np.repeat(np.arange(len(sub_batch)), counts)
            chunk_index = spread(np.zeros_like(counts), counts)
            lengths = np.where(
                chunk_index == 0,
                (np.diff(offsets)[doc_index] - 1) % capacity + 1,
                capacity,
            )
            chunk_offsets = lengths_to_offsets(lengths)
            columns = [
                chunk_index.astype(np.int32),
                chunk_offsets[:-1] - offsets[doc_index],
                lengths,
                ids_as_bytes(ids, chunk_offsets),
            ]
            yield pa.record_batch(
                [sub_batch[0].take(doc_index), *columns], schema.names
            )

    return documents.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


def pack_best_fit(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Pack rows by ``length``, adding a zero-based ``sequence_id`` and a contiguous ``offset`` within the sequence.

    No sequence exceeds ``capacity``, and a longer row raises ValueError. Rows with null or zero length get nulls.
    Rows of equal length are assigned in input order, and duplicates are packed separately. Other columns pass
    through unless their names collide with the new ones. Empty input returns an empty DataFrame.
    """
    keyed = chunks.select(
        pack_row(),
        F.monotonically_increasing_id().alias("key"),
        F.col("length").cast("long"),
    )
    staged = Staged(keyed, {"longest": F.max("length")})
    if (staged.metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"a piece of length {staged.metrics['longest']} exceeds the capacity of {capacity}"
        )
    null_assignments = (
        F.lit(None).cast("array<struct<key: long, size: long>>").alias("taken")
    )
    pending = staged.rows.select(
        F.lit(False).alias("is_gap"),
        "key",
        F.col("length").alias("size"),
        null_assignments,
    )
    states = [_range_partition_and_rank(pending)]
    n_sequences = 0
    while not (runs := _collect_active_runs(states[-1])).empty:
        new_sequence_ids = range(
            n_sequences, n_sequences + compute_min_new_sequences(runs, capacity)
        )
        states.append(
            _range_partition_and_rank(
                _assign_chunks_to_gaps(
                    _with_nesting_levels(states[-1], runs, new_sequence_ids, capacity)
                )
            )
        )
        n_sequences = new_sequence_ids.stop

    cumulative_size = F.sum("size").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "key")
    )
    assignments = (
        functools.reduce(DataFrame.unionByName, states)
        .select(F.col("key").alias("sequence_id"), F.inline("taken"))
        .select("key", "sequence_id", (cumulative_size - F.col("size")).alias("offset"))
    )
    return unpack_row(
        staged.rows.join(assignments, "key", "left"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated ``ids`` and ``pieces`` (doc_id, offset, length)."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


def _range_partition_and_rank(state: DataFrame) -> DataFrame:
    """Materialize sorted chunks and gaps, ranked per partition. Including the key avoids skew on common sizes."""
    order = F.desc("size"), F.desc("is_gap"), F.col("key")
    ranked = state.repartitionByRange(*order).sortWithinPartitions(*order)
    ranked = ranked.withColumn("rank", F.monotonically_increasing_id())
    return materialize(ranked).withColumn("block", F.shiftright("rank", _ROW_BITS))


def _collect_active_runs(state: DataFrame) -> pd.DataFrame:
    """Collect each partition's runs of equal (size, is_gap) in sort order, excluding gaps that fit no pending chunk."""
    run_counts = (
        state.where("size > 0")
        .groupBy("block", "size", "is_gap")
        .agg(F.min("rank"), F.count("*"))
    )
    runs = pd.DataFrame(
        run_counts.collect(), columns=["block", "size", "is_gap", "first_rank", "rows"]
    )
    runs = runs.astype(np.int64).astype({"is_gap": bool})
    runs = runs[runs["size"] >= runs["size"][~runs.is_gap].min()]
    return runs.sort_values(["size", "is_gap", "block"], ascending=[False, False, True])


def compute_min_new_sequences(runs: pd.DataFrame, capacity: int) -> int:
    """Return a lower bound on the new sequences the longest pending chunks need, however existing gaps are used.

    For any size, the chunks at least that large must fit both by total length and by count.
    """
    runs = runs[
        runs["size"]
        > min(capacity / 2, _LEADING_SHARE * runs["size"][~runs.is_gap].max())
    ]
    sizes = np.arange(capacity + 1)
    gap_counts, chunk_counts = (
        np.bincount(subset["size"], subset.rows, capacity + 1).astype(np.int64)
        for subset in (runs[runs.is_gap], runs[~runs.is_gap])
    )
    lower_bound = -(
        -np.cumsum(((chunk_counts - gap_counts) * sizes)[::-1]).max() // capacity
    )
    chunk_sizes = np.flatnonzero(chunk_counts)
    min_size_per_class = chunk_sizes[
        np.unique(capacity // chunk_sizes, return_index=True)[1]
    ]
    for size in {*min_size_per_class, chunk_sizes[-1]}:
        n_unassigned = chunk_counts[size:].sum() - gap_counts @ (sizes // size)
        lower_bound = max(lower_bound, -(-n_unassigned // (capacity // size)))
    return max(0, int(lower_bound))


def _allocate_slots(runs: pd.DataFrame) -> np.ndarray:
    """Return this round's slots per gap: as many chunks as are guaranteed to fit, unless fewer cover all chunks."""
    pending = runs[~runs.is_gap]
    guaranteed_slots = np.where(runs.is_gap, runs["size"] // pending["size"].max(), 0)
    max_slots = 1
    while (
        max_slots < guaranteed_slots.max()
        and np.minimum(guaranteed_slots, max_slots) @ runs.rows < pending.rows.sum()
    ):
        max_slots *= 2
    return np.clip(guaranteed_slots, 1, max_slots)


def _with_nesting_levels(
    state: DataFrame, runs: pd.DataFrame, new_sequence_ids: range, capacity: int
) -> DataFrame:
    """Return one row per pending chunk and per gap slot, including new sequences, with its nesting ``level``."""
    spark = state.sparkSession
    empty_sequence = {"block": -1, "size": capacity, "is_gap": True}
    new_sequences = spark.range(new_sequence_ids.start, new_sequence_ids.stop).select(
        F.col("id").alias("key"),
        F.col("id").alias("rank"),
        *(F.lit(v).alias(name) for name, v in empty_sequence.items()),
    )
    runs = pd.concat(
        [
            pd.DataFrame(
                [
                    empty_sequence
                    | {
                        "first_rank": new_sequence_ids.start,
                        "rows": len(new_sequence_ids),
                    }
                ]
            ),
            runs,
        ]
    )
    slots = _allocate_slots(runs)
    runs = runs.assign(
        slots=slots,
        depth=lengths_to_offsets(
            np.where(runs.is_gap, slots, -1) * runs.rows.to_numpy()
        )[:-1],
    )
    # Safe to broadcast: at most two rows per size, plus one per partition.
    broadcast_runs = F.broadcast(
        spark.createDataFrame(pa.Table.from_pandas(runs, preserve_index=False))
    )
    preceding_slots = (F.col("rank") - F.col("first_rank")) * F.col("slots")
    level = F.col("depth") + F.when(
        F.col("is_gap"), preceding_slots + F.col("slot")
    ).otherwise(-preceding_slots)
    return (
        state.drop("taken")
        .unionByName(new_sequences)
        .join(broadcast_runs, ["block", "size", "is_gap"])
        .withColumn("slot", F.explode(F.sequence(F.lit(1), "slots")))
        .select("is_gap", "key", "size", "slot", level.alias("level"))
    )


def _assign_chunks_to_gaps(chunks_and_gaps: DataFrame) -> DataFrame:
    """Assign each chunk to the preceding gap on its level, and return the updated gaps and unassigned chunks."""
    is_gap, size = F.col("is_gap"), F.col("size")
    level_window = Window.partitionBy("level").orderBy(size.desc(), is_gap.desc())
    matched = chunks_and_gaps.withColumn(
        "successor", F.lag(F.when(is_gap, F.col("key"))).over(level_window)
    )
    is_assigned = ~is_gap & F.col("successor").isNotNull()
    return (
        matched.select(
            (is_gap | is_assigned).alias("is_gap"),
            F.when(is_assigned, F.col("successor"))
            .otherwise(F.col("key"))
            .alias("key"),
            F.when(is_assigned, -size).when(F.col("slot") == 1, size).alias("change"),
            F.when(is_assigned, F.struct("key", "size")).alias("piece"),
        )
        .groupBy("is_gap", "key")
        .agg(F.sum("change").alias("size"), F.collect_list("piece").alias("taken"))
    )
