"""Detect near-duplicate embeddings with an exact range join over unit vectors.

A cosine similarity of at least t is a distance of at most r = sqrt(2 - 2t). Each vector's primary cell is that of
its nearest pivot, and it is replicated to another cell only if the triangle inequality allows a neighbour there.
Cells are then joined independently, with large cells split into several tile pairs. No matching pair is missed.
How much is pruned depends on the data: well-separated clusters need few replicas, while uniformly distributed
high-dimensional vectors are replicated to most cells.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.batches import map_column, lengths_to_offsets
from aerostrata.llm.components import LocalComponents, with_components
from aerostrata.llm.rows import pack_row, unpack_row
from aerostrata.llm.sampling import sample_by_hash
from aerostrata.sources.scratch import Staged, materialize

# Capped because every task holds all pivots. Beyond the cap, cells grow and are split into tiles.
MAX_PIVOTS = 2048
# Rows per matrix multiplication.
_CHUNK_ROWS = 512
# Widen bounds by this much so that rounding errors never exclude a matching pair.
_DISTANCE_TOLERANCE = 1e-3


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    cell_rows: int = 4096,
    tile_rows: int = 8192,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id`` and ``embedding``.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    ``component_id`` is the smallest id in the row's connected component, and the row with that id is kept. There is
    one pivot per ``cell_rows`` distinct vectors, and a task holds two tiles of about ``tile_rows`` rows at a time.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked, nor are vectors of
    different lengths. Duplicate rows count as separate vectors linked to each other. ``component_id`` is null only
    if every id in the component is null. Other columns pass through unless their names collide with the new ones.
    Empty input returns an empty DataFrame.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must lie between -1 and 1, not {min_cosine}")
    vector = F.col("embedding")
    distinct_vectors = (
        embeddings.filter(_is_valid_vector(vector))
        .groupBy(vector.alias("vector"))
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    vectors = Staged(distinct_vectors)
    pivots = _sample_pivots(
        vectors, min(MAX_PIVOTS, math.ceil(vectors.row_count / cell_rows))
    )
    radius = math.sqrt(2 - 2 * min_cosine) + _DISTANCE_TOLERANCE
    cell_assignments = map_column(
        vectors.rows.drop("first_id"),
        "vector",
        lambda batch: assign_cells(batch, pivots, radius),
        "cells array<int>",
    )

    def join_tiles(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, min_cosine)

    with Staged(cell_assignments) as staged:
        tile_pairs = _assign_tile_pairs(staged.rows, tile_rows).groupBy(
            "cell", "length", "host", "guest"
        )
        edges = materialize(
            tile_pairs.applyInArrow(join_tiles, "node long, other long, n_links long")
        )
    nodes = with_components(
        vectors.rows.select("node", "first_id"), edges.drop("n_links")
    )
    min_ids = nodes.groupBy("root").agg(F.min("first_id").alias("smallest"))
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("degree"))
    clustered = vectors.rows.join(nodes.join(min_ids, "root"), "node").join(
        degrees, "node", "left"
    )

    vec_id = F.col("row.vec_id").cast("long")
    component_id = F.coalesce("smallest", vec_id)
    return unpack_row(
        embeddings.select(pack_row()).join(
            clustered, F.col("row.embedding") == F.col("vector"), "left"
        ),
        n_links=F.zeroifnull("degree") + F.zeroifnull(F.col("copies") - 1),
        component_id=component_id,
        kept=vec_id.eqNullSafe(component_id),
    )


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _sample_pivots(vectors: Staged, count: int) -> np.ndarray:
    """Sample pivots by hash, so that dense regions get more pivots."""
    sample = sample_by_hash(
        vectors.rows.select("vector"), "vector", count, vectors.row_count
    ).collect()
    return _l2_normalise(
        _to_scaled_matrix(
            pa.array([row.vector for row in sample], pa.list_(pa.float64()))
        )
    )


def _to_scaled_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Return vectors as zero-padded rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))[1]
    )


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_pivot_distances(
    unit_vectors: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors[:, : pivots.shape[1]] @ pivots.T, 0))


def assign_cells(
    vectors: pa.Array, pivots: np.ndarray, radius: float
) -> list[pa.Array]:
    """Return each vector's primary cell, followed by the cells it must be replicated to."""
    chunks = []
    for start in range(0, len(vectors), _CHUNK_ROWS):
        distances = _compute_pivot_distances(
            _l2_normalise(
                _to_scaled_matrix(vectors.slice(start, _CHUNK_ROWS), pivots.shape[1])
            ),
            pivots,
        )
        primary = distances.argmin(axis=1, keepdims=True)
        min_distance = distances.min(axis=1, keepdims=True)
        cells = np.broadcast_to(np.arange(len(pivots)), distances.shape)
        # For neighbours x, y with nearest pivots p, q: d(x, q) <= r + d(y, q) <= r + d(y, p) <= 2r + d(x, p).
        replica_mask = distances <= min_distance + 2 * radius
        # The segment from x to y must also cross the hyperplane bisecting the two pivots.
        replica_mask &= distances**2 - min_distance**2 <= 2 * radius * (
            _compute_pivot_distances(pivots[primary[:, 0]], pivots)
            + _DISTANCE_TOLERANCE
        )
        # Replicate in only one direction per cell pair, alternating by parity to balance replicas across cells.
        replica_mask &= (cells != primary) & (
            (cells < primary) == ((cells + primary) % 2 == 0)
        )
        cell_mask = np.hstack([np.ones_like(primary, bool), replica_mask])
        chunks.append(
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(cell_mask.sum(axis=1)),
                np.hstack([primary, cells])[cell_mask],
            )
        )
    return [pa.concat_arrays(chunks)]


def _assign_tile_pairs(cell_assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Pair each primary tile of a cell with itself, with later primary tiles, and with the cell's replica tiles."""
    members = cell_assignments.select(
        "node", "copies", "vector", F.posexplode("cells").alias("place", "cell")
    )
    is_primary = F.col("place") == 0
    # Safe to broadcast: at most MAX_PIVOTS rows.
    tile_counts = members.groupBy("cell").agg(
        F.ceil(F.count_if(is_primary) / tile_rows).alias("resident_tiles"),
        F.ceil(F.count_if(~is_primary) / tile_rows).alias("visitor_tiles"),
    )
    n_primary_tiles = F.col("resident_tiles")
    n_replica_tiles = F.col("visitor_tiles")
    node_hash = F.xxhash64("node")
    tile = F.when(is_primary, F.pmod(node_hash, n_primary_tiles)).otherwise(
        n_primary_tiles + F.pmod(node_hash, n_replica_tiles)
    )
    paired_tiles = F.sequence(
        F.lit(0),
        F.when(is_primary, n_primary_tiles + n_replica_tiles).otherwise(n_primary_tiles)
        - 1,
    )
    return (
        members.join(F.broadcast(tile_counts.filter(n_primary_tiles > 0)), "cell")
        .select(
            "cell",
            "node",
            "copies",
            "vector",
            tile.alias("tile"),
            F.explode(paired_tiles).alias("partner"),
        )
        .withColumns(
            {
                "length": F.size("vector"),
                "host": F.least("tile", "partner"),
                "guest": F.greatest("tile", "partner"),
            }
        )
        .drop("partner")
    )


def _compare_tiles(table: pa.Table, min_cosine: float) -> pa.Table:
    """Compare two tiles and return one row per linked vector, with its link count and local component root."""
    nodes, copies, tile = (
        table[name].to_numpy() for name in ("node", "copies", "tile")
    )
    left_indices, right_indices = (
        np.flatnonzero(tile == table[side][0].as_py()) for side in ("host", "guest")
    )
    is_self_join = table["host"][0] == table["guest"][0]
    matrix = _to_scaled_matrix(table["vector"].combine_chunks())
    squared_norms = (matrix**2).sum(axis=1)
    normalised_f32 = _l2_normalise(matrix).astype(np.float32)
    right_f32 = normalised_f32[right_indices].T
    components = LocalComponents(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for start in range(0, len(left_indices), _CHUNK_ROWS):
        left = left_indices[start : start + _CHUNK_ROWS]
        right_start = start if is_self_join else 0
        is_candidate = (
            normalised_f32[left] @ right_f32[:, right_start:]
            >= min_cosine - _DISTANCE_TOLERANCE
        )
        left = left[is_candidate.any(axis=1)]
        right = right_indices[right_start:][is_candidate.any(axis=0)]
        is_match = (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            >= min_cosine
        )
        if is_self_join:
            is_match &= left[:, None] < right
        n_links[left] += is_match @ copies[right]
        n_links[right] += copies[left] @ is_match
        left_matches, right_matches = np.nonzero(is_match)
        components.link(left[left_matches], right[right_matches])
    return pa.table(
        {"node": nodes, "other": nodes[components.roots], "n_links": n_links}
    ).filter(n_links > 0)
