"""Detect near-duplicate documents with SimHash and an exact, tiled Hamming distance search.

Distinct fingerprints are sorted by popcount and split into tiles. Fingerprints within Hamming distance r have
popcounts within r of each other, so tile pairs outside that range are skipped; the rest are compared by XOR and
popcount. That alone would still be quadratic, so fingerprints are first hashed into pools of a fixed target size,
once per bit mask. The masks guarantee that any two fingerprints within the radius share at least one pool.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerostrata.llm.batches import as_bytes, map_column
from aerostrata.llm.components import LocalComponents, with_components
from aerostrata.llm.rows import pack_row, document_key, unpack_row
from aerostrata.sources.scratch import Staged, materialize

SHINGLE_WORDS = 3
RADIUS = 3
POOL_ROWS = 8192
TILE_ROWS = 2048
_SEED = 42
# Number of shingles hashed per batch.
_SHINGLE_BATCH_SIZE = 1 << 15
# Number of rows compared against a tile at once, sized so the result fits in the CPU cache.
_CHUNK_ROWS = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the word shingles.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), itertools.repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    pool_rows: int = POOL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id`` is the smallest
    id in the connected component. The result does not depend on ``pool_rows`` or ``tile_rows``.

    Null and empty texts have fingerprint zero, and long texts are not truncated. Duplicate rows and ids each
    produce an output row. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored. Empty input returns no rows.
    """
    fingerprints, clusters = _find_clusters(
        documents, shingle_words, radius, pool_rows, tile_rows
    )
    assignments = clusters.join(_select_cluster_representatives(clusters), "root")
    return fingerprints.join(
        assignments.select("node", F.col("document.doc_id").alias("component_id")),
        "node",
    ).select("document.doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``cluster_by_simhash`` cluster, preserving all columns."""
    _, clusters = _find_clusters(documents, shingle_words, radius, POOL_ROWS, TILE_ROWS)
    representatives = _select_cluster_representatives(clusters)
    # Match the join key types exactly so the join reuses the window's partitioning.
    keyed = documents.select(
        document_key()
        .cast(representatives.schema["document"].dataType)
        .alias("document"),
        pack_row(),
    )
    # Spark also applies this limit before the shuffle, so each task shuffles only one copy of a duplicated row.
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return unpack_row(
        keyed.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(representatives, "document")
    )


def _find_clusters(
    documents: DataFrame,
    shingle_words: int,
    radius: int,
    pool_rows: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints (``node``), and the distinct ones with their ``first`` document and ``root``."""
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError(
            "a shingle needs a word, and the radius must lie between 0 and 63"
        )

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [fingerprint(text, shingle_words) for text in as_bytes(texts).to_pylist()]
        ]

    keyed = documents.select(document_key(), "text")
    fingerprints = materialize(
        map_column(keyed, "text", compute_fingerprints, "node long", keep_source=False)
    )
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("nameless"), "document")
    with Staged(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    ) as distinct:
        num_pools = max(1, math.ceil(distinct.row_count / pool_rows))
        edges = link_fingerprints(
            distinct.rows.select("node"), radius, num_pools, tile_rows
        )
        return fingerprints, materialize(with_components(distinct.rows, edges))


def _select_cluster_representatives(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("root").agg(
        F.min("first").getField("document").alias("document")
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, num_pools: int, tile_rows: int
) -> DataFrame:
    """Return edges (node, other) giving distinct ``node`` values the same components as all pairs within ``radius``."""
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in build_covering_masks(radius, num_pools))
    )
    pool_index = F.pmod(
        F.xxhash64(F.col("node").bitwiseAND(F.col("mask"))), F.lit(num_pools)
    )
    pooled = fingerprints.select(
        "node", F.posexplode(masks).alias("deal", "mask")
    ).select(
        "node",
        (F.col("deal").cast("long") * num_pools + pool_index).alias("pool"),
        F.bit_count("node").alias("ones"),
    )

    # A pool has at most 65 distinct popcounts. Cumulative row counts give each one's offsets in the sorted pool.
    popcount_window = Window.partitionBy("pool").orderBy("ones")
    frame_ends = {"before": -1, "first_partner": -radius - 1, "partners_end": radius}
    offsets = pooled.groupBy("pool", "ones").count()
    offsets = offsets.withColumns(
        {
            name: F.zeroifnull(
                F.sum("count").over(
                    popcount_window.rangeBetween(Window.unboundedPreceding, end)
                )
            )
            for name, end in frame_ends.items()
        }
    )
    tile = F.floor(
        (F.col("before") + F.pmod(F.xxhash64("node"), F.col("count"))) / tile_rows
    )
    candidate_tiles = F.sequence(
        F.floor(F.col("first_partner") / tile_rows),
        F.floor((F.col("partners_end") - 1) / tile_rows),
    )
    tile_pairs = (
        pooled.join(offsets, ["pool", "ones"])
        .select(
            "node",
            "pool",
            tile.alias("tile"),
            F.explode(candidate_tiles).alias("partner"),
        )
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .drop("partner")
    )

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, radius)

    return tile_pairs.groupBy("pool", "low", "high").applyInArrow(
        compare_tile_pair, "node long, other long"
    )


def build_covering_masks(radius: int, num_pools: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    The bits are split into blocks, and each mask omits ``radius`` blocks. More blocks produce more and wider
    masks, so use the fewest blocks that leave enough bits to distinguish ``num_pools`` pools.
    """
    num_blocks = next(
        (
            n
            for n in range(radius + 1, 64)
            if 64 - radius * math.ceil(64 / n) >= math.log2(num_pools)
        ),
        64,
    )
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in itertools.combinations(blocks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compare_tiles(table: pa.Table, radius: int) -> pa.Table:
    """Compare two tiles and return an edge from each non-root fingerprint to its local component root."""
    table = table.take(
        np.argsort(
            np.bitwise_count(table["node"].to_numpy().view(np.uint64)), kind="stable"
        )
    )
    nodes = table["node"].to_numpy()
    tile_ids = table["tile"].to_numpy()
    low_indices, high_indices = (
        np.flatnonzero(tile_ids == table[side][0].as_py()) for side in ("low", "high")
    )
    bits = nodes.view(np.uint64)
    popcounts = np.bitwise_count(bits).astype(np.int64)
    high_bits = bits[high_indices]
    high_popcounts = popcounts[high_indices]
    is_same_tile = table["low"][0] == table["high"][0]
    components = LocalComponents(len(nodes))
    for chunk_start in range(0, len(low_indices), _CHUNK_ROWS):
        chunk = low_indices[chunk_start : chunk_start + _CHUNK_ROWS]
        start, end = np.searchsorted(
            high_popcounts,
            [popcounts[chunk[0]] - radius, popcounts[chunk[-1]] + radius + 1],
        )
        start = chunk_start if is_same_tile else start
        matches = np.flatnonzero(
            np.bitwise_count(bits[chunk, None] ^ high_bits[start:end]) <= radius
        )
        components.link(
            chunk[matches // (end - start)],
            high_indices[start + matches % (end - start)],
        )
    return pa.table({"node": nodes, "other": nodes[components.roots]}).filter(
        nodes != nodes[components.roots]
    )
