"""Exact substring deduplication using a content-partitioned suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *bucket* is its minimizer, the smallest hash of the
n-grams inside it, so identical windows share a bucket and consecutive windows usually do. A *segment* is a run of
consecutive windows in the same bucket.

1. Count segments per bucket without shuffling any text. A window that is alone in its bucket has no duplicates.
2. Shuffle the text of the remaining segments by bucket. Each task sorts its suffixes and uses the
   longest-previous-factor array to find the windows that occur earlier.
3. Return only the retained windows, so a passage produces one result regardless of how many copies it has.

Skewed buckets that are too large for one task are distributed across all tasks by a 128-bit digest of each window,
and identical windows are pre-aggregated before that shuffle.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.batches import (
    as_bytes,
    flatten_bytes,
    map_column,
    lengths_to_offsets,
    find_run_starts,
    spread,
)
from aerostrata.llm.rows import (
    pack_row,
    pack_row_without_text,
    document_key,
    unpack_row,
)
from aerostrata.llm.suffix_array import longest_previous_factors, sort_suffixes
from aerostrata.sources.scratch import materialize

MIN_BYTES = 200
BUCKET_WINDOWS = 1 << 17
# N-grams of this length rarely repeat by chance. Must be a power of two.
_HASHED_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Chunk size for hashing, and approximate batch size for suffix sorting.
_CHUNK_BYTES = 1 << 16


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Add ``repeats`` to rows of ``doc_id`` and ``text``: the maximal (start, end) UTF-8 byte ranges to remove.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also starts earlier, ordered by id and
    position, in the same or another document. If ``keep_first`` is false, the first occurrence is removed too.
    Matches never span documents. ``bucket_windows`` caps the size of a bucket that a task sorts at once and does
    not affect the result.

    Null and short texts have no repeats, and long texts are not truncated. Null ids sort first, and ties on id are
    broken by text hash. Rows with the same id and text are duplicates of each other, but neither counts as earlier.
    Other columns pass through, except that ``repeats`` is overwritten. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    keyed = documents.select(document_key(), pack_row())
    candidates = _find_candidate_segments(documents, min_bytes, bucket_windows)
    segments = _with_segment_content(keyed, candidates, min_bytes)
    retained = _find_retained_windows_by_suffix_array(
        segments.filter("NOT crowded"), min_bytes, keep_first
    ).unionByName(
        _find_retained_windows_by_digest(
            segments.filter("crowded"), min_bytes, keep_first
        )
    )
    changes = candidates.select("document", F.inline("segments")).withColumn(
        "sign", F.lit(1)
    )
    changes = changes.unionByName(
        retained.withColumn("sign", F.lit(-1)), allowMissingColumns=True
    )
    repeats = map_column(
        changes.groupBy("document").agg(
            F.collect_list(F.struct("start", "windows", "sign")).alias("changes")
        ),
        "changes",
        lambda batch: [_compute_removal_ranges(batch, min_bytes)],
        "repeats array<struct<start: int, end: int>>",
        keep_source=False,
    )
    # Taking the id from the join key lets this join reuse the text shuffle from _with_segment_content.
    return unpack_row(
        keyed.join(repeats, "document", "left"),
        doc_id=F.col("document.doc_id"),
        repeats=F.coalesce("repeats", F.array()),
    )


def extract_retained_bytes(text: Column, repeats: Column) -> Column:
    """Return the bytes of ``text`` outside ``repeats``, which may split a character. Null text is treated as empty."""
    content = F.coalesce(text, F.lit("")).cast("binary")
    starts = F.concat(F.array(F.lit(0)), repeats.getField("end"))
    ends = F.concat(repeats.getField("start"), F.array(F.length(content)))

    def concat_retained_ranges(data: Column) -> Column:
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    return F.transform(F.array(content), concat_retained_ranges)[0]


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True
) -> DataFrame:
    """Remove the ranges found by ``find_repeats`` from ``text``, preserving all rows and columns.

    Partially covered characters are removed entirely. Null text stays null, and fully duplicated text becomes empty.
    """
    marked = find_repeats(
        documents.select("doc_id", "text", pack_row_without_text()),
        min_bytes,
        keep_first,
    )
    marked = marked.select("row", F.struct("text", "repeats").alias("marked"))
    return unpack_row(
        map_column(
            marked, "marked", _remove_byte_ranges, "text string", keep_source=False
        ),
        "text",
    )


def _remove_byte_ranges(marked: pa.StructArray) -> list[pa.Array]:
    texts, repeats = marked.flatten()
    has_repeats = pc.greater(pc.list_value_length(repeats), 0)
    deduplicated = []
    for text, ranges in zip(
        as_bytes(texts.filter(has_repeats)).to_pylist(),
        repeats.filter(has_repeats).to_pylist(),
    ):
        bounds = [
            0,
            *(bound for repeat in ranges for bound in (repeat["start"], repeat["end"])),
            len(text),
        ]
        deduplicated.append(
            "".join(
                text[a:b].decode(errors="ignore")
                for a, b in zip(bounds[::2], bounds[1::2])
            )
        )
    return [
        pc.replace_with_mask(texts, has_repeats, pa.array(deduplicated, texts.type))
    ]


def _find_candidate_segments(
    documents: DataFrame, min_bytes: int, bucket_windows: int
) -> DataFrame:
    """Return each document's ``segments`` that may contain duplicate windows."""
    schema = "segments array<struct<bucket: long, start: int, windows: int, recurs: boolean>>"
    keyed = documents.select(document_key(), "text")
    segmented = map_column(
        keyed,
        "text",
        lambda texts: [list_segments(texts, min_bytes)],
        schema,
        keep_source=False,
    )
    segments = materialize(segmented).select("document", F.inline("segments"))
    candidate_buckets = (
        segments.groupBy("bucket")
        .agg(
            F.sum(F.col("recurs").cast("int") + 1).alias("uses"),
            F.sum("windows").alias("size"),
        )
        .filter("uses > 1")
        .select("bucket", (F.col("size") > bucket_windows).alias("crowded"))
    )
    return materialize(
        segments.join(candidate_buckets, "bucket")
        .groupBy("document", "bucket", "start", "windows", "crowded")
        .agg(F.count("*").alias("copies"))
        .groupBy("document")
        .agg(
            F.collect_list(
                F.struct("bucket", "start", "windows", "crowded", "copies")
            ).alias("segments")
        )
    )


def list_segments(texts: pa.Array, min_bytes: int) -> pa.Array:
    """Split each text into segments. ``recurs`` flags a repeated minimizer, meaning the segment may repeat itself."""
    data, offsets = flatten_bytes(texts)
    chunk_results = [
        (
            np.empty(0, np.uint64),
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, bool),
        )
    ]
    # Also split runs at the start of each text and after the start of its last window.
    boundaries = np.sort(np.concatenate([offsets, offsets - min_bytes + 1]))
    for chunk_start in range(0, len(data) - min_bytes + 1, _CHUNK_BYTES):
        hashes, ngrams_per_window = _hash_substrings(
            data[chunk_start : chunk_start + _CHUNK_BYTES + min_bytes - 1], min_bytes
        )
        buckets = _sliding_minimum(hashes, ngrams_per_window)
        boundaries_in_chunk = boundaries[
            slice(
                *np.searchsorted(boundaries, [chunk_start, chunk_start + len(buckets)])
            )
        ]
        starts = np.union1d(find_run_starts(buckets), boundaries_in_chunk - chunk_start)
        ends = np.append(starts[1:], len(buckets))
        minimizer_counts = np.add.reduceat(hashes[: len(buckets)] == buckets, starts)
        minimizer_counts += (
            sliding_window_view(hashes, ngrams_per_window)[ends - 1, 1:]
            == buckets[starts, None]
        ).sum(axis=1)
        chunk_results.append(
            (buckets[starts], chunk_start + starts, ends - starts, minimizer_counts > 1)
        )
    buckets, starts, window_counts, recurs = map(np.concatenate, zip(*chunk_results))
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + min_bytes <= offsets[text_indices + 1]
    fields = {
        "bucket": buckets.view(np.int64),
        "start": starts - offsets[text_indices],
        "windows": window_counts,
        "recurs": recurs,
    }
    segments = pa.StructArray.from_arrays(
        [values[in_bounds] for values in fields.values()], list(fields)
    )
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices[in_bounds], minlength=len(texts))),
        segments,
    )


def _hash_substrings(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, int]:
    """Return the n-gram hash at each byte offset and the number of n-grams per window."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    width = 1
    while 2 * width <= min(_HASHED_BYTES, min_bytes // 2):
        hashes = (
            hashes[:-width] * _HASH_MULTIPLIER + hashes[width:]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    return hashes, min_bytes - width + 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _with_segment_content(
    keyed: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Return one row per candidate segment, with its bytes in ``content``."""

    def add_content(text: Column) -> Column:
        return F.transform(
            "segments",
            lambda s: s.withField(
                "content", F.substring(text, s.start + 1, s.windows + (min_bytes - 1))
            ),
        )

    # The lambda binds the bytes once per document; a plain cast would copy them for every segment.
    segments = F.transform(F.array(F.col("row.text").cast("binary")), add_content)[0]
    return keyed.join(candidates, "document").select("document", F.inline(segments))


def _find_retained_windows_by_suffix_array(
    segments: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return runs of retained windows as (document, start, windows) for buckets of bounded size."""

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in _rebatch_by_bucket(batches):
            yield from _deduplicate_buckets(buckets, min_bytes, keep_first).to_batches()

    partitioned = (
        segments.drop("crowded")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "document", "start")
    )
    return partitioned.mapInArrow(
        deduplicate_partition, segments.select("document", "start", "windows").schema
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by bucket into tables of about ``_CHUNK_BYTES`` bytes without splitting a bucket."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        bucket_starts = find_run_starts(table["bucket"].to_numpy())
        byte_offsets = lengths_to_offsets(
            pc.binary_length(table["content"]).to_numpy()
        )[bucket_starts]
        split_points = bucket_starts[find_run_starts(byte_offsets // _CHUNK_BYTES)]
        yield from (
            table.slice(start, end - start)
            for start, end in itertools.pairwise(split_points)
        )
        pending = table.slice(split_points[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _deduplicate_buckets(table: pa.Table, min_bytes: int, keep_first: bool) -> pa.Table:
    """Return the retained windows. ``table`` must hold complete buckets with their segments in corpus order."""
    # Only the first of several identical segments can retain windows, so drop the rest before sorting.
    content_ids = (
        table["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    copies = np.bincount(content_ids, table["copies"].to_numpy())
    table = table.take(np.unique(content_ids, return_index=True)[1])
    text, offsets = flatten_bytes(table["content"].combine_chunks())
    window_counts = table["windows"].to_numpy()
    positions = spread(offsets[:-1], window_counts)

    suffixes, lcp = sort_suffixes(text, positions, min_bytes)
    match_lengths, match_positions = longest_previous_factors(
        suffixes, np.where(lcp < min_bytes, 0, lcp)
    )
    is_duplicate = match_lengths >= min_bytes
    is_retained = np.zeros(len(text), bool)
    is_retained[suffixes[~is_duplicate]] = True
    if not keep_first:
        is_retained[match_positions[is_duplicate]] = False
        is_retained[positions[np.repeat(copies > 1, window_counts)]] = False

    bounds = np.union1d(find_run_starts(is_retained), offsets)
    starts = bounds[:-1][is_retained[bounds[:-1]]]
    lengths = np.diff(bounds)[is_retained[bounds[:-1]]]
    segment_indices = np.searchsorted(offsets, starts, side="right") - 1
    starts_in_document = (
        table["start"].to_numpy()[segment_indices] + starts - offsets[segment_indices]
    )
    return pa.table(
        [
            table["document"].take(segment_indices),
            starts_in_document.astype(np.int32),
            lengths.astype(np.int32),
        ],
        ["document", "start", "windows"],
    )


def _find_retained_windows_by_digest(
    segments: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return retained windows for buckets of any size by reducing segments, then windows, to first occurrences."""
    aggregations = F.min(F.struct("document", "start")).alias("first"), F.sum(
        "copies"
    ).alias("copies")
    window_offset = F.explode(
        F.sequence(F.lit(0), F.length("content") - min_bytes)
    ).alias("shift")
    window = F.substring("content", F.col("shift") + 1, F.lit(min_bytes))
    first_occurrences = (
        segments.groupBy("content")
        .agg(*aggregations)
        .select("content", "copies", "first.*", window_offset)
        .withColumn("start", F.col("start") + F.col("shift"))
        .groupBy(F.unhex(F.substring(F.sha2(window, 256), 1, 32)))
        .agg(*aggregations)
    )
    retained = (
        first_occurrences if keep_first else first_occurrences.filter("copies = 1")
    )
    return retained.select("first.*", F.lit(1).alias("windows"))


def _compute_removal_ranges(changes: pa.Array, min_bytes: int) -> pa.Array:
    """Subtract retained windows (sign -1) from candidates (sign 1) and merge the rest into per-document byte ranges."""
    starts, window_counts, signs = (
        field.to_numpy() for field in changes.flatten().flatten()
    )
    # Store the document index in the high 32 bits so ranges from different documents never merge.
    starts = starts + (
        np.repeat(np.arange(len(changes)), pc.list_value_length(changes).to_numpy())
        << 32
    )
    bounds, bound_indices = np.unique(
        np.concatenate([starts, starts + window_counts]), return_inverse=True
    )
    removed_indices = np.flatnonzero(
        np.cumsum(np.bincount(bound_indices, np.concatenate([signs, -signs]))) > 0
    )
    range_starts = bounds[removed_indices]
    range_ends = bounds[removed_indices + 1] + min_bytes - 1
    is_new_range = np.ones(len(range_starts), bool)
    is_new_range[1:] = range_starts[1:] > range_ends[:-1]
    range_starts = range_starts[is_new_range]
    range_ends = range_ends[np.roll(is_new_range, -1)]
    ranges = pa.StructArray.from_arrays(
        [range_starts & 0xFFFFFFFF, range_ends & 0xFFFFFFFF], ["start", "end"]
    )
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(range_starts >> 32, minlength=len(changes))),
        ranges,
    )
