import bisect
from collections import defaultdict

import numpy as np
import pytest

from aerostrata.llm.packing import assemble_sequences, tokenize_and_chunk, pack_best_fit
from aerostrata.llm.tokenizing import DocumentEncoder
from tests.llm.corpus import make_edge_case_documents, sorted_rows

RNG = np.random.default_rng(14)
LENGTHS = {
    "web": np.minimum(RNG.lognormal(6.3, 1.0, 4000).astype(int) + 1, 2048),
    "a third empty": np.append(RNG.integers(1, 2049, 2000), np.ones(1000, int)),
    "all alike": np.full(1000, 700),
}


def count_best_fit_sequences(lengths, capacity):
    """Return the number of sequences used by sequential best-fit decreasing."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("shape", LENGTHS)
def test_packing_efficiency_is_within_tolerance_of_sequential_best_fit(
    spark, shape, many_tasks
):
    lengths = LENGTHS[shape].tolist()
    packed_rows = pack_best_fit(
        spark.createDataFrame(list(enumerate(lengths)), "number int, length int")
    ).collect()
    assert sorted(row[:2] for row in packed_rows) == list(enumerate(lengths))
    assert count_valid_sequences(packed_rows, 2048) <= 1.002 * count_best_fit_sequences(
        lengths, 2048
    )


def test_assigns_each_chunk_to_smallest_fitting_gap(spark):
    packed_rows = pack_best_fit(
        spark.createDataFrame([(n,) for n in (2, 6, 4, 7, 3, 8)], "length int"), 10
    ).collect()
    sequence_by_length = {row.length: row.sequence_id for row in packed_rows}
    assert [sequence_by_length[length] for length in (2, 3, 4)] == [
        sequence_by_length[length] for length in (8, 7, 6)
    ]


def test_handles_edge_case_lengths_and_column_collisions(spark, clashing, untouched):
    chunks_df = spark.createDataFrame([(None,), (0,), (5,), (5,), (10,)], "length int")
    packed_rows = pack_best_fit(clashing(chunks_df, "offset", "taken"), 10).collect()
    assert count_valid_sequences([row for row in packed_rows if row.length], 10) == 2
    assert [(row.sequence_id, row.offset) for row in packed_rows if not row.length] == [
        (None, None)
    ] * 2
    assert untouched(packed_rows)
    with pytest.raises(ValueError, match="exceeds the capacity"):
        pack_best_fit(chunks_df, 9)


def test_chunking_and_assembly_preserve_tokens_of_edge_case_documents(
    odd, byte_vocabulary, byte_ids, clashing
):
    expected = []
    for doc_id, text in make_edge_case_documents():
        ids = np.array([*byte_ids(text), 0], "<u4")
        boundaries = [0, *range((len(ids) - 1) % 512 + 1, len(ids) + 1, 512)]
        expected += [
            (doc_id, i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    packed_df = pack_best_fit(
        tokenize_and_chunk(
            clashing(odd, "ids"), DocumentEncoder(byte_vocabulary, 0), 512
        ),
        512,
    )
    rows = packed_df.collect()
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(rows, 512)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_empty_input_returns_no_rows(no_documents, byte_vocabulary):
    assert (
        pack_best_fit(
            tokenize_and_chunk(no_documents, DocumentEncoder(byte_vocabulary, 0))
        ).collect()
        == []
    )
