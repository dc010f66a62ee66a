import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerostrata.errors import LakeError
from aerostrata.llm import queries
from aerostrata.llm.token_file import (
    TokenFileReader,
    TokenFileWriter,
    min_bit_width,
    pack_bits,
    unpack_bits,
)
from aerostrata.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from aerostrata.llm.tokenizing import DocumentEncoder
from tests.llm.corpus import make_edge_case_documents


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [
        min_bit_width(vocab_size)
        for vocab_size in (1, 2, 3, 32_000, 50_257, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]


@given(st.integers(1, 32), st.lists(st.integers(0, (1 << 32) - 1), max_size=40))
def test_bit_packing_is_contiguous_and_round_trips(bit_width, values):
    ids = [value % (1 << bit_width) for value in values]
    packed = pack_bits(np.array(ids, np.uint32), bit_width)
    expected_int = sum(token_id << i * bit_width for i, token_id in enumerate(ids))
    assert packed == expected_int.to_bytes((len(ids) * bit_width + 7) // 8, "little")
    assert unpack_bits(packed, bit_width, len(ids)).tolist() == ids


def test_rejects_token_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], np.uint32), 3)


def test_token_file_supports_arbitrary_range_reads():
    ids = np.random.default_rng(13).integers(0, 1 << 13, 40, np.uint32)
    sink = io.BytesIO()
    writer = TokenFileWriter(sink, bits=13, block_ids=7)
    writer.add(pa.array([None, 4]), ids[:17], np.array([0, 5, 17]))
    writer.add(pa.array([9]), ids[17:], np.array([0, 23]))
    writer.finish()
    reader = TokenFileReader(pa.BufferReader(sink.getvalue()))
    assert (reader.doc_ids.to_pylist(), reader.offsets.tolist()) == (
        [None, 4, 9],
        [0, 5, 17, 40],
    )
    assert all(
        (reader.read(start, end) == ids[start:end]).all()
        for end in range(41)
        for start in range(end + 1)
    )
    with pytest.raises(ValueError, match="cut short"):
        TokenFileReader(pa.BufferReader(sink.getvalue()[:-3]))


def test_edge_case_documents_round_trip_in_sorted_order(
    spark, odd, tmp_path, byte_vocabulary, byte_ids, clashing, many_tasks
):
    path = str(tmp_path / "token store")
    write_token_store(
        clashing(odd, "ids"), path, DocumentEncoder(byte_vocabulary, end_id=2)
    )
    sorted_documents = sorted(
        make_edge_case_documents(),
        key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode()),
    )
    expected, all_ids = [], []
    for doc_id, text in sorted_documents:
        ids = [*byte_ids(text), 2]
        expected.append(
            (doc_id, len(all_ids), len(ids), np.array(ids, "<u4").tobytes())
        )
        all_ids += ids
    assert (
        list(map(tuple, read_token_store(spark, path).orderBy("start").collect()))
        == expected
    )

    token_files = list((tmp_path / "token store").glob("*.bin"))
    assert len(token_files) > 1 and sum(
        file.stat().st_size for file in token_files
    ) < 2.02 * len(all_ids)
    assert read_token_range(path, 100, 20_000).tolist() == all_ids[100:20_000]


def test_empty_store_returns_no_rows_and_rejects_overwrite(
    spark, no_documents, tmp_path, byte_vocabulary
):
    path = str(tmp_path / "tokens")
    encoder = DocumentEncoder(byte_vocabulary, end_id=2)
    with pytest.raises(LakeError, match="no finished token store"):
        read_token_store(spark, path)
    write_token_store(no_documents, path, encoder)
    assert read_token_store(spark, path).collect() == []
    with pytest.raises(LakeError, match="new folder"):
        write_token_store(no_documents, path, encoder)


def test_query_round_trips_sample_table(spark, sample_dir, byte_ids):
    expected, start = [], 0
    for row in (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array([*byte_ids(row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.bit_packed_tokens(spark, sample_dir).collect()))
        == expected
    )
