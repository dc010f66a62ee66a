from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from aerostrata.llm import queries
from aerostrata.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    generate_shard_names,
    write_shards,
)
from tests.llm.corpus import make_edge_case_documents, sorted_rows


def compute_hash_slot(doc_id):
    unsigned_hash = (
        42
        if doc_id is None
        else xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    return (unsigned_hash - (unsigned_hash >> 63 << 64)) % TABLE_SIZE


def test_lookup_table_is_balanced_and_order_independent():
    shards = generate_shard_names(100)
    table = build_lookup_table(shards)
    assert set(Counter(table).values()) == {655, 656}
    assert build_lookup_table(shards[::-1]) == table


def test_adding_shard_reassigns_few_slots():
    before = build_lookup_table(generate_shard_names(50))
    after = build_lookup_table(generate_shard_names(51))
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * TABLE_SIZE / 51


@pytest.mark.parametrize(
    ("shards", "size"), [(["a"], 9), ([], 7), (["a", "a"], 7), (list("abc"), 2)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_case_documents_are_assigned_by_id_and_written_by_shard(
    spark, odd, tmp_path, clashing, untouched
):
    shards = generate_shard_names(5)
    table = build_lookup_table(shards)
    write_shards(
        assign_shards(clashing(odd, "shard"), shards), str(tmp_path / "shards")
    )
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    expected = [
        (doc_id, text, table[compute_hash_slot(doc_id)])
        for doc_id, text in make_edge_case_documents()
    ]
    assert sorted_rows(
        (row.doc_id, row.text, row.shard) for row in actual
    ) == sorted_rows(expected)
    assert untouched(actual)


def test_empty_input_returns_no_rows(no_documents):
    assert assign_shards(no_documents, ["only"]).collect() == []


def test_shard_assignment_uses_broadcast_join_without_shuffle_or_python(
    spark, sample_dir, capsys
):
    queries.lookup_table_shards(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("Exchange hashpartitioning", "Python", "Arrow", "RDD")
    )
