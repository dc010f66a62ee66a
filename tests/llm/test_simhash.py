import itertools
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerostrata.llm import queries
from aerostrata.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    cluster_by_simhash,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_prose,
    sorted_rows,
)
from tests.support import get_physical_plan

UINT64_MASK = (1 << 64) - 1


def find_pairs_within_radius(fingerprints, radius):
    all_pairs = itertools.combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, left), (j, right) in all_pairs
        if ((left ^ right) & UINT64_MASK).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            brute_force.smallest_reachable(
                ids, find_pairs_within_radius(fingerprints, 3)
            ),
        )
    )


def make_near_duplicate_documents():
    original = generate_prose(random.Random(3), 600)
    return [
        *make_edge_case_documents(),
        *(
            (200 - num_edits, original.replace(" ", " x ", num_edits))
            for num_edits in range(8)
        ),
    ]


def test_fingerprint_covers_multiple_shingle_batches():
    text = generate_prose(random.Random(4), 70_000)
    assert fingerprint(text.encode()) & UINT64_MASK == brute_force.simhash(text)


@given(st.integers(0, 6), st.sampled_from([1, 100, 10**5, 10**7]), st.randoms())
def test_at_least_one_mask_excludes_all_differing_bits(radius, pools, rng):
    differing_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
    masks = [mask & UINT64_MASK for mask in build_covering_masks(radius, pools)]
    assert any(not mask & differing_bits for mask in masks)
    assert all(1 << mask.bit_count() >= pools for mask in masks)


@pytest.mark.parametrize(
    ("radius", "pools", "tile_rows"), [(3, 1, 40), (3, 7, 16), (5, 3, 1000)]
)
def test_tiled_search_matches_brute_force_connected_components(
    spark, radius, pools, tile_rows
):
    rng, fingerprints = random.Random(radius), {0, -1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(value - (1 << 63))
    nodes = sorted(fingerprints)
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    edges = [
        (nodes.index(a), nodes.index(b))
        for a, b in link_fingerprints(nodes_df, radius, pools, tile_rows).collect()
    ]
    get_component_ids = brute_force.smallest_reachable
    assert get_component_ids(nodes, edges) == get_component_ids(
        nodes, find_pairs_within_radius(nodes, radius)
    )


def test_clusters_edge_case_and_near_duplicate_documents(spark, clashing):
    rows = make_near_duplicate_documents()
    clustered_rows = cluster_by_simhash(
        clashing(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "fingerprint")
    ).collect()
    actual = [
        (doc_id, value & UINT64_MASK, component_id)
        for doc_id, value, component_id in clustered_rows
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_clusters(rows))


def test_dedup_keeps_one_row_per_cluster_and_shuffles_text_once(
    spark, clashing, untouched, many_tasks
):
    rows = make_near_duplicate_documents()
    documents_df = clashing(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "copy")
    deduped_df = drop_near_duplicates(documents_df)
    operators_with_text = re.findall(
        r"\) (WindowGroupLimit|Exchange)\nInput .*\brow#", get_physical_plan(deduped_df)
    )
    assert operators_with_text == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]
    expected = brute_force_clusters(rows)
    root_indices = brute_force.smallest_reachable(
        range(len(rows)),
        find_pairs_within_radius([value for _, value, _ in expected], 3),
    )
    deduped_rows = deduped_df.collect()
    assert sorted_rows((row.doc_id,) for row in deduped_rows) == sorted_rows(
        expected[i][2:] for i in set(root_indices)
    )
    assert deduped_df.dtypes == documents_df.dtypes and untouched(deduped_rows)


def test_empty_input_returns_no_rows(no_documents):
    assert cluster_by_simhash(no_documents).collect() == []


def test_query_matches_brute_force_on_sample_table(spark, sample_dir):
    actual = queries.simhash_near_dedup(spark, sample_dir).orderBy("doc_id").collect()
    documents = (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint for row in actual[:100]] == [
        f"{brute_force.simhash(row.text):016x}" for row in documents[:100]
    ]
    pairs = find_pairs_within_radius([int(row.fingerprint, 16) for row in actual], 3)
    assert [row.component_id for row in actual] == brute_force.smallest_reachable(
        [row.doc_id for row in documents], pairs
    )
