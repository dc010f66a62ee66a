import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from aerostrata.llm.embedding_dedup import cluster_embeddings, assign_cells
from tests.llm.brute_force import smallest_reachable
from tests.llm.corpus import sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(rows, min_cosine):
    def is_similar(a, b):
        if (
            not a
            or not b
            or len(a) != len(b)
            or not all(x is not None and math.isfinite(x) for x in a + b)
        ):
            return False
        return (
            any(a)
            and any(b)
            and np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)) >= min_cosine
        )

    pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if is_similar(rows[a][1], rows[b][1])
    ]
    degrees = np.bincount(np.array(pairs, int).ravel(), minlength=len(rows)).tolist()
    ids = [vec_id for vec_id, _ in rows]
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, degrees, smallest_reachable(ids, pairs)
        )
    ]


def extract_dedup_results(rows):
    return sorted_rows(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in rows
    )


@pytest.mark.parametrize(("dimensions", "min_cosine"), [(3, 0.99), (8, 0.9)])
def test_clustering_matches_brute_force_across_cells_and_tiles(
    spark, dimensions, min_cosine
):
    rng = np.random.default_rng(dimensions)
    dense_cluster = rng.normal(size=dimensions) + 0.02 * rng.normal(
        size=(120, dimensions)
    )
    vectors = np.vstack(
        [
            rng.normal(size=(240, dimensions)),
            dense_cluster,
            dense_cluster[:1].repeat(20, axis=0),
        ]
    )
    rows = list(enumerate(rng.permutation(vectors).tolist()))
    clustered_df = cluster_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        min_cosine,
        cell_rows=30,
        tile_rows=20,
    )
    assert extract_dedup_results(clustered_df.collect()) == sorted_rows(
        brute_force_dedup(rows, min_cosine)
    )


def test_handles_edge_case_vectors_ids_and_column_collisions(
    spark, clashing, untouched
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    threshold_rows = [(20, [1.0, 0.0, 0.0, 0.0]), (21, [9.0, 3.0, 3.0, 1.0])]
    rows = [
        *enumerate(invalid_vectors * 2),
        *threshold_rows,
        (22, [1.0, 0.0]),
        (22, [1.0, 0.0]),
        (22, [0.0, 1.0]),
    ]
    rows += [(None, [2.0, -0.0]), (None, [-1.0, 0.0]), (23, [1.0, 0.0, 0.0])]
    clustered_rows = cluster_embeddings(
        clashing(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "vector", "kept"),
        cell_rows=2,
    ).collect()
    assert extract_dedup_results(clustered_rows) == sorted_rows(
        brute_force_dedup(rows, 0.9)
    )
    assert (21, 1, 20, False) in extract_dedup_results(clustered_rows)
    assert untouched(clustered_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect() == []
    )


def test_only_boundary_vectors_are_replicated_to_other_cells():
    vectors = pa.array([[1.0, 0.1], [1.0, 0.9], [0.9, 1.0], [1e-300, 1e300]])
    assert assign_cells(vectors, np.eye(2), radius=0.2)[0].to_pylist() == [
        [0],
        [0, 1],
        [1],
        [1],
    ]


def test_well_separated_clusters_are_not_replicated():
    rng = np.random.default_rng(17)
    vectors = rng.normal(size=(20, 64)).repeat(50, axis=0) + 0.1 * rng.normal(
        size=(1000, 64)
    )
    pivots = vectors[::50] / np.linalg.norm(vectors[::50], axis=1, keepdims=True)
    (cells,) = assign_cells(pa.array(vectors.tolist()), pivots, radius=math.sqrt(0.2))
    assert cells.to_pylist() == [[i // 50] for i in range(1000)]
