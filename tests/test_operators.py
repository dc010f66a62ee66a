"""Test the reusable operators against brute-force reference implementations."""

import math
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostrata.operators.band_pairs import count_band_pairs
from aerostrata.operators.cleaning import add_provenance, clean_records
from aerostrata.operators.dedup import (
    apply_corrections,
    keep_latest_records,
    with_kept_row_id,
)
from aerostrata.operators.forest import resolve_roots
from aerostrata.operators.layout import repartition_for_write
from aerostrata.operators.pagerank import pagerank
from aerostrata.operators.percentiles import (
    nearest_rank,
    upper_middle,
    get_values_at_ranks,
)
from aerostrata.operators.running import with_reverse_running_totals
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    raw_flight,
    make_silver_df,
    compute_exact_pagerank,
    values,
)

EARLY, LATE = date(2023, 5, 2), date(2023, 5, 9)


def test_dedup_prefers_latest_ingest_date_then_first_line(spark):
    rows = [
        raw_flight(fl_number="12", ingest_date=EARLY),
        raw_flight(fl_number="012", ingest_date=LATE),
        raw_flight(fl_number="12.0", ingest_date=LATE),
        raw_flight(fl_number="12", airline="Alder Air "),
        raw_flight(fl_number="0"),
        raw_flight(fl_number="-0"),
    ]
    cleaned_df = clean_records(make_bronze_df(spark, rows))
    assert values(keep_latest_records(cleaned_df), "row_id") == [1, 3, 4]
    kept_row_ids = values(with_kept_row_id(cleaned_df), "row_id", "kept_row_id")
    assert kept_row_ids == list(enumerate([1, 1, 1, None, 4, 4]))


def test_dedup_without_row_ids_is_order_independent(spark):
    rows = [
        raw_flight(arr_delay=delay, remarks=remark)
        for delay in ("1", "2", None)
        for remark in "ab"
    ]
    forward_df, reversed_df = (
        keep_latest_records(
            add_provenance(
                clean_records(make_bronze_df(spark, ordered_rows).drop("row_id"))
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_df.count() == 1
    assert_same_rows(forward_df.drop("extra_fields"), reversed_df.drop("extra_fields"))


def test_apply_corrections_replaces_inserts_and_keeps_rows(spark):
    existing_df = make_silver_df(
        spark, [{"fl_number": 1, "arr_delay": 10}, {"fl_number": 2, "arr_delay": 20}]
    )
    corrections = [
        raw_flight(fl_number=number, arr_delay=delay)
        for number in "23"
        for delay in (None, "7", "8")
    ]
    merged_df = apply_corrections(
        existing_df, clean_records(make_bronze_df(spark, corrections))
    )
    expected = [(1, 10, "kept"), (2, None, "replaced"), (3, None, "inserted")]
    assert values(merged_df, "fl_number", "arr_delay", "merge_action") == expected


def test_repartition_splits_only_large_partitions_across_tasks(spark):
    skewed_df = spark.range(6000).withColumn(
        "day", F.when(F.col("id") < 4000, 0).otherwise(F.col("id") % 20 + 1)
    )
    repartitioned_df = repartition_for_write(
        skewed_df, ["day"], ["id"], 6000, rows_per_file=200
    )
    file_row_counts = Counter(
        values(
            repartitioned_df.withColumn("task", F.spark_partition_id()), "day", "task"
        )
    )
    assert sum(file_row_counts.values()) == 6000
    assert max(file_row_counts.values()) < 1000
    assert all(
        count == 1
        for day, count in Counter(day for day, _ in file_row_counts).items()
        if day
    )


def test_percentiles_match_sorted_reference(spark):
    rng = Random(1)
    candidates = [
        0.0,
        0.0,
        1.0,
        1.001,
        -1.0,
        -3e38,
        3e38,
        *(rng.gauss(0, 50) for _ in range(60)),
    ]
    histogram = [
        (rng.choice("aaabc"), rng.choice(candidates), rng.randint(1, 9))
        for _ in range(400)
    ]
    histogram += [("single", 5.0, 1), ("single", None, 3), ("unknown", None, 1)]
    rank_fns = {
        "p1": nearest_rank(1),
        "p50": nearest_rank(50),
        "upper": upper_middle,
        "p100": nearest_rank(100),
    }
    df = spark.createDataFrame(histogram, "key string, value double, weight long")

    expected = []
    for key in ("a", "b", "c", "single"):
        non_null = [
            (value, weight)
            for group, value, weight in histogram
            if group == key and value is not None
        ]
        sorted_values = sorted(
            value for value, weight in non_null for _ in range(weight)
        )
        n = len(sorted_values)
        ranks = (math.ceil(n / 100), math.ceil(n / 2), n // 2 + 1, n)
        expected.append((key, *(sorted_values[rank - 1] for rank in ranks)))
    assert (
        values(
            get_values_at_ranks(df, ["key"], "value", "weight", rank_fns),
            "key",
            *rank_fns
        )
        == expected
    )


@pytest.mark.parametrize("width", [1, 2, 9, 10, 136])
def test_band_pair_counts_match_brute_force(spark, width):
    rng = Random(width)
    probes, points = (
        [
            (rng.choice("aab"), rng.randrange(3 * width + 5), float(rng.randrange(6)))
            for _ in range(200)
        ]
        for _ in range(2)
    )
    pairs = [
        (key, value < probe_value)
        for probe_key, start, probe_value in probes
        for key, position, value in points
        if key == probe_key and start <= position < start + width
    ]
    input_dfs = (
        spark.createDataFrame(rows, "key string, position int, value double")
        for rows in (probes, points)
    )
    counts_df = (
        count_band_pairs(*input_dfs, ["key"], width)
        .groupBy("key")
        .sum("pairs", "pairs_below")
    )
    expected = [
        (key, sum(pair[0] == key for pair in pairs), pairs.count((key, True)))
        for key in "ab"
    ]
    assert values(counts_df, *counts_df.columns) == expected


@pytest.mark.usefixtures("many_tasks")
def test_reverse_running_totals_accumulate_across_blocks(spark):
    rng = Random(1)
    start = datetime(2023, 5, 1, tzinfo=UTC)
    rows = [
        (
            rng.choice("aab"),
            start + timedelta(minutes=20 * rng.randrange(40)),
            i,
            rng.choice([None, i]),
        )
        for i in range(150)
    ]
    aggregations = {
        "total": (F.sum, F.col("amount")),
        "least": (F.min, F.col("amount")),
    }
    df = spark.createDataFrame(rows, "key string, at timestamp, tie int, amount long")

    expected = []
    for row in rows:
        amounts = [
            other[3]
            for other in rows
            if other[0] == row[0] and other[1:3] >= row[1:3] and other[3] is not None
        ]
        expected.append(
            (row[2], sum(amounts) if amounts else None, min(amounts, default=None))
        )
    result_df = with_reverse_running_totals(df, "key", ["at", "tie"], aggregations)
    assert values(result_df, "tie", "total", "least") == expected


def test_resolves_roots_at_any_depth(spark):
    rng = Random(1)
    parents = {node: node - 1 for node in range(1, 40)}
    parents |= {node: rng.randrange(100, node) for node in range(103, 200)}

    def find_root(node):
        root, depth = node, 0
        while root in parents:
            root, depth = parents[root], depth + 1
        return node, root, depth

    edges_df = spark.createDataFrame(parents.items(), "node int, parent int")
    assert values(resolve_roots(edges_df), "node", "root", "depth") == [
        find_root(node) for node in parents
    ]
    assert resolve_roots(edges_df.limit(0)).isEmpty()


def test_pagerank_matches_stationary_distribution(spark):
    graphs = {
        1: {("a", "b"): 3, ("b", "a"): 1, ("a", "dead end"): 1, ("c", "a"): 2},
        2: {("a", "b"): 1},
    }
    edges = [
        (graph, *edge, weight)
        for graph, weights in graphs.items()
        for edge, weight in weights.items()
    ]
    edges_df = spark.createDataFrame(
        edges, "graph int, source string, target string, weight long"
    )
    ranks_df = pagerank(edges_df, ["graph"], damping=0.85, tolerance=1e-6)

    expected = {
        graph: compute_exact_pagerank(weights, damping=0.85)
        for graph, weights in graphs.items()
    }
    actual = values(ranks_df, "graph", "node", "rank")
    assert len(actual) == 6
    assert np.allclose(
        [rank for *_, rank in actual],
        [expected[graph][node] for graph, node, _ in actual],
        atol=1e-6,
    )
