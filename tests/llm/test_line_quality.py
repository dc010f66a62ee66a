import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerostrata.llm.crf import LinearChainCrf, fit_crf
from aerostrata.llm.line_quality import (
    drop_low_quality,
    fit_line_model,
    evaluate_quality,
)
from aerostrata.llm.queries import read_corpus_table
from aerostrata.llm.text_measures import compute_line_metrics
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_prose,
    sorted_rows,
)

FRAGMENTS = ["a ", "a b ", "é#", "\n", "\r", "\u00a0"]


@pytest.fixture(scope="module")
def model(spark, large_sample_dir):
    """Fit the line model on even document IDs only."""
    documents_df, labels_df = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    return fit_line_model(documents_df, labels_df.filter("doc_id % 2 = 0"))


@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
)
def test_line_metrics_match_brute_force(texts):
    metrics = compute_line_metrics(pa.array(["unread", *texts], pa.string())[1:])
    totals = [
        metrics.per_text(metrics.counts[name])
        for name in ("words", "chars", "symbols", "duplicate", "repeat_words")
    ]
    assert list(zip(*totals)) == [compute_text_metrics(text) for text in texts]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(6)
    crf = LinearChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = np.array([4, 0, 1, 7, 2])
    features = rng.normal(size=(lengths.sum(), 3))
    best_labels = []
    marginals = []
    transition_counts = np.zeros((2, 2))
    for scores in np.split(features @ crf.weights, lengths.cumsum()[:-1]):
        paths = np.array(list(itertools.product([0, 1], repeat=len(scores))), int)
        potentials = np.exp(
            paths @ scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_labels += paths[potentials.argmax()].tolist()
        marginals += (potentials @ paths / potentials.sum()).tolist()
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            potentials[:, None] / potentials.sum(),
        )
    assert crf.decode(features, lengths).tolist() == best_labels
    for actual, expected in zip(
        crf.expectations(features, lengths), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_crf_outperforms_independent_classification():
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 400).repeat(10)
    lengths = np.full(100, 40)
    noisy_signal = labels - 0.5 + 0.6 * rng.normal(size=len(labels))
    features = np.column_stack([np.ones(len(labels)), noisy_signal])
    decoded = fit_crf(features[:2000], labels[:2000], lengths[:50]).decode(
        features[2000:], lengths[50:]
    )
    assert (
        np.mean(decoded == labels[2000:]) > np.mean((noisy_signal > 0) == labels) + 0.1
    )


def test_held_out_predictions_match_labels(spark, large_sample_dir, model):
    documents_df, labels_df = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        documents_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rates = dict(
        evaluated_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_detects_boilerplate_lines_within_document(spark, model):
    rng = random.Random(8)
    content = [generate_prose(rng, 50).replace("\n", " ") for _ in range(4)]
    menu = [" | ".join(generate_prose(rng, 25).split()) for _ in range(2)]
    rows = [
        (1, "\n".join([*content[:2], "", *menu, *content[2:]])),
        (2, "\n".join([content[0][:150], *menu])),
    ]
    mostly_content, mostly_menu = sorted(
        evaluate_quality(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), model).collect()
    )
    assert mostly_content.boilerplate_lines == [3, 4] and mostly_content.kept
    assert not mostly_menu.kept and not mostly_menu.base_failed


def test_handles_edge_case_documents_and_column_collisions(
    odd, model, clashing, untouched
):
    documents_df = clashing(odd, "kept", "N_Words")
    evaluated_rows = evaluate_quality(documents_df, model).collect()
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (doc_id, *compute_text_metrics(text))
        for doc_id, text in make_edge_case_documents()
    ]
    assert sorted_rows(
        [row[column] for column in columns] for row in evaluated_rows
    ) == sorted_rows(expected)
    assert all(
        row.base_failed == (row.n_words < 20 or row.n_repeat_words > 0.3 * row.n_words)
        for row in evaluated_rows
    )
    assert all(
        row.kept != row.base_failed for row in evaluated_rows if row.n_words > 40
    )

    filtered_df = drop_low_quality(documents_df, model)
    filtered_rows = filtered_df.collect()
    assert sorted_rows(row[:2] for row in filtered_rows) == sorted_rows(
        row[:2] for row in evaluated_rows if row.kept
    )
    assert filtered_df.dtypes == documents_df.dtypes and untouched(filtered_rows)


@pytest.mark.parametrize("labels", [[], [(90, 0), (90, 0), (None, 1), (20, None)]])
def test_all_lines_are_content_when_training_class_is_missing(spark, odd, labels):
    untrained_model = fit_line_model(
        odd, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert all(
        row.kept != row.base_failed
        for row in evaluate_quality(odd, untrained_model).collect()
    )


def test_empty_input_returns_no_rows(no_documents, model):
    assert evaluate_quality(no_documents, model).collect() == []
