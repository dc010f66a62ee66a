"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerostrata.llm import queries
from aerostrata.llm.boosting import fit_boosted_trees, fit_calibration
from aerostrata.llm.pii import (
    detect_pii,
    fit_on_synthetic_examples,
    fit_span_model,
    redact,
    redact_pii,
)
from aerostrata.llm.pii_examples import generate_synthetic_examples
from aerostrata.llm.pii_spans import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_high_confidence_spans,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_prose,
    sorted_rows,
)

FRAGMENTS = [
    *"a1.@-_ +()é:",
    "255",
    "256",
    "007",
    "1.2",
    "x.y",
    "4111 1111",
    "11111111",
]
FRAGMENTS += [" dot ", "[at]", " at ", "key"]
fuzz_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def generate_passages(seed):
    rng = random.Random(seed)
    return [generate_prose(rng, 25) for _ in range(200)]


@pytest.fixture(scope="module")
def model():
    return fit_span_model(generate_synthetic_examples(generate_passages(9), 6000))


@settings(max_examples=1000)
@given(fuzz_texts)
def test_high_confidence_spans_match_brute_force(text):
    assert find_high_confidence_spans(text) == brute_force.find_validated_pii_spans(
        text
    )


@given(fuzz_texts)
def test_prefilter_has_no_false_negatives(text):
    if find_high_confidence_spans(text) or find_candidate_spans(text):
        assert pc.match_substring_regex(pa.scalar(text), PREFILTER_PATTERN).as_py()


def test_detects_adjacent_emails():
    assert find_high_confidence_spans("a@b.c_d@e.f") == [
        ("email", 0, 5),
        ("email", 5, 11),
    ]


@pytest.mark.parametrize("unit", ["a", "1", "0.", "+1", "a-", "1 ", "a@", "f:", "0"])
def test_long_runs_are_searched_in_linear_time(model, unit):
    text = unit * 100_000 + " x@y.org"
    assert ("email", len(text) - 7, len(text)) in [
        span for span, _, _ in model.find(text)
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(10).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.5) != (features[:, 2] > -0.3)
    trees = fit_boosted_trees(features[:2000], labels[:2000])
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(11)
    margins = rng.uniform(size=50_000)
    calibration = fit_calibration(margins, rng.uniform(size=len(margins)) < margins**2)
    test_margins = np.array([0.2, 0.5, 0.9])
    np.testing.assert_allclose(
        calibration.probabilities(test_margins), test_margins**2, atol=0.04
    )


def test_high_precision_and_recall_on_held_out_examples(model):
    predicted, expected = set(), set()
    for i, (text, spans) in enumerate(
        generate_synthetic_examples(generate_passages(12), 1000, seed=1)
    ):
        high_confidence_offsets = {
            offset
            for span in find_high_confidence_spans(text)
            for offset in range(span.start, span.end)
        }
        predicted |= {
            (i, span)
            for span, is_high_confidence, _ in model.find(text)
            if not is_high_confidence
        }
        expected |= {
            (i, span)
            for span in spans
            if not high_confidence_offsets & {*range(span.start, span.end)}
        }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Write to jo.roe [at] example [dot] org today", "Write to [EMAIL] today"),
        (
            "You can call us on (415) 555-0134 at noon",
            "You can call us on [PHONE] at noon",
        ),
        (
            'We set token = "4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e" here',
            'We set token = "[SECRET]" here',
        ),
        ("It was paid with 4111 1111 1111 1112 twice", "It was paid with [CARD] twice"),
        ("Send it to GB82 WEST 1234 5698 7654 32, please", "Send it to [IBAN], please"),
        ("Both +1 10.20.30.40 and more", "Both [PHONE] and more"),
        ("See commit 4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e there", None),
        ("Your order 4111111111111112 left on 2023-04-17 at 14:30:05", None),
        ("The city had 1 250 000 people in 1990-1995", None),
    ],
)
def test_redacts_based_on_format_and_context(model, text, expected):
    assert redact(text, [span for span, _, _ in model.find(text)]) == (expected or text)


def test_handles_edge_case_documents_and_column_collisions(
    spark, model, clashing, untouched
):
    pii_row = (70, "é😀 jo@example.org" + " pad" * 50_000 + " 10.0.0.1")
    documents_df = clashing(
        spark.createDataFrame(
            [*make_edge_case_documents(), pii_row, pii_row], DOCUMENTS_SCHEMA
        ),
        "spans",
    )
    detections = detect_pii(documents_df, model).collect()
    spans = [[span[:3] for span in row.spans] for row in detections if row.spans]
    assert spans == [[("email", 3, 17), ("ip", 200_018, 200_026)]] * 2

    redacted_df = redact_pii(documents_df, model)
    rows = redacted_df.collect()
    expected_row = (70, "é😀 [EMAIL]" + " pad" * 50_000 + " [IP]")
    assert sorted_rows(row[:2] for row in rows) == sorted_rows(
        [*make_edge_case_documents(), expected_row, expected_row]
    )
    assert (
        redacted_df.dtypes == documents_df.dtypes
        and untouched(rows)
        and untouched(detections)
    )


def test_empty_input_fits_model_and_returns_no_rows(no_documents):
    assert (
        detect_pii(no_documents, fit_on_synthetic_examples(no_documents, 300)).collect()
        == []
    )


def test_query_returns_pii_spans_for_sample_table(spark, sample_dir):
    texts = dict(
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    model_span_count = 0
    for row in actual:
        validated_spans = brute_force.find_validated_pii_spans(texts[row.doc_id])
        base_spans = [":".join(map(str, span)) for span in validated_spans]
        all_spans = set(row.spans.split(",")) - {""}
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in validated_spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all_spans.issuperset(base_spans)
        model_span_count += len(all_spans) - len(base_spans)
    assert model_span_count > 0
