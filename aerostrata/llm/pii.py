"""Detect and redact personally identifiable information (PII).

Well-formed emails, IP addresses, card numbers and international phone numbers are always treated as PII. For
everything else, loose patterns generate overlapping candidates, boosted trees score each by its format and context,
and calibrated thresholds select those to redact. Detection takes a single pass over the texts without a shuffle.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aerostrata.llm.batches import as_bytes, map_column
from aerostrata.llm.boosting import (
    BoostedTrees,
    Calibration,
    fit_boosted_trees,
    fit_calibration,
)
from aerostrata.llm.pii_examples import (
    Example,
    generate_synthetic_examples,
    sample_passages,
)
from aerostrata.llm.pii_spans import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_high_confidence_spans,
    extract_span_features,
)
from aerostrata.llm.rows import pack_row_without_text, unpack_row

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
# Candidates scored per batch.
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SpanModel:
    """Classifier for candidate spans. ``thresholds`` maps each PII kind to the minimum probability for selection."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def find(self, text: str) -> list[tuple[Span, bool, float]]:
        """Return (span, certain, probability) for each PII span in the text, sorted by kind and start.

        Overlapping candidates are resolved by highest probability, then greatest length. Candidates that overlap a
        high-confidence (``certain``) span are dropped.
        """
        high_confidence = [
            (span, True, 1.0) for span in find_high_confidence_spans(text)
        ]
        candidates = [
            (span, False, probability)
            for span, probability in self._score(text)
            if probability >= self.thresholds[span.kind]
        ]
        candidates.sort(key=lambda entry: (-entry[2], entry[0].start - entry[0].end))
        covered, selected = np.zeros(len(text), bool), []
        for span, certain, probability in high_confidence + candidates:
            if certain or not covered[span.start : span.end].any():
                covered[span.start : span.end] = True
                selected.append((span, certain, probability))
        return sorted(selected, key=lambda entry: entry[0].order())

    def _score(self, text: str) -> Iterator[tuple[Span, float]]:
        candidates = iter(find_candidate_spans(text))
        while batch := list(itertools.islice(candidates, _CANDIDATE_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array([extract_span_features(text, span) for span in batch])
            )
            yield from zip(batch, self.calibration.probabilities(margins).tolist())


def fit_span_model(
    examples: Sequence[Example], min_precision: float = 0.95
) -> SpanModel:
    """Fit a span model on PII-annotated texts. A candidate is positive if it exactly matches an annotated span.

    Two thirds of the texts train the trees. The rest are held out to calibrate the scores and to select, for each
    kind, the lowest threshold of at least 0.5 that reaches ``min_precision``.
    """
    samples = [
        (
            extract_span_features(text, span),
            span in annotated_spans,
            span.kind,
            index % 3 == 2,
        )
        for index, (text, annotated_spans) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    if len({(label, held_out) for _, label, _, held_out in samples}) < 4:
        raise ValueError(
            "the examples hold too few true and false candidates to fit and calibrate a model"
        )
    features, labels, kinds, held_out = map(np.array, zip(*samples))
    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = fit_calibration(margins, labels)
    probabilities = calibration.probabilities(margins)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(0.5, min_precision, 0.01):
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return min_precision


def fit_on_synthetic_examples(
    documents: DataFrame, max_examples: int = 6000
) -> SpanModel:
    """Fit a span model on ``max_examples`` sampled passages injected with synthetic PII and hard negatives."""
    return fit_span_model(
        generate_synthetic_examples(
            sample_passages(documents, max_examples), max_examples
        )
    )


def detect_pii(
    documents: DataFrame, model: SpanModel, keep_text: bool = True
) -> DataFrame:
    """Add the PII ``spans`` (kind, start, end, certain, probability) of ``text``, sorted by kind and start.

    Offsets are in code points. High-confidence spans of different kinds may overlap. Null and empty texts have no
    spans, and long texts are not truncated. Rows are scanned independently, including duplicates. Other columns pass
    through unless named ``spans``. Empty input returns an empty DataFrame.
    """

    def detect_batch(texts: pa.Array) -> list[list]:
        spans = [[] for _ in range(len(texts))]
        for index, text in _iter_candidate_texts(texts):
            spans[index] = [
                (*span, certain, probability)
                for span, certain, probability in model.find(text)
            ]
        return [spans]

    return map_column(documents, "text", detect_batch, _SPANS_SCHEMA, keep_text)


def redact_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that ``detect_pii`` finds with a tag such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged into one tag, and a null text stays null.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        candidate_mask = np.zeros(len(texts), bool)
        redacted = []
        for index, text in _iter_candidate_texts(texts):
            candidate_mask[index] = True
            redacted.append(redact(text, [span for span, _, _ in model.find(text)]))
        return [
            pc.replace_with_mask(texts, candidate_mask, pa.array(redacted, texts.type))
        ]

    redacted = map_column(
        documents.select("text", pack_row_without_text()),
        "text",
        redact_batch,
        "text string",
    )
    return unpack_row(redacted, "text")


def redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (index, text) pairs for the texts that match the prefilter and so could contain PII."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    candidates = as_bytes(texts.take(indices)).to_pylist()
    return zip(
        indices.to_pylist(), (text.decode(errors="replace") for text in candidates)
    )
