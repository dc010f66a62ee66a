"""Filter documents by the fraction of their text that is content rather than boilerplate.

A linear-chain conditional random field labels each line as content or boilerplate, using the line's features and
the labels of adjacent lines. It is trained on document-level quality labels. Scoring takes a single pass over the
texts without a shuffle.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.batches import map_column, lengths_to_offsets
from aerostrata.llm.crf import LinearChainCrf, fit_crf
from aerostrata.llm.rows import pack_row_without_text, unpack_row
from aerostrata.llm.sampling import sample_by_hash
from aerostrata.llm.text_measures import LineMetrics, compute_line_metrics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
CONTENT, BOILERPLATE = 0, 1

_RUNS_PER_SEQUENCE = 4
_CHAR_RATIO_FEATURES = ("upper", "digits", "symbols", "exclamations", "other")
_WORD_RATIO_FEATURES = ("short_words", "marks", "echoes", "repeat_words")
_QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, content_share double, boilerplate_lines array<int>
"""


def extract_line_features(metrics: LineMetrics) -> np.ndarray:
    """Return one feature row per line. Ratios are smoothed so that short lines follow their neighbours' labels."""
    counts = metrics.counts
    words, chars = counts["words"], counts["chars"]
    return np.column_stack(
        [
            np.ones(len(words)),
            words / (words + 10),
            chars / (chars + 5 * words),
            counts["duplicate"],
            *(counts[name] / (chars + 10) for name in _CHAR_RATIO_FEATURES),
            *(counts[name] / (words + 2) for name in _WORD_RATIO_FEATURES),
        ]
    )


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    lines_per_document: int = 3,
) -> LinearChainCrf:
    """Fit the line classifier on ``labels`` (doc_id, quality), where 0 marks a low-quality document.

    Samples up to ``max_documents`` labelled documents by hash, and takes a run of up to ``lines_per_document``
    consecutive lines from a pseudorandom position in each. Lines inherit their document's label. Several runs are
    concatenated so that the model also sees transitions between content and boilerplate. Documents under
    ``MIN_WORDS`` words are excluded, since their label may reflect length alone. Null ids and labels are dropped,
    and conflicting labels resolve to the lowest quality. Unless the sample contains both classes, the model
    classifies every line as content.
    """
    label = F.when(F.min("quality") == 0, BOILERPLATE).otherwise(CONTENT).alias("label")
    valid_labels = labels.dropna(subset=["doc_id", "quality"])
    sampled_labels = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(label),
        "doc_id",
        max_documents,
        valid_labels.count(),
    )

    def sample_runs(texts: pa.Array) -> list[list]:
        metrics = compute_line_metrics(texts)
        features_by_doc = np.split(
            extract_line_features(metrics), lengths_to_offsets(metrics.per_text())[1:-1]
        )
        runs = []
        for features, n_words in zip(
            features_by_doc, metrics.per_text(metrics.counts["words"])
        ):
            start = zlib.crc32(features.tobytes()) % max(
                1, len(features) - lines_per_document + 1
            )
            runs.append(
                features[start : start + lines_per_document].tolist()
                if n_words >= MIN_WORDS
                else None
            )
        return [runs]

    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled = labelled.select(
        F.xxhash64("doc_id", "text").alias("lot"), "label", "text"
    )
    runs = map_column(
        labelled, "text", sample_runs, "run array<array<double>>", keep_source=False
    )
    sample = runs.dropna().orderBy("lot").limit(max_documents).collect()
    if len({row.label for row in sample}) < 2:
        sample = []
    features = np.vstack(
        [
            extract_line_features(compute_line_metrics(pa.array([""]))),
            *(row.run for row in sample),
        ]
    )
    lengths = np.array([len(row.run) for row in sample], np.int64)
    line_labels = np.repeat(np.array([row.label for row in sample], np.int64), lengths)
    return fit_crf(
        features,
        line_labels,
        np.add.reduceat(lengths, np.arange(0, len(lengths), _RUNS_PER_SEQUENCE)),
    )


def evaluate_quality(
    documents: DataFrame,
    model: LinearChainCrf,
    min_content_share: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add quality metrics for ``text`` and a ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, as counted by
    ``compute_line_metrics``. ``base_failed`` is true if a text has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` of them are repeated. Otherwise it is kept if its ``content_share``, the fraction of word
    characters outside the ``boilerplate_lines`` (zero-based), is at least ``min_content_share``.

    Null and empty texts get zero metrics and fail, and long texts are not truncated. Rows are evaluated
    independently, including duplicates. Other columns pass through unless their names collide with the new ones.
    Empty input returns an empty DataFrame.
    """

    def evaluate_batch(texts: pa.Array) -> list:
        metrics = compute_line_metrics(texts)
        totals = [
            metrics.per_text(metrics.counts[name])
            for name in ("words", "chars", "symbols", "duplicate", "repeat_words")
        ]
        n_words, word_chars, *_, n_repeat_words = totals
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        is_content = (
            model.decode(extract_line_features(metrics), metrics.per_text()) == CONTENT
        )
        content_share = metrics.per_text(
            metrics.counts["chars"] * is_content
        ) / np.maximum(word_chars, 1)
        boilerplate_lines = pa.LargeListArray.from_arrays(
            lengths_to_offsets(metrics.per_text(~is_content)),
            metrics.number[~is_content],
        )
        return [
            *totals,
            base_failed,
            ~base_failed & (content_share >= min_content_share),
            content_share,
            boilerplate_lines,
        ]

    return map_column(documents, "text", evaluate_batch, _QUALITY_SCHEMA, keep_text)


def drop_low_quality(
    documents: DataFrame, model: LinearChainCrf, min_content_share: float = 0.5
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all their columns unchanged."""
    evaluated = evaluate_quality(
        documents.select("text", pack_row_without_text()), model, min_content_share
    )
    return unpack_row(evaluated.filter("kept"), "text")
