"""Vectorized per-line word, symbol and repetition counts for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from aerostrata.llm.batches import unflatten_bytes, flatten_bytes, lengths_to_offsets

REPEAT_NGRAM_SIZE = 8

# The bytes in each character class. "trailing" holds UTF-8 continuation bytes; unlisted bytes count as "other".
_CHAR_CLASSES = {
    "other": b"",
    "blank": b" \t\n\v\f\r",
    "trailing": bytes(range(0x80, 0xC0)),
    "lower": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>",
    "exclamations": b"!?",
}
_BYTE_TO_CHAR_CLASS = np.uint8(
    [
        max(i * (byte in members) for i, members in enumerate(_CHAR_CLASSES.values()))
        for byte in range(256)
    ]
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class LineMetrics:
    """Metrics for each non-blank line: its ``text`` index, its line ``number`` in that text, and named ``counts``."""

    n_texts: int
    text: np.ndarray
    number: np.ndarray
    counts: dict[str, np.ndarray]

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-line ``values`` by text, or count each text's lines if no values are given."""
        return np.bincount(self.text, values, self.n_texts).astype(np.int64)


def compute_line_metrics(texts: pa.Array) -> LineMetrics:
    """Compute per-line metrics, splitting lines on line feeds and words on ASCII whitespace. Nulls count as empty.

    In addition to the character classes, the counts include ``words``, ``chars`` (excluding whitespace),
    ``short_words`` (at most three bytes), ``marks`` (words that start and end with punctuation), ``echoes`` (words
    equal to the previous word), ``duplicate`` (whether the line occurs earlier in the same text) and ``repeat_words``
    (words in an n-gram of ``REPEAT_NGRAM_SIZE`` words that occurs more than once in the text).
    """
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets[1:], ord("\n"))
    offsets = offsets + np.arange(len(offsets))
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    first_line_idx = np.searchsorted(line_offsets, offsets)
    n_lines = len(line_offsets) - 1
    line_to_text = np.repeat(np.arange(len(texts)), np.diff(first_line_idx))

    char_classes = _BYTE_TO_CHAR_CLASS[data]
    bin_idx = (
        np.repeat(np.arange(n_lines) * len(_CHAR_CLASSES), np.diff(line_offsets))
        + char_classes
    )
    counts = dict(
        zip(
            _CHAR_CLASSES,
            np.bincount(bin_idx, minlength=n_lines * len(_CHAR_CLASSES))
            .reshape(-1, len(_CHAR_CLASSES))
            .T,
        )
    )
    counts["chars"] = np.diff(line_offsets) - counts["blank"] - counts["trailing"]

    in_word = char_classes != list(_CHAR_CLASSES).index("blank")
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    first_word_idx = np.searchsorted(starts, line_offsets)
    counts["words"] = np.diff(first_word_idx)
    word_ids = _dictionary_encode(data[in_word], lengths_to_offsets(ends - starts))
    word_to_line = np.repeat(np.arange(n_lines), counts["words"])
    for name, mask in {
        "short_words": ends - starts <= 3,
        "marks": _IS_PUNCTUATION[data[starts]] & _IS_PUNCTUATION[data[ends - 1]],
        "echoes": np.diff(word_to_line << 32 | word_ids, prepend=-1) == 0,
        "repeat_words": _flag_repeated_ngrams(word_ids, line_to_text[word_to_line]),
    }.items():
        counts[name] = np.diff(lengths_to_offsets(mask)[first_word_idx])
    counts["duplicate"] = pd.Index(
        _dictionary_encode(data, line_offsets) << 32 | line_to_text
    ).duplicated()

    non_blank = np.flatnonzero(counts["words"])
    counts = {name: values[non_blank] for name, values in counts.items()}
    return LineMetrics(
        len(texts),
        line_to_text[non_blank],
        non_blank - first_line_idx[line_to_text[non_blank]],
        counts,
    )


def _dictionary_encode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode the strings delimited by ``offsets`` as integers, with one code per distinct string."""
    return (
        unflatten_bytes(data, offsets)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _flag_repeated_ngrams(word_ids: np.ndarray, word_to_text: np.ndarray) -> np.ndarray:
    """Flag the words covered by an n-gram that repeats within the same text.

    Prefix doubling assigns collision-free n-gram ids. Unique n-grams are pruned, along with all that contain them.
    """
    starts = np.arange(len(word_ids))
    keys = word_to_text * len(word_ids) + word_ids
    width = 1
    while True:
        codes = pd.factorize(keys)[0]
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        if not (step := min(width, REPEAT_NGRAM_SIZE - width)):
            break
        ngram_ids = np.full(len(word_ids) + step, -1)
        ngram_ids[starts] = codes[is_repeated]
        starts = starts[ngram_ids[starts + step] >= 0]
        keys = ngram_ids[starts] * len(word_ids) + ngram_ids[starts + step]
        width = width + step
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return is_covered
