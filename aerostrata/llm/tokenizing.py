"""Tokenize batches of texts, encoding each distinct word only once."""

import functools
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aerostrata.llm.batches import unflatten_bytes, flatten_bytes, lengths_to_offsets

# The concatenated token ids of a batch of texts, and the offsets that delimit each text.
FlatIds = tuple[np.ndarray, np.ndarray]

ID_TYPE = np.dtype("<u4")
# Per-worker memory budget for the word cache.
_CACHE_BYTES = 64 << 20
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON file from ``folder`` (default ``$TOKENIZER_DIR``). Executors do not need the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class WordCache:
    """Caching word-level encoder, for tokenizers that never merge a visible character with the whitespace after it."""

    def __init__(self, encode_words: Callable[[list[str]], FlatIds]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> FlatIds:
        """Encode texts as token ids. Nulls are treated as empty strings."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding any cache misses.

        A full cache evicts its newer half, since frequent words tend to be cached first.
        """
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        matches = pc.index_in(self._words, unique_words)
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if len(misses := unique_words.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
            encoded = self._encode_words(
                [
                    word.decode(errors="replace")
                    for word in misses.to_numpy(zero_copy_only=False)
                ]
            )
            self._words = pa.concat_arrays([self._words, misses])
            self._ids = pa.concat_arrays(
                [self._ids, ids_as_bytes(*encoded).cast(pa.large_binary())]
            )
        return self._ids.take(cache_idx)


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or newline known to follow a visible character."""
    separators = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    prev_byte = data[separators - 1]
    follows_visible = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~np.isin(data[separators - 2], _WIDE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[follows_visible]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def ids_as_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of ``ids`` delimited by ``offsets`` as little-endian unsigned 32-bit integers."""
    return unflatten_bytes(
        np.ascontiguousarray(ids, ID_TYPE), offsets * ID_TYPE.itemsize
    ).cast(pa.binary())


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents with the tokenizers library, appending ``end_id`` to each and adding no other special tokens.

    ``vocabulary`` holds the contents of the tokenizer's JSON file.
    """

    vocabulary: str
    end_id: int

    @property
    def id_count(self) -> int:
        """The largest possible token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.vocabulary).get_vocab().values())
            + 1
        )

    def encode(self, texts: pa.Array) -> FlatIds:
        """Encode texts without truncation. A null or empty text yields only ``end_id``."""
        ids, offsets = _get_library_encoder(self.vocabulary)(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@functools.lru_cache(maxsize=1)
def _get_library_encoder(vocabulary: str) -> Callable[[pa.Array], FlatIds]:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> FlatIds:
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return np.array(encoding.ids, ID_TYPE), lengths_to_offsets(lengths)

    if _splits_before_blanks(json.loads(vocabulary)):
        return WordCache(encode_batch).encode
    return lambda texts: encode_batch(texts.fill_null("").to_pylist())


def _splits_before_blanks(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, where encoding word by word matches encoding the whole text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and not any(
            token["rstrip"] or len(token["content"].split()) != 1
            for token in config["added_tokens"]
        )
    )
