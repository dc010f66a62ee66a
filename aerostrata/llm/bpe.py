"""Vectorized byte-pair encoding (BPE) in NumPy.

The symbols of all words are stored in one flat array. Each iteration looks up every adjacent pair by binary search
over the sorted merge keys, then merges the lowest-rank pairs in each word. Words with no remaining merges are
removed from the array. For encoding, only normalization and pre-tokenization are delegated to the tokenizers
library, because they depend on its Unicode tables.
"""

import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from aerostrata.llm.batches import map_column, lengths_to_offsets, find_run_starts
from aerostrata.llm.tokenizing import FlatIds, WordCache

_NO_MERGE = np.iinfo(np.int64).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class MergeTable:
    """Lookup table built from BPE merge rules (left ID, right ID, merged ID) in rank order."""

    def __init__(self, merges: np.ndarray):
        pair_keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(pair_keys)
        self._keys = np.append(pair_keys[order], _NO_MERGE)
        self._ranks = np.append(order, _NO_MERGE)
        self._merged = merges[:, 2]

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules within each word and return the merged symbols and their word IDs.

        ``word_ids`` maps each symbol to its word and must be sorted in ascending order.
        """
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            pair_keys = symbols[:-1] << 32 | symbols[1:]
            key_idx = np.searchsorted(self._keys, pair_keys)
            is_mergeable = (self._keys[key_idx] == pair_keys) & (
                word_ids[:-1] == word_ids[1:]
            )
            ranks = np.append(
                np.where(is_mergeable, self._ranks[key_idx], _NO_MERGE), _NO_MERGE
            )
            word_starts = find_run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(symbols)),
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols = symbols.copy()
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in 'aaaa'), starting with the leftmost."""
    indices = np.arange(len(positions))
    run_starts = find_run_starts(positions - indices)
    return positions[
        (indices - np.repeat(run_starts, np.diff(run_starts, append=len(positions))))
        % 2
        == 0
    ]


class BpeCodec:
    """Byte-level BPE encoder and decoder built from a tokenizer's JSON. Output matches the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_tokenizer_options(config)
        model = config["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._word_end: str = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (self._ids[left], self._ids[right], self._ids[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        base_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        base_tokenizer = Tokenizer.from_str(json.dumps(base_config))
        self._normalizer = base_tokenizer.normalizer
        self._splitter = base_tokenizer.pre_tokenizer
        self._decoder = base_tokenizer.decoder

        id_to_token = {
            token_id: token for token, token_id in (self._ids | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self._words = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs, treating nulls as empty."""
        ids, offsets = self._words.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs, skipping null and unknown IDs. A null list decodes to an empty string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())

    def _encode_words(self, segments: list[str]) -> FlatIds:
        word_lists = [self._split(segment) for segment in segments]
        words = [word for word_list in word_lists for word in word_list]
        symbols = np.array([symbol for word in words for symbol in word], np.int64)
        ids, word_ids = self._merges.apply(
            symbols, np.repeat(np.arange(len(words)), [len(word) for word in words])
        )
        return ids, np.searchsorted(
            word_ids, lengths_to_offsets([len(word_list) for word_list in word_lists])
        )

    def _split(self, segment: str) -> list[list[int]]:
        """Pre-tokenize a text segment into words, each a list of byte-level token IDs or one special token ID."""
        words = []
        for part in self._around_special.split(segment):
            if part in self._special:
                words.append([self._special[part]])
                continue
            normalized = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                symbols = (*word[:-1], word[-1] + self._word_end)
                words.append(
                    [self._ids[symbol] for symbol in symbols if symbol in self._ids]
                )
        return words


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
    ):
        raise ValueError(
            "only byte-level BPE tokenizers that add no prefix space are supported"
        )
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")


@functools.lru_cache(maxsize=1)
def _get_codec(tokenizer_json: str) -> BpeCodec:
    return BpeCodec(tokenizer_json)


def encode_texts(
    documents: DataFrame, tokenizer_json: str, decode_too: bool = False
) -> DataFrame:
    """Replace ``text`` with its token ``ids``. If ``decode_too`` is set, add the ``decoded`` text in the same pass.

    Special tokens are not added, but any that appear in the text are mapped to their IDs. Null and empty texts
    produce no IDs, and long texts are not truncated. Each input row produces one output row, including duplicates.
    Other columns pass through unless they share a name with an output column.
    """
    _validate_tokenizer_options(json.loads(tokenizer_json))

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(tokenizer_json)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if decode_too else [ids]

    schema = "ids array<int>, decoded string" if decode_too else "ids array<int>"
    return map_column(documents, "text", encode, schema, keep_source=False)


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Replace ``ids`` with the ``decoded`` text, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown IDs are skipped, and a null list
    decodes to an empty string. Other columns pass through unless named ``decoded``.
    """
    _validate_tokenizer_options(json.loads(tokenizer_json))
    return map_column(
        encoded,
        "ids",
        lambda ids: [_get_codec(tokenizer_json).decode(ids)],
        "decoded string",
        keep_source=False,
    )
