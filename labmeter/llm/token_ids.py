"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from labmeter.llm.batches import (
    to_binary_array,
    as_byte_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
)

# Preprocessing steps of lowercasing BPE tokenizers with an end-of-word suffix. They drop whitespace and
# never merge across it, so a text's token ids are the concatenation of its words' ids.
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# For words of lowercase Latin-1 letters, the steps above only apply the byte-level mapping.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
_FIRST_COMBINING_BYTE = 0xCC

_CACHE_SLOTS = 1 << 21
_KEY_BYTES = 16
_IDS_PER_SLOT = 8


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int | None
) -> Callable[[pa.Array], pa.ListArray]:
    """Return an executor-side function that encodes non-null texts, appending ``end_id`` to each if given.

    The tokenizer file is read on the driver and broadcast; its size depends only on the vocabulary. No
    special tokens are added, and truncation and padding are disabled regardless of the file's settings.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        # Workers retain broadcast values between tasks, so the encoder and its cache are reused too.
        worker_state = broadcast.value
        if "encode" not in worker_state:
            worker_state["encode"] = build_text_encoder(worker_state["definition"])
        ids = worker_state["encode"](texts)
        if end_id is None:
            return ids
        lengths = ids.value_lengths().to_numpy()
        return to_list_array(
            np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id), lengths + 1
        )

    return encode


def build_text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes non-null texts as token ids.

    If the tokenizer encodes words independently, results are cached per word and only cache misses are
    tokenized. This gives the same ids and is many times faster than tokenizing every text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_wordwise(json.loads(definition)):
        return _WordwiseEncoder(tokenizer)
    return lambda texts: _to_id_list_array(
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )


def _is_wordwise(definition: dict) -> bool:
    return (
        all(definition[step] == expected for step, expected in _WORDWISE_STEPS.items())
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<[|/\w]+>", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    return pa.array(id_lists, pa.list_(pa.int32()))


class _WordwiseEncoder:
    """Encoder with a fixed-size, direct-mapped cache of short words. Collisions evict the existing entry."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {
            code: pre_tokenize(chr(code))[0][0]
            for code in range(ord("ß"), ord("ÿ") + 1)
        }
        self.padding = max(tokenizer.get_vocab().values()) + 1
        self.keys = np.zeros((_CACHE_SLOTS, _KEY_BYTES // 8), dtype=np.uint64)
        self.ids = np.zeros(
            (_CACHE_SLOTS, _IDS_PER_SLOT), dtype=np.min_scalar_type(self.padding)
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(_prenormalize_texts(texts))
        words = word_lists.flatten().dictionary_encode()
        ids, positions = self._look_up(words.dictionary)
        ordered_ids = ids.take(positions[words.indices])
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(word_lists.offsets), ordered_ids.values
        )

    def _look_up(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of distinct words in arbitrary order, and each word's index into that result."""
        padded = pc.binary_slice(
            pc.ascii_rpad(words, _KEY_BYTES).cast(pa.binary()), 0, _KEY_BYTES
        )
        keys = as_byte_array(padded).view(np.uint64).reshape(-1, _KEY_BYTES // 8)
        slots = (mix64(mix64(keys[:, 0]) + keys[:, 1]) % _CACHE_SLOTS).view(np.int64)
        is_short = pc.binary_length(words).to_numpy() <= _KEY_BYTES
        is_cached = is_short & (self.keys.take(slots, axis=0) == keys).all(axis=1)
        rows = self.ids.take(slots[is_cached], axis=0)
        cached_ids = to_list_array(
            rows[rows != self.padding].astype(np.int32),
            (rows != self.padding).sum(axis=1),
        )

        misses = np.flatnonzero(~is_cached)
        new_ids = _to_id_list_array(
            map(self._encode, words.take(misses).to_numpy(zero_copy_only=False))
        )
        cacheable = np.flatnonzero(
            is_short[misses] & (new_ids.value_lengths().to_numpy() <= _IDS_PER_SLOT)
        )
        cacheable = cacheable[np.unique(slots[misses[cacheable]], return_index=True)[1]]
        self._remember(
            slots[misses[cacheable]], keys[misses[cacheable]], new_ids.take(cacheable)
        )
        positions = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]), positions

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: pa.ListArray) -> None:
        rows = np.full((len(slots), _IDS_PER_SLOT), self.padding)
        rows[np.arange(_IDS_PER_SLOT) < ids.value_lengths().to_numpy()[:, None]] = (
            ids.flatten()
        )
        self.keys[slots], self.ids[slots] = keys, rows

    def _encode(self, word: str) -> list[int]:
        if not _PLAIN_WORD.fullmatch(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [
            token.id
            for token in self.merge(
                word if word.isascii() else word.translate(self.spelling)
            )
        ]


def _prenormalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,`` as the tokenizer would, without changing the resulting token ids.

    An uppercase letter before a combining mark is left as is, since its lowercase form may compose differently.
    """
    data = as_byte_array(texts).copy()
    offsets = lengths_to_offsets(pc.binary_length(texts))
    capitals = 1 + np.flatnonzero(data[1:-1] - np.uint8(ord("A")) < 26)
    data[
        capitals[
            (data[capitals - 1] <= ord(" "))
            & (data[capitals + 1] < _FIRST_COMBINING_BYTE)
        ]
    ] |= 0x20
    punctuation = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    punctuation = punctuation[data[punctuation - 1] - np.uint8(ord("a")) < 26]
    normalized = to_binary_array(
        np.insert(data, punctuation, ord(" ")),
        offsets + np.searchsorted(punctuation, offsets),
    )
    return normalized.view(pa.large_string())
