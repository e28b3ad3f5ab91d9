"""Encode text columns as token ids, using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer always starts a new token at the last whitespace character before a word. Text can therefore
be split there and each distinct chunk tokenized once, which gives the same ids at a fraction of the cost. Other
tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardlight.llm.batches import lengths_to_offsets, pack_column, unpack_column

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SLICE_BYTES = 8 << 20

_MAX_CACHED_CHUNKS = 600_000
_CHUNKS_PER_CALL = 512

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))

# UTF-8 lead bytes of whitespace and control characters, both ASCII and non-ASCII.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast the tokenizer definition to the executors. By default it is read from ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str, special_tokens_as_text: bool = False) -> Encoder:
    """Return the worker process's cached encoder, so that later tasks reuse its chunk cache."""
    return Encoder(definition, special_tokens_as_text)


class Encoder:
    """Encodes texts without adding special tokens, keeping a bounded cache of the most frequently used chunks."""

    def __init__(
        self,
        definition: str,
        special_tokens_as_text: bool = False,
        memory: int = _MAX_CACHED_CHUNKS,
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._cuts_at_spaces = _cuts_at_spaces(json.loads(definition))
        # An added token ends the preceding text segment, so whitespace before it is not a safe split point.
        added_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = ~np.isin(
            np.arange(256), _WHITESPACE_LEAD_BYTES + added_lead_bytes
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memory = memory
        self._chunks = pa.array([], pa.binary())
        self._chunk_ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(
        self, texts: pa.Array, eos_token_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_token_id`` after each text, and the per-text offsets."""
        ids, offsets = (
            self._by_chunks(texts) if self._cuts_at_spaces else self._by_texts(texts)
        )
        return np.insert(ids, offsets[1:], eos_token_id), offsets + np.arange(
            len(offsets)
        )

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.uint32(
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            )
            for text in texts
        ]
        return np.concatenate(ids), lengths_to_offsets(np.array(list(map(len, ids))))

    def _by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack_column(texts)
        is_split_point = self._safe_cuts(data, text_offsets)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)

        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays(
            [self._chunks, pack_column(data, split_points)]
        ).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._tokenize(dict_encoded.dictionary[num_cached:])]
        )
        ids = self._chunk_ids.take(dict_encoded.indices[num_cached:])
        self._forget_least_used(dict_encoded.indices[num_cached:].to_numpy())
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)],
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking whitespace that precedes a word in the same text."""
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[:-2] = _IS_SPACE[data[:-1]] & self._begins_word[data[1:]]
        is_split_point[offsets - 1] = False
        return is_split_point

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Return a list of token ids per chunk.

        Chunks are concatenated at safe split points, and their boundaries are recovered from token byte lengths.
        """
        data, offsets = unpack_column(chunks)
        is_text_start = ~self._safe_cuts(data, offsets)[offsets]
        is_text_start[::_CHUNKS_PER_CALL] = True
        texts = pack_column(data, offsets[is_text_start]).cast(pa.string()).to_pylist()
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _forget_least_used(self, used_indices: np.ndarray) -> None:
        use_counts = np.bincount(used_indices, minlength=len(self._chunks))
        use_counts[: len(self._uses)] += self._uses
        self._uses = use_counts
        if len(use_counts) > self._memory:
            top_indices = np.sort(
                np.argpartition(use_counts, -self._memory)[-self._memory :]
            )
            self._chunks, self._chunk_ids, self._uses = (
                self._chunks.take(top_indices),
                self._chunk_ids.take(top_indices),
                use_counts[top_indices],
            )


def _cuts_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens_are_safe = all(
        token["content"].isascii()
        and token["content"].split() == [token["content"]]
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and added_tokens_are_safe
    )
