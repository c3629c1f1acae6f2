"""Encode texts as token ids with the ``tokenizers`` library.

A byte-level BPE tokenizer encodes each word independently, and most words in a corpus repeat. Texts are therefore
split at guaranteed pre-tokenizer boundaries, only unseen fragments are passed to the library, and the ids of the
rest are read from a bounded cache. The result is identical to encoding the whole text. All other tokenizer types
fall back to encoding whole texts.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbeat.llm.words import (
    strings_to_buffers,
    buffers_to_strings,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MEMO_IDS = 6_000_000
FRAGMENTS_PER_CALL = 200

# Classes for the bytes on either side of a split point. All remaining bytes, including those of non-ASCII
# whitespace, are unclassified, and no split is made next to them.
_OTHER, _SPACE, _STOP, _LETTER, _VISIBLE, _TRAILING = range(6)
_BYTE_CLASS = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS[0x21:0x7F] = _VISIBLE
_BYTE_CLASS[0x80:0xC0] = _TRAILING
_BYTE_CLASS[list(b" \t\n\r")] = _SPACE
_BYTE_CLASS[list(b".,")] = _STOP
_BYTE_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER

# The second-to-last byte in the UTF-8 encoding of each non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.zeros(256, bool)
_IS_UNICODE_SPACE_BYTE[[0xC2, 0x9A, 0xA0, 0x80, 0x81]] = True


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition (a few megabytes), broadcast so that executors don't need a local copy of the file."""

    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "SharedTokenizer":
        """Read and broadcast ``path``, which defaults to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        return cls(
            spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))
        )

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, whose cache is reused across tasks."""
        return _get_encoder(self.definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "Encoder":
    return Encoder(definition)


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_fragment = _supports_split_encoding(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        # Byte-level tokens use one character per byte.
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._id_type = np.min_scalar_type(self.id_count - 1)
        self._forget()

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``eos_id`` appended to each text, and the offsets of the texts."""
        ids, offsets = (
            self._encode_fragments(texts)
            if self._by_fragment
            else self._encode_whole(texts)
        )
        return np.insert(ids.astype("<u4"), offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            list(map(len, encoded))
        )

    def _encode_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = strings_to_buffers(texts)
        splits = _find_safe_split_points(data, text_offsets)
        fragments = buffers_to_strings(
            data, splits, pa.large_binary()
        ).dictionary_encode()
        starts, lengths = self._memo_ranges(fragments.dictionary)[
            fragments.indices.to_numpy()
        ].T
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(splits, text_offsets)],
        )

    def _memo_ranges(self, fragments: pa.Array) -> np.ndarray:
        """Return the (start, length) of each distinct fragment's ids in the cache, after adding any cache misses."""
        if len(self._ids) > MEMO_IDS:
            self._forget()
        fragment_bytes = fragments.to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, fragment_bytes)), "S16"
        )
        order = np.argsort(digests)
        digests = digests[order]
        fragment_bytes = fragment_bytes[order]
        positions = np.searchsorted(self._digests, digests)
        ranges = self._ranges[positions]
        is_miss = self._digests[positions] != digests
        if is_miss.any():
            ids, offsets = self._encode_each(fragment_bytes[is_miss].tolist())
            ranges[is_miss] = np.column_stack(
                [len(self._ids) + offsets[:-1], np.diff(offsets)]
            )
            self._ids = np.concatenate([self._ids, ids])
            self._ranges = np.insert(
                self._ranges, positions[is_miss], ranges[is_miss], axis=0
            )
            self._digests = np.insert(
                self._digests, positions[is_miss], digests[is_miss]
            )
        ranges[order] = ranges.copy()
        return ranges

    def _encode_each(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [fragment.decode() for fragment in fragments]
        batches = (
            [words[start : start + FRAGMENTS_PER_CALL]]
            for start in range(0, len(words), FRAGMENTS_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode(batch)[0].ids for batch in batches),
            self._id_type,
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, fragments))),
        )

    def _forget(self) -> None:
        """Reset the cache: sorted fragment digests, terminated by a max-value sentinel, and their id ranges."""
        self._digests = np.array([b"\xff" * 16], "S16")
        self._ranges = np.zeros((1, 2), np.int32)
        self._ids = np.empty(0, self._id_type)


def _supports_split_encoding(config: dict) -> bool:
    """Check for a plain byte-level BPE that covers all bytes and has no added token containing a split point."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]

    def is_split_safe(token: dict) -> bool:
        is_plain = token["content"].isascii() and not set(token["content"]) & set(
            " \t\n\r.,"
        )
        return is_plain and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        not config.get("normalizer")
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_split_safe, config.get("added_tokens", [])))
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, starts of whitespace runs, and periods or commas after an ASCII letter."""
    classes = _BYTE_CLASS[data]
    before, after = classes[:-1], classes[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (after == _SPACE) & (before > _SPACE) | (after == _STOP) & (
        before == _LETTER
    )
    is_split[2:-1] &= ~((before[1:] == _TRAILING) & _IS_UNICODE_SPACE_BYTE[data[:-2]])
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
