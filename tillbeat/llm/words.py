"""Vectorized helpers for batches of texts: byte buffers, word splitting and n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_keys(seed: int, count: int) -> np.ndarray:
    """Generate pseudo-random 64-bit keys that are reproducible across machines and NumPy versions."""
    state = mix64(np.array([seed % (1 << 64)], np.uint64))
    return mix64(state + np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the texts in that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a zero-copy string array from ``data`` and byte ``offsets``; the inverse of ``strings_to_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` consecutive hashes into one n-gram hash."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, n):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    ``ids`` index into ``vocabulary``, and ``owner`` holds the index of each word's source text. Values that depend
    only on the word itself are computed once per vocabulary entry and then looked up.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    text_count: int

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        return cls.chosen(
            tokens, text_indices, pc.binary_length(tokens).to_numpy() > 0, len(texts)
        )

    @classmethod
    def chosen(
        cls,
        tokens: pa.Array,
        text_indices: np.ndarray,
        is_word: np.ndarray,
        text_count: int,
    ) -> "Words":
        """Build an instance from the ``tokens`` selected by the ``is_word`` mask."""
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices[is_word],
            text_count,
        )

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's word count, or its sum of the per-word integer ``weights`` if given."""
        return np.bincount(self.owner, weights, self.text_count).astype(np.int64)

    def run_starts(self, n: int) -> np.ndarray:
        """Return the start positions of the n-grams that don't cross a text boundary."""
        num_ngrams = max(len(self.ids) - n + 1, 0)
        return np.flatnonzero(
            self.owner[:num_ngrams] == self.owner[n - 1 : n - 1 + num_ngrams]
        )
