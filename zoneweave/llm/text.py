"""Executor-side tokenization of Arrow text batches.

Each batch is dictionary-encoded into a vocabulary and an array of codes, so that slow Python code
runs once per distinct word and everything else is vectorized.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text to process at a time. Intermediate arrays use roughly 20x as much memory.
SLICE_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Tokenized texts, stored as a flat array of ``vocabulary`` indices with per-text offsets."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each token."""
        return offsets_to_segment_ids(self.offsets)

    def rewritten(self, replacements: pa.StringArray) -> "Words":
        """Replace each vocabulary word with the words, if any, of its ``replacements`` entry."""
        new_words = split_words(replacements)
        counts = new_words.lengths()[self.codes]
        codes = new_words.codes[ranges(new_words.offsets[self.codes], counts)]
        return Words(
            new_words.vocabulary, codes, lengths_to_offsets(counts)[self.offsets]
        )

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of roughly ``slice_bytes`` each.

    Texts are never split, so a slice that ends in a long text can be larger.
    """
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = [
        0,
        *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across tasks."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    ngram_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + n_windows]
    return mix_bits(ngram_hashes)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash finalizer, so every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
