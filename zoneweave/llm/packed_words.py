"""Utilities for shuffling corpus words in packed rows instead of one row per word.

Texts are tokenized one *slice* at a time. A slice's per-word data and lookup requests are shuffled
as one row per vocabulary hash *bucket*, with words space-delimited and numbers serialized as bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from zoneweave.llm.text import (
    iter_slices,
    lengths_to_offsets,
    mix_bits,
    split_words,
    hash_strings,
)
from zoneweave.scaling.staging import stage

# Target number of packed words, including duplicates, that a task counts or looks up at a time.
WORDS_PER_GROUP = 500_000

# Larger slices deduplicate more words locally, which reduces shuffle size.
_SLICE_BYTES = 5 << 20
# Words up to this many bytes use a vectorized hash over 64-bit blocks; longer ones are hashed
# individually.
_SHORT_WORD_BYTES = 24
# Each slice is a multi-megabyte row, so writers and readers must buffer only a few at a time.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


class TokenizedTexts(NamedTuple):
    """A batch of texts, dictionary-encoded as one ``sequence`` of indices into ``words``.

    Index ``len(words)`` is the end-of-text token. It follows each text and also precedes the first.
    """

    words: pa.StringArray
    sequence: np.ndarray

    def valued(self, word_values: np.ndarray, end_value: float = 0) -> np.ndarray:
        """Map each token to its word's value, using ``end_value`` for end-of-text tokens."""
        return np.append(word_values, word_values.dtype.type(end_value)).take(
            self.sequence
        )

    def ends(self) -> np.ndarray:
        return np.flatnonzero(self.sequence == len(self.words))

    def places_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the sequence positions of the given words, grouped in ``word_indices`` order."""
        word_ranks = np.zeros(len(self.words), np.int32)
        word_ranks[word_indices] = 1 + np.arange(len(word_indices))
        token_ranks = self.valued(word_ranks)
        positions = np.flatnonzero(token_ranks > 0)
        # Sorting rank and position packed into one int64 is several times faster than an argsort.
        return (
            np.sort(token_ranks[positions].astype(np.int64) << 32 | positions)
            & 0xFFFFFFFF
        )


class BucketIndex(NamedTuple):
    """An index of words by hash bucket.

    ``order`` sorts the words by bucket, ``filled`` lists the non-empty buckets, and ``offsets``
    gives their boundaries in ``order``.
    """

    order: np.ndarray
    filled: np.ndarray
    offsets: np.ndarray

    def rows(self, words: pa.StringArray, **numbers: np.ndarray) -> dict:
        """Pack ``words`` and each array in ``numbers`` into columns with one row per ``bucket``."""
        return {
            "bucket": self.filled,
            "words": pack_words(words.take(self.order), self.offsets),
            **{
                name: pack(values[self.order], self.offsets)
                for name, values in numbers.items()
            },
        }


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return 32-bit hashes for bucketing and lookup. They can collide, so are never word ids."""
    prefixes = pc.binary_slice(words.cast(pa.binary()), 0, _SHORT_WORD_BYTES).view(
        pa.string()
    )
    padded = pc.ascii_rpad(prefixes, _SHORT_WORD_BYTES).buffers()[2] or b""
    hashes = np.zeros(len(words), np.uint64)
    for block in np.ndarray((len(words), _SHORT_WORD_BYTES // 8), np.uint64, padded).T:
        hashes = mix_bits(hashes + block)
    is_long = pc.binary_length(words).to_numpy() > _SHORT_WORD_BYTES
    hashes[is_long] = hash_strings(words.filter(is_long))
    return hashes.astype(np.uint32)


def group_by_bucket(hashes: np.ndarray, n_buckets: int) -> BucketIndex:
    buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(sizes).astype(np.int32)
    return BucketIndex(
        np.argsort(buckets, kind="stable"),
        nonempty_buckets,
        lengths_to_offsets(sizes[nonempty_buckets]),
    )


def estimate_bucket_count(slices: DataFrame, n_extra_words: int = 0) -> int:
    """Return the bucket count needed for the slices' total ``n_words`` plus ``n_extra_words``."""
    return (
        (slices.agg(F.sum("n_words")).first()[0] or 0) + n_extra_words
    ) // WORDS_PER_GROUP + 1


def tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    """Yield each slice of rows with the tokens of its ASCII-lowercased ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            words, codes, offsets = split_words(
                pc.ascii_lower(batch["text"][row_slice])
            )
            yield batch[row_slice], TokenizedTexts(
                words, np.insert(codes, offsets, len(words))
            )


def stage_slices(slices: DataFrame) -> DataFrame:
    """Add a unique ``slice`` id to a DataFrame with one row per slice, then stage it."""
    return stage(
        slices.withColumn("slice", monotonically_increasing_id()),
        _LARGE_ROW_WRITE_OPTIONS,
    )


def stage_tokens(texts: DataFrame) -> DataFrame:
    """Tokenize ``text`` once and stage the result for reuse across passes.

    Each slice includes per-word occurrence counts (``uses``) and ``hashes``.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, (words, sequence) in tokenize_batches(batches):
            yield pa.record_batch(
                {
                    "n_words": [len(words)],
                    "words": pack_words(words),
                    "uses": pack(np.bincount(sequence)[:-1].astype(np.int32)),
                    "hashes": pack(hash_words(words)),
                    "sequence": pack(sequence),
                }
            )

    schema = "n_words bigint, words string, uses binary, hashes binary, sequence binary"
    return stage_slices(texts.select("text").mapInArrow(tokenize_partition, schema))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def tokens_from_row(row: pa.RecordBatch) -> TokenizedTexts:
    """Deserialize the tokens in one row of ``stage_tokens`` output."""
    return TokenizedTexts(unpack_words(row["words"]), unpack(row["sequence"], np.int32))


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.BinaryArray:
    """Serialize each segment of ``values`` to bytes. Without ``offsets``, use a single segment."""
    byte_offsets = (
        np.array([0, len(values)] if offsets is None else offsets) * values.itemsize
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike) -> np.ndarray:
    """Deserialize packed segments into one flat array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def pack_words(
    words: pa.StringArray, offsets: np.ndarray | None = None
) -> pa.StringArray:
    """Join each segment of ``words`` with spaces. Without ``offsets``, use a single segment."""
    list_offsets = pa.array([0, len(words)] if offsets is None else offsets, pa.int32())
    return pc.binary_join(
        pa.ListArray.from_arrays(list_offsets, words.cast(pa.string())), " "
    )


def unpack_words(packed: pa.Array | pa.ChunkedArray) -> pa.StringArray:
    """Split packed segments into one flat array of words."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    nonempty = packed.cast(pa.string()).filter(pc.not_equal(packed, ""))
    return pc.ascii_split_whitespace(nonempty).flatten()
