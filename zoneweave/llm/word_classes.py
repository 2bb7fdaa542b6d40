"""Two-step exchange clustering that assigns every word in a corpus to a class.

Step one runs the exchange algorithm to convergence on *symbols*: each frequent word has its own
symbol, and the remaining words are pooled by suffix. Every token contributes to the fixed-size
symbol bigram matrix. Step two runs one exchange pass in Spark over the pooled words, whose number
is unbounded, moving each from its suffix's class to the class that best explains its neighbours. As
in Uszkoreit and Brants (ACL 2008), words move in parallel, using the class counts from step one.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, log2, octet_length

from zoneweave.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    compute_neighbour_gains,
)
from zoneweave.llm.packed_words import (
    group_by_bucket,
    estimate_bucket_count,
    iter_rows,
    pack,
    stage_tokens,
    tokens_from_row,
    unpack,
    unpack_words,
)
from zoneweave.llm.text import lengths_to_offsets, hash_strings
from zoneweave.scaling.staging import IterativeStagingScope, stage

# Target distinct words and tokens per bucket. A task sums neighbour counts one bucket at a time.
WORDS_PER_BUCKET = 30_000
TOKENS_PER_BUCKET = 4_000_000

_ENDING_BYTES = 3
# Longer words are never collected to the driver, so limiting the word count also bounds memory.
_LONGEST_FETCHED_BYTES = 48


class SymbolTable(NamedTuple):
    """Word-to-symbol mapping: 0 is end of text, followed by suffix pools, then frequent words."""

    frequent_words: pa.StringArray
    n_pools: int

    def size(self) -> int:
        return 1 + self.n_pools + len(self.frequent_words)

    def of(self, words: pa.StringArray) -> np.ndarray:
        stripped = pc.ascii_rtrim(words, string.punctuation).cast(pa.binary())
        suffixes = pc.binary_slice(stripped, -_ENDING_BYTES).dictionary_encode()
        pool_ids = (hash_strings(suffixes.dictionary) % np.uint64(self.n_pools)).astype(
            np.int32
        )
        rank = pc.index_in(words, self.frequent_words).fill_null(-1).to_numpy()
        return 1 + np.where(
            rank < 0, pool_ids[suffixes.indices.to_numpy()], self.n_pools + rank
        )


class WordClasses(NamedTuple):
    """Each ``word`` with its count ``n`` and ``word_class``. Unseen words use their symbol's class."""

    vocabulary: DataFrame
    symbols: SymbolTable
    symbol_classes: np.ndarray


def cluster_words(
    texts: DataFrame,
    n_classes: int,
    n_frequent_words: int,
    ending_pools: int,
    least_count: int,
) -> WordClasses:
    """Cluster words into classes 1 to ``n_classes``.

    A pooled word with fewer than ``least_count`` occurrences keeps the class of its suffix.
    """
    with IterativeStagingScope() as staging:
        slices = stage_tokens(texts)
        classes = cluster_tokens(
            slices, n_classes, n_frequent_words, ending_pools, least_count
        )
        staging.clear(keep_last=1)
    return classes


def cluster_tokens(
    slices: DataFrame,
    n_classes: int,
    n_frequent_words: int,
    ending_pools: int,
    least_count: int,
) -> WordClasses:
    """Cluster words as in ``cluster_words``, from texts already tokenized by ``stage_tokens``."""
    with IterativeStagingScope() as staging:
        word_counts = stage(_count_words(slices))
        frequent = get_most_frequent_words(word_counts, n_frequent_words)
        symbols = SymbolTable(frequent["word"].combine_chunks(), ending_pools)
        bigrams = _count_bigrams(slices, symbols)
        classes = run_exchange_clustering(bigrams, n_classes).astype(np.int16)
        gains = compute_neighbour_gains(
            count_class_bigrams(bigrams, classes, n_classes + 1)
        )

        frequent_classes = frequent.append_column(
            "word_class", [classes[1 + ending_pools :]]
        )
        n_words, n_tokens = word_counts.selectExpr(
            "count(*)", "coalesce(sum(n), 0)"
        ).first()
        n_buckets = max(n_words // WORDS_PER_BUCKET, n_tokens // TOKENS_PER_BUCKET) + 1
        downcast_classes = classes.astype(np.min_scalar_type(n_classes))
        neighbours = _collect_neighbour_classes(
            slices, symbols, downcast_classes, n_buckets
        )
        reassigned = _reassign_word_classes(
            neighbours, symbols, downcast_classes, gains, least_count
        )
        vocabulary = staging.advance(
            reassigned.union(slices.sparkSession.createDataFrame(frequent_classes))
        )
    return WordClasses(vocabulary, symbols, classes)


def get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words, prefiltering by count to avoid sorting the long tail."""
    short_words = vocabulary.filter(octet_length("word") <= _LONGEST_FETCHED_BYTES)
    magnitude = floor(log2("n"))
    min_magnitude = running_total = 0
    for min_magnitude, n_words in sorted(
        short_words.groupBy(magnitude).count().collect(), reverse=True
    ):
        running_total += n_words
        if running_total >= limit:
            break
    return (
        short_words.filter(magnitude >= min_magnitude)
        .orderBy(desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def _count_words(slices: DataFrame) -> DataFrame:
    n_buckets = estimate_bucket_count(slices)

    def split_into_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            buckets = group_by_bucket(unpack(row["hashes"], np.uint32), n_buckets)
            word_counts = unpack(row["uses"], np.int32)
            yield pa.record_batch(
                buckets.rows(unpack_words(row["words"]), uses=word_counts)
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        encoded = unpack_words(bucket["words"]).dictionary_encode()
        totals = np.bincount(
            encoded.indices.to_numpy(), unpack(bucket["uses"], np.int32)
        )
        return pa.table({"word": encoded.dictionary, "n": totals.astype(np.int64)})

    return (
        slices.select("words", "uses", "hashes")
        .mapInArrow(split_into_buckets, "bucket int, words string, uses binary")
        .groupBy("bucket")
        .applyInArrow(merge_counts, "word string, n bigint")
    )


def _count_bigrams(slices: DataFrame, symbols: SymbolTable) -> np.ndarray:
    """Build the square symbol bigram matrix by counting per partition, then merging row by row."""
    size = symbols.size()
    schema = "symbol int, followers array<int>, counts array<bigint>"

    def to_sparse_row(symbol: int, counts: np.ndarray) -> dict:
        successors = np.flatnonzero(counts).astype(np.int32)
        return {
            "symbol": np.int32(symbol),
            "followers": successors,
            "counts": counts[successors],
        }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((size, size), np.int64)
        for tokens in map(tokens_from_row, iter_rows(batches)):
            sequence = tokens.valued(symbols.of(tokens.words).astype(np.int64))
            np.add.at(matrix.ravel(), sequence[:-1] * size + sequence[1:], 1)
        if rows := [
            to_sparse_row(symbol, matrix[symbol])
            for symbol in np.flatnonzero(matrix.any(axis=1))
        ]:
            yield pa.RecordBatch.from_pylist(rows)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [
            to_sparse_row(*total) for total in _sum_matrix_rows(batches, size).items()
        ]:
            yield pa.RecordBatch.from_pylist(rows)

    partial_counts = slices.select("words", "sequence").mapInArrow(
        count_partition, schema
    )
    rows = partial_counts.repartition("symbol").mapInArrow(merge_counts, schema)
    bigrams = np.zeros((size, size))
    for symbol, counts in _sum_matrix_rows(rows.toArrow().to_batches(), size).items():
        bigrams[symbol] = counts
    return bigrams


def _sum_matrix_rows(
    batches: Iterable[pa.RecordBatch], size: int
) -> dict[int, np.ndarray]:
    totals = defaultdict(lambda: np.zeros(size, np.int64))
    for batch in batches:
        for symbol, successors, counts in zip(*batch.columns):
            totals[symbol.as_py()][
                successors.values.to_numpy()
            ] += counts.values.to_numpy()
    return totals


def _collect_neighbour_classes(
    slices: DataFrame, symbols: SymbolTable, classes: np.ndarray, n_buckets: int
) -> DataFrame:
    """Pack the pooled ``words`` of each slice into one row per vocabulary bucket.

    ``uses`` holds each word's occurrence count. ``before`` and ``after`` hold the classes of the
    previous and next token for each occurrence, grouped by word.
    """

    def pack_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            tokens = tokens_from_row(row)
            word_symbols = symbols.of(tokens.words)
            pooled_indices = np.flatnonzero(word_symbols <= symbols.n_pools)
            word_counts = unpack(row["uses"], np.int32)[pooled_indices]
            buckets = group_by_bucket(
                unpack(row["hashes"], np.uint32)[pooled_indices], n_buckets
            )

            positions = tokens.places_of(pooled_indices[buckets.order])
            sequence = tokens.valued(classes[word_symbols])
            token_offsets = lengths_to_offsets(word_counts[buckets.order])[
                buckets.offsets
            ]
            yield pa.record_batch(
                {
                    **buckets.rows(tokens.words.take(pooled_indices), uses=word_counts),
                    "before": pack(sequence[positions - 1], token_offsets),
                    "after": pack(sequence[positions + 1], token_offsets),
                }
            )

    schema = "bucket int, words string, uses binary, before binary, after binary"
    return slices.mapInArrow(pack_neighbours, schema)


def _reassign_word_classes(
    neighbours: DataFrame,
    symbols: SymbolTable,
    classes: np.ndarray,
    gains: np.ndarray,
    least_count: int,
) -> DataFrame:
    """Stream each bucket to sum neighbour counts, then assign each word its highest-gain class."""
    n_classes = gains.shape[1]

    def reassign_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.array([], pa.string())
        counts = np.zeros(0)
        for batch in batches:
            encoded = pa.concat_arrays(
                [words, unpack_words(batch["words"])]
            ).dictionary_encode()
            word_offsets = encoded.indices.to_numpy()[len(words) :].astype(
                np.int64
            ) * len(gains)
            row_offsets = word_offsets.repeat(unpack(batch["uses"], np.int32))
            words = encoded.dictionary
            counts = np.pad(counts, (0, len(words) * len(gains) - len(counts)))
            np.add.at(counts, row_offsets + unpack(batch["before"], classes.dtype), 1.0)
            np.add.at(
                counts[n_classes:],
                row_offsets + unpack(batch["after"], classes.dtype),
                1.0,
            )
        counts = counts.reshape(len(words), -1)
        word_counts = counts.sum(axis=1).astype(np.int64) // 2
        best_classes = 1 + (counts @ gains[:, 1:]).argmax(axis=1)
        word_classes = np.where(
            word_counts < least_count, classes[symbols.of(words)], best_classes
        )
        yield pa.record_batch(
            {
                "word": words,
                "n": word_counts,
                "word_class": word_classes.astype(np.int16),
            }
        )

    schema = "word string, n bigint, word_class smallint"
    return neighbours.groupBy("bucket").applyInArrow(reassign_bucket, schema)
