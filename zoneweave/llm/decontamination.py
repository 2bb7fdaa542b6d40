"""Benchmark contamination detection using approximate word-level substring matching.

An item of n words has leaked into a document if some substring of the document is within
k = floor(n * error rate) word insertions, deletions and substitutions of it. By the pigeonhole
principle, if the item is split into k + 1 segments, at least one must match exactly. Documents are
therefore scanned for exact segment matches, and only the span around each match is verified, with
Myers' bit-parallel edit distance (JACM, 1999).

Words are lowercased and stripped of punctuation. Each Chinese or Japanese character is one word.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    size,
)

from zoneweave.llm.text import (
    Words,
    iter_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    hash_ngrams,
    split_words,
)
from zoneweave.scaling.ordering import with_running_totals
from zoneweave.scaling.staging import IterativeStagingScope, stage

# Bytes of benchmark text serialized with each task. Larger benchmarks need multiple corpus scans.
BENCHMARK_BYTES_PER_SCAN = 16 << 20

_ITEM_OVERHEAD_BYTES = 32
_LEAK = pa.struct(
    [("item_id", pa.int64()), ("edits", pa.int32()), ("item_words", pa.int32())]
)
_LEAKS = "array<struct<item_id bigint, edits int, item_words int>>"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of (``item_id``, ``edits``, ``item_words``).

    ``benchmark`` must have ``item_id`` and ``text`` columns, and is deduplicated. Items without
    words never match. Very short items match wherever their words occur, so filter them out first.
    Documents without words are never flagged, and long documents are not truncated. Documents are
    processed independently without a shuffle, so duplicates are preserved. Either input may be empty.
    """
    docs = docs.withColumn("leaks", array().cast(_LEAKS))
    leak_exprs = _iter_leak_expressions(benchmark, error_rate)
    with IterativeStagingScope() as staging:
        for scan_index, leak_expr in enumerate(leak_exprs):
            docs = staging.advance(docs) if scan_index else docs
            docs = docs.withColumn("leaks", concat("leaks", leak_expr))
    return docs.withColumn("contaminated", size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag, preserving all columns."""
    leak_exprs = _iter_leak_expressions(benchmark, error_rate)
    with IterativeStagingScope() as staging:
        for scan_index, leak_expr in enumerate(leak_exprs):
            docs = staging.advance(docs) if scan_index else docs
            docs = docs.filter(size(leak_expr) == 0)
    return docs


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Bit i of ``vert_pos`` and ``vert_neg`` marks a vertical delta of +1 or -1 at row i of the current
    column of the distance matrix, so a few integer operations advance the entire column.
    """
    match_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance


def _iter_leak_expressions(benchmark: DataFrame, error_rate: float) -> Iterator[Column]:
    """Return one expression per benchmark batch that finds the batch's items in ``text``."""
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    rate = Fraction(error_rate).limit_denominator(10**6)
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    items = items.filter("text IS NOT NULL").distinct().withColumn("whole", lit(0))
    item_bytes = octet_length("text").cast("long") + _ITEM_OVERHEAD_BYTES
    batched_items = stage(
        with_running_totals(
            stage(items), ["whole"], ["item_id", "text"], item_bytes
        ).selectExpr(
            "item_id",
            "text",
            f"running_total div {BENCHMARK_BYTES_PER_SCAN} AS portion",
        )
    )
    return (
        _build_leak_expression(
            batched_items.filter(col("portion") == batch_id)
            .toArrow()
            .sort_by("item_id"),
            rate,
        )
        for (batch_id,) in sorted(batched_items.select("portion").distinct().collect())
    )


def _build_leak_expression(items: pa.Table, error_rate: Fraction) -> Column:
    @arrow_udf(_LEAKS)
    def detect_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _SegmentIndex(items, error_rate)
        for texts in batches:
            leaks = [
                text_leaks
                for row_slice in iter_slices(texts)
                for text_leaks in index.search(texts[row_slice])
            ]
            yield pa.array(leaks, pa.list_(_LEAK))

    return detect_leaks(make_valid_utf8("text"))


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    cjk_split = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return words.rewritten(cjk_split)


class _SegmentIndex:
    """Index of benchmark item segments, keyed by length and hash."""

    def __init__(self, items: pa.Table, error_rate: Fraction):
        words = _tokenize(items["text"])
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._offsets = words.offsets
        self._lengths = words.lengths()
        self._budgets = self._lengths * error_rate.numerator // error_rate.denominator

        segment_offsets = lengths_to_offsets(
            np.minimum(self._budgets + 1, self._lengths)
        )
        item_indices = offsets_to_segment_ids(segment_offsets)
        segment_indices = np.arange(len(item_indices)) - segment_offsets[item_indices]
        item_lengths = self._lengths[item_indices]
        n_segments = self._budgets[item_indices] + 1
        starts = segment_indices * item_lengths // n_segments
        widths = (segment_indices + 1) * item_lengths // n_segments - starts
        self._pieces = {}
        for width in np.unique(widths).tolist():
            segment_items = item_indices[widths == width]
            segment_starts = starts[widths == width]
            hashes = hash_ngrams(self._words, width)[
                self._offsets[segment_items] + segment_starts
            ]
            order = np.argsort(hashes)
            self._pieces[width] = _SegmentHashTable(
                hashes[order], segment_items[order], segment_starts[order]
            )

    def search(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Return the leaks found in each text, in benchmark item order."""
        words = _tokenize(texts)
        hashes = words.hashes()
        leaks = [[] for _ in range(len(texts))]
        for (text_index, item_index), spans in sorted(
            self._stretches(words, hashes).items()
        ):
            pattern = self._words[
                self._offsets[item_index] : self._offsets[item_index + 1]
            ].tolist()
            edits = min(
                min_substring_edit_distance(pattern, hashes[start:end].tolist())
                for start, end in _merge_intervals(spans)
            )
            if edits <= self._budgets[item_index]:
                leaks[text_index].append((self._ids[item_index], edits, len(pattern)))
        return leaks

    def _stretches(
        self, words: Words, hashes: np.ndarray
    ) -> dict[tuple[int, int], set]:
        """Return the candidate spans for each (text, item) pair with an exact segment match."""
        spans = defaultdict(set)
        for width, table in self._pieces.items():
            positions, item_indices, segment_starts = table.hits(
                hash_ngrams(hashes, width)
            )
            text_indices = np.searchsorted(words.offsets, positions, "right") - 1
            max_edits = self._budgets[item_indices]
            starts = np.maximum(
                positions - segment_starts - max_edits, words.offsets[text_indices]
            )
            ends = positions - segment_starts + self._lengths[item_indices] + max_edits
            ends = np.minimum(ends, words.offsets[text_indices + 1])
            for text_index, item_index, start, end in np.stack(
                [text_indices, item_indices, starts, ends], axis=1
            ).tolist():
                spans[text_index, item_index].add((start, end))
        return spans


class _SegmentHashTable:
    """Equal-length segments sorted by hash, with a bitmap prefilter that rejects most misses."""

    def __init__(
        self, hashes: np.ndarray, item_indices: np.ndarray, starts: np.ndarray
    ):
        self._hashes = hashes
        self._items = item_indices
        self._starts = starts
        n_bits = len(hashes).bit_length() + 5
        self._shift = np.uint64(64 - n_bits)
        self._occupied = np.zeros(1 << n_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def hits(
        self, ngram_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, item index and offset within the item of each segment match."""
        positions = np.flatnonzero(
            self._occupied[(ngram_hashes >> self._shift).view(np.int64)]
        )
        first_matches = np.searchsorted(self._hashes, ngram_hashes[positions], "left")
        counts = (
            np.searchsorted(self._hashes, ngram_hashes[positions], "right")
            - first_matches
        )
        segment_indices = ranges(first_matches, counts)
        return (
            np.repeat(positions, counts),
            self._items[segment_indices],
            self._starts[segment_indices],
        )


def _merge_intervals(intervals: set[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping intervals so that no word is checked twice."""
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
