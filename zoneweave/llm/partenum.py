"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, VLDB 2006).

Sets with a high Jaccard similarity have similar sizes and a small Hamming distance. Within a size
band, shingles are hash-partitioned into *parts*, and each part into three *cells*. A signature is
a hash of a set's elements in two of a part's three cells. One differing element changes two of the
part's three signatures, and a second is needed to change the third. There are enough parts to
guarantee that two similar sets share at least one signature.

Prefix filtering preserves this guarantee. Each set keeps only its rarest signatures, just enough
that they cannot all change within the allowed distance, so both sets keep their rarest common
signature. This prunes boilerplate signatures, as well as every signature of a set with too much
unique content to match any other.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zoneweave.llm.text import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    mix_bits,
    hash_ngrams,
    split_words,
)

_CELLS = 3
# Number of shingles per matrix multiplication when computing intersection sizes.
_STRIP_SIZE = 2048


class ShingleSets(NamedTuple):
    """Sets of shingle hashes, each sorted ascending, stored as a flat array with offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


class Signatures(NamedTuple):
    """Signatures grouped by *entry*, where an entry is one (set, size band) pair."""

    values: np.ndarray
    offsets: np.ndarray
    sets: np.ndarray
    tolerated_differences: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for ``width``-word shingles and a Jaccard similarity ``threshold``."""

    width: int
    threshold: Fraction

    def shingle(self, texts: pa.Array | pa.ChunkedArray) -> ShingleSets:
        """Return the distinct shingle hashes of each text.

        A text shorter than ``width`` words produces one shingle, or none if it is blank.
        """
        words = split_words(pc.ascii_lower(texts))
        lengths = words.lengths()
        starts = lengths_to_offsets(lengths + self.width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], lengths)] = words.hashes()
        counts = np.maximum(lengths - self.width + 1, np.minimum(lengths, 1))
        shingles = hash_ngrams(padded, self.width)[ranges(starts[:-1], counts)]

        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return ShingleSets(shingles[is_first], lengths_to_offsets(is_first)[offsets])

    def sign(self, sets: ShingleSets) -> Signatures:
        """Compute each set's signatures for its size band and those of larger sets it could match.

        A band covers the sizes above one power of two, up to and including the next.
        """
        sizes = sets.sizes()
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        bands = []
        for exponent in range(int(max_match_sizes.max(initial=0)).bit_length() + 1):
            band_max = 1 << exponent
            set_ids = np.flatnonzero(
                (sizes <= band_max) & (max_match_sizes > band_max // 2)
            )
            values = self._sign_in_band(sets, set_ids, band_max)
            combined_sizes = sizes[set_ids] + np.minimum(
                max_match_sizes[set_ids], band_max
            )
            counts = np.full(len(set_ids), self._parts(band_max) * _CELLS)
            bands.append((values, counts, set_ids, self._differences(combined_sizes)))
        values, counts, set_ids, max_distances = map(np.concatenate, zip(*bands))
        return Signatures(values, lengths_to_offsets(counts), set_ids, max_distances)

    def matches(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both set indices and the exact Jaccard similarity of each matching pair."""
        sizes = sets.sizes()
        set_ids = offsets_to_segment_ids(sets.offsets)
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        _, features, frequencies = np.unique(
            sets.shingles, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[features] > 1
        n_shared = np.bincount(set_ids[is_shared], minlength=len(sizes))
        can_match = (n_shared > 0) & (denominator * n_shared >= numerator * sizes)
        shingle_mask = is_shared & can_match[set_ids]

        candidates = np.flatnonzero(can_match)
        rows = np.searchsorted(candidates, set_ids[shingle_mask])
        overlaps = _pairwise_intersection_sizes(
            len(candidates), rows, features[shingle_mask]
        )
        min_overlap = -(-numerator * sizes[candidates] // denominator)
        left, right = np.nonzero(np.triu(overlaps >= min_overlap, 1))
        intersection = overlaps[left, right].astype(np.int64)
        left, right = candidates[left], candidates[right]
        union = sizes[left] + sizes[right] - intersection
        is_match = denominator * intersection >= numerator * union
        return left[is_match], right[is_match], intersection[is_match] / union[is_match]

    def _differences(self, combined_sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum Hamming distance of two matching sets, given their combined size."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return combined_sizes * (denominator - numerator) // (denominator + numerator)

    def _parts(self, band_max: int) -> int:
        """Return a band's part count: enough for full recall, plus extra for prefix filtering."""
        min_parts = self._differences(2 * band_max) // 2 + 1
        return math.ceil(1.15 * min_parts + 3 * math.sqrt(min_parts))

    def _sign_in_band(
        self, sets: ShingleSets, set_ids: np.ndarray, band_max: int
    ) -> np.ndarray:
        sizes = sets.sizes()[set_ids]
        n_cells = self._parts(band_max) * _CELLS
        shingles = sets.shingles[ranges(sets.offsets[set_ids], sizes)]
        cell_indices = np.repeat(np.arange(len(set_ids)) * n_cells, sizes)
        cell_indices += (shingles % np.uint64(n_cells)).astype(np.int64)
        cell_sums = np.zeros(len(set_ids) * n_cells, np.uint64)
        np.add.at(cell_sums, cell_indices, shingles)
        cells_by_part = cell_sums.reshape(-1, _CELLS)
        leave_one_out_sums = (sum(cells_by_part.T)[:, None] - cells_by_part).reshape(
            -1, n_cells
        )
        subset_salts = mix_bits(
            np.arange(n_cells, dtype=np.uint64) + np.uint64(band_max << 32)
        )
        return mix_bits((leave_one_out_sums + subset_salts).ravel())


def select_rarest_shared_signatures(
    signatures: Signatures, keys: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Apply prefix filtering and return the indices of the signatures to use as blocking keys.

    Signatures are ranked by their corpus ``frequencies``, with ties broken by ``keys``.
    """
    entry_ids = offsets_to_segment_ids(signatures.offsets)
    is_unique = frequencies == 1
    unique_per_part = sum(is_unique.reshape(-1, _CELLS).T)
    min_differences = (unique_per_part > 0).astype(np.int64) + (
        unique_per_part == _CELLS
    )
    remaining_budget = signatures.tolerated_differences - np.bincount(
        entry_ids[::_CELLS], min_differences, len(signatures.sets)
    )
    eligible_indices = np.flatnonzero(remaining_budget[entry_ids] >= 0)
    order = np.lexsort(
        (
            keys[eligible_indices],
            frequencies[eligible_indices],
            entry_ids[eligible_indices],
        )
    )

    # In rank order, a part's first and last signatures each take one differing element to change.
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    ranks_by_part = ranks.reshape(-1, _CELLS)
    costs = np.zeros(len(order), np.int64)
    costs[ranks_by_part.min(axis=1)] = costs[ranks_by_part.max(axis=1)] = 1
    sorted_indices = eligible_indices[order]
    entry_ids = entry_ids[sorted_indices]
    prefix_costs = lengths_to_offsets(costs)[:-1]
    prefix_costs -= prefix_costs[np.searchsorted(entry_ids, entry_ids)]
    return sorted_indices[
        (prefix_costs <= signatures.tolerated_differences[entry_ids])
        & ~is_unique[sorted_indices]
    ]


def _pairwise_intersection_sizes(
    n_sets: int, rows: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Compute the matrix of pairwise intersection sizes from (set, feature) pairs."""
    order = np.argsort(features)
    rows, features = rows[order], features[order]
    columns = np.cumsum(np.diff(features, prepend=features[:1]) > 0)
    overlaps = np.zeros((n_sets, n_sets), np.int32)
    for start_col in range(0, columns.max(initial=-1) + 1, _STRIP_SIZE):
        strip = slice(*np.searchsorted(columns, [start_col, start_col + _STRIP_SIZE]))
        incidence = np.zeros(
            (n_sets, columns[strip.stop - 1] - start_col + 1), np.float32
        )
        incidence[rows[strip], columns[strip] - start_col] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
