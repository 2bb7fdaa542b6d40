"""Candidate generation, the first phase of the Jaccard join.

Documents are partitioned into blocks of bounded size. Each block sends its distinct PartEnum
signatures to counting tasks (counters), receives the counts of those shared by multiple texts, and
then selects the signatures on which to match each text. A signature is emitted once per block, so
duplicates never create a hot key. Signatures are shuffled as packed arrays, one per block and
counter.

Near-duplicates share hundreds of signatures. To pair them a few times instead of hundreds, each
signature is replaced by a *group* label: the maximum, over the texts with that signature, of each
text's minimum shingle. Texts that share a signature also share its group, and most of a text's
signatures map to the same group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from zoneweave.llm.partenum import (
    PartEnum,
    ShingleSets,
    Signatures,
    select_rarest_shared_signatures,
)
from zoneweave.llm.text import iter_slices, offsets_to_segment_ids
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import stage

# Target text size per block, which also determines the number of signatures per counter.
BLOCK_BYTES = 6 << 20
# Per-row overhead added to the text size. Short texts have many signatures for their length.
_ROW_BYTES = 200

_PACKED = (
    "block int, counter int, keys array<int>, holders array<int>, labels array<bigint>"
)
_GROUPED = "doc_id bigint, n_shingles bigint, copy_of bigint, groups array<bigint>, text string"


def build_candidate_groups(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``copy_of`` (lowest id with the same text).

    For each text that may have a match, one representative row also has ``groups`` and ``text``
    populated. Any two matching texts share at least one group.
    """
    blocked_df, n_blocks = _assign_blocks(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    processor = _BlockProcessor(scheme, counters=n_blocks)
    reports = blocked_df.groupBy("block").applyInArrow(
        lambda rows: processor.report(rows), _PACKED
    )
    counts_df = reports.groupBy("counter").applyInArrow(
        _aggregate_signature_counts, _PACKED
    )
    return stage(
        blocked_df.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(
            lambda rows, counts: processor.choose_groups(rows, counts), _GROUPED
        )
    )


def _assign_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Assign blocks by text hash. Oversized duplicate groups are salted and get a ``first_id``."""
    docs = docs.withColumn("digest", xxhash64("text"))
    sizes_df = stage(
        docs.groupBy("digest").agg(
            expr(f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L) AS bytes"),
            expr("min(doc_id) AS first_id"),
        )
    )
    n_blocks = (sizes_df.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES + 1
    hot_keys_df = sizes_df.filter(col("bytes") > BLOCK_BYTES).selectExpr(
        "digest", "first_id", f"ceil(bytes / {BLOCK_BYTES}) AS shares"
    )
    block = f"pmod(pmod(digest, {n_blocks}) + pmod(xxhash64(doc_id), coalesce(shares, 1)), {n_blocks})"
    joined_df = join_lookup(docs, hot_keys_df, ["digest"], "left")
    return (
        joined_df.selectExpr("doc_id", "first_id", "text", f"int({block}) AS block"),
        n_blocks,
    )


class _Tally(NamedTuple):
    """Signature keys with their text counts (``holders``) and group labels."""

    keys: np.ndarray
    holders: np.ndarray
    labels: np.ndarray

    @staticmethod
    def unpack(packed: pa.Table) -> "_Tally":
        low_bits, counts, labels = (
            pc.list_flatten(packed[name]).to_numpy() for name in _Tally._fields
        )
        lengths = pc.list_value_length(packed["keys"]).to_numpy()
        counter_ids = np.repeat(packed["counter"].to_numpy().astype(np.int64), lengths)
        return _Tally(counter_ids << 32 | low_bits.view(np.uint32), counts, labels)

    def pack(self, block_ids: np.ndarray) -> pa.Table:
        """Pack consecutive entries with the same block and counter into one row."""
        counter_ids = (self.keys >> 32).astype(np.int32)
        starts = np.flatnonzero(
            np.diff(block_ids, prepend=-1) | np.diff(counter_ids, prepend=-1)
        )
        offsets = np.append(starts, len(block_ids)).astype(np.int32)
        columns = self._replace(keys=self.keys.astype(np.int32))._asdict()
        lists = {
            name: pa.ListArray.from_arrays(offsets, flat)
            for name, flat in columns.items()
        }
        return pa.table(
            {"block": block_ids[starts], "counter": counter_ids[starts], **lists}
        )

    def take(self, indices: np.ndarray) -> "_Tally":
        return _Tally(*(column[indices] for column in self))

    def totalled(self) -> tuple["_Tally", np.ndarray]:
        """Return every entry with its key's aggregates, and the index of one entry per key."""
        order = np.argsort(self.keys)
        starts = np.flatnonzero(np.diff(self.keys[order], prepend=-1))
        segment_ids = np.empty(len(order), np.int32)
        segment_ids[order] = offsets_to_segment_ids(np.append(starts, len(order)))
        counts = np.add.reduceat(self.holders[order], starts, dtype=np.int64)
        counts = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)
        labels = np.maximum.reduceat(self.labels[order], starts)
        return (
            _Tally(self.keys, counts[segment_ids], labels[segment_ids]),
            order[starts],
        )


def _aggregate_signature_counts(reports: pa.Table) -> pa.Table:
    """Return the corpus-wide counts and group labels of each block's shared signatures."""
    totals, _ = _Tally.unpack(reports).totalled()
    lengths = pc.list_value_length(reports["keys"]).to_numpy()
    is_shared = totals.holders > 1
    return totals.take(is_shared).pack(
        np.repeat(reports["block"].to_numpy(), lengths)[is_shared]
    )


@dataclass(frozen=True)
class _BlockProcessor:
    scheme: PartEnum
    counters: int

    def report(self, block: pa.Table) -> pa.Table:
        """Return the block's distinct signatures and partial counts, grouped by counter."""
        texts = block["text"].fill_null("").unique()
        keys, labels = [], []
        for sets, signatures, slice_keys in self._signed(texts):
            min_shingles = (sets.shingles[sets.offsets[signatures.sets]] >> 1).astype(
                np.int64
            )
            labels.append(np.repeat(min_shingles, np.diff(signatures.offsets)))
            keys.append(slice_keys)
        keys = np.concatenate(keys)
        labels = np.concatenate(labels)
        totals, distinct_idx = _Tally(
            keys, np.ones(len(keys), np.int32), labels
        ).totalled()
        # Keeping a text's signatures together makes runs of equal labels, which compress well.
        order = np.sort(keys[distinct_idx] >> 32 << 32 | distinct_idx) & 0xFFFFFFFF
        block_ids = np.full(len(order), block["block"][0].as_py(), np.int32)
        return totals.take(order).pack(block_ids)

    def choose_groups(self, block: pa.Table, signature_counts: pa.Table) -> pa.Table:
        """Return the block's rows with the groups of each text's rarest shared signatures."""
        shared = _Tally.unpack(signature_counts)
        block = block.sort_by("doc_id")
        encoded = block["text"].fill_null("").combine_chunks().dictionary_encode()
        sizes, groups = [], []
        for sets, signatures, keys in self._signed(encoded.dictionary):
            key_idx = pc.index_in(keys, pa.array(shared.keys)).fill_null(-1).to_numpy()
            selected = select_rarest_shared_signatures(
                signatures, keys, np.append(shared.holders, 1)[key_idx]
            )
            text_ids = signatures.sets[
                offsets_to_segment_ids(signatures.offsets)[selected]
            ]
            groups += _distinct_labels_per_text(
                len(sets.sizes()), text_ids, shared.labels[key_idx[selected]]
            )
            sizes.append(sets.sizes())

        row_text_ids = encoded.indices.to_numpy()
        first_rows = np.unique(row_text_ids, return_index=True)[1][row_text_ids]
        is_candidate = np.array([bool(labels) for labels in groups])[row_text_ids]
        is_candidate &= first_rows == np.arange(len(block))
        copy_of = pc.coalesce(block["first_id"], block["doc_id"].take(first_rows))
        is_candidate &= pc.equal(block["doc_id"], copy_of).fill_null(False).to_numpy()
        candidate_text_ids = pa.array(row_text_ids, mask=~is_candidate)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": np.concatenate(sizes)[row_text_ids],
                "copy_of": copy_of,
                "groups": pa.array(groups, pa.list_(pa.int64())).take(
                    candidate_text_ids
                ),
                "text": encoded.dictionary.take(candidate_text_ids),
            }
        )

    def _signed(
        self, texts: pa.Array
    ) -> Iterator[tuple[ShingleSets, Signatures, np.ndarray]]:
        """Yield each slice's shingle sets, signatures and keys (counter id, then a 32-bit hash)."""
        for rows in iter_slices(texts):
            sets = self.scheme.shingle(texts[rows])
            signatures = self.scheme.sign(sets)
            keys = signatures.values % np.uint64(self.counters << 32)
            yield sets, signatures, keys.astype(np.int64)


def _distinct_labels_per_text(
    n_texts: int, text_ids: np.ndarray, labels: np.ndarray
) -> list[list[int]]:
    pairs = pa.table({"text": text_ids, "label": labels})
    distinct_pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    labels_by_text = [[] for _ in range(n_texts)]
    for text_id, label in zip(
        *(column.to_pylist() for column in distinct_pairs.columns)
    ):
        labels_by_text[text_id].append(label)
    return labels_by_text
