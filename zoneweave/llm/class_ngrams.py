"""Score texts with a class-based bigram model (Brown et al., Computational Linguistics, 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Each text is tokenized into words, with A-Z lowercased, followed by an end token. The full
vocabulary stays distributed. Its most frequent words are broadcast so that tasks can resolve most
tokens locally. The *remaining* words are looked up by hash bucket, once for each slice of texts
that contains them. Both lookup paths give the same result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zoneweave.llm.packed_words import (
    TokenizedTexts,
    group_by_bucket,
    estimate_bucket_count,
    iter_rows,
    pack,
    pack_words,
    stage_slices,
    stage_tokens,
    tokenize_batches,
    tokens_from_row,
    unpack,
    unpack_words,
    hash_words,
)
from zoneweave.llm.text import lengths_to_offsets, offsets_to_segment_ids
from zoneweave.llm.word_classes import (
    SymbolTable,
    cluster_tokens,
    get_most_frequent_words,
)
from zoneweave.scaling.staging import IterativeStagingScope, eager_shuffle_cleanup

# Maximum number of words to broadcast to tasks.
SHIPPED_WORDS = 1 << 18
_SLOTS_PER_WORD = 8

# Task-local placeholder class for a word that has not been looked up yet.
_PENDING = -1
# One occurrence of a remaining word in a slice, with the classes of the adjacent tokens.
_USE = np.dtype([("word", "i4"), ("text", "i4"), ("before", "i2"), ("after", "i2")])
_OTHERS = "n_words bigint, words string, uses binary"


class _EncodedSlice(NamedTuple):
    """A slice encoded with the broadcast vocabulary: ``steps`` per token, ``counts`` per word.

    ``steps`` holds transition ids, each encoding a pair of classes, and ``others`` holds the
    unresolved words. The transition into a token is -1 if that token or the previous one is
    unresolved. Unresolved words have a count of 0.
    """

    steps: np.ndarray
    counts: np.ndarray
    others: dict


class _ResolvedWords(NamedTuple):
    """The text index, word count and transitions for each occurrence of a remaining word.

    The outgoing transition is -1 if another remaining word follows, because it is recorded as that
    word's incoming transition.
    """

    texts: np.ndarray
    counts: np.ndarray
    steps_in: np.ndarray
    steps_out: np.ndarray


class _BroadcastVocabulary(NamedTuple):
    """The part of the model sent to every task. ``slots`` is a hash index into ``shipped``."""

    shipped: pa.Table
    slots: np.ndarray
    symbols: SymbolTable
    symbol_classes: np.ndarray
    n_classes: int

    def read(self, tokens: TokenizedTexts, hashes: np.ndarray) -> _EncodedSlice:
        ranks = self.slots[hashes % len(self.slots)]
        entries = self.shipped.take(pa.array(ranks, mask=ranks < 0))
        is_pending = (
            pc.not_equal(entries["word"], tokens.words).fill_null(True).to_numpy()
        )
        counts = np.where(is_pending, 0, entries["n"].fill_null(0).to_numpy())
        word_classes = np.where(
            is_pending, _PENDING, entries["word_class"].fill_null(0).to_numpy()
        )
        classes = tokens.valued(word_classes)

        positions = np.flatnonzero(classes == _PENDING)
        occurrences = np.empty(len(positions), _USE)
        occurrences["word"] = lengths_to_offsets(is_pending)[tokens.sequence[positions]]
        occurrences["text"] = offsets_to_segment_ids(
            np.searchsorted(positions, tokens.ends())
        )
        occurrences["before"], occurrences["after"] = (
            classes[positions - 1],
            classes[positions + 1],
        )
        words = tokens.words.filter(is_pending)
        pending = {
            "n_words": [len(words)],
            "words": pack_words(words),
            "uses": pack(occurrences),
        }
        return _EncodedSlice(
            _encode_transitions(classes[:-1], classes[1:], self.n_classes),
            counts,
            pending,
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A trained model. ``vocabulary`` holds each ``word``, its count ``n`` and its ``word_class``.

    ``log_steps[c, d]`` is log10(P(d | c) / smoothed count of class d), so adding log10 of a word's
    smoothed count gives the word's log10 probability.
    """

    vocabulary: DataFrame
    lexicon: _BroadcastVocabulary
    log_steps: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int
    smoothing: float


def train_class_bigrams(
    docs: DataFrame,
    n_classes: int = 32,
    frequent_words: int = 1024,
    ending_pools: int = 1024,
    least_count: int = 5,
    smoothing: float = 0.1,
) -> ClassBigramModel:
    """Cluster the words of ``text`` as ``cluster_words`` does, and count every class bigram.

    The end token has its own class. Every other class emits its words plus one unknown word, with
    ``smoothing`` added to each count. A null or blank text yields only the end token, and duplicate
    rows are all counted. Empty input produces a model in which every word is out of vocabulary.
    """
    size = n_classes + 1
    with eager_shuffle_cleanup(docs.sparkSession), IterativeStagingScope() as staging:
        slices = stage_tokens(docs)
        vocabulary, symbols, symbol_classes = cluster_tokens(
            slices, n_classes, frequent_words, ending_pools, least_count
        )
        top_words = get_most_frequent_words(vocabulary, SHIPPED_WORDS).combine_chunks()
        lexicon = _BroadcastVocabulary(
            top_words,
            _build_hash_slots(top_words["word"]),
            symbols,
            symbol_classes,
            size,
        )
        bigram_counts = _count_transitions(slices, lexicon, vocabulary).reshape(
            size, size
        )
        tokens = bigram_counts.sum(axis=0)
        types = _histogram(vocabulary, "word_class", "1", size)
        staging.clear(keep_last=1)
    return ClassBigramModel(
        vocabulary=vocabulary,
        lexicon=lexicon,
        log_steps=np.log10(
            _witten_bell_smooth(bigram_counts) / (tokens + smoothing * (types + 1))
        ),
        n_texts=int(tokens[0]),
        n_tokens=int(tokens.sum()),
        n_types=int(types.sum()) + int(tokens[0] > 0),
        smoothing=smoothing,
    )


def score_texts(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Compute the log probability and perplexity of each text.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the whole text, and ``base_score`` is the unigram baseline
    with the same smoothing. ``n_known`` counts the tokens seen in training. A null or blank text
    yields only the end token. Rows are scored independently, even with null or duplicate ids. Other
    columns are ignored, and empty input produces empty output.
    """
    log_transitions = np.append(model.log_steps, 0.0)
    smoothing = model.smoothing
    log_total = math.log10(model.n_tokens + smoothing * (model.n_types + 1))

    def finalize_scores(row: pa.Table, resolved: _ResolvedWords) -> pa.Table:
        def accumulate(name: str, dtype: type, increments: np.ndarray) -> np.ndarray:
            partial = unpack(row[name], dtype)
            return partial + np.bincount(
                resolved.texts, increments, len(partial)
            ).astype(dtype)

        n_tokens = unpack(row["n_tokens"], np.int64)
        # Correct the partial scores, which treated the remaining words as out of vocabulary.
        log_counts = accumulate(
            "log_counts", np.float64, np.log10(resolved.counts / smoothing + 1)
        )
        transition_scores = (
            log_transitions[resolved.steps_in] + log_transitions[resolved.steps_out]
        )
        return pa.table(
            {
                "doc_id": pc.list_flatten(row["doc_ids"]),
                "n_tokens": n_tokens,
                "n_known": accumulate("n_known", np.int64, resolved.counts > 0),
                "base_score": log_counts - n_tokens * log_total,
                "score": log_counts
                + accumulate("log_steps", np.float64, transition_scores),
            }
        )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    partial_df = _compute_partial_scores(docs, model)
    scores = _finalize_slices(
        partial_df, model.vocabulary, model.lexicon, finalize_scores, schema
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _build_hash_slots(words: pa.ChunkedArray) -> np.ndarray:
    """Map each hash slot to its first word's rank, or -1. Collisions fall back to bucket lookup."""
    slots = np.full(_SLOTS_PER_WORD * len(words) + 1, -1, np.int32)
    occupied, ranks = np.unique(
        hash_words(words.combine_chunks()) % len(slots), return_index=True
    )
    slots[occupied] = ranks
    return slots


def _encode_transitions(
    before: np.ndarray, after: np.ndarray, n_classes: int
) -> np.ndarray:
    transitions = before.astype(np.int32) * n_classes + after
    transitions[(before == _PENDING) | (after == _PENDING)] = -1
    return transitions


def _finalize_slices(
    partial_df: DataFrame,
    vocabulary: DataFrame,
    lexicon: _BroadcastVocabulary,
    finalize: Callable[[pa.Table, _ResolvedWords], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up each slice's remaining words, then apply ``finalize`` to produce its output rows."""
    n_classes = lexicon.n_classes

    def resolve(row: pa.Table, lookups: pa.Table) -> pa.Table:
        occurrences = unpack(row["uses"], _USE)
        word_ids = unpack(lookups["numbers"], np.int32)
        idx_by_word = np.empty(len(word_ids), np.int64)
        idx_by_word[word_ids] = np.arange(len(word_ids))
        lookup_idx = idx_by_word[occurrences["word"]]
        classes = unpack(lookups["classes"], np.int16)[lookup_idx]
        before = np.where(
            occurrences["before"] == _PENDING,
            np.roll(classes, 1),
            occurrences["before"],
        )
        transitions = _encode_transitions(
            before, classes, n_classes
        ), _encode_transitions(classes, occurrences["after"], n_classes)
        counts = unpack(lookups["counts"], np.int64)[lookup_idx]
        return finalize(row, _ResolvedWords(occurrences["text"], counts, *transitions))

    slices = stage_slices(partial_df)
    lookups = _lookup_remaining_words(slices, vocabulary, lexicon).groupBy("slice")
    return (
        slices.drop("words")
        .groupBy("slice")
        .cogroup(lookups)
        .applyInArrow(resolve, schema)
    )


def _lookup_remaining_words(
    slices: DataFrame, vocabulary: DataFrame, lexicon: _BroadcastVocabulary
) -> DataFrame:
    """Return word indices (``numbers``), ``counts`` and ``classes`` per ``slice`` and bucket."""
    n_buckets = estimate_bucket_count(slices, vocabulary.count())
    symbols = lexicon.symbols
    symbol_classes = lexicon.symbol_classes

    def bucket_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            words = unpack_words(row["words"])
            buckets = group_by_bucket(hash_words(words), n_buckets)
            columns = buckets.rows(words, numbers=np.arange(len(words), dtype=np.int32))
            slice_ids = pa.repeat(row["slice"][0], len(buckets.filled))
            yield pa.record_batch({**columns, "slice": slice_ids})

    def bucket_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = group_by_bucket(hash_words(batch["word"]), n_buckets)
            counts = batch["n"].to_numpy()
            classes = batch["word_class"].to_numpy()
            yield pa.record_batch(
                buckets.rows(batch["word"], counts=counts, classes=classes)
            )

    def lookup_words(requests: pa.Table, entries: pa.Table) -> pa.Table:
        words = unpack_words(requests["words"])
        entry_idx = (
            pc.index_in(words, unpack_words(entries["words"])).fill_null(-1).to_numpy()
        )
        counts = np.pad(unpack(entries["counts"], np.int64), (0, 1))[entry_idx]
        classes = np.pad(unpack(entries["classes"], np.int16), (0, 1))[entry_idx]
        classes[entry_idx < 0] = symbol_classes[symbols.of(words.filter(entry_idx < 0))]
        offsets = lengths_to_offsets(
            pc.binary_length(requests["numbers"]).to_numpy() // np.int32().itemsize
        )
        results = {"counts": pack(counts, offsets), "classes": pack(classes, offsets)}
        return pa.table(
            {"slice": requests["slice"], "numbers": requests["numbers"], **results}
        )

    requests_df = slices.select("slice", "words").mapInArrow(
        bucket_requests, "bucket int, words string, numbers binary, slice bigint"
    )
    entries_df = vocabulary.select("word", "n", "word_class").mapInArrow(
        bucket_vocabulary, "bucket int, words string, counts binary, classes binary"
    )
    buckets = requests_df.groupBy("bucket").cogroup(entries_df.groupBy("bucket"))
    schema = "slice bigint, numbers binary, counts binary, classes binary"
    return buckets.applyInArrow(lookup_words, schema)


def _count_transitions(
    slices: DataFrame, lexicon: _BroadcastVocabulary, vocabulary: DataFrame
) -> np.ndarray:
    size = lexicon.n_classes**2

    def count_ids(transitions: np.ndarray) -> np.ndarray:
        return np.bincount(transitions + 1, minlength=size + 1)[1:]

    def count_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            transitions, _, pending = lexicon.read(
                tokens_from_row(row), unpack(row["hashes"], np.uint32)
            )
            yield pa.record_batch({"counts": pack(count_ids(transitions)), **pending})

    def finalize_counts(row: pa.Table, resolved: _ResolvedWords) -> pa.Table:
        counts = (
            unpack(row["counts"], np.int64)
            + count_ids(resolved.steps_in)
            + count_ids(resolved.steps_out)
        )
        return pa.table({"step": np.flatnonzero(counts), "n": counts[counts > 0]})

    with IterativeStagingScope() as staging:
        partial_df = slices.drop("uses").mapInArrow(
            count_partial, f"counts binary, {_OTHERS}"
        )
        counts_df = _finalize_slices(
            partial_df, vocabulary, lexicon, finalize_counts, "step bigint, n bigint"
        )
        counts = _histogram(counts_df, "step", "n", size)
        staging.clear()
    return counts


def _histogram(df: DataFrame, bin_col: str, weight_expr: str, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    for bin_idx, total in (
        df.groupBy(bin_col).agg(expr(f"sum({weight_expr})")).collect()
    ):
        totals[bin_idx] = total
    return totals


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Estimate P(next class | class), weighting the unigram backoff by distinct successor count."""
    unigram_probs = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
    n_distinct = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
    return (counts + n_distinct * unigram_probs) / (
        counts.sum(axis=1, keepdims=True) + n_distinct
    )


def _compute_partial_scores(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Return one row per slice with partial text scores, using only the broadcast vocabulary."""
    lexicon = model.lexicon
    n_texts = model.n_texts
    smoothing = model.smoothing
    log_transitions = np.append(model.log_steps, 0.0)
    log_end = np.log10(n_texts + smoothing)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens in tokenize_batches(batches):
            transitions, counts, pending = lexicon.read(
                tokens, hash_words(tokens.words)
            )
            ends = tokens.ends()
            is_known = tokens.valued(counts > 0, n_texts > 0)[1:]
            log_counts = tokens.valued(np.log10(counts + smoothing), log_end)[1:]
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "n_tokens": pack(np.diff(ends)),
                    "n_known": pack(
                        np.add.reduceat(is_known, ends[:-1], dtype=np.int64)
                    ),
                    "log_counts": pack(np.add.reduceat(log_counts, ends[:-1])),
                    "log_steps": pack(
                        np.add.reduceat(log_transitions.take(transitions), ends[:-1])
                    ),
                    **pending,
                }
            )

    sums_schema = "n_tokens binary, n_known binary, log_counts binary, log_steps binary"
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts_df.mapInArrow(
        score_batches, f"doc_ids array<bigint>, {sums_schema}, {_OTHERS}"
    )
