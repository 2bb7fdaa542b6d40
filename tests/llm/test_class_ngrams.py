import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_set

from tests.comparison import track_record_counts
from tests.llm.corpora import BLANK_TEXTS, documents, reference_tokenize, words
from zoneweave.llm import class_ngrams, queries, word_classes
from zoneweave.llm.class_ngrams import score_texts, train_class_bigrams
from zoneweave.llm.exchange import run_exchange_clustering
from zoneweave.llm.word_classes import cluster_words

END_TOKEN = None


def brute_force_scorer(train_sequences, get_class, n_classes):
    """Return a reference scorer that applies the model's definition directly to token lists."""
    token_counts = Counter(token for tokens in train_sequences for token in tokens)
    transition_counts = Counter(
        p
        for tokens in train_sequences
        for p in pairwise(map(get_class, [END_TOKEN, *tokens]))
    )
    tokens_per_class = Counter(map(get_class, token_counts.elements()))
    types_per_class = Counter(map(get_class, token_counts))
    distinct_successors = Counter(prev_class for prev_class, _ in transition_counts)

    def compute_probability(prev_token, token):
        prev_class = get_class(prev_token)
        token_class = get_class(token)
        backoff = max(distinct_successors[prev_class], 1)
        class_prior = (tokens_per_class[token_class] + 1) / (
            token_counts.total() + n_classes + 1
        )
        transition = (
            transition_counts[prev_class, token_class] + backoff * class_prior
        ) / (tokens_per_class[prev_class] + backoff)
        emission = (token_counts[token] + 0.1) / (
            tokens_per_class[token_class] + 0.1 * (types_per_class[token_class] + 1)
        )
        return transition if token is END_TOKEN else transition * emission

    def score(tokens):
        smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
        bigrams = Counter(pairwise([END_TOKEN, *tokens]))
        return (
            len(tokens),
            sum(token in token_counts for token in tokens),
            sum(
                math.log10((token_counts[token] + 0.1) / smoothed_total)
                for token in tokens
            ),
            sum(
                n * math.log10(compute_probability(*bigram))
                for bigram, n in bigrams.items()
            ),
        )

    return score


def test_exchange_clustering_recovers_true_classes():
    rng = np.random.default_rng(0)
    true_classes = np.array([0] + [1, 2, 3] * 8)
    sequence = [
        rng.choice(np.flatnonzero(true_classes == c))
        for c in [0, 1, 2, 3, 1, 3] * 500 + [0]
    ]
    bigrams = np.zeros((len(true_classes), len(true_classes)))
    np.add.at(bigrams, (sequence[:-1], sequence[1:]), 1)
    predicted_classes = run_exchange_clustering(bigrams, 3)
    assert (
        len(set(zip(true_classes, predicted_classes)))
        == len(set(predicted_classes))
        == 4
    )


@pytest.mark.parametrize("shipped", [10, 10_000])
def test_scores_match_reference_for_each_lookup_strategy(spark, monkeypatch, shipped):
    monkeypatch.setattr(class_ngrams, "SHIPPED_WORDS", shipped)
    rng = random.Random(0)
    vocabulary = [*words(rng, 80), "É", "é", "The", "the", "...", "long" * 40]
    texts = [
        " ".join(rng.choices(vocabulary[: rng.choice([8, 86])], k=n)) for n in range(60)
    ]
    train_texts = [*texts, *BLANK_TEXTS, texts[5]]
    eval_texts = [
        *train_texts,
        "never\vseen\u00a0before",
        " ".join(rng.choices(vocabulary, k=200_000)),
    ]
    model = train_class_bigrams(
        documents(spark, enumerate(train_texts)), 4, 10, ending_pools=7
    )
    class_by_token = {END_TOKEN: 0} | dict(
        model.vocabulary.select("word", "word_class").collect()
    )

    def get_class(token):
        if token in class_by_token:
            return class_by_token[token]
        return model.lexicon.symbol_classes[
            model.lexicon.symbols.of(pa.array([token]))[0]
        ]

    reference_scorer = brute_force_scorer(
        [[*reference_tokenize(t), END_TOKEN] for t in train_texts], get_class, 4
    )
    actual = score_texts(
        documents(spark, [(None, text) for text in eval_texts]), model
    ).collect()
    np.testing.assert_allclose(
        sorted(row[1:5] for row in actual),
        sorted(
            reference_scorer([*reference_tokenize(t), END_TOKEN]) for t in eval_texts
        ),
    )


def test_context_overrides_suffix_based_word_class(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "WORDS_PER_BUCKET", 20)
    rng = random.Random(0)
    nouns, verbs = (
        [stem + suffix for stem in words(rng, 40)] for suffix in ("ion", "ate")
    )
    nouns, verbs = [*nouns, "senate"], [*verbs, "mention"]
    texts = [f"the {rng.choice(nouns)} will {rng.choice(verbs)}" for _ in range(1500)]
    docs = documents(spark, enumerate(texts))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        vocabulary_df = cluster_words(
            docs.select("text"), 4, 2, 1000, least_count=10
        ).vocabulary
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert dict(vocabulary_df.select("word", "n").collect()) == Counter(
        " ".join(texts).split()
    )
    actual = vocabulary_df.groupBy("word_class").agg(collect_set("word")).collect()
    expected = [["the"], ["will"], nouns, verbs]
    assert {frozenset(members) for _, members in actual} == set(
        map(frozenset, expected)
    )


def test_training_reads_each_text_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts_df = documents(
        spark, [(n, f"word{n} and word{n % 3}") for n in range(20)]
    ).select("text")
    model = train_class_bigrams(
        texts_df.mapInArrow(count_rows, "text string"), 4, 2, ending_pools=7
    )
    assert (model.n_tokens, rows_read.value) == (80, 20)


def test_word_lookup_does_not_shuffle_a_row_per_token(spark, monkeypatch):
    monkeypatch.setattr(class_ngrams, "SHIPPED_WORDS", 10)
    rng = random.Random(0)
    vocabulary = words(rng, 500)
    docs = documents(
        spark, [(n, " ".join(rng.choices(vocabulary, k=5000))) for n in range(20)]
    )
    with track_record_counts(spark) as metrics:
        scores = score_texts(
            docs, train_class_bigrams(docs, 4, 10, ending_pools=7)
        ).collect()
    assert sorted(row[:3] for row in scores) == [(n, 5001, 5001) for n in range(20)]
    assert metrics["shuffled"] < 2000


def test_scores_are_independent_of_batching_bucketing_and_hash_collisions(
    spark, monkeypatch
):
    rng = random.Random(0)
    vocabulary = [*words(rng, 200), "a\0", "a", *("a" + "é" * n for n in range(9, 30))]
    texts = [
        *BLANK_TEXTS * 2,
        *(" ".join(rng.choices(vocabulary, k=n)) for n in range(80)),
    ]
    docs = documents(spark, enumerate([*texts, "wholly unseen words"]))

    def train_and_score():
        model = train_class_bigrams(docs.filter("doc_id < 70"), 4, 10, ending_pools=7)
        return sorted(score_texts(docs, model).collect())

    expected = train_and_score()
    monkeypatch.setattr("zoneweave.llm.packed_words.WORDS_PER_GROUP", 100)
    monkeypatch.setattr(word_classes, "TOKENS_PER_BUCKET", 100)
    monkeypatch.setattr(class_ngrams, "_SLOTS_PER_WORD", 0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        np.testing.assert_allclose(train_and_score(), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_class_bigrams(documents(spark, []))
    row = score_texts(documents(spark, [(1, "two words")]), model).first()
    assert (
        row[:3] == (1, 3, 0)
        and row.base_score == pytest.approx(0)
        and -9 < row.score < 0
    )
    assert score_texts(documents(spark, []), model).isEmpty()


def test_class_bigrams_beat_unigram_baseline_on_held_out_sample(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.15
    )
