"""Tests for toxicity scoring. All abusive sentences and insults are synthetic test data."""

import random
from collections import Counter

import pytest

from tests.comparison import collect_rows
from tests.llm.corpora import BLANK_TEXTS, documents, preserves_other_columns, words
from zoneweave.llm import queries
from zoneweave.llm.clause_grammar import NEGATED, PRIOR_WEIGHTS, REPORTED
from zoneweave.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from zoneweave.llm.toxicity_training import train_toxicity
from zoneweave.llm.transducers import Arc, Transducer
from zoneweave.sources.tables import create_literal_table

TOXIC_TEXTS = [
    "You are an IDIOT!",
    "What a moron",
    "I will hurt you.",
    "I’ll really kill him",
    "That is not right,you idiot.",
    "Not now\nyou idiot",
    'She said "hello". You are a moron.',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren't a stupid idiot",
    "I will never hurt you.",
    "I don't want to hurt you",
    "He called her an idiot.",
    'The note read "I will hurt you".',
    "I will kill the process when you leave.",
    "Cold can hurt you.",
    "An oxymoron",
]


def scores(spark, texts, model=ToxicityModel()):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").select("score").collect()]


def trained(spark, labelled):
    labels = [(n, toxic) for n, (_, toxic) in enumerate(labelled)] + [
        (None, 1),
        (0, None),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(labelled)])
    return train_toxicity(
        docs_df, create_literal_table(spark, labels, "doc_id bigint, toxic int")
    )


def test_composition_feeds_first_transducer_output_into_second():
    parity = Transducer(0, lambda state, bit: Arc(state ^ bit, state ^ bit, 0.5))
    delay = Transducer(0, lambda state, bit: Arc(bit, state, 3.0 if state else 1.0))
    transitions, state, arcs = parity.then(delay).tabulate([0, 1]), 0, []
    for bit in [1, 0, 1, 1]:
        state, *arc = transitions[state][bit]
        arcs.append(arc)
    assert arcs == [[0, 0.5], [1, 1.5], [1, 1.5], [0, 0.5]]


def test_scores_depend_on_clause_context(spark):
    actual_scores = scores(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)
    assert [
        text
        for text, score in zip(TOXIC_TEXTS + NON_TOXIC_TEXTS, actual_scores)
        if score >= 0.5
    ] == TOXIC_TEXTS


def test_clause_counts_once_and_scores_higher_when_targeted(spark):
    untargeted, targeted, two_insults, two_clauses = scores(
        spark,
        ["an idiot here", "you idiot here", "you idiot moron", "you idiot, you moron"],
    )
    assert untargeted < targeted == two_insults < two_clauses < 1


def test_keeps_blank_and_duplicate_rows_and_scans_long_text_fully(spark):
    clean_rows = [(None, text) for text in BLANK_TEXTS] + [(1, "fine")] * 2
    docs_df = documents(
        spark, [*clean_rows, (2, "Fine words. " * 300_000 + "You idiot")]
    )
    filtered_df = drop_toxic(docs_df, ToxicityModel())
    assert collect_rows(filtered_df, "doc_id", "text") == Counter(
        clean_rows
    ) and preserves_other_columns(filtered_df)
    assert preserves_other_columns(score_toxicity(docs_df, ToxicityModel()), "score")
    assert scores(spark, BLANK_TEXTS) == [0, 0, 0] and scores(spark, []) == []


def test_training_learns_new_stems_and_context_weights(spark):
    rng = random.Random(0)
    vocabulary = words(rng, 300)

    def make_text(phrase):
        filler_words = rng.choices(vocabulary, k=40)
        return " ".join([*filler_words[:20], phrase, *filler_words[20:]])

    labelled = [(make_text(f"grubn{suffix}"), 1) for suffix in words(rng, 40)]
    labelled += [(make_text("not stupid"), 0) for _ in range(10)] + [(None, 1)]
    labelled += [(make_text("said moron"), 1) for _ in range(15)] + [
        (make_text(""), 0) for _ in range(300)
    ]
    model = trained(spark, labelled)
    assert model.weights[NEGATED] < PRIOR_WEIGHTS[NEGATED]
    assert model.weights[REPORTED] > 2 * PRIOR_WEIGHTS[REPORTED]
    unseen_form_score, clean_score = scores(
        spark, [make_text("Grubnüx,"), make_text("")], model
    )
    assert clean_score == 0 and unseen_form_score > 0.5


@pytest.mark.parametrize("labelled", [[], [("only clean", 0)], [("", 1), ("", 0)]])
def test_training_returns_default_model_without_contrasting_examples(spark, labelled):
    assert trained(spark, labelled) == ToxicityModel()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    confusion_matrix = collect_rows(held_out_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] >= 5 * (confusion_matrix[1, 0] + confusion_matrix[0, 1])
        and confusion_matrix[1, 1] > 0
    )
