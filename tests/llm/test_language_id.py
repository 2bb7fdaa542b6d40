import random

import numpy as np
import pytest

from tests.llm.corpora import (
    BLANK_TEXTS,
    documents,
    preserves_other_columns,
    random_text,
)
from zoneweave.llm import queries
from zoneweave.llm.byte_cnn import WINDOW_SIZE, ByteCNN, train_network
from zoneweave.llm.language_id import identify_language, train_language_classifier

# Synthetic languages with different alphabets.
ALPHABETS = {"north": "aeiklmnt", "south": "aeouñrsb", "east": "аеикмнор"}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 40, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(30)
    ]
    rows += [
        (None, "no language", None),
        (1, None, "silent"),
        (2, "123", "digits"),
        rows[0],
    ]
    return train_language_classifier(
        documents(spark, rows), sample_windows=900, steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(6, WINDOW_SIZE), dtype=np.uint8)
    labels = np.arange(6) % 3
    network = ByteCNN(
        *(w.astype(np.float64) for w in train_network(windows, labels, 3, steps=2))
    )

    def compute_loss(layer, delta):
        perturbed = network._replace(**{layer: getattr(network, layer) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(6), labels]).mean()

    for layer, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        slope = (compute_loss(layer, step) - compute_loss(layer, -step)) / 2e-3
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_predicts_language_of_unseen_texts(spark, classifier):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 5 + n, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(20)
    ]
    predictions_df = identify_language(documents(spark, rows + rows[:2]), classifier)
    assert classifier.languages == tuple(sorted(ALPHABETS))
    assert (
        predictions_df.filter("lang = lang_pred AND score BETWEEN 0.5 AND 1").count()
        == 62
    )
    assert preserves_other_columns(predictions_df, "score")


def test_prediction_uses_full_text_of_long_document(spark, classifier):
    rng = random.Random(2)
    text = f"{random_text(rng, 100_000, ALPHABETS['north'])} {random_text(rng, 300_000, ALPHABETS['south'])}"
    prediction = identify_language(documents(spark, [(1, text)]), classifier).first()
    assert prediction.lang_pred == "south" and 0.7 < prediction.score < 0.8


def test_text_without_letters_is_undetermined(spark, classifier):
    rows = [(None, text) for text in [*BLANK_TEXTS, "12 + 3 …"]]
    predictions_df = identify_language(documents(spark, rows), classifier)
    assert predictions_df.select("lang_pred", "score").collect() == [("und", 0.0)] * 4
    assert identify_language(documents(spark, []), classifier).isEmpty()


def test_untrained_classifier_predicts_undetermined(spark):
    untrained = train_language_classifier(documents(spark, []))
    assert (
        identify_language(documents(spark, [(1, "text")]), untrained).first().lang_pred
        == "und"
    )


def test_ties_resolve_to_first_language(spark, classifier):
    zero_weight_classifier = classifier._replace(
        network=ByteCNN(*map(np.zeros_like, classifier.network))
    )
    prediction = identify_language(
        documents(spark, [(1, "text")]), zero_weight_classifier
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("east", pytest.approx(1 / 3))


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labeled_df = queries.read_table(spark, sample_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, sample_dir)
        .join(labeled_df, "doc_id")
        .filter("held_out")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
