"""Language identification with a byte-level convolutional neural network."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, length, lit, when, xxhash64

from zoneweave.llm.byte_cnn import PAD_BYTE, STRIDE, WINDOW_SIZE, ByteCNN, train_network
from zoneweave.llm.columns import deterministic_uniform, unique_column_name
from zoneweave.llm.text import iter_slices, lengths_to_offsets, offsets_to_segment_ids
from zoneweave.scaling.joins import join_lookup
from zoneweave.sources.tables import create_literal_table

UNDETERMINED_LANGUAGE = "und"


class LanguageClassifier(NamedTuple):
    """A trained network and its class labels."""

    languages: tuple[str, ...]
    network: ByteCNN | None

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's class probabilities as a byte-weighted mean over its windows."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        padding = bytes([PAD_BYTE]) * WINDOW_SIZE
        buffer = np.frombuffer(padding.join([*texts, padding]), np.uint8)
        window_offsets = lengths_to_offsets(-(-lengths // STRIDE))
        text_indices = offsets_to_segment_ids(window_offsets)
        starts = (np.arange(len(text_indices)) - window_offsets[text_indices]) * STRIDE
        windows = sliding_window_view(buffer, WINDOW_SIZE)[
            lengths_to_offsets(lengths + WINDOW_SIZE)[text_indices] + starts
        ]
        weights = (
            np.minimum(lengths[text_indices] - starts, STRIDE) / lengths[text_indices]
        )
        weighted_probs = self.network.probabilities(windows).T * weights
        return np.stack(
            [
                np.bincount(text_indices, class_probs, len(texts))
                for class_probs in weighted_probs
            ],
            axis=1,
        )


def train_language_classifier(
    labelled_docs: DataFrame, sample_windows: int = 40_000, steps: int = 1000
) -> LanguageClassifier:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    At most ``sample_windows`` windows are collected to the driver, roughly balanced across languages
    and sampled from any position in a text. Sampling depends only on the texts, so training is
    reproducible and duplicate texts count once. With no usable rows, the classifier has no languages.
    """
    labelled_docs = labelled_docs.filter(col("lang").isNotNull() & _has_letter("text"))
    language_counts = labelled_docs.groupBy("lang").count().collect()
    if not language_counts:
        return LanguageClassifier((), None)
    rates = [
        (lang, sample_windows / len(language_counts) / count)
        for lang, count in language_counts
    ]
    rates = create_literal_table(
        labelled_docs.sparkSession, rates, "lang string, rate double"
    )
    sample = (
        join_lookup(
            labelled_docs.selectExpr("lang", "binary(text) AS text"), rates, ["lang"]
        )
        .withColumns({"seed": xxhash64("text"), "bytes": length("text")})
        .withColumn("wanted", floor(col("rate") + deterministic_uniform("seed")))
        .filter("wanted > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(wanted, ceil(bytes / {STRIDE} * 4)))) AS draw",
        )
        .selectExpr(
            "*",
            f"pmod(xxhash64(seed, draw), greatest(bytes - {STRIDE // 2}, 1)) AS start",
        )
        .selectExpr("lang", f"substring(text, int(start) + 1, {WINDOW_SIZE}) AS window")
        .distinct()
        .orderBy(xxhash64("window", "lang"))
        .limit(sample_windows)
        .collect()
    )
    if not sample:
        return LanguageClassifier((), None)
    languages = sorted({row.lang for row in sample})
    language_to_index = {language: index for index, language in enumerate(languages)}
    padded = b"".join(
        row.window.ljust(WINDOW_SIZE, bytes([PAD_BYTE])) for row in sample
    )
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_SIZE)
    labels = np.array([language_to_index[row.lang] for row in sample])
    network = train_network(windows, labels, len(languages), steps)
    return LanguageClassifier(tuple(languages), network)


def identify_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, predicted from all windows of ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    classifier has no languages. Ties go to the language that sorts first. Rows are processed
    independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    """
    if not classifier.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED_LANGUAGE), "score": lit(0.0)}
        )

    @arrow_udf("struct<language string, score double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.binary())
        slice_probs = [
            classifier.probabilities(texts[row_slice].to_pylist())
            for row_slice in iter_slices(texts)
        ]
        probabilities = np.concatenate(slice_probs)
        languages = pa.array(classifier.languages).take(probabilities.argmax(axis=1))
        scores = np.minimum(probabilities.max(axis=1), 1.0)
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])

    prediction_col = unique_column_name(docs, "guess")
    has_letter = _has_letter("text")
    return (
        docs.withColumn(prediction_col, predict_language("text"))
        .withColumn(
            "lang_pred",
            when(has_letter, col(prediction_col).language).otherwise(
                UNDETERMINED_LANGUAGE
            ),
        )
        .withColumn("score", when(has_letter, col(prediction_col).score).otherwise(0.0))
        .drop(prediction_col)
    )


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")
