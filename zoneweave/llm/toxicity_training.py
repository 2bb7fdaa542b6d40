"""Training of the toxicity model's lexicon, grammar weights and calibration on labelled texts."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    log,
    make_valid_utf8,
    substring,
    when,
)

from zoneweave.llm.columns import deterministic_uniform
from zoneweave.llm.text import iter_slices, hash_strings
from zoneweave.llm.toxicity import (
    GRAMMAR_TAGS,
    SEED_STRENGTH,
    STEM_WILDCARD,
    ToxicityModel,
    toxicity_features,
    calibration_features,
    logistic,
    tokenize,
)
from zoneweave.scaling.staging import stage

_STEM_LENGTHS = range(3, 9)
# Pseudo-count: the weight of a prior, in labelled observations.
_PRIOR_COUNT = 4
_RIDGE_PENALTY = 0.2
# Minimum fraction of a term's occurrences that must be in toxic texts to add it to the lexicon.
_MIN_PRECISION = 0.5


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 10_000
) -> ToxicityModel:
    """Fit a model on at most ``sample_size`` labelled documents, sampled by a hash of their ids.

    ``labels`` has columns ``doc_id`` and ``toxic``. Null labels, ids and texts are ignored, and an
    id with conflicting labels is treated as toxic. Returns the default model unless the sample
    contains both classes.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"]).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample_key = deterministic_uniform("doc_id")
    sampled_labels = stage(
        valid_labels.filter(
            sample_key * valid_labels.select("doc_id").distinct().count()
            < 2 * sample_size
        )
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) > 0 AS toxic"))
        .orderBy(sample_key)
        .limit(sample_size)
    )
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    sample = stage(
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    model = ToxicityModel(insults=_learn_insults(sample))
    model = replace(model, weights=_learn_weights(sample, model))
    return replace(model, calibration=_learn_calibration(sample, model))


def _compute_word_stats(sample: DataFrame) -> DataFrame:
    """Compute each word's ``toxic`` and ``clean`` document frequencies and ``contexts`` count.

    ``contexts`` counts the distinct preceding words in toxic texts. Near-duplicate texts inflate
    document frequency but add few contexts, so contexts are used to measure independent evidence.
    """

    def emit_word_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            words = tokenize(batch["text"])
            vocab_size = len(words.vocabulary)
            text_indices = words.owners()
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            first_positions = np.unique(
                text_indices * vocab_size + words.codes, return_index=True
            )[1]
            in_toxic_text = is_toxic[text_indices[first_positions]]
            clean_counts = np.bincount(
                words.codes[first_positions[~in_toxic_text]], minlength=vocab_size
            )
            toxic_positions = first_positions[in_toxic_text]
            contexts = hash_strings(words.vocabulary).view(np.int64)[
                words.codes[toxic_positions - 1]
            ]
            names = ["word", "context", "clean"]
            yield pa.record_batch(
                [words.vocabulary, pa.nulls(vocab_size, pa.int64()), clean_counts],
                names,
            )
            toxic_text_words = words.vocabulary.take(words.codes[toxic_positions])
            yield pa.record_batch(
                [toxic_text_words, contexts, np.zeros(len(toxic_positions), np.int64)],
                names,
            )

    return (
        sample.withColumn("text", make_valid_utf8("text"))
        .mapInArrow(emit_word_stats, "word string, context bigint, clean bigint")
        .groupBy("word")
        .agg(
            expr("count(context) AS toxic"),
            expr("sum(clean) AS clean"),
            expr("count(DISTINCT context) AS contexts"),
        )
        .filter(col("word").rlike(r"\p{L}") & ~col("word").isin(list(GRAMMAR_TAGS)))
    )


def _learn_insults(sample: DataFrame) -> dict[str, float]:
    """Extend the seed lexicon with words and stems significantly associated with toxic texts."""
    word_stats = stage(_compute_word_stats(sample))
    n_words, total_toxic, total_clean = word_stats.selectExpr(
        "count(*)", "sum(toxic)", "sum(clean)"
    ).first()
    insults = dict(ToxicityModel().insults)
    if not (total_toxic and total_clean):
        return insults
    for word, toxic, clean, _ in word_stats.filter(
        col("word").isin(list(insults))
    ).collect():
        insults[word] = (toxic + _PRIOR_COUNT * SEED_STRENGTH) / (
            toxic + clean + _PRIOR_COUNT
        )

    # Require enough toxic contexts that no word is likely to get that many in a row by chance.
    base_rate = total_toxic / (total_toxic + total_clean)
    min_contexts = math.ceil(math.log(10 * n_words) / -math.log(base_rate))
    stems = (
        when(F.length("word") > n, concat(substring("word", 1, n), lit(STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    )
    candidates = (
        word_stats.withColumn("term", explode(array("word", *stems)))
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "contexts")))
        .filter(col("contexts") >= min_contexts)
        .filter(expr("contexts / (contexts + clean)") >= _MIN_PRECISION)
        .filter(_log_likelihood_ratio(base_rate) >= math.log(10 * n_words))
    )
    return (
        _drop_imprecise_stems(candidates.select("term", "toxic", "clean").collect())
        | insults
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the base rate of all words."""
    toxic, clean = col("contexts"), col("clean")
    total = toxic + clean
    clean_llr = coalesce(clean * log(clean / total / (1 - base_rate)), lit(0.0))
    return when(
        toxic / total > base_rate, toxic * log(toxic / total / base_rate) + clean_llr
    )


def _drop_imprecise_stems(candidates: list[tuple[str, int, int]]) -> dict[str, float]:
    """Drop stems whose matches are mostly clean after excluding those covered by longer terms."""
    lexicon = {}
    covered_counts = defaultdict(lambda: np.zeros(2, np.int64))
    by_specificity = sorted(
        candidates, key=lambda c: (c[0].endswith(STEM_WILDCARD), -len(c[0]))
    )
    for term, *counts in by_specificity:
        toxic, clean = residual_counts = counts - covered_counts[term]
        if toxic and toxic >= _MIN_PRECISION * (toxic + clean):
            lexicon[term] = (counts[0] + 0.5) / (sum(counts) + 1)
            stripped_term = term.removesuffix(STEM_WILDCARD)
            for length in _STEM_LENGTHS:
                if length < len(stripped_term):
                    covered_counts[
                        stripped_term[:length] + STEM_WILDCARD
                    ] += residual_counts
    return lexicon


def _learn_weights(sample: DataFrame, model: ToxicityModel) -> dict[int, float]:
    """Rescale each flag's weight by the toxic rate of texts whose top clause has that flag."""
    flag_stats = (
        sample.select("toxic", toxicity_features(model).alias("found"))
        .groupBy("found.top_marks")
        .agg(count_if("toxic"), F.sum("found.top_score"))
        .collect()
    )
    weights = {}
    for flag, prior in model.weights.items():
        observed = sum(toxic for flags, toxic, _ in flag_stats if flags & flag)
        expected = sum(score for flags, _, score in flag_stats if flags & flag) / prior
        estimate = (observed + _PRIOR_COUNT * prior) / (expected + _PRIOR_COUNT)
        weights[flag] = round(min(estimate, 1.0), 6)
    return weights


def _learn_calibration(
    sample: DataFrame, model: ToxicityModel
) -> tuple[float, float, float]:
    """Fit a logistic regression on the matched texts, with a ridge penalty towards the prior."""
    rows = (
        sample.select("toxic", toxicity_features(model).alias("found"))
        .selectExpr("found.evidence", "found.n_words", "double(toxic)")
        .collect()
    )
    evidence, n_words, labels = np.reshape(
        sorted(row for row in rows if row[0]), (-1, 3)
    ).T
    features = calibration_features(evidence, n_words)
    prior = np.array(model.calibration)
    # Use an upper bound on the Hessian so each step lowers the loss (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + _RIDGE_PENALTY * np.eye(len(prior))
    )
    coefs, delta = prior, np.ones(len(prior))
    while np.abs(delta).max() > 1e-5:
        errors = logistic(features @ coefs) - labels
        delta = inv_hessian_bound @ (
            features.T @ errors + _RIDGE_PENALTY * (coefs - prior)
        )
        coefs = coefs - delta
    return tuple(coefs.tolist())
