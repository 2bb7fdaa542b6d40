"""Text toxicity scoring based on the clause grammar."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from zoneweave.llm.clause_grammar import (
    GRAMMAR_WORDS,
    INSULT,
    PRIOR_WEIGHTS,
    STOP,
    VIOLENCE,
    ClauseGrammar,
)
from zoneweave.llm.columns import unique_column_name
from zoneweave.llm.text import Words, iter_slices, lengths_to_offsets, split_words

# English words that are insults in nearly any context. Training extends this seed lexicon.
SEED_INSULTS = (
    "asshole bastard cretin dimwit dumbass halfwit idiot idiotic idiots imbecile lowlife moron "
    "moronic morons scumbag stupid"
)
# Suffix that marks a lexicon entry as a stem, which matches any longer word with that prefix.
STEM_WILDCARD = "*"

SEED_STRENGTH = 0.9
_MAX_CLAUSE_SCORE = 0.999
# Word count at which text length has no effect on the score.
_REFERENCE_WORD_COUNT = 300
# Any character other than a letter, digit or word-internal apostrophe is a separate token.
_SYMBOL_PATTERN = r"[^\pL\pM\pN']|^'|'$"
GRAMMAR_TAGS = {
    word: tag for tag, words in GRAMMAR_WORDS.items() for word in words.split()
}


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: a strength per insult word or stem, and a weight per grammar flag.

    A clause with score s adds -ln(1 - s) to a text's evidence. ``calibration`` converts evidence to
    log odds. It holds an intercept and coefficients for log evidence and log text length. Length is
    included because ambiguous words appear in any sufficiently long text. The defaults give a
    small, untrained English model.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS.split(), SEED_STRENGTH)
    )
    weights: Mapping[int, float] = field(default_factory=lambda: dict(PRIOR_WEIGHTS))
    calibration: tuple[float, float, float] = (1.0, 3.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (probability that ``text`` is toxic) and ``n_clauses`` (matched clause count).

    Null, empty and unmatched texts score 0. Texts are never truncated. Rows are scored
    independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    """
    features_col = unique_column_name(docs, "found")
    return (
        docs.withColumn(features_col, toxicity_features(model))
        .withColumns({name: col(features_col)[name] for name in ("score", "n_clauses")})
        .drop(features_col)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``. The schema is unchanged."""
    return docs.filter(toxicity_features(model).score < threshold)


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and single symbols, ending every line with a full stop."""
    lines = pc.binary_join_element_wise(texts.fill_null(""), "\n", "")
    words = split_words(pc.replace_substring(lines, "\n", " . "))
    normalized = pc.replace_substring(pc.utf8_lower(words.vocabulary), "’", "'")
    return words.rewritten(
        pc.replace_substring_regex(normalized, _SYMBOL_PATTERN, r" \0 ")
    )


def _lookup_insult_strengths(
    words: pa.StringArray, insults: Mapping[str, float]
) -> np.ndarray:
    """Look up each word's strength by exact match, then by longest stem, defaulting to 0."""
    terms_by_length = defaultdict(dict)
    for term, strength in insults.items():
        length = len(term) - 1 if term.endswith(STEM_WILDCARD) else math.inf
        terms_by_length[length][term.removesuffix(STEM_WILDCARD)] = strength
    strengths = np.zeros(len(words))
    truncated = pc.utf8_slice_codeunits(words, 0, -1)
    for length, terms in sorted(terms_by_length.items()):
        prefixes = (
            words
            if length == math.inf
            else pc.utf8_slice_codeunits(truncated, 0, length)
        )
        matches = _lookup_words(prefixes, terms, -1.0)
        strengths = np.where(matches < 0, strengths, matches)
    return strengths


def _lookup_words(
    words: pa.StringArray, table: Mapping[str, float], default: float
) -> np.ndarray:
    indices = (
        pc.index_in(words, pa.array(list(table), pa.string())).fill_null(-1).to_numpy()
    )
    return np.array([*table.values(), default])[indices]


def toxicity_features(model: ToxicityModel) -> Column:
    """Return a struct column with the output of ``_compute_toxicity_features`` for ``text``."""
    base_tags = [0, *GRAMMAR_WORDS]
    grammar = ClauseGrammar(
        model.weights, [*base_tags, *(tag | INSULT for tag in base_tags)]
    )

    @arrow_udf(
        "score double, evidence double, n_words bigint, n_clauses int, top_score double, "
        "top_marks int"
    )
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            _compute_toxicity_features(texts[s], model, grammar)
            for s in iter_slices(texts)
        )

    return toxicity_udf(make_valid_utf8("text"))


def _compute_toxicity_features(
    texts: pa.Array, model: ToxicityModel, grammar: ClauseGrammar
) -> pa.StructArray:
    words = tokenize(texts)
    evidence, top_scores = np.zeros((2, len(texts)))
    clause_counts, top_flags = np.zeros((2, len(texts)), np.int32)
    for text_idx, score, flags in _iter_matched_clauses(words, model.insults, grammar):
        evidence[text_idx] -= math.log1p(-min(score, _MAX_CLAUSE_SCORE))
        clause_counts[text_idx] += 1
        if score > top_scores[text_idx]:
            top_scores[text_idx], top_flags[text_idx] = score, flags
    scores = np.zeros(len(texts))
    has_match = evidence > 0
    features = calibration_features(evidence[has_match], words.lengths()[has_match])
    scores[has_match] = logistic(features @ model.calibration)
    return pa.StructArray.from_arrays(
        [scores, evidence, words.lengths(), clause_counts, top_scores, top_flags],
        ["score", "evidence", "n_words", "n_clauses", "top_score", "top_marks"],
    )


def _iter_matched_clauses(
    words: Words, insults: Mapping[str, float], grammar: ClauseGrammar
) -> Iterator[tuple[int, float, int]]:
    """Yield the text index, score and flags of each clause that the grammar matches."""
    strengths = _lookup_insult_strengths(words.vocabulary, insults)
    tags = (
        _lookup_words(words.vocabulary, GRAMMAR_TAGS, 0) | (strengths > 0) * INSULT
    )[words.codes]
    # The grammar resets at each sentence, so sentences that cannot match are safe to skip.
    sentence_ids = lengths_to_offsets(tags & STOP > 0)
    can_match = np.zeros(sentence_ids[-1] + 1, bool)
    can_match[sentence_ids[:-1][tags & (INSULT | VIOLENCE) > 0]] = True
    positions = np.flatnonzero(can_match[sentence_ids[:-1]])
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    clauses = grammar.clauses(
        tags[positions].tolist(), strengths[words.codes[positions]].tolist()
    )
    return ((text_indices[end], score, flags) for end, score, flags in clauses)


def calibration_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            np.ones(len(evidence)),
            np.log(evidence),
            np.log(n_words / _REFERENCE_WORD_COUNT),
        ],
        1,
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
