"""Mix sources to target weights by entropy balancing (Hainmueller, Political Analysis, 2012).

Each document gets a sampling *rate*, its expected number of copies. Of all rates that give every
source its target token count, those closest in relative entropy to one copy per document are

    rate = min(max_copies, exp(source tilt * document feature)),

where the tilts minimize the convex dual of that problem. They are solved with Newton's method: each
step is one Spark aggregation of the dual's gradient and Hessian, which is diagonal because each
document has one source. Only these aggregates, one row per source, are collected to the driver.
Rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    exp,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
)

from zoneweave.llm.columns import deterministic_uniform, unique_column_name, word_count
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.ordering import with_range_partitioned_running_totals
from zoneweave.scaling.staging import IterativeStagingScope, stage
from zoneweave.sources.tables import create_literal_table

Weights = Mapping[str | None, float] | Sequence[float]

_RESULT_COLUMNS = ("size", "source_size", "target", "rate", "copies")
# Null join keys never match, so encode each source as a non-null key that sorts the null source last.
_SOURCE_KEY_EXPR = "coalesce(concat('+', source), '-') AS source"
_RELATIVE_TOLERANCE = 1e-6
_EXTRA_COPY_EXPR = "IF(priority <= cutoff AND size <= room, 1, 0)"
# Given candidates this short, some prefix of them always brings the source closer to its target.
_IS_SHORT_EXPR = "words < 2 * abs(gap)"


@dataclass(frozen=True)
class Mixture:
    """Target composition of a data mixture, measured in words.

    ``weights`` maps sources to weights, defaulting to 0. If it is a sequence, weights are assigned
    cyclically to the sources in code point order, nulls last. A budget of ``scale`` times the corpus
    size is allocated by weight. Each source is capped at ``max_copies`` times its size, and the
    excess is redistributed to the others by weight.

    A document's feature is its size raised to ``length_power``. At 1, documents are weighted equally
    in the entropy, so long documents absorb most of the adjustment and few documents are affected.
    At 0, words are weighted equally, and each source's length distribution is preserved.

    Copy counts are refined until each source is within the relative ``tolerance`` of its target, or
    until no swap of copies among its documents reduces the error.
    """

    weights: Weights
    scale: float = 1.0
    max_copies: int = 2
    length_power: float = 1.0
    seed: int = 0
    tolerance: float = 0.002

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.scale < 0 or self.max_copies < 1:
            raise ValueError(
                "Weights and scale must be 0 or more, and max_copies 1 or more."
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, float]:
        """Return the target word count for each source."""
        weights = self.weights
        if not isinstance(weights, Mapping):
            sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
            weights = dict(zip(sorted_sources, cycle(weights)))
        active_weights = {
            source: Fraction(weights[source]) for source in sizes if weights.get(source)
        }
        remaining_words = Fraction(self.scale) * sum(sizes.values())
        remaining_weight = sum(active_weights.values())
        targets = dict.fromkeys(sizes, 0.0)
        # Sources reach their caps in this order, so a single pass redistributes all of the excess.
        for source in sorted(
            active_weights, key=lambda source: sizes[source] / active_weights[source]
        ):
            allocation = min(
                remaining_words * active_weights[source] / remaining_weight,
                self.max_copies * sizes[source],
            )
            targets[source] = float(allocation)
            remaining_words = remaining_words - allocation
            remaining_weight = remaining_weight - active_weights[source]
        return targets


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down. Each source deviates from its target by at most the
    tolerance or half a document, whichever is larger. The result depends only on the input rows and
    the mixture.

    Null is treated as a regular source. Null or blank texts have size 0 and no copies. Rows with the
    same ``doc_id`` (including null), ``source`` and ``text`` are rounded as one document. Long texts
    are not truncated, other columns are ignored, and empty input gives empty output.
    """
    prepared_docs = stage(_prepare_documents(docs, mixture).drop("row"))
    return _with_copy_counts(
        prepared_docs, _solve_sampling_plan(prepared_docs, mixture), mixture
    ).select("doc_id", *_RESULT_COLUMNS)


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, preserving all columns.

    Texts are read twice and never shuffled.
    """
    prepared_docs = _prepare_documents(docs, mixture)
    plan = _solve_sampling_plan(stage(prepared_docs.drop("row")), mixture)
    copy_col = unique_column_name(docs, "copy")
    return (
        _with_copy_counts(prepared_docs, plan, mixture)
        .select("row.*", explode(array_repeat(lit(0), "copies")).alias(copy_col))
        .drop(copy_col)
    )


class _SamplingPlan(NamedTuple):
    """Lookup tables for computing each document's copy count independently.

    ``sources`` holds each source's ``source_size``, ``target``, ``tilt``, ``cutoff`` and ``room``.
    A document is rounded up if its priority is at most ``cutoff`` and it fits in ``room``, the word
    budget left after rounding down. ``exceptions`` overrides this rule for a few documents with an
    explicit ``extra`` copy count of 0 or 1.
    """

    sources: DataFrame
    exceptions: DataFrame


@dataclass
class _DualVariable:
    """The dual variable for one source, with bounds that bracket the optimum."""

    size: int
    target: float
    tilt: float = 0.0
    low: float = -math.inf
    high: float = math.inf

    def step(self, gradient: float, curvature: float) -> None:
        """Take a Newton step, falling back to bisection if it would leave the bounds."""
        if gradient > 0:
            self.high = self.tilt
        else:
            self.low = self.tilt
        newton_tilt = self.tilt - gradient / curvature if curvature else math.nan
        self.tilt = (
            newton_tilt
            if self.low < newton_tilt < self.high
            else (self.low + self.high) / 2
        )


def _prepare_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    return docs.select(
        struct("*").alias("row"),
        "doc_id",
        expr(_SOURCE_KEY_EXPR),
        word_count("text").alias("size"),
        deterministic_uniform(lit(mixture.seed), "doc_id", "text").alias("draw"),
    )


def _solve_sampling_plan(prepared_docs: DataFrame, mixture: Mixture) -> _SamplingPlan:
    length_histogram = stage(
        prepared_docs.groupBy("source", "size").agg(expr("sum(size) AS words"))
    )
    sizes = dict(length_histogram.groupBy("source").sum("words").collect())
    source_names = {key: None if key == "-" else key[1:] for key in sizes}
    targets = mixture.targets({source_names[key]: size for key, size in sizes.items()})
    duals = {
        key: _DualVariable(size, targets[source_names[key]])
        for key, size in sizes.items()
    }
    _minimize_dual(duals, length_histogram, mixture)
    sources = create_literal_table(
        prepared_docs.sparkSession,
        [(key, dual.size, dual.target, dual.tilt) for key, dual in duals.items()],
        "source string, source_size bigint, target double, tilt double",
    )
    cutoffs, overrides = _round_rates(
        _with_sampling_rates(prepared_docs, sources, mixture), mixture.tolerance
    )
    return _SamplingPlan(stage(sources.join(cutoffs, "source", "left")), overrides)


def _minimize_dual(
    duals: dict[str, _DualVariable], length_histogram: DataFrame, mixture: Mixture
) -> None:
    """Update each tilt in place until its source's expected word count matches the target."""
    for dual in duals.values():
        if dual.target == 0:
            dual.tilt = -math.inf
        elif dual.target >= mixture.max_copies * dual.size:
            dual.tilt = math.inf
    unconverged = {key: dual for key, dual in duals.items() if math.isfinite(dual.tilt)}
    while unconverged:
        tilts = [(key, dual.tilt) for key, dual in unconverged.items()]
        tilts = create_literal_table(
            length_histogram.sparkSession, tilts, "source string, tilt double"
        )
        moments = (
            _with_sampling_rates(length_histogram, tilts, mixture)
            .groupBy("source")
            .agg(expr("sum(words * rate)"), expr("sum(words * slope)"))
        )
        for key, expected_words, curvature in moments.collect():
            dual = unconverged[key]
            if math.isclose(expected_words, dual.target, rel_tol=_RELATIVE_TOLERANCE):
                del unconverged[key]
            else:
                dual.step(expected_words - dual.target, curvature)


def _with_sampling_rates(
    df: DataFrame, sources: DataFrame, mixture: Mixture
) -> DataFrame:
    """Add each row's ``rate`` and ``slope``, the rate's derivative with respect to the tilt."""
    feature = F.pow("size", lit(float(mixture.length_power)))
    uncapped_rate = when(col("size") > 0, exp(col("tilt") * feature)).otherwise(0.0)
    return join_lookup(df, sources, ["source"]).withColumns(
        {
            "rate": least(uncapped_rate, lit(float(mixture.max_copies))),
            "slope": when(
                uncapped_rate <= mixture.max_copies, uncapped_rate * feature
            ).otherwise(0.0),
        }
    )


def _with_priority(doc_rates: DataFrame) -> DataFrame:
    """Add a Pareto order sampling ``priority`` (Rosén, 1997), which is null for integer rates.
    Selecting documents in this order gives each an extra copy with probability close to the
    fractional part of its rate.
    """
    odds_ratio = "try_divide(draw * (1 - rate % 1), (1 - draw) * (rate % 1))"
    return doc_rates.withColumn("priority", expr(odds_ratio))


def _round_rates(doc_rates: DataFrame, tolerance: float) -> tuple[DataFrame, DataFrame]:
    """Return each source's ``cutoff`` and ``room``, along with per-document rounding overrides.

    A document with a fractional rate is a *candidate* for an extra copy. The cutoff alone brings a
    source within one document of its target, so only sources still outside the tolerance are refined.
    """
    candidates = stage(
        _with_priority(doc_rates)
        .filter("priority IS NOT NULL")
        .groupBy("source", "priority")
        .agg(expr("max(size) AS size"), expr("sum(size) AS words"))
    )
    source_gaps = stage(
        doc_rates.groupBy("source").agg(
            expr("max(target) - sum(floor(rate) * size) AS gap"),
            (F.max("target") * tolerance).alias("slack"),
        )
    )
    cutoffs = stage(
        _select_gap_candidates(
            join_lookup(candidates, source_gaps.drop("slack"), ["source"]).filter(
                "size <= gap"
            )
        )
        .groupBy("source")
        .agg(
            expr("max(priority) AS cutoff"),
            expr("max(gap) AS room"),
            expr("sum(words) AS filled"),
        )
    )
    off_target_sources = stage(
        source_gaps.join(cutoffs, "source", "left")
        .selectExpr(
            "source", "cutoff", "room", "slack", "gap - coalesce(filled, 0) AS gap"
        )
        .filter("abs(gap) > slack")
    )
    rounded = join_lookup(candidates, off_target_sources, ["source"]).withColumn(
        "extra", expr(_EXTRA_COPY_EXPR)
    )
    overrides = _refine_rounding(rounded).filter(f"extra != {_EXTRA_COPY_EXPR}")
    return cutoffs.drop("filled"), stage(
        overrides.select("source", "priority", "extra")
    )


def _select_gap_candidates(candidates: DataFrame) -> DataFrame:
    """Select the prefix of candidates whose total word count is closest to the source's ``gap``.

    Candidates are ordered by ascending priority for a deficit and descending priority for a surplus.
    """
    with_sort_key = candidates.withColumn(
        "turn", expr("IF(gap < 0, -priority, priority)")
    )
    running_totals = with_range_partitioned_running_totals(
        with_sort_key, ["source"], ["turn"], col("words")
    )
    return running_totals.filter("running_total - words / 2 < abs(gap)")


def _refine_rounding(candidates: DataFrame) -> DataFrame:
    """Iteratively flip rounding decisions while doing so reduces a source's gap."""
    with IterativeStagingScope() as staging:
        while True:
            candidates = staging.advance(candidates)
            swap_starts = stage(_select_swap_starts(candidates))
            if swap_starts.isEmpty():
                return candidates
            swaps = stage(
                _compute_swaps(join_lookup(candidates, swap_starts, ["source"]))
            )
            word_deltas = swaps.groupBy("source").agg(
                expr("sum(change * words) AS gain")
            )
            with_swaps = join_lookup(
                candidates, swaps.drop("words"), ["source", "priority"], "left"
            )
            candidates = (
                join_lookup(
                    with_swaps, word_deltas, ["source"], "left", bounded_by=swap_starts
                )
                .withColumn("extra", expr("extra + coalesce(change, 0)"))
                .withColumn("gap", expr("gap - coalesce(gain, 0)"))
                .drop("change", "gain")
            )


def _select_swap_starts(candidates: DataFrame) -> DataFrame:
    """Return each improvable source's first swap candidate (``opener``) and residual gap (``rest``).

    A swap starts with the shortest candidate whose flip moves the source towards its target. It may
    overshoot if there are enough short candidates to offset the excess.
    """
    return (
        candidates.filter("abs(gap) > slack")
        .withColumn("towards", expr("extra = int(gap < 0)"))
        .groupBy("source", "gap")
        .agg(
            expr("min(struct(words, priority)) FILTER (WHERE towards) AS offer"),
            expr(f"sum(IF({_IS_SHORT_EXPR} AND NOT towards, words, 0)) AS spare"),
        )
        .filter("offer.words - spare < 2 * abs(gap)")
        .selectExpr(
            "source",
            "offer.priority AS opener",
            "gap - sign(gap) * offer.words AS rest",
        )
    )


def _compute_swaps(candidates: DataFrame) -> DataFrame:
    """Return the copy ``change`` for each swap start and the short candidates that offset ``rest``."""
    offsetting = candidates.filter(
        f"{_IS_SHORT_EXPR} AND priority != opener AND extra = int(rest < 0)"
    )
    columns = ["source", "priority", "1 - 2 * extra AS change", "words"]
    return (
        _select_gap_candidates(offsetting.withColumn("gap", col("rest")))
        .selectExpr(columns)
        .union(candidates.filter("priority = opener").selectExpr(columns))
    )


def _with_copy_counts(
    prepared_docs: DataFrame, plan: _SamplingPlan, mixture: Mixture
) -> DataFrame:
    prioritized_docs = _with_priority(
        _with_sampling_rates(prepared_docs, plan.sources, mixture)
    )
    return join_lookup(
        prioritized_docs, plan.exceptions, ["source", "priority"], "left"
    ).withColumn(
        "copies", expr(f"int(floor(rate)) + coalesce(extra, {_EXTRA_COPY_EXPR})")
    )
