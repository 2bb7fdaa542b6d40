import math
import random
from collections import Counter, defaultdict

import pytest

from tests.comparison import collect_rows
from tests.llm.corpora import (
    BLANK_TEXTS,
    documents,
    preserves_other_columns,
    reference_tokenize,
    random_text,
)
from zoneweave.llm import queries
from zoneweave.llm.mixing import Mixture, mix_sources, plan_mix

MIXTURE = Mixture({"hot": 3, "": 2, "tiny": 5, None: 2}, scale=1.0)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 300 + [""] * 80 + [None] * 90 + ["tiny"] * 5 + ["unwanted"] * 10
    doc_rows = [
        (n, random_text(rng, rng.randint(1, 60)), None, source)
        for n, source in enumerate(sources)
    ]
    doc_rows += [(None, text, None, "hot") for text in [*BLANK_TEXTS, "no id"]]
    return doc_rows + doc_rows[:3]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(documents(spark, rows), MIXTURE).collect()


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan:
        groups[row.source_size, row.target].append(row)
    return groups


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"b": 1000, "Z": 10, None: 2690, "é": 300}
    targets = Mixture((3, 1, 2), scale=1.5).targets(sizes)
    assert targets == {"Z": 20, "b": 1345, "é": 600, None: 4035}


def test_sampling_rates_meet_targets_with_exponential_tilting(plan):
    tilts = []
    for (_, target), source_rows in group_by_source(plan).items():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        if source_tilts := [
            math.log(row.rate) / row.size for row in source_rows if 0 < row.rate < 2
        ]:
            assert min(source_tilts) == pytest.approx(max(source_tilts))
            tilts.append(source_tilts[0])
    assert len(tilts) == 3 and min(tilts) < 0 < max(tilts)


def test_rounding_error_is_at_most_half_the_largest_document(plan, rows):
    assert Counter(row[:2] for row in plan) == Counter(
        (r[0], len(reference_tokenize(r[1]))) for r in rows
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in plan
    )
    for (_, target), source_rows in group_by_source(plan).items():
        max_size = max(row.size * count for row, count in Counter(source_rows).items())
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max_size / 2
        )


@pytest.mark.parametrize("scale", [0.45, 0.55, 1.5])
def test_short_documents_offset_rounding_error_of_long_document(spark, scale):
    sizes = [1000] + [1, 2, 3, 4] * 100
    rows = [
        (n, f"{source} " * size, None, source)
        for source in "abcd"
        for n, size in enumerate(sizes)
    ]
    docs = documents(spark, rows)
    mixed_df = mix_sources(docs, Mixture([1], scale=scale, length_power=0, tolerance=0))
    words_per_source = Counter()
    for row in mixed_df.select("source", "text").collect():
        words_per_source[row.source] += len(reference_tokenize(row.text))
    assert words_per_source == dict.fromkeys("abcd", round(scale * sum(sizes)))


def test_mix_matches_plan_regardless_of_partitioning(spark, rows, plan):
    mixed_df = mix_sources(documents(spark, rows[::-1]).repartition(5), MIXTURE)
    assert collect_rows(mixed_df, "doc_id") == Counter(
        row[:1] for row in plan for _ in range(row.copies)
    )
    assert preserves_other_columns(mixed_df)


def test_equal_word_weights_preserve_length_distribution(spark):
    rows = [(1, "w " * 400_000), (2, "w"), (3, "w w")]
    plan_df = plan_mix(
        documents(spark, rows), Mixture([1], scale=2.5, max_copies=3, length_power=0)
    )
    assert [row.rate for row in plan_df.collect()] == pytest.approx([2.5] * 3, rel=1e-5)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_blank_corpus_returns_empty_mix(spark, rows):
    assert mix_sources(documents(spark, rows), Mixture([1])).isEmpty()


def test_sample_sources_meet_targets_within_tolerance(spark, sample_dir):
    rows_by_source = group_by_source(queries.source_mix(spark, sample_dir).collect())
    sizes, targets = zip(*rows_by_source)
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    for (_, target), source_rows in rows_by_source.items():
        error = abs(sum(row.taken for row in source_rows) - target)
        assert (
            error <= max(row.size for row in source_rows) / 2
            and error <= 0.005 * target
        )
