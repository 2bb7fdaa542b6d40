"""Tests for decontamination. The benchmark items and corrupted copies defined here are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import collect_rows, run_sql
from tests.llm.corpora import (
    BLANK_TEXTS,
    documents,
    apply_random_edits,
    preserves_other_columns,
    words,
)
from zoneweave.llm import decontamination, queries
from zoneweave.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    min_substring_edit_distance,
)
from zoneweave.sources.tables import create_literal_table

QUESTION = "Which river, of all those in Élan, runs north to the sea?"


def benchmark(spark, rows):
    return create_literal_table(spark, rows, "item_id bigint, text string")


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("bytes_per_scan", [10**6, 600])
def test_leaks_match_brute_force_alignment(spark, monkeypatch, bytes_per_scan):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_SCAN", bytes_per_scan)
    rng = random.Random(0)
    vocabulary = words(rng, 12)
    items = [
        rng.choices(vocabulary, k=length) for length in (4, 5, 9, 10, 16, 23, 40, 70)
    ]
    texts = []
    for i in range(160):
        item = rng.choice(items)
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 15])) for _ in range(2)
        )
        texts.append(
            prefix + apply_random_edits(rng, item, i % 4 * len(item) // 9) + suffix
        )
    expected = {
        (doc_id, item_id, edits, len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := reference_edit_distance(item, text)) <= len(item) // 5
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    actual = find_leaks(docs, benchmark_df).collect()
    assert {(row.doc_id, *leak) for row in actual for leak in row.leaks} == expected
    clean_ids = Counter(row[:1] for row in actual if not row.contaminated)
    assert (
        20 < len(clean_ids) < 100
        and collect_rows(drop_contaminated(docs, benchmark_df), "doc_id") == clean_ids
    )


def test_detects_leaks_despite_case_punctuation_or_length_and_keeps_clean_rows(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, "这是一道很难的题目"),
        (2, None),
        (3, " ?! "),
    ]
    clean_rows = [(None, text) for text in BLANK_TEXTS] + [(1, "Which river?")] * 2
    contaminated_rows = [
        (1, "WHICH RIVER of all\nthose—in “élan” runs north to the sea")
    ]
    contaminated_rows += [
        (2, "问：这是一道很难的题目吗"),
        (3, "filler " * 500_000 + QUESTION),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert collect_rows(clean_df, "doc_id", "text") == Counter(
        clean_rows
    ) and preserves_other_columns(clean_df)
    leaks_df = find_leaks(docs, benchmark(spark, items))
    assert collect_rows(leaks_df.selectExpr("inline(leaks)")) == {
        (1, 0, 12): 2,
        (None, 0, 9): 1,
    }
    assert preserves_other_columns(leaks_df, "leaks", "contaminated")


def test_handles_empty_corpus_or_benchmark(spark):
    for items in ([], [(1, "")]):
        assert (
            drop_contaminated(
                documents(spark, [(1, "a")]), benchmark(spark, items)
            ).count()
            == 1
        )
    assert find_leaks(documents(spark, []), benchmark(spark, [(1, QUESTION)])).isEmpty()


def test_detects_verbatim_leaks_in_sample(spark, sample_dir):
    exact_match_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    expected = Counter(zip(run_sql(exact_match_sql, sample_dir)["doc_id"].to_pylist()))
    contaminated_df = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert (
        expected
        and collect_rows(contaminated_df.filter("edits = 0"), "doc_id") >= expected
    )
    assert contaminated_df.count() <= 1.2 * len(expected)
