import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_table, collect_rows, run_sql
from tests.llm.corpora import (
    BLANK_TEXTS,
    documents,
    apply_random_edits,
    preserves_other_columns,
    reference_tokenize,
    random_text,
    words,
)
from zoneweave.llm import candidate_groups, near_duplicates, queries
from zoneweave.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_texts,
    cluster_near_duplicates,
)
from zoneweave.llm.partenum import PartEnum, select_rarest_shared_signatures
from zoneweave.llm.text import offsets_to_segment_ids
from zoneweave.sources.tables import create_literal_table


def shingles(text, width=5):
    tokens = reference_tokenize(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def brute_force_similar_pairs(shingle_sets, threshold=Fraction(3, 4)):
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and len(x & y) >= threshold * len(x | y)
    }


def brute_force_clusters(texts):
    shingle_sets = [shingles(text) for text in texts]
    cluster_ids = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(shingle_sets):
        low, high = sorted([cluster_ids[a], cluster_ids[b]])
        cluster_ids = [
            low if cluster_id == high else cluster_id for cluster_id in cluster_ids
        ]
    return Counter(zip(range(len(texts)), map(len, shingle_sets), cluster_ids))


@pytest.fixture(scope="module")
def texts():
    """Return variants around the threshold, skewed duplicates, boilerplate, a chain and edge cases."""
    rng = random.Random(0)
    corpus = [
        "One",
        "oNE ",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "a b c d e",
        "a a a a a a",
        "a a a a a",
    ]
    corpus += BLANK_TEXTS * 2
    for length in (3, 9, 20, 33, 68, 130, 260):
        original = words(rng, length)
        corpus += [
            " ".join(apply_random_edits(rng, original, n * length // 60))
            for n in range(5)
        ]
    frequent_doc = words(rng, 90)
    boilerplate = random_text(rng, 50)
    chain = words(rng, 160)
    corpus += [" ".join(frequent_doc)] * 60 + [
        " ".join(apply_random_edits(rng, frequent_doc, 1 + n % 4)) for n in range(60)
    ]
    corpus += [f"{boilerplate} {random_text(rng, n)}" for n in range(2, 45)]
    corpus += [" ".join(chain[start : start + 74]) for start in range(0, 90, 10)]
    return rng.sample(corpus, len(corpus))


@settings(max_examples=150, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    size=st.integers(1, 150),
    threshold=st.sampled_from(
        [Fraction(3, 4), Fraction(1, 3), Fraction(9, 10), Fraction(1)]
    ),
)
def test_similar_sets_share_one_of_their_rarest_signatures(seed, size, threshold):
    rng = random.Random(seed)
    original = words(rng, size)
    variants = [
        " ".join(apply_random_edits(rng, original, rng.randrange(size // 3 + 2)))
        for _ in range(12)
    ]
    scheme = PartEnum(1, threshold)
    shingle_sets = scheme.shingle(pa.array(variants))
    signatures = scheme.sign(shingle_sets)
    _, signature_ids, frequencies = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    selected = select_rarest_shared_signatures(
        signatures, signatures.values, frequencies[signature_ids]
    )
    set_ids = signatures.sets[offsets_to_segment_ids(signatures.offsets)[selected]]

    expected_pairs = brute_force_similar_pairs(
        [shingles(text, 1) for text in variants], threshold
    )
    assert all(
        set(signature_ids[selected[set_ids == a]])
        & set(signature_ids[selected[set_ids == b]])
        for a, b in expected_pairs
    )
    left_ids, right_ids, similarities = scheme.matches(shingle_sets)
    assert dict(zip(zip(left_ids, right_ids), similarities)) == expected_pairs


def test_clusters_match_brute_force(spark, texts):
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_rows(clusters_df) == brute_force_clusters(texts)


class TestManyBlocksAndChunks:
    @pytest.fixture(autouse=True)
    def small_limits(self, monkeypatch):
        monkeypatch.setattr(candidate_groups, "BLOCK_BYTES", 12_000)
        monkeypatch.setattr(near_duplicates, "CHUNK_BYTES", 8000)

    def test_clusters_are_unchanged(self, spark, texts):
        clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
        assert collect_rows(clusters_df) == brute_force_clusters(texts)

    @pytest.mark.parametrize("bridged", [False, True])
    def test_compares_only_documents_that_could_connect_clusters(
        self, spark, monkeypatch, bridged
    ):
        rng = random.Random(0)
        template = words(rng, 140)
        starts = [0] * 30 + [40] * 30 + [15, 25] * bridged
        texts = [
            " ".join(template[start : start + 100] + words(rng, 1)) for start in starts
        ]
        members_df = create_literal_table(
            spark,
            [
                (0, n, texts[n], 97, 2000, 30 * (start > 20))
                for n, start in enumerate(starts)
            ],
            "label long, doc_id long, text string, n_shingles long, bytes int, component_id long",
        )
        compared_ids = set()
        original_spanning_links = near_duplicates._spanning_links

        def spy_spanning_links(chunked_df, scheme):
            compared_ids.update(row.doc_id for row in chunked_df.collect())
            return original_spanning_links(chunked_df, scheme)

        monkeypatch.setattr(near_duplicates, "_spanning_links", spy_spanning_links)
        edges_df = near_duplicates._find_cross_cluster_edges(
            members_df, PartEnum(5, Fraction(3, 4))
        )
        cross_cluster_edges = [
            (a, b)
            for a, b in edges_df.collect()
            if (starts[a] > 20) != (starts[b] > 20)
        ]
        assert (
            compared_ids == ({60, 61} if bridged else set())
            and len(cross_cluster_edges) == bridged
        )

    def test_merges_transitively_connected_clusters(self, spark):
        rng = random.Random(1)
        template = words(rng, 190)
        starts = [0] * 25 + [20] * 25 + [45] * 25 + [70] * 25 + [10, 57]
        texts = [
            " ".join(template[start : start + 100] + words(rng, 1)) for start in starts
        ]
        clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
        assert collect_rows(clusters_df) == brute_force_clusters(texts)

    def test_pairs_and_membership_reconstruct_all_similar_pairs(self, spark, texts):
        members_df, pairs_df = find_similar_texts(documents(spark, enumerate(texts)))
        canonical_ids = dict(members_df.select("doc_id", "copy_of").collect())
        similarities = {(a, b): value for a, b, value in pairs_df.collect()}
        similarities |= {(doc_id, doc_id): 1.0 for doc_id in canonical_ids.values()}
        all_pairs = combinations(range(len(texts)), 2)
        canonical_pairs = {
            pair: tuple(sorted(map(canonical_ids.get, pair))) for pair in all_pairs
        }
        actual = {
            pair: similarities[key]
            for pair, key in canonical_pairs.items()
            if key in similarities
        }
        assert actual == brute_force_similar_pairs([shingles(text) for text in texts])
        assert all(
            canonical_ids[n] == texts.index(t)
            for n, t in enumerate(texts)
            if shingles(t)
        )


def test_deduplicates_with_null_and_duplicate_ids(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 300_000)
    rows = [(1, "same text"), (1, "same text"), (2, "Same text"), (None, "same text")]
    rows += [
        (3, None),
        (4, None),
        (5, ""),
        (6, long_text),
        (7, f"{long_text} and more"),
    ]
    rows += [(8, f"{long_text} {random_text(rng, 110_000)}")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_rows(deduplicated_df, "doc_id") == Counter(
        zip([1, None, 3, 4, 5, 6, 8])
    )
    assert preserves_other_columns(deduplicated_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_blank_corpus_has_no_near_duplicates(spark, rows):
    assert collect_rows(cluster_near_duplicates(documents(spark, rows))) == {
        (n, 0, n): 1 for n, _ in rows
    }


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_CLASSES_SQL, sample_dir)
    assert_same_table(
        queries.near_duplicate_classes(spark, sample_dir).toArrow(), expected
    )
