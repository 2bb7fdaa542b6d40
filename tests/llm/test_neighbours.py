import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import with_conflicting_columns
from zoneweave.llm import neighbours, queries
from zoneweave.llm.neighbours import find_nearest_neighbours
from zoneweave.sources.tables import create_literal_table


def vectors(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "vec_id bigint, embedding array<float>")
    )


def assert_matches_brute_force(result_df, ids, matrix, query_ids, k):
    matrix, expected = matrix.astype(np.float64), []
    for query_id in sorted(query_ids):
        distances = np.sqrt(((matrix - matrix[ids.index(query_id)]) ** 2).sum(axis=1))
        nearest = sorted(
            pair for pair in zip(distances.tolist(), ids) if pair[1] != query_id
        )[:k]
        expected += [
            (query_id, rank, neighbour_id, d)
            for rank, (d, neighbour_id) in enumerate(nearest, start=1)
        ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("dimensions", [3, 48, 1100])
def test_matches_brute_force_across_blocks_and_tiles(spark, monkeypatch, dimensions):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 40 * (dimensions + 64))
    monkeypatch.setattr(neighbours, "TILE_SHAPE", (7, 16))
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, dimensions)) * 10.0 ** rng.integers(
        -3, 4, size=(300, 1)
    )
    # A third of the rows duplicate one vector; 50 more differ from it by less than the quantization step.
    matrix[:100] = matrix[0]
    matrix[100:150] = matrix[0] * (1 + rng.normal(size=(50, dimensions)) * 1e-4)
    matrix = matrix.astype(np.float32)
    ids = rng.permutation(300).tolist()
    vectors_df = vectors(spark, zip(ids, matrix.tolist()))
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=4
    )
    assert_matches_brute_force(result_df, ids, matrix, range(0, 300, 5), k=4)


def test_ignores_invalid_rows_and_preserves_duplicate_neighbours(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_embeddings, start=10),
        (None, [1.0, 1.0]),
        (7, [1.0, 1.0, 1.0]),
    ]
    rows += [(1, [1.0, 1.0])] * 2 + [(2, [4.0, 5.0])]
    vectors_df = vectors(spark, rows)
    actual = find_nearest_neighbours(vectors_df, vectors_df).collect()
    assert sorted(actual) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0), (2, 2, 1, 5.0)]


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert (
        find_nearest_neighbours(vectors_df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, vectors_df).isEmpty()
    )


def test_perfect_recall_on_sample_data(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    ids = embeddings["vec_id"]
    result_df = queries.embedding_neighbours(spark, sample_dir)
    assert_matches_brute_force(
        result_df,
        ids,
        np.array(embeddings["embedding"]),
        [n for n in ids if n % 100 == 0],
        k=10,
    )
