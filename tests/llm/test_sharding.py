import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import collect_rows, run_sql
from tests.llm.corpora import (
    BLANK_TEXTS,
    documents,
    preserves_other_columns,
    random_text,
)
from zoneweave.llm import queries, sharding
from zoneweave.llm.sharding import (
    assign_shards,
    find_minimax_boundaries,
    shard_documents,
)
from zoneweave.sources.tables import create_literal_table


def brute_force_min_max_shard_size(sizes, num_shards):
    @cache
    def min_max_size(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_max_size(end, remaining_shards - 1))
            for end in ends
        )

    return min_max_size(0, num_shards)


def validate_slots_and_get_shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


@pytest.mark.parametrize(
    ("seed", "shards", "key_bits"), [(0, 5, 63), (1, 9, 7), (2, 2, 30)]
)
def test_boundaries_minimize_max_shard_size(spark, monkeypatch, seed, shards, key_bits):
    monkeypatch.setattr(sharding, "RANGES_PER_LOOK", 16)
    rng = random.Random(seed)
    keys = sorted({rng.randrange(-(1 << key_bits), 1 << key_bits) for _ in range(120)})
    sizes = [int(rng.paretovariate(1.1) * 10) - 10 for _ in keys]
    boundaries = find_minimax_boundaries(
        create_literal_table(spark, zip(keys, sizes), "key bigint, size bigint"), shards
    )
    shard_sizes = Counter()
    for key, size in zip(keys, sizes):
        shard_sizes[sum(boundary < key for boundary in boundaries)] += size
    assert len(boundaries) == shards - 1 and max(
        shard_sizes.values()
    ) == brute_force_min_max_shard_size(sizes, shards)


def check_skewed_and_edge_case_texts(spark):
    rng = random.Random(0)
    rows = [(n, random_text(rng, rng.randrange(30))) for n in range(300)]
    rows += (
        [(7, "é" * 50)] * 200
        + [(None, text) for text in BLANK_TEXTS]
        + [(8, "x" * 10**6)]
    )
    sharded_df = shard_documents(documents(spark, rows), 6)
    sharded_rows = sharded_df.collect()
    shard_sizes = validate_slots_and_get_shard_sizes(sharded_rows)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(
        {text for _, text in rows}
    )
    *regular_sizes, hot_key_size, long_text_size = sorted(shard_sizes.values())
    assert (hot_key_size, long_text_size) == (200 * 108, 10**6 + 8)
    assert len(regular_sizes) == 4 and regular_sizes[-1] < 1.05 * regular_sizes[0]
    assert preserves_other_columns(sharded_df, "size", "shard", "slot")


def test_colocates_duplicate_texts_and_isolates_oversized_groups(spark):
    check_skewed_and_edge_case_texts(spark)


@pytest.mark.usefixtures("as_if_huge")
class TestShardsThatSpanManyTasks:
    def test_slots_remain_contiguous(self, spark):
        check_skewed_and_edge_case_texts(spark)


def test_assigns_shards_in_key_order(spark):
    docs_df = documents(spark, [(n, "") for n in range(6)])
    sharded_df = assign_shards(docs_df, 3, key=-col("doc_id"), size=lit(1))
    expected = [(5 - position, *divmod(position, 2)) for position in range(6)]
    assert collect_rows(sharded_df, "doc_id", "shard", "slot") == Counter(expected)


@pytest.mark.parametrize("texts", ["", "a", "ab"])
def test_uses_first_shards_when_fewer_groups_than_shards(spark, texts):
    sharded_df = shard_documents(documents(spark, enumerate(texts)), 4)
    assert collect_rows(sharded_df, "shard", "slot") == {
        (shard, 0): 1 for shard in range(len(texts))
    }


def test_sample_manifest_has_balanced_shards(spark, sample_dir):
    manifest = queries.shard_manifest(spark, sample_dir).collect()
    shard_sizes = validate_slots_and_get_shard_sizes(manifest)
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.2 * min(shard_sizes.values())
    ids_and_texts = (
        run_sql("SELECT doc_id, encode(text) FROM documents", sample_dir)
        .to_pydict()
        .values()
    )
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in zip(*ids_and_texts)
    ]
    assert sorted(row[:3] for row in manifest) == sorted(expected)
