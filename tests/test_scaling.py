import random
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparison import collect_rows
from zoneweave.scaling.joins import join_lookup, salted_join
from zoneweave.scaling.ordering import with_row_index, with_running_totals
from zoneweave.scaling.staging import (
    IterativeStagingScope,
    run_concurrently,
    create_scratch_folder,
    stage,
    ensure_materialized,
)
from zoneweave.sources.tables import create_literal_table


def test_stage_writes_to_configured_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )


def test_ensure_materialized_stages_only_plans_with_shuffle(spark):
    staged_df = stage(spark.range(3))
    assert (
        ensure_materialized(
            staged_df.filter("id > 0").selectExpr("id + 1")
        ).inputFiles()
        == staged_df.inputFiles()
    )
    assert (
        ensure_materialized(staged_df.distinct()).inputFiles() != staged_df.inputFiles()
    )


def test_iterative_staging_retains_only_latest_iteration(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    initial_df = stage(spark.range(3))
    with IterativeStagingScope() as scope:
        first_df = scope.advance(initial_df)
        intermediate_df = stage(first_df)
        last_df = scope.advance(intermediate_df)
    assert list(
        map(exists_on_disk, (initial_df, first_df, intermediate_df, last_df))
    ) == [True, False, False, True]
    assert last_df.count() == 3


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_small_lookup_is_broadcast_without_triggering_job(spark):
    lookup_df = create_literal_table(spark, [(1, "one")], "id bigint, name string")
    joined_df = join_lookup(spark.range(5), lookup_df, ["id"])
    assert not joined_df.inputFiles()
    assert (
        "strategy=broadcast"
        in joined_df._jdf.queryExecution().optimizedPlan().toString()
    )


def check_scan(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "a", "b"]), key, rng.randrange(9))
        for key in range(400)
    ]
    expected = Counter()
    for group, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        _, keys, amounts = zip(*group_rows)
        for key, running_total, next_key in zip(
            keys, accumulate(amounts), [*keys[1:], None]
        ):
            expected[group, key, running_total, sum(amounts), next_key] += 1
    input_df = create_literal_table(
        spark, rng.sample(rows, len(rows)), "team string, key int, amount int"
    )
    totals_df = with_running_totals(input_df, ["team"], ["key"], col("amount"))
    assert (
        collect_rows(
            totals_df, "team", "key", "running_total", "group_total", "next_key"
        )
        == expected
    )
    return totals_df


def test_running_totals_on_small_table(spark):
    check_scan(spark)


@pytest.mark.usefixtures("as_if_huge")
class TestHugeTables:
    @pytest.fixture
    def sides(self, spark):
        left_rows = (
            [("hot", n) for n in range(150)] + [("copy", 0)] * 90 + [(None, 1)] * 90
        )
        left_rows += [("cold", 1), ("only left", 2), ("wide", 3)]
        right_rows = [("hot", n) for n in range(12)] + [("wide", n) for n in range(100)]
        right_rows += [("copy", 1), ("cold", 1), ("only right", 2), (None, 3)]
        return (
            create_literal_table(spark, left_rows, "key string, a int"),
            create_literal_table(spark, right_rows, "key string, b int"),
        )

    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_large_lookup_join_matches_standard_join(self, sides, how):
        left_df, right_df = sides
        joined_df = join_lookup(left_df, right_df, ["key"], how)
        assert (
            "broadcast"
            not in joined_df._jdf.queryExecution().optimizedPlan().toString()
        )
        assert collect_rows(joined_df) == collect_rows(
            left_df.join(right_df, "key", how)
        )

    @pytest.mark.parametrize("key", ["hot", "copy", "wide"])
    def test_salted_join_spreads_skewed_key_across_partitions(self, sides, key):
        joined_df = salted_join(*sides, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        assert len({row.task for row in joined_df.collect() if row.key == key}) > 1

    def test_salting_is_deterministic_after_shuffle_output_loss(self, spark, sides):
        row_iter = salted_join(*sides, ["key"]).toLocalIterator()
        first_row = next(row_iter)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        actual = Counter(map(tuple, [first_row, *row_iter]))
        assert actual == collect_rows(sides[0].join(sides[1], "key"))

    def test_salted_join_rejects_full_outer_join(self, sides):
        with pytest.raises(ValueError, match="full"):
            salted_join(*sides, ["key"], "full")

    def test_running_totals_split_skewed_group_across_partitions(self, spark):
        totals_df = check_scan(spark).withColumn("task", spark_partition_id())
        assert len({row.task for row in totals_df.collect() if row.team == "hot"}) > 1

    def test_row_index_is_sequential_across_partitions(self, spark):
        input_df = spark.range(500).selectExpr("id % 2 AS team", "-(id DIV 4) AS key")
        expected = [
            (team, row_index // 2 - 124, row_index)
            for team in (0, 1)
            for row_index in range(250)
        ]
        indexed_df = with_row_index(input_df, ["team"], ["key"])
        assert collect_rows(indexed_df, "team", "key", "place") == Counter(expected)
