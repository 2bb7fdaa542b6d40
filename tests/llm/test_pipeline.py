from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import collect_rows
from tests.llm.corpora import BLANK_TEXTS, documents, preserves_other_columns
from zoneweave.llm.queries import read_table
from zoneweave.scaling.staging import stage


def run_pipeline_stages(spark, docs_df, data_dir):
    stage_outputs = {}
    for stage_name, apply_stage in corpus_pipeline.STAGES:
        stage_outputs[stage_name] = docs_df = stage(
            apply_stage(spark, docs_df, data_dir)
        )
    return stage_outputs


@pytest.fixture(scope="module")
def planted(spark, sample_dir):
    """Return each stage's output for synthetic documents whose IDs have no labels."""
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    base_text = " ".join(f"word{n}" for n in range(100))
    rows = [
        (-1, f"{base_text} and you are an idiot"),
        (-2, base_text),
        (-3, f"{base_text} again"),
    ]
    rows += [
        (-4, f"Before. {benchmark_text} After."),
        (-5, "twice"),
        (-5, "twice"),
        (None, "no id"),
    ]
    rows += [(-6, "long " * 300_000), *zip([-7, -8, -9], BLANK_TEXTS)]
    return run_pipeline_stages(spark, documents(spark, rows), sample_dir)


def test_each_filter_removes_only_its_target_documents(planted):
    remaining_ids = [-1, -2, -3, -4, -5, -5, None, -6, -7, -8, -9]
    removed_ids_by_stage = {
        "toxicity": [-1],
        "near_duplicates": [-2, -5],
        "decontamination": [-4],
    }
    for stage_name, removed_ids in removed_ids_by_stage.items():
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert collect_rows(planted[stage_name], "doc_id") == Counter(
            zip(remaining_ids)
        )


def test_every_stage_preserves_input_columns(planted):
    *intermediate_dfs, final_df = planted.values()
    assert all(map(preserves_other_columns, intermediate_dfs))
    assert preserves_other_columns(final_df, "size", "shard", "slot")
    assert collect_rows(final_df, "doc_id") == collect_rows(planted["mixing"], "doc_id")


def test_sample_data_produces_balanced_shards_of_clean_documents(spark, sample_dir):
    sharded_df = corpus_pipeline.run(spark, sample_dir)
    assert sharded_df.columns[:-3] == read_table(spark, sample_dir, "documents").columns
    shard_sizes = [
        size for _, size in sharded_df.groupBy("shard").sum("size").collect()
    ]
    assert len(shard_sizes) == 24 and max(shard_sizes) < 1.5 * min(shard_sizes)
    assert max(collect_rows(sharded_df, "text").values()) == 2
    label_counts = collect_rows(
        sharded_df.join(read_table(spark, sample_dir, "labels"), "doc_id"), "toxic"
    )
    assert label_counts[1,] < 0.02 * label_counts[0,]


def test_empty_corpus_produces_no_shards(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")[:0]
        pq.write_table(empty_table, tmp_path / f"{table_name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
