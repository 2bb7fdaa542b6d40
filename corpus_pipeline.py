"""Prepare training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output. Its result is written to the shared scratch
directory and read back, so losing an executor only requires recomputing part of one stage.

    spark-submit corpus_pipeline.py CORPUS OUTPUTS
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from zoneweave.llm.decontamination import drop_contaminated
from zoneweave.llm.mixing import mix_sources
from zoneweave.llm.near_duplicates import drop_near_duplicates
from zoneweave.llm.queries import MIXTURE, SHARDS, read_table, fit_toxicity_model
from zoneweave.llm.sharding import shard_documents
from zoneweave.llm.toxicity import drop_toxic
from zoneweave.scaling.staging import IterativeStagingScope
from zoneweave.session import build_session
from zoneweave.sources.outputs import Output, OutputFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the clause grammar to the labels in ``sf_dir`` and drop documents it flags as toxic."""
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep the original ID."""
    return mix_sources(docs, MIXTURE)


def shard_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot``."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", resample_sources),
    ("sharding", shard_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    with IterativeStagingScope() as staging:
        for _, apply_stage in STAGES:
            docs = staging.advance(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "corpus", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="folder that receives shards/, a subfolder per shard"
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; omit under spark-submit"
    )
    args = parser.parse_args()
    spark = build_session(args.master)
    sorted_df = run(spark, args.corpus).sortWithinPartitions("shard", "slot")
    OutputFolder(spark, args.output_dir).publish(
        {"shards": Output(sorted_df, "parquet", ["shard"])}
    )


if __name__ == "__main__":
    main()
