"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

Where present, a ``<NAME>_SQL`` constant holds the equivalent DuckDB reference query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from zoneweave.llm.class_ngrams import score_texts, train_class_bigrams
from zoneweave.llm.columns import is_held_out
from zoneweave.llm.decontamination import find_leaks
from zoneweave.llm.language_id import identify_language, train_language_classifier
from zoneweave.llm.mixing import Mixture, plan_mix
from zoneweave.llm.near_duplicates import cluster_near_duplicates
from zoneweave.llm.neighbours import find_nearest_neighbours
from zoneweave.llm.sharding import assign_shards, record_bytes
from zoneweave.llm.toxicity import ToxicityModel, score_toxicity
from zoneweave.llm.toxicity_training import train_toxicity
from zoneweave.llm.url_filter import classify_urls
from zoneweave.scaling.staging import stage
from zoneweave.sources.tables import create_literal_table

SHARDS = 24
MIXTURE = Mixture(weights=(3, 1, 2), scale=1.5, max_copies=2)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Number of folds for each model. One fold is held out for evaluation.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~is_held_out(CLASSIFIER_FOLDS)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on 5-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS x, b.doc_id AS y, count(*) AS n
    FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT x, y FROM shared JOIN sizes a ON a.doc_id = x JOIN sizes b ON b.doc_id = y
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, y FROM reach JOIN links ON other = x
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(CLASSIFIER_FOLDS)
    predictions = identify_language(
        docs, train_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by byte size."""
    records = stage(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            record_bytes().alias("size"),
            expr("crc32(binary(coalesce(text, ''))) AS text_crc32"),
            xxhash64("text").alias("key"),
        )
    )
    return assign_shards(records, SHARDS, col("key"), col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and the target for its source."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIXTURE).selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a class bigram model of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_class_bigrams(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules = create_literal_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    classified_pages = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT row_number() OVER () AS n, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "leaks.item_id AS item_ids",
        "array_min(leaks.edits) AS edits",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of each one with ``vec_id % 100 = 0``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)
