"""URL allowlist and blocklist filtering by host and path, using only native Spark expressions.

Each URL is expanded into the *expressions* that a rule could match: a host suffix followed by a
path prefix. These are prefiltered against the rules' four-byte hash prefixes, which form a small
table even for a long blocklist. The few remaining candidates are verified against the full SHA-256
digests, and the longest matching rule takes precedence.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)

from zoneweave.llm.columns import unique_column_name
from zoneweave.scaling.joins import join_lookup, broadcast_if_small

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the matching ``rule`` and the ``verdict``.

    ``rules`` has columns ``verdict``, ``host`` and ``path``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. Host matching is ASCII case-insensitive and
    path matching is case-sensitive. The longest rule takes precedence, with ties broken by longer
    host, then block over allow. A null rule path matches every path. Rules with no host or an
    unknown verdict are ignored.

    Unmatched URLs get a null rule and the ``default`` verdict. URLs that are null or lack ``://``
    get an empty host and path. All rows are preserved, including duplicates, and empty input gives
    empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rules = _hash_rules(rules)
    address = struct(
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    # Salt the join key by page id to avoid skew when many pages share an address.
    join_key = struct(address.alias("address"), xxhash64("page_id").alias("salt"))
    expressions = _expand_url_expressions(pages.select(join_key.alias("key")), rules)
    candidates = expressions.join(
        broadcast_if_small(rules.select("prefix").distinct()), "prefix", "semi"
    )
    decisions = (
        join_lookup(
            candidates.select("key", "digest"), rules.drop("prefix"), ["digest"]
        )
        .groupBy("key")
        .agg(expr("max(struct(length(rule), length(host), verdict, rule)) AS decision"))
    )

    key_col = unique_column_name(pages, "key")
    decision_col = unique_column_name(pages, "decision")
    return (
        pages.withColumn(key_col, join_key)
        .join(decisions.toDF(key_col, decision_col), key_col, "left")
        .withColumns(
            {
                "host": col(key_col).address.host,
                "path": col(key_col).address.path,
                "rule": col(decision_col).rule,
                "verdict": coalesce(col(decision_col).verdict, lit(default)),
            }
        )
        .drop(key_col, decision_col)
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_digest(df: DataFrame, expression: Column | str) -> DataFrame:
    return df.withColumn("digest", unhex(sha2(expression, 256))).withColumn(
        "prefix", expr("bigint(conv(hex(substring(digest, 1, 4)), 16, 10))")
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Normalize and hash the valid rules. As in a URL, a path must be empty or start with ``/``."""
    valid_rules = (
        rules.select(
            "verdict", _ascii_lower("host").alias("host"), expr("nvl(path, '') AS path")
        )
        .filter(col("verdict").isin(*VERDICTS))
        .filter(
            "host != '' AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/'))"
        )
    )
    return _with_digest(valid_rules.withColumn("rule", concat("host", "path")), "rule")


def _expand_url_expressions(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each address into hashed expressions, limited to the shapes that occur in the rules.

    Paths are truncated at the depth of each rule path that ends in a slash, and at the length of
    each remaining rule path, so the number of expressions does not grow with URL length.
    """
    rule_shapes = rules.selectExpr(
        "collect_set(size(split(host, '[.]')))",
        "collect_set(size(split(path, '/')) - 1) FILTER (WHERE endswith(path, '/'))",
        "collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))",
    ).first()
    label_counts, slash_counts, path_lengths = (
        lit(sorted(shape)).cast("array<int>") for shape in rule_shapes
    )
    host = col("key.address.host")
    path = col("key.address.path")

    def substring_index(text: Column, delimiter: str, count: Column) -> Column:
        return call_function("substring_index", text, lit(delimiter), count)

    suffixes = transform(label_counts, lambda n: substring_index(host, ".", -n))
    dir_lengths = transform(
        slash_counts, lambda n: length(substring_index(path, "/", n)) + 1
    )
    prefixes = transform(concat(dir_lengths, path_lengths), lambda n: left(path, n))
    expressions = addresses.withColumn(
        "suffix", explode(array_distinct(suffixes))
    ).withColumn("start", explode(array_distinct(prefixes)))
    return _with_digest(expressions, concat("suffix", "start"))
