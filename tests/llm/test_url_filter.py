"""Tests for URL filtering. The URLs defined here are synthetic test data."""

import hashlib
import re
from collections import Counter
from itertools import count, product

from tests.comparison import assert_same_table, get_physical_plan, collect_rows, run_sql
from tests.llm.corpora import preserves_other_columns, with_conflicting_columns
from zoneweave.llm import queries
from zoneweave.llm.url_filter import classify_urls
from zoneweave.sources.tables import create_literal_table

RULES = [
    *queries.URL_RULES,
    ("block", "example.org", ""),
    ("allow", "example.org", "/en/ok"),
    ("allow", "a.net", "/e"),
    ("block", "a.net", "/e"),
]
HOSTS = [
    "example.com",
    "WWW.Example.com",
    "m.www.example.com",
    "notexample.com",
    "a.net",
    "net",
]
HOSTS += ["example.com:80", "x.example.org", "É.com", "", "com.", "." * 5000 + "net"]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/en/okay",
    "/es/a/b",
    "//fr/",
    "/fr/" * 5000,
    "?/en/",
]


def classify_test_urls(spark, urls, rules=RULES, **options):
    pages_df = create_literal_table(
        spark, [(None, url) for url in urls], "page_id bigint, url string"
    )
    rules = create_literal_table(
        spark, rules, "verdict string, host string, path string"
    )
    return classify_urls(with_conflicting_columns(pages_df), rules, **options)


def brute_force_verdict(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for verdict, host_suffix, path_prefix in RULES
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_verdicts_match_brute_force(spark):
    urls = [f"https://{host}{path}#x://y" for host, path in product(HOSTS, PATHS)]
    urls += [None, "", "example.com/en/", "://net/es/\nmore", urls[3], urls[3]]
    result_df = classify_test_urls(
        spark, urls, [*RULES, (None, "com", "/en"), ("block", None, None)]
    )
    columns = "url", "host", "path", "rule", "verdict"
    assert collect_rows(result_df, *columns) == Counter(map(brute_force_verdict, urls))
    assert preserves_other_columns(result_df, "rule", "verdict")


def test_hash_prefix_collision_is_not_a_match(spark):
    host_by_hash_prefix = {}
    for host in (f"h{n}.test" for n in count()):
        colliding_host = host_by_hash_prefix.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    result_df = classify_test_urls(
        spark,
        [f"http://{host}/", f"http://{colliding_host}/"],
        [("block", colliding_host.upper(), "/")],
    )
    assert dict(result_df.select("host", "verdict").collect()) == {
        host: "allow",
        colliding_host: "block",
    }


def test_handles_empty_rules_or_urls(spark):
    assert (
        classify_test_urls(spark, ["http://a.com/"], [], default="block")
        .first()
        .verdict
        == "block"
    )
    assert classify_test_urls(spark, []).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )
    assert_same_table(
        verdicts_df.toArrow(), run_sql(queries.URL_VERDICTS_SQL, sample_dir)
    )
