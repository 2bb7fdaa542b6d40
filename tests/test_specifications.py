"""Check that queries match their reference SQL and use no cross joins or Python UDFs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparison import assert_same_table, get_physical_plan, run_sql
from zoneweave.queries import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
# Queries whose execution plan is most sensitive to table size.
SIZE_DEPENDENT_QUERIES = [
    "baseline_shares",
    "catchment_coverage",
    "catchment_rings",
    "census_extract",
    "disaggregate_projection",
    "dominant_base",
    "index_before_losses",
    "locate_unassigned_codes",
    "postal_history",
    "postal_quintile_job",
    "proportional_allocation",
    "whole_person_projection",
    "zone_components",
    "zone_median_income",
    "zone_municipality_crosswalk",
    "zone_overlap_pairs",
    "zone_score_quintiles",
]
# Queries that must return rows or write output even when their inputs are empty.
NON_EMPTY_QUERIES = [
    "allocation_conservation",
    "analysis_summary",
    "census_request_audit",
    "coverage_summary",
    "crosswalk_checks",
    "crosswalk_refresh",
    "input_profile",
    "join_loss",
    "percent_sum_check",
    "planning_run",
    "rake_baseline",
    "reconcile_counts",
    "reconcile_totals",
    "stream_monthly_changes",
]


def check_plan(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )
    return df


@pytest.fixture(scope="class")
def check(request, spark):
    """Run the class's selected queries concurrently and yield a function to check one by name."""
    data_dir = request.getfixturevalue(request.cls.tables)
    selected_items = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_items]

    def run_query(name):
        return check_plan(QUERIES[name].run(spark, data_dir)).toArrow()

    def assert_matches_sql(name):
        assert_same_table(futures[name].result(), run_sql(QUERIES[name].sql, data_dir))

    with pytest.MonkeyPatch.context() as patch:
        # Also check the plan of every DataFrame that a query stages or exports.
        patch.setattr(
            DataFrame, "write", property(lambda df: DataFrameWriter(check_plan(df)))
        )
        pool = ThreadPoolExecutor(6)
        futures = {name: pool.submit(run_query, name) for name in query_names}
        yield assert_matches_sql
        pool.shutdown(cancel_futures=True)


class TestSampleTables:
    tables = "sample_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, check, name):
        check(name)


class TestAwkwardTables:
    tables = "awkward_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, check, name):
        check(name)


@pytest.mark.usefixtures("as_if_huge")
class TestPathsForHugeTables:
    tables = "awkward_dir"

    @pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
    def test_query_matches_reference_sql(self, check, name):
        check(name)


class TestEmptyTables:
    tables = "empty_dir"

    @pytest.mark.parametrize("name", NON_EMPTY_QUERIES)
    def test_query_matches_reference_sql(self, check, name):
        check(name)
