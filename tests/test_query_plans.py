"""Tests for the physical plan properties that determine performance at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparison import get_physical_plan
from zoneweave.operators import nearest
from zoneweave.queries import (
    census,
    crosswalk,
    geography,
    models,
    projection,
    reaggregation,
    runs,
)
from zoneweave.scaling import staging


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda query: get_physical_plan(query(spark, sample_dir))


@pytest.fixture
def plans_run_by(plan_of, monkeypatch):
    """Return a function that captures the plans of a query's result and its intermediate writes and actions."""
    plans = []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    def capture_plans(query):
        plans.append(plan_of(query))
        return "\n".join(plans)

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrameWriter))
    )
    for action in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(
            DataFrame, action, with_plan_capture(getattr(DataFrame, action))
        )
    return capture_plans


def test_crosswalk_prunes_columns_and_partially_aggregates_before_shuffle(plan_of):
    plan = plan_of(crosswalk.crosswalk_weights)
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<fsa:string,da_id:string>"]
    assert (
        plan.count("Exchange") == 2
        and "partial_count" in plan.rpartition("Exchange")[2]
    )


def test_dominant_zone_adds_no_shuffle(plan_of):
    assert plan_of(crosswalk.dominant_zone).count("Exchange") == 2


def test_filters_are_pushed_down(plan_of):
    assert "StringStartsWith(da_id,71)" in plan_of(crosswalk.province_crosswalk)
    assert "EqualTo(dataset,CA21)" in plan_of(census.census_labels)


def test_method_comparison_scans_each_table_once(plan_of):
    assert plan_of(reaggregation.method_comparison).count("FileScan") == 3


def test_unit_projection_has_no_shuffle_after_broadcast_join(plan_of):
    post_join_plan = plan_of(projection.disaggregate_projection).partition(
        "BroadcastHashJoin"
    )[0]
    assert "Exchange" not in post_join_plan


def test_zone_projection_has_no_shuffle_after_broadcast_join(plan_of):
    assert (
        "Exchange"
        not in plan_of(projection.zone_projection).partition("BroadcastHashJoin")[0]
    )


@pytest.mark.parametrize(
    "query", [reaggregation.priority_units, projection.fastest_ageing_units]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query))


@pytest.mark.parametrize(
    "query", [census.catchment_census_rates, census.index_census_correlation]
)
def test_rate_queries_scan_census_once(plan_of, query):
    assert len(re.findall("FileScan.*obs_value", plan_of(query))) == 1


def test_population_imputation_scans_census_once(plan_of, monkeypatch):
    plans = []

    def capture_write_plan(df):
        plans.append(get_physical_plan(df))
        return DataFrameWriter(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_write_plan))
    plans.append(plan_of(models.impute_population))
    assert len(re.findall("FileScan.*obs_value", "\n".join(plans))) == 1


def test_disaggregation_job_joins_projections_to_regions_once(plans_run_by):
    plans = plans_run_by(projection.disaggregation_job)
    assert len(re.findall(r"Join \[region_name#", plans)) == 1


def test_planning_run_counts_rows_without_rereading_outputs(plans_run_by):
    plans = plans_run_by(runs.planning_run)
    assert "FileScan text" not in plans and not re.search(
        "FileScan csv.*proj_year", plans
    )


def test_sparse_and_dense_cells_share_one_postal_code_scan(plans_run_by, monkeypatch):
    monkeypatch.setattr(nearest, "CROWDED", 40)
    plans = plans_run_by(geography.locate_unassigned_codes)
    assert "Join [parent#" in plans
    assert len(re.findall("FileScan.*latitude", plans)) == 3


@pytest.mark.usefixtures("as_if_huge")
class TestHugeTables:
    @pytest.mark.parametrize(
        ("query", "most"),
        [
            (crosswalk.zone_municipality_crosswalk, 1),
            (reaggregation.proportional_allocation, 0),
        ],
    )
    def test_joins_of_aggregated_tables_need_minimal_staging(
        self, plan_of, query, most
    ):
        with mock.patch.object(
            staging, "_new_folder", wraps=staging._new_folder
        ) as new_folder_spy:
            plan_of(query)
        assert new_folder_spy.call_count <= most
