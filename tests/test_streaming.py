"""Check that live table results are unaffected by batch boundaries, restarts and replays."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_rows
from tests.comparison import assert_same_table, track_record_counts, run_sql
from tests.tables import TABLE_NAMES, build_arrow_table, write_tables
from zoneweave.plans.postal_store import get_quarantine_table
from zoneweave.queries import streams
from zoneweave.sources.keyed_table import KeyedTable
from zoneweave.sources.tables import Tables
from zoneweave.streaming import population, postal
from zoneweave.streaming.live_table import StreamingFlow

LIVE_TABLES = {
    postal.live_crosswalk: ("postal_codes", streams.STREAM_CROSSWALK_SQL),
    postal.live_code_states: ("postal_changes", streams.STREAM_POSTAL_LATEST_SQL),
    postal.live_monthly_changes: ("postal_changes", streams.STREAM_MONTHLY_CHANGES_SQL),
    population.live_census: ("census_values", streams.STREAM_CENSUS_STORE_SQL),
    population.live_zone_age_sex: ("area_baseline", streams.STREAM_ZONE_AGE_SEX_SQL),
    population.live_unit_projection: (
        "region_projections",
        streams.STREAM_UNIT_PROJECTION_SQL,
    ),
}


class StreamSource:
    """An input directory in which one table arrives as three files of randomly ordered rows."""

    def __init__(self, folder, name):
        tables = generate_edge_case_rows(seed=2)
        self.folder = write_tables(folder, **tables)
        self.name = name
        self.rows = random.Random(0).sample(tables[name], len(tables[name]))
        self.parts = folder / f"{name}.parquet"
        self.parts.unlink()
        self.parts.mkdir()

    def deliver(self, *part_ids):
        for part_id in part_ids:
            arrow_table = build_arrow_table(self.name, self.rows[part_id::3])
            pq.write_table(arrow_table, self.parts / f"{part_id}.parquet")


class FailingFlow(StreamingFlow):
    def absorb(self, batch_df, batch_id):
        super().absorb(batch_df, batch_id)
        raise InterruptedError("stopped after the write")


def run_with_restarts(spark, folder, build):
    """Ingest one file, restart, fail between a batch write and its checkpoint, then resume."""
    source = StreamSource(folder / "inputs", LIVE_TABLES[build][0])

    def create_live_table():
        return build(
            Tables(spark, source.folder), str(folder / "store"), files_per_batch=1
        )

    source.deliver(0)
    create_live_table().catch_up()
    source.deliver(1, 2)
    live_table = create_live_table()
    failing_flows = [
        FailingFlow(flow.updates, flow.table, flow.finish) for flow in live_table.flows
    ]
    with pytest.raises(StreamingQueryException, match="stopped after the write"):
        replace(live_table, flows=failing_flows).catch_up()
    return folder, create_live_table().catch_up().toArrow()


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(LIVE_TABLES)) as pool:
        return {
            build: pool.submit(
                run_with_restarts, spark, tmp_path_factory.mktemp("live"), build
            )
            for build in LIVE_TABLES
        }


@pytest.mark.parametrize("build", LIVE_TABLES)
def test_processes_rows_exactly_once(runs, build):
    folder, actual = runs[build].result()
    assert_same_table(actual, run_sql(LIVE_TABLES[build][1], folder / "inputs"))


def test_quarantines_each_invalid_notice_once(spark, runs):
    folder, _ = runs[postal.live_code_states].result()
    invalid_sql = """
        SELECT DISTINCT * FROM postal_changes
        WHERE postal_code IS NULL OR change_kind IS NULL OR change_kind = 'MOVE'"""
    quarantined_df = get_quarantine_table(spark, folder / "store").read().drop("reason")
    assert_same_table(quarantined_df.toArrow(), run_sql(invalid_sql, folder / "inputs"))


def test_recovers_from_failure_between_state_commit_and_upsert(
    spark, tmp_path, monkeypatch
):
    source = StreamSource(tmp_path / "inputs", "postal_changes")
    source.deliver(0, 1)
    live_table = postal.live_monthly_changes(
        Tables(spark, source.folder), str(tmp_path / "store")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        live_table.catch_up()
    expected = run_sql(streams.STREAM_MONTHLY_CHANGES_SQL, source.folder)
    assert_same_table(live_table.catch_up().toArrow(), expected)


@pytest.mark.parametrize("build", LIVE_TABLES)
def test_processes_single_row_batch_incrementally(spark, sample_dir, tmp_path, build):
    name, sql = LIVE_TABLES[build]
    for table_name in TABLE_NAMES:
        (tmp_path / f"{table_name}.parquet").mkdir()
        shutil.copy(
            f"{sample_dir}/{table_name}.parquet", tmp_path / f"{table_name}.parquet"
        )
    live_table = build(Tables(spark, tmp_path), str(tmp_path / "store"))
    stored_row_count = live_table.catch_up().count()

    source_table = pq.read_table(f"{sample_dir}/{name}.parquet")
    pq.write_table(source_table.slice(0, 1), tmp_path / f"{name}.parquet/late.parquet")
    with track_record_counts(spark) as io_counts:
        live_table.run()
    assert 0 < io_counts["read"] + io_counts["written"] < stored_row_count / 4
    assert_same_table(live_table.read().toArrow(), run_sql(sql, tmp_path))
