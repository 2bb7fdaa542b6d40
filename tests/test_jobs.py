import csv
import gzip
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table, collect_rows, run_sql
from tests.tables import write_tables
from tests.workbooks import workbook
from zoneweave import cli
from zoneweave.domain import DIMENSIONS
from zoneweave.plans import (
    census_extract,
    crosswalk,
    disaggregation,
    ingest,
    planning,
    reaggregation,
)
from zoneweave.queries import discover_queries
from zoneweave.settings import BORDER_UNITS
from zoneweave.sources.outputs import OutputFolder
from zoneweave.sources.tables import Tables
from zoneweave.streaming.postal import live_crosswalk


def read_csv_records(directory):
    records = []
    for part in sorted(Path(directory).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_gzipped_records(directory):
    records = []
    for part in sorted(Path(directory).glob("*.csv.gz")):
        with gzip.open(part, "rt", newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def total_part_file_bytes(directory):
    return sum(part.stat().st_size for part in directory.glob("part-*"))


def list_part_files_by_output(output_dir):
    names = planning.RESULTS + planning.REPORTS
    return {
        name: {part.name for part in (output_dir / name).rglob("*.csv")}
        for name in names
    }


@pytest.fixture(scope="module")
def finished_run(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("planning")
    return output_dir, planning.run(spark, awkward_dir, output_dir).collect()


class TestPlanningRun:
    def test_writes_all_results_and_reports(self, finished_run):
        output_dir, _ = finished_run
        written = {
            str(marker.parent.relative_to(output_dir))
            for marker in output_dir.rglob("_FINISHED_*")
        }
        assert written == {*planning.RESULTS, *planning.REPORTS}
        assert all(read_csv_records(output_dir / report) for report in planning.REPORTS)

    @pytest.mark.parametrize("method", ["method_a1", "method_a2", "method_a3"])
    def test_method_outputs_are_partitioned_by_dimension(self, finished_run, method):
        partitions = {
            path.name for path in (finished_run[0] / method).glob("dimension=*")
        }
        assert partitions == {f"dimension={name}" for name in DIMENSIONS.values()}

    @pytest.mark.parametrize(
        ("output", "query"),
        [
            ("crosswalk", "crosswalk_weights"),
            ("method_a3", "proportional_distribution"),
            ("comparison", "reaggregation_job"),
            ("unit_projection", "disaggregate_projection"),
            ("reports/coverage", "coverage_summary"),
            ("reports/join_loss", "join_loss"),
            ("reports/percent_sum_check", "percent_sum_check"),
            ("reports/projection_rollup", "projection_rollup"),
        ],
    )
    def test_outputs_match_reference_sql(
        self, spark, awkward_dir, finished_run, output, query
    ):
        expected = run_sql(discover_queries()[query].sql, awkward_dir)
        schema = spark.createDataFrame(expected).schema
        actual_df = OutputFolder(spark, finished_run[0]).read(output, schema)
        assert_same_table(actual_df.toArrow(), expected)

    def test_census_extract_has_descriptive_headers(self, finished_run):
        headers = list(read_csv_records(finished_run[0] / "census_extract")[0])
        assert headers[:4] == [
            "geo_id",
            "v_1: All residents",
            'v_2: Male, "all"\r\nages.',
            "v_3",
        ]
        assert len(headers) == 44

    def test_restart_rewrites_only_incomplete_outputs(
        self, spark, awkward_dir, finished_run, tmp_path
    ):
        output_dir = shutil.copytree(finished_run[0], tmp_path / "stopped")
        before = list_part_files_by_output(output_dir)
        incomplete = {"method_a2", "unit_projection"}
        for name in incomplete:
            next((output_dir / name).glob("_FINISHED_*")).unlink()
            # Simulate a part file truncated by an interrupted write.
            (output_dir / name / "part-cut-short.csv").write_text('a,b\n1,"')

        assert planning.run(spark, awkward_dir, output_dir).collect() == finished_run[1]
        after = list_part_files_by_output(output_dir)
        assert {name for name in before if after[name] != before[name]} == incomplete
        assert not list(output_dir.rglob("part-cut-short.csv"))

    def test_reused_output_row_count_is_read_from_files(
        self, spark, awkward_dir, finished_run, tmp_path
    ):
        output_dir = shutil.copytree(finished_run[0], tmp_path / "outputs")
        for part in list((output_dir / "comparison").glob("*.csv")):
            shutil.copy(part, part.with_stem(f"{part.stem}-copy"))
        before = dict(finished_run[1])
        after = dict(planning.run(spark, awkward_dir, output_dir).collect())
        assert after == before | {"comparison": 2 * before["comparison"]} != before

    def test_gzipped_projections_are_counted_rewritten_and_reused_like_plain_csv(
        self, spark, awkward_dir, finished_run, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(disaggregation, "MOST_PLAIN_ROWS", 0)
        output_dir = shutil.copytree(finished_run[0], tmp_path / "stopped")
        projection_dir = output_dir / "unit_projection"
        plain_records = read_csv_records(projection_dir)
        next(projection_dir.glob("_FINISHED_*")).unlink()
        # Simulate a part file truncated by an interrupted write.
        (projection_dir / "part-cut-short.csv.gz").write_bytes(
            gzip.compress(b"a,b\n1,2\n")[:12]
        )

        assert planning.run(spark, awkward_dir, output_dir).collect() == finished_run[1]
        assert plain_records and sorted(
            read_gzipped_records(projection_dir), key=str
        ) == sorted(plain_records, key=str)
        part_files = set(projection_dir.glob("*.csv.gz"))
        assert planning.run(spark, awkward_dir, output_dir).collect() == finished_run[1]
        assert set(projection_dir.glob("part-*")) == part_files

    def test_changed_inputs_invalidate_all_outputs(self, spark, finished_run, tmp_path):
        output_dir = shutil.copytree(finished_run[0], tmp_path / "outputs")
        input_dir = write_tables(tmp_path / "inputs", postal_codes=[("P1", "A", "1")])
        counts = dict(planning.run(spark, input_dir, output_dir).collect())
        assert counts == dict.fromkeys(planning.RESULTS, 0) | {"crosswalk": 1}

    def test_detects_same_size_edit_to_input_part_file(self, spark, tmp_path):
        input_dir = write_tables(tmp_path / "inputs")
        (tmp_path / "inputs/postal_codes.parquet").unlink()
        (tmp_path / "inputs/postal_codes.csv").mkdir()
        for zone in "AB":
            (tmp_path / "inputs/postal_codes.csv/part.csv").write_text(
                f"da_id,fsa\n1,{zone}\n"
            )
            planning.run(spark, input_dir, tmp_path / "outputs")
            assert [
                row["fsa"] for row in read_csv_records(tmp_path / "outputs/crosswalk")
            ] == [zone]


@pytest.mark.parametrize(
    ("job", "table_name", "column"),
    [
        (crosswalk, "postal_codes", "fsa"),
        (reaggregation, "area_index", "dependency"),
        (disaggregation, "region_projections", "proj_year"),
        (disaggregation, "area_baseline", "pop"),
        (census_extract, "census_values", "pulled_at"),
        (planning, "census_catalog", "vector_label"),
    ],
)
def test_missing_column_fails_job_before_writing(
    spark, tmp_path, job, table_name, column
):
    input_dir = write_tables(tmp_path / "inputs")
    path = f"{input_dir}/{table_name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(
        ValueError, match=f"{table_name} lacks required columns: {column}"
    ):
        job.run(spark, input_dir, tmp_path / "outputs")
    assert not (tmp_path / "outputs").exists()


def test_unit_projections_above_row_threshold_are_gzipped(
    spark, sample_dir, tmp_path, monkeypatch
):
    expected = run_sql(discover_queries()["disaggregation_job"].sql, sample_dir)
    projection_dir = tmp_path / "unit_projection"
    monkeypatch.setattr(disaggregation, "MOST_PLAIN_ROWS", len(expected))
    disaggregation.run(spark, sample_dir, tmp_path)
    plain_records = read_csv_records(projection_dir)
    plain_bytes = total_part_file_bytes(projection_dir)
    assert len(plain_records) == len(expected)

    monkeypatch.setattr(disaggregation, "MOST_PLAIN_ROWS", len(expected) - 1)
    assert_same_table(
        disaggregation.run(spark, sample_dir, tmp_path).toArrow(), expected
    )
    assert sorted(read_gzipped_records(projection_dir), key=str) == sorted(
        plain_records, key=str
    )
    assert (
        not read_csv_records(projection_dir)
        and total_part_file_bytes(projection_dir) < plain_bytes / 3
    )


def test_projections_and_reports_include_unknown_shared_and_empty_regions(
    spark, tmp_path
):
    region_names = ["Both", "Empty", "Unknown", None]
    input_dir = write_tables(
        tmp_path / "inputs",
        region_projections=[
            (2030, region_name, "85+", "F", 100) for region_name in region_names
        ],
        area_baseline=[
            (unit, "85+", "F", 5) for unit in ("71011", "71011", "71031", "", None)
        ],
        region_prefixes=[
            ("7101", "North", "Both"),
            ("7102", "North", "Both"),
            ("7103", "South", "Both"),
            ("7104", "West", "Empty"),
        ],
        control_totals=[("North", "85+", "F", 20)],
    )
    projection_df = disaggregation.run(spark, input_dir, tmp_path)
    assert collect_rows(
        projection_df, "region_name", "region_short", "da_id", "projected_pop"
    ) == {
        ("Both", "North", "71011", 25): 2,
        ("Both", "South", "71031", None): 1,
        ("Empty", "West", None, None): 1,
        ("Unknown", None, None, None): 1,
    }
    rollup = read_csv_records(tmp_path / "reports/projection_rollup")
    totals = sorted(
        (row["region_name"], float(row["projected_total"])) for row in rollup
    )
    assert totals == [("Both", 0), ("Both", 50), ("Empty", 0), ("Unknown", 0)]
    regions = read_csv_records(tmp_path / "reports/region_rows")
    assert {row["region_short"]: row["n_rows"] for row in regions} == {
        "North": "2",
        "South": "1",
    }


def test_splitting_border_units_preserves_region_totals(spark, awkward_dir, tmp_path):
    projection_df = disaggregation.run(
        spark, awkward_dir, tmp_path, "baseline", BORDER_UNITS
    )
    regions = collect_rows(
        projection_df.filter("da_id = '710200000002'"), "region_short"
    )
    assert regions.keys() == {("Brindlemere",), ("Quorrow",)}
    covered_fractions = {
        r["covered_fraction"]
        for r in read_csv_records(tmp_path / "reports/projection_rollup")
    }
    assert {
        round(float(fraction), 9) for fraction in covered_fractions if fraction
    } == {0, 1}


@pytest.mark.parametrize("header", ["da_id,fsa,weight", "DAuid,FSA,Proportion"])
def test_read_crosswalk_accepts_both_header_formats(spark, tmp_path, header):
    (tmp_path / "weights.csv").write_text(f"{header}\r\n007,A,0.5\r\n007,,0.5\r\n")
    weights_df = crosswalk.read_crosswalk(spark, str(tmp_path / "weights.csv"))
    assert weights_df.select("da_id", "fsa", "weight").collect() == [("007", "A", 0.5)]


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_list_describes_every_query(self, capsys):
        cli.main(["list"])
        lines = capsys.readouterr().out.splitlines()
        assert len(lines) == len(discover_queries()) and all(
            line.endswith(".") for line in lines
        )

    def test_crosswalk_rerun_overwrites_output_and_prints_reports(
        self, tmp_path, capsys
    ):
        for zone in ("OLD", "NEW"):
            input_dir = write_tables(
                tmp_path / zone, postal_codes=[("P1", zone, "007")]
            )
            cli.main(["crosswalk", input_dir, str(tmp_path / "out")])
        assert read_csv_records(tmp_path / "out/crosswalk") == [
            {"da_id": "007", "fsa": "NEW", "n": "1", "unit_n": "1", "weight": "1.0"}
        ]
        assert "straddlers" in capsys.readouterr().out

    def test_census_accepts_area_dataset_and_level_options(self, awkward_dir, tmp_path):
        options = "--areas M1 M1 nowhere --variables v_26 v_26 --dataset CA16 --level DA".split()
        cli.main(["census", awkward_dir, str(tmp_path), *options])
        (record,) = read_csv_records(tmp_path / "census_extract")
        assert list(record) == ["geo_id", "v_26: Homes "] and record["geo_id"] == "M1"

    def test_query_writes_named_query_result(self, awkward_dir, tmp_path):
        cli.main(["query", awkward_dir, str(tmp_path), "--name", "total_population"])
        assert list(read_csv_records(tmp_path / "total_population")[0]) == ["total_pop"]

    def test_reaggregate_uses_ingested_files_and_supplied_crosswalk(self, tmp_path):
        input_dir = str(tmp_path / "inputs")
        output_dir = str(tmp_path / "outputs")
        (tmp_path / "people.csv").write_text("DA_UID,Sum of Pop\n007,400\n")
        cli.main(
            ["ingest", str(tmp_path / "people.csv"), input_dir, "--kind", "population"]
        )
        index_csv = f"da_id,{','.join(DIMENSIONS)}\n007,1,2,3,4\n"
        (tmp_path / "inputs/area_index.csv").write_text(index_csv)
        weights_path = tmp_path / "weights.csv"
        weights_path.write_text(
            "da_id,fsa,weight,dominant_fsa\n007,A,0.75,B\n007,B,0.25,B\n"
        )
        options = ["--crosswalk", str(weights_path), "--dimension", "Dependency"]
        cli.main(["reaggregate", input_dir, output_dir, *options])
        zones = read_csv_records(tmp_path / "outputs/comparison")
        assert [
            (z["fsa"], z["q3_a1_da_pct"], z["q3_a3_prop_pop_pct"]) for z in zones
        ] == [
            ("A", "0.0", "100.0"),
            ("B", "100.0", "100.0"),
        ]

    def test_disaggregate_applies_age_aliases(self, tmp_path):
        input_dir = write_tables(
            tmp_path / "inputs",
            region_projections=[(2030, "North Board", "90+", "W", 70)],
            area_baseline=[("71011", "85+", "F", 5)],
            region_prefixes=[("7101", "North", "North Board")],
            control_totals=[("North", "85+", "F", 10)],
        )
        cli.main(
            [
                "disaggregate",
                input_dir,
                str(tmp_path),
                "--age-aliases",
                '{"90+": "85+"}',
            ]
        )
        (record,) = read_csv_records(tmp_path / "unit_projection")
        assert record["projected_pop"] == "35.0"

    def test_fractional_population_in_csv_is_not_rounded(self, spark, tmp_path):
        input_dir = write_tables(
            tmp_path / "inputs",
            region_projections=[(2030, "North Board", "85", "W", 70)],
            region_prefixes=[("7101", "North", "North Board")],
            control_totals=[("North", "85+", "F", 10)],
        )
        (tmp_path / "inputs/area_baseline.parquet").unlink()
        baseline_csv = "da_id,age_group,sex,pop\n71011,85+,F,2.5\n71012,85+,F,0.4\n"
        (tmp_path / "inputs/area_baseline.csv").write_text(baseline_csv)
        cli.main(["disaggregate", input_dir, str(tmp_path)])
        populations = [
            float(row["projected_pop"])
            for row in read_csv_records(tmp_path / "unit_projection")
        ]
        assert sorted(populations) == pytest.approx([2.8, 17.5])
        integer_projection_df = discover_queries()["whole_person_projection"].run(
            spark, input_dir
        )
        assert collect_rows(integer_projection_df, "da_id", "persons") == {
            ("71011", 60): 1,
            ("71012", 10): 1,
        }

    def test_reaggregate_files_validates_and_reads_raw_inputs(self, tmp_path, capsys):
        index_rows = [
            list(ingest.LAYOUTS_BY_KIND["index"].fields),
            ["007", 1, 2, 3, 4],
            ["008", 5, 5, 5, 5],
        ]
        (tmp_path / "index.xlsx").write_bytes(
            workbook({"Notes": [], "OnMarg2021": index_rows})
        )
        weights_csv = "DAuid,FSA,Proportion,DominantFSA\n007,A,1.0,B\n008,A,1.0,\n"
        (tmp_path / "weights.csv").write_text(weights_csv)
        (tmp_path / "people.csv").touch()
        command = ["reaggregate-files", f"{tmp_path}/index.xlsx", f"{tmp_path}/out"]
        command += [
            f"--population={tmp_path}/people.csv",
            f"--crosswalk={tmp_path}/weights.csv",
        ]
        with pytest.raises(SystemExit, match="1"):
            cli.main(command)
        assert (
            "people.csv is empty" in capsys.readouterr().err
            and not (tmp_path / "out").exists()
        )

        (tmp_path / "people.csv").write_text("DA_UID,Sum of Pop\n007,2.5\n008,400.0\n")
        cli.main(command)
        (zone,) = read_csv_records(tmp_path / "out/method_a2/dimension=Dependency")
        assert (zone["fsa"], zone["quintile"], zone["population"]) == ("B", "3", "2.5")
        assert (
            read_csv_records(tmp_path / "out/reports/join_loss")[0]["missing_zone"]
            == "1"
        )

    def test_stream_reads_csv_part_files(self, spark, tmp_path):
        (tmp_path / "postal_codes.csv").mkdir()
        (tmp_path / "postal_codes.csv/first.csv").write_text("da_id,fsa\n007,A\n007,\n")
        store_dir = str(tmp_path / "store")
        cli.main(["stream", str(tmp_path), store_dir, "--table", "crosswalk"])
        stored_df = live_crosswalk(Tables(spark, tmp_path), store_dir).read()
        assert stored_df.collect() == [("007", "A", 1, 2, 0.5, True)]

    def test_audit_quarantines_dropped_rows_with_reason(self, spark, tmp_path):
        input_dir = write_tables(
            tmp_path / "inputs",
            area_baseline=[("71011", "85+", "F", 5), ("71011", "90+", "F", 7)],
            region_prefixes=[("7101", "North", "North Board")],
        )
        cli.main(["audit", input_dir, str(tmp_path)])
        quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/cleaning"))
        assert quarantine_df.select("table_name", "fate", "pop").collect() == [
            ("area_baseline", "age", 7)
        ]

    def test_missing_input_exits_with_error_message(self, tmp_path, capsys):
        with pytest.raises(SystemExit, match="1"):
            cli.main(["plan", str(tmp_path), str(tmp_path / "out")])
        assert "postal_codes" in capsys.readouterr().err
