from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import track_record_counts, collect_rows
from zoneweave.sources.columns import MissingColumnsError, normalize_headers
from zoneweave.sources.filesystem import HadoopPath
from zoneweave.sources.keyed_table import KeyedTable
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables, create_literal_table


class TestInputTables:
    def test_error_lists_missing_required_columns(self, spark, tmp_path):
        pq.write_table(
            pa.table({"da_id": ["1"], "sex": ["M"]}), tmp_path / "area_baseline.parquet"
        )
        with pytest.raises(
            MissingColumnsError, match="area_baseline .* age_group, pop"
        ):
            Tables(spark, tmp_path).read("area_baseline")

    def test_error_names_missing_table(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="area_index"):
            Tables(spark, tmp_path).check(["area_index"])

    def test_allows_missing_optional_columns_and_ignores_extra_columns(
        self, spark, tmp_path
    ):
        arrow_table = pa.table({"da_id": ["1"], "note": ["x"], "fsa": ["A"]})
        pq.write_table(arrow_table, tmp_path / "postal_codes.parquet")
        assert collect_rows(Tables(spark, tmp_path).postal_codes) == Counter(
            [("A", "1")]
        )

    def test_casts_numeric_columns_to_schema_types(self, spark, tmp_path):
        arrow_table = pa.table(
            {"da_id": [710100000123.0, None], "pop": [float("nan"), 2.5]}
        )
        pq.write_table(arrow_table, tmp_path / "area_population.parquet")
        population_df = Tables(spark, tmp_path).area_population
        assert population_df.dtypes == [("da_id", "string"), ("pop", "double")]
        assert collect_rows(population_df) == Counter(
            [("710100000123", None), (None, 2.5)]
        )

    def test_parses_csv_numbers_in_decimal_notation(self, spark, tmp_path):
        csv_text = "proj_year,region_name,age_group,sex,pop\n2030.0,N,7,M,400.0\n2031,N,7,M, 0.4\n"
        (tmp_path / "region_projections.csv").write_text(csv_text)
        projections_df = Tables(spark, tmp_path).region_projections
        assert collect_rows(projections_df, "proj_year", "pop") == Counter(
            [(2030, 400), (2031, 0.4)]
        )

    def test_splits_large_csv_file_across_partitions(self, spark, tmp_path):
        lines = (f'{i:012d},"a, ""quoted"" name",5\r\n' for i in range(300_000))
        (tmp_path / "area_population.csv").write_text(
            "da_id,name,pop\r\n" + "".join(lines)
        )
        population_df = Tables(spark, tmp_path).area_population
        partition_totals = (
            population_df.groupBy(spark_partition_id()).sum("pop").collect()
        )
        assert (
            len(partition_totals) > 1
            and sum(pop for _, pop in partition_totals) == 1_500_000
        )

    def test_fingerprint_detects_same_size_file_edit(self, spark, tmp_path):
        part_file = tmp_path / "area_population.csv/part.csv"
        part_file.parent.mkdir()
        part_file.write_text("da_id,pop\n1,400\n")
        before = Tables(spark, tmp_path).fingerprint(["area_population"])
        assert Tables(spark, tmp_path).fingerprint(["area_population"]) == before
        part_file.write_text("da_id,pop\n1,900\n")
        assert Tables(spark, tmp_path).fingerprint(["area_population"]) != before

    def test_reads_csv_by_header_and_preserves_leading_zeros_in_ids(
        self, spark, tmp_path
    ):
        (tmp_path / "area_population.csv").write_text(
            'pop,name,da_id\n5,"a,\nb",007\n,c,1e3\n'
        )
        population_df = Tables(spark, tmp_path).area_population
        assert collect_rows(population_df) == Counter([("007", 5), ("1e3", None)])

    def test_normalize_headers_trims_and_replaces_spaces(self, spark):
        df = spark.range(1).selectExpr("id", "id")
        normalized_df = normalize_headers(df.toDF(" Postal Code ", "a  B"))
        assert normalized_df.columns == ["Postal_Code", "a__B"]
        with pytest.raises(ValueError, match="DAUID, DAuid"):
            normalize_headers(df.toDF("DAuid", " DAUID"))


class TestOutputs:
    def test_csv_round_trip_is_lossless(self, spark, tmp_path):
        texts = [
            None,
            "",
            " ",
            " a ",
            "a,b",
            'q"q',
            '"',
            "a\nb",
            "a\r\nb",
            "\\",
            "#",
            "null",
            "é",
        ]
        rows = [(text, 0.1 + n / 3, text) for n, text in enumerate(texts)]
        df = create_literal_table(
            spark, rows, "first string, number double, last string"
        )
        assert collect_rows(
            OutputFolder(spark, tmp_path).export("out", Output(df))
        ) == Counter(rows)

    def test_export_overwrites_only_its_own_subfolder(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("keep me")
        outputs = OutputFolder(spark, tmp_path)
        for partition in ("old", "new"):
            df = create_literal_table(spark, [(partition, 1)], "part string, n int")
            written_df = outputs.export("out", Output(df, partition_by=["part"]))
        assert collect_rows(written_df) == Counter([("new", 1)])
        assert (tmp_path / "notes.txt").exists()

    def test_publish_does_not_overwrite_unmanaged_folder(self, spark, tmp_path):
        (tmp_path / "out").mkdir()
        (tmp_path / "out/precious.txt").write_text("keep me")
        with pytest.raises(FileExistsError, match="out"):
            OutputFolder(spark, tmp_path).publish({"out": Output(spark.range(1))})
        assert (tmp_path / "out/precious.txt").exists()

    @pytest.mark.parametrize("texts", [[], ["a", 'q"q', ""], ["a\n\nb", "c\rd"]])
    def test_counts_single_line_and_multiline_records(self, spark, tmp_path, texts):
        df = create_literal_table(spark, list(enumerate(texts)), "n int, text string")
        outputs = OutputFolder(spark, tmp_path)
        outputs.publish({"whole": Output(df), "parts": Output(df, partition_by=["n"])})
        assert outputs.count_rows("whole") == outputs.count_rows("parts") == len(texts)

    @pytest.mark.parametrize(
        "texts", [[], [None, None, "", "a", "a", 'q"q', "a\n\nb", "c\rd"]]
    )
    def test_run_records_row_counts_on_write(self, spark, tmp_path, texts):
        rows = [(text and text[0], text, None) for text in texts]
        df = create_literal_table(
            spark, rows, "part string, text string, n int"
        ).repartition(3)
        layouts = {
            "whole": Output(df),
            "parts": Output(df, partition_by=["part"]),
            "sorted": Output(df, order_by=["text"]),
            "gzipped": Output(df, gzipped=True),
        }
        outputs = OutputFolder(spark, tmp_path, run_id="first")
        outputs.publish(layouts)
        with track_record_counts(spark) as io_counts:
            recorded_counts = [
                outputs.count_rows(name, just_written=True) for name in layouts
            ]
        assert (
            recorded_counts
            == [outputs.count_rows(name) for name in layouts]
            == [len(texts)] * 4
        )
        assert io_counts["read"] == 0

    def test_count_excludes_single_column_null_row_skipped_by_writer(
        self, spark, tmp_path
    ):
        outputs = OutputFolder(spark, tmp_path, run_id="first")
        outputs.publish(
            {
                "out": Output(
                    create_literal_table(spark, [("a",), (None,)], "text string")
                )
            }
        )
        assert (
            outputs.count_rows("out", just_written=True)
            == outputs.count_rows("out")
            == 1
        )

    @pytest.mark.parametrize("name", ["", ".", "..", "a/..", "/"])
    def test_rejects_name_that_is_not_a_subfolder(self, spark, tmp_path, name):
        with pytest.raises(ValueError, match="subfolder"):
            OutputFolder(spark, tmp_path).path(name)

    def test_order_by_sorts_output(self, spark, tmp_path):
        df = create_literal_table(spark, [(n * 7 % 20,) for n in range(20)], "n int")
        OutputFolder(spark, tmp_path).publish({"out": Output(df, order_by=["n"])})
        files = sorted((tmp_path / "out").glob("*.csv"))
        assert [int(n) for file in files for n in file.read_text().split()[1:]] == list(
            range(20)
        )


class TestKeyedTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def store(self, spark, tmp_path):
        return KeyedTable(spark, tmp_path, ["key"], self.SCHEMA)

    def upsert(self, store, version, *rows):
        store.upsert(
            create_literal_table(store.spark, rows, self.SCHEMA).coalesce(1), version
        )

    def test_new_table_is_empty(self, store):
        assert store.version == -1
        assert store.read().columns == ["key", "value"] and store.read().isEmpty()

    def test_upsert_replaces_all_rows_for_matching_keys(self, store):
        self.upsert(store, 0, ("a", 1), ("a", 2), ("b", 1))
        self.upsert(store, 1, ("a", 3), ("c", 1))
        self.upsert(store, 2, ("c", 2), ("c", 3))
        assert collect_rows(store.read()) == Counter(
            [("a", 3), ("b", 1), ("c", 2), ("c", 3)]
        )
        assert collect_rows(store.last_upsert()) == Counter([("c", 2), ("c", 3)])

    def test_upsert_skips_already_committed_version(self, store):
        self.upsert(store, 0, ("a", 1))
        self.upsert(store, 0, ("a", 2))
        assert collect_rows(store.read()) == Counter([("a", 1)])

    def test_failure_before_commit_preserves_previous_version(self, store, monkeypatch):
        self.upsert(store, 0, ("a", 1))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(HadoopPath, "touch", lambda _: 1 / 0)
            self.upsert(store, 1, ("a", 2))
        assert collect_rows(store.read()) == Counter([("a", 1)])
        self.upsert(store, 1, ("a", 3))
        assert collect_rows(store.read()) == Counter([("a", 3)])

    def test_upserts_exceeding_table_size_are_compacted_and_expired(
        self, store, tmp_path
    ):
        for version, key in enumerate("aba"):
            self.upsert(store, version, (key, version))
        assert len({file.rpartition("/")[0] for file in store.read().inputFiles()}) == 1
        KeyedTable(store.spark, tmp_path, ["key"], self.SCHEMA).expire()
        assert len(list(tmp_path.glob("0*"))) > 1
        store.expire()
        assert len(list(tmp_path.glob("0*"))) == 1
        assert collect_rows(store.read()) == Counter([("a", 2), ("b", 1)])
        assert collect_rows(store.last_upsert()) == Counter([("a", 2)])

    def test_small_upserts_avoid_full_table_scan_and_rewrite(self, spark, tmp_path):
        store = KeyedTable(spark, tmp_path, ["key"], self.SCHEMA, bucketed=True)
        store.upsert(
            spark.range(100_000).selectExpr("string(id) AS key", "int(id) AS value"), 0
        )
        with track_record_counts(spark) as io_counts:
            for version in range(1, 21):
                self.upsert(store, version, (str(version), -version))
            rows = store.rows_for(
                create_literal_table(spark, [("7",), ("77",)], "key string")
            ).collect()
        assert sorted(rows) == [("7", -7), ("77", 77)]
        assert io_counts["written"] == 20 and io_counts["read"] < 10_000
