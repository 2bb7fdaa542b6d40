"""Validate sketches and models against exact results, brute force or held-out data."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_rows, run_sql
from zoneweave.domain import DIMENSIONS
from zoneweave.models import imputation, typology
from zoneweave.models.principal_index import principal_index
from zoneweave.plans import modelling
from zoneweave.queries import census, crosswalk
from zoneweave.queries.fragments import (
    CENSUS_CTE,
    CATCHMENT_ZONES_CTE,
    unpivot_dimensions_sql,
)
from zoneweave.settings import MARGINALIZATION_RATES
from zoneweave.sources.csv_files import read_csv
from zoneweave.sources.tables import Tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def report(spark, output_dir, report_name):
    return read_csv(spark, f"{output_dir}/reports/{report_name}").collect()


def test_catchment_estimates_are_within_tolerance_of_exact_counts(spark, data_dir):
    exact_sql = f"""
        WITH {CATCHMENT_ZONES_CTE}
        SELECT catchment, count(postal_code), count(DISTINCT da_id), count(DISTINCT csd_id)
        FROM listed LEFT JOIN postal_codes USING (fsa) GROUP BY ALL"""
    estimate_rows = crosswalk.approx_catchment_coverage(spark, data_dir).collect()
    estimates = {catchment: counts for catchment, *counts in estimate_rows}
    expected = {
        catchment: [
            n_codes,
            *(pytest.approx(n, rel=0.05, abs=3 if n else 0) for n in distinct_counts),
        ]
        for catchment, n_codes, *distinct_counts in map(
            dict.values, run_sql(exact_sql, data_dir).to_pylist()
        )
    }
    assert estimates == expected


def test_quintile_cuts_are_observed_values_within_one_percentile(spark, data_dir):
    sql = f"WITH {CENSUS_CTE} SELECT vector_code, list(obs_value) FROM unit_values GROUP BY ALL"
    values_by_code = dict(map(dict.values, run_sql(sql, data_dir).to_pylist()))
    cuts = census.approx_quintile_cuts(spark, data_dir).collect()
    assert Counter(cut.vector_code for cut in cuts) == dict.fromkeys(values_by_code, 4)
    for code, percentile, n_units, cut in cuts:
        values = np.array(values_by_code[code])
        assert n_units == len(values) and cut in values
        assert (values < cut).mean() * 100 <= percentile + 1
        assert (values <= cut).mean() * 100 >= percentile - 1


class TestTypology:
    def test_clusters_are_compact_and_converged(self, spark, sample_dir, tmp_path):
        score_columns = [f"{dimension}_score" for dimension in DIMENSIONS]
        sql = f"""
            SELECT da_id, {", ".join(f"avg({column})" for column in score_columns)} FROM area_index
            WHERE da_id IS NOT NULL AND isfinite({" + ".join(score_columns)}) GROUP BY ALL"""
        points = run_sql(sql, sample_dir).to_pandas().set_index("da_id")
        units = (
            modelling.run_typology(spark, sample_dir, tmp_path)
            .toPandas()
            .set_index("da_id")
        )
        assert sorted(units.index) == sorted(points.index)

        units = units.loc[points.index]
        centroids = points.groupby(units.cluster_id).mean()
        sq_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert np.allclose(
            units.distance_sq, sq_distances[np.arange(len(units)), units.cluster_id]
        )
        assert (
            units.distance_sq.sum()
            <= 0.4 * ((points - points.mean()) ** 2).values.sum()
        )
        assert (sq_distances.argmin(axis=1) == units.cluster_id).mean() >= 0.95
        report_rows = report(spark, tmp_path, "typology")
        assert {
            int(row.cluster_id): int(row.n_units) for row in report_rows
        } == Counter(units.cluster_id)

    @pytest.mark.parametrize("different", [0, 1, 5])
    def test_one_cluster_per_distinct_point_when_most_are_duplicates(
        self, table, different
    ):
        scores = [n * 1e-5 for n in range(different)] + [0.0] * 200 * bool(different)
        units = [
            (str(n), 1, 1, 1, 1, score, 1.0, 1.0, 1.0) for n, score in enumerate(scores)
        ]
        cluster_sizes = collect_rows(
            typology.assign_clusters(table("area_index", units)), "cluster_id"
        )
        assert len(cluster_sizes) == different and cluster_sizes.total() == len(scores)


class TestPrincipalIndex:
    def test_scores_match_first_principal_component(self, spark, sample_dir, tmp_path):
        values = run_sql(f"WITH {CENSUS_CTE} FROM unit_values", sample_dir).to_pandas()
        wide = values.pivot(index="da_id", columns="vector_code", values="obs_value")
        totals = wide[list(MARGINALIZATION_RATES.values())]
        rates = (
            wide[list(MARGINALIZATION_RATES)] / totals.where(totals > 0).values
        ).dropna()
        standardized = (rates - rates.mean()) / rates.std(ddof=0)
        _, singular_values, components = np.linalg.svd(
            standardized, full_matrices=False
        )
        loadings = components[0] * np.sign(components[0].sum())

        scores = dict(
            modelling.run_principal_index(spark, sample_dir, tmp_path).collect()
        )
        assert scores == pytest.approx((standardized @ loadings).to_dict(), abs=1e-9)
        report_rows = report(spark, tmp_path, "principal_index")
        reported_loadings = {row.vector_code: float(row.loading) for row in report_rows}
        assert reported_loadings == pytest.approx(
            dict(zip(MARGINALIZATION_RATES, loadings))
        )
        variance_explained = singular_values[0] ** 2 / (singular_values**2).sum()
        assert float(report_rows[0].variance_explained) == pytest.approx(
            variance_explained
        )

    def test_ignores_constant_rate_and_excludes_unit_with_zero_total(self, table):
        units = {
            "low": (1, 1, 10),
            "high": (3, 1, 10),
            "empty": (0, 0, 0),
            "gap": (1, None, 10),
        }
        census_rows = [
            (unit, "CA21", "DA", code, value, datetime(2023, 1, 1))
            for unit, values in units.items()
            for code, value in zip(["varies", "constant", "total"], values)
        ]
        rates = {"varies": "total", "constant": "total"}
        fitted_index = principal_index(table("census_values", census_rows), rates)
        assert dict(fitted_index.scores.collect()) == pytest.approx(
            {"low": -1, "high": 1}
        )


class TestQuintileImputation:
    def test_held_out_error_is_well_below_constant_baseline(
        self, spark, sample_dir, tmp_path
    ):
        predictions = modelling.run_quintile_imputation(
            spark, sample_dir, tmp_path
        ).toPandas()
        report_by_dimension = {
            row.dimension: row for row in report(spark, tmp_path, "imputed_quintiles")
        }
        assert report_by_dimension.keys() == set(DIMENSIONS.values())
        for dimension, units in predictions[predictions.fold == "test"].groupby(
            "dimension"
        ):
            mae = (units.predicted_quintile - units.known_quintile).abs().mean()
            assert mae <= 0.6 * (units.known_quintile - 3).abs().mean()
            assert float(report_by_dimension[dimension].model_error) == pytest.approx(
                mae
            )

    def test_predicts_every_unit_without_label_leakage(self, spark, awkward_dir):
        tables = Tables(spark, awkward_dir)
        inputs = tables.census_values, tables.census_catalog
        predictions = imputation.impute_quintiles(*inputs, tables.area_index).collect()
        labels_sql = f"""
            SELECT dimension, da_id, min(quintile) FROM ({unpivot_dimensions_sql("area_index")})
            WHERE quintile BETWEEN 1 AND 5 GROUP BY ALL HAVING count(DISTINCT quintile) = 1"""
        label_rows = map(dict.values, run_sql(labels_sql, awkward_dir).to_pylist())
        known_quintiles = {
            (dimension, unit): quintile for dimension, unit, quintile in label_rows
        }
        units = run_sql(
            f"WITH {CENSUS_CTE} SELECT DISTINCT geo_id FROM cells", awkward_dir
        )
        assert len(predictions) == 4 * units.num_rows
        for dimension, unit, quintile, fold, predicted in predictions:
            assert quintile == known_quintiles.get(
                (dimension, unit)
            ) and predicted in range(1, 6)
            fold_if_known = "test" if unit.endswith(("0", "5")) else "train"
            assert fold == (fold_if_known if quintile else "missing")

        train_labels_df = tables.area_index.where(~col("da_id").rlike("[05]$"))
        refit_predictions_df = imputation.impute_quintiles(*inputs, train_labels_df)
        assert collect_rows(
            refit_predictions_df, "dimension", "da_id", "predicted_quintile"
        ) == Counter(
            (row.dimension, row.da_id, row.predicted_quintile) for row in predictions
        )

    def test_defaults_to_middle_quintile_without_labels_or_features(self, table):
        census_df = table(
            "census_values", [("1", "CA21", "DA", "v_1", None, datetime(2023, 1, 1))]
        )
        predictions_df = imputation.impute_quintiles(
            census_df, table("census_catalog", []), table("area_index", [])
        )
        assert collect_rows(predictions_df, "fold", "predicted_quintile") == {
            ("missing", 3): 4
        }

    def test_uses_all_variables_in_large_catalog(self, table):
        catalog_rows = [(f"v_{n:04d}", None, "count") for n in range(4200)]
        quintiles = {f"u{n}": 1 + n % 7 % 5 for n in range(40)}
        pulled_at = datetime(2023, 1, 1)
        census_rows = [
            (u, "CA21", "DA", "v_4199", np.sinh(q), pulled_at)
            for u, q in quintiles.items()
        ]
        predictions_df = imputation.impute_quintiles(
            table("census_values", census_rows),
            table("census_catalog", catalog_rows),
            table("area_index", quintiles.items()),
        )
        held_out = collect_rows(
            predictions_df.where("fold = 'test'"), "da_id", "predicted_quintile"
        )
        assert held_out == Counter(
            item for item in quintiles.items() if item[0][-1] in "05"
        )
