"""Test sketches, perimeters and models with no SQL equivalent on ground truth or held-out data."""

from __future__ import annotations

import math
from collections import defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberline.learning.fire_blocks import score_fire_blocks, train_fire_blocks
from emberline.learning.forecast import forecast_monthly_detections
from emberline.learning.regimes import fire_regime_clusters
from emberline.learning.static_sources import score_static_sources, train_static_sources
from emberline.operators.blocks import BLOCK_KEYS
from emberline.operators.fire_events import fire_perimeters
from emberline.operators.grids import count_monthly_detections
from emberline.operators.reports import cloud_histogram, cloud_stats
from emberline.plans.detections import append_fire_cell_sketches
from emberline.queries import detections as detection_queries
from emberline.queries import fires, models, reports
from emberline.sources.tables import read_table, read_tables
from tests.builders import detection, feature, collect_sorted, spark_settings, table
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def exact_auc(scored: pd.DataFrame, label_col: str) -> float:
    held_out = scored[scored["held_out"] & scored[label_col].notna()]
    positive = held_out[label_col].astype(bool)
    u_stat = (
        held_out["score"].rank()[positive].sum()
        - positive.sum() * (positive.sum() + 1) / 2
    )
    return u_stat / positive.sum() / (~positive).sum()


def test_approx_burning_cells_are_close_to_exact_counts(spark, folder):
    cells = defaultdict(list)
    for row in run_sql("shared/usable_detections", folder).to_pylist():
        cell = math.floor(row["latitude"] * 100), math.floor(row["longitude"] * 100)
        for country in (row["country"], None):
            for year in (row["day"].year, None):
                cells[country, year].append(cell)
    estimates = detection_queries.approx_burning_cells(spark, folder).collect()
    assert len(estimates) == len(cells)
    for country, year, row_count, estimate in estimates:
        assert row_count == len(cells[country, year])
        assert estimate == pytest.approx(
            len(set(cells[country, year])), rel=0.05, abs=3
        )


def test_stored_sketches_deduplicate_cells_across_batches(spark, tmp_path):
    batch = table(spark, "detections", [detection(1, 1.0), detection(2, 2.0)])
    append_fire_cell_sketches(batch, str(tmp_path))
    totals = append_fire_cell_sketches(batch, str(tmp_path))
    assert set(collect_sorted(totals, "detections", "cells")) == {(4, 2)}


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in run_sql("shared/timed_features", folder).to_pylist():
        source = row["satellite_image_source"], row["firms_sensor"]
        for measure, column in (
            ("cloud_pct", "cloud_pct"),
            ("abs_lag_hours", "date_diff_hours"),
        ):
            if row[column] is not None:
                groups[(*source, measure)].append(abs(row[column]))
    estimates = reports.approx_cloud_lag_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = np.sort(groups[row[:3]])
        assert row.value_count == len(values)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1


def test_cloud_reports_handle_one_or_zero_valid_values(spark):
    df = table(
        spark,
        "fire_features",
        [feature(1, cloud_pct=5.0), feature(2, cloud_pct=math.nan)],
    )
    assert tuple(cloud_stats(df).first()) == (1, 5.0, None, None, None)
    bins = collect_sorted(cloud_histogram(df), "bin", "bin_start", "bin_end", "images")
    assert (bins[0][1], bins[-1][2], bins[5][3]) == (4.5, 5.5, 1)
    assert cloud_histogram(df.where("row_order = 2")).isEmpty()


def test_area_and_perimeter_match_known_shapes(spark):
    deg_per_km, rng = 1 / 111.19508, Random(1)
    square = [(y, x) for y in (0, 2) for x in (-1, 1)]
    square += [(rng.uniform(0, 2), rng.uniform(-1, 1)) for _ in range(300)]
    rows = [
        detection(1, 40.0, 40.0, scan_km=2.0, track_km=0.5),
        detection(2, 90.0, 0.0, firms_sensor="viirs-snpp", scan_km=math.nan),
        *(
            detection(10 + n, y * deg_per_km, x * deg_per_km % 360 - 180)
            for n, (y, x) in enumerate(square * 2)
        ),
    ]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        perimeters = fire_perimeters(table(spark, "detections", rows))
        sizes = collect_sorted(
            perimeters, "first_detection_id", "area_km2", "perimeter_km"
        )
    assert np.allclose(sizes, [(1, 1, 5), (2, 0.375**2, 1.5), (10, 9, 12)], rtol=1e-4)


def test_each_fire_perimeter_contains_its_detections(spark, folder):
    def to_unit_vectors(latitudes, longitudes):
        lat = np.radians(latitudes)
        lon = np.radians(longitudes)
        return np.column_stack(
            (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat))
        )

    by_fire = run_sql("shared/detection_fires", folder).to_pandas().groupby("first_id")
    perimeters = fires.fire_perimeters(spark, folder).collect()
    assert sorted(row.first_detection_id for row in perimeters) == sorted(
        by_fire.groups
    )
    for row in perimeters:
        assert row.outline[0] == row.outline[-1] and row.area_km2 > 0
        ring = to_unit_vectors(
            [c.lat for c in row.outline], [c.lon for c in row.outline]
        )
        fire = by_fire.get_group(row.first_detection_id)
        inward_normals = np.cross(ring[:-1], np.diff(ring, axis=0))
        assert (
            to_unit_vectors(fire["latitude"], fire["longitude"]) @ inward_normals.T
            > -1e-15
        ).all()


def test_static_source_model_generalises_to_held_out_years(spark, data_dir, tmp_path):
    detections = read_table(spark, data_dir, "detections")
    training = train_static_sources(detections, f"{tmp_path}/model")
    scored = training.scored.select("is_static", "held_out", "score")
    auc = exact_auc(scored.toPandas(), "is_static")
    assert auc > 0.8 and training.held_out_auc == pytest.approx(auc, abs=1e-9)

    scores = dict(collect_sorted(training.scored, "detection_id", "score"))
    rescored = score_static_sources(detections, f"{tmp_path}/model")
    reloaded = dict(collect_sorted(rescored, "detection_id", "score"))
    assert scores.items() <= reloaded.items()

    flipped_type = F.expr("if(acq_date >= '2022', 3 - hotspot_type, hotspot_type)")
    relabelled = detections.withColumn("hotspot_type", flipped_type)
    retrained = train_static_sources(relabelled, f"{tmp_path}/model")
    assert dict(
        collect_sorted(retrained.scored, "detection_id", "score")
    ) == pytest.approx(scores, abs=1e-9)


def test_fire_block_model_generalises_to_held_out_years(
    spark, large_data_dir, tmp_path
):
    inputs = read_tables(spark, large_data_dir, "scene_blocks", "scenes", "detections")
    training = train_fire_blocks(*inputs, str(tmp_path))
    assert exact_auc(training.scored.toPandas(), "has_fire") > 0.8
    reloaded = collect_sorted(
        score_fire_blocks(inputs[0], str(tmp_path)), *BLOCK_KEYS, "score"
    )
    assert set(collect_sorted(training.scored, *BLOCK_KEYS, "score")) <= set(reloaded)


@pytest.mark.parametrize(
    ("query", "labels"),
    [
        (models.classify_fire_blocks, "fire_block_labels"),
        (models.classify_static_sources, "static_source_labels"),
    ],
)
def test_every_example_is_labelled_and_scored(spark, folder, query, labels):
    scored = query(spark, folder).toArrow()
    assert_same_rows(scored.drop_columns("score"), run_sql(labels, folder))
    assert all(0 <= score <= 1 for score in scored["score"].to_pylist())


def test_regime_kmeans_converges_with_low_inertia(spark, data_dir):
    cells = models.fire_regime_clusters(spark, data_dir).toPandas()
    shares = np.stack(cells["month_shares"])
    regime = cells["regime"].to_numpy()
    assert set(regime) == set(range(6)) and np.allclose(shares.sum(axis=1), 1)
    centroids = np.stack(
        [shares[regime == cluster].mean(axis=0) for cluster in range(6)]
    )
    sq_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == regime).mean() >= 0.99
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.7 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def test_regime_count_is_capped_by_distinct_profiles(spark):
    cells = [(1.5, 0, 20), (2.5, 0, 25), (3.5, 2000, 20), (4.5, 4000, 19)]
    rows = [
        detection(0, lat, hours=hours)
        for lat, hours, count in cells
        for _ in range(count)
    ]
    clustered = fire_regime_clusters(table(spark, "detections", rows))
    regimes = dict(collect_sorted(clustered, "cell_y", "regime"))
    assert regimes in ({1: 0, 2: 0, 3: 1}, {1: 1, 2: 1, 3: 0})


@pytest.mark.parametrize("year", [2022, 2023, 2024])
def test_forecast_beats_seasonal_naive_baseline(spark, large_data_dir, year):
    detections = read_table(spark, large_data_dir, "detections")
    monthly_counts = count_monthly_detections(detections, "country").collect()
    actual = defaultdict(int, {row[:3]: row.detections for row in monthly_counts})
    forecast = forecast_monthly_detections(detections, year).collect()
    error = sum(abs(row.likely_detections - actual[row[:3]]) for row in forecast)
    naive_error = sum(
        abs(actual[row.country, year - 1, row.month] - actual[row[:3]])
        for row in forecast
    )
    assert error < naive_error
    total = sum(actual[row[:3]] for row in forecast)
    assert sum(row.budget_detections for row in forecast) == pytest.approx(
        total, rel=0.2
    )


def test_forecast_generalises_to_different_seasonality(spark):
    monthly_rates = 4 + 60 * np.exp(-(((np.arange(12) - 2) / 1.5) ** 2))
    counts = np.random.default_rng(7).poisson(monthly_rates, (10, 12))
    rows = [
        detection(0, acq_date=f"{2010 + year}-{month + 1}-1")
        for (year, month), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    forecast = forecast_monthly_detections(table(spark, "detections", rows))
    predicted = np.array(collect_sorted(forecast, "month", "likely_detections"))[:, 1]
    assert abs(predicted - monthly_rates).sum() < min(
        0.12 * monthly_rates.sum(), abs(counts[-1] - monthly_rates).sum()
    )


def test_forecast_ignores_outlier_and_partial_year(spark):
    dates = [f"{year}-08-01" for year in range(2014, 2021) for _ in range(10)]
    dates += ["2019-08-02"] * 500 + ["2021-02-01", "2021-02-30", None]
    detections = table(
        spark, "detections", [detection(0, acq_date=day) for day in dates]
    )
    next_year = forecast_monthly_detections(detections)
    forecast = collect_sorted(next_year, "year", "month", "likely_detections")
    assert [row[:2] for row in forecast] == [(2022, month) for month in range(1, 13)]
    assert sum(row[2] for row in forecast) == pytest.approx(10)
    assert max(forecast, key=lambda row: row[2])[1] == 8


def test_forecast_covers_twelve_months_per_country(spark, folder):
    forecast = models.forecast_monthly_detections(spark, folder).toPandas()
    assert (forecast.groupby("country")["month"].nunique() == 12).all()
    assert (forecast["likely_detections"] >= 0).all() and not forecast.isna().any(
        axis=None
    )
