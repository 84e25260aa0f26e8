"""Distinct counts and quantiles from small, mergeable summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.geo import grid_cell
from emberline.operators.blocks import select_satellite_scenes, stack_scenes
from emberline.operators.detections import usable_detections
from emberline.operators.rasters import display_settings
from emberline.profiles import Satellite

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def build_fire_cell_sketches(
    detections: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Count usable detections and build an HLL ``sketch`` of their grid cells, per country and year."""
    cell_y, cell_x = grid_cell(cells_per_degree)
    cell_id = cell_y.cast("bigint") * (2**32) + cell_x
    return (
        usable_detections(detections, "country")
        .groupBy("country", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("detections"),
            F.hll_sketch_agg(cell_id, _SKETCH_BITS).alias("sketch"),
        )
    )


def rollup_fire_cell_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up detection counts and estimated distinct ``cells`` by country and year, with null keys
    in subtotal rows. A country and year may have several sketches, such as one per batch.
    """
    merged = F.hll_union_agg("sketch")
    # Force a union: the estimate of a sketch that was never merged depends on insertion order.
    aggregates = [
        F.expr("coalesce(sum(detections), 0) AS detections"),
        F.hll_sketch_estimate(F.hll_union(merged, merged)).alias("cells"),
    ]
    grouping_sets = [["country", "year"], ["country"], ["year"]]
    subtotals = sketches.groupingSets(grouping_sets, "country", "year").agg(*aggregates)
    return subtotals.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def cloud_lag_quantiles(features: DataFrame) -> DataFrame:
    """Estimate quantiles of cloud cover and of the hours between detection and image, per source."""
    group_keys = ["satellite_image_source", "firms_sensor"]
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx("value", list(quantiles.values()), _RANK_ACCURACY)
    return (
        features.withColumn("abs_lag_hours", F.abs("date_diff_hours"))
        .unpivot(group_keys, ["cloud_pct", "abs_lag_hours"], "measure", "value")
        .dropna(subset="value")
        .groupBy(*group_keys, "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def stretch_limits(
    blocks: DataFrame, scenes: DataFrame, satellites: Sequence[Satellite]
) -> DataFrame:
    """Compute raw sample quantiles and count the samples clipped on display, per satellite and band.

    Uses a histogram of distinct sample values. The sensor's bit depth keeps it small, and it is
    both exact and much cheaper to build than a quantile sketch.
    """
    band_window = Window.partitionBy("satellite", "band")
    quantiles = (
        F.expr(
            f"min(sample) FILTER (WHERE at_or_below >= {probability} * total) AS {name}"
        )
        for name, probability in {"p02": 0.02, "p50": 0.5, "p98": 0.98}.items()
    )
    return (
        stack_scenes(blocks, select_satellite_scenes(scenes, satellites))
        .select("satellite", F.inline("layers"))
        .select("satellite", "band", F.explode("samples").alias("sample"))
        .filter("sample IS NOT NULL")
        .groupBy("satellite", "band", "sample")
        .count()
        .withColumn("at_or_below", F.sum("count").over(band_window.orderBy("sample")))
        .withColumns(
            {"total": F.sum("count").over(band_window), **display_settings(satellites)}
        )
        .groupBy("satellite", "band")
        .agg(
            F.sum("count").alias("sample_count"),
            F.expr(
                "sum(if(sample * gain + bias BETWEEN 0 AND stretch_max, 0, count)) AS clipped"
            ),
            *quantiles,
        )
    )
