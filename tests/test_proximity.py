"""Test distance joins against brute-force reference implementations."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.functions import geo
from emberline.operators.grids import find_persistent_hotspots
from emberline.plans.detections import exclude_places
from emberline.sources.tables import create_literal_df
from tests.builders import detection, collect_sorted, table


def places(spark, *coordinates):
    rows = [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in coordinates
    ]
    return table(spark, "exclusion_points", rows)


def geodesic_destination(
    latitude: float, longitude: float, heading: float, km: float
) -> list[float]:
    """Return the endpoint of a WGS84 geodesic using Runge-Kutta (RK4) integration."""

    def derivative(state):
        phi, _, azimuth = state
        w = 1 - (1 - geo.WGS84_AXIS_RATIO_SQUARED) * math.sin(phi) ** 2
        dlon = math.sin(azimuth) * math.sqrt(w) / math.cos(phi)
        dlat = math.cos(azimuth) * w**1.5 / geo.WGS84_AXIS_RATIO_SQUARED
        return np.array([dlat, dlon, dlon * math.sin(phi)]) / geo.WGS84_RADIUS_KM

    state, step = np.radians([latitude, longitude, heading]), km / 50
    for _ in range(50):
        k1 = derivative(state)
        k2 = derivative(state + k1 * step / 2)
        k3 = derivative(state + k2 * step / 2)
        state = (
            state + (k1 + 2 * k2 + 2 * k3 + derivative(state + k3 * step)) * step / 6
        )
    return np.degrees(state[:2]).tolist()


def test_geodesic_distance_is_accurate_to_one_millimetre(spark):
    rng, rows = Random(1), []
    for km in (0.0, 3.0, 50.0, geo.GEODESIC_RANGE_KM) * 40:
        start = rng.uniform(-80, 80), rng.choice([0.0, 179.99, -60.0])
        rows.append(
            (*start, *geodesic_destination(*start, rng.uniform(0, 360), km), km)
        )
    df = create_literal_df(
        spark, rows, "y1 double, x1 double, y2 double, x2 double, km double"
    )
    endpoints = df.select(
        *geo.ellipsoid_xyz("y1", "x1"), *geo.ellipsoid_xyz("y2", "x2"), "km"
    )
    actual_km = geo.geodesic_km([*map(F.col, "abc")], [*map(F.col, "xyz")])
    errors = endpoints.toDF(*"abcxyz", "km").select(
        F.abs(actual_km - F.col("km")).alias("error")
    )
    assert max(collect_sorted(errors, "error")) < 1e-6


def test_persistent_hotspots_require_six_distinct_months(spark):
    sites = {(5.005, 179.995): 6, (6.005, 6.005): 7, (7.005, 7.005): 5}
    site_months = [
        (site, month) for site, months in sites.items() for month in [0, *range(months)]
    ]
    rows = [
        detection(n, *site, hours=730 * month)
        for n, (site, month) in enumerate(site_months)
    ]
    hotspots = find_persistent_hotspots(
        table(spark, "detections", rows), places(spark, (5.0, -179.99))
    )
    expected = [(500, 17999, 6, 7, True), (600, 600, 7, 8, False)]
    assert collect_sorted(hotspots, *hotspots.columns) == expected
