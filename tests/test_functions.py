"""Unit tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.functions import geo, names, numbers, pixels, times
from emberline.functions.columns import lookup_profile
from emberline.profiles import SATELLITES, find_instruments, find_satellite
from emberline.sources.tables import create_literal_df
from tests.builders import NOON, distance_km, to_epoch_millis


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression for each given value of column ``v``."""

    def evaluate(expression, data_type, values):
        df = create_literal_df(spark, [(value,) for value in values], f"v {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_acquisition_day_accepts_unpadded_and_rejects_invalid_dates(apply):
    invalid = [
        "2021-02-30",
        "07/09/2020",
        "",
        "2020-01",
        "2020-01-05T00",
        "2020-01-05\n",
        None,
    ]
    days = apply(
        times.acquisition_day("v"), "string", ["2020-1-5", "2020-02-29", *invalid]
    )
    assert days == [date(2020, 1, 5), date(2020, 2, 29)] + [None] * len(invalid)


def test_acquisition_times_are_parsed_as_hhmm(apply):
    acq_times = [5, 930, 2359, 1260, 2400, 12345, -1, None]
    epoch_seconds = F.unix_seconds(times.detection_timestamp(F.lit("1970-1-1"), "v"))
    assert apply(epoch_seconds, "int", acq_times) == [300, 34200, 86340] + [None] * 5
    assert (
        apply(times.acquisition_hour("v"), "int", acq_times)
        == [0, 9, 23, 12] + [None] * 4
    )


def test_iso_format_omits_zero_fractional_seconds(apply):
    assert apply(times.epoch_millis_to_iso("v"), "bigint", [0, 1500, 7, -1, None]) == [
        "1970-01-01T00:00:00",
        "1970-01-01T00:00:01.500000",
        "1970-01-01T00:00:00.007000",
        "1969-12-31T23:59:59.999000",
        None,
    ]


def test_timestamps_in_session_timezone_dst_gap_round_trip(apply):
    text = "2021-10-03T02:30:00"
    parsed = times.iso_to_epoch_millis("v")
    assert apply(parsed, "string", [text]) == [
        to_epoch_millis(datetime.fromisoformat(f"{text}+00:00"))
    ]
    assert apply(times.epoch_millis_to_iso(parsed), "string", [text]) == [text]
    parts = F.struct(*times.calendar_parts(parsed).values())
    assert tuple(apply(parts, "string", [text])[0]) == (date(2021, 10, 3), 2021, 10, 2)


def test_date_diff_hours_matches_python_rounding_on_ties(apply):
    offsets = [
        ms + step
        for ms in range(-36_000_000, 36_000_001, 18_000)
        for step in (-1, 0, 1)
    ]
    hours = apply(times.date_diff_hours("v", F.lit(0)), "bigint", offsets)
    assert hours == [round(ms / 1000 / 3600, 2) for ms in offsets]


def test_percentages_match_numpy(apply):
    numerators = list(range(801))
    percentages = apply(numbers.percentage("v", F.lit(800)), "bigint", numerators)
    assert percentages == np.round(100 * np.array(numerators) / 800, 2).tolist()
    assert apply(numbers.percentage("v", F.lit(0)), "bigint", [0]) == [None]


def test_random_past_dates_span_30_to_420_whole_days(apply):
    def sample_day_offsets(seed):
        sampled = apply(
            times.random_past_date(F.lit(to_epoch_millis(NOON)), "v", seed),
            "bigint",
            range(5000),
        )
        return (to_epoch_millis(NOON) - np.array(sampled)) / times.DAY_MS

    days = sample_day_offsets(seed=0)
    assert set(days) == set(range(30, 421))
    assert abs(days.mean() - 225) < 500 / 5000**0.5
    assert (days != sample_day_offsets(seed=1)).mean() > 0.9


def test_only_coordinates_in_range_are_valid(apply):
    is_valid = geo.has_valid_coordinates("v", F.lit(180.0))
    assert apply(is_valid, "double", [90.0, -90.01, nan, None]) == [
        True,
        False,
        False,
        None,
    ]


def test_great_circle_distance(apply):
    longitudes = [179.0, -179.5, -1.0, 20.0]
    km = geo.haversine_km(F.lit(10.0), F.lit(179.0), F.lit(-10.0), "v")
    expected = [distance_km((10, 179), (-10, longitude)) for longitude in longitudes]
    assert apply(km, "double", [*longitudes, None]) == pytest.approx([*expected, None])


def test_buffer_bounds_wrap_at_antimeridian_and_are_null_near_poles(apply):
    bounds = geo.buffer_bounds(F.lit(2000), "v", F.lit(179.99))
    equator, high_latitude, polar = apply(bounds, "double", [0.0, 60.0, 89.99])
    assert tuple(equator) == pytest.approx(
        (179.972014, -0.017986, -179.992014, 0.017986), abs=1e-6
    )
    assert high_latitude.west == pytest.approx(179.99 - 2 * 0.0179864, abs=1e-6)
    assert polar is None


def test_thumbnail_names_round_trip(apply):
    name = names.thumbnail_name(F.lit(7), F.lit(2), "v")
    assert apply(name, "int", [1, 2]) == ["point_7.png", "point_7_2.png"]
    invalid = [
        "point_7.PNG",
        "point_.png",
        "point_7_2_1.png",
        "_point_7.png",
        "point_7.png\n",
        None,
    ]
    parts = F.array(names.thumbnail_index("v"), names.thumbnail_rank("v"))
    parsed = apply(parts, "string", ["point_7.png", "point_7_2.png", *invalid])
    assert parsed == [[7, 1], [7, 2]] + [[None, None]] * len(invalid)


def test_source_is_parsed_from_file_name(apply):
    paths = ["a/viirs-snpp_New_Atlantis.csv", "modis.csv.csv", None]
    parts = F.array(*names.split_source(names.source_label("v")).values())
    expected = [["viirs-snpp", "New_Atlantis"], ["modis", ""], [None, None]]
    assert apply(parts, "string", paths) == expected


def test_negative_sample_name_uses_defaults_for_nulls(apply):
    name = names.negative_sample_name("v", F.lit(None).cast("string"), F.lit(4))
    assert apply(name, "string", ["New Atlantis", None]) == [
        "no_fire_New_Atlantis_point_4.png",
        "no_fire_unknown_country_point_4.png",
    ]


def test_unique_png_names_are_sanitised_against_path_traversal(apply):
    unique_name = names.unique_png_name("v", F.lit(3))
    assert apply(
        unique_name, "string", ["côte_1.PNG", "../../x.png", "x" + "é" * 300, None]
    ) == [
        "côte_1.3.png",
        "______x.3.png",
        f"x{'é' * 99}.3.png",
        "image.3.png",
    ]


@pytest.mark.parametrize(
    ("satellite", "samples", "levels"),
    [
        ("sentinel-2", [-5, 3000, 7000, None], [0, 128, 255, None]),
        ("landsat-8", [10000], [64]),
    ],
)
def test_display_levels(apply, satellite, samples, levels):
    profile = find_satellite(satellite)
    scaling_params = map(F.lit, (profile.gain, profile.bias, profile.stretch_max))
    assert (
        apply(pixels.display_level(F.col("v"), *scaling_params), "int", samples)
        == levels
    )


def test_profile_lookup_requires_exact_name(spark):
    df = create_literal_df(spark, [("aqua",), ("sentinel-2",)], "satellite string")
    radii = df.select(
        lookup_profile(SATELLITES, lambda profile: profile.buffer_m)
    ).collect()
    assert [row[0] for row in radii] == [30000, 2000]
    assert [instrument.first_year for instrument in find_instruments("ALL")] == [
        2000,
        2012,
        2018,
    ]
    with pytest.raises(ValueError, match="Unknown satellite"):
        find_satellite("Sentinel-2")
    with pytest.raises(ValueError, match="Unknown instrument"):
        find_instruments("VIIRS")
