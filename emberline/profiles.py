"""Profiles and constants for imaging satellites and fire detection instruments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

# Scene property fields that can hold cloud cover.
CLOUD_FIELDS = ("cloudy_pixel_percentage", "cloud_cover")

# Typical scene width in degrees. Sets the grid size for the scene join; does not affect results.
_SCENE_DEGREES = {"sentinel-2": 1.0, "landsat-8": 2.0, "aqua": 10.0, "fengyun": 20.0}

DEFAULT_BUFFER_M = 2000


@dataclass(frozen=True)
class Satellite:
    """Scene filtering and rendering settings for one satellite.

    A raw sample ``v`` is rendered at ``(v * gain + bias) / stretch_max`` of full brightness, and
    thumbnails extend ``buffer_m`` metres from their centre point.
    """

    name: str
    mission_start: date
    required_bands: tuple[str, ...]
    rgb_bands: tuple[str, ...]
    stretch_max: float
    cloud_property: str | None = None
    gain: float = 1.0
    bias: float = 0.0
    buffer_m: int = DEFAULT_BUFFER_M

    @property
    def filters_cloud(self) -> bool:
        return self.cloud_property in CLOUD_FIELDS

    @property
    def scene_degrees(self) -> float:
        return _SCENE_DEGREES.get(self.name, 5.0)


@dataclass(frozen=True)
class Instrument:
    """A fire sensor's name in settings, code in file names and first archive year."""

    name: str
    code: str
    first_year: int


# Mission dates, band names and display ranges of the supported imagery products.
SENTINEL_2 = Satellite(
    name="sentinel-2",
    mission_start=date(2015, 7, 1),
    required_bands=("B8", "B4", "B3", "B12"),
    rgb_bands=("B4", "B3", "B2"),
    stretch_max=6000.0,
    cloud_property="cloudy_pixel_percentage",
)
LANDSAT_8 = Satellite(
    name="landsat-8",
    mission_start=date(2013, 2, 11),
    required_bands=("SR_B5", "SR_B4", "SR_B3", "SR_B7"),
    rgb_bands=("SR_B4", "SR_B3", "SR_B2"),
    stretch_max=0.3,
    cloud_property="cloud_cover",
    gain=0.0000275,
    bias=-0.2,
)
AQUA = Satellite(
    name="aqua",
    mission_start=date(2002, 7, 4),
    required_bands=("sur_refl_b01", "sur_refl_b02", "sur_refl_b07"),
    rgb_bands=("sur_refl_b01", "sur_refl_b04", "sur_refl_b03"),
    stretch_max=5000.0,
    buffer_m=30000,
)
FENGYUN = Satellite(
    name="fengyun",
    mission_start=date(2016, 12, 7),
    required_bands=("Channel0001", "Channel0002", "Channel0003"),
    rgb_bands=("Channel0001", "Channel0002", "Channel0003"),
    stretch_max=4000.0,
    buffer_m=30000,
)
SATELLITES = (SENTINEL_2, LANDSAT_8, AQUA, FENGYUN)

# The instruments for which yearly detection files are published.
INSTRUMENTS = (
    Instrument("MODIS", "modis", 2000),
    Instrument("VIIRS S-NPP", "viirs-snpp", 2012),
    Instrument("VIIRS NOAA-20", "viirs-jpss1", 2018),
)
ALL_INSTRUMENTS = "ALL"
SENSOR_CODES = tuple(instrument.code for instrument in INSTRUMENTS)


def find_satellite(
    name: str, satellites: Sequence[Satellite] = SATELLITES
) -> Satellite:
    """Look up a satellite by exact name, or raise ``ValueError``."""
    satellites_by_name = {satellite.name: satellite for satellite in satellites}
    if name not in satellites_by_name:
        raise ValueError(
            f"Unknown satellite {name!r}; choose one of {', '.join(satellites_by_name)}"
        )
    return satellites_by_name[name]


def find_instruments(name: str) -> tuple[Instrument, ...]:
    """Look up instruments by name or code (``ALL`` selects all); raise ``ValueError`` if unknown."""
    matches = tuple(
        instrument
        for instrument in INSTRUMENTS
        if name in (instrument.name, instrument.code, ALL_INSTRUMENTS)
    )
    if not matches:
        choices = ", ".join(
            [*(instrument.name for instrument in INSTRUMENTS), ALL_INSTRUMENTS]
        )
        raise ValueError(f"Unknown instrument {name!r}; choose one of {choices}")
    return matches
