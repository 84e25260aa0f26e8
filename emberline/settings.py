"""Settings for a matching run, saved as config.json in the run directory."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from emberline.profiles import SATELLITES, Satellite, find_satellite

# The default time window in hours, cloud cover limit in percent and thumbnail size in pixels.
MAX_HOURS = 10
CLOUD_LIMIT = 85
THUMB_SIZE = 1024

# Maps each setting to its key in a run's config.json.
CONFIG_KEYS = {
    "satellite": "IMAGES_SATELLITE",
    "country": "COUNTRY",
    "instrument": "FIRMS_INSTRUMENT",
    "csv_path": "CSV_PATH",
    "buffer_m": "BUFFER_METERS",
    "thumb_size": "THUMB_SIZE",
    "max_images": "MAX_IMAGES_PER_POINT",
    "max_hours": "MAX_TIME_DIFF_HOURS",
    "cloud_limit": "CLOUD_FILTER_PERCENTAGE",
}

# Saved with the settings to check that a resumed run uses the same input.
FINGERPRINT_KEY = "INPUT_FINGERPRINT"

# Lowercase CSV_PATH values that are treated as unset.
UNSET_PATHS = ("", "null")


@dataclass(frozen=True)
class MatchSettings:
    """Match criteria for a run: up to ``max_images`` scenes from ``satellite`` per detection,
    within ``max_hours`` before or after it and with cloud cover below ``cloud_limit`` percent.

    ``buffer_m`` overrides the satellite's default thumbnail radius. The detection source is
    ``csv_path`` if set, and is otherwise selected by ``instrument`` and ``country``.
    """

    satellite: str = "sentinel-2"
    max_hours: float = MAX_HOURS
    cloud_limit: float = CLOUD_LIMIT
    max_images: int = 1
    thumb_size: int = THUMB_SIZE
    buffer_m: int | None = None
    country: str | None = None
    instrument: str | None = None
    csv_path: str | None = None

    def __post_init__(self) -> None:
        for name in ("max_hours", "max_images", "thumb_size", "buffer_m"):
            value = getattr(self, name)
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}")

    def profile(self, satellites: Sequence[Satellite] = SATELLITES) -> Satellite:
        """Return the configured satellite's profile with this run's thumbnail radius."""
        satellite = find_satellite(self.satellite, satellites)
        return replace(satellite, buffer_m=self.buffer_m or satellite.buffer_m)

    def to_json(self, **extra: object) -> str:
        """Serialize the settings for config.json, including any ``extra`` keys."""
        config = {key: getattr(self, name) for name, key in CONFIG_KEYS.items()}
        config[CONFIG_KEYS["buffer_m"]] = {
            "default": self.buffer_m or self.profile().buffer_m
        }
        return json.dumps({**config, **extra}, indent=2)

    @classmethod
    def from_json(cls, text: str) -> MatchSettings:
        """Parse a config.json. Missing settings use their defaults; unknown keys are ignored."""
        config = json.loads(text)
        values = {name: config.get(key) for name, key in CONFIG_KEYS.items()}
        if isinstance(radii := values["buffer_m"], dict):
            satellite = values["satellite"] or cls.satellite
            values["buffer_m"] = radii.get(satellite, radii.get("default"))
        if (values["csv_path"] or "").lower() in UNSET_PATHS:
            values["csv_path"] = None
        return cls(
            **{name: value for name, value in values.items() if value is not None}
        )
