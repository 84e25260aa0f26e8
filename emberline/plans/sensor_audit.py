"""Audit fire sensor detections against burn scars found in the imagery."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from emberline.operators.burns import scar_detection_rates, count_scar_hits
from emberline.session import materialize
from emberline.sources.tables import write_table

log = logging.getLogger(__name__)


def audit_sensors(
    blocks: DataFrame, scenes: DataFrame, detections: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite ``missed_scars`` with undetected scars; return detection rates per size class."""
    scars = materialize(count_scar_hits(blocks, scenes, detections))
    missed = scars.filter("array_max(map_values(hits)) = 0").drop("hits")
    log.info(
        "All sensors missed %d scars", write_table(missed, f"{output_dir}/missed_scars")
    )
    return scar_detection_rates(scars)
