"""Generate the report for a merged dataset."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from emberline.operators import fires, reports
from emberline.session import materialize, run_concurrently, materialize_parquet
from emberline.sources.csv_tables import write_csv

log = logging.getLogger(__name__)


def write_report(
    features: DataFrame, report_dir: str, max_km: float = fires.LINK_KM
) -> DataFrame:
    """Cluster the dataset into fires once, write all report tables, and return the summary.

    ``metrics.csv`` is written last, so it also serves as the completion marker.
    """
    clustered = materialize_parquet(
        fires.number_fires(fires.group_into_fires(features, max_km)), "fires"
    )
    table_builders = {
        "firms_with_fire_id": lambda: clustered.drop("first_id"),
        "country_counts": lambda: fires.country_shares(
            fires.country_total_vs_unique(clustered)
        ),
        "fire_map_points": lambda: fires.fire_map_points(clustered),
        "cloud_histogram": lambda: reports.cloud_histogram(clustered),
        "images_per_country": lambda: reports.country_counts(clustered),
        "images_per_month": lambda: reports.monthly_counts(clustered),
        "images_per_hour": lambda: reports.hourly_counts(clustered),
    }

    def write_report_table(name: str) -> None:
        write_csv(table_builders[name](), f"{report_dir}/{name}.csv")

    summary, *_ = run_concurrently(
        features.sparkSession,
        lambda: materialize(reports.summary_metrics(clustered)),
        *(partial(write_report_table, name) for name in table_builders),
    )
    write_csv(summary, f"{report_dir}/metrics.csv")
    log.info("Wrote the report to %s", report_dir)
    return summary
