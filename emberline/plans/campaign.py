"""An end-to-end collection campaign, from detections to image and fire counts per country."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.fires import group_into_fires
from emberline.plans.dataset import MERGED_NAME, build_clean_dataset
from emberline.plans.match_runs import run_match
from emberline.schemas import to_ddl
from emberline.settings import MatchSettings
from emberline.sources.csv_tables import CSV_OPTIONS, scan_features, write_csv
from emberline.sources.files import Storage, glob_escape

log = logging.getLogger(__name__)

_COUNTRY_REPORT_SCHEMA = {
    "country": "string",
    "count_total": "bigint",
    "count_unique": "bigint",
    "cloud_pct_mean": "double",
}


def run_campaign(
    detections: DataFrame,
    scenes: DataFrame,
    blocks: DataFrame,
    campaign_dir: str,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Match and render, reconcile the log with the folder, and report per country.

    Each stage reads only the previous stage's output and is skipped if its own output is complete,
    so calling this again resumes an interrupted campaign.
    """
    spark = detections.sparkSession
    storage = Storage(spark)
    runs_dir = f"{campaign_dir}/runs"
    merged_path = f"{campaign_dir}/{MERGED_NAME}"
    report_path = f"{campaign_dir}/country_report.csv"

    run_match(detections, scenes, f"{runs_dir}/fire", settings, blocks)
    if storage.is_committed(merged_path):
        log.info("The merged dataset in %s is already complete", campaign_dir)
    else:
        build_clean_dataset(spark, runs_dir, campaign_dir)
    if storage.is_committed(report_path):
        log.info("The report in %s is already complete", campaign_dir)
    else:
        write_csv(_aggregate_by_country(scan_features(spark, merged_path)), report_path)
    return spark.read.csv(
        glob_escape(report_path),
        to_ddl(_COUNTRY_REPORT_SCHEMA),
        nullValue="\0",
        **CSV_OPTIONS,
    )


def _aggregate_by_country(features: DataFrame) -> DataFrame:
    required_columns = [
        "row_order",
        "latitude",
        "longitude",
        "firms_date",
        "country",
        "cloud_pct",
    ]
    return (
        group_into_fires(features.select(*required_columns))
        .groupBy("country")
        .agg(
            F.count("*").alias("count_total"),
            F.expr("count_if(row_order = first_id) AS count_unique"),
            F.avg("cloud_pct").alias("cloud_pct_mean"),
        )
    )
