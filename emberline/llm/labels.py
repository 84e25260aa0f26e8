"""Classifier label utilities: holdout splits, label cleaning and bounded sampling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HoldOut:
    """Holds out documents where the CRC-32 of the id string, mod ``folds``, is ``remainder``."""

    folds: int
    remainder: int

    def flag(self) -> Column:
        """Return a boolean column marking held-out rows. A null ``doc_id`` is never held out."""
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.folds).eqNullSafe(self.remainder)

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label_col`` (as ``label``) for rows outside the holdout set."""
        return labels.filter(~self.flag()).select(
            "doc_id", F.col(label_col).alias("label")
        )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, invalid values and conflicts."""
    return (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("largest"))
        .filter("label = largest")
        .drop("largest")
    )


def bounded_sample(
    rows: DataFrame, max_rows: int, seed: int, *key_cols: str
) -> DataFrame:
    """Sample about ``max_rows`` rows by hash, never more. Return all rows if within the limit."""
    sample_hash = F.xxhash64(F.lit(seed), *key_cols)
    sampled = rows.filter(F.pmod(sample_hash, F.lit(max(rows.count(), 1))) < max_rows)
    return sampled.orderBy(sample_hash).limit(max_rows)
