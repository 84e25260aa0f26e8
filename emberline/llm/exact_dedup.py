"""Exact deduplication with skew handling for heavily duplicated texts.

A Misra-Gries summary finds candidate frequent digests. An exact count then verifies them and picks
the ``doc_id`` to keep for each. The result is broadcast, so their duplicates are resolved map-side.
Every other digest covers at most ``support`` of the rows and goes through a regular shuffle.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null is treated
as empty. The smallest ``doc_id`` is kept, with null ids ordered last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.frames import unique_column_name, sanitize_text
from emberline.session import materialize, materialize_with_count

# Fraction of rows above which a digest is frequent. Fewer than 1 / MIN_SUPPORT digests can qualify.
MIN_SUPPORT = 1e-4


def text_digest() -> Column:
    """Return the hex SHA-256 of ``text`` after collapsing each whitespace run to one space."""
    # The pattern skips single spaces, which avoids most replacements.
    return F.sha2(F.regexp_replace(sanitize_text(), r"\s(?:\s+|(?<! ))", " "), 256)


def find_exact_copies(docs: DataFrame, support: float = MIN_SUPPORT) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Identical rows each count toward ``group_size`` and get the same result. Text is never shuffled,
    other columns are ignored, and empty input returns an empty result.
    """
    digests, num_rows = _compute_digests(docs)
    hot_digests = find_frequent_duplicates(digests, num_rows, support)
    window = Window.partitionBy("text_sha256")
    hot_rows = digests.join(F.broadcast(hot_digests), "text_sha256")
    remaining_rows = digests.join(
        F.broadcast(hot_digests), "text_sha256", "left_anti"
    ).withColumns(
        {
            "keep_id": F.min("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return hot_rows.unionByName(remaining_rows).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, support: float = MIN_SUPPORT) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row even if the smallest ``doc_id`` repeats.

    Duplicates of frequent texts are filtered out before the shuffle.
    """
    digest_col, hot_col, keep_id_col, rank_col = (
        unique_column_name(docs, n) for n in ("digest", "hot", "winner", "rank")
    )
    hot_digests = find_frequent_duplicates(*_compute_digests(docs), support).select(
        F.col("text_sha256").alias(hot_col), F.col("keep_id").alias(keep_id_col)
    )
    window = Window.partitionBy(digest_col).orderBy(F.col("doc_id").asc_nulls_last())
    return (
        docs.withColumn(digest_col, text_digest())
        .join(F.broadcast(hot_digests), F.col(digest_col) == F.col(hot_col), "left")
        .filter(
            F.col(hot_col).isNull() | F.col("doc_id").eqNullSafe(F.col(keep_id_col))
        )
        .withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(digest_col, hot_col, keep_id_col, rank_col)
    )


def find_frequent_duplicates(
    digests: DataFrame, rows: int, support: float = MIN_SUPPORT
) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for duplicate digests in over ``support`` of the rows."""
    # ``freqItems`` keeps 1 / support Misra-Gries counters per task and merges them in a single task.
    # Coalescing to one partition per core keeps the merge cost independent of the data size.
    num_partitions = digests.sparkSession.sparkContext.defaultParallelism
    summary = digests.coalesce(num_partitions).freqItems(["text_sha256"], support)
    candidates = summary.select(F.explode(summary.columns[0]).alias("text_sha256"))
    return materialize(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, support * rows))
    )


def _compute_digests(docs: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_count(
        docs.select("doc_id", text_digest().alias("text_sha256"))
    )
