"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Every stage except the last returns the
filtered documents with their schema unchanged. The classifiers are trained on the labelled
documents in ``sf_dir`` and applied to the stage's input.

In every stage, null text is treated as empty, long text is not truncated, empty input produces
empty output, and extra columns pass through regardless of their names. Ties are broken by the
smallest id, and exact deduplication reduces identical rows to one. See the operator docstrings
for details.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import presets
from emberline.llm.exact_dedup import drop_exact_copies
from emberline.llm.near_dedup import drop_near_copies
from emberline.llm.packing import pack_documents
from emberline.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    extract_quality_features,
)
from emberline.llm.toxicity import drop_toxic, fit_toxicity_model
from emberline.session import new_workspace
from emberline.sources.files import Storage
from emberline.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier."""
    training_docs = presets.read_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs,
        fit_toxicity_model(training_docs, presets.read_toxicity_labels(spark, sf_dir)),
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the corpus's quality quantile."""
    features = extract_quality_features(presets.read_table(spark, sf_dir, "documents"))
    model = fit_quality_model(features, presets.read_quality_labels(spark, sf_dir))
    return drop_low_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first of each group."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, packed into 1024-token sequences."""
    return pack_documents(docs, presets.get_default_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes a Parquet table named after it under ``output_dir``, which defaults to a new
    directory under ``spark.checkpoint.dir``. When rerun with the same ``output_dir``, a completed
    stage is skipped unless its input files have changed.
    """
    output_dir = output_dir or new_workspace(spark, "corpus")
    storage = Storage(spark)
    source_tables = [
        presets.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    ]
    docs = source_tables[0]
    for name, stage in STAGES:
        table_path = f"{output_dir}/{name}"
        marker_path = (
            f"{table_path}/_made-from-{_fingerprint_table_files(docs, *source_tables)}"
        )
        if not storage.exists(marker_path):
            write_table(stage(spark, docs, sf_dir), table_path)
            storage.write_text(marker_path, "")
        docs = spark.read.parquet(table_path)
    return docs


def _fingerprint_table_files(*tables: DataFrame) -> str:
    """Hash the name, size and modification time of the tables' files. No data columns are read."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{field}" for field in ("name", "size", "modification_time"))
    )
    file_hashes = reduce(
        DataFrame.union, (table.select(file_hash.alias("file")) for table in tables)
    )
    return file_hashes.distinct().selectExpr("hex(nvl(bit_xor(file), 0))").first()[0]
