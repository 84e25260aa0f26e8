"""Corpus table readers and default settings for the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.llm.labels import HoldOut
from emberline.llm.url_filter import ALLOW, BLOCK, UrlRule
from emberline.llm.vocabulary import Vocabulary, tokenizer_file

QUALITY_HOLD_OUT = HoldOut(folds=4, remainder=2)
TOXICITY_HOLD_OUT = HoldOut(folds=5, remainder=0)

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality training labels, excluding the holdout set."""
    return QUALITY_HOLD_OUT.training_labels(
        read_table(spark, data_dir, "labels"), "quality"
    )


def read_toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity training labels, excluding the holdout set."""
    return TOXICITY_HOLD_OUT.training_labels(
        read_table(spark, data_dir, "labels"), "toxic"
    )


def get_default_vocabulary() -> Vocabulary:
    """Return the 50,257-token byte-level BPE in ``TOKENIZER_DIR``. Token 0 ends each document."""
    return Vocabulary(tokenizer_file("byte_bpe_50k.json"))


def get_sentencepiece_model_path() -> str:
    """Return the path of the 32,000-token SentencePiece model in ``TOKENIZER_DIR``."""
    return tokenizer_file("piece_bpe_32k.model")
