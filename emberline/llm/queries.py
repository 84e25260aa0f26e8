"""Predefined queries that run each operator with standard settings on a data directory's tables.

``sql/`` contains brute-force DuckDB reference queries that some of the results are tested against.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import presets
from emberline.llm.collocations import mine_collocations, top_collocations
from emberline.llm.exact_dedup import find_exact_copies
from emberline.llm.html_text import extract_main_text
from emberline.llm.line_dedup import drop_common_lines
from emberline.llm.near_dedup import SimilarityRule, find_near_duplicates
from emberline.llm.packing import pack_documents, padded_length
from emberline.llm.presets import read_table
from emberline.llm.quality import (
    fit_quality_model,
    extract_quality_features,
    score_quality,
)
from emberline.llm.repetition import NGRAM_LIMITS, apply_repetition_rules
from emberline.llm.sentence_pieces import sample_segmentations
from emberline.llm.token_files import read_token_files, write_token_files
from emberline.llm.toxicity import fit_toxicity_model, score_toxicity
from emberline.llm.url_filter import classify_urls
from emberline.session import new_workspace


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by 80% similarity of their two-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityRule(shingle_words=2)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_repetition_rules(docs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules", "line_coverage"),
        *(f"ngram_coverage_{n}" for n in NGRAM_LIMITS),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), presets.get_default_vocabulary()
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        padded_length(F.col("sequence_tokens")).alias("padded_length"),
    )


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset and checksum."""
    folder = new_workspace(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        presets.get_default_vocabulary(),
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using its host's extraction wrapper."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to models trained from the rules."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), presets.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations per document and check that each decodes to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sample_segmentations(
        docs, presets.get_sentencepiece_model_path(), verify=True
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a ranking model trained on 75% of the labels."""
    features_df = extract_quality_features(read_table(spark, data_dir, "documents"))
    model = fit_quality_model(features_df, presets.read_quality_labels(spark, data_dir))
    held_out = presets.QUALITY_HOLD_OUT.flag().alias("held_out")
    return score_quality(features_df, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a classifier trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, presets.read_toxicity_labels(spark, data_dir))
    held_out = presets.TOXICITY_HOLD_OUT.flag().alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 phrases of two to four words per language, by association strength."""
    return top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents")), top=2000
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines and return each document's line counts and a hash of its remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_common_lines(docs, new_workspace(spark, "line-index"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
