"""Collocation mining with the stripes pattern (Lin and Dyer, "Data-intensive text
processing with MapReduce", 2010).

A stripe maps a prefix to the counts of the words that follow it. Each task builds stripes locally,
and one shuffle sums them element-wise. The merged stripes provide all required statistics: entries
count the longer phrases, totals count the prefixes, and the largest entry shows how much of a
phrase's count comes from a single longer phrase.

The input is scanned once per phrase length. A phrase cannot be more frequent than its subphrases,
so a Bloom filter of each pass's frequent phrases prunes most rare ones before the next shuffle.

Tokenization lowercases A-Z and splits text into segments at ``.,;:!?`` and line breaks. A word is
a run of characters other than space and tab. Phrases never cross segment boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import join_lookup, materialize_coalesced, sanitize_text
from emberline.llm.kernels import stripes as kernel
from emberline.llm.kernels.texts import chunk_batches
from emberline.operators.numbering import number_rows
from emberline.operators.pruning import LANES, BloomFilter
from emberline.session import materialize_lookup

# Default language code for documents without one.
UNDETERMINED = "und"

# Bytes of text a task aggregates into one set of stripes before emitting them.
CHUNK_BYTES = 8 << 20

# Approximate prefix occurrences aggregated in memory per bucket, and maximum buckets per task.
OCCURRENCES_PER_BUCKET = 1_000_000
_BUCKETS_PER_TASK = 32


@dataclass(frozen=True)
class PhraseRule:
    """Thresholds for candidate phrases: 2 to ``max_words`` words, ``min_count`` or more occurrences.

    A candidate is subsumed if a longer one containing it has at least ``subsumed_percent`` percent
    of its count.
    """

    max_words: int = 4
    min_count: int = 30
    subsumed_percent: int = 80

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1 or self.subsumed_percent < 1:
            raise ValueError(f"Not a usable rule for phrases: {self}")


def mine_collocations(docs: DataFrame, rule: PhraseRule = PhraseRule()) -> DataFrame:
    """Return the non-subsumed candidate phrases per language, with columns ``lang``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` is the phrase count, including overlaps, and ``n`` is the language's total word count.
    Each two-way split has left and right counts ``l`` and ``r`` and a Dice coefficient of
    ``2a / (l + r)``. ``score`` is the lowest coefficient, in integer millionths. Ties go to the
    first split.

    A null or missing ``lang`` defaults to ``und``. Null and empty texts contribute no words, and
    long texts are not truncated. Duplicate rows are each counted. Ids and other columns are
    ignored, and empty input returns an empty result.
    """
    stripes = phrase_stripes(docs, rule)
    totals = materialize_coalesced(
        stripes.groupBy("lang", F.col("prefix").alias("phrase")).agg(
            F.sum("total").alias("total"),
            F.max(F.array_max("extensions.a")).alias("longer"),
        )
    )
    candidates = (
        stripes.filter("prefix <> ''")
        .selectExpr("lang", "prefix", "inline(extensions)")
        .selectExpr("lang", "concat(prefix, ' ', word) AS phrase", "a")
    )
    phrases = materialize_coalesced(
        _drop_subsumed(candidates, totals, rule.subsumed_percent)
    )
    word_counts = materialize_lookup(
        totals.filter("phrase = ''").selectExpr("lang", "total AS n"), "lang"
    )
    return (
        _score_weakest_splits(phrases, totals)
        .join(word_counts, "lang")
        .select(*phrases.columns, *"lrn", "score")
    )


def top_collocations(phrases: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` highest-scoring phrases per language, with a 1-based ``rank``.

    Ties are broken by descending frequency, then by phrase in UTF-8 order.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = number_rows(
        materialize_coalesced(phrases), "rank", order, per=["lang"]
    ).filter(F.col("rank") < top)
    return ranked.selectExpr("lang", "rank + 1 AS rank", *phrases.drop("lang").columns)


def phrase_stripes(docs: DataFrame, rule: PhraseRule = PhraseRule()) -> DataFrame:
    """Return the merged stripes for all frequent prefixes, including the empty prefix.

    Each row has ``lang``, ``prefix``, ``total`` and the frequent ``extensions``, each a ``word``
    with its count ``a``. A few infrequent prefixes may also appear. A hot prefix is split across
    several rows, whose totals must be summed.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    lang_tag = F.hex(F.coalesce(lang, F.lit(UNDETERMINED)))
    texts = docs.select(sanitize_text().alias("text"), lang_tag.alias("tag"))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = []
    for prefix_length in range(rule.max_words):
        plan = (
            _build_pass_plan(levels[-1], num_partitions)
            if levels
            else kernel.PassPlan(buckets=num_partitions)
        )
        levels.append(
            _compute_stripes(texts, prefix_length, plan, num_partitions, rule.min_count)
        )
    return reduce(DataFrame.union, levels).selectExpr(
        "string(unhex(substring_index(prefix, ' ', 1))) AS lang",
        "substr(prefix, len(substring_index(prefix, ' ', 1)) + 2) AS prefix",
        *("total", "extensions"),
    )


def _compute_stripes(
    texts: DataFrame,
    prefix_length: int,
    plan: kernel.PassPlan,
    num_partitions: int,
    min_count: int,
) -> DataFrame:
    """Compute the stripes for prefixes of ``prefix_length`` words in one pass over the texts."""
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(tuple(plan))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", CHUNK_BYTES):
            yield kernel.count_stripes(
                *chunk.columns, prefix_length, kernel.PassPlan(*broadcast_plan.value)
            )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged in kernel.merge_stripes(batches):
            yield kernel.frequent_entries(merged, min_count)

    extensions_type = "array<struct<word: string, a: long, key: long>>"
    merged = materialize_coalesced(
        texts.mapInArrow(count_partition, kernel.BLOCK_SCHEMA)
        .repartitionById(
            max(num_partitions, plan.buckets // _BUCKETS_PER_TASK), "bucket"
        )
        .sortWithinPartitions("bucket")
        .mapInArrow(
            merge_partition, f"prefix string, total long, extensions {extensions_type}"
        )
    )
    broadcast_plan.unpersist()
    return merged


def _build_pass_plan(stripes: DataFrame, num_partitions: int) -> kernel.PassPlan:
    """Summarize this pass's extensions (the next pass's prefixes) in bounded-size Bloom filters."""
    phrases = stripes.selectExpr("inline(extensions)")
    num_phrases, occurrences = phrases.selectExpr("count(*)", "nvl(sum(a), 0)").first()
    buckets = num_partitions * (
        occurrences // (num_partitions * OCCURRENCES_PER_BUCKET) + 1
    )
    hot_phrases = phrases.filter(F.col("a") > occurrences // (4 * buckets))
    return kernel.PassPlan(
        buckets,
        _build_bloom_filter(phrases, num_phrases),
        _build_bloom_filter(hot_phrases, 4 * buckets),
    )


def _build_bloom_filter(phrases: DataFrame, expected_items: int) -> np.ndarray:
    bloom = BloomFilter.of(phrases, F.col("key"), expected_items)
    populated = bloom.table.toArrow()
    blocks = np.zeros((bloom.blocks, len(LANES)), np.int64)
    blocks[populated["_block"].to_numpy()] = np.column_stack(
        [populated[lane] for lane in LANES]
    )
    return blocks


def _drop_subsumed(candidates: DataFrame, totals: DataFrame, percent: int) -> DataFrame:
    """Drop candidates that are subsumed by a longer phrase.

    Extending a phrase never increases its count, so only one-word extensions need to be checked.
    """
    suffixes = candidates.selectExpr(
        "lang", "substr(phrase, instr(phrase, ' ') + 1) AS phrase", "a"
    )
    extension_counts = suffixes.union(totals.select("lang", "phrase", "longer")).filter(
        "phrase LIKE '% %'"
    )
    max_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    is_subsumed = F.expr(
        f"100 * CAST(longer AS dec(20)) >= {percent} * CAST(a AS dec(20))"
    )
    joined = candidates.join(max_counts.hint("merge"), ["lang", "phrase"], "left")
    return joined.filter(~is_subsumed.eqNullSafe(True)).drop("longer")


def _score_weakest_splits(candidates: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``score``, ``l`` and ``r`` for each candidate's lowest-scoring split."""
    num_words_expr = "size(split(phrase, ' '))"
    subphrases = (
        candidates.selectExpr("*", f"explode(sequence(1, {num_words_expr} - 1)) AS cut")
        .selectExpr("*", f"explode(array(cut, cut - {num_words_expr})) AS side")
        .withColumn(
            "key", F.expr("struct(lang, substring_index(phrase, ' ', side) AS phrase)")
        )
    )
    phrase_counts = totals.selectExpr("struct(lang, phrase) AS key", "total AS value")
    lookup_df = (
        subphrases.groupBy("key")
        .agg(F.count("*").alias("uses"))
        .join(phrase_counts.hint("merge"), "key")
    )
    return (
        join_lookup(subphrases, F.col("key"), lookup_df, "total")
        .groupBy(*candidates.columns, "cut")
        .agg(
            F.expr("max(if(side > 0, total, 0)) AS l"),
            F.expr("max(if(side < 0, total, 0)) AS r"),
        )
        .withColumn(
            "score", F.expr("2000000 * CAST(a AS dec(20)) div (CAST(l AS dec(20)) + r)")
        )
        .groupBy(*candidates.columns)
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select(*candidates.columns, "weakest.*")
    )
