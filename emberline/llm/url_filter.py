"""Rule-based URL filtering, with two character-level language models as a fallback.

URLs labelled by the rules are the training data: one Markov model is trained on allowed URLs and
one on blocked URLs. Each interpolates all context lengths up to ``order`` with Witten-Bell
smoothing, so it relies on long contexts only where it has seen them. A URL's score is its mean
log-likelihood ratio per character, calibrated into a probability on held-out URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.frames import (
    join_lookup,
    unique_column_name,
    sanitize_text,
    with_fields,
)
from emberline.session import materialize

ALLOW, BLOCK = "allow", "block"
ORDER = 4

# One in this many rule-labelled URLs is held out from training and used for calibration.
_CALIBRATION_FOLDS = 5
# Contexts with fewer occurrences than this are excluded from a model.
_MIN_CONTEXT = 2
# Log likelihoods are summed as integer multiples of this, so summation order cannot matter.
_RESOLUTION = 1e-9
_START, _END = "\x02", "\x03"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = ORDER,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``block_probability`` and ``verdict``.

    The longest matching rule applies; ties go to the longer host, then to a blocking rule. An
    unmatched URL is blocked if its probability exceeds ``block_threshold``. Unless the rules both
    allow and block some URLs there is no model, and every probability is 0.

    A URL that is null or has no ``://`` has an empty host and path, and null is scored as empty.
    Duplicate URLs count once in training and get the same verdict. Empty input gives empty output.
    """
    if order < 0:
        raise ValueError("order must not be negative")
    key = F.unhex(F.md5(sanitize_text("url")))
    url_counts = pages.groupBy(sanitize_text("url").alias("url")).agg(
        F.count("*").alias("uses")
    )
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    urls = materialize(
        apply_rules(url_counts, rules).select(
            key.alias("key"),
            "url",
            "uses",
            F.when(~is_holdout, F.col("verdict")).alias("teaches"),
            F.when(is_holdout, F.col("verdict")).alias("calibrates"),
        )
    )
    ratios = materialize(log_likelihood_ratios(urls, order))

    ratio_column = unique_column_name(pages, "log_ratio")
    probability = _calibrate_probability(ratios, F.col(ratio_column))
    model_verdict = F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    labelled = apply_rules(join_lookup(pages, key, ratios, ratio_column), rules)
    return labelled.withColumns(
        {
            "verdict": F.coalesce("verdict", model_verdict),
            "log_ratio": F.col(ratio_column),
            "block_probability": probability,
        }
    ).drop(ratio_column)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and its ``verdict`` (null if no match)."""
    host = F.col("host")
    path = F.col("path")
    url = sanitize_text("url")
    url_parts = {
        "host": _lower_case(F.regexp_extract(url, "://([^/?#]*)", 1)),
        "path": F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
    }

    def match_rule(rule: UrlRule) -> Column:
        in_domain = F.concat(F.lit("."), host).endswith(
            _lower_case(F.lit(f".{rule.host}"))
        )
        outcome = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(in_domain & path.startswith(rule.path), outcome)

    ranked = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_fields(
        pages.withColumns(url_parts), F.coalesce(*map(match_rule, ranked), no_match)
    )


def log_likelihood_ratios(urls: DataFrame, order: int = ORDER) -> DataFrame:
    """Replace ``url`` with ``value``, its mean block/allow log-likelihood ratio per character.

    ``teaches`` names the model that a row trains, if any; the other columns identify the row.
    """
    padded = F.concat(F.lit(_START * order), _lower_case(F.col("url")), F.lit(_END))
    ngram_array = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ngrams = urls.withColumn("gram", F.explode(ngram_array)).drop("url")
    counts = materialize(
        ngrams.groupBy("gram").agg(
            F.count("*").alias("uses"),
            *(
                F.count_if(F.col("teaches") == label).alias(label)
                for label in (ALLOW, BLOCK)
            ),
        )
    )
    log_ratio = F.log(F.col(f"p_{BLOCK}") / F.col(f"p_{ALLOW}"))
    ratio_lookup = _compute_ngram_probabilities(counts, order + 1).select(
        F.col("gram").alias("key"),
        "uses",
        F.floor(log_ratio / _RESOLUTION + 0.5).alias("value"),
    )
    return (
        join_lookup(ngrams, F.col("gram"), ratio_lookup, "log_ratio")
        .groupBy(*urls.drop("url").columns)
        .agg((F.sum("log_ratio") * _RESOLUTION / F.count("*")).alias("value"))
    )


def _compute_ngram_probabilities(counts: DataFrame, length: int) -> DataFrame:
    """Compute each model's P(last character | context) for every n-gram of ``length``.

    The n-grams that share a context, or extend the same shorter n-gram, are bounded in number by
    the alphabet size.
    """
    ngrams = counts.groupBy(F.right("gram", F.lit(length)).alias("gram")).agg(
        *(F.sum(name).alias(name) for name in ("uses", ALLOW, BLOCK))
    )
    context = Window.partitionBy(F.left("gram", F.lit(length - 1)))
    if length > 1:
        lower_order = (
            _compute_ngram_probabilities(counts, length - 1)
            .drop("uses")
            .withColumnRenamed("gram", "end")
        )
        ngrams = ngrams.join(
            lower_order, F.right("gram", F.lit(length - 1)) == F.col("end")
        )

    def smooth(label: str) -> Column:
        backoff = F.col(f"p_{label}") if length > 1 else 1 / F.count("*").over(context)
        total = F.sum(label).over(context)
        num_types = F.count_if(F.col(label) > 0).over(context)
        interpolated = F.try_divide(
            F.col(label) + num_types * backoff, total + num_types
        )
        return (
            F.when(total >= _MIN_CONTEXT, interpolated)
            .otherwise(backoff)
            .alias(f"p_{label}")
        )

    return ngrams.select("gram", "uses", smooth(ALLOW), smooth(BLOCK))


def _calibrate_probability(ratios: DataFrame, log_ratio: Column) -> Column:
    """Return the block probability, assuming each class's held-out ratios are Gaussian.

    Both classes have equal priors. With too few held-out URLs, the ratio is used as the log odds.
    """
    held_out = {
        label: F.when(F.col("calibrates") == label, F.col("value"))
        for label in (ALLOW, BLOCK)
    }
    has_model, allow_mean, block_mean, variance = ratios.agg(
        F.min("teaches") != F.max("teaches"),
        F.avg(held_out[ALLOW]),
        F.avg(held_out[BLOCK]),
        (F.var_samp(held_out[ALLOW]) + F.var_samp(held_out[BLOCK])) / 2,
    ).first()
    if not has_model:
        return F.lit(0.0)
    if variance and block_mean > allow_mean:
        log_ratio = (log_ratio - (allow_mean + block_mean) / 2) * (
            (block_mean - allow_mean) / variance
        )
    return 1 / (1 + F.exp(-log_ratio))


def _lower_case(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
