"""Near-duplicate detection using MinHash LSH, with a star graph of candidate edges per bucket.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Each bucket's centre is the member with the most collisions, usually the original in a cluster
   of duplicates. Only edges to the centre are candidates, so a bucket of n documents yields n - 1
   edges. Each edge is verified against the full shingle sets.
3. A leaf outside its centre's connected component is unmatched (``is_stray``). It may still match
   another leaf, but only one that is a closer match than the centre. Each leaf's differences from
   the centre rule this out in most cases, such as pages generated from one template. Each remaining
   unmatched leaf is then compared with the rest of its star, in bounded-size tasks that do not
   materialize pairs and return only the edges that merge two components.
4. If that would replicate each text to many tasks, stars that share documents are merged, so a
   document is processed once rather than once per star. Large merged stars are then randomly
   partitioned, with each document sent to one task. This connects most of a cluster, and only the
   remainder is compared exhaustively.

There are therefore no false positives, and no false negatives among documents that share a bucket.
With the default bands, the probability that a pair shares no bucket is about 1.2e-5 at exactly 80%
similarity and 1e-8 at 85%. A group whose members share edits but rarely match cannot be merged,
and still replicates each text to two tasks per thousand members.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.kernels.arrays import column, group_offsets
from emberline.llm.frames import (
    select_id_and_text,
    join_lookup,
    apply_text_kernel,
    materialize_coalesced,
    unique_column_name,
    with_fields,
)
from emberline.llm.kernels import minhash
from emberline.llm.kernels.texts import chunk_slices
from emberline.operators.components import connected_components
from emberline.operators.grouping import map_groups
from emberline.session import (
    materialize_lookup,
    materialize_with_count,
    scratch_folder,
    materialize_parquet,
)

# Approximate bytes per side (unmatched leaves and target leaves) that a task compares at a time.
SLICE_BYTES = 8 << 20
# Minimum size counted per text, so that the number of documents in a slice is also bounded.
_MIN_BYTES = 8 << 10
# Average replication factor (tasks per unresolved text) above which pruning is worthwhile.
_COPIES = 4


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    Shingles are n-grams of ``shingle_words`` words, with A-Z lowercased. Signatures have
    ``bands`` bands of ``rows`` bins; a lower ``percent`` needs fewer rows or more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    rows: int = 7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Not a usable similarity: {self}")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityRule = SimilarityRule(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A
    text shorter than one shingle counts as a single shingle. Rows with a null text, no words or a
    null id match nothing and are kept. Duplicate rows are one document and get the same result.
    Other columns are ignored, and empty input gives an empty result. Intermediate tables are
    deleted once the result is materialized.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        return materialize_coalesced(
            _label(select_id_and_text(docs), similarity, slice_bytes, scratch)
        )


def _label(
    docs: DataFrame, similarity: SimilarityRule, slice_bytes: int, scratch: str
) -> DataFrame:
    kernel = partial(
        minhash.sketch,
        width=similarity.shingle_words,
        bands=similarity.bands,
        rows=similarity.rows,
    )
    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    sketched = with_fields(docs, apply_text_kernel(kernel, schema, F.col("text")))
    sketches = materialize_parquet(sketched.drop("text"), "sketches", scratch=scratch)
    is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize_parquet(
        sketches.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("uses"),
            F.first("buckets").alias("buckets"),
        ),
        "sets",
        scratch=scratch,
    )

    components = _cluster_documents(
        docs, star_edges(representatives), similarity, slice_bytes, scratch
    )
    lookup = representatives.join(components, "doc_id", "left").selectExpr(
        "fingerprint AS key", "uses", "coalesce(component_id, doc_id) AS value"
    )
    clustered = join_lookup(
        sketches.filter(is_eligible), F.col("fingerprint"), lookup, "component_id"
    )
    singletons = sketches.filter(~is_eligible).withColumn(
        "component_id", F.col("doc_id")
    )
    return clustered.unionByName(singletons).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated and with all columns."""
    id_col = unique_column_name(docs, "id")
    affected_ids = materialize_lookup(
        find_near_duplicates(docs, similarity)
        .groupBy(F.col("doc_id").alias(id_col))
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("rows > 1 OR NOT kept")
    )
    join_condition = F.col("doc_id") == F.col(id_col)
    unique_docs = docs.join(affected_ids.select(id_col), join_condition, "left_anti")
    duplicate_ids = affected_ids.filter("kept").select(id_col)
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(duplicate_ids, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def star_edges(sketches: DataFrame) -> DataFrame:
    """Return distinct candidate edges from each bucket's ``centre`` to each other ``doc_id``."""
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy(F.col("bucket").alias("key"))
        .agg(F.count("*").alias("uses"), (F.count("*") - 1).alias("value"))
        .filter("uses > 1")
    )
    colliding_members = materialize_coalesced(
        join_lookup(members, F.col("bucket"), bucket_sizes, "others")
        .filter("others IS NOT NULL")
        .withColumn("collisions", F.sum("others").over(Window.partitionBy("doc_id")))
    )
    centre_id = F.min(F.struct(-F.col("collisions"), "doc_id"))["doc_id"]
    return (
        _with_group_aggregate(colliding_members, "bucket", centre_id, "centre")
        .filter("doc_id <> centre")
        .select("centre", "doc_id")
        .distinct()
    )


def _cluster_documents(
    docs: DataFrame,
    edges: DataFrame,
    similarity: SimilarityRule,
    slice_bytes: int,
    scratch: str,
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` that has at least one match."""
    edges = materialize_coalesced(edges)
    candidate_ids = edges.select(
        F.explode(F.array("centre", "doc_id")).alias("doc_id")
    ).distinct()
    candidates = docs.join(materialize_lookup(candidate_ids), "doc_id", "left_semi")
    texts = materialize_parquet(candidates, "candidates", scratch=scratch)
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    kernel = partial(
        _link_unmatched_leaves,
        width=similarity.shingle_words,
        percent=similarity.percent,
    )

    def compare_cells(cells: DataFrame) -> DataFrame:
        keys = ["centre", "stray_slice", "leaf_slice"]
        return map_groups(
            cells.join(texts, "doc_id"), keys, kernel, "centre long, doc_id long"
        )

    leaves = materialize_parquet(
        _verify_candidate_edges(edges, texts, similarity), "leaves", scratch=scratch
    )
    components = _label_components(leaves.filter("linked").select("centre", "doc_id"))
    unresolved = _find_unresolved_leaves(
        _find_candidate_leaves(leaves, similarity.percent), components
    )
    unresolved, components = _prune_unresolved(
        unresolved, components, compare_cells, slice_bytes
    )
    return _merge_components(
        components, compare_cells(_stray_cells(unresolved, slice_bytes))
    )


def _verify_candidate_edges(
    edges: DataFrame, texts: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Verify each candidate edge against the full shingle sets.

    The join is salted, so a centre's text is replicated once per 256 leaves.

    A pair's ``shortfall`` is ``percent * |union| - 100 * |intersection|``, which is at most 0 for
    a match. ``added`` lists the leaf's shingles missing from the centre, and ``removed`` counts
    the centre's shingles missing from the leaf.
    """
    salted = _with_group_aggregate(
        edges, "centre", F.ceil(F.count("*") / 256), "salts"
    ).select("centre", "doc_id", F.pmod(F.xxhash64("doc_id"), "salts").alias("salt"))
    centres = (
        salted.drop("doc_id").distinct().join(texts.toDF("centre", "other"), "centre")
    )
    pairs = salted.join(texts, "doc_id").join(centres, ["centre", "salt"])
    kernel = partial(minhash.differences, width=similarity.shingle_words)
    schema = "n_shingles long, n_centre long, added array<long>"
    compared = with_fields(
        pairs, apply_text_kernel(kernel, schema, F.col("text"), F.col("other"))
    )
    intersection = F.expr("n_shingles - size(added)")
    union = F.expr("n_centre + size(added)")
    shortfall = similarity.percent * union - 100 * intersection
    return compared.select(
        *("centre", "doc_id", "n_shingles", "added"),
        (F.col("n_centre") - intersection).alias("removed"),
        F.greatest(F.octet_length("text"), F.lit(_MIN_BYTES)).alias("bytes"),
        shortfall.alias("shortfall"),
        ((intersection > 0) & (shortfall <= 0)).alias("linked"),
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of ``edges``.

    Each document is contracted into its lowest-id centre, leaving only a graph of centres to label.
    """
    endpoints = edges.select(
        "centre", F.explode(F.array("centre", "doc_id")).alias("doc_id")
    ).distinct()
    hubs = materialize_coalesced(
        endpoints.withColumn("hub", F.min("centre").over(Window.partitionBy("doc_id")))
    )
    hub_edges = (
        hubs.selectExpr("0L AS scope", "centre AS a", "hub AS b")
        .filter("a <> b")
        .distinct()
    )
    roots = materialize_lookup(
        connected_components(hub_edges).selectExpr("node AS hub", "root")
    )
    labelled = materialize_coalesced(
        hubs.filter("centre = hub")
        .join(roots, "hub", "left")
        .selectExpr("doc_id", "coalesce(root, hub) AS root")
    )
    return _with_group_aggregate(
        labelled, "root", F.min("doc_id"), "component_id"
    ).drop("root")


def _merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the connected components after adding ``new_edges``."""
    new_edges, num_new_edges = materialize_with_count(new_edges)
    existing_edges = components.selectExpr("component_id AS centre", "doc_id")
    return (
        _label_components(existing_edges.union(new_edges))
        if num_new_edges
        else components
    )


def _find_candidate_leaves(leaves: DataFrame, percent: int) -> DataFrame:
    """Return the leaves that could match another leaf in their star, each with its ``gain``.

    ``gain`` is an upper bound on how much another leaf's shortfall drops when compared with this
    leaf instead of the centre. At best, each removed shingle shrinks the union and each added one
    grows the intersection. A shingle unique to one leaf of the star only grows the union.
    """
    unique_counts = (
        leaves.select("centre", "doc_id", F.explode("added").alias("shingle"))
        .groupBy("centre", "shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("centre", "doc_id")
        .agg(F.count("*").alias("private"))
    )
    num_unique = F.coalesce("private", F.lit(0))
    gain = percent * (F.col("removed") - num_unique) + 100 * (
        F.col("added") - num_unique
    )
    return (
        leaves.withColumn("added", F.size("added"))
        .join(unique_counts, ["centre", "doc_id"], "left")
        .filter(
            100 * (F.col("n_shingles") - num_unique) >= percent * F.col("n_shingles")
        )
        .select("centre", "doc_id", "bytes", "shortfall", gain.alias("gain"))
    )


def _find_unresolved_leaves(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return unmatched leaves whose shortfall some leaf's gain covers, and those target leaves.

    ``is_stray`` is true for unmatched leaves and false for targets. A document in both roles has
    two rows.
    """
    centres = leaves.selectExpr("centre", "centre AS doc_id").distinct()
    members = materialize_coalesced(
        leaves.unionByName(centres, allowMissingColumns=True)
        .join(components, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    component_stats = members.groupBy("centre", "component_id").agg(
        F.max(F.expr("doc_id = centre")).alias("is_home"),
        F.min("shortfall").alias("shortfall"),
        F.max("gain").alias("gain"),
        F.count("*").alias("uses"),
    )
    summary = F.struct(
        F.expr("max(if(is_home, component_id, NULL)) AS home"),
        F.expr("count_if(NOT is_home) AS stray_components"),
        F.expr("min(if(is_home, NULL, shortfall)) AS least_shortfall"),
        F.expr("max(gain) AS best_gain"),
    )
    star_stats = component_stats.groupBy(F.col("centre").alias("key")).agg(
        F.sum("uses").alias("uses"), summary.alias("value")
    )
    may_match = F.expr("component_id <> star.home AND shortfall <= star.best_gain")
    is_target = F.expr(
        "gain >= star.least_shortfall AND (component_id = star.home OR star.stray_components > 1)"
    )
    return materialize_coalesced(
        join_lookup(members, F.col("centre"), star_stats, "star")
        .filter("doc_id <> centre")
        .withColumn("is_stray", F.explode(F.lit([True, False])))
        .filter(F.when(F.col("is_stray"), may_match).otherwise(is_target))
        .select("centre", "doc_id", "component_id", "is_stray", "bytes")
    )


def _prune_unresolved(
    unresolved: DataFrame,
    components: DataFrame,
    compare_cells: Callable[[DataFrame], DataFrame],
    slice_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Find matches in linear-cost passes; return the still unresolved rows and the components.

    Passes continue while an exhaustive comparison would be expensive and each pass cuts its cost
    by at least a third.
    """

    def estimate_cost(rows: DataFrame) -> float:
        star_costs = rows.groupBy("centre").agg(
            _shuffle_bytes(slice_bytes).alias("bytes")
        )
        return star_costs.agg(F.sum("bytes")).first()[0] or 0

    input_bytes = (
        unresolved.select("doc_id", "bytes").distinct().agg(F.sum("bytes")).first()[0]
        or 0
    )
    if not input_bytes or estimate_cost(unresolved) <= _COPIES * input_bytes:
        return unresolved, components
    merged_stars = unresolved = _merge_connected_stars(unresolved, slice_bytes)
    previous_cost, seed = math.inf, 0
    while (
        _COPIES * input_bytes
        < (cost := estimate_cost(unresolved))
        <= previous_cost * 2 / 3
    ):
        components = _merge_components(
            components, compare_cells(_random_cells(unresolved, slice_bytes, seed))
        )
        unresolved = _exclude_largest_component_pairs(merged_stars, components)
        previous_cost = cost
        seed = seed + 1
    return unresolved, components


def _merge_connected_stars(unresolved: DataFrame, slice_bytes: int) -> DataFrame:
    """Merge stars that share documents under one ``centre``, with one row per document and role.

    A long chain of small stars is cheaper to process star by star, so it is left unmerged.
    """
    star_groups = _label_components(unresolved).selectExpr(
        "doc_id", "component_id AS family"
    )
    by_star = materialize_coalesced(unresolved.join(star_groups, "doc_id"))
    merged = by_star.withColumn("centre", F.col("family")).distinct()
    plans = materialize_coalesced(
        by_star.withColumn("pooled", F.lit(False)).union(
            merged.withColumn("pooled", F.lit(True))
        )
    )
    merge_decisions = (
        plans.groupBy("family", "pooled", "centre")
        .agg(F.count("*").alias("uses"), _shuffle_bytes(slice_bytes).alias("bytes"))
        .groupBy(F.col("family").alias("key"))
        .agg(
            F.sum("uses").alias("uses"),
            F.expr("sum(if(pooled, bytes, -bytes)) < 0 AS value"),
        )
    )
    selected = join_lookup(plans, F.col("family"), merge_decisions, "pays").filter(
        "pooled = pays"
    )
    return materialize_coalesced(selected.select(*unresolved.columns))


def _exclude_largest_component_pairs(
    unresolved: DataFrame, components: DataFrame
) -> DataFrame:
    """Split each star into two groups covering all pairs except those within its largest component.

    One group pairs the unmatched leaves outside that component with all target leaves. The other
    pairs the unmatched leaves inside it with the target leaves outside it.
    """
    members = materialize_coalesced(
        unresolved.drop("component_id")
        .join(components, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    largest_components = (
        members.groupBy("centre", "component_id")
        .agg(F.count("*").alias("uses"))
        .groupBy(F.col("centre").alias("key"))
        .agg(
            F.sum("uses").alias("uses"),
            F.expr("max((uses, component_id)).component_id AS value"),
        )
    )
    split_expr = """CASE
        WHEN is_stray THEN array(component_id = home)
        WHEN component_id = home THEN array(false)
        ELSE array(false, true) END"""
    return materialize_coalesced(
        join_lookup(members, F.col("centre"), largest_components, "home")
        .withColumn("half", F.explode(F.expr(split_expr)))
        .withColumn("centre", F.xxhash64("centre", "half"))
        .select(*unresolved.columns)
    )


def _slice_counts(slice_bytes: int) -> Column:
    """Return a per-star aggregate of the slice counts for unmatched and target leaves."""
    return F.struct(
        F.expr(f"ceil(sum(if(is_stray, bytes, 0)) / {slice_bytes}) AS stray"),
        F.expr(f"ceil(sum(if(is_stray, 0, bytes)) / {slice_bytes}) AS leaf"),
    )


def _shuffle_bytes(slice_bytes: int) -> Column:
    """Return a per-star aggregate of the total bytes in the cells built by ``_stray_cells``."""
    unmatched_bytes = F.expr("sum(if(is_stray, bytes, 0D))")
    target_bytes = F.expr("sum(if(is_stray, 0D, bytes))")
    return (
        unmatched_bytes * _slice_counts(slice_bytes)["leaf"]
        + target_bytes * _slice_counts(slice_bytes)["stray"]
    )


def _random_cells(unresolved: DataFrame, slice_bytes: int, seed: int) -> DataFrame:
    """Hash each document of a large star into one cell, to compare it with a random subset."""
    cell = F.expr(
        f"pmod(xxhash64(doc_id, {seed}), greatest(slices.stray, slices.leaf))"
    )
    return (
        _with_group_aggregate(
            unresolved, "centre", _slice_counts(slice_bytes), "slices"
        )
        .filter("slices.stray > 1 AND slices.leaf > 1")
        .withColumns({"stray_slice": cell, "leaf_slice": cell})
        .drop("slices", "bytes")
    )


def _stray_cells(unresolved: DataFrame, slice_bytes: int) -> DataFrame:
    """Replicate each star's rows over a grid of cells covering every (unmatched, target) pair."""

    def assign_slices(side: str, is_on_side: str) -> Column:
        own_slice = f"pmod(xxhash64(doc_id), slices.{side})"
        all_slices = f"sequence(0, slices.{side} - 1)"
        return F.expr(f"explode(if({is_on_side}, array({own_slice}), {all_slices}))")

    return (
        _with_group_aggregate(
            unresolved, "centre", _slice_counts(slice_bytes), "slices"
        )
        .filter("slices.stray > 0 AND slices.leaf > 0")
        .withColumn("stray_slice", assign_slices("stray", "is_stray"))
        .withColumn("leaf_slice", assign_slices("leaf", "NOT is_stray"))
        .drop("slices", "bytes")
    )


def _link_unmatched_leaves(
    cells: pa.RecordBatch, group_sizes: np.ndarray, width: int, percent: int
) -> pa.RecordBatch:
    edges = []
    for cell in map(cells.slice, group_offsets(group_sizes), group_sizes):
        is_unmatched, ids, texts = (
            column(cell, "is_stray"),
            column(cell, "doc_id"),
            cell["text"],
        )
        if is_unmatched.all() or not is_unmatched.any():
            continue
        shingle_sets = [
            shingles
            for rows in chunk_slices(texts)
            for shingles in minhash.shingle_sets(texts[rows], width)
        ]
        matches = minhash.link_strays(
            shingle_sets, column(cell, "component_id"), is_unmatched, percent
        )
        edges += [(ids[centre], ids[leaf]) for centre, leaf in matches]
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["centre", "doc_id"]
    )


def _with_group_aggregate(
    rows: DataFrame, key: str, agg_expr: Column, name: str
) -> DataFrame:
    """Add ``agg_expr`` per ``key`` like a window, without sending a large group to one task."""
    aggregates = (
        rows.groupBy(key).agg(F.count("*"), agg_expr).toDF("key", "uses", "value")
    )
    return join_lookup(rows, F.col(key), aggregates, name)
