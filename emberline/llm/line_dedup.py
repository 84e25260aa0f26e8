"""Incremental, reversible deduplication of lines shared by many documents.

A ``LineIndex`` is a folder of three versioned tables. Each insert or delete adds a version:

- ``references``: a change log with +1 or -1 for each (line key, document) pair added or removed;
- ``counts``: the exact document count and the owner of each key affected by the change;
- ``filters``: one cuckoo filter per shard, containing that shard's common keys.

A key is added to its filter when its count reaches the threshold, and removed when deletes take it
below. Cleaning probes the filters map-side, so only potentially common lines are shuffled and
checked against the exact counts. Keys are identified by a 128-bit BLAKE2 digest.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.kernels.arrays import group_offsets
from emberline.llm.frames import (
    select_id_and_text,
    join_lookup,
    apply_text_kernel,
    cache_per_worker,
    materialize_coalesced,
    unique_column_name,
    sanitize_text,
    with_fields,
)
from emberline.llm.kernels import lines
from emberline.llm.kernels.cuckoo import (
    SLOT_BYTES,
    CuckooFilter,
    ShardedFilter,
    assign_shards,
)
from emberline.llm.kernels.texts import chunk_batches
from emberline.operators.grouping import map_groups
from emberline.operators.pruning import prefilter
from emberline.sources.files import Storage
from emberline.sources.versioned import AppendTable, SnapshotTable

# Maximum total size of broadcast filters. For shards that do not fit, every line is checked
# against the exact counts.
FILTER_BYTES = 64 << 20

# A filter that would exceed this load factor is rebuilt at a larger size from the exact counts.
_MAX_LOAD_FACTOR = 0.9

_REFERENCES_SCHEMA = "shard int, digest binary, doc_id long, change int"
_COUNTS_SCHEMA = (
    "shard int, digest binary, documents long, owner long, had long, revision int"
)
_FILTERS_SCHEMA = "shard int, keys long, slots binary"
_CLEANED_SCHEMA = """text string, n_lines long, n_dropped long,
    dropped_lines array<struct<number: int, line: string>>"""


@dataclass(frozen=True)
class LineRule:
    """Settings for line deduplication.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least
    ``min_chars`` code points is common once it appears in ``min_documents`` documents. A task holds
    one shard's common keys in memory, so size ``shards`` at one per million common keys.
    """

    min_chars: int = 20
    min_documents: int = 3
    shards: int = 4096

    def __post_init__(self) -> None:
        if self.min_documents < 1 or self.shards < 1:
            raise ValueError(f"Not a usable rule for lines: {self}")


class LineIndex:
    """An inverted index from lines to documents, stored in a ``folder`` all executors can access.

    The initial ``rule`` is persisted, and reopening with a different one raises an error. A change
    is committed only when its filters are written, so interrupted changes are safe to retry.
    Concurrent writers are not supported.

    A null text is treated as one empty line, and long texts and lines are not truncated. Rows with
    the same id form one document containing all of their lines. Rows with a null id are not indexed
    and have no lines removed. Empty input is a no-op.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: LineRule | None = None
    ) -> None:
        storage = Storage(spark)
        rule_path = f"{folder}/rule.json"
        if not storage.exists(rule_path):
            storage.write_text(rule_path, json.dumps(asdict(rule or LineRule())))
        self.spark = spark
        self.rule = LineRule(**json.loads(storage.read_text(rule_path)))
        if rule not in (None, self.rule):
            raise ValueError(f"The index in {folder} was made with {self.rule}")
        self._references = AppendTable(
            spark, f"{folder}/references", _REFERENCES_SCHEMA
        )
        self._counts = AppendTable(spark, f"{folder}/counts", _COUNTS_SCHEMA)
        self._filters = SnapshotTable(spark, f"{folder}/filters", _FILTERS_SCHEMA)

    def insert(self, docs: DataFrame) -> None:
        """Add the lines of ``docs`` to the index. Reinserting a document is a no-op."""
        version = self._filters.next_version()
        added = self._references_in(docs)
        if version:
            added = materialize_coalesced(added)
            added = added.join(
                self._held(added.select("doc_id"), version), added.columns, "anti"
            )
        self._apply(added.withColumn("change", F.lit(1)), version)

    def delete(self, docs: DataFrame) -> None:
        """Remove documents from the index by id, as if they had never been inserted.

        Only ``doc_id`` is read, and unknown ids are ignored.
        """
        version = self._filters.next_version()
        ids = docs.select(F.col("doc_id").cast("long"))
        self._apply(self._held(ids, version).withColumn("change", F.lit(-1)), version)

    def clean(self, docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
        """Remove lines with a common key from ``text``, except in the key's owner (the document
        with the largest id that contains it).

        All rows and other columns are preserved. Adds ``n_lines``, ``n_dropped`` and
        ``dropped_lines``, so ``restore_lines`` can undo the removal. ``docs`` need not be indexed.
        """
        version = self._filters.next_version()
        filters = self._broadcast_filters(version, filter_bytes)
        candidates = materialize_coalesced(self._references_in(docs, filters))
        digest_counts = candidates.groupBy("digest").agg(F.count("*").alias("uses"))
        common_keys = self._latest(self._counts.read(version), version).filter(
            self._is_common()
        )
        owners = digest_counts.join(
            common_keys.hint("merge"), "digest", "left"
        ).selectExpr("digest AS key", "uses", "owner AS value")
        id_col = unique_column_name(docs, "holder")
        digests_col = unique_column_name(docs, "unwanted")
        digests_to_drop = (
            join_lookup(candidates, F.col("digest"), owners, "owner")
            .filter("owner <> doc_id")
            .groupBy(F.col("doc_id").alias(id_col))
            .agg(F.collect_list("digest").alias(digests_col))
        )
        join_condition = F.col("doc_id").cast("long") == F.col(id_col)
        joined = docs.join(digests_to_drop.hint("shuffle_hash"), join_condition, "left")
        kernel = partial(lines.drop_lines, min_chars=self.rule.min_chars)
        cleaned = apply_text_kernel(
            kernel, _CLEANED_SCHEMA, sanitize_text(), F.col(digests_col)
        )
        return with_fields(joined, cleaned).drop(id_col, digests_col)

    def compact(self, folder: str, rule: LineRule | None = None) -> LineIndex:
        """Compact the index into a single version in a new ``folder``, without reading any text.

        The copy omits deleted documents, and its filters are sized for the currently common keys.
        Pass a different ``rule`` to change ``shards`` or ``min_documents``. The source index is not
        modified, and an interrupted compaction is safe to retry.
        """
        rule = rule or self.rule
        if rule.min_chars != self.rule.min_chars:
            raise ValueError(
                "Another min_chars needs the texts, so insert them into a new index"
            )
        compacted = LineIndex(self.spark, folder, rule)
        if compacted._filters.next_version():
            raise FileExistsError(f"{folder} already holds an index")

        def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                shards = pa.array(
                    assign_shards(batch["digest"], rule.shards), pa.int32()
                )
                yield batch.set_column(0, "shard", shards)

        active_refs = self._standing(
            self._references.read(self._filters.next_version())
        )
        if rule.shards != self.rule.shards:
            active_refs = active_refs.mapInArrow(reshard, active_refs.schema)
        compacted._apply(active_refs.withColumn("change", F.lit(1)), 0)
        return compacted

    def counts(self) -> DataFrame:
        """Return the ``digest``, ``documents`` count and ``owner`` of each indexed key."""
        version = self._filters.next_version()
        latest = self._latest(self._counts.read(version), version)
        return latest.filter("documents > 0").select("digest", "documents", "owner")

    def filters(self) -> DataFrame:
        """Return the ``keys`` count and ``slots`` of each ``shard`` that has had a common key."""
        return self._filters.read()

    def _is_common(self, count_col: str = "documents") -> str:
        return f"{count_col} >= {self.rule.min_documents}"

    def _references_in(
        self, docs: DataFrame, filters: Callable[[], ShardedFilter] | None = None
    ) -> DataFrame:
        """Return each document's distinct keys, limited to possible ``filters`` hits if given."""
        rule = self.rule
        valid_docs = select_id_and_text(docs).dropna(subset="doc_id")

        def extract_refs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches, "text"):
                indices, digests = lines.distinct_references(
                    chunk["text"], rule.min_chars
                )
                columns = (
                    assign_shards(digests, rule.shards),
                    digests,
                    chunk["doc_id"].take(indices),
                )
                refs = pa.record_batch(list(columns), ["shard", "digest", "doc_id"])
                yield refs.filter(filters().may_hold(digests)) if filters else refs

        return valid_docs.mapInArrow(
            extract_refs, "shard int, digest binary, doc_id long"
        ).distinct()

    def _held(self, keys: DataFrame, before_version: int) -> DataFrame:
        """Return references active before a version for the document ids or digests in ``keys``."""
        candidates = self._standing(
            prefilter(self._references.read(before_version), keys)
        )
        return candidates.join(keys.distinct(), keys.columns, "left_semi").select(
            *candidates.columns
        )

    @staticmethod
    def _standing(references: DataFrame) -> DataFrame:
        """Return the active references, i.e. those not cancelled by a delete."""
        totals = references.groupBy("shard", "digest", "doc_id").agg(
            F.sum("change").alias("held")
        )
        return totals.filter("held > 0").drop("held")

    @staticmethod
    def _latest(counts: DataFrame, num_versions: int) -> DataFrame:
        """Return the latest row per key from ``counts``, which spans ``num_versions`` versions."""
        if num_versions <= 1:
            return counts
        latest_values = (
            F.max_by(name, "revision").alias(name) for name in ("documents", "owner")
        )
        return counts.groupBy("shard", "digest").agg(*latest_values)

    def _apply(self, changes: DataFrame, version: int) -> None:
        self._references.write(
            changes.select("shard", "digest", "doc_id", "change"), version
        )
        self._counts.write(self._recount(version), version)
        self._filters.write(self._refilter(version), version)

    def _recount(self, version: int) -> DataFrame:
        """Compute the new count and owner of each key whose references changed in ``version``."""
        deltas = (
            self._references.only(version)
            .groupBy("shard", "digest")
            .agg(
                F.sum("change").alias("step"),
                F.expr("max(if(change > 0, doc_id, NULL)) AS owner"),
                F.expr("max(if(change < 0, doc_id, NULL)) AS gone"),
            )
        )
        columns = (
            "shard",
            "digest",
            "had + step documents",
            "owner",
            "had",
            f"{version} revision",
        )
        if not version:
            return deltas.withColumn("had", F.lit(0).cast("long")).selectExpr(*columns)
        deltas = materialize_coalesced(deltas)
        stored = self._latest(
            prefilter(self._counts.read(version), deltas.select("digest")), version
        )
        previous = stored.selectExpr("digest", "documents AS had", "owner AS old_owner")
        deltas = materialize_coalesced(
            deltas.join(previous.hint("merge"), "digest", "left").fillna(0, "had")
        )
        # Only keys whose owner was deleted need their remaining references scanned.
        orphaned_keys = deltas.filter("gone = old_owner AND had + step > 0").select(
            "digest"
        )
        remaining_refs = self._held(orphaned_keys, version + 1)
        new_owners = remaining_refs.groupBy("digest").agg(F.max("doc_id").alias("heir"))
        owner = F.expr("if(gone = old_owner, heir, greatest(owner, old_owner))")
        updated = deltas.join(new_owners.hint("merge"), "digest", "left").withColumn(
            "owner", owner
        )
        return updated.selectExpr(*columns)

    def _refilter(self, version: int) -> DataFrame:
        """Return the filters updated for the keys that crossed the threshold in ``version``."""
        is_common = self._is_common()
        was_common = self._is_common("had")
        changed_keys = self._counts.only(version).filter(
            f"({is_common}) <> ({was_common})"
        )
        updates = changed_keys.selectExpr(
            "shard", "digest", f"if({is_common}, 1L, -1L) AS keys"
        )
        rows = updates.unionByName(
            self._filters.read(version), allowMissingColumns=True
        )
        if version:
            max_keys = f"{_MAX_LOAD_FACTOR} * nvl(max(len(slots)), 0) / {SLOT_BYTES}"
            shard_loads = rows.groupBy("shard").agg(
                F.expr(f"bool_or(digest IS NULL) AND sum(keys) > {max_keys} AS is_full")
            )
            full_shards = [row.shard for row in shard_loads.filter("is_full").collect()]
            if full_shards:
                counts = self._counts.read(version + 1).filter(
                    F.col("shard").isin(full_shards)
                )
                common_keys = self._latest(counts, version + 1).filter(is_common)
                rows = rows.filter(~F.col("shard").isin(full_shards)).unionByName(
                    common_keys.selectExpr("shard", "digest", "1L AS keys"),
                    allowMissingColumns=True,
                )
        return map_groups(rows, ["shard"], _update_filters, _FILTERS_SCHEMA)

    def _broadcast_filters(
        self, version: int, max_bytes: int
    ) -> Callable[[], ShardedFilter]:
        filters = self._filters.read(version)
        sizes = sorted(filters.selectExpr("shard", "nvl(len(slots), 0)").collect())
        num_included = int(
            np.searchsorted(np.cumsum([size for _, size in sizes]), max_bytes, "right")
        )
        cutoff_shard = (
            sizes[num_included].shard if num_included < len(sizes) else self.rule.shards
        )
        rows = filters.selectExpr(
            "shard", f"if(shard < {cutoff_shard}, slots, NULL)"
        ).collect()
        slots_by_shard = {shard: slots and bytes(slots) for shard, slots in rows}
        return cache_per_worker(
            self.spark, ShardedFilter.of, slots_by_shard, self.rule.shards
        )


def _update_filters(rows: pa.RecordBatch, group_sizes: np.ndarray) -> pa.RecordBatch:
    """Apply digest inserts (+1) and deletes (-1) to each shard's filter, creating it if needed.

    A filter that overflows gets null slots and matches every key until the next change rebuilds it.
    """
    updated = []
    for shard in map(rows.slice, group_offsets(group_sizes), group_sizes):
        shard = shard.sort_by("digest")
        deltas, is_update = shard["keys"].to_numpy(), np.asarray(
            shard["digest"].is_valid()
        )
        inserts, deletes = (
            shard["digest"].filter(is_update & (deltas == sign)) for sign in (1, -1)
        )
        slots = shard["slots"][-1].as_py()
        if is_update.all() or deltas.sum() == len(inserts):
            slots = CuckooFilter.of(inserts).to_bytes()
        elif slots and is_update.any():
            cuckoo = CuckooFilter(slots)
            cuckoo.remove(deletes)
            slots = cuckoo.to_bytes() if cuckoo.insert(inserts) else None
        updated.append(
            {"shard": shard["shard"][0].as_py(), "keys": deltas.sum(), "slots": slots}
        )
    return pa.RecordBatch.from_pylist(
        updated, rows.select(["shard", "keys", "slots"]).schema
    )


def drop_common_lines(
    docs: DataFrame, folder: str, rule: LineRule | None = None
) -> DataFrame:
    """Insert ``docs`` into the index in ``folder`` (created if needed) and return them cleaned."""
    index = LineIndex(docs.sparkSession, folder, rule)
    index.insert(docs)
    return index.clean(docs)


def restore_lines(cleaned: DataFrame) -> DataFrame:
    """Undo ``LineIndex.clean``, so that the texts can be cleaned again after a delete.

    A text that was null is restored as an empty string.
    """
    inputs = sanitize_text(), F.col("n_lines"), F.col("dropped_lines")
    restored = with_fields(
        cleaned, apply_text_kernel(lines.put_back_lines, "text string", *inputs)
    )
    return restored.drop("n_lines", "n_dropped", "dropped_lines")
