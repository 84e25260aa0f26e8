"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Wrapper inference uses every page without shuffling any. Pages with the same shape are aggregated
map-side. Each host's distinct shapes are then aligned across several tasks, and the resulting
partial wrappers are merged. For extraction, one shuffle co-locates pages with their host's wrapper
in groups that each deserialize it once. Large hosts are salted into many such groups.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from emberline.llm.frames import sanitize_text
from emberline.llm.kernels.articles import main_text
from emberline.llm.kernels.texts import chunk_batches
from emberline.llm.kernels.wrappers import (
    Node,
    merge_same_shape,
    generalise,
    page_expression,
    prune,
)
from emberline.operators.grouping import extend_schema
from emberline.session import materialize

# Number of salt buckets used to spread one host's shapes across tasks.
SALT_BUCKETS = 32
# Approximate pages per wrapper replica for a salted host, and maximum number of hosts to salt.
GROUP_PAGES = 256
_MAX_SALTED_HOSTS = 200_000

_PARTIAL_WRAPPER_SCHEMA = "host string, shape long, wrapper string"
_ROWS_PER_BATCH = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host``, with its ``pages`` count and its ``expression`` form.

    The result does not depend on the order or the partitioning of the pages.
    """
    host_pages = pages.select(
        _url_host().alias("host"), sanitize_text("html").alias("html")
    )
    shapes = host_pages.mapInArrow(_aggregate_by_shape, _PARTIAL_WRAPPER_SCHEMA)
    salted = _merge_partial_wrappers(
        shapes.withColumn("salt", F.pmod("shape", F.lit(SALT_BUCKETS)))
    )
    merged = _merge_partial_wrappers(
        salted.select("host", "shape", "wrapper", F.lit(0).alias("salt"))
    )
    return merged.select("host", "pages", "wrapper", "expression")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's article as ``text``, one block per line, and its length as ``n_chars``.

    The article is the part of the wrapper whose slots hold the most variable text. Template text,
    link lists, and elements marked as menus, ads, comments or similar are excluded. ``wrappers``
    may come from an earlier crawl; by default they are inferred from ``pages``.

    Pages or subtrees that match no wrapper fall back to their own markup. Null or empty HTML yields
    empty text. Pages without a host in their URL share one wrapper. Duplicate rows get the same
    text, and empty input returns an empty result. Page length and nesting depth are unlimited.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    observation = Observation()
    host_wrappers = materialize(
        wrappers.drop("expression").observe(observation, F.sum("pages").alias("pages"))
    )
    is_large = F.col("pages") > max(
        GROUP_PAGES, (observation.get["pages"] or 0) // _MAX_SALTED_HOSTS
    )
    num_salts = F.when(is_large, F.ceil(F.col("pages") / GROUP_PAGES)).otherwise(1)
    replicas = host_wrappers.select(
        "host", F.explode(F.sequence(F.lit(0), num_salts - 1)), "wrapper"
    )
    salted_hosts = (
        host_wrappers.filter(is_large).groupBy(F.xxhash64("host")).agg(F.min(num_salts))
    )

    # Rename input columns by position to avoid collisions with internal columns.
    pages = pages.drop("text")
    input_cols = {
        f"c{i}": pages[f"`{name.replace('`', '``')}`"]
        for i, name in enumerate(pages.columns)
    }
    aliased = pages.select(
        *(column.alias(name) for name, column in input_cols.items()),
        _url_host().alias("host"),
    )
    hash_cols = (
        name for name, dtype in aliased.dtypes if dtype in ("string", "int", "bigint")
    )
    extract = partial(
        _extract, html=[name.lower() for name in pages.columns].index("html")
    )
    return (
        aliased.join(
            F.broadcast(salted_hosts.toDF("tag", "salts")),
            F.expr("tag = xxhash64(host)"),
            "left",
        )
        .select(
            *input_cols,
            "host",
            F.nvl(F.pmod(F.xxhash64(*hash_cols), "salts"), F.lit(0)).alias("salt"),
        )
        .unionByName(replicas.toDF("host", "salt", "wrapper"), allowMissingColumns=True)
        .repartition("host", "salt")
        .sortWithinPartitions("host", "salt", F.isnull("wrapper"))
        .mapInArrow(extract, extend_schema(aliased.drop("host"), "text string"))
        .toDF(*pages.columns, "text")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _url_host() -> Column:
    return F.lower(F.regexp_extract(sanitize_text("url"), "://([^/?#]*)", 1))


def _aggregate_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "html"):
        by_shape: dict[tuple[str, int], Node] = {}
        for host, html in zip(*chunk.to_pydict().values()):
            page = page_expression(html)
            key = host, xxhash.xxh3_64_intdigest(page.shape().encode()) >> 1
            if by_shape.setdefault(key, page) is not page:
                merge_same_shape(by_shape[key], page)
        yield pa.RecordBatch.from_pylist(
            [_wrapper_row(*key, page) for key, page in by_shape.items()]
        )


def _merge_partial_wrappers(partial_wrappers: DataFrame) -> DataFrame:
    """Merge rows into one wrapper per ``host`` and ``salt``, emitting the salt as ``shape``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for chunk in chunk_batches(batches, "wrapper")
            for row in chunk.to_pylist()
        )
        output_rows = []
        for key, rows in groupby(input_rows, itemgetter("host", "salt")):
            shapes = (
                _merge_same_shape(group)
                for _, group in groupby(rows, itemgetter("shape"))
            )
            wrapper = next(shapes)
            for shape in shapes:
                generalise(wrapper, shape)
                prune(wrapper)
            summary = {"pages": wrapper.pages, "expression": wrapper.expression()}
            output_rows.append(_wrapper_row(*key, wrapper) | summary)
            if len(output_rows) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(output_rows)
                output_rows = []
        if output_rows:
            yield pa.RecordBatch.from_pylist(output_rows)

    sorted_wrappers = partial_wrappers.repartition("host", "salt").sortWithinPartitions(
        "host", "salt", "shape"
    )
    return sorted_wrappers.mapInArrow(
        merge_partition, f"{_PARTIAL_WRAPPER_SCHEMA}, pages long, expression string"
    )


def _merge_same_shape(rows: Iterable[dict]) -> Node:
    nodes = (Node.from_rows(json.loads(row["wrapper"])) for row in rows)
    merged = next(nodes)
    for node in nodes:
        merge_same_shape(merged, node)
    return merged


def _wrapper_row(host: str, shape: int, wrapper: Node) -> dict:
    serialized = json.dumps(wrapper.to_rows(), separators=(",", ":"))
    return {"host": host, "shape": shape, "wrapper": serialized}


def _extract(batches: Iterator[pa.RecordBatch], html: int) -> Iterator[pa.RecordBatch]:
    """Append ``text`` to each page row. A host's wrapper row, if any, must precede its pages."""
    wrapper_by_host = {}
    for chunk in chunk_batches(batches, html):
        texts, columns = [], (
            chunk["host"],
            chunk["wrapper"],
            chunk[html].cast(pa.large_binary()),
        )
        for host, wrapper, page in zip(*(column.to_pylist() for column in columns)):
            if wrapper:
                wrapper_by_host = {host: Node.from_rows(json.loads(wrapper))}
            else:
                texts.append(
                    main_text(
                        str(page or b"", errors="replace"), wrapper_by_host.get(host)
                    )
                )
        pages = chunk.filter(chunk["wrapper"].is_null()).drop_columns(
            ["host", "salt", "wrapper"]
        )
        yield pages.append_column("text", pa.array(texts, pa.string()))
