"""Store a corpus as a single stream of token ids in bit-packed files with random access.

A corpus folder contains the token files (see ``kernels.bit_files`` for the format) and a Parquet
``manifest`` table with each file's offset in the stream. The manifest is written last and readers
open only the files it lists, so output from failed tasks or jobs is never visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.kernels.folders import SharedFolder
from emberline.llm.frames import select_id_and_text
from emberline.llm.kernels.bit_files import BitFile, serialize_bit_file
from emberline.llm.kernels.encoder import Encoder
from emberline.llm.kernels.texts import (
    to_binary_array,
    chunk_batches,
    slices_within_limit,
)
from emberline.llm.vocabulary import Vocabulary
from emberline.session import materialize
from emberline.sources.files import Storage

FILE_TOKENS = 1 << 23
BLOCK_TOKENS = 1 << 15

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"
_TOKENS_PER_BATCH = 1 << 20
# Maximum documents per file, which keeps the index small when documents are very short.
_FILE_DOCUMENTS = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    file_tokens: int = FILE_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode documents in ascending ``doc_id`` order into a folder with no existing corpus.

    Ids use the minimum bit width for the vocabulary. Documents are range-partitioned and sorted.
    Each task writes its own files, rolling over after the document that reaches ``file_tokens``.

    A null or empty text encodes to just the end token. Rows with duplicate ids are all written,
    ordered by text, and null ids sort last. Other columns are ignored. Empty input gives an empty
    corpus.
    """
    spark = docs.sparkSession
    storage = Storage(spark)
    folder = storage.qualified(folder)
    if storage.is_committed(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    get_encoder = vocabulary.on_workers(spark)
    bit_width = vocabulary.id_bits()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = SharedFolder(folder)
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for file_index, (doc_ids, lengths, ids) in enumerate(
            _encode_files(batches, get_encoder(), file_tokens)
        ):
            name = f"part-{partition_id:06d}-{file_index:05d}-{uuid.uuid4().hex[:8]}.tokens"
            target.write(
                name, serialize_bit_file(doc_ids, lengths, ids, bit_width, block_tokens)
            )
            row = {
                "file": name,
                "start": offset,
                "n_tokens": len(ids),
                "n_documents": len(doc_ids),
            }
            yield pa.RecordBatch.from_pylist([row | {"part": partition_id}])
            offset += len(ids)

    sort_key = F.col("doc_id").asc_nulls_last()
    files = materialize(
        select_id_and_text(docs)
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
        .mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, part long")
    )
    # This unpartitioned window processes only one row per task.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        files.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select(
            "part",
            F.coalesce(F.sum("tokens").over(preceding_window), F.lit(0)).alias("shift"),
        )
    )
    manifest = files.join(partition_offsets, "part").withColumn(
        "start", F.expr("start + shift")
    )
    with storage.replacing(f"{folder}/manifest") as target:
        manifest.drop("part", "shift").write.parquet(target)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: ``file``, ``start`` (stream offset), ``n_tokens`` and ``n_documents``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _scan(read_manifest(spark, folder), folder, _read_document_batches, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as chunks of ``ids``, each with its ``start`` offset.

    Only the files and blocks that overlap the range are read.
    """
    overlap = F.least(F.expr("start + n_tokens"), F.lit(stop)) - F.greatest(
        "start", F.lit(start)
    )
    files = read_manifest(spark, folder).filter(overlap > 0)
    return _scan(
        files,
        folder,
        partial(_read_range_batches, start=start, stop=stop),
        "start long, ids binary",
    )


def _encode_files(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, file_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and token ids for each output file of a task."""
    doc_ids, documents, n_tokens = [], [], 0

    def build_file_arrays() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        lengths = np.array(list(map(len, documents)))
        return pa.array(doc_ids, pa.int64()), lengths, np.concatenate(documents)

    for chunk in chunk_batches(batches, "text"):
        ids, bounds = encoder.encode(chunk["text"])
        for doc_id, start, end in zip(chunk["doc_id"].to_pylist(), bounds, bounds[1:]):
            doc_ids.append(doc_id)
            documents.append(ids[start:end])
            n_tokens += end - start
            if n_tokens >= file_tokens or len(documents) >= _FILE_DOCUMENTS:
                yield build_file_arrays()
                doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield build_file_arrays()


def _scan(
    files: DataFrame,
    folder: str,
    read_file: Callable[[BitFile, int], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    spark = files.sparkSession
    folder = Storage(spark).qualified(folder)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = SharedFolder(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with source.storage.open_input_file(
                f"{source.root}/{row['file']}"
            ) as stream:
                yield from read_file(BitFile(stream), row["start"])

    # Each row represents a whole file, so Spark must not coalesce these small partitions.
    n_partitions = min(max(files.count(), 1), 8 * spark.sparkContext.defaultParallelism)
    return files.repartitionByRange(n_partitions, "start").mapInArrow(
        scan_partition, schema
    )


def _read_document_batches(file: BitFile, file_offset: int) -> Iterator[pa.RecordBatch]:
    for doc_slice in slices_within_limit(file.bounds, _TOKENS_PER_BATCH):
        bounds = file.bounds[doc_slice.start : doc_slice.stop + 1]
        ids = to_binary_array(
            file.read(bounds[0], bounds[-1]), bounds - bounds[0]
        ).cast(pa.binary())
        columns = [
            file.doc_ids[doc_slice],
            file_offset + bounds[:-1],
            np.diff(bounds),
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_range_batches(
    file: BitFile, file_offset: int, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    end = min(stop - file_offset, int(file.bounds[-1]))
    for batch_start in range(max(start - file_offset, 0), end, _TOKENS_PER_BATCH):
        ids = file.read(batch_start, min(batch_start + _TOKENS_PER_BATCH, end))
        yield pa.record_batch(
            {"start": [file_offset + batch_start], "ids": [ids.tobytes()]}
        )
