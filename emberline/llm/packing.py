"""Pack documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.llm.frames import select_id_and_text
from emberline.llm.kernels.encoder import Encoder
from emberline.llm.kernels.texts import chunk_batches
from emberline.llm.kernels.windows import Piece, SumOfSquaresPacker, fill_gaps
from emberline.llm.vocabulary import Vocabulary
from emberline.session import broadcast_if_small, materialize

SEQUENCE_TOKENS = 1024
STREAM_DOCUMENTS = 2048

_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "sequence_tokens",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_TOKENS_PER_BATCH = 1 << 21
_STREAMS_PER_TASK = 32


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    stream_documents: int = STREAM_DOCUMENTS,
    top_up: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most ``capacity`` tokens.

    Documents are hash-partitioned into streams of about ``stream_documents``, which also shuffles
    the corpus. Each stream uses online sum-of-squares bin packing. A long document first fills
    whole sequences, then its remainder is packed. With ``top_up``, sequences still open at the end
    of a stream are filled by splitting the emptiest ones, so only one stays partially filled.
    Without it, documents that fit in a sequence are never split. The result is independent of the
    input partitioning, so a retried task produces the same sequences.

    Returns one row per piece: its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` (unique, not consecutive), its ``offset`` within that
    sequence's ``sequence_tokens``, and its token ``ids``. A null or empty text encodes to just the
    end-of-document token. Duplicate rows and rows with a null id are packed like any other. Other
    columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1 or stream_documents < 1:
        raise ValueError("capacity and stream_documents must be positive")
    get_encoder = vocabulary.on_workers(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream, group in groupby(
            _encode_documents(batches, get_encoder()), key=itemgetter(0)
        ):
            documents = map(itemgetter(1), group)
            rows = _rows(stream, _pack_windows(documents, capacity, top_up))
            while batch := list(islice(rows, _TOKENS_PER_BATCH // capacity + 1)):
                yield pa.record_batch(list(zip(*batch)), _PIECE_SCHEMA)

    numbered_docs, num_rows = _number_duplicates(
        select_id_and_text(docs), stream_documents
    )
    num_streams = num_rows // stream_documents + 1
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(num_streams, shuffle_partitions), num_streams // _STREAMS_PER_TASK
    )
    row_hash = F.xxhash64(
        F.lit(seed), "doc_id", "copy", F.when(F.isnotnull("copy"), F.col("text"))
    )
    return (
        numbered_docs.withColumns(
            {"draw": row_hash, "stream": F.pmod(row_hash, F.lit(num_streams))}
        )
        .repartitionById(num_partitions, (F.col("stream") % num_partitions).cast("int"))
        .sortWithinPartitions("stream", "draw", "doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def padded_length(num_tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Return a sequence's stored length: ``num_tokens`` if a power of two, else ``capacity``."""
    return (
        F.when(F.bit_count(num_tokens) == 1, num_tokens)
        .otherwise(capacity)
        .cast("long")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``offsets``, padded ``ids``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    num_bytes = 4 * padded_length(F.col("n_tokens"), capacity).cast("int")
    padded_ids = F.rpad(token_ids, num_bytes, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _number_duplicates(docs: DataFrame, batch_size: int) -> tuple[DataFrame, int]:
    """Add a ``copy`` number to distinguish rows with the same id, and also return the row count.

    Identical rows are aggregated, then exploded again across tasks in batches of ``batch_size``.
    """
    id_counts = docs.groupBy("doc_id").count()
    num_rows, num_duplicate_ids = id_counts.selectExpr(
        "nvl(sum(count), 0)", "count_if(count > 1)"
    ).first()
    unnumbered = docs.withColumn("copy", F.lit(None).cast("long"))
    if not num_duplicate_ids:
        return unnumbered, num_rows
    duplicate_ids = materialize(
        id_counts.where("count > 1").selectExpr("doc_id AS shared_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, num_duplicate_ids)
    join_condition = F.expr("doc_id <=> shared_id")
    numbered = (
        docs.join(duplicate_ids, join_condition, "left_semi")
        .groupBy("doc_id", "text")
        .count()
        .selectExpr("*", f"explode(sequence(0L, count - 1, {batch_size})) AS first")
        .repartition("doc_id", "text", "first")
        .selectExpr(
            *docs.columns,
            f"explode(sequence(first, least(first + {batch_size}, count) - 1))",
        )
    )
    return (
        unnumbered.join(duplicate_ids, join_condition, "left_anti").union(numbered),
        num_rows,
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int, Piece]]:
    for chunk in chunk_batches(batches, "text"):
        ids, offsets = encoder.encode(chunk["text"])
        keys = chunk["stream"].to_pylist(), chunk["doc_id"].to_pylist()
        for stream, doc_id, start, end in zip(
            *keys, offsets.tolist(), offsets[1:].tolist()
        ):
            yield stream, Piece(doc_id, end - start, 0, ids[start:end])


def _pack_windows(
    documents: Iterable[Piece], capacity: int, top_up: bool
) -> Iterator[list[Piece]]:
    """Pack one stream's documents into windows of at most ``capacity`` tokens."""
    packer = SumOfSquaresPacker(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            full_piece, piece = piece.cut(capacity)
            yield [full_piece]
        # Copy the ids so that the slice does not keep the whole encoded chunk in memory.
        if window := packer.place(piece._replace(ids=piece.ids.copy())):
            yield window
    yield from fill_gaps(packer.close(), capacity) if top_up else packer.close()


def _rows(stream: int, windows: Iterable[list[Piece]]) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, stream << 32):
        offset = 0
        num_tokens = sum(len(piece.ids) for piece in window)
        for doc_id, doc_tokens, start, ids in window:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, num_tokens, ids.tobytes()
            offset += len(ids)
