"""SentencePiece encoding with distinct sampled segmentations, and decoding.

Training on varied segmentations of the same text makes a model more robust (Kudo, "Subword
regularization", 2018). Texts are not normalised, so every sample decodes losslessly.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import (
    apply_text_kernel,
    cache_per_worker,
    sanitize_text,
    with_fields,
)
from emberline.llm.kernels.gumbel_search import sample_long_text, sample_paths
from emberline.llm.kernels.lattice import Lattice, PieceModel
from emberline.llm.kernels.texts import byte_lengths

SAMPLES = 3
ALPHA = 0.5

# A lattice uses over 100 bytes of memory per byte of text.
_CHUNK_BYTES = 1 << 20
_SAMPLE_SCHEMA = {
    "sample_rank": "int",
    "ids": "binary",
    "log_prob": "double",
    "log_inclusion": "double",
}


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    n_samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Explode each row into ``n_samples`` segmentations of its text, sampled without replacement.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to ``alpha``. Adds ``sample_rank`` (zero-based sampling order), ``ids``, ``n_pieces``,
    ``log_prob`` and ``log_inclusion`` (log inclusion probability). Sampling depends only on
    ``seed``, ``doc_id`` and the text, so it is deterministic for duplicate rows, null ids and task
    retries. With ``verify``, ``round_trip`` indicates whether each sample decodes to its text.

    A text with fewer segmentations returns all of them, each with inclusion probability 1. A null
    or empty text has one segmentation with no ids. Very long texts are searched in segments, split
    at positions that no piece spans, which preserves the distribution. Empty input gives empty
    output. No shuffle is needed.
    """
    if n_samples < 1 or not 0 <= alpha <= 100:
        raise ValueError("samples must be positive, and alpha between 0 and 100")
    get_model = cache_per_worker(
        docs.sparkSession, PieceModel, Path(model_path).read_bytes()
    )
    output_types = _SAMPLE_SCHEMA | ({"round_trip": "boolean"} if verify else {})

    def kernel(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        keys = keys.to_numpy().view(np.uint64)
        # A text that exceeds the chunk size is always the only one in its chunk.
        if byte_lengths(texts).max() > _CHUNK_BYTES:
            segment_bytes = _CHUNK_BYTES // (n_samples + 1) + 1
            paths = sample_long_text(
                get_model(), texts, keys, alpha, n_samples, segment_bytes
            )
        else:
            paths = sample_paths(Lattice(get_model(), texts, alpha), keys, n_samples)
        text_indices, *values = paths
        if verify:
            values.append(
                pc.equal(
                    get_model().spell(paths.ids),
                    get_model().prefixed(texts).take(text_indices),
                )
            )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return [
            pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(values, [*output_types])
            )
        ]

    sample_fields = ", ".join(
        f"{name}: {dtype}" for name, dtype in output_types.items()
    )
    key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    schema = f"samples array<struct<{sample_fields}>>"
    result = apply_text_kernel(
        kernel, schema, sanitize_text(), key, chunk_bytes=_CHUNK_BYTES
    )
    sampled = with_fields(docs, F.explode_outer(result["samples"]))
    return sampled.withColumn("n_pieces", F.expr("octet_length(ids) DIV 4"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    Null ids decode to an empty string. Control ids, out-of-vocabulary ids and a truncated trailing
    id are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    proto = Path(model_path).read_bytes()
    get_model = cache_per_worker(encoded.sparkSession, PieceModel, proto)
    ids = F.expr("coalesce(substring(ids, 1, octet_length(ids) & -4), X'')")
    decoded_bytes = apply_text_kernel(
        lambda batch: [get_model().spell(batch)], "bytes binary", ids
    )["bytes"]
    text = F.col("decoded")
    prefix = PieceModel(proto).prefix
    stripped = F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)
    with_prefix = encoded.withColumn(
        "decoded", F.make_valid_utf8(decoded_bytes.cast("string"))
    )
    return with_prefix.withColumn("decoded", stripped)
