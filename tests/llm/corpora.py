"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberline.llm import presets
from emberline.llm.queries import get_reference_sql
from emberline.sources.tables import create_literal_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of nonsense words, with little vocabulary overlap between seeds."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, words, 10)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    " One  ",
    "no\u00a0break\u2003space\x1cstays \u0085 inside\u00a0 words",
    "É é 世界 🔥 \x00 ▁marked <s> <0x41>",
    "line\r\nline\r\n\n\nline\nline\n \n \n",
    "it's  we'll 's\n'd a.b,c <|endoftext|> 12.5%",
    "x" * 3000,
    "é" * 700 + " " * 900,
]
# Exceeds the chunk size used for text processing.
LONG_TEXT = prose(0, 360_000)


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` are given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others that could collide with an operator's internal columns."""
    internal_names = (
        "key",
        "value",
        "uses",
        "_key",
        "_fields",
        "_digest",
        "_id",
        "count",
        "odd.name",
    )
    return df.withColumns({name: F.lit("extra") for name in (*names, *internal_names)})


def collect_sorted_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, sorted by the first column with nulls last."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def token_ids(texts: Sequence[str | None]) -> list[list[int]]:
    """Encode each text directly with the tokenizer, without chunking, and append the EOS ID."""
    tokenizer = Tokenizer.from_file(presets.get_default_vocabulary().path)
    inputs = [text or "" for text in texts]
    return [
        [*enc.ids, 0]
        for enc in tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
    ]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(get_reference_sql(name)).to_arrow_table()
