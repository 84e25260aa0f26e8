"""Tokenizer configuration for encoding documents as token ids."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from emberline.llm.frames import cache_per_worker
from emberline.llm.kernels.encoder import Encoder


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON file and its encoding options. Only the driver needs the file.

    ``end_id`` is appended to every document. With ``specials_as_text``, special token strings in
    the input are encoded as ordinary text rather than as special tokens.
    """

    path: str
    end_id: int = 0
    specials_as_text: bool = False

    def id_bits(self) -> int:
        """Return the minimum number of bits needed to store any token id."""
        max_id = max(Tokenizer.from_file(self.path).get_vocab().values())
        return max(max_id, self.end_id, 1).bit_length()

    def on_workers(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a function that tasks call to get their worker's cached encoder."""
        tokenizer_json = Path(self.path).read_text(encoding="utf-8")
        return cache_per_worker(
            spark, Encoder, tokenizer_json, self.end_id, self.specials_as_text
        )
