"""Test that packed sequences and token files contain exactly the tokenizer's output IDs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, chain
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from pyspark.sql import functions as F

from emberline.llm import presets
from emberline.llm.kernels.bit_files import BitFile, pack_bits, unpack_bits
from emberline.llm.kernels.encoder import Encoder
from emberline.llm.kernels.windows import Piece, SumOfSquaresPacker
from emberline.llm.packing import assemble_sequences, pack_documents
from emberline.llm.token_files import (
    read_manifest,
    read_token_files,
    read_token_range,
    write_token_files,
)
from emberline.llm.vocabulary import tokenizer_file
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_sorted_dicts,
    token_ids,
    unpack_token_ids,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab1.,'sé世  \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u205f\u3000",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_encoding_matches_tokenizer(name, specials_as_text):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = specials_as_text
    encoder = Encoder(tokenizer.to_str(), 7, specials_as_text)

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_unicode_character_encoding_matches_tokenizer():
    chars = [c for c in map(chr, range(0x20000)) if category(c) not in ("Cs", "Co")]
    texts = [" a".join(chars)]
    encoder = Encoder(
        Path(presets.get_default_vocabulary().path).read_text(encoding="utf-8"), 0
    )
    assert encoder.encode(pa.array(texts))[0].tolist() == list(chain(*token_ids(texts)))


def test_piece_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(12)

    def compute_placement_cost(level: int, size: int) -> int:
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return int((counts[1:-1] ** 2).sum())

    for size in rng.choices(range(1, 13), k=500):
        levels = [0, *(level for level in range(1, 13 - size) if packer.counts[level])]
        expected_level = min(
            levels, key=lambda level: (compute_placement_cost(level, size), -level)
        )
        assert packer.best_level(size) == expected_level
        packer.place(Piece(0, size, 0, np.zeros(size)))


def sequence_lengths(pieces: list[dict], texts: list) -> list[int]:
    """Assert that pieces cover each document and sequence exactly; return the sequence lengths."""
    ids_by_document = defaultdict(list)
    length_by_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(ids_by_document[piece["doc_id"]])
        assert 4 * piece["length"] == len(piece["ids"]) > 0
        ids_by_document[piece["doc_id"]] += unpack_token_ids(piece["ids"])
    assert ids_by_document == dict(enumerate(token_ids(texts)))
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["doc_tokens"] == len(ids_by_document[piece["doc_id"]])
        assert piece["offset"] == length_by_sequence[piece["sequence_id"]]
        length_by_sequence[piece["sequence_id"]] += piece["length"]
    assert all(
        piece["sequence_tokens"] == length_by_sequence[piece["sequence_id"]]
        for piece in pieces
    )
    return list(length_by_sequence.values())


def test_packing_preserves_ids_with_at_most_one_partial_sequence_per_stream(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *(prose(seed, 1 + seed * 7 % 500) for seed in range(200)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "stream", "draw", "ids")
    pieces_df = pack_documents(
        docs_df, presets.get_default_vocabulary(), stream_documents=100
    )
    lengths = sequence_lengths(collect_sorted_dicts(pieces_df), texts)
    assert max(lengths) == 1024
    assert sum(length < 1024 for length in lengths) <= 3


def test_short_documents_are_not_split_when_top_up_is_disabled(spark):
    texts = [prose(seed, 1 + seed % 14) for seed in range(1500)]
    docs_df = documents(spark, texts)
    pieces = collect_sorted_dicts(
        pack_documents(
            docs_df, presets.get_default_vocabulary(), capacity=64, top_up=False
        )
    )
    lengths = sequence_lengths(pieces, texts)
    assert len(pieces) == len(texts)
    assert sum(lengths) > 0.97 * 64 * len(lengths)
    repacked_df = pack_documents(
        docs_df.repartition(7),
        presets.get_default_vocabulary(),
        capacity=64,
        top_up=False,
    )
    assert collect_sorted_dicts(repacked_df) == pieces


@pytest.mark.parametrize(("rows", "stored"), [(0, None), (3, 8), (4, 4)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, rows, stored):
    # Duplicate rows and rows with a null ID or text each contribute an end token.
    docs_df = documents(spark, [None] * rows, ids=[1, 1, None, None])
    pieces_df = pack_documents(
        docs_df, replace(presets.get_default_vocabulary(), end_id=5), capacity=8
    )
    sequences = [
        unpack_token_ids(row.ids)
        for row in assemble_sequences(pieces_df, 8, pad_id=9).collect()
    ]
    assert sequences == ([[5] * rows + [9] * (stored - rows)] if rows else [])


@pytest.mark.parametrize("bits", range(1, 33))
def test_packed_ids_use_exact_bit_width(bits):
    ids = np.r_[2**bits - 1, np.random.default_rng(bits).integers(2**bits, size=42)]
    packed_int = sum(value << bits * i for i, value in enumerate(ids.tolist()))
    assert pack_bits(ids, bits) == packed_int.to_bytes(6 * bits, "little")
    assert unpack_bits(pack_bits(ids, bits), bits)[:43].tolist() == ids.tolist()
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([2**bits]), bits)


def test_token_files_round_trip_with_full_and_range_reads(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *map(prose, range(60)),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(-5, len(texts) - 8), 900, 900, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts[::-1], ids[::-1]), "start", "part"
    )
    folder = str(tmp_path / "corpus")
    expected = token_ids(texts)
    write_token_files(
        docs_df,
        folder,
        presets.get_default_vocabulary(),
        file_tokens=2000,
        block_tokens=500,
    )

    starts = accumulate(map(len, expected), initial=0)
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in rows] == [
        (doc_id, start, len(tokens), tokens)
        for doc_id, start, tokens in zip(ids, starts, expected)
    ]
    stream = list(chain.from_iterable(expected))
    for start, stop in [
        (0, 1),
        (499, 4321),
        (77, 77),
        (len(stream) - 9000, len(stream) + 5),
    ]:
        chunks = collect_sorted_dicts(read_token_range(spark, folder, start, stop))
        assert (
            unpack_token_ids(b"".join(chunk["ids"] for chunk in chunks))
            == stream[start:stop]
        )

    files = list(Path(folder).glob("*.tokens"))
    assert len(files) == read_manifest(spark, folder).count() > 4
    assert sum(file.stat().st_size for file in files) < 2.05 * len(stream)
    with pytest.raises(ValueError, match="complete"):
        BitFile(pa.BufferReader(files[0].read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, folder, presets.get_default_vocabulary())


def test_token_files_handle_17_bit_ids_and_empty_input(spark, tmp_path):
    wide_vocab = replace(presets.get_default_vocabulary(), end_id=2**16)
    assert (presets.get_default_vocabulary().id_bits(), wide_vocab.id_bits()) == (
        16,
        17,
    )
    for name, texts in {"wide": [""], "empty": []}.items():
        write_token_files(documents(spark, texts), str(tmp_path / name), wide_vocab)
        rows = read_token_files(spark, str(tmp_path / name)).collect()
        assert [unpack_token_ids(row.ids) for row in rows] == [[2**16]] * len(texts)


def test_duplicate_rows_are_distributed_across_streams(spark):
    docs_df = documents(
        spark, [prose(1, 5)] * 600 + ["other", "single"], [7] * 601 + [8]
    )
    pieces_df = pack_documents(
        docs_df, presets.get_default_vocabulary(), stream_documents=50
    ).filter("start = 0")
    sizes = [
        row[1]
        for row in pieces_df.groupBy(F.shiftright("sequence_id", 32)).count().collect()
    ]
    assert sum(sizes) == 602 and max(sizes) < 100
