"""Batch-encode texts with a ``tokenizers`` model, tokenizing each distinct word only once."""

from __future__ import annotations

import codecs
import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from emberline.llm.kernels.texts import byte_lengths, to_binary_array, flat_bytes

# Size limits for the whole cache and for a single cached word.
_CACHE_BYTES = 24 << 20
_CACHE_WORD_BYTES = 48

# Words that the byte-level pre-tokenizer does not split.
_PLAIN_WORD_PATTERN = r"^ ?\pL*$"
# The byte-to-character mapping of a byte-level vocabulary. Printable bytes map to themselves.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_SPACE, _LETTER, _MARK, _VISIBLE, _NON_ASCII, _IN_WIDE_SPACE = (
    1 << bit for bit in range(6)
)
_BYTES_BY_CLASS = {
    _SPACE: string.whitespace.encode(),
    _LETTER: string.ascii_letters.encode(),
    _MARK: string.punctuation.encode(),
    _VISIBLE: bytes(range(0x21, 0x7F)),
    _NON_ASCII: bytes(range(0x80, 0x100)),
    # The second-to-last byte of each non-ASCII whitespace character.
    _IN_WIDE_SPACE: b"\x80\x81\x9a\xa0\xc2",
}
_BYTE_CLASS_TABLE = bytes(
    sum(flag for flag in _BYTES_BY_CLASS if byte in _BYTES_BY_CLASS[flag])
    for byte in range(256)
)


class Encoder:
    """Encode like ``Tokenizer.encode(text, add_special_tokens=False)`` and append ``end_id``.

    A plain byte-level model never merges across pre-tokenizer boundaries. Texts are split at a
    subset of those boundaries, and only uncached words are passed to the tokenizer.
    Other models fall back to encoding whole texts.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, specials_as_text: bool = False
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = specials_as_text
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(_plain_word_mask(pa.array(self._added, pa.string())))
        )
        self._end_id = end_id
        self._cache = self._encode_words(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their ``len(texts) + 1`` offsets."""
        data, bounds = flat_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_split[3:-1] = _word_starts(data)
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_split[bounds[row] : bounds[row + 1]] = False
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        words = to_binary_array(data, splits).dictionary_encode()
        encoded, word_bounds = flat_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        ends = word_bounds[np.searchsorted(splits, bounds)] // 4
        return np.insert(encoded.view("<u4"), ends[1:], self._end_id), ends + np.arange(
            len(ends)
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        distinct_words = distinct_words.cast(pa.binary())
        indices = pc.index_in(self._cache["word"], distinct_words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        encoded = self._encode_words(distinct_words.take(misses))
        ids = pa.concat_arrays(
            [self._cache["ids"].filter(indices.is_valid()), encoded["ids"]]
        )

        # Evict the newest entries, since the words seen first tend to be the most frequent.
        is_full = self._cache.nbytes > _CACHE_BYTES
        retained = self._cache[: len(self._cache) * 3 // 4] if is_full else self._cache
        cacheable = encoded.filter(byte_lengths(encoded["word"]) <= _CACHE_WORD_BYTES)
        self._cache = pa.concat_batches([retained, cacheable])
        return ids.take(np.argsort(np.r_[hits, misses]))

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words, bypassing the pre-tokenizer for plain words that need no splitting."""
        ids, ends = array("I"), array("q", [0])
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode_batch_fast
        for word, is_plain in zip(
            words.to_numpy(zero_copy_only=False), _plain_word_mask(words)
        ):
            if is_plain and self._by_word:
                mapped_word, _ = codecs.charmap_decode(word, "strict", _ALPHABET)
                ids.fromlist([token.id for token in tokenize(mapped_word)])
            else:
                ids.fromlist(encode([word.decode()], add_special_tokens=False)[0].ids)
            ends.append(len(ids))
        encoded = to_binary_array(np.array(ids, "<u4"), np.array(ends)).cast(
            pa.binary()
        )
        return pa.record_batch({"word": words, "ids": encoded})


def _plain_word_mask(words: pa.Array) -> list[bool]:
    matches = pc.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD_PATTERN)
    return matches.to_numpy(zero_copy_only=False).tolist()


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of ``data[3:]`` before which the byte-level pre-tokenizer always splits."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)

    def has_class(flag: int, lag: int) -> np.ndarray:
        return byte_classes[3 - lag :][: len(byte_classes[3:])] & flag != 0

    def is_non_space(lag: int) -> np.ndarray:
        return has_class(_VISIBLE, lag) | has_class(_NON_ASCII, lag) & ~has_class(
            _IN_WIDE_SPACE, lag + 1
        )

    return (
        is_non_space(1) & has_class(_SPACE, 0)
        | has_class(_LETTER, 1) & has_class(_MARK, 0)
        | has_class(_VISIBLE, 2) & (data[2:-1] == ord("\n")) & has_class(_VISIBLE, 0)
    )
