"""Encode batches of texts to token IDs on executors, using a ``tokenizers`` file.

Most words in a corpus are repeats. A byte-level BPE tokenizer never merges a word with the space
or period that follows it, so each batch is split at those boundaries and each distinct word is
tokenized once. This is several times faster and produces the same IDs. Other tokenizer types fall
back to encoding whole texts.
"""

import json
import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

BYTES_PER_ID = 4

# The byte-level pre-tokenizer never splits these words, so they can go directly to the model.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# A byte-level vocabulary maps unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
]
_BYTE_TO_UNICODE = [
    256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class BroadcastTokenizer:
    """A tokenizer loaded on the driver and broadcast, so executors do not need the file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(str(tokenizer_file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer.to_str()))
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token IDs, adding no special tokens. Texts must be non-null."""
        tokenizer = self._tokenizer.value
        if not self._by_word:
            return pa.array(
                [_encode(tokenizer, text) for text in texts.to_pylist()], pa.binary()
            )
        words, list_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        word_ids = pa.array(
            _encode_words(tokenizer, dict_encoded.dictionary), pa.binary()
        )
        ids_per_text = pa.ListArray.from_arrays(
            list_offsets, word_ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"")


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            re.search("[ .,]", token["content"])
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, plus the list offsets that group them by text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    text_offsets = np.frombuffer(offsets_buffer, offset_type)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]

    # Flag the last byte of each ASCII or two-byte character that is known not to be whitespace.
    is_non_space_end = (data > 32) & (data < 127)
    is_non_space_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (is_non_space_end[:-1] & (data[1:] == 32)) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_word_start[text_offsets - text_offsets[0]] = True

    word_offsets = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets - text_offsets[0]).astype(
        np.int32
    )


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[bytes]:
    tokenize = tokenizer.model.tokenize
    plain_mask = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    for word, is_plain in zip(
        words.to_numpy(zero_copy_only=False), plain_mask.tolist(), strict=True
    ):
        if is_plain:
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            yield pack_ids([token.id for token in tokenize(byte_level_word)])
        else:
            yield _encode(tokenizer, word)
