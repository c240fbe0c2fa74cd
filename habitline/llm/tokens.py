"""Encode texts as token ids using a ``tokenizers`` file."""

import json
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from habitline.llm.text import text_or_empty

TOKEN_TYPE = np.dtype("<u4")

_ENCODE_BATCH_SIZE = 256

# Bytes that never start a UTF-8 whitespace character: all above 0x20 except four lead bytes.
_BEGINS_WORD = np.arange(256) > 0x20
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False

# The byte-level alphabet maps unprintable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | dict(
    zip(_UNPRINTABLE, range(256, 512))
)

# All Unicode versions agree on which characters below this code point are letters.
_END_OF_CYRILLIC = "\u0500"


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each row and return ``(doc_id, ids)``.

    ``ids`` holds the token ids followed by ``end_id``, packed as little-endian 32-bit integers. No
    other special token is added, and special token strings are encoded as plain text. The tokenizer
    file is read on the driver and sent to the executors. ``doc_id`` may be null or duplicated.
    Null texts are treated as empty, other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = (
        _encode_by_word if _is_byte_level(json.loads(tokenizer_json)) else _encode_whole
    )
    end_bytes = np.array([end_id], TOKEN_TYPE).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        for batch in batches:
            encoded = encode(tokenizer, batch["text"])
            for doc_ids in _iter_batches(batch["doc_id"], _ENCODE_BATCH_SIZE):
                ids = pa.array(
                    [next(encoded).tobytes() + end_bytes for _ in range(len(doc_ids))]
                )
                yield pa.record_batch({"doc_id": doc_ids, "ids": ids})

    texts = documents.select(
        documents["doc_id"].cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(encode_batches, "doc_id BIGINT, ids BINARY")


def _is_byte_level(config: dict) -> bool:
    """Return whether the standard byte-level pre-tokenizer is the only preprocessing step."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for batch in _iter_batches(texts, _ENCODE_BATCH_SIZE):
        for encoding in tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        ):
            yield np.array(encoding.ids, TOKEN_TYPE)


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the same ids as ``_encode_whole``, but faster, by encoding each distinct word once.

    Pre-tokenization needs several times the input size in memory, so it runs in small batches.
    """
    pretokenized = [
        _pretokenize(batch)
        for batch in _iter_batches(texts.cast(pa.large_string()), _ENCODE_BATCH_SIZE)
    ]
    if not pretokenized:
        return
    merged = pa.concat_arrays(
        [words.dictionary for words, _ in pretokenized]
    ).dictionary_encode()
    ids_by_word = _encode_words(tokenizer, merged.dictionary)
    dict_offset = 0
    for words, text_offsets in pretokenized:
        word_indices = merged.indices[dict_offset:].take(words.indices)
        dict_offset += len(words.dictionary)
        for start, end in zip(text_offsets, text_offsets[1:]):
            yield ids_by_word.take(word_indices[start:end]).flatten().to_numpy()


def _pretokenize(texts: pa.LargeStringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the word offset of each text.

    Texts are split before a space that precedes a word, and between an ASCII letter and a following
    ASCII non-letter. No token spans these boundaries.
    """
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    text_bounds = offsets - offsets[0]
    data = (texts.buffers()[2] or pa.py_buffer(b"")).slice(offsets[0], text_bounds[-1])
    content = np.frombuffer(data, np.uint8)
    is_boundary = np.append(content == 0x20, True)
    spaces = np.flatnonzero(is_boundary[:-2])
    is_boundary[spaces] = _BEGINS_WORD[content[1:][spaces]]
    is_boundary[text_bounds - 1] = False
    is_boundary[text_bounds] = True
    is_letter = (content | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return words.dictionary_encode(), np.searchsorted(boundaries, text_bounds)


def _encode_words(
    tokenizer: Tokenizer, words: pa.LargeStringArray
) -> pa.LargeListArray:
    """Return each word's token ids. Plain alphabetic words skip pre-tokenizing, the slowest step."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    model_tokenize = tokenizer.model.tokenize
    ids, offsets = array("I"), array("q", [0])
    for word in chain.from_iterable(
        batch.to_pylist() for batch in _iter_batches(words, _ENCODE_BATCH_SIZE)
    ):
        if word.removeprefix(" ").isalpha() and max(word) < _END_OF_CYRILLIC:
            parts = [word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)]
        else:
            parts = [part for part, _ in pre_tokenize(word)]
        ids.extend([token.id for part in parts for token in model_tokenize(part)])
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(
        np.asarray(offsets), np.asarray(ids, TOKEN_TYPE)
    )


def _iter_batches(values: pa.Array, size: int) -> Iterator[pa.Array]:
    return (values.slice(start, size) for start in range(0, len(values), size))
