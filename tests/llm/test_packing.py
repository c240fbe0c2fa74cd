"""Tests for tokenization, chunking and best-fit sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from habitline.llm.packing import (
    OpenBins,
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
)
from habitline.llm.queries import packed_pieces
from habitline.llm.tokens import TOKEN_TYPE, tokenize
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, assign_doc_ids, read_rows


def load_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def reference_best_fit(lengths, capacity):
    """Return each chunk's offset in its best-fit bin, using a linear scan of all bins."""
    bin_loads, offsets = [], []
    for length in lengths:
        offsets.append(
            max((load for load in bin_loads if load + length <= capacity), default=0)
        )
        if offsets[-1]:
            bin_loads.remove(offsets[-1])
        bin_loads.append(offsets[-1] + length)
    return offsets


def count_gapless_sequences(packed_chunks, capacity):
    sequence_lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda row: row.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_whole_text_encoding(spark, name):
    rng = random.Random(3)
    fragments = [
        *"   \n\t\u00a0\u0085\u2003\u3000\u1680\x1caZéЖ1.@[«“日😀",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenized = rows(
        tokenize(make_corpus_df(spark, assign_doc_ids(texts)), path, end_id=2)
    )
    actual = [np.frombuffer(ids, TOKEN_TYPE).tolist() for _, ids in tokenized]
    assert actual == list(map(load_encoder(path), texts))


@pytest.mark.parametrize("capacity", [1, 7, 8, 1024])
def test_open_bins_selects_best_fit_bin(capacity):
    rng = random.Random(capacity)
    bins = OpenBins(capacity)
    lengths = [rng.randint(1, capacity) for _ in range(1000)]
    assert [bins.place(length)[1] for length in lengths] == reference_best_fit(
        lengths, capacity
    )
    with pytest.raises(ValueError):
        bins.place(capacity + 1)


def test_only_first_chunk_can_be_partial(spark):
    tokenized_docs = [
        (size, np.arange(size, dtype=TOKEN_TYPE).tobytes()) for size in (1, 4, 5, 8)
    ]
    chunks_df = split_into_chunks(
        spark.createDataFrame(tokenized_docs, "doc_id LONG, ids BINARY"), capacity=4
    )
    assert [
        (*row[:4], np.frombuffer(row[4], TOKEN_TYPE).tolist())
        for row in rows(chunks_df)
    ] == [
        (1, 0, 0, 1, [0]),
        (4, 0, 0, 4, [0, 1, 2, 3]),
        (5, 0, 0, 1, [0]),
        (5, 1, 1, 4, [1, 2, 3, 4]),
        (8, 0, 0, 4, [0, 1, 2, 3]),
        (8, 1, 4, 4, [4, 5, 6, 7]),
    ]


def test_packs_each_token_once_and_matches_best_fit_sequence_count(
    spark, small_dir, tokenizer_path
):
    encode = load_encoder(tokenizer_path)
    packed_chunks = packed_pieces(spark, small_dir).collect()
    tokens_by_doc = {
        n: encode(text)
        for n, text in read_rows(small_dir, "documents", "doc_id", "text")
    }
    token_counts = Counter()
    for chunk in sorted(packed_chunks):
        assert chunk.start == token_counts[chunk.doc_id]
        token_counts[chunk.doc_id] += chunk.length
        expected_tokens = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length], TOKEN_TYPE
        )
        assert chunk.ids_crc32 == zlib.crc32(expected_tokens.tobytes())
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    lengths_desc = sorted((chunk.length for chunk in packed_chunks), reverse=True)
    assert count_gapless_sequences(packed_chunks, 1024) == reference_best_fit(
        lengths_desc, 1024
    ).count(0)


def test_multi_shard_packing_preserves_rows_with_duplicate_and_null_ids(
    spark, tokenizer_path
):
    documents = (
        assign_doc_ids(["word " * (n % 40) for n in range(300)])
        + [(0, None), (None, "x")] * 2
    )
    chunks_df = split_into_chunks(
        tokenize(make_corpus_df(spark, documents), tokenizer_path, end_id=2), 16
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'x' AS shard", "'y' AS offset"), 16, 200
    )
    packed_chunks = packed_df.collect()
    expected = defaultdict(bytes)
    for chunk in sorted(packed_chunks, key=lambda row: row.offset):
        expected[chunk.sequence_id] += chunk.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected
    assert {chunk.shard for chunk in packed_chunks} == {"x"}

    encode = load_encoder(tokenizer_path)
    token_counts = Counter(token for _, text in documents for token in encode(text))
    assert (
        Counter(np.frombuffer(b"".join(expected.values()), TOKEN_TYPE).tolist())
        == token_counts
    )
    assert (
        count_gapless_sequences(packed_chunks, 16) <= 1.05 * token_counts.total() / 16
    )
