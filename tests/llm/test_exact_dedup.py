"""Tests for perfect hashing, the history index and exact deduplication."""

import numpy as np
import pytest
from pyspark.sql.functions import substring

from habitline.llm import exact_dedup
from habitline.llm.exact_dedup import build_index, find_duplicates
from habitline.llm.perfect_hash import PerfectHash
from tests.comparing import rows
from tests.llm.corpora import make_corpus_df, assign_doc_ids, make_random_text


def run_exact_dedup(spark, batch, indexed_docs, history=None):
    index = build_index(make_corpus_df(spark, indexed_docs), digests_per_shard=40)
    result_df = find_duplicates(
        make_corpus_df(spark, batch),
        index,
        make_corpus_df(spark, history or indexed_docs),
    )
    return rows(result_df.drop("digest"))


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(n_keys):
    keys = np.zeros((n_keys, 4), np.uint64)
    keys[:, 3] = np.arange(n_keys)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert len(perfect_hash.bits) <= 3.5 * n_keys + 30


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_deduplicates_against_history_then_within_batch(spark, either_join):
    long_text = make_random_text(1, 100_000)
    history = [(1, "Known"), (2, "KNOWN"), (3, long_text), (4, "unused"), (None, "new")]
    batch = [
        (2, "KNOWN"),
        (10, "known"),
        (11, long_text.upper()),
        (12, "new"),
        (13, "New"),
    ]
    batch += [
        (13, "New"),
        (13, "other"),
        (14, "É"),
        (15, "é"),
        (16, None),
        (17, ""),
        (None, "new"),
    ]
    batch += [(None, "nameless")]
    assert run_exact_dedup(spark, batch, history) == [
        # doc_id, keep_id, group_size, kept, in_history
        (None, None, 1, True, False),
        (None, 13, 4, False, False),
        (2, 2, 2, True, True),
        (10, 2, 2, False, True),
        (11, 3, 1, False, True),
        (12, 13, 4, False, False),
        (13, 13, 1, True, False),
        (13, 13, 4, True, False),
        (13, 13, 4, True, False),
        (14, 14, 1, True, False),
        (15, 15, 1, True, False),
        (16, 17, 2, False, False),
        (17, 17, 2, True, False),
    ]


def test_deduplicates_across_shards_and_salt_buckets(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LOOKUPS_PER_LANE", 25)
    monkeypatch.setattr(exact_dedup, "COPIES_PER_LANE", 10)
    history = assign_doc_ids([f"text {n}" for n in range(300)])
    batch = assign_doc_ids(
        [f"TEXT {n}" for n in range(600)] + ["hot"] * 300, first=1000
    )
    keep_ids = [row[1] for row in run_exact_dedup(spark, batch, history)]
    assert keep_ids == [*range(300), *range(1300, 1600), *[1899] * 300]


def test_stale_index_does_not_drop_documents(spark):
    indexed_docs = [(1, "edited"), (2, "deleted")]
    history = [(1, "edited since")]
    actual = run_exact_dedup(
        spark, [(5, "edited"), (6, "deleted")], indexed_docs, history
    )
    assert actual == [(5, 5, 1, True, False), (6, 6, 1, True, False)]


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    original_digest = exact_dedup.text_digest
    monkeypatch.setattr(
        exact_dedup, "text_digest", lambda text: original_digest(substring(text, 1, 1))
    )
    actual = run_exact_dedup(
        spark, assign_doc_ids(["ab", "ac", "ac", "ad"], first=5), [(1, "ab")]
    )
    assert [row[:3] for row in actual] == [(5, 1, 1), (6, 7, 2), (7, 7, 2), (8, 8, 1)]
