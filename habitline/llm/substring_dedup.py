"""Deduplicate passages across a corpus by repeatedly doubling the window length.

A window can only be a duplicate if both of its halves are. The first level therefore checks every
short window, and each later level checks windows of twice the length whose halves were both
duplicates. A span of text is pruned at the first level where it contains no duplicate window.

The texts are shuffled into blocks once, and every level reuses that shuffle output. Each block
sends the hashes of its distinct candidates, packed into arrays, to the buckets that own them. Each
bucket responds with one flag per hash, so even a very frequent window costs one hash per block.

In a large corpus, a block would have only one or two hashes per bucket. Requests are then routed
through relays, each of which merges the requests from a group of blocks to a group of buckets. With
``n`` blocks, fan-in and fan-out are ``sqrt(n)``, so the arrays stay long and no bucket receives the
same window more than ``sqrt(n)`` times.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import compress
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from habitline.llm.text import WORD, text_or_empty

MIN_WORDS = 20
BLOCK_BYTES = 6 * 2**20

# Above roughly this many buckets, the per-row overhead of direct requests exceeds the relay cost.
MAX_DIRECT_BUCKETS = 2**16

# Shorter windows repeat by chance too often to prune many candidates.
SHORTEST_WINDOW = 5

_RESPONSE_SCHEMA = (
    "block BIGINT, bucket BIGINT, candidates BINARY, flags ARRAY<BOOLEAN>"
)
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, "
    "removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, text BINARY"
)
_SPACED_WORD = re.compile(rf"\s*{WORD}".encode())


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
    max_direct_buckets: int = MAX_DIRECT_BUCKETS,
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_words, n_removed, removed, text)`` per row.

    A word is removed if it lies in a window of ``min_words`` words that also occurs earlier, under
    a smaller ``doc_id`` or in the same text. Longer duplicates are chains of such windows, so the
    doubling stops at that length. ``removed`` lists the removed word index ranges, and ``text``
    holds the remaining words, each with its preceding whitespace.

    Rows with the same id are ordered by text, so a duplicate row is treated like any other copy.
    Rows with a null id cannot be ordered and are left unchanged.
    Null texts are treated as empty, other columns are ignored, and empty input returns no rows.

    Windows are identified by their bucket and a 64-bit hash. Bucket size does not grow with the
    corpus, so the collision rate is about one in 10**13 windows at any scale. ``block_bytes`` and
    ``max_direct_buckets`` only affect how the work is partitioned.
    """
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    n_blocks = (
        texts.agg(F.sum(F.length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    partition_key = coalesce("doc_id", xxhash64("text"))
    blocks = texts.withColumn("block", pmod(xxhash64(partition_key), lit(n_blocks)))

    prev_level = None
    responses = documents.sparkSession.createDataFrame([], _RESPONSE_SCHEMA).limit(0)
    for length in window_lengths(min_words):
        level = _Level(
            length, n_blocks, length == min_words, n_blocks > max_direct_buckets
        )
        requests = _apply_per_block(
            blocks,
            responses,
            partial(_build_requests, prev_level, level),
            level.block_schema,
        )
        prev_level = level
        responses = _route_requests(requests, level)
    results = _apply_per_block(
        blocks, responses, partial(_remove_flagged_words, prev_level), _RESULT_SCHEMA
    )
    return results.withColumn("text", col("text").cast("string"))


def window_lengths(min_words: int) -> list[int]:
    """Return the window length per level. Halves of an odd-length window overlap by one word."""
    half = (min_words + 1) // 2
    return (
        [*window_lengths(half), min_words] if half >= SHORTEST_WINDOW else [min_words]
    )


@dataclass(frozen=True)
class _Level:
    """Settings for one deduplication pass.

    Early levels only prune candidates, so 32-bit hashes suffice. The last level also identifies
    the first occurrence of each window.
    """

    length: int
    n_buckets: int
    is_last: bool
    is_relayed: bool

    @property
    def relay_width(self) -> int:
        """Number of blocks, and of buckets, that each relay serves."""
        return isqrt(self.n_buckets) + 1

    @property
    def block_schema(self) -> str:
        """Schema of a block's requests. Relayed requests also include each hash's owning bucket."""
        return self.bucket_schema + (", owners ARRAY<INT>" if self.is_relayed else "")

    @property
    def bucket_schema(self) -> str:
        """Schema of the requests that a bucket receives."""
        codes_ddl = (
            "ARRAY<BIGINT>, doc_ids ARRAY<BIGINT>" if self.is_last else "ARRAY<INT>"
        )
        return f"block BIGINT, bucket BIGINT, candidates BINARY, codes {codes_ddl}"


class _Block:
    """A sorted group of documents, with all of their word hashes in one flat array."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        hashes_by_doc = [
            np.fromiter(map(xxh3_64_intdigest, text.as_py().split()), np.uint64)
            for text in self.rows["text"]
        ]
        self.words = np.concatenate(hashes_by_doc)
        self.sizes = np.array([len(hashes) for hashes in hashes_by_doc])
        self.ends = np.cumsum(self.sizes)

    def starts_window(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a ``length``-word window in a document with an id."""
        ends = np.where(self.rows["doc_id"].is_valid().to_numpy(), self.ends, 0)
        return np.arange(len(self.words)) + length <= np.repeat(ends, self.sizes)

    def doc_ids(self, starts: np.ndarray) -> np.ndarray:
        """Return the document id for each word position in ``starts``."""
        ids = self.rows["doc_id"].fill_null(0).to_numpy()
        return ids[np.searchsorted(self.ends, starts, side="right")]

    def hash_windows(self, starts: np.ndarray, length: int, salt: str) -> np.ndarray:
        """Hash each window by summing its word hashes with an odd multiplier per position.

        Different salts give independent hashes.
        """
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            multiplier = xxh3_64_intdigest(f"{salt} {offset}".encode()) | 1
            hashes += self.words[offset:][starts] * np.uint64(multiplier)
        return hashes


class _Candidates:
    """A block's candidate windows at one level, deduplicated and assigned to buckets."""

    def __init__(self, block: _Block, is_candidate: np.ndarray, level: _Level):
        self.starts = np.flatnonzero(is_candidate)
        hashes = block.hash_windows(self.starts, level.length, "code").view(np.int64)
        self.codes, first_indices, self.kinds = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self.first_starts = self.starts[first_indices]
        bucket_hashes = block.hash_windows(
            self.first_starts, level.length, "bucket"
        ) >> np.uint64(32)
        self.buckets = (bucket_hashes % np.uint64(level.n_buckets)).astype(
            np.min_scalar_type(level.n_buckets)
        )
        self.by_bucket = np.argsort(self.buckets, kind="stable")


class _Relay:
    """Merges requests from a group of blocks and forwards them to buckets as a single sender."""

    def __init__(self, questions: pa.Table):
        self.questions = questions
        names = [
            name
            for name in ("doc_ids", "codes", "owners")
            if name in questions.column_names
        ]
        columns = {name: _flatten_column(questions, name) for name in names}
        order = np.lexsort(list(columns.values()))
        hashes = columns["codes"][order]
        owners = columns["owners"][order]
        is_first = np.append(
            True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        )
        self.kinds = np.empty_like(order)
        self.kinds[order] = np.cumsum(is_first) - 1
        self.distinct = {
            name: values[order[is_first]] for name, values in columns.items()
        }
        self.owners = self.distinct.pop("owners")

    def ask(self) -> pa.Table:
        """Build requests for the distinct hashes, each with its smallest id at the last level."""
        return _pack_messages(self.questions["relay"][0], self.owners, self.distinct)

    def reply(self, answers: pa.Table) -> pa.Table:
        """Build responses flagging duplicates found by a bucket or within the merged requests."""
        bucket_flags = _flatten_column(answers.sort_by("bucket"), "flags")[self.kinds]
        return _with_flags(
            self.questions,
            bucket_flags | _flag_duplicate_hashes(self.questions, self.kinds),
        )


def _route_requests(questions: DataFrame, level: _Level) -> DataFrame:
    """Route requests to their buckets, directly or through relays, and return the responses."""
    if not level.is_relayed:
        return questions.groupBy("bucket").applyInArrow(
            _build_responses, _RESPONSE_SCHEMA
        )
    relay_id = col("block") - col("block") % level.relay_width + col("bucket")
    by_relay = questions.withColumn("relay", relay_id).groupBy("relay")
    forwarded = by_relay.applyInArrow(
        lambda requests: _Relay(requests).ask(), level.bucket_schema
    )
    bucket_responses = forwarded.groupBy("bucket").applyInArrow(
        _build_responses, _RESPONSE_SCHEMA
    )
    return by_relay.cogroup(bucket_responses.groupBy("block")).applyInArrow(
        lambda requests, responses: _Relay(requests).reply(responses), _RESPONSE_SCHEMA
    )


def _apply_per_block(
    blocks: DataFrame, answers: DataFrame, func, schema: str
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, responses: func(_Block(rows), responses), schema
    )


def _build_requests(
    answered: _Level | None, level: _Level, block: _Block, answers: pa.Table
) -> pa.Table:
    """Build one request per bucket or relay.

    The first request carries the candidate bitmap so that it comes back with the responses.
    """
    is_candidate = block.starts_window(level.length)
    if answered is not None:
        is_duplicate = _decode_responses(answered, block, answers)
        is_candidate &= is_duplicate & np.roll(
            is_duplicate, answered.length - level.length
        )
    candidates = _Candidates(block, is_candidate, level)
    if level.is_last:
        columns = {
            "codes": candidates.codes,
            "doc_ids": block.doc_ids(candidates.first_starts),
        }
    else:
        columns = {"codes": (candidates.codes >> 32).astype(np.int32)}
    order = candidates.by_bucket
    recipients = candidates.buckets
    if level.is_relayed:
        columns["owners"] = candidates.buckets.astype(np.int32)
        recipients = candidates.buckets // level.relay_width
    sorted_columns = {name: values[order] for name, values in columns.items()}
    bitmap = np.packbits(is_candidate).tobytes()
    return _pack_messages(
        block.rows["block"][0], recipients[order], sorted_columns, bitmap
    )


def _pack_messages(
    sender: pa.Scalar,
    recipients: np.ndarray,
    columns: dict[str, np.ndarray],
    bitmap: bytes | None = None,
) -> pa.Table:
    """Pack ``columns`` into one row of arrays per recipient. Input must be sorted by recipient."""
    buckets, starts = np.unique(recipients, return_index=True)
    offsets = np.append(starts, len(recipients))
    return pa.table(
        {
            "block": pa.repeat(sender, len(buckets)),
            "bucket": buckets.astype(np.int64),
            "candidates": pa.array(
                [bitmap, *[None] * len(buckets)][: len(buckets)], pa.binary()
            ),
        }
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _build_responses(questions: pa.Table) -> pa.Table:
    group_ids = np.unique_inverse(_flatten_column(questions, "codes")).inverse_indices
    return _with_flags(questions, _flag_duplicate_hashes(questions, group_ids))


def _flag_duplicate_hashes(questions: pa.Table, group_ids: np.ndarray) -> np.ndarray:
    """Flag hashes shared with another sender or, if ids are present, with a smaller document id."""
    counts = np.bincount(group_ids)
    if "doc_ids" not in questions.column_names:
        return counts[group_ids] > 1
    doc_ids = _flatten_column(questions, "doc_ids")
    min_doc_ids = np.full(len(counts), doc_ids.max())
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _with_flags(questions: pa.Table, flags: np.ndarray) -> pa.Table:
    offsets = questions["codes"].combine_chunks().offsets
    metadata = questions.select(["block", "bucket", "candidates"])
    return metadata.append_column("flags", pa.ListArray.from_arrays(offsets, flags))


def _decode_responses(level: _Level, block: _Block, answers: pa.Table) -> np.ndarray:
    """Return a mask of duplicate window starts, excluding first occurrences at the last level."""
    is_duplicate = np.zeros(len(block.words), bool)
    for bitmap in answers["candidates"].drop_null().to_pylist():
        candidates = _Candidates(
            block, np.unpackbits(np.frombuffer(bitmap, np.uint8)), level
        )
        flags = _flatten_column(answers.sort_by("bucket"), "flags")
        in_other_block = np.empty(len(flags), bool)
        in_other_block[candidates.by_bucket] = flags
        group_ids = candidates.kinds
        if level.is_last:
            in_same_block = candidates.starts > candidates.first_starts[group_ids]
        else:
            in_same_block = (np.bincount(group_ids) > 1)[group_ids]
        is_duplicate[candidates.starts] = in_same_block | in_other_block[group_ids]
    return is_duplicate


def _remove_flagged_words(level: _Level, block: _Block, answers: pa.Table) -> pa.Table:
    positions = np.arange(len(block.words))
    window_ends = np.where(
        _decode_responses(level, block, answers), positions + level.length, 0
    )
    removal_masks = np.split(
        np.maximum.accumulate(window_ends) > positions, block.ends[:-1]
    )
    texts, spans = block.rows["text"].to_pylist(), []
    for i, is_removed in enumerate(removal_masks):
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        spans.append(list(zip(boundaries[::2], boundaries[1::2])))
        if boundaries:
            words = _SPACED_WORD.findall(texts[i].rstrip())
            texts[i] = b"".join(compress(words, (~is_removed).tolist())).lstrip()
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_words": block.sizes,
            "n_removed": [int(is_removed.sum()) for is_removed in removal_masks],
            "removed": pa.array(spans, _SPANS),
            "text": pa.array(texts, pa.binary()),
        }
    )
