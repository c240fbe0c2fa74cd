"""Pack tokenized documents into training sequences using best-fit decreasing bin packing."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from habitline.llm.joins import wrap_rows
from habitline.llm.tokens import TOKEN_TYPE
from habitline.sources.scratch import materialize

# Shards are packed independently. Each is a random subset of the chunks, and at this size contains
# enough chunks of every length that global packing would give a negligible improvement.
CHUNKS_PER_SHARD = 100_000


class OpenBins:
    """Partially filled sequences, indexed by remaining capacity.

    Leaf ``r`` of a segment tree stores ``r`` if any bin has that much free space, and each internal
    node stores the maximum of its subtree, so placing a chunk takes O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins_by_room = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit bin, or a new one, and return ``(bin_id, offset)``."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens does not fit {self.capacity}")
        if self._most_room[1] < length:
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        else:
            free_space = self._tightest_room(length)
            bin_id = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._bins_by_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self.capacity - free_space

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._bins_by_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def split_into_chunks(tokenized_df: DataFrame, capacity: int) -> DataFrame:
    """Split the output of ``tokenize`` into ``(doc_id, piece, start, length, ids)`` chunks.

    Only documents longer than ``capacity`` are split, and only their first chunk may be shorter
    than ``capacity``. An empty text yields one chunk containing just the end-of-document token.
    """
    token_bytes = TOKEN_TYPE.itemsize
    chunk_index = col("piece")
    last_token_index = expr(f"length(ids) div {token_bytes} - 1")
    end = last_token_index % capacity + 1 + chunk_index * capacity
    start = greatest(end - capacity, lit(0))
    chunk_indices = sequence(lit(0), floor(last_token_index / capacity))
    return tokenized_df.select(
        "doc_id", "ids", explode(chunk_indices).alias("piece")
    ).select(
        "doc_id",
        chunk_index.cast("int"),
        start.alias("start"),
        (end - start).alias("length"),
        substring("ids", start * token_bytes + 1, (end - start) * token_bytes).alias(
            "ids"
        ),
    )


def pack_chunks(
    chunks_df: DataFrame, capacity: int, chunks_per_shard: int = CHUNKS_PER_SHARD
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Spark sorts each shard by descending length and streams it through the bin packer, so no task
    holds a whole shard in memory. Ties are broken by ``doc_id`` and ``piece``. Duplicate rows are
    packed separately, and rows with a null id are packed normally. ``ids`` is not required and may
    have been replaced by a digest.
    """
    chunks_df = materialize(chunks_df.drop("sequence_id", "offset"))
    n_shards = chunks_df.count() // chunks_per_shard + 1
    sort_keys = [desc("length"), "doc_id", "piece"]
    shard = pmod(xxhash64("doc_id", "piece", "length"), lit(n_shards))
    sorted_df = (
        wrap_rows(chunks_df, [shard.alias("shard"), "length", "doc_id", "piece"])
        .repartition(n_shards, "shard")
        .sortWithinPartitions("shard", *sort_keys)
    )

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins_by_shard = defaultdict(lambda: OpenBins(capacity))
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard_id, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                bin_id, offset = bins_by_shard[shard_id].place(length)
                sequence_ids.append(bin_id * n_shards + shard_id)
                offsets.append(offset)
            assignments = {
                "row": batch["row"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
            yield pa.record_batch(assignments)

    schema = (
        StructType([sorted_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_df.mapInArrow(assign_bins, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, offsets)``: concatenated tokens and chunk offsets."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    empty_ids = lit(b"")
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", empty_ids, lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
