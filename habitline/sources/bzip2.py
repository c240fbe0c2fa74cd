"""Strict integrity checks for bzip2 files, since Spark's reader silently skips corrupt data."""

import bz2
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

# These options make the text source return all of an archive's compressed bytes in order, split
# into chunks at newline bytes. The shaded Hadoop client renames one option.
RAW_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".bz2",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".bz2",
    "pathGlobFilter": "*.bz2",
    "lineSep": "\n",
}

_DECOMPRESS_CHUNK_BYTES = 2**20


def validate_archives(raw_df: DataFrame, schema: str) -> DataFrame:
    """Lazily validate archives read with ``RAW_OPTIONS``.

    Returns an empty DataFrame with ``schema`` that raises on evaluation if an archive is corrupt.
    Each archive is streamed through a single task in bounded chunks, so it can be of any size.
    """

    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (path, file_size), file_rows in groupby(rows, key=itemgetter(0, 1)):
            try:
                _verify_bzip2_streams(
                    _restore_newlines(map(itemgetter(2), file_rows), file_size)
                )
            except (OSError, EOFError) as exc:
                raise OSError(f"broken bzip2 archive: {path}: {exc}") from None
        yield from ()

    columns = ["_metadata.file_path", "_metadata.file_size", "binary(value)"]
    return raw_df.selectExpr(*columns).mapInArrow(validate_partition, schema)


def _restore_newlines(chunks: Iterable[bytes], file_size: int) -> Iterator[bytes]:
    """Restore stripped newlines. The file size is needed to tell whether the last chunk had one."""
    offset = 0
    for chunk in chunks:
        restored_chunk = (chunk + b"\n")[: file_size - offset]
        offset = (offset + len(restored_chunk)) % file_size
        yield restored_chunk
    if offset:
        raise OSError("stray bytes before the first stream")


def _verify_bzip2_streams(chunks: Iterable[bytes]) -> None:
    """Decompress concatenated streams in order to verify every marker and checksum."""
    decompressor = bz2.BZ2Decompressor()
    for chunk in chunks:
        while chunk or not (decompressor.eof or decompressor.needs_input):
            if decompressor.eof:
                decompressor = bz2.BZ2Decompressor()
            decompressor.decompress(chunk, _DECOMPRESS_CHUNK_BYTES)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise EOFError("the last stream is cut short")
