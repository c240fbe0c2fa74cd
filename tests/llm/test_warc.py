"""WARC write/read round-trip tests. All records, including the corrupt ones, are synthetic."""

import gzip
import random
import re
from base64 import b32encode
from hashlib import sha1
from itertools import accumulate

import pytest

from habitline.llm.queries import archived_pages
from habitline.llm.warc import list_captures, write_warc
from habitline.llm.warc_reader import locate_records, read_warc
from tests.comparing import assert_same_rows, run_parallel_subtests, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_doc_ids, write_corpus


def record(block: bytes, claimed: int | None = None) -> bytes:
    length = len(block) if claimed is None else claimed
    headers = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:%d" % length
    return b"\r\n\r\n".join([headers, block, b""])


def parse_warc_records(content: bytes):
    while content:
        headers, _, rest = content.partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", headers)[1])
        assert (
            headers.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        yield headers, rest[:length]
        content = rest[length + 4 :]


def reference_captures(pages):
    for page_id, html, *_ in pages:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, other, *_ in pages
            if (other or "") == (html or "") and n is not None
        ]
        original_id = (
            min(matching_ids)
            if page_id is not None and min(matching_ids) < page_id
            else None
        )
        digest = b32encode(sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if original_id is None else "revisit"
        ), original_id


def test_pages_round_trip_and_match_sequential_parser(spark, tmp_path, either_join):
    nested = record(b"inner").decode()
    payloads = EDGE_CASE_TEXTS + [
        nested,
        f"x\r\n\r\n{nested}{nested[:-4]}",
        "\nWARC/1.WARC/1.\nWARC/1.",
    ]
    pages = assign_doc_ids(payloads * 2, first=-2) + [
        (2, "one"),
        (None, "one"),
        (2, "same id"),
    ]
    pages += [
        (90, "a", None),
        (91, "b", "http://a.example/ \r\n\r\nWARC/1.1\r\nContent-Length: 0"),
    ]
    archive = tmp_path / "archive"
    captures_df = archived_pages(spark, write_corpus(tmp_path, pages), str(archive))
    assert_same_rows(rows(captures_df), list(reference_captures(pages)))

    contents = [part.read_bytes() for part in archive.glob("part-*")]
    records = [
        warc_record
        for content in contents
        for warc_record in parse_warc_records(content)
    ]
    stored_payloads = {block.partition(b"\r\n\r\n")[2].decode() for _, block in records}
    assert (len(records), stored_payloads) == (
        len(pages),
        {page[1] or "" for page in pages},
    )


def test_gzip_round_trip_skips_revisit_records_for_small_payloads(spark, tmp_path):
    pages = [
        (n, "http://a.example/", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    path = str(tmp_path / "archive")
    pages_df = spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING")
    write_warc(pages_df, path, min_revisit_bytes=3, compression="gzip")
    assert [row[4] for row in rows(list_captures(read_warc(spark, path)))] == [
        None,
        None,
        None,
        2,
    ]


def test_input_splits_ignore_records_nested_in_payloads(spark, tmp_path, configure):
    rng = random.Random(1)
    duplicate_block = b"also a true record"
    fragments = [
        b"\xff\xfe\xc3",
        b"\n",
        b"\r\n\r\n",
        b"\nWARC/1.",
        record(duplicate_block),
        record(b"", 10**12),
    ]
    fragments += [record(duplicate_block)[:-4], record(b"short", 70), b"plain text"]
    blocks = [duplicate_block, b""] + [
        b"".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(40)
    ]
    blocks += [duplicate_block, duplicate_block, b"\n" + record(duplicate_block)]
    records = list(map(record, blocks))
    (tmp_path / "split.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc").touch()
    configure("spark.sql.files.maxPartitionBytes", "97")
    configure("spark.sql.files.maxPartitionNum", "4")

    assert rows(read_warc(spark, str(tmp_path)).select("payload")) == sorted(
        zip(blocks * 2)
    )
    lengths = list(map(len, records))
    offsets_df = locate_records(spark, str(tmp_path / "split.warc")).drop("file")
    assert rows(offsets_df) == list(zip(accumulate([0, *lengths]), lengths))


def test_read_warc_raises_on_corrupt_record_boundaries(spark, tmp_path, subtests):
    valid_archive = record(b"first") + record(b"second")
    corrupt_archives = {
        "cut": valid_archive[:-9],
        "no_head": valid_archive[3:],
        "wrong_length": record(b"first", 3) + valid_archive,
        "stray_bytes": valid_archive + b"junk\n" + valid_archive,
    }

    def assert_read_fails(name):
        (tmp_path / name).write_bytes(corrupt_archives[name])
        with pytest.raises(OSError, match="no WARC record at byte"):
            read_warc(spark, str(tmp_path / name))

    run_parallel_subtests(subtests, assert_read_fails, corrupt_archives)
