"""Tests for reading text files and writing reports. The corrupt data is synthetic."""

import bz2
import gzip
import random
import tempfile
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from habitline.sources import scratch
from habitline.sources.reports import read_report, write_report
from habitline.sources.text import read_rule_file, scan_logs
from tests.builders import make_corrupt_archives
from tests.comparing import read_report_files, rows

PAYLOAD = random.Random(0).randbytes(3000).hex("\n", 20).encode()


def write_files(base_dir, contents):
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)


def lines(df):
    return sorted(row.line for row in df.collect())


def test_scan_logs_reads_plain_and_compressed_files_and_skips_hidden(spark, tmp_path):
    contents = {
        "a/plain": b"1\n",
        "a/b/appended.gz": gzip.compress(b"2\n3") + gzip.compress(b"4\n"),
        "day=1/appended.bz2": bz2.compress(b"5\r")
        + bz2.compress(b"")
        + bz2.compress(b"\n6"),
        "empty": b"",
        "empty.bz2": bz2.compress(b""),
        **dict.fromkeys(["_SUCCESS", ".partial", "_a=b", "_broken.bz2"], b"hidden\n"),
    }
    assert lines(scan_logs(spark, write_files(tmp_path, contents))) == [
        "1",
        "2",
        "34",
        "5",
        "6",
    ]


def test_scan_logs_handles_mixed_line_endings_and_invalid_utf8(spark, tmp_path):
    content = b" a\t\r\n\rb\n\n\xed\xa0\x80|\xf0\x9f\x98|\xff\n"
    expected = [line.decode(errors="replace") for line in content.splitlines()]
    assert lines(scan_logs(spark, write_files(tmp_path, {"log": content}))) == sorted(
        expected
    )


def test_scan_logs_accepts_files_directories_and_globs(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a/x": b"1", "b/x": b"2", "c/x1": b"3", "c/y": b"4"}
    )
    paths = [f"{input_dir}/a", f"{input_dir}/b/x", f"{input_dir}/c/x*"]
    assert lines(scan_logs(spark, paths)) == ["1", "2", "3"]


def test_filename_filter_is_literal_and_ignores_directory_names(spark, tmp_path):
    name = "old [1]*+%20.txt"
    contents = {
        name: b"kept",
        "old 1.txt": b"no",
        "[1]*/other": b"no",
        "broken.bz2": b"no",
    }
    log_df = scan_logs(spark, write_files(tmp_path, contents), name_contains="[1]*")
    assert rows(log_df.select("file_path", "line")) == [
        (f"file:{tmp_path}/{name}", "kept")
    ]


@pytest.mark.parametrize("missing", ["nothing", "nothing-*"])
def test_scan_logs_raises_on_missing_input(spark, tmp_path, missing):
    input_dir = write_files(tmp_path, {"log": b"1"})
    with pytest.raises(AnalysisException):
        scan_logs(spark, [input_dir, f"{input_dir}/{missing}"])


@pytest.mark.parametrize("damage", [slice(None, 500), slice(None, -4), slice(5, None)])
@pytest.mark.parametrize(
    ("name", "pack"), [("log.gz", gzip.compress), ("log.bz2", bz2.compress)]
)
def test_scan_logs_raises_on_truncated_archive(
    spark, configure, tmp_path, name, pack, damage
):
    configure("spark.sql.files.ignoreCorruptFiles", True)
    input_dir = write_files(tmp_path, {name: pack(PAYLOAD)[damage]})
    with pytest.raises((OSError, Py4JJavaError)):
        scan_logs(spark, input_dir).collect()


@pytest.mark.parametrize("damage", make_corrupt_archives())
def test_scan_logs_raises_on_any_bzip2_corruption(spark, tmp_path, damage):
    input_dir = write_files(
        tmp_path, {"a b+[1]/log.bz2": make_corrupt_archives()[damage]}
    )
    with pytest.raises(OSError, match="broken bzip2 archive"):
        scan_logs(spark, input_dir)


def test_scan_logs_accepts_bzip2_decompressed_in_multiple_chunks(spark, tmp_path):
    compressed = bz2.compress((b"a" * 999 + b"\n") * 5000) + bz2.compress(PAYLOAD)
    assert (
        scan_logs(spark, write_files(tmp_path, {"log.bz2": compressed})).count() == 5150
    )


def test_rule_line_numbers_are_one_based_and_count_blank_lines(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"ended": b"a\r\n\nb\rc\t\n", "open": b"\na", "empty": b""}
    )
    trailing_newline_df = read_rule_file(spark, f"{input_dir}/ended")
    assert rows(trailing_newline_df) == [(1, "a"), (2, ""), (3, "b"), (4, "c\t")]
    assert rows(read_rule_file(spark, f"{input_dir}/open")) == [(1, ""), (2, "a")]
    assert rows(read_rule_file(spark, f"{input_dir}/empty")) == []


@pytest.mark.parametrize("name", ["*", "_hidden"])
def test_read_rule_file_requires_single_non_hidden_file(spark, tmp_path, name):
    input_dir = write_files(
        tmp_path, dict.fromkeys(["a", "b", "_hidden"], b"host\tcategory")
    )
    with pytest.raises(ValueError, match="one file"):
        read_rule_file(spark, f"{input_dir}/{name}")


def test_report_is_unquoted_and_sorted_bytewise(spark, tmp_path):
    schema = "category STRING, users BIGINT"
    unsorted_rows = [("b", 1), ("𝒖", 5), ("\uff41", 2), (" Z", 3), ('a"', 4)]
    counts_df = spark.createDataFrame(unsorted_rows, schema)
    write_report(counts_df, str(tmp_path / "out"))
    assert read_report_files(tmp_path / "out") == [
        [" Z\t3", 'a"\t4', "b\t1", "\uff41\t2", "𝒖\t5"]
    ]
    assert rows(read_report(spark, str(tmp_path / "out"), schema)) == rows(counts_df)


def test_report_is_partitioned_and_sorted_by_key_within_file_limit(spark, tmp_path):
    members_df = spark.range(200).selectExpr(
        "id % 7 AS category", "string(id % 40) AS uid"
    )
    write_report(members_df, str(tmp_path / "out"), 3, key="uid")
    uids_per_file = [
        [line.split("\t")[1] for line in part]
        for part in read_report_files(tmp_path / "out")
    ]
    assert 1 < len(uids_per_file) <= 3
    assert all(part == sorted(part) for part in uids_per_file)
    assert (
        sum(map(len, uids_per_file)),
        sum(len(set(part)) for part in uids_per_file),
    ) == (200, 40)


@pytest.mark.parametrize("num_files", [1, 4])
def test_report_round_trip_preserves_leading_bom(spark, configure, tmp_path, num_files):
    members_df = spark.range(40).selectExpr(
        "'\ufeffnews' AS category", "string(id) AS uid"
    )
    write_report(members_df, str(tmp_path / "out"), num_files, key="uid")
    configure("spark.sql.files.maxPartitionBytes", 100)
    actual_df = read_report(spark, str(tmp_path / "out"), "category STRING, uid STRING")
    assert rows(actual_df) == rows(members_df)


def test_write_report_does_not_overwrite_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_report(spark.range(1), str(tmp_path))


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    shared_dir = scratch.get_shared_dir(spark).removeprefix("file:").lstrip("/")
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_local_mode_falls_back_to_temp_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_DIR_SETTING", "habitline.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    materialized_df = scratch.materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        f"{tempfile.gettempdir()}/temporary-" in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_shared_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_shared_dir(mock_spark) == "hdfs:///shared"
