"""Tests for field, host and timestamp parsing. Credentials and malformed input are synthetic."""

import random
import re
from datetime import date

from pyspark.sql.functions import col

from habitline.functions.text import TRIM_CHARS
from habitline.functions.times import calendar_day, epoch_micros, valid_epoch
from habitline.functions.urls import strict_host, tolerant_host
from habitline.operators.clicks import (
    CLICK_FIELDS,
    dedupe_clicks,
    parse_lines,
    to_clicks,
)
from habitline.operators.quality import file_quality, reject_report
from tests.builders import NEWS, SMALL_LOG, make_click, clock, log
from tests.comparing import rows


def evaluate(spark, column_fn, values, column_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {column_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def parse(spark, lines):
    parsed_df = parse_lines(log(spark, lines)).select(
        "line_id", "n_fields", *CLICK_FIELDS, "is_click"
    )
    return [row[1:] for row in rows(parsed_df)]


def test_lines_are_trimmed_before_splitting(spark):
    expected = {
        "u\tx\t\t5\tt\t": (5, "u", "x", "", "5", "t", True),
        "u\tx\t\t5\t\t": (4, "u", "x", "", "5", None, True),
        "u\tx\t\t\tt\t": (5, "u", "x", "", "", "t", True),
        "u\tx\t\t\t\t": (2, "u", "x", None, None, None, False),
        "\tx\t\t5\tt\t": (4, "x", "", "5", "t", None, True),
        "u\tx\t\t5 \tt\t": (5, "u", "x", "", "5 ", "t", True),
        "u\tx\t\t5 \t \t": (4, "u", "x", "", "5", None, True),
        'u\tx\t\t5\t"t\tmore': (6, "u", "x", "", "5", '"t', True),
        "\x00 u \tx\t\t5\t\u3000\x1f": (5, "u ", "x", "", "5", "\u3000", True),
        "": (1, "", None, None, None, None, False),
        None: (1, "", None, None, None, None, False),
    }
    assert parse(spark, expected) == list(expected.values())


def test_trim_fast_path_matches_reference_on_random_lines(spark):
    rng = random.Random(3)
    alphabet = "\t\t\t \x01a!é𝒖"
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(16))) for _ in range(4000)]
    expected = []
    for line in lines:
        fields = line.strip(TRIM_CHARS).split("\t")
        expected.append((len(fields), *(fields + [None] * 4)[:5], len(fields) >= 4))
    assert parse(spark, lines) == expected


def test_strict_host(spark):
    expected = {
        "http://a.example/x": "a.example",
        "http://a.example": "a.example",
        "http://a.example:8080/x": "a.example",
        "http://A.Example/": "A.Example",
        "https://a.example/": None,
        "HTTP://a.example/": None,
        " http://a.example/": None,
        "http://": None,
        "http:///": None,
        "http:///x": "",
        "http://:80/": "",
        "http://:/": ":",
        "http://a.example?x=1": "a.example?x=1",
        "http://a.example/b:1": "a.example",
        "http://a.example:/": "a.example:",
        "http://a.example:80:/": "a.example",
        "http://a.example::80/": "a.example::80",
        "http://u:p@a.example/": "u",
        "http://u:p@a.example:80/": "u:p@a.example:80",
        "http://[::1]:80/": "[::1]:80",
        None: None,
    }
    assert evaluate(spark, strict_host, expected) == expected


def test_tolerant_host(spark):
    expected = {
        "HTTPS://A.Example./x": "a.example",
        "http://u:p@x@a.example:80/@b": "a.example",
        "http://a.example?to=me@b.example": "a.example",
        "http://a.example..#top": "a.example",
        "http://É.example": "É.example",
        "http://me@/": None,
        "http://me@...:80/": None,
        "http:///x": None,
        "httpſ://a.example/": None,
        "ftp://a.example/": None,
    }
    assert evaluate(spark, tolerant_host, expected) == expected


def test_host_regexes_match_reference_on_random_urls(spark):
    def reference_strict_host(url):
        if not url.startswith("http://") or not url[7:].strip("/"):
            return None
        authority = url[7:].partition("/")[0]
        parts = authority.rstrip(":").split(":")
        return parts[0] if len(parts) == 2 else authority

    def reference_tolerant_host(url):
        authority = re.split("[/?#]", url.partition("://")[2])[0]
        return (
            authority.rpartition("@")[2].partition(":")[0].rstrip(".").lower() or None
        )

    rng = random.Random(7)
    urls = {
        rng.choice(["http://", "http://", "hTTps://"])
        + "".join(rng.choices("aB:::/@.?#\u2028", k=rng.randrange(9)))
        for _ in range(6000)
    }
    assert evaluate(spark, strict_host, urls) == {
        url: reference_strict_host(url) for url in urls
    }
    assert evaluate(spark, tolerant_host, urls) == {
        url: reference_tolerant_host(url) for url in urls
    }


def test_valid_epoch_accepts_only_in_range_integers(spark):
    expected = {"5": 5, "+5": 5, "-0": 0, "0" * 30 + "7": 7}
    expected |= {"-62135510400": -62135510400, "253402214399": 253402214399}
    invalid = ["", " 5", "5 ", "5\x7f", "\x7f5", "5\u2028"]
    invalid += ["5.", "5.0", "5e1", "５", "+", "--5", "5L"]
    expected |= dict.fromkeys(
        [*invalid, "-62135510401", "253402214400", "9" * 19, None]
    )
    assert evaluate(spark, valid_epoch, expected) == expected


def test_calendar_day_handles_boundary_epochs_in_utc(spark):
    expected = {
        -1: date(1969, 12, 31),
        86399: date(1970, 1, 1),
        -62135510400: date(1, 1, 2),
        253402214399: date(9999, 12, 30),
    }
    assert evaluate(spark, calendar_day, expected, "BIGINT") == expected


def test_calendar_day_respects_daylight_saving_time(spark):
    winter, summer = 1704083400, 1719808200  # 04:30 UTC on 1 January and 1 July 2024
    expected = {winter: date(2023, 12, 31), summer: date(2024, 7, 1)}
    assert (
        evaluate(
            spark,
            lambda epoch: calendar_day(epoch, "America/New_York"),
            expected,
            "BIGINT",
        )
        == expected
    )


def test_epoch_micros_treats_timestamp_ntz_as_utc(spark):
    dst_gap_epoch = 1727577000.25
    expected = {clock(epoch): int(epoch * 1e6) for epoch in (0, -0.5, dst_gap_epoch)}
    assert evaluate(spark, epoch_micros, expected, "TIMESTAMP_NTZ") == expected


def test_reject_report_assigns_first_matching_status(spark, rules):
    lines = [*SMALL_LOG, make_click("u", "unknown.test", "n/a"), None]
    assert dict(rows(reject_report(log(spark, lines), rules))) == {
        "ok": 15,
        "short_line": 2,
        "bad_url": 1,
        "unclassified": 2,
        "empty_ts": 1,
        "bad_ts": 1,
    }


def test_file_is_flagged_only_above_ten_percent_malformed_lines(spark):
    valid_lines = [make_click("u", NEWS)] * 9
    assert not file_quality(log(spark, [*valid_lines, "cut"])).first().is_damaged
    assert file_quality(log(spark, [*valid_lines[1:], "cut"])).first().is_damaged


def test_dedupe_clicks_distinguishes_null_and_empty_titles(spark):
    lines = ["u\tx\t\t5", " u\tx\t\t5\t\t", "u\tx\t\t5\t\tmore"]
    deduped_df = dedupe_clicks(to_clicks(log(spark, lines))).select(
        "line_id", "title", "copies"
    )
    assert rows(deduped_df) == [(0, None, 2), (2, "", 1)]
