"""Tests for streaming jobs across micro-batches, failures and replays."""

import bz2
import gc
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from time import monotonic

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import GroupedData
from pyspark.sql.functions import expr

from habitline.cli import STATE_STORE_SETTING, main
from habitline.operators.audience import habitual_audience
from habitline.operators.clicks import to_categorized_clicks, to_visits
from habitline.operators.sequences import sessionize_clicks
from habitline.plans import inputs
from habitline.plans.terms import with_common_ctes
from habitline.streaming import base
from habitline.streaming.audience import LiveAudience, LiveUserTotal, MemberFeed
from habitline.streaming.base import (
    read_feed,
    read_text_feed,
    dedupe_within_arrow_batches,
)
from habitline.streaming.ingest import ClickDedupe, ClickIngest
from habitline.streaming.traffic import HourlyTraffic, LiveSessions, is_on_time
from tests.builders import (
    DAY,
    MIDNIGHT,
    NEWS,
    NOON,
    RULES,
    SMALL_LOG,
    make_edge_case_tables,
    make_click,
    clock,
    make_corrupt_archives,
    make_log_rows,
    make_daily_clicks,
    make_rule_book,
    table,
)
from tests.comparing import assert_matches_sql, query, rows

TABLES = make_edge_case_tables()
ON_TIME_SQL = "epoch_us(arrived_at) - epoch_s * 1000000 BETWEEN 0 AND 259200000000"
LATE_SQL = f"({ON_TIME_SQL}) IS NOT TRUE"
ARROW_BATCH_SIZE = 100


class FileStreamSource:
    """A streaming source directory that receives one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0
        folder.mkdir()

    def deliver(self, batch):
        self.files += 1
        staging_file = self.folder / ".arriving"
        pq.write_table(table("click_log_lines", batch), staging_file)
        os.utime(staging_file, (NOON + self.files, NOON + self.files))
        staging_file.rename(self.folder / f"{self.files}.parquet")

    def run(self, job, *batches):
        for batch in batches:
            self.deliver(batch)
        job.run(read_feed(self.spark, str(self.folder), files_per_batch=1))
        return job.read()

    def run_with_crash(self, job, log_rows):
        """Run the job over three micro-batches, simulating a crash that replays the second.

        The crash occurs after the batch is written to the sink but before its checkpoint commit.
        """
        batch_size = len(log_rows) // 3
        self.run(job, log_rows[:batch_size], log_rows[batch_size : 2 * batch_size])
        for commit_file in self.folder.parent.glob("job/checkpoints/*/commits/*1*"):
            commit_file.unlink()
        return self.run(job, log_rows[2 * batch_size :])


@pytest.fixture
def feed(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return FileStreamSource(spark, tmp_path / "feed")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture(scope="module")
def awkward_rules(spark, awkward_dir):
    return inputs.rules(spark, awkward_dir)


def sort_by_arrival(log_rows):
    return sorted(log_rows, key=lambda row: row[2] or datetime.min)


def test_ingest_writes_each_line_exactly_once(
    spark, feed, path, awkward_dir, awkward_rules
):
    job = ClickIngest(spark, path, awkward_rules)
    expected_sql = """
        SELECT DISTINCT line_id, status, uid, category, day
        FROM all_statuses LEFT JOIN all_visits USING (source, line_id) WHERE source = 'increment'
    """
    result_df = feed.run_with_crash(job, TABLES["click_log_increment"])
    assert_matches_sql(result_df, awkward_dir, with_common_ctes(expected_sql))
    input_lines = {(row[0], row[3]) for row in TABLES["click_log_increment"]}
    assert set(rows(job.quarantine.read().select("line_id", "line"))) < input_lines


def test_ingest_recovers_from_failure_between_sinks(
    spark, feed, path, rules, stop_before_publishing
):
    job = ClickIngest(spark, path, rules)
    stop_before_publishing("/quarantine/")
    with pytest.raises(StreamingQueryException):
        feed.run(job, make_log_rows([make_click("u", NEWS), None]))
    assert rows(feed.run(job).select("line_id", "status")) == [
        (0, "ok"),
        (1, "short_line"),
    ]


def test_dedupe_emits_each_click_exactly_once(spark, feed, path, awkward_dir):
    deduped_df = feed.run_with_crash(
        ClickDedupe(spark, path), TABLES["click_log_lines"]
    )
    distinct_sql = with_common_ctes("SELECT DISTINCT uid, url, epoch_s FROM dated")
    assert_matches_sql(
        deduped_df.select("uid", "url", "epoch_s"), awkward_dir, distinct_sql
    )
    source_rows = query(
        awkward_dir,
        with_common_ctes(f"SELECT {', '.join(deduped_df.columns)} FROM dated"),
    )
    assert set(rows(deduped_df)) < set(source_rows)


def test_streaming_audience_matches_batch_job(
    spark, feed, path, awkward_dir, awkward_rules
):
    result_df = feed.run_with_crash(
        LiveAudience(spark, path, awkward_rules), TABLES["click_log_lines"]
    )
    visits_df = to_visits(inputs.log(spark, awkward_dir), awkward_rules)
    assert rows(result_df) == rows(habitual_audience(visits_df))


def test_streaming_user_count_matches_batch_job(spark, feed, path, awkward_dir):
    job = LiveUserTotal(spark, path)
    assert rows(job.read()) == [(0,)]
    result_df = feed.run_with_crash(job, TABLES["click_log_lines"])
    assert_matches_sql(
        result_df, awkward_dir, with_common_ctes("SELECT * FROM user_total")
    )


def test_job_with_trigger_interval_runs_until_stopped(spark, feed, path):
    job = LiveUserTotal(spark, path)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, read_feed(spark, str(feed.folder)), "1 second")
        try:
            for expected_count, uid in enumerate("ab", 1):
                feed.deliver(make_log_rows([make_click(uid, NEWS)]))
                deadline = monotonic() + 120
                while rows(job.read()) != [(expected_count,)]:
                    assert not future.done() and monotonic() < deadline
        finally:
            for active_query in spark.streams.active:
                active_query.stop()
    future.result()


def test_new_members_are_emitted_once_with_qualifying_day(
    spark, feed, path, rules, stop_before_publishing
):
    job = MemberFeed(spark, path, rules)
    first_batch = make_daily_clicks("quick", NEWS, 3, 0, 2, 1) + make_daily_clicks(
        "slow", NEWS, 7, 8
    )
    first_batch += make_daily_clicks("no", NEWS, 0)
    second_batch = (
        make_daily_clicks("quick", NEWS, 9)
        + make_daily_clicks("slow", NEWS, 8, 0, 7)
        + make_daily_clicks("no", NEWS, 0, 1)
    )
    expected = [("news", "quick", date(2024, 1, 3)), ("news", "slow", date(2024, 1, 1))]
    assert rows(feed.run(job, make_log_rows(first_batch))) == expected[:1]
    stop_before_publishing("/table/")
    with pytest.raises(StreamingQueryException):
        feed.run(job, make_log_rows(second_batch))
    assert (
        rows(
            feed.run(
                job, make_log_rows(first_batch + make_daily_clicks("slow", NEWS, 20))
            )
        )
        == expected
    )


def test_hourly_traffic_accounts_for_all_visits(
    spark, feed, path, awkward_dir, awkward_rules
):
    job = HourlyTraffic(spark, path, awkward_rules)
    hourly_sql = f"""
        SELECT category, floor(epoch_s / 3600)::BIGINT * 3600 AS hour_start_s,
            count(*) AS clicks, count(DISTINCT uid) AS users
        FROM visits WHERE {ON_TIME_SQL} GROUP BY ALL
    """
    result_df = feed.run_with_crash(job, sort_by_arrival(TABLES["click_log_lines"]))
    assert_matches_sql(result_df, awkward_dir, with_common_ctes(hourly_sql))
    late_visits_sql = (
        f"SELECT line_id, file_path, arrived_at, line FROM visits WHERE {LATE_SQL}"
    )
    assert_matches_sql(
        job.read_set_aside(), awkward_dir, with_common_ctes(late_visits_sql)
    )


def test_hourly_traffic_counts_visits_at_max_allowed_lateness(spark, feed, path, rules):
    now = MIDNIGHT + 3 * DAY

    def make_batch(*event_times):
        return [
            (0, "file", clock(now), make_click("u", NEWS, epoch_s))
            for epoch_s in event_times
        ]

    batches = (
        make_batch(MIDNIGHT, now, now + 9000 * DAY),
        make_batch(now),
        make_batch(MIDNIGHT),
    )
    hourly_df = feed.run(HourlyTraffic(spark, path, rules), *batches)
    assert rows(hourly_df) == [("news", MIDNIGHT, 2, 1), ("news", now, 2, 1)]


def test_hourly_traffic_counts_out_of_order_file_after_failure(
    spark, feed, path, rules, stop_before_publishing
):
    def make_batch(epoch_s, *uids):
        return [
            (0, "file", clock(epoch_s), make_click(uid, NEWS, epoch_s)) for uid in uids
        ]

    job = HourlyTraffic(spark, path, rules)
    earlier = NOON - 9 * DAY
    feed.run(
        job, make_batch(earlier, "u"), make_batch(NOON, "u"), make_batch(NOON + 1, "u")
    )
    stop_before_publishing("/visitors/")
    with pytest.raises(StreamingQueryException):
        feed.run(job, make_batch(earlier, "u", "v"))
    hourly_df = feed.run(job, make_batch(earlier, "v"))
    assert rows(hourly_df) == [("news", earlier, 4, 2), ("news", NOON, 2, 1)]


def test_streaming_sessions_match_batch_job_on_unordered_input(
    spark, feed, path, awkward_dir, rules
):
    job = LiveSessions(spark, path)
    clicks_df = to_categorized_clicks(inputs.log(spark, awkward_dir), rules)
    expected_df = sessionize_clicks(clicks_df.where(is_on_time())).drop(
        "hosts", "n_categories"
    )
    assert rows(feed.run_with_crash(job, TABLES["click_log_lines"])) == rows(
        expected_df
    )
    late_clicks_sql = with_common_ctes(f"SELECT line_id FROM dated WHERE {LATE_SQL}")
    assert_matches_sql(
        job.read_set_aside().select("line_id"), awkward_dir, late_clicks_sql
    )


def test_delayed_click_merges_sessions_across_midnight(spark, feed, path):
    def make_batch(*offsets):
        return [
            (0, "file", clock(NOON), make_click("u", NEWS, MIDNIGHT + n))
            for n in offsets
        ]

    job = LiveSessions(spark, path)
    assert feed.run(job, make_batch(-1, 3599)).count() == 2
    assert rows(feed.run(job, make_batch(1799))) == [
        ("u", MIDNIGHT - 1, MIDNIGHT + 3599, 3)
    ]


def test_deduplicates_within_arrow_batches_before_shuffle(spark):
    duplicates_df = spark.range(0, 6000, 1, 2).selectExpr(
        "if(id % 2 = 0, 'hot', NULL) AS uid", "id"
    )
    assert rows(dedupe_within_arrow_batches(duplicates_df, ["uid"])) == [
        (None, 1),
        (None, 3001),
        ("hot", 0),
        ("hot", 3000),
    ]


def test_streaming_supports_exact_rules_above_broadcast_limit(spark, feed, path):
    rule_book = make_rule_book(spark, RULES, max_rules=4)
    assert not rule_book.is_broadcast
    result_df = feed.run(LiveAudience(spark, path, rule_book), make_log_rows(SMALL_LOG))
    assert rows(result_df) == [("news", 1), ("social", 1)]


@pytest.mark.parametrize(
    ("job_type", "summary", "expected"),
    [
        (ClickIngest, "count(*)", {"news": 6, "social": 3, "shopping": 2, "video": 3}),
        (
            HourlyTraffic,
            "sum(clicks)",
            {"news": 5, "social": 3, "shopping": 2, "video": 3},
        ),
        (LiveAudience, "sum(users)", {"news": 1, "social": 1}),
        (MemberFeed, "max(uid)", {"news": "u1", "social": "u3"}),
    ],
)
def test_streaming_supports_wildcards_above_broadcast_limit(
    spark, feed, path, job_type, summary, expected
):
    rule_book = make_rule_book(spark, RULES, max_rules=2)
    assert rule_book.wildcards is None
    reordered_lines = SMALL_LOG[::2] + SMALL_LOG[1::2]
    log_rows = [
        (n, "file", clock(NOON + 2 * DAY), line)
        for n, line in enumerate(reordered_lines)
    ]
    result_df = feed.run_with_crash(job_type(spark, path, rule_book), log_rows)
    summary_df = (
        result_df.where("category != 'lottery'").groupBy("category").agg(expr(summary))
    )
    assert dict(summary_df.collect()) == expected


def test_state_size_and_file_count_are_bounded(spark, feed, path, rules, monkeypatch):
    monkeypatch.setattr(base, "BATCHES_PER_COMPACTION", 3)
    job = MemberFeed(spark, path, rules)
    batches = [
        make_log_rows(
            make_daily_clicks("loyal", NEWS, *range(5 * n, 5 * n + 5))
            + make_daily_clicks(n, NEWS, 0, 1, 2)
        )
        for n in range(3)
    ]
    members_df = feed.run(job, *batches)
    assert (members_df.count(), len(members_df.inputFiles())) == (4, 1)
    state_df = spark.read.format("statestore").load(f"{path}/checkpoints/members")
    assert rows(state_df.selectExpr("size(value.groupState.days)")) == [(3,)] * 4


@pytest.fixture
def most_frames_held(tmp_path, configure, monkeypatch):
    """Sample the number of live pandas DataFrames in a stateful worker.

    Return a callable that reports the peak count.
    """
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_BATCH_SIZE)
    original_apply = GroupedData.applyInPandasWithState
    counts_dir = tmp_path / "counts"
    counts_dir.mkdir()

    def apply_and_count(grouped_data, update_fn, *args):
        def count_and_update(key, batches, state):
            if key[1].endswith("00"):
                gc.collect()
                df_count = sum(type(obj) is pd.DataFrame for obj in gc.get_objects())
                (counts_dir / str(df_count)).touch()
            yield from update_fn(key, batches, state)

        return original_apply(grouped_data, count_and_update, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", apply_and_count)
    return lambda: max(int(count_file.name) for count_file in counts_dir.iterdir())


def make_log_with_one_habitual_user():
    return make_log_rows(
        [make_click(n, NEWS) for n in range(2000)]
        + make_daily_clicks("loyal", NEWS, 0, 1, 2)
    )


def test_membership_job_bounds_worker_memory_for_non_members(
    spark, feed, path, rules, most_frames_held
):
    members_df = feed.run(
        MemberFeed(spark, path, rules), make_log_with_one_habitual_user()
    )
    assert rows(members_df) == [("news", "loyal", date(2024, 1, 3))]
    assert most_frames_held() < 2 * ARROW_BATCH_SIZE


def test_audience_job_bounds_worker_memory_for_returning_users(
    spark, feed, path, rules, most_frames_held
):
    log_rows = make_log_with_one_habitual_user()
    assert rows(feed.run(LiveAudience(spark, path, rules), log_rows, log_rows)) == [
        ("news", 1)
    ]
    assert most_frames_held() < 2 * ARROW_BATCH_SIZE


def test_deduplicated_click_table_is_compacted(spark, feed, path, monkeypatch):
    monkeypatch.setattr(base, "BATCHES_PER_COMPACTION", 3)
    job = ClickDedupe(spark, path)
    assert rows(job.read()) == []
    deduped_df = feed.run(
        job,
        *[make_log_rows(make_daily_clicks("loyal", NEWS, n, n + 1)) for n in range(3)],
    )
    assert (deduped_df.count(), len(deduped_df.inputFiles())) == (4, 1)


@pytest.mark.parametrize("damage", make_corrupt_archives())
def test_text_stream_fails_on_corrupt_archive(spark, feed, path, damage):
    (feed.folder / "log.bz2").write_bytes(make_corrupt_archives()[damage])
    job = LiveUserTotal(spark, path)
    with pytest.raises(StreamingQueryException, match="broken bzip2 archive"):
        job.run(read_text_feed(spark, str(feed.folder)))
    assert not job.total.exists()


@pytest.fixture
def stream_text(spark, feed, path, tmp_path):
    """Run the stream command on one bzip2-compressed text file with a noon modification time."""

    def run(job_name, lines, *options):
        rule_file = tmp_path / "rules"
        log_file = feed.folder / "log.bz2"
        rule_file.write_text("\n".join(RULES), encoding="utf-8")
        log_file.write_bytes(bz2.compress("\n".join(lines).encode()))
        os.utime(log_file, (NOON, NOON))
        main(
            [
                "stream",
                job_name,
                str(feed.folder),
                path,
                "--text",
                "--rules",
                str(rule_file),
                *options,
            ]
        )

    yield run
    spark.conf.unset(STATE_STORE_SETTING)


def test_stream_command_applies_options_and_uses_rocksdb(
    spark, rules, path, tmp_path, stream_text
):
    midnight_clicks = [make_click("u", NEWS, MIDNIGHT + 16 * 3600 - n) for n in (0, 1)]
    stream_text(
        "audience", midnight_clicks, "--min-days", "2", "--time-zone", "Asia/Shanghai"
    )
    assert rows(LiveAudience(spark, path, rules).read()) == [("news", 1)]
    assert "RocksDB" in (tmp_path / "job/checkpoints/members/offsets/0").read_text()


def test_text_stream_uses_file_modification_time_as_arrival_time(
    spark, rules, path, stream_text
):
    lines = [
        make_click("a", NEWS),
        make_click("a", NEWS),
        make_click("b", NEWS),
        make_click("early", NEWS, NOON + 1),
    ]
    stream_text("hourly-traffic", lines)
    assert rows(HourlyTraffic(spark, path, rules).read()) == [("news", NOON, 3, 2)]
