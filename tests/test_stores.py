"""Tests for stored tables: the files each write affects and recovery from partial failures."""

from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from habitline.cli import main
from habitline.jobs.click_store import ClickStore
from habitline.jobs.erasure import UserStores
from habitline.jobs.incremental import ActivityStore, UserRegistry
from habitline.operators.clicks import to_clicks, to_visits
from habitline.plans.stores import compact_click_table
from habitline.plans.terms import with_common_ctes
from habitline.sources import stored_table
from habitline.sources.stored_table import StoredTable
from habitline.sources.upkeep import compact, count_files_per_day
from tests.builders import (
    DAY,
    NEWS,
    NOON,
    VIDEO,
    make_click,
    log,
    make_daily_clicks,
    make_rule_book,
)
from tests.comparing import assert_matches_sql, rows

INITIAL_LOG = [
    *make_daily_clicks("kept", VIDEO, 0),
    make_click("undated", NEWS, ""),
    *make_daily_clicks("moved", NEWS, 1),
    *make_daily_clicks("deleted", NEWS, 2),
    make_click("repaired", NEWS, "n/a"),
]
INCREMENTAL_LOG = [
    *make_daily_clicks("moved", NEWS, 5),
    None,
    *make_daily_clicks("repaired", NEWS, 0),
    make_click("new", "x.test"),
]


def january(day):
    return date(2024, 1, day)


def count_uids_on_disk(directory):
    parts = [
        pq.ParquetFile(part).read().to_pydict()
        for part in Path(directory).rglob("part-*")
    ]
    return Counter(uid for part in parts for uid in part.get("uid", []))


@pytest.fixture
def store(spark, rules, tmp_path):
    click_store = ClickStore(spark, str(tmp_path))
    click_store.ingest(log(spark, INITIAL_LOG), rules, "first")
    return click_store


def test_replayed_batch_is_ignored_and_reads_are_snapshot_isolated(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "odd [name] *"), "id BIGINT")
    assert rows(table.read(missing_ok=True)) == []
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id in (0, 0, 1, 2, 2, 3, 4):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    snapshot_df = table.read()
    table.replace(spark.range(9, 10))
    assert rows(snapshot_df) == [(n,) for n in range(5)]
    assert rows(table.read()) == [(9,)]


def test_ingest_retry_does_not_lose_or_duplicate_rows(
    spark, rules, store, stop_before_publishing
):
    stop_before_publishing("/clicks/")
    with pytest.raises(InterruptedError):
        store.ingest(log(spark, INITIAL_LOG), rules, "first")
    store.ingest(log(spark, INITIAL_LOG), rules, "first")
    assert rows(store.clicks.read().select("line_id")) == [(0,), (2,), (3,)]
    assert rows(store.quarantine.read()) == [
        (1, "day/file", INITIAL_LOG[1], "empty_ts"),
        (4, "day/file", INITIAL_LOG[4], "bad_ts"),
    ]


def test_reading_one_day_prunes_other_partitions(store):
    day_df = store.clicks.read({january(2)})
    assert rows(day_df.select("uid")) == [("moved",)]
    assert ["day=2024-01-02" in file_path for file_path in day_df.inputFiles()] == [
        True
    ]


def test_upsert_does_not_rewrite_files_until_compaction(spark, rules, tmp_path):
    store = ClickStore(spark, str(tmp_path))
    days = range(4)
    store.ingest(
        log(spark, make_daily_clicks("old", NEWS, *days, *days)), rules, "first"
    )
    initial_files = set(store.clicks.read().inputFiles())
    store.upsert(log(spark, make_daily_clicks("new", NEWS, *days)), rules, "second")
    assert initial_files < set(store.clicks.read().inputFiles())
    assert count_uids_on_disk(tmp_path) == {"old": 8, "new": 4}
    merged_rows = rows(store.clicks.read())
    assert [row[1] for row in merged_rows] == ["new"] * 4 + ["old"] * 4

    assert store.compact() == []
    assert rows(store.clicks.read()) == merged_rows
    assert count_uids_on_disk(tmp_path) == {"old": 4, "new": 4}
    assert not store.clicks.version().superseded


def test_compaction_rewrites_fragmented_partitions_and_preserves_rows(
    spark, rules, store, stop_before_publishing
):
    late_lines = [
        *make_daily_clicks("late", NEWS, 1),
        make_click("late", "x.test", NOON + DAY),
    ]
    store.upsert(log(spark, late_lines, first_id=9), rules, "second")
    rows_before = rows(store.clicks.read())
    unchanged_files = store.visits(january(3)).inputFiles()
    assert count_files_per_day(store.clicks) == {
        january(1): 1,
        january(2): 2,
        january(3): 1,
    }
    stop_before_publishing("/clicks/")
    with pytest.raises(InterruptedError):
        store.compact()
    assert rows(store.clicks.read()) == rows_before

    store.compact()
    assert rows(store.clicks.read()) == rows_before
    assert store.visits(january(3)).inputFiles() == unchanged_files
    assert len(list(Path(store.path, "clicks").rglob("part-*"))) == 3
    version = store.clicks.version()
    store.compact()
    assert store.clicks.version() == version


def test_compaction_uses_target_file_size(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id BIGINT")
    table.append(spark.range(0, 40_000, 1, 20).selectExpr("xxhash64(id) AS id"))
    compact(table, target_bytes=80_000)
    assert 1 < count_files_per_day(table)[None] <= 5
    assert table.read().distinct().count() == table.read().count() == 40_000


def test_stale_files_from_previous_runs_are_listed_but_not_deleted(
    store, monkeypatch, capsys
):
    monkeypatch.setattr(stored_table, "_OWN_CHANGES", set())
    [old_file] = store.clicks.read({january(1)}).inputFiles()
    main(["expire", store.path, "--before", "2024-01-02"])
    main(["compact", store.path])
    assert (
        capsys.readouterr().out.split()
        == [str(Path(urlparse(old_file).path).parent)] * 2
    )
    assert "kept" in count_uids_on_disk(store.path)


def test_batches_are_compacted_to_one_file_per_day(spark, small_dir):
    expected_sql = """
        SELECT line_id, uid, url, referrer, title, epoch_s, day, host, category,
            count(DISTINCT [arrived_at::DATE]) OVER (PARTITION BY day) AS files_before,
            1 AS files_after
        FROM dated
    """
    assert_matches_sql(
        compact_click_table(spark, small_dir), small_dir, with_common_ctes(expected_sql)
    )


@pytest.mark.parametrize("stop_at", ["/history/", "/clicks/"])
def test_expire_preserves_totals_across_failures_and_retries(
    spark, rules, tmp_path, stop_before_publishing, stop_at
):
    store = ClickStore(spark, str(tmp_path))
    lines = make_daily_clicks("u", NEWS, 0, 0, 1, 5) + make_daily_clicks(
        "gone", "x.test", 0
    )
    store.ingest(log(spark, lines), rules, "first")
    stop_before_publishing(stop_at)
    with pytest.raises(InterruptedError):
        store.expire(january(9))
    for _ in range(2):
        store.expire(january(2))
    assert rows(store.totals()) == [(None, 1, 1, 0, None), ("news", 1, 2, 2, 1)]
    assert count_uids_on_disk(tmp_path / "clicks") == {"u": 2}

    store.upsert(log(spark, make_daily_clicks("u", NEWS, 0), first_id=9), rules, "late")
    store.expire(january(3))
    assert rows(store.totals()) == [(None, 1, 1, 0, None), ("news", 2, 4, 1, 1)]


def test_erasure_removes_users_from_all_files(
    spark, rules, tmp_path, stop_before_publishing, caplog
):
    click_store = ClickStore(spark, str(tmp_path / "store"))
    activity_store = ActivityStore(spark, str(tmp_path / "activity"))
    registry = UserRegistry(spark, str(tmp_path / "users"))
    ann_lines = [*make_daily_clicks("ann", NEWS, 3, 0, 1, 2), " ann\tcut"]
    log_df = log(spark, ann_lines + make_daily_clicks("Ann", NEWS, 0, 1))
    click_store.ingest(log_df, rules, "first")
    activity_store.merge(click_store.visits(), "first")
    registry.merge(to_clicks(log_df), "first")
    click_store.upsert(log(spark, [None]), rules, "second")
    click_store.expire(january(2))

    (tmp_path / "requests").write_text("ann\nann\nnobody\n")
    options = [
        f"--{name}={tmp_path / name}" for name in ("requests", "activity", "users")
    ]
    stop_before_publishing("/quarantine/")
    with pytest.raises(InterruptedError):
        main(["erase", click_store.path, *options])
    main(["erase", click_store.path, *options])
    assert (
        "{'clicks': 0, 'quarantine': 1, 'history': 1, 'activity': 4, 'users': 1}"
        in caplog.text
    )
    assert set(count_uids_on_disk(tmp_path)) == {"Ann"}
    assert rows(UserStores(click_store, activity_store, registry).inventory()) == [
        ("activity", "Ann", 2),
        ("clicks", "Ann", 1),
        ("history", "Ann", 1),
        ("quarantine", "", 1),
        ("users", "Ann", 1),
    ]


@pytest.mark.parametrize("stop_at", ["/quarantine/", "/clicks/"])
def test_upsert_is_idempotent_after_failure(
    spark, rules, store, stop_before_publishing, stop_at
):
    batch_df = log(spark, INCREMENTAL_LOG, first_id=2)
    before_df = store.clicks.read()
    unchanged_files = store.clicks.read({january(1)}).inputFiles()
    stop_before_publishing(stop_at)
    with pytest.raises(InterruptedError):
        store.upsert(batch_df, rules, "second")
    assert rows(store.clicks.read()) == rows(before_df)

    store.upsert(batch_df.union(batch_df), rules, "second")
    assert set(unchanged_files) < set(store.clicks.read().inputFiles())
    upserted_df = store.clicks.read()
    store.upsert(batch_df, rules, "second")
    assert rows(store.clicks.read()) == rows(upserted_df)
    assert rows(upserted_df.select("line_id", "uid", "day", "origin")) == [
        (0, "kept", january(1), "first"),
        (2, "moved", january(6), "second"),
        (4, "repaired", january(1), "second"),
        (5, "new", january(1), "second"),
    ]
    reasons_df = store.quarantine.read().select("line_id", "reason")
    assert rows(reasons_df) == [(1, "empty_ts"), (3, "short_line")]


@pytest.mark.parametrize("stop_at", ["/changes/", "/clicks/"])
def test_backfill_preserves_change_log_on_retry(
    spark, store, stop_before_publishing, stop_at
):
    draft_rules = make_rule_book(spark, [f"{VIDEO}\tvideo"])
    unchanged_files = store.clicks.read({january(1)}).inputFiles()
    stop_before_publishing(stop_at)
    with pytest.raises(InterruptedError):
        store.backfill(draft_rules, "next")
    for _ in range(2):
        assert rows(store.backfill(draft_rules, "next")) == [
            (2, january(2), NEWS, "news", None),
            (3, january(3), NEWS, "news", None),
        ]
    backfilled_df = store.clicks.read()
    assert rows(backfilled_df.select("line_id", "category")) == [
        (0, "video"),
        (2, None),
        (3, None),
    ]
    assert set(unchanged_files) < set(backfilled_df.inputFiles())


def test_activity_accumulates_across_batches(
    spark, rules, tmp_path, stop_before_publishing
):
    activity_store = ActivityStore(spark, str(tmp_path))
    initial_lines = make_daily_clicks("old", NEWS, 0, 1, 2) + make_daily_clicks(
        "late", NEWS, 1, 2
    )
    initial_lines += make_daily_clicks("same", NEWS, 0, 1)
    incremental_df = to_visits(
        log(
            spark,
            make_daily_clicks("late", NEWS, -400) + make_daily_clicks("same", NEWS, 1),
        ),
        rules,
    )
    activity_store.merge(to_visits(log(spark, initial_lines), rules), "first")
    stop_before_publishing("versions")
    with pytest.raises(InterruptedError):
        activity_store.merge(incremental_df, "second")
    for _ in range(2):
        activity_store.merge(incremental_df, "second")
        assert rows(activity_store.audience()) == [("news", 1, 2)]
    activity_store.merge(incremental_df.limit(0), "third")
    assert rows(activity_store.audience()) == [("news", 2, 2)]


def test_new_user_stays_new_when_batch_is_replayed(spark, tmp_path):
    registry = UserRegistry(spark, str(tmp_path))
    first_batch = make_daily_clicks("gone", NEWS, 1) + make_daily_clicks(
        "back", NEWS, 3
    )
    registry.merge(to_clicks(log(spark, first_batch)), "first")
    for _ in range(2):
        second_batch = [
            *make_daily_clicks("back", NEWS, 0),
            make_click("undated", NEWS, "n/a"),
            "short\tline",
        ]
        registry.merge(to_clicks(log(spark, second_batch)), "second")
        assert rows(registry.users()) == [
            ("back", january(1), january(4), "returning"),
            ("gone", january(2), january(2), "absent"),
            ("undated", None, None, "new"),
        ]


def test_merge_writes_only_incremental_changes(spark, rules, tmp_path):
    activity_store = ActivityStore(spark, str(tmp_path / "activity"))
    registry = UserRegistry(spark, str(tmp_path / "users"))
    batches = {
        "first": make_daily_clicks("idle", NEWS, 0)
        + make_daily_clicks("same", NEWS, 0)
        + make_daily_clicks("back", NEWS, 0),
        "second": make_daily_clicks("same", NEWS, 0)
        + make_daily_clicks("back", NEWS, 0, 1, 2),
    }
    for batch_name, lines in batches.items():
        activity_store.merge(to_visits(log(spark, lines), rules), batch_name)
        registry.merge(to_clicks(log(spark, lines)), batch_name)
    assert count_uids_on_disk(tmp_path / "activity") == {
        "idle": 1,
        "same": 1,
        "back": 2,
    }
    # A returning user has three records on disk: the old row, its tombstone and the new row.
    assert count_uids_on_disk(tmp_path / "users") == {"idle": 1, "same": 3, "back": 3}
    assert rows(activity_store.audience()) == [("news", 0, 1)]

    click_store = ClickStore(spark, str(tmp_path / "store"))
    click_store.ingest(log(spark, batches["first"]), rules, "first")
    stores = UserStores(click_store, activity_store, registry)
    erased_counts = stores.erase(spark.createDataFrame([("back",)], "uid STRING"))
    assert erased_counts == {"clicks": 1, "quarantine": 0, "activity": 3, "users": 1}
    assert stores.remove_replaced() == []
    assert set(count_uids_on_disk(tmp_path)) == {"idle", "same"}
    states_df = registry.users().select("uid", "state")
    assert rows(states_df) == [("idle", "absent"), ("same", "returning")]


def test_compacted_state_still_distinguishes_latest_batch(spark, rules, tmp_path):
    activity_store = ActivityStore(spark, str(tmp_path / "activity"))
    registry = UserRegistry(spark, str(tmp_path / "users"))
    batches = [
        (
            "odd week",
            make_daily_clicks("slow", NEWS, 0)
            + make_daily_clicks("gone", NEWS, 0, 1, 2),
        ),
        ("even week", make_daily_clicks("slow", NEWS, 7)),
        (
            "odd week",
            make_daily_clicks("slow", NEWS, 14) + make_daily_clicks("new", NEWS, 14),
        ),
    ]
    for batch_name, lines in batches:
        activity_store.merge(
            to_visits(log(spark, lines), rules), batch_name, max_folders=2
        )
        registry.merge(to_clicks(log(spark, lines)), batch_name, max_folders=2)
    assert [
        len(state.table.version().folders) for state in (activity_store, registry)
    ] == [1, 1]
    assert rows(activity_store.audience()) == [("news", 1, 2)]
    assert rows(registry.users()) == [
        ("gone", january(1), january(3), "absent"),
        ("new", january(15), january(15), "new"),
        ("slow", january(1), january(15), "returning"),
    ]
