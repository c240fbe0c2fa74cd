"""End-to-end tests for the jobs that build reports from text files, and for their CLI."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from habitline.cli import main
from habitline.jobs import extracts, text_reports
from habitline.jobs.chain import run_chain
from habitline.jobs.click_store import ClickStore
from habitline.jobs.incremental import UserRegistry
from habitline.plans import inputs
from habitline.plans.terms import with_common_ctes
from tests.builders import (
    NEWS,
    RULES,
    SMALL_LOG,
    make_click,
    log,
    make_log_rows,
    make_daily_clicks,
    make_rule_book,
    write_tables,
)
from tests.comparing import assert_matches_sql, read_report_files, report_lines, rows

EXPECTED_CHAINED_SUMMARY = ["AllUIDCount\t9", "news\t1", "social\t1"]


@pytest.fixture
def write_text(tmp_path):
    def write(name, lines):
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        return str(tmp_path / name)

    return write


@pytest.fixture
def logs(write_text):
    return [
        write_text("first.log", SMALL_LOG[::2]),
        write_text("second.log", SMALL_LOG[1::2]),
    ]


@pytest.fixture
def rule_file(write_text):
    return write_text("rules.txt", RULES)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_habitual_audience_reports_skipped_lines(
    spark, logs, rule_file, output, caplog
):
    skipped_counts = text_reports.run_habitual_audience(
        spark, logs, output, 1, rule_file=rule_file
    )
    assert read_report_files(output) == [["news\t1", "social\t1"]]
    reasons = ["short_line", "bad_url", "unclassified", "empty_ts", "bad_ts"]
    assert skipped_counts == dict.fromkeys(reasons, 1)
    for message in (
        "line 6: duplicate_exact",
        "line 11: malformed",
        "skipped 1 lines: bad_url",
    ):
        assert message in caplog.text
    dir_entries = {path.name for path in Path(output).parent.iterdir()}
    assert dir_entries == {"first.log", "second.log", "rules.txt", "out"}


def test_malformed_lines_are_written_to_rejects_dir(
    spark, write_text, rule_file, output
):
    path = write_text("log", [*SMALL_LOG, "", ' "x"\t ', ' "x"\t '])
    main(
        [
            "habitual-audience",
            path,
            output,
            "1",
            "--rules",
            rule_file,
            "--rejects",
            f"{output}2",
        ]
    )
    assert read_report_files(output) == [["news\t1", "social\t1"]]
    assert rows(spark.read.parquet(f"{output}2")) == [
        (f"file:{path}", "bad_ts", f"u9\thttp://{NEWS}/\t\tn/a\tt"),
        (f"file:{path}", "bad_url", f"u6\thttps://{NEWS}/\t\t1704110400\tt"),
        (f"file:{path}", "short_line", ""),
        (f"file:{path}", "short_line", '"x"'),
        (f"file:{path}", "short_line", '"x"'),
        (f"file:{path}", "short_line", f"u10\thttp://{NEWS}/"),
    ]


def test_total_users(spark, logs, output):
    assert text_reports.run_total_users(spark, logs, output, 3) == {"short_line": 1}
    assert report_lines(output) == ["1\t9"]


def test_total_users_is_zero_for_empty_log(spark, tmp_path, output):
    (tmp_path / "empty.log").touch()
    main(["total-users", str(tmp_path / "empty.log"), output, "1"])
    assert report_lines(output) == ["1\t0"]


def test_merged_summary(spark, write_text, output):
    input_paths = [
        write_text("a", ["news\tu1", "40", "oops", ""]),
        write_text("b", ["18", "a\tb\tc"]),
    ]
    assert text_reports.run_merged_summary(spark, input_paths, output, 1) == {
        "not_an_integer": 2
    }
    assert read_report_files(output) == [["AllUIDCount\t58", "news\t1"]]


def test_cli_options_are_passed_to_jobs(spark, logs, rule_file, output):
    options = ["--rules", rule_file, "--time-zone", "Asia/Shanghai"]
    main(["habitual-audience", *logs, output, "2", *options])
    assert report_lines(output) == ["news\t1", "social\t1", "video\t1"]

    options = ["--rules", rule_file, "--min-days", "2", "--name-contains", "first"]
    main(["habitual-users", *logs, f"{output}2", "1", *options])
    assert read_report_files(f"{output}2") == [["news\tu1", "social\tu3", "video\tu5"]]


def test_failed_job_leaves_no_output(spark, logs, output):
    with pytest.raises(AnalysisException):
        main(["habitual-audience", *logs, output, "1", "--rules", f"{output}.missing"])
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "arguments", [[], ["in", "out"], ["out", "1"], ["in", "out", "0"]]
)
def test_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["total-users", *arguments])
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_cli_exits_nonzero_when_output_dir_exists(logs, tmp_path):
    command = [
        sys.executable,
        "-m",
        "habitline",
        "total-users",
        *logs,
        str(tmp_path),
        "1",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode != 0
    assert "already exists" in result.stderr


@pytest.mark.parametrize(
    ("stage", "attempts"), [("members", [2, 1, 1]), ("summary", [1, 1, 2])]
)
def test_interrupted_chain_reruns_only_incomplete_stage(
    spark, rules, tmp_path, stop_before_publishing, stage, attempts
):
    stop_before_publishing(f"/{stage}/")
    with pytest.raises(InterruptedError):
        run_chain(log(spark, SMALL_LOG), rules, str(tmp_path), 2)
    stage_dirs = run_chain(log(spark, SMALL_LOG), rules, str(tmp_path), 2)
    assert list(map(report_lines, stage_dirs)) == [
        ["news\tu1", "social\tu3"],
        ["9"],
        EXPECTED_CHAINED_SUMMARY,
    ]
    assert [
        len(list(Path(stage_dir).parent.glob("attempt-*"))) for stage_dir in stage_dirs
    ] == attempts


@pytest.mark.parametrize("num_files", [1, 4])
def test_chain_preserves_leading_bom_in_category(spark, tmp_path, num_files):
    log_df = log(
        spark,
        [line for n in range(12) for line in make_daily_clicks(f"u{n}", NEWS, 0, 1, 2)],
    )
    stage_dirs = run_chain(
        log_df, make_rule_book(spark, [f"{NEWS}\t\ufeffnews"]), str(tmp_path), num_files
    )
    assert report_lines(stage_dirs.summary) == ["AllUIDCount\t12", "\ufeffnews\t12"]


def test_query_side_output_persists_after_process_exit(spark, small_dir, output):
    arguments = ["query", "click_share_without_heavy_users", small_dir, output]
    stdout = subprocess.check_output(
        [sys.executable, "-m", "habitline", *arguments],
        cwd=Path(__file__).parents[1],
        text=True,
        timeout=300,
    )
    assert stdout.splitlines()[-2:] == [f"{output}/result", f"{output}/stored"]
    assert spark.read.parquet(f"{output}/stored").columns == ["uid", "clicks"]


def test_chain_command_prints_summary_path(spark, logs, rule_file, output, capsys):
    main(["chain", *logs, output, "2", "--rules", rule_file])
    assert report_lines(capsys.readouterr().out.strip()) == EXPECTED_CHAINED_SUMMARY


def test_merge_commands_update_incremental_state(
    spark, logs, rule_file, output, capsys
):
    for name, path in zip(("first", "second"), logs):
        main(["merge-activity", path, output, "--name", name, "--rules", rule_file])
        main(["merge-users", path, f"{output}2", "--name", name])
    assert capsys.readouterr().out == "news\t0\t1\nsocial\t0\t1\n"
    assert UserRegistry(spark, f"{output}2").users().count() == 9


def test_click_store_ingest_upsert_and_backfill_commands(
    spark, tmp_path, write_text, rule_file, output, capsys
):
    data_dir = write_tables(
        tmp_path,
        click_log_lines=make_log_rows(make_daily_clicks("u", NEWS, 0, 1)),
        click_log_increment=make_log_rows(
            make_daily_clicks("v", NEWS, 1, 2), first_id=1
        ),
    )
    for command, name in (
        ("ingest", "click_log_lines"),
        ("upsert", "click_log_increment"),
    ):
        main(
            [
                command,
                f"{data_dir}/{name}.parquet",
                output,
                "--name",
                name,
                "--rules",
                rule_file,
            ]
        )
    main(
        [
            "backfill",
            output,
            "--name",
            "next",
            "--rules",
            write_text("next", ["*.news\tpress"]),
        ]
    )
    assert capsys.readouterr().out == "3 clicks changed category\n"
    clicks_df = (
        ClickStore(spark, output).clicks.read().select("line_id", "uid", "category")
    )
    assert rows(clicks_df) == [(0, "u", "press"), (1, "v", "press"), (2, "v", "press")]


def test_tabulate_converts_text_logs_to_query_input_tables(
    spark, logs, rule_file, output
):
    main(["tabulate", *logs, output, "--rules", rule_file])
    assert inputs.log(spark, output).select("line_id").distinct().count() == len(
        SMALL_LOG
    )
    main(["query", "habitual_audience", output, f"{output}2"])
    assert rows(spark.read.parquet(f"{output}2/result")) == [("news", 1), ("social", 1)]


def test_panel_preserves_full_history_of_sampled_users(spark, awkward_dir, output):
    extracts.write_panel(inputs.log(spark, awkward_dir), output)
    sample_sql = "SELECT line_id, file_path, arrived_at, line FROM clicks WHERE md5(uid)[1] <= '3'"
    assert_matches_sql(
        spark.read.parquet(output), awkward_dir, with_common_ctes(sample_sql)
    )


def test_heavy_users_are_written_with_total_click_counts(spark, rules, output):
    lines = [
        "a\tx\t\t1",
        "b\tx\t\t1",
        *[make_click("busy", NEWS)] * 20,
        "busy\tx\t\tn/a",
    ]
    shares_df = extracts.click_share_without_heavy_users(
        log(spark, lines), rules, output
    )
    assert rows(shares_df) == [("news", 20, 0, 1.0, None)]
    assert rows(spark.read.parquet(output)) == [("busy", 21)]
