"""Command-line interface: ``python -m habitline <command> ...``. Exits non-zero on any failure."""

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from habitline import plans
from habitline.functions.times import UTC
from habitline.jobs import text_reports
from habitline.jobs.chain import run_chain
from habitline.jobs.click_store import ClickStore
from habitline.jobs.erasure import UserStores
from habitline.jobs.incremental import ActivityStore, UserRegistry
from habitline.jobs.tabulate import write_data_folder
from habitline.jobs.text_reports import load_rule_file
from habitline.operators.activity import MIN_DAYS
from habitline.operators.clicks import to_clicks, to_visits
from habitline.sources import files
from habitline.sources.tables import LOG_SCHEMA
from habitline.sources.text import read_rule_file, scan_logs
from habitline.sources.upkeep import TARGET_FILE_BYTES
from habitline.streaming.audience import LiveAudience, LiveUserTotal, MemberFeed
from habitline.streaming.base import read_feed, read_text_feed
from habitline.streaming.ingest import ClickDedupe, ClickIngest
from habitline.streaming.traffic import HourlyTraffic, LiveSessions

STREAMS = {
    "ingest": ClickIngest,
    "dedupe": ClickDedupe,
    "audience": LiveAudience,
    "total-users": LiveUserTotal,
    "new-members": MemberFeed,
    "hourly-traffic": HourlyTraffic,
    "sessions": LiveSessions,
}

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("habitline").setLevel(args.log_level)
    builder = SparkSession.builder.appName(f"habitline {args.command}")
    args.run(builder.config("spark.ui.enabled", "false").getOrCreate(), args)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in :mod:`habitline.plans`, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.name not in ("inputs", "terms")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "habitline", description="Audience analytics for browser click logs."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *argument_groups: Callable) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_groups:
            add_arguments(subparser)

    member_report_args = (_text_inputs, _report, _rules, _membership)
    add_command("habitual-audience", _habitual_audience, *member_report_args, _rejects)
    add_command("total-users", _total_users, _text_inputs, _report)
    add_command("merged-summary", _merged_summary, _text_inputs, _report)
    add_command("habitual-users", _habitual_users, *member_report_args)
    add_command("chain", _chain, *member_report_args)
    add_command("tabulate", _tabulate, _text_inputs, _output, _rules)
    add_command("ingest", _ingest, _table_inputs, _store, _name, _rules)
    add_command("upsert", _upsert, _table_inputs, _store, _name, _rules)
    add_command("backfill", _backfill, _store, _name, _rules)
    add_command("compact", _compact, _store, _file_size)
    add_command("expire", _expire, _store, _cutoff)
    add_command("erase", _erase, _store, _requests)
    add_command(
        "merge-activity",
        _merge_activity,
        _text_inputs,
        _store,
        _name,
        _rules,
        _membership,
    )
    add_command("merge-users", _merge_users, _text_inputs, _store, _name)
    add_command("stream", _stream, _stream_jobs)
    add_command("query", _query, _query_names)
    return parser


def _habitual_audience(spark: SparkSession, args: Namespace) -> None:
    """Count each category's users who visited it on several days."""
    options = _get_report_options(args) | _get_membership_options(args)
    text_reports.run_habitual_audience(spark, **options, rejects=args.rejects)


def _total_users(spark: SparkSession, args: Namespace) -> None:
    """Count the distinct users."""
    text_reports.run_total_users(spark, **_get_report_options(args))


def _merged_summary(spark: SparkSession, args: Namespace) -> None:
    """Merge the membership lines and user totals of earlier runs."""
    text_reports.run_merged_summary(spark, **_get_report_options(args))


def _habitual_users(spark: SparkSession, args: Namespace) -> None:
    """List each category's habitual users."""
    text_reports.run_habitual_users(
        spark, **_get_report_options(args), **_get_membership_options(args)
    )


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the membership, user total and summary stages, and print the summary path."""
    lines = scan_logs(spark, args.inputs, args.name_contains)
    rules = load_rule_file(spark, args.rules)
    output_dirs = run_chain(
        lines, rules, args.output, args.num_files, args.min_days, args.time_zone
    )
    print(output_dirs.summary)


def _tabulate(spark: SparkSession, args: Namespace) -> None:
    """Convert text logs and a rule file to Parquet tables for queries."""
    lines = scan_logs(spark, args.inputs, args.name_contains)
    write_data_folder(lines, read_rule_file(spark, args.rules), args.output)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a full log into a click store."""
    lines = spark.read.schema(LOG_SCHEMA).parquet(*args.inputs)
    ClickStore(spark, args.store).ingest(
        lines, load_rule_file(spark, args.rules), args.name
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch into a click store."""
    lines = spark.read.schema(LOG_SCHEMA).parquet(*args.inputs)
    ClickStore(spark, args.store).upsert(
        lines, load_rule_file(spark, args.rules), args.name
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Reclassify a click store with a new version of the rules."""
    changes = ClickStore(spark, args.store).backfill(
        load_rule_file(spark, args.rules), args.name
    )
    print(f"{changes.count()} clicks changed category")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a click store's small files, and print the directories that are no longer in use."""
    for stale_dir in ClickStore(spark, args.store).compact(args.file_bytes):
        print(stale_dir)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Roll up old clicks into daily counts, and print the directories that still contain them."""
    for stale_dir in ClickStore(spark, args.store).expire(args.before):
        print(stale_dir)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users from the stores, and print stale directories that may still hold their data."""
    stores = UserStores(
        ClickStore(spark, args.store),
        args.activity and ActivityStore(spark, args.activity),
        args.users and UserRegistry(spark, args.users),
    )
    erased_counts = stores.erase(
        scan_logs(spark, args.requests).selectExpr("line AS uid")
    )
    logging.getLogger(__name__).warning("erased rows: %s", erased_counts)
    for stale_dir in stores.remove_replaced():
        print(stale_dir)


def _merge_activity(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch into the activity store, and print the audience before and after."""
    lines = scan_logs(spark, args.inputs, args.name_contains)
    store = ActivityStore(spark, args.store)
    store.merge(
        to_visits(lines, load_rule_file(spark, args.rules), args.time_zone), args.name
    )
    for row in store.audience(args.min_days).orderBy("category").toLocalIterator():
        print(*row, sep="\t")


def _merge_users(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch into the user registry."""
    clicks = to_clicks(scan_logs(spark, args.inputs, args.name_contains))
    UserRegistry(spark, args.store).merge(clicks, args.name)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job that watches a directory for new log files."""
    spark.conf.set(
        STATE_STORE_SETTING, spark.conf.get(STATE_STORE_SETTING, ROCKSDB_STORE)
    )
    options = {
        name: vars(args)[name] for name in ("min_days", "time_zone") if name in args
    }
    if "rules" in args:
        options["rules"] = load_rule_file(spark, args.rules)
    job = STREAMS[args.job](spark, args.output, **options)
    read_stream = read_text_feed if args.text else read_feed
    job.run(read_stream(spark, args.feed, args.files_per_batch), args.interval)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of tables, and print its output paths."""
    files.require_absent(spark, args.output)
    accepts_output_dir = "output_dir" in inspect.signature(args.query).parameters
    options = {"output_dir": f"{args.output}/stored"} if accepts_output_dir else {}
    args.query(spark, args.data_dir, **options).write.parquet(f"{args.output}/result")
    print(f"{args.output}/result", *options.values(), sep="\n")


def _get_report_options(args: Namespace) -> dict:
    return {
        name: vars(args)[name]
        for name in ("inputs", "output", "num_files", "name_contains")
    }


def _get_membership_options(args: Namespace) -> dict:
    return {
        "rule_file": args.rules,
        "min_days": args.min_days,
        "time_zone": args.time_zone,
    }


def _text_inputs(parser: ArgumentParser) -> None:
    parser.add_argument(
        "inputs", nargs="+", help="text files, folders or name patterns"
    )
    parser.add_argument(
        "--name-contains", help="read only the files whose name holds this text"
    )


def _table_inputs(parser: ArgumentParser) -> None:
    parser.add_argument(
        "inputs", nargs="+", help="Parquet files with line_id, file_path and line"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("output", help="the folder to create")


def _report(parser: ArgumentParser) -> None:
    _output(parser)
    parser.add_argument("num_files", type=_positive, help="the most files to write")


def _store(parser: ArgumentParser) -> None:
    parser.add_argument("store", help="the folder of the stored table")


def _name(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--name", required=True, help="the name of this delivery or rule edition"
    )


def _rules(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules", required=True, help="the file of pattern<TAB>category lines"
    )


def _membership(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--min-days", type=_positive, default=MIN_DAYS, help="default: %(default)s"
    )
    parser.add_argument(
        "--time-zone", default=UTC, help="where days begin; default: %(default)s"
    )


def _rejects(parser: ArgumentParser) -> None:
    parser.add_argument("--rejects", help="a folder to create for the faulty lines")


def _file_size(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--file-bytes", type=_positive, default=TARGET_FILE_BYTES, help="to aim at"
    )


def _cutoff(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--before", type=date.fromisoformat, required=True, help="first day kept"
    )


def _requests(parser: ArgumentParser) -> None:
    parser.add_argument("--requests", required=True, help="text with one uid per line")
    parser.add_argument("--activity", help="the folder of the stored activity")
    parser.add_argument("--users", help="the folder of the stored table of users")


def _stream_jobs(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_class in STREAMS.items():
        subparser = subparsers.add_parser(name, help=job_class.__doc__.splitlines()[0])
        subparser.add_argument("feed", help="the folder to watch")
        subparser.add_argument("output", help="the folder for results and checkpoints")
        subparser.add_argument("--files-per-batch", type=_positive)
        subparser.add_argument(
            "--interval", help='such as "5 minutes"; default: catch up and stop'
        )
        subparser.set_defaults(text=False)
        # The ingest job is keyed on line_id, which text files do not have.
        if job_class is not ClickIngest:
            subparser.add_argument(
                "--text", action="store_true", help="read text, not Parquet"
            )
        parameters = inspect.signature(job_class).parameters
        if "rules" in parameters:
            _rules(subparser)
        if "min_days" in parameters:
            _membership(subparser)


def _query_names(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in sorted(get_named_queries().items()):
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        _output(subparser)


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive number")
    return int(text)
