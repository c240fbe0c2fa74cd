"""Builders for test logs and rule files. Users, hosts, logins and malformed lines are synthetic."""

import bz2
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from habitline.operators.classify import RuleBook

DAY = 86400
MIDNIGHT = 1704067200  # Monday, 2024-01-01, in UTC
NOON = MIDNIGHT + DAY // 2

RULES = [
    "news.example.com\tnews",
    "*.social.example\tsocial",
    "*.shop.example\tshopping",
    "lotto.shop.example\tlottery",
    "video.example.org\tvideo",
    "video.example.org\tshadowed",
    "*.play.example\tshadowed",
    "*.play.example\t游戏",
    "books.example.net\te_books\t",
    "idle.example.net\tidle",
    "broken.example",
    "a.example\tb\tc",
]
NEWS = "news.example.com"
SOCIAL = "social.example"
VIDEO = "video.example.org"

_LOG_SCHEMA = {
    "line_id": pa.int64(),
    "file_path": pa.string(),
    "arrived_at": pa.timestamp("us"),
    "line": pa.string(),
}
_RULE_LINES_SCHEMA = {"rule_no": pa.int64(), "line": pa.string()}
_TABLE_SCHEMAS = {
    "click_log_lines": _LOG_SCHEMA,
    "click_log_increment": _LOG_SCHEMA,
    "host_rule_lines": _RULE_LINES_SCHEMA,
    "draft_rule_lines": _RULE_LINES_SCHEMA,
    "summary_lines": {"file_path": pa.string(), "line": pa.string()},
    "log_files": {"file_path": pa.string(), "content": pa.binary()},
    "events": {
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
    },
}


def make_click(uid, host, time=NOON, referrer="", title="t") -> str:
    """Build a log line for a click on a host's root URL. ``referrer`` is also a host."""
    return f"{uid}\thttp://{host}/\t{referrer and f'http://{referrer}/'}\t{time}\t{title}\t"


def make_daily_clicks(uid, host, *day_offsets) -> list[str]:
    """Build one click at noon for each day offset from 2024-01-01."""
    return [make_click(uid, host, NOON + offset * DAY) for offset in day_offsets]


def clock(epoch_s: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_s)


# Expected members in UTC: u1 (news) and u3 (social). Shanghai time also includes u5 (video).
SMALL_LOG = [
    *make_daily_clicks("u1", NEWS, 0, 1, 31),
    *make_daily_clicks("u2", NEWS, 0, 0, 1),
    *make_daily_clicks("u3", "a.social.example:8014", 0),
    *make_daily_clicks("u3", "b.social.example:8014", 1),
    *make_daily_clicks("u3", SOCIAL, 2),
    *make_daily_clicks("u4", "item.shop.example", 0, 1),
    *make_daily_clicks("u4", "lotto.shop.example", 2),
    make_click("u5", VIDEO, MIDNIGHT + 16 * 3600 - 1),
    make_click("u5", VIDEO, MIDNIGHT + 16 * 3600),
    *make_daily_clicks("u5", VIDEO, 2),
    f"u6\thttps://{NEWS}/\t\t{NOON}\tt\t",
    make_click("u7", "192.0.2.1:8080", referrer=NEWS),
    make_click("u8", NEWS, ""),
    make_click("u9", NEWS, "n/a"),
    f"u10\thttp://{NEWS}/",
]


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples using the named table's schema."""
    columns = _TABLE_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_log_rows(lines, first_id: int = 0) -> list[tuple]:
    """Build log rows with sequential line IDs."""
    return [
        (line_id, "day/file", None, line)
        for line_id, line in enumerate(lines, first_id)
    ]


def log(spark: SparkSession, lines, first_id: int = 0) -> DataFrame:
    """Build a click log DataFrame from raw lines."""
    return spark.createDataFrame(
        table("click_log_lines", make_log_rows(lines, first_id))
    )


def rule_lines(spark: SparkSession, lines) -> DataFrame:
    """Build a DataFrame of rule lines numbered from 1."""
    return spark.createDataFrame(table("host_rule_lines", enumerate(lines, 1)))


def make_rule_book(spark: SparkSession, lines, **options) -> RuleBook:
    """Build a ``RuleBook`` from raw rule lines."""
    return RuleBook.from_lines(rule_lines(spark, lines), **options)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written with no rows."""
    for name in _TABLE_SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_corrupt_archives() -> dict[str, bytes]:
    """Build corrupt bzip2 files for which a lenient reader silently returns partial or no data."""
    compressed = bz2.compress(
        random.Random(0).randbytes(150_000).hex("\n", 20).encode(), 1
    )
    bits = f"{int.from_bytes(compressed, 'big'):0{8 * len(compressed)}b}"
    second_block_offset = bits.index(f"{0x314159265359:048b}", 100) // 8 + 1
    flipped_byte = bytes([compressed[second_block_offset] ^ 0xFF])
    return {
        "middle marker": compressed[:second_block_offset]
        + flipped_byte
        + compressed[second_block_offset + 1 :],
        "appended archive": compressed + bz2.compress(b"lost\n")[6:] + compressed,
        "cut at a block": compressed[:second_block_offset],
        "stray end": compressed + b"\n",
        "no archive": b"plain text\n",
    }


def make_edge_case_tables(
    seed: int = 1, num_lines: int = 3000
) -> dict[str, list[tuple]]:
    """Generate edge-case tables: ties, boundary values, midnights, extreme years and user skew."""
    rng = random.Random(seed)
    uids = ["hot"] * 24 + [f"u{n}" for n in range(40)]
    uids += ["U1", "u1 ", "\u3000u1", "𝒖", "\uff55", ""]
    hosts = [NEWS, VIDEO, SOCIAL, "a.social.example:80", "shop.example.social.example"]
    hosts += [
        "www.myshop.example",
        "lotto.shop.example",
        "lotto.shop.example?x=1",
        "blank.example",
    ]
    hosts += [
        "shop.example.play.example",
        "NEWS.example.com",
        f"{NEWS}.",
        f"me:pw@{NEWS}",
        ":80",
    ]
    hosts += [f"{NEWS}:", f"{NEWS}::80", f"{NEWS}:80:", "[::1]:80", "/x", "\ufffd.test"]
    hosts += ["all.example", "other.test"]
    urls = [f"http://{host}/" for host in hosts] + [
        f"http://{NEWS}",
        f"http://{NEWS}/\u2028",
    ]
    urls += [
        f"https://{VIDEO}/",
        f"HTTP://{NEWS}#a",
        "https://.../",
        "http://",
        "http:///",
        "",
    ]
    base_times = [
        MIDNIGHT + day * DAY for day in (0, 0, 0, *range(-1, 12), 27, 28, 29, 59)
    ]
    base_times += [0, -30610224000, 221845392000]
    offsets = [
        -1801,
        -1800,
        -900,
        -1,
        0,
        0,
        0,
        1,
        900,
        1799,
        1800,
        1801,
        3600,
        5 * 3600,
        16 * 3600,
    ]
    time_formats = ["{}"] * 24 + [
        "+{}",
        "000{}",
        "{} ",
        " {}",
        "{}.0",
        "{}000",
        "",
        "１２",
        "9" * 20,
    ]
    titles = ["", " ", "a", "b ", '"q', "标题", "\U0001f600", "\uff41", "\u00a0"]
    delays = [0, 1, 60, 7200, 3 * DAY, 3 * DAY + 0.5, 3 * DAY + 1, -0.5, 40 * DAY]

    def make_row(line_id: int) -> tuple:
        epoch_s = rng.choice(base_times) + rng.choice(offsets)
        uid = rng.choice(uids) if rng.random() < 0.95 else f"once{line_id}"
        fields = [
            uid,
            *rng.choices(urls, k=2),
            rng.choice(time_formats).format(epoch_s),
        ]
        fields += [rng.choice(titles), "extra"]
        text = "\t".join(fields[: rng.choice([5] * 20 + [0, 1, 3, 4, 4, 6])])
        text = rng.choice([""] * 9 + [" ", "\t\x00"]) + text
        text += rng.choice(["", "\t", " \t\x1f"])
        arrived_at = (
            clock(epoch_s + rng.choice(delays)) if rng.random() < 0.95 else None
        )
        return (
            line_id,
            f"day/file-{line_id % 7}",
            arrived_at,
            text if line_id % 97 else None,
        )

    log_rows = [make_row(line_id) for line_id in range(-50, num_lines - 50)]
    log_rows += [(2**40 + n, *log_rows[n % 5][1:]) for n in range(60)]
    increment_rows = [
        make_row(line_id) for line_id in range(num_lines - 150, num_lines + 250)
    ]
    current_rules = [
        *RULES,
        "all.example\tALL",
        "blank.example\t news",
        "\tnameless",
        None,
        "",
        "x\t\t",
    ]
    draft_rules = [f"*.filler{n}.test\tfiller" for n in range(80)]
    draft_rules += [
        "*.example\tbroad",
        "*.shop.example\tshopping",
        f"{NEWS}\tnews",
        "*.\teverything",
    ]
    summary_lines = [
        "news\tu1",
        "news\tu1",
        " news\tu2\t",
        "News\tu1",
        "news \tu1",
        "1\t58",
        "a\tb\tc",
    ]
    summary_lines += [
        "40",
        " +18 ",
        "-3",
        "1.5",
        "１",
        "9" * 19,
        "AllUIDCount\t7",
        "oops",
        "",
        None,
    ]
    events = [
        (
            rng.choice(
                [None, *[clock(MIDNIGHT + day * DAY - 1 + day % 2) for day in range(6)]]
            ),
            rng.choice([None, *range(12)]),
            rng.choice([None, "", "view", "View"]),
        )
        for _ in range(300)
    ]
    file_names = [
        "_a/b c+%41:1",
        "../x/y.GZ",
        "日志/z.zst",
        "top~",
        "d=1/_e=2",
        "d=1/.hidden",
    ]
    return {
        "log_files": [(name, b"a\tb\tc\td\r\n\r\xff") for name in file_names],
        "click_log_lines": log_rows,
        "click_log_increment": increment_rows + increment_rows[::9],
        "host_rule_lines": list(enumerate(current_rules, 1))[::-1],
        "draft_rule_lines": list(enumerate(draft_rules, 1)),
        "summary_lines": [
            (f"run-{n % 3}/out", line) for n, line in enumerate(summary_lines * 4)
        ],
        "events": [*events, (None, 99, None)],
    }
