"""Builders for small test corpora. All texts and identifiers are synthetic."""

import random
import re
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# The operators' intermediate and output column names, used to test for name collisions.
CONFLICTING_COLUMNS = (
    "row key draw size score kept host block lane digest fingerprint keep_runs text_hash copies "
    "spans features grade leads words lines ids length content uri payload original col"
).split()


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words that are unlikely to overlap with those of other seeds."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(n_words))


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, as all operators do."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "Émile\u00a0Zola\u2003x\u0085y \x00 \x1c 😀 İstanbul ẞ",
    "émile\u00a0zola\u2003x\u0085y \x00 \x1c 😀 İstanbul ẞ",
    "x" * 50_000,
    "again " * 20_000,
    make_random_text(-1, 30_000),
]


def to_arrow_table(rows: list[tuple], add_conflicting_columns: bool = True) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    By default, the table includes ``CONFLICTING_COLUMNS``, which must not affect results.
    """
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array([(*row, "web")[2] for row in rows], pa.string()),
    }
    extra = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
        if add_conflicting_columns
    }
    return pa.table(columns | extra)


def make_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with three partitions from the output of :func:`to_arrow_table`."""
    return spark.createDataFrame(to_arrow_table(rows)).repartition(3)


def assign_doc_ids(texts: list[str | None], first: int = 0) -> list[tuple]:
    """Return ``(doc_id, text)`` rows with consecutive IDs starting at ``first``."""
    return list(enumerate(texts, first))


def write_corpus(output_dir: Path, rows: list[tuple]) -> str:
    """Write the documents, labels and pages tables and return their directory.

    Every third document is labelled, and is marked toxic if it contains "idiot".
    """
    documents = to_arrow_table(rows)
    labels = [
        {"doc_id": row[0], "toxic": None if row[1] is None else int("idiot" in row[1])}
        for row in rows[::3]
    ]
    pages = documents.rename_columns(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    label_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(documents, output_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(labels, label_schema), output_dir / "labels.parquet"
    )
    pq.write_table(pages, output_dir / "pages.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]
