"""Common CTEs for the DuckDB reference SQL that specifies each query."""

from importlib.resources import files
from textwrap import dedent

TERMS_SQL = files(__package__).joinpath("terms.sql").read_text(encoding="utf-8")


def with_common_ctes(query: str) -> str:
    """Wrap ``query`` in a statement that defines ``clicks``, ``visits`` and the other common CTEs."""
    return f"WITH\n{TERMS_SQL}SELECT * FROM ({dedent(query)})"
