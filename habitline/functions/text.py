"""Column expressions for splitting tab-separated fields and strictly parsing integers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, get, lit, md5, right, split, when

# Characters trimmed from both ends of a line: U+0000 to U+0020, including tabs.
TRIM_CHARS = "".join(map(chr, range(0x21)))
FIRST_NON_BLANK = "!"


def split_fields(line: Column) -> Column:
    """Trim a log or summary line and split it on tabs. A null line yields one empty field."""
    return split(btrim(coalesce(line, lit("")), lit(TRIM_CHARS)), "\t")


def split_leading_fields(line: Column, raw_fields: Column, num_fields: int) -> Column:
    """Return an array whose first ``num_fields`` elements match ``split_fields(line)``.

    ``raw_fields`` is the untrimmed line split on tabs. Trimming costs as much as splitting and
    cannot affect the leading fields if they begin and end with a non-blank, so most lines skip it.
    """
    last_character = right(get(raw_fields, num_fields - 1), lit(1))
    can_skip_trim = (line >= FIRST_NON_BLANK) & (last_character >= FIRST_NON_BLANK)
    return when(can_skip_trim, raw_fields).otherwise(split_fields(line))


def is_integer(text: Column) -> Column:
    """Check for ASCII digits with an optional sign. Unlike a cast, this rejects padding."""
    return text.rlike(r"^[+-]?[0-9]+\z")


def parse_strict_long(text: Column) -> Column:
    """Parse text as a 64-bit integer, returning null if it is malformed or overflows."""
    return when(is_integer(text), text.try_cast("long"))


def in_quarter_sample(text: Column) -> Column:
    """Check whether a value is in a deterministic 25% sample: its MD5 starts with 0, 1, 2 or 3."""
    return md5(text) < "4"
