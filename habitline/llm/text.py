"""String and array column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
    translate,
    when,
)

# ASCII whitespace, matching the default separators of Python's ``bytes.split``.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_PAGE_CHARS = 1024


def text_or_empty(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a higher-order function uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate of an array, such as a sum or maximum, in O(log n) passes."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            totals,
            lambda total, i: coalesce(combine(get(totals, i - stride), total), total),
        )

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), floor(log2(size(initial) + 1)))
        return aggregate(steps, initial, scan_step)

    return let(values, scan)


def sorted_contains(values: Column, value: Column) -> Column:
    """Test membership in a sorted array by binary search. ``array_contains`` is a linear scan."""

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            next_index = index + F.pow(2, step).cast("int")
            return when(get(values, next_index) <= target, next_index).otherwise(index)

        steps = sequence(floor(log2(size(values) + 1)), lit(0))
        return get(values, aggregate(steps, lit(0), advance)).eqNullSafe(target)

    return let(value, search)


def split_into_pages(text: Column) -> Column:
    """Split text into pages of up to ``_PAGE_CHARS`` code points for :func:`paged_substring`."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)`` from paged text.

    A plain ``substring`` would scan from the beginning of the text.
    """
    first_page = floor(start / _PAGE_CHARS)
    last_page = floor(end / _PAGE_CHARS)
    spanned_pages = transform(
        sequence(first_page, last_page), lambda i: get(pages, i.cast("int"))
    )
    return substring(concat_ws("", spanned_pages), start % _PAGE_CHARS + 1, end - start)
