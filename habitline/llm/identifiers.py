"""Column expressions that find e-mail addresses, IP addresses, card and phone numbers in a text."""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from habitline.llm.text import let, prefix_scan


class _IdentifierSpec(NamedTuple):
    marker: str
    pattern: str
    is_valid: Callable[[Column], Column]
    normalise: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return length(_extract_digits(value)).between(14, 19) & (
        aggregate(terms, lit(0), add) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# Texts without the marker are skipped. Lookbehinds and possessive quantifiers do not affect the
# matches: they keep matching linear and avoid stack overflows on long runs of letters or digits.
_KINDS = {
    "email": _IdentifierSpec(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": _IdentifierSpec(
        ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address, lower
    ),
    "card": _IdentifierSpec(
        "", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits
    ),
    "phone": _IdentifierSpec(
        "+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
}
KINDS = tuple(_KINDS)


def find_identifiers(text: Column) -> Column:
    """Return an array of ``(start, rank, end, kind, entity, before, after)``, grouped by kind.

    Matches are leftmost and non-overlapping within a kind; a match that fails validation is
    discarded entirely. ``rank`` is the kind's index in ``KINDS``, and ``entity`` is normalised to
    ignore spacing and case.
    """

    def find_by_kind(kind: str) -> Column:
        spec = _KINDS[kind]

        def to_identifier(match: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                lit(KINDS.index(kind)).alias("rank"),
                match["end"].alias("end"),
                lit(kind).alias("kind"),
                concat(lit(f"{kind}:"), spec.normalise(match["value"])).alias("entity"),
                match["before"].alias("before"),
                match["after"].alias("after"),
            )

        search_text = when(text.contains(spec.marker), text).otherwise("")
        matches = find_matches(search_text, spec.pattern)
        return transform(
            F.filter(matches, lambda m: spec.is_valid(m["value"])), to_identifier
        )

    return concat(*map(find_by_kind, KINDS))


def find_matches(text: Column, pattern: str) -> Column:
    """Return an array of ``(start, end, value, before, after)``, one per regex match.

    Offsets are zero-based code point positions, and ``end`` is exclusive. They are computed from
    the lengths of the matches and of the unmatched gaps ``before`` and ``after`` them.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, add),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda bound_gaps: build_spans(values, bound_gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
