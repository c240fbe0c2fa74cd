"""URL parsing: strict and tolerant host extraction, and search term extraction."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    try_url_decode,
    when,
)

_HOST_BEFORE_PORT = r"[^/:]*+(?=:[^/:]++:*+(?:/|\z))"
_WHOLE_AUTHORITY = r"[^/]*"


def has_host(url: Column) -> Column:
    """Check that the URL starts with lowercase ``http://``, followed by more than just slashes."""
    return url.rlike("^http:///*+[^/]")


def strict_host(url: Column) -> Column:
    """Extract the host used for rule matching, or null if the URL has none.

    The host is the text between ``http://`` and the next slash, with case preserved. The port is
    stripped only if splitting on colons gives exactly two parts, ignoring trailing empty parts.
    """
    pattern = f"^http://({_HOST_BEFORE_PORT}|{_WHOLE_AUTHORITY})"
    return when(has_host(url), regexp_extract(url, pattern, 1))


def tolerant_host(url: Column) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without userinfo, port or trailing dots."""
    host = regexp_extract(url, r"(?i)^https?://(?:[^/?#]*@)?([^/?#:]*[^/?#:.])?", 1)
    return nullif(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def extract_search_term(url: Column) -> Column:
    """Extract the first ``q`` or ``word`` parameter, URL-decoded, trimmed and ASCII-lowercased.

    Terms with invalid percent-encoding or UTF-8 are not decoded. A missing term yields ``""``.
    """
    query = regexp_extract(url, r"^[^#?]*+\?([^#]*)", 1)
    raw_term = regexp_extract(query, r"(?:^|&)(?:q|word)=([^&]*)", 1)
    # The decoder maps invalid bytes to U+FFFD, so mask existing U+FFFD characters before checking.
    masked_decoded = try_url_decode(
        regexp_replace(raw_term, "(?i)%EF%BF%BD|\ufffd", "_")
    )
    is_valid_encoding = ~raw_term.rlike(
        "%(?![0-9A-Fa-f]{2})"
    ) & ~masked_decoded.contains("\ufffd")
    decoded = when(is_valid_encoding, try_url_decode(raw_term)).otherwise(raw_term)
    return translate(trim(decoded), string.ascii_uppercase, string.ascii_lowercase)
