"""Expressions for free text, URLs and timestamp strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    when,
)

# Matches YYYY-MM-DDTHH:MM:SSZ with a valid time of day. Group 1 captures the date.
_UTC_TIMESTAMP_PATTERN = r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"


def strip_newlines(text: Column | str) -> Column:
    """Remove line feeds without inserting a separator. Carriage returns are preserved."""
    return replace(text, lit("\n"))


def written_date(text: Column | str) -> Column:
    """The date of a text like 2023-01-31T08:00:00Z; null for any other form or an impossible value."""
    return regexp_extract(text, _UTC_TIMESTAMP_PATTERN, 1).try_cast("date")


def words(text: Column | str) -> Column:
    """Tokenize the text into an array of lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def page_cursor(url: Column | str) -> Column:
    """Parse the URL's first `offset` and `limit` query parameters into a struct of two integers.

    The struct is null unless both values consist of one to nine digits. This avoids `parse_url`
    because the rest of the URL may be malformed.
    """
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    offset = _parse_int_query_param(query, "offset")
    limit = _parse_int_query_param(query, "limit")
    cursor = struct(offset.alias("offset"), limit.alias("limit"))
    return when(offset.isNotNull() & limit.isNotNull(), cursor)


def _parse_int_query_param(query: Column, name: str) -> Column:
    value = regexp_extract(query, rf"(?:\A|&){name}=([^&]*)", 1)
    return regexp_extract(value, r"\A[0-9]{1,9}\z", 0).try_cast("int")
