"""Strict parsers for string columns. Each returns null unless the value matches its format exactly.

Plain Spark casts also accept `2025-6-1`, `1e3` or `yes`, which would hide changes in an export's format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.numbers import MONEY

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET = r"[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00)"
_ZONED_TIME = rf"({_DATE}[T ]{_TIME}(?:\.[0-9]{{1,6}})?)(?:Z|({_OFFSET}))?"


def _extract_group(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from a full match of `pattern`, or an empty string if there is no match."""
    return F.regexp_extract(text, rf"(?s)\A(?:{pattern})\z", group)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_date(text: Column) -> Column:
    """Parse a `YYYY-MM-DD` date."""
    return _extract_group(text, _DATE).try_cast("date")


def parse_leading_date(text: Column) -> Column:
    """Parse a leading `YYYY-MM-DD` date, ignoring any suffix that starts with a space or `T`."""
    return _extract_group(text, rf"({_DATE})(?:[ T].*)?", 1).try_cast("date")


def parse_date_or_time(text: Column) -> Column:
    """Parse `YYYY-MM-DD` (as midnight) or `YYYY-MM-DD HH:MM:SS` into a `timestamp_ntz`."""
    return _extract_group(text, rf"{_DATE}(?: {_TIME})?").try_cast("timestamp_ntz")


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp into UTC. Accepts `Z`, an offset of up to 14 hours, or no time zone."""
    offset = F.coalesce(
        null_if_empty(_extract_group(text, _ZONED_TIME, 2)), F.lit("UTC")
    )
    return F.convert_timezone(
        offset,
        F.lit("UTC"),
        _extract_group(text, _ZONED_TIME, 1).try_cast("timestamp_ntz"),
    )


def parse_money(text: Column) -> Column:
    """Parse a plain decimal with up to 14 integer digits, rounding half away from zero to three decimal places."""
    return _extract_group(
        text, r"(-?[0-9]{1,14}(?:\.[0-9]{1,4}|\z))[0-9]*", 1
    ).try_cast(MONEY)


def parse_exact_money(text: Column) -> Column:
    """Parse an amount like `parse_money`, but accept at most three decimal places."""
    return _extract_group(text, r"-?[0-9]{1,14}(?:\.[0-9]{1,3})?").try_cast(MONEY)


def parse_count(text: Column) -> Column:
    """Parse an unsigned integer of 1 to 18 digits as a long."""
    return _extract_group(text, "[0-9]{1,18}").try_cast("long")


def parse_flag(text: Column) -> Column:
    """Parse `true` or `false` (case-insensitive) as a boolean."""
    return _extract_group(text, "(?i)true|false").try_cast("boolean")
