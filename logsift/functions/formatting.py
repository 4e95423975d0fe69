"""Display formats and lenient time parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTION_SEPARATOR = " | "

# ISO-8601 event times as hosts write them: date, 'T' or space, time with optional seconds
# and fraction, optional 'Z' or offset. Anything else is not a time.
ISO_TIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?([Zz]|[+-]\d{2}:?\d{2})?$"
)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def percent_text(fraction: Column | str) -> Column:
    """``fraction * 100`` with exactly two decimals and a percent sign; null stays null.

    ``format_number`` rounds half to even on the double's exact binary value, as a correctly
    rounded ``%.2f`` does, so 0.9515 gives 95.15% and 0.78125 gives 78.12%.
    """
    value = _col(fraction) * F.lit(100.0)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.call_function("format_number", value, F.lit("0.00")), F.lit("%")))


def join_actions(actions: Column | str) -> Column:
    """Actions joined with ' | '; an empty array gives '' and null stays null."""
    return F.array_join(_col(actions), ACTION_SEPARATOR)


def parse_event_time(raw: Column | str) -> Column:
    """Lenient ISO-8601 parse to a UTC timestamp; empty, null or malformed text gives null.

    Fractions beyond microseconds are cut, a space may stand for 'T', and a time without a
    zone is UTC whatever the session time zone is.
    """
    text = F.trim(_col(raw))
    seconds = F.regexp_extract(text, ISO_TIME, 3)
    zone = F.regexp_replace(F.upper(F.regexp_extract(text, ISO_TIME, 5)), r"^([+-]\d{2})(\d{2})$", "$1:$2")
    normal = F.concat(
        F.regexp_extract(text, ISO_TIME, 1), F.lit("T"), F.regexp_extract(text, ISO_TIME, 2),
        F.when(seconds == "", F.lit(":00")).otherwise(seconds),
        F.substring(F.regexp_extract(text, ISO_TIME, 4), 1, 7),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(text.rlike(ISO_TIME), normal.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def title_words(col: Column | str) -> Column:
    """Underscores as spaces and each run of letters capitalised: 'http5xx' -> 'Http5Xx'."""
    spaced = F.regexp_replace(_col(col), "_", " ")
    pieces = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|[^\p{L}]+)"), F.lit(1))
    return F.array_join(
        F.transform(pieces, lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p)),
        "",
    )
