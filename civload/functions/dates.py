"""Date rules: lenient and strict parsing, elapsed days, years of service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civload.settings import SECONDS_PER_MEAN_YEAR
from civload.functions.text import is_blank

# Accepted date text: yyyy-MM-dd, optionally followed by a space and HH:mm:ss.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Years a parsed date may fall in; dates outside are treated as bad text.
MIN_YEAR = 1678
MAX_YEAR = 2261


def parse_timestamp_lenient(c: Column, date_formats: tuple[str, ...] = ()) -> Column:
    """Parse yyyy-MM-dd[ HH:mm:ss] to TIMESTAMP_NTZ; anything else, impossible dates and
    years outside 1678-2261 give NULL, never an error. ``date_formats`` adds explicit
    date-only patterns tried in order after ISO, e.g. ('dd/MM/yyyy',)."""
    ts = F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("timestamp_ntz"))
    if date_formats:
        ts = F.coalesce(ts, *[F.try_to_date(c, fmt).cast("timestamp_ntz") for fmt in date_formats])
    return F.when(F.year(ts).between(MIN_YEAR, MAX_YEAR), ts)


def is_bad_date_text(c: Column) -> Column:
    """True when the text is present, not blank, and does not parse leniently."""
    return c.isNotNull() & ~is_blank(c) & parse_timestamp_lenient(c).isNull()


def parse_timestamp_strict(c: Column, what: str = "date") -> Column:
    """Parse like :func:`parse_timestamp_lenient`, but fail the job on non-blank bad text.
    Blank text and NULL give NULL."""
    parsed = parse_timestamp_lenient(c)
    return (
        F.when(c.isNull() | is_blank(c), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid {what}: "), c)).cast("timestamp_ntz"))
    )


def duration_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from start to end, floored: 23:00 to 01:00 next day is 0, the reverse -1."""
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.floor(seconds / F.lit(86400)).cast("bigint")


def tenure_years(start: Column, as_of: Column) -> Column:
    """Whole mean years (365.2425 days) from start to as_of, truncated toward zero; 0 when start is NULL."""
    seconds = F.timestamp_diff("SECOND", start, as_of)
    years = F.try_divide(seconds, F.lit(SECONDS_PER_MEAN_YEAR))
    return F.coalesce(F.when(years >= 0, F.floor(years)).otherwise(F.ceil(years)), F.lit(0)).cast("bigint")


def as_of_literal(as_of: str) -> Column:
    """A reference time given as 'yyyy-MM-dd HH:mm:ss' text, as TIMESTAMP_NTZ."""
    return F.lit(as_of).cast("timestamp_ntz")
