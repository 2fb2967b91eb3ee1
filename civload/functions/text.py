"""Text rules: what counts as blank, course-name prefixes, request keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that make a text blank: Unicode White_Space (tab, line feed, vertical tab,
# form feed, carriage return, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000) plus the information separators U+001C-U+001F, which the source
# systems also treat as white space. Written out so the Java and RE2 regex engines agree.
BLANK_CHARS = (
    r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
BLANK_PATTERN = rf"^[{BLANK_CHARS}]*\z"

# Leading ASCII digits removed from course names.
LEADING_DIGITS_PATTERN = r"^[0-9]+"


def is_blank(c: Column) -> Column:
    """True for empty or all-white-space text, NULL for NULL."""
    return c.rlike(BLANK_PATTERN)


def blank_to_null(c: Column) -> Column:
    """Blank text becomes NULL; any other text is kept exactly, untrimmed."""
    return F.when(~is_blank(c), c)


def blank_to_null_columns(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`blank_to_null` to the given columns, or to every string column, in one projection."""
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.select(*[
        blank_to_null(F.col(f"`{name}`")).alias(name) if name in targets else F.col(f"`{name}`")
        for name in df.columns
    ])


def strip_leading_digits(c: Column) -> Column:
    """Remove leading ASCII digits only: '01Safety' -> 'Safety', '2. Audit' -> '. Audit', '123' -> ''."""
    return F.regexp_replace(c, LEADING_DIGITS_PATTERN, "")


def form_encode(c: Column) -> Column:
    """application/x-www-form-urlencoded UTF-8 encoding of a request key (space as '+')."""
    return F.url_encode(c)


def request_url(base: str, first: Column, *pairs: tuple[str, Column]) -> Column:
    """base + enc(first) + '&name=' + enc(value) for each further (name, value) pair."""
    parts: list[Column] = [F.lit(base), form_encode(first)]
    for name, value in pairs:
        parts += [F.lit(f"&{name}="), form_encode(value)]
    return F.concat(*parts)


def normalize_id(c: Column) -> Column:
    """An id that went through float formatting ('10.0') back to an integer; only a decimal
    suffix of zeros is removed, so '10.0' is 10 and '100' stays 100. Other text gives NULL."""
    return F.regexp_replace(c.cast("string"), r"\.0+$", "").try_cast("bigint")


def cast_integer(c: Column) -> Column:
    """Truncate toward zero to BIGINT; NULL and NaN give NULL instead of an error."""
    return F.when(~F.isnan(c.cast("double")), c.cast("double")).try_cast("bigint")


def fill_null(c: Column, value) -> Column:
    return F.coalesce(c, F.lit(value))
