"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
No expression here raises on bad input unless it says so: validity is
tested with patterns first and values are read with ``try_cast``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the delivered files write it: optional sign, digits
# with an optional fraction (or a bare fraction), optional exponent. '$' would
# also match before a final line break, so the end is '\z'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Outer white space as the JVM's String.trim sees it: U+0000 to U+0020.
EDGE_WHITESPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"

# 'year-month' with integer parts, as in '2023-04' or '2023-4'.
YEAR_MONTH_PATTERN = r"^([0-9]{1,9})-([0-9]{1,9})$"

# 'y-M-d H:m' with optional ':s', integer parts with or without padding.
MINUTE_PATTERN = r"^([0-9]{1,9})-([0-9]{1,9})-([0-9]{1,9}) ([0-9]{1,9}):([0-9]{1,9})(:([0-9]{1,9}))?$"


def line_pattern(header: str, sep: str, min_fields: int, number_fields: tuple[int, ...]) -> str:
    """One anchored pattern for a valid delimited line.

    The line must not start with ``header``, must have at least
    ``min_fields`` fields, and the fields at ``number_fields`` (0-based)
    must be decimal numbers with optional outer spaces. Matching one
    pattern is cheaper than splitting the line and testing each field, and
    a field pattern without the separator cannot backtrack across fields.
    ``\\z`` (not ``$``) ends the text, so a trailing line break is not ignored.
    """
    s = re.escape(sep)
    field = f"[^{s}]*"
    number = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")
    out = f"^(?!{re.escape(header)})"
    at = None
    for idx in sorted(set(number_fields)):
        out += f"(?:{field}{s}){{{idx}}}" if at is None else f"(?:{s}{field}){{{idx - at - 1}}}{s}"
        out += f" *(?:{number}) *"
        at = idx
    extra = min_fields - (at + 1)
    if extra > 0:
        out += f"(?:{s}{field}){{{extra}}}"
    return out + f"(?:{s}|\\z)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_raw(c: Column | str, sep: str, limit: int = -1) -> Column:
    """Split on a literal separator, keeping trailing empty fields.

    With ``limit`` > 0 the last element holds the rest of the text, which
    keeps long free-text tails in one piece when only leading fields matter.
    """
    return F.split(_col(c), re.escape(sep), limit)


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty fields.

    A text made only of separators gives an empty array; an empty text gives
    one empty field. This is the classic ``String.split`` behaviour that the
    saved text and packed forms rely on.
    """
    esc = re.escape(sep)
    col = _col(c)
    return F.when(col.rlike(f"^({esc})+$"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(col, f"({esc})+$", ""), esc)
    )


def trim_spaces(c: Column | str) -> Column:
    """Remove outer space characters (U+0020) only."""
    return F.trim(_col(c))


def trim_whitespace(c: Column | str) -> Column:
    """Remove outer white space: spaces and control characters."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def is_decimal(c: Column | str) -> Column:
    """True when the text, outer spaces removed, is a decimal number; never NULL."""
    return F.coalesce(trim_spaces(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_measure(c: Column | str) -> Column:
    """The text as a DOUBLE when it is a decimal number, else NULL."""
    return F.when(is_decimal(c), trim_spaces(c).try_cast("double"))


def require_measure(c: Column | str, what: str) -> Column:
    """The text as a DOUBLE; fails the job when it is not a decimal number."""
    return F.when(is_decimal(c), trim_spaces(c).try_cast("double")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a number in {what}: '"), F.coalesce(_col(c), F.lit("NULL")), F.lit("'")))
    )


def month_key(year: Column | str, month: Column | str) -> Column:
    """'year-month' exactly as written; no padding or validation."""
    return F.concat(_col(year), F.lit("-"), _col(month))


def format_double(c: Column | str) -> Column:
    """A DOUBLE as the JVM prints it: 175.0 below 10^7, 1.2E7 above."""
    return _col(c).cast("string")


def pack_measures(a: Column | str, b: Column | str) -> Column:
    """Two measures packed as 'a,b', the key-value table's value form."""
    return F.concat(format_double(a), F.lit(","), format_double(b))


def pack_partners(counts: Column | str) -> Column:
    """(country, n) pairs packed as 'A,A,B' with empty names left out; the text has to fit in 2 GB."""
    return repeated_partners(F.filter(_col(counts), lambda x: x["country"] != F.lit("")), ",")


def repeated_partners(counts: Column | str, separator: str) -> Column:
    """Names of (country, n) pairs as text, each n times: as many array elements as names, not as lines."""

    def names(pair: Column) -> Column:
        again = F.repeat(F.concat(F.lit(separator), pair["country"]), (pair["n"] - 1).cast("int"))
        return F.concat(pair["country"], again)

    return F.array_join(F.transform(_col(counts), names), separator)


def measure_tuple_line(key: Column | str, a: Column | str, b: Column | str) -> Column:
    """The saved text form '(key,(a,b))'."""
    return F.concat(F.lit("("), _col(key), F.lit(",("), format_double(a), F.lit(","), format_double(b), F.lit("))"))


def partner_tuple_line(key: Column | str, counts: Column | str) -> Column:
    """The saved text form '(key,[A, A, B])' of (country, n) pairs."""
    return F.concat(F.lit("("), _col(key), F.lit(",["), repeated_partners(counts, ", "), F.lit("])"))


def strip_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each of ``chars``."""
    return F.translate(_col(c), chars, "")


def calendar_month(year: Column | str, month: Column | str) -> Column:
    """First day of the month named by integer texts, NULL when not a month.

    '4' and '04' name the same month; a month outside 1-12, a part that is
    not digits, or a year outside 1-9999 gives NULL. One pattern test
    covers both parts.
    """
    y, m = _col(year), _col(month)
    digits = F.coalesce(F.concat(y, F.lit("-"), m).rlike(YEAR_MONTH_PATTERN), F.lit(False))
    yi, mi = y.try_cast("int"), m.try_cast("int")
    return F.when(digits & mi.between(1, 12) & yi.between(1, 9999), F.make_date(yi, mi, F.lit(1)))


def parse_year_month(key: Column | str) -> Column:
    """A 'year-month' key as the first day of that month, or NULL."""
    parts = F.split(_col(key), "-")
    return F.when(F.size(parts) == 2, calendar_month(F.get(parts, 0), F.get(parts, 1)))


def require_year_month(key: Column | str) -> Column:
    """Like ``parse_year_month`` but fails the job on a key that is not a month."""
    parsed = parse_year_month(key)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a year-month key: '"), F.coalesce(_col(key), F.lit("NULL")), F.lit("'")))
    )


def minute_parts(c: Column | str) -> dict[str, Column]:
    """Read 'y-M-d H:m[:s]' into its parts.

    Returns the columns ``minute`` (TIMESTAMP_NTZ at the start of the minute,
    NULL when the text is not a real date and time or its year is outside
    1-9999), ``seconds`` (0 when the text has none) and ``year``, ``month``,
    ``day``, ``hour``, ``minute_of_hour``. No time zone is involved at any step.
    """
    col = _col(c)
    matched = F.coalesce(col.rlike(MINUTE_PATTERN), F.lit(False))
    # Once the pattern matched, the parts are the digit runs between '-', ' ' and ':'.
    parts = F.split(col, "[-: ]")
    part = [F.get(parts, i).try_cast("int") for i in range(5)]
    in_calendar = matched & part[0].between(1, 9999)
    ts = F.when(in_calendar, F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], F.lit(0)))
    secs = F.coalesce(F.get(parts, 5).try_cast("int"), F.lit(0))
    return {
        "minute": ts,
        "seconds": secs,
        "year": part[0],
        "month": part[1],
        "day": part[2],
        "hour": part[3],
        "minute_of_hour": part[4],
    }


def hour_label(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """'yyyy-MM-dd HH' from integer parts."""
    return F.format_string("%04d-%02d-%02d %02d", year, month, day, hour)


def hour_number_label(hour: Column) -> Column:
    """'yyyy-MM-dd HH' of a number of hours since 1970-01-01 00, with 24 in every day."""
    day = F.date_from_unix_date(F.floor(hour / 24).cast("int"))
    return hour_label(F.year(day), F.month(day), F.day(day), F.pmod(hour, F.lit(24)))


def minute_label(year: Column, month: Column, day: Column, hour: Column, minute: Column) -> Column:
    """'yyyy-MM-dd HH:mm' from integer parts."""
    return F.format_string("%04d-%02d-%02d %02d:%02d", year, month, day, hour, minute)


def month_label(period: Column | str) -> Column:
    """'yyyy-MM' for a DATE."""
    p = _col(period)
    return F.format_string("%04d-%02d", F.year(p), F.month(p))


def log10_positive(c: Column | str) -> Column:
    """Base-10 logarithm, NULL at or below zero."""
    col = _col(c)
    return F.when(col > 0, F.log10(col))
