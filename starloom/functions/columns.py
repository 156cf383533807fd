"""Column expressions shared by the table builders.

Every helper returns a built-in Spark ``Column``; none runs Python per row, so
whole-stage code generation covers them.  They are written to be safe under
ANSI mode: text is parsed with ``try_cast`` / ``try_make_timestamp_ntz`` and
bad values become null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str



def epoch_ntz() -> Column:
    """Zone-free epoch used for every epoch conversion."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


# Month-first trip time text: M/d/yyyy H:mm with optional :ss.
MONTH_FIRST_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::([0-5]\d))?\z"

# Weekday conventions: Monday = 0, Sunday = 0, three-letter English name, Sunday = 1.
WEEKDAY_CONVENTIONS = ("monday0", "sunday0", "name", "sunday1")


def col(c: ColumnOrName) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch milliseconds (UTC) to a zone-free timestamp, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", col(c), epoch_ntz())


def epoch_millis_to_second(c: ColumnOrName) -> Column:
    """Epoch milliseconds (UTC) to a zone-free timestamp floored to the whole second."""
    c = col(c)
    return F.timestamp_add("MILLISECOND", c - F.pmod(c, F.lit(1000)), epoch_ntz())


def wall_clock_text(c: ColumnOrName) -> Column:
    """A zone-free timestamp as ``yyyy-MM-dd HH:mm:ss`` text.

    Built from the wall-clock parts, which involve no zone; formatting with
    ``date_format`` would pass through the session zone and shift times that
    fall into a daylight-saving gap there.
    """
    c = col(c)
    text = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )
    return F.when(c.isNotNull(), text)


def epoch_to_text(c: ColumnOrName) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` text (UTC, second precision)."""
    return wall_clock_text(epoch_millis_to_second(c))


def parse_month_first(c: ColumnOrName) -> Column:
    """Parse ``M/d/yyyy H:mm[:ss]`` text to a zone-free timestamp.

    One- or two-digit month, day and hour are accepted, seconds are optional.
    Any other form (ISO text included) and impossible dates such as 2/30 give
    null.  The wall clock is kept as written, independent of the session zone.
    The text is validated with one regex and cut into parts with one split,
    which code generation evaluates once per value.
    """
    c = col(c)
    parts = F.split(c, "[/ :]")

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    seconds = F.coalesce(F.get(parts, 5), F.lit("0")).try_cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(part(2), part(0), part(1), part(3), part(4), seconds)
    return F.when(c.rlike(MONTH_FIRST_TIME), ts)


def int_text(c: ColumnOrName) -> Column:
    """Integer text to int; empty, 'NULL', decimals or other text give null."""
    return col(c).try_cast("int")


def long_text(c: ColumnOrName) -> Column:
    """Integer text to bigint; empty or non-numeric text gives null."""
    return col(c).try_cast("bigint")


def number_text(c: ColumnOrName) -> Column:
    """Decimal text to double; empty, NaN, infinities and other text give null."""
    d = col(c).try_cast("double")
    typed = col(c).rlike(r"[dDfF]\s*\z")  # Java reads 1985d as a number
    return F.when(~typed & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def null_below(c: ColumnOrName, bound) -> Column:
    """Keep the value when it is at least ``bound``; otherwise null (the row stays)."""
    c = col(c)
    return F.when(c >= bound, c)


def birth_year(c: ColumnOrName, lowest: int = 1916) -> Column:
    """Birth-year text ('1985' or '1985.0') to int, nulling values under ``lowest``."""
    return null_below(number_text(c).try_cast("int"), lowest)


def is_missing_text(c: ColumnOrName) -> Column:
    """True for null, the empty string or the literal text 'NaN'."""
    c = col(c)
    return c.isNull() | (c == "") | (c == "NaN")


def is_missing_number(c: ColumnOrName) -> Column:
    """True for a null or NaN floating-point value."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and year of a timestamp or date."""
    c = col(c)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
    }


def weekday(c: ColumnOrName, convention: str) -> Column:
    """Day of week in one of four conventions.

    ``monday0``: 0 Monday .. 6 Sunday; ``sunday0``: 0 Sunday .. 6 Saturday;
    ``name``: 'Mon' .. 'Sun'; ``sunday1``: 1 Sunday .. 7 Saturday.
    """
    c = col(c)
    if convention == "monday0":
        return F.weekday(c)
    if convention == "sunday0":
        return F.dayofweek(c) - 1
    if convention == "name":
        return F.date_format(F.to_date(c), "EEE")
    if convention == "sunday1":
        return F.dayofweek(c)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def round_half_away(c: ColumnOrName, scale: int = 0) -> Column:
    """Round half away from zero to ``scale`` decimal places."""
    return F.round(col(c), scale)


def truncate_to_long(c: ColumnOrName) -> Column:
    """Truncate toward zero to a bigint (null for NaN or out of range)."""
    return col(c).try_cast("bigint")


def hash_key(session_id: ColumnOrName, start_time: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the session id text followed by the start second.

    Plain concatenation is used on purpose: a null part gives a null key
    instead of silently hashing a shorter text.
    """
    return F.md5(F.concat(col(session_id).cast("string"), wall_clock_text(start_time)))


def decode_codes(c: ColumnOrName, mapping: Mapping) -> Column:
    """Map codes to labels; codes outside ``mapping`` (and null) give null."""
    c = col(c)
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out if out is not None else F.lit(None)


def flag_below(c: ColumnOrName, bound) -> Column:
    """True when the value is under ``bound``; null counts as false."""
    return F.coalesce(col(c) < bound, F.lit(False))


def audit_timestamp(df, at=None, name: str = "insert_ts"):
    """Stamp every row with one load time: ``at`` if given, else the query start time."""
    return df.withColumn(name, F.lit(at).cast("timestamp") if at is not None else F.current_timestamp())


def user_id_from_text(c: ColumnOrName = "userId") -> Column:
    """User id text to bigint; empty or non-numeric text gives null."""
    return long_text(c)


def octet_length_over(c: ColumnOrName, limit: int) -> Column:
    """True when the UTF-8 byte length of the text exceeds ``limit``."""
    return F.octet_length(col(c)) > limit
