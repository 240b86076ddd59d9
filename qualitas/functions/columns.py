"""Column expressions shared by rules and reports.

Everything here builds a native Spark expression, so rules stay inside whole-stage codegen.
Time arithmetic works on epoch micros and epoch days, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: str | Column) -> Column:
    """NULL, or empty after trimming spaces. Tabs and other whitespace are content."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def not_blank(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (F.trim(c) != "")


def nan_as_null(c: str | Column) -> Column:
    """Turn NaN into NULL, so that NaN neither fails a comparison nor counts as a value."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, numeric: bool) -> Column:
    """NULL test; for floating columns NaN counts as NULL."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (anchored at both ends, no line tricks)."""
    return col(c).rlike(r"\A(?:" + pattern + r")\z")


def is_ascii(c: str | Column) -> Column:
    """True for text of ASCII characters only: a test without a regular expression, which most text
    passes. Bytes that are no valid UTF-8 are not ASCII, though some count as one character each."""
    c = col(c)
    return F.is_valid_utf8(c) & (F.octet_length(c) == F.length(c))


def as_utc(ts: datetime | str) -> datetime:
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def epoch_micros(ts: datetime | str) -> int:
    ts = as_utc(ts)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_date(d: date | str) -> date:
    return date.fromisoformat(d) if isinstance(d, str) else d


def timestamp_literal(ts: datetime | str) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(ts)))


def date_midnight_micros(d: str | Column) -> Column:
    """Epoch micros of 00:00 UTC on a DATE column."""
    return F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY)


def age_micros(d: str | Column, as_of: datetime | str) -> Column:
    """Time from 00:00 UTC of a date to ``as_of``, in micros (negative for later dates)."""
    return F.lit(epoch_micros(as_of)) - date_midnight_micros(d)


def rounded_age_days(d: str | Column, as_of: datetime | str) -> Column:
    """Fractional days from a date's midnight to ``as_of``, rounded half away from zero.

    Uses exact decimal division, so an age of exactly x.5 days always rounds outwards.
    """
    exact = age_micros(d, as_of).cast("decimal(38,0)") / F.lit(MICROS_PER_DAY).cast("decimal(38,0)")
    return F.round(exact, 0).cast("long")


def parse_utc_timestamp(c: str | Column) -> Column:
    """Parse log timestamp text: ISO with 'T' and an offset, 'T' without offset, a space
    instead of 'T', or a date alone (midnight). A missing offset means UTC. Unreadable text
    gives NULL.
    """
    s = F.trim(col(c))
    text = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(s, F.lit("T00:00:00"))).otherwise(
        F.regexp_replace(s, " ", "T")
    )
    text = F.when(text.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return text.try_cast("timestamp")


def safe_ratio(num: str | Column, den: str | Column, multiplier: float = 1.0) -> Column:
    """``multiplier * num / den`` as a double; NULL when the denominator is 0 or NULL."""
    n = col(num).cast("double")
    if multiplier != 1.0:
        n = n * F.lit(float(multiplier))
    return F.try_divide(n, col(den).cast("double"))


def rounded_ratio(
    num: str | Column,
    den: str | Column,
    multiplier: int = 1,
    scale: int = 2,
    half_even: bool = False,
) -> Column:
    """``multiplier * num / den`` rounded to ``scale`` decimals on the exact quotient.

    Both inputs are non-negative counts. Rounding is half away from zero, or half to even
    when ``half_even``; it is done in integer arithmetic, so ties are detected exactly.
    NULL when the denominator is 0.
    """
    d = col(den).cast("long")
    n = col(num).cast("long") * F.lit(int(multiplier) * 10**scale)
    r = F.pmod(n, d)
    q = ((n - r).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")
    twice = r * 2
    if half_even:
        up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    else:
        up = twice >= d
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(d != 0, rounded.cast("double") / F.lit(float(10**scale)))


def with_computed_once(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus ``computed`` ones, each evaluated exactly once per row.

    The optimizer inlines a projected expression into every later filter and projection that
    refers to it, so an expensive value (a regular-expression parse, say) referred to by
    several rules or conditions would be recomputed for each. Producing it as the output of a
    one-element ``inline`` generator keeps it a computed column that later steps only read.
    """
    packed = F.array(F.struct(*[e.alias(n) for n, e in computed.items()]))
    return df.select(*keep, F.inline(packed))
