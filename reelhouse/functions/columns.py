"""Column expressions shared by the warehouse jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000

# A plausible e-mail address: something, one @, something with a dot, no spaces.
EMAIL_PATTERN = r"^[^@ ]+@[^@ ]+\.[^@ ]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """yyyymmdd as an int for a date or timestamp; NULL stays NULL."""
    c = col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast(T.IntegerType())


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; every other value is kept as is."""
    return F.nullif(col(c), F.lit(""))


def flag_from_int(c: str | Column) -> Column:
    """Source 0/1 integer flags as booleans (1 is true)."""
    return col(c) == F.lit(1)


def exact_quotient(x: Column, y: Column) -> Column:
    """x / y as a bigint when y divides x exactly (decimal arithmetic, no float)."""
    wide = T.DecimalType(38, 0)
    return (x.cast(wide) / y.cast(wide)).cast(T.LongType())


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity, exact for bigint."""
    return exact_quotient(a - F.pmod(a, F.lit(b)), F.lit(b))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from start to end of two zone-free timestamps."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end, rounded down (negative allowed).

    A rental from 23:00 to 01:00 four dates later lasts 3 days, and a return
    one second before the rental lasts -1 day. NULL if either side is NULL.
    """
    return floor_div(micros_between(start, end), MICROS_PER_DAY).cast(T.IntegerType())


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the start date to the end date (23:00 to 01:00 the next day is 1)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast(T.IntegerType())


def overdue_days(duration: str | Column, allowed: str | Column) -> Column:
    """max(duration - allowed, 0); NULL while the duration is NULL."""
    d = col(duration)
    return F.when(d.isNotNull(), F.greatest(d - col(allowed), F.lit(0))).cast(T.IntegerType())


def round_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2, precision: int = 20) -> Column:
    """numerator / denominator rounded half away from zero, exactly.

    Both inputs are integers. The quotient is formed in integer arithmetic,
    so no binary or intermediate decimal rounding can move a value across a
    rounding boundary. NULL when the denominator is 0 or NULL.
    """
    n = col(numerator).cast(T.LongType())
    d = F.abs(col(denominator).cast(T.LongType()))
    sign = F.signum(col(numerator)).cast(T.LongType()) * F.signum(col(denominator)).cast(T.LongType())
    unit = 10**scale
    # round(|n| / d, scale) = floor((2 * |n| * unit + d) / (2 * d)) / unit
    x = F.abs(n) * F.lit(2 * unit) + d
    y = d * F.lit(2)
    magnitude = exact_quotient(x - F.pmod(x, y), y)
    signed = (sign * magnitude).cast(T.DecimalType(precision, 0))
    step = F.lit(Decimal(1).scaleb(-scale)).cast(T.DecimalType(scale + 1, scale))
    return F.when(d != 0, (signed * step).cast(T.DecimalType(precision, scale)))


def title_case(c: str | Column) -> Column:
    """First letter of each space-separated word upper case, the rest lower."""
    return F.initcap(col(c))


def valid_email(c: str | Column) -> Column:
    """True when the whole value looks like an e-mail address."""
    return col(c).rlike(EMAIL_PATTERN)
