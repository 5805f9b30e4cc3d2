"""Column expressions shared by every job.

All of them are native Spark expressions, so they stay inside whole-stage
codegen. Ratios are computed on integers and rounded exactly, half away from
zero, instead of on doubles: a share of 19.5% must fire a 20% rule after
rounding to two places, and floating point cannot promise that.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day keys are eight-digit strings.
DAY_FORMAT = "yyyyMMdd"
_PY_DAY_FORMAT = "%Y%m%d"

# Text the reports print in place of a number.
INFINITE_CHANGE = "+∞"
MISSING_OWNER_INFO = "MISS_OWNER_INFO"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- day keys


def parse_day(day: str) -> _dt.date:
    """Validate an eight-digit day key and return it as a date."""
    if not isinstance(day, str) or len(day) != 8 or not day.isdigit():
        raise ValueError(f"day key must be yyyyMMdd text, got {day!r}")
    return _dt.datetime.strptime(day, _PY_DAY_FORMAT).date()


def shift_day(day: str, days: int) -> str:
    """The day key ``days`` calendar days after ``day`` (negative for before)."""
    return (parse_day(day) + _dt.timedelta(days=days)).strftime(_PY_DAY_FORMAT)


def day_range(first: str, last: str) -> list[str]:
    """Every day key from ``first`` to ``last``, both included."""
    start, end = parse_day(first), parse_day(last)
    if end < start:
        raise ValueError(f"empty day range {first}..{last}")
    return [(start + _dt.timedelta(days=i)).strftime(_PY_DAY_FORMAT) for i in range((end - start).days + 1)]


def today_key() -> str:
    return _dt.date.today().strftime(_PY_DAY_FORMAT)


def day_key(ts: Column | str) -> Column:
    """Format a timestamp as its yyyyMMdd day (capital MM: month, not minute)."""
    return F.date_format(_col(ts), DAY_FORMAT)


def day_start(day: str) -> Column:
    """Midnight of a day as a timestamp literal without time zone.

    Comparing the raw timestamp with this literal, rather than its formatted
    day with the day key, lets the filter reach the Parquet scan.
    """
    parse_day(day)
    return F.to_timestamp_ntz(F.lit(day), F.lit(DAY_FORMAT))


def day_number(day: Column | str) -> Column:
    """A day key as the number of days since 1970-01-01, for calendar frames."""
    return F.unix_date(F.to_date(_col(day), DAY_FORMAT))


def day_from_number(n: Column | str) -> Column:
    """The day key of a number of days since 1970-01-01, put together from its parts: cheaper than formatting a date for each of very many rows."""
    day = F.date_from_unix_date(_col(n))
    return (F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).cast("string")


# ---------------------------------------------------------------- text


def non_blank(c: Column | str) -> Column:
    """True when the text is neither NULL nor empty; spaces count as content."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def drop_last_char(c: Column | str, n: int = 1) -> Column:
    """Text without its last ``n`` characters, counted in characters, not bytes.

    A value of ``n`` characters or fewer becomes empty text.
    """
    c = _col(c)
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - F.lit(n), F.lit(0)))


def parse_percent(c: Column | str) -> Column:
    """The number before the first ``%`` of a share such as ``17.93%``.

    The text is trimmed of spaces and read as ``decimal(38,18)``; further
    decimals are cut off, not rounded, so ``19.99…9%`` never reaches 20. NULL,
    empty, ``N/A`` and other unreadable text give NULL instead of failing the
    job. Text without a ``%`` is read whole.
    """
    head = F.trim(F.split_part(_col(c), F.lit("%"), F.lit(1)))
    return F.regexp_replace(head, r"(\.[0-9]{18})[0-9]+\z", "$1").try_cast("decimal(38,18)")


def count_from_text(c: Column | str) -> Column:
    """A count kept as text: trimmed of spaces, then digits only, else NULL.

    Leading zeros are accepted (``00123`` is 123); ``\\N``, empty text, signs
    and decimals are not numbers.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("long"))


# ---------------------------------------------------------------- exact ratios


def rounded_units(num: Column | str, den: Column | str, scale: int) -> Column:
    """``round(num / den, scale)`` in units of 10^-scale, as a long.

    Both operands are integers. The quotient is rounded half away from zero
    with integer arithmetic only: ``sign × ((2·10^s·|n| + |d|) div (2·|d|))``.
    A NULL or zero divisor gives NULL.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    factor = F.lit(2 * 10**scale).cast("long")
    safe_d = F.when(d != 0, d)
    q = F.call_function("div", F.abs(n) * factor + F.abs(safe_d), F.abs(safe_d) * F.lit(2))
    negative = (n < 0) != (safe_d < 0)
    return F.when(negative, -q).otherwise(q)


def units_to_double(units: Column | str, scale: int) -> Column:
    """Units of 10^-scale as the nearest double (0.00015 for 15 at scale 5)."""
    return _col(units).cast("double") / F.lit(float(10**scale))


def double_to_units(value: Column | str, scale: int) -> Column:
    """Recover exact units from a stored double written by ``units_to_double``."""
    return F.round(_col(value) * F.lit(float(10**scale))).cast("long")


def rounded_ratio(num: Column | str, den: Column | str, scale: int) -> Column:
    """``round(num / den, scale)`` as a double, exact for integer operands."""
    return units_to_double(rounded_units(num, den, scale), scale)


def percent_text(num: Column | str, den: Column | str) -> Column:
    """A ratio as whole-percent text: round to 2 places, times 100, plus ``%``.

    ``7%``, ``-13%``, ``0%``; NULL when either side is NULL or the divisor is 0.
    """
    return F.concat(rounded_units(num, den, 2).cast("string"), F.lit("%"))


def decimal_units(value: Column | str, scale: int = 18) -> Column:
    """A decimal as a whole number of 10^-scale units, exact for values below 10^14; NULL for larger ones."""
    return (_col(value).try_cast("decimal(32,18)") * F.lit(10**scale)).cast("decimal(38,0)")


def rounded_decimal_growth(after: Column | str, before: Column | str, scale: int = 2) -> Column:
    """``round((after − before) / before, scale)`` for decimals, as a double.

    Both sides are scaled to integers by all 18 decimals that
    ``parse_percent`` reads, so the rounding sees the exact quotient. Only
    values of 10^14 and more, which no share reaches, are divided as doubles.
    """
    a, b = decimal_units(after), decimal_units(before)
    diff = a - b
    safe_b = F.when(b != 0, b)
    factor = F.lit(2 * 10**scale).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(diff) * factor + F.abs(safe_b), F.abs(safe_b) * F.lit(2))
    negative = (diff < 0) != (safe_b < 0)
    exact = units_to_double(F.when(negative, -q).otherwise(q), scale)
    large = F.abs(_col(after)) + F.abs(_col(before)) >= F.lit(10**14)
    divisor = F.when(_col(before) != 0, _col(before).cast("double"))
    return F.when(large, F.round((_col(after).cast("double") - divisor) / divisor, scale)).otherwise(exact)


def sorted_text_array(c: Column | str) -> Column:
    """Distinct texts of a group sorted by code point (Spark orders UTF-8 bytes,
    which agrees with code-point order)."""
    return F.array_sort(F.collect_set(_col(c)))
