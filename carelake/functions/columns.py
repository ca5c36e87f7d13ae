"""Scalar column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work with ANSI mode on (every cast that may meet bad text
is a ``try_cast``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optionally a point and more digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Any text that stands for a finite number, with or without an exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Four digits right after "year=" in a raw file path (case-sensitive).
PATH_YEAR = r"year=([0-9]{4})"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; any other text is kept as it is."""
    return F.nullif(col(c), F.lit(""))


def number_text(c: str | Column) -> Column:
    """Text that is a number; NULL for any other, such as 'NaN', '12d' or '12' with a line break."""
    return F.when(col(c).rlike(NUMBER), col(c))


def as_double(c: str | Column) -> Column:
    """Text read as a double; text that is not a number gives NULL."""
    return number_text(c).try_cast("double")


def as_money(c: str | Column) -> Column:
    """Text read as decimal(12,2), rounding half up to cents; bad or too-wide text gives NULL."""
    return col(c).try_cast("decimal(12,2)")


def as_truncated_count(c: str | Column) -> Column:
    """Text read as a number, truncated toward zero to a long ('12.7' gives 12)."""
    return as_double(c).try_cast("bigint")


# Exact decimal types that measures are summed in, so totals, averages and their half-cent
# rounding do not depend on summation order or partitioning. Larger values count as doubles.
EXACT_MONEY = "decimal(18,8)"
EXACT_COUNT = "decimal(18,6)"


def as_exact_money(c: str | Column) -> Column:
    return number_text(c).try_cast(EXACT_MONEY)


def as_exact_count(c: str | Column) -> Column:
    return number_text(c).try_cast(EXACT_COUNT)


def aggregated(how: Callable[[Column], Column], exact: Column, value: Column) -> Column:
    """An aggregate of exact decimals, and of all values as doubles if some exceed the decimals.

    Gives a struct (exact, wide); ``wide`` is NULL as long as every value fits.
    """
    too_large = F.bool_or(exact.isNull() & value.isNotNull())
    return F.struct(how(exact).alias("exact"), F.when(too_large, how(value)).alias("wide"))


def number(total: str | Column) -> Column:
    """What ``aggregated`` has found, as double."""
    return F.coalesce(col(total)["wide"], col(total)["exact"].cast("double"))


def r2_exact(total: str | Column) -> Column:
    """What ``aggregated`` has found, rounded half away from zero to two places, as double."""
    return F.coalesce(r2(col(total)["wide"]), F.round(col(total)["exact"], 2).cast("double"))


def round_exact_to_long(total: str | Column) -> Column:
    """What ``aggregated`` has found, rounded half away from zero to a bigint."""
    return F.coalesce(round_to_long(col(total)["wide"]), F.round(col(total)["exact"], 0).try_cast("bigint"))


def r2(c: str | Column) -> Column:
    """Round half away from zero to two places: sign(x) * floor(|x| * 100 + 0.5) / 100."""
    x = col(c)
    return F.signum(x) * F.floor(F.abs(x) * 100 + 0.5) / 100


def round_to_long(c: str | Column) -> Column:
    """Round half away from zero to a bigint."""
    x = col(c)
    return (F.signum(x) * F.floor(F.abs(x) + 0.5)).try_cast("bigint")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is zero or NULL."""
    return F.try_divide(col(num), F.nullif(col(den), F.lit(0)))


def is_plain_number(c: str | Column) -> Column:
    return col(c).rlike(PLAIN_NUMBER)


def path_year(c: str | Column) -> Column:
    """The data year encoded as ``year=YYYY`` in a file path, as int; NULL when absent."""
    return F.nullif(F.regexp_extract(col(c), PATH_YEAR, 1), F.lit("")).try_cast("int")


def key_hash(cols: Iterable[str | Column], sep: str = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; NULL parts are skipped with their separator."""
    return F.md5(F.concat_ws(sep, *[col(c).cast("string") for c in cols]))


def tier(value: str | Column, thresholds: Sequence[tuple[float, str]], default: str) -> Column:
    """First threshold that ``value`` reaches (>=) names the tier; NULL and the rest get ``default``."""
    v = col(value)
    out = None
    for limit, label in thresholds:
        out = F.when(v >= limit, F.lit(label)) if out is None else out.when(v >= limit, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def session_time_zone(spark) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


_DAY_US = 86_400_000_000
UTC_FULL = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _utc_day(ts: str | Column) -> Column:
    # Whole days since the epoch, from the instant's microseconds: no time zone is involved.
    return F.floor(F.unix_micros(col(ts)) / F.lit(_DAY_US))


def utc_date(ts: str | Column, spark=None) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(_utc_day(ts).cast("int"))


def utc_text(ts: str | Column, spark=None, pattern: str = UTC_FULL) -> Column:
    """An instant written as text in UTC, whatever the session zone.

    The full pattern (``yyyy-MM-dd HH:mm:ss.ffffff``) is built from the instant's
    microseconds by integer arithmetic; any other pattern must be a date-only pattern.
    """
    day = _utc_day(ts)
    date = F.date_from_unix_date(day.cast("int"))
    if pattern != UTC_FULL:
        return F.date_format(date, pattern)
    rem = F.unix_micros(col(ts)) - day * F.lit(_DAY_US)

    def part(v: Column, width: int) -> Column:
        return F.lpad(v.cast("string"), width, "0")

    return F.concat(
        date.cast("string"),
        F.lit(" "),
        part(F.floor(rem / 3_600_000_000), 2),
        F.lit(":"),
        part(F.floor(rem / 60_000_000) % 60, 2),
        F.lit(":"),
        part(F.floor(rem / 1_000_000) % 60, 2),
        F.lit("."),
        part(rem % 1_000_000, 6),
    )


def utc_wall_clock(ts: str | Column, spark=None) -> Column:
    """A timestamp as its UTC wall-clock time (timestamp_ntz), whatever the session zone."""
    return F.to_timestamp_ntz(utc_text(ts))


def iso_utc_instant(text: str | Column) -> Column:
    """ISO text without a zone (``yyyy-MM-ddTHH:mm:ss[.f]``) read as a UTC instant."""
    return F.try_to_timestamp(F.concat(col(text), F.lit("+00:00")))
