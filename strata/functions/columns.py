"""Column expressions shared by the pipeline.

Every helper returns a JVM-side ``Column`` so that plans stay inside whole-stage code generation.
None of them depends on the session time zone: dates of instants are taken in UTC from epoch
microseconds.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Money as the refined tables store it.
MONEY = "decimal(10,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def instant(value: datetime | str) -> Column:
    """Timestamp literal for an instant; naive datetimes and strings without an offset are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int((value - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds()) * 1_000_000
    micros += value.microsecond
    return F.timestamp_micros(F.lit(micros))


def day(value: date | str) -> Column:
    """Date literal."""
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def days_before(ts: Column, days: int) -> Column:
    """The instant ``days`` whole days before ``ts`` (a fixed 24-hour day, as in UTC)."""
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(days * MICROS_PER_DAY))


def file_name(path: str | Column) -> Column:
    """Last segment of a file path or URI.

    Jobs take it of every row, so it must not be a regular expression: one is tried from each character of the path.
    """
    return F.substring_index(col(path), "/", -1)


def batch_date(path: str | Column) -> Column:
    """Delivery date written as ``_yyyyMMdd`` in a landing file name (``customers_20261001_late.csv``)."""
    digits = F.regexp_extract(file_name(path), r"_(\d{8})(?:_[^/]*)?\.[^./]*$", 1)
    return F.when(digits != "", F.to_date(digits, "yyyyMMdd"))


def to_money(amount: str | Column) -> Column:
    """Raw amount as ``decimal(10,2)``.

    Spark casts a double through its shortest decimal text and rounds half away from zero, so 1.005
    becomes 1.01 and 0.004 becomes 0.00. A value that does not fit ten digits becomes null instead of
    failing the job.
    """
    return col(amount).try_cast(MONEY)


def normalise_label(value: str | Column) -> Column:
    """Strip outer spaces, then capitalise each space-separated word and lower-case the rest.

    Only U+0020 counts as a space: a trailing tab is kept, and ``SMB`` becomes ``Smb``.
    """
    return F.initcap(F.trim(col(value)))


def shortest_text(x: str | Column) -> Column:
    """Shortest decimal text of a double with no exponent, e.g. 100000000 for 1e8 and 12.5 for 12.50.

    The digits are those of the double's own text, with the point moved by its exponent. Null, NaN and
    infinity give null. Most numbers have no exponent and only lose their last zeros.
    """
    text = col(x).cast("double").cast("string")
    pattern = r"^(-?)(\d+)\.(\d+)(?:E(-?\d+))?$"
    whole = F.regexp_extract(text, pattern, 2)
    digits = F.concat(whole, F.regexp_replace(F.regexp_extract(text, pattern, 3), "0+$", ""))
    point = F.length(whole) + F.coalesce(F.regexp_extract(text, pattern, 4).try_cast("int"), F.lit(0))
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.rpad(digits, point, "0"))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, F.length(digits))))
    )
    size = F.abs(col(x).cast("double"))
    no_exponent = (size >= 1e-3) & (size < 1e7)
    return (
        F.when(col(x) == 0, F.lit("0"))
        .when(no_exponent, F.rtrim(F.rtrim(text, F.lit("0")), F.lit(".")))
        .when(text.rlike(pattern), F.concat(F.regexp_extract(text, pattern, 1), plain))
    )


def exact_rate(lost: Column, total: Column) -> Column:
    """``lost / total`` as a double, 0.0 when ``total`` is not positive.

    The division is of two exact integers, so the double is the correctly rounded quotient
    (20 of 100 gives exactly 0.2).
    """
    return F.when(total > 0, lost.cast("double") / total.cast("double")).otherwise(F.lit(0.0))


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, null when ``whole`` is zero."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))
