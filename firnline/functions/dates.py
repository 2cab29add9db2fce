"""Calendar helpers on DATE columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firnline.functions.text import strip_ws


def calendar_year(date: Column) -> Column:
    return F.year(date).cast("int")


def is_month_day(date: Column, month: int = 4, day: int = 1) -> Column:
    """True on one calendar day of every year (April 1 by default)."""
    return (F.month(date) == month) & (F.dayofmonth(date) == day)


#: Years of which ``on_month_day`` names the day to the file reader.
NAMED_YEARS = range(1980, 2031)


def on_month_day(name: str = "date", month: int = 4, day: int = 1) -> Column:
    """The filter ``is_month_day`` on a column, written so that a Parquet reader can skip what lies between these days.

    Readers compare a column's range in each part of a file with literal values only.
    The days of NAMED_YEARS are therefore also given as such; all other years pass.
    """
    days = [f"DATE'{year}-{month:02}-{day:02}'" for year in NAMED_YEARS]
    named = " OR ".join([f"{name} < {days[0]}", f"{name} > {days[-1]}", *(f"{name} = {d}" for d in days)])
    return is_month_day(F.col(name), month, day) & F.expr(f"({named})")


def is_summer(date: Column, first_month: int = 6, last_month: int = 8) -> Column:
    """True from the first day of ``first_month`` to the last of ``last_month``."""
    return F.month(date).between(first_month, last_month)


def days_in_year(year: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365))


def epoch_day(date: Column) -> Column:
    """Days since 1970-01-01, independent of the session time zone."""
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def strict_iso_date(text: Column) -> Column:
    """Trimmed text written exactly YYYY-MM-DD and naming a real day, else NULL."""
    t = strip_ws(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))
