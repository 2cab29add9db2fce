"""Keep one row per group by an explicit, total ordering.

``first_per_group`` is the DataFrame form of SQL ``DISTINCT ON``: a
``row_number`` window filtered to 1.  Spark plans that as a
``WindowGroupLimit`` both before and after the shuffle, so each map task
forwards only its local winner per key; a key that floods the input (a
station resending its record) is reduced before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline.functions.dates import epoch_day

#: More than the days between any two dates.
DAY_SPAN = 10**7


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``.

    ``order`` must break all ties (end it with a unique column) so the
    result does not depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def latest_arrival(df: DataFrame, keys: Sequence[str] = ("station_id", "date"),
                   arrival: str = "received_at", seq: str = "reading_seq") -> DataFrame:
    """Latest arrival per key: greatest ``arrival`` (NULL earliest), then greatest ``seq``."""
    return first_per_group(df, keys, [F.col(arrival).desc_nulls_last(), F.col(seq).desc()])


def peak_per_group(df: DataFrame, keys: Sequence[str], value: str, date: str = "date",
                   carry: Sequence[str] = (), count_alias: str | None = None,
                   date_alias: str | None = None) -> DataFrame:
    """Largest non-NULL ``value`` per group with its date, the earliest date on ties.

    Returns ``keys``, ``value``, the winning ``date`` (renamed ``date_alias`` if
    given), the ``carry`` columns of the winning row and, with ``count_alias``,
    the number of non-NULL values.  Rows with a NULL value never win and groups
    with none are absent.  Within a group the dates must be distinct for the
    carried columns to be determined.

    ``value`` is a decimal.  It is packed with the day into one number, whose
    maximum a hash aggregation finds without sorting the rows.  Carried columns
    are chosen afterwards, among one row for each of their values.
    """
    unit = F.lit(DAY_SPAN * Decimal(10) ** df.schema[value].dataType.scale)
    present = df.filter(F.col(value).isNotNull())
    best = present.groupBy(*keys, *carry).agg(
        F.max(value).alias(value), F.max(F.col(value) * unit - epoch_day(F.col(date))).alias("__place"),
        F.count(F.lit(1)).alias("__n"))
    if carry:
        best = best.groupBy(*keys).agg(
            F.max_by(F.struct(*carry), "__place").alias("__carried"), F.max(value).alias(value),
            F.max("__place").alias("__place"), F.sum("__n").alias("__n"))
    day = (F.col(value) * unit - F.col("__place")).cast("int")
    cols = [*keys, value, F.date_from_unix_date(day).alias(date_alias or date)]
    cols += [F.col(f"__carried.{c}").alias(c) for c in carry]
    if count_alias:
        cols.append(F.col("__n").alias(count_alias))
    return best.select(*cols)
