"""April 1 snowpack of each station against that of all others: breaks in a record, and missing values.

A station's ``share`` is its reading divided by the mean of its own April 1 readings, so
that high and low stations can be compared.  Shares are exact decimals: taking one
station's share out of a year's total leaves nothing of it behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firnline.functions import calendar_year
from firnline.plans.snow import april1_readings

#: Days before and after April 1 whose readings tell what the station would have reported.
NEAR_DAYS = 10


def _station() -> WindowSpec:
    return Window.partitionBy("station_id")


def _with_others(rows: DataFrame) -> DataFrame:
    """Rows (station_id, yr, swe_in) with ``share`` and ``others``, the mean share of all other stations that year.

    Stations whose mean is 0 have no share.  The yearly totals are bounded by the calendar and broadcast.
    """
    n = F.count("swe_in").over(_station()).cast("decimal(6,0)")
    total = F.sum("swe_in").over(_station())
    shares = rows.withColumn("share", F.when(total != 0, F.col("swe_in") * n / total))
    years = shares.groupBy("yr").agg(F.sum("share").alias("all_shares"), F.count("share").alias("n_shares"))
    own = F.coalesce("share", F.lit(0).cast("decimal(30,18)"))
    n_others = F.col("n_shares") - F.col("share").isNotNull().cast("int")
    others = F.when(n_others > 0, (F.col("all_shares") - own).cast("double") / n_others)
    return shares.join(F.broadcast(years), "yr").withColumn("others", others).drop("all_shares", "n_shares")


def station_record_breaks(obs: DataFrame) -> DataFrame:
    """The year in which each station's April 1 record shifted most against all other stations.

    A year's difference is the station's share less the mean share of the others.  Every
    split of a station's years is scored as in the standard normal homogeneity test, and
    the best one, the earliest of equals, gives ``break_year`` (the first year after it),
    ``score`` and ``shift``, by how much the mean difference changed.  They are NULL with
    fewer than three years or without any variation.
    """
    differences = _with_others(april1_readings(obs).select("station_id", "yr", "swe_in")).select(
        "station_id", "yr", (F.col("share").cast("double") - F.col("others")).alias("d")).filter("d IS NOT NULL")
    ordered = _station().orderBy("yr")
    sums = differences.select(
        "station_id", "d", F.lead("yr").over(ordered).alias("next_year"), F.row_number().over(ordered).alias("k"),
        F.sum("d").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.sum("d").over(_station()).alias("total"), F.count("d").over(_station()).alias("n"),
        F.stddev_samp("d").over(_station()).alias("sd"))
    k, rest = F.col("k"), F.col("n") - F.col("k")
    mean = F.col("total") / F.col("n")
    mean_before, mean_after = F.col("before") / k, (F.col("total") - F.col("before")) / rest
    score = (k * F.pow(mean_before - mean, 2) + rest * F.pow(mean_after - mean, 2)) / F.pow("sd", 2)
    usable = (rest > 0) & (F.col("n") >= 3) & (F.col("sd") > 1e-9)
    splits = sums.select("station_id", "n", F.when(usable, F.struct(
        F.round(score, 9).alias("rank"), (-k).alias("earliest"), F.col("next_year").alias("break_year"),
        score.alias("score"), (mean_after - mean_before).alias("shift"))).alias("split"))
    return splits.groupBy("station_id").agg(F.first("n").alias("n_years"), F.max("split").alias("best")).select(
        "station_id", "n_years", "best.break_year", "best.score", "best.shift")


def _near(after: bool) -> Column:
    """Whether a date lies within NEAR_DAYS after (or before) April 1."""
    day = F.dayofmonth("date")
    return (F.month("date") == 4) & day.between(2, 1 + NEAR_DAYS) if after else (
        (F.month("date") == 3) & (day > 31 - NEAR_DAYS))


def april1_swe_estimates(obs: DataFrame) -> DataFrame:
    """April 1 SWE of every station and year of its record, as read and as estimated from other readings.

    The estimate is the station's mean of the days just before and just after April 1.
    Without any, it is the station's usual level times the mean share of the other stations
    that year.  The usual level comes from its other years, each divided by the others'
    share.  The row's own reading never enters, so rows that have one show how good the
    estimates are.  A record runs from the first to the last year with an April 1
    reading; an estimate is NULL only if there is neither a near day nor another year.
    """
    is_april1 = (F.month("date") == 4) & (F.dayofmonth("date") == 1)
    rows = obs.filter((is_april1 | _near(False) | _near(True)) & F.col("swe_in").isNotNull())
    yearly = rows.groupBy("station_id", calendar_year(F.col("date")).alias("yr")).agg(
        F.max(F.when(is_april1, F.col("swe_in"))).alias("swe_in"),
        F.avg(F.when(_near(False), F.col("swe_in").cast("double"))).alias("before"),
        F.avg(F.when(_near(True), F.col("swe_in").cast("double"))).alias("after"))
    # One row per station holds all its years, so the years without any reading can be added in place.
    read = F.when(F.col("swe_in").isNotNull(), F.col("yr"))
    records = yearly.groupBy("station_id").agg(
        F.min(read).alias("first"), F.max(read).alias("last"),
        F.map_from_entries(F.collect_list(F.struct("yr", F.struct("swe_in", "before", "after")))).alias("years"))
    complete = records.filter("first IS NOT NULL").select(
        "station_id", "years", F.explode(F.sequence("first", "last")).alias("yr")).select(
        "station_id", "yr", F.try_element_at("years", "yr").alias("found")).select("station_id", "yr", "found.*")

    usual = F.when(F.col("swe_in").isNotNull(), F.coalesce("others", F.lit(1.0)))
    own = F.coalesce("swe_in", F.lit(0).cast("decimal(5,2)"))
    other_years = _with_others(complete).select(
        "*", (F.sum("swe_in").over(_station()) - own).cast("double").alias("swe_elsewhere"),
        (F.count("swe_in").over(_station()) - F.col("swe_in").isNotNull().cast("int")).alias("n_elsewhere"),
        F.sum(usual).over(_station().orderBy("yr").rowsBetween(Window.unboundedPreceding, -1)).alias("usual_before"),
        F.sum(usual).over(_station().orderBy("yr").rowsBetween(1, Window.unboundedFollowing)).alias("usual_after"))
    shares = F.coalesce("usual_before", F.lit(0.0)) + F.coalesce("usual_after", F.lit(0.0))
    by_year = F.when(shares > 0, F.col("swe_elsewhere") / shares * F.coalesce("others", F.lit(1.0)))
    near = (F.coalesce("before", "after") + F.coalesce("after", "before")) / 2
    mean = F.when(F.col("n_elsewhere") > 0, F.col("swe_elsewhere") / F.col("n_elsewhere"))
    return other_years.select("station_id", F.col("yr").alias("year"), "swe_in",
                              F.coalesce(near, by_year, mean).alias("estimate_in"))
