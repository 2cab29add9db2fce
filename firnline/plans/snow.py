"""Snowpack analyses over the curated observation table (OBS).

All yearly series use calendar years.  "April 1" means the exact calendar
day; there is no nearest-day fallback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnline.functions import (
    as_double_mean, calendar_year, decade_label, epoch_day, exact_mean, first_word, on_month_day,
)
from firnline.operators.ranking import peak_per_group
from firnline.operators.trend import add_trend
from firnline.plans.curate import station_dimension

# Decade columns of the basin heatmap matrix, fixed so the pivot needs no
# discovery pass over the data.
DECADES = ("1970s", "1980s", "1990s", "2000s", "2010s", "2020s")


def april1_readings(obs: DataFrame, non_null: bool = True) -> DataFrame:
    """OBS rows dated April 1 (with a SWE value unless ``non_null`` is False), with ``yr``."""
    rows = obs.filter(on_month_day("date"))
    if non_null:
        rows = rows.filter(F.col("swe_in").isNotNull())
    return rows.withColumn("yr", calendar_year(F.col("date")))


def april1_network_mean(obs: DataFrame) -> DataFrame:
    """Network-wide April 1 SWE per year: station count and exact mean rounded to 2."""
    return (april1_readings(obs)
            .groupBy(F.col("yr").alias("year"))
            .agg(F.count("swe_in").alias("n_stations"), exact_mean("swe_in").alias("mean_swe")))


def station_trend(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """April 1 SWE per station and year with a 10-row rolling mean and yearly change.

    The yearly mean is rounded first and the window runs over the rounded
    values, per station id, so two stations sharing a name stay separate.
    Ordered by station name, then year.
    """
    yearly = april1_readings(obs).groupBy("station_id", "yr").agg(
        exact_mean("swe_in").alias("mean_swe"))
    trended = add_trend(yearly, ["station_id"], "yr", "mean_swe")
    names = station_dimension(stations).select("station_id", "station_name")
    return (trended.join(names, "station_id", "inner")
            .select("station_id", "station_name", "yr", "mean_swe",
                    "rolling_10yr_avg", "yoy_change")
            .orderBy("station_name", "yr", "station_id"))


def network_trend(obs: DataFrame) -> DataFrame:
    """Network April 1 mean per year with a 10-row rolling mean and yearly change.

    The series has one row per year, so the single unpartitioned window is
    bounded by the calendar, not by the data volume.
    """
    yearly = april1_network_mean(obs).select(F.col("year").alias("yr"), "mean_swe")
    return add_trend(yearly, [], "yr", "mean_swe").orderBy("yr")


def basin_trend(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """April 1 SWE trend per watershed code (huc); stations without a code are left out."""
    hucs = station_dimension(stations).filter(F.col("huc").isNotNull()).select("station_id", "huc")
    yearly = (april1_readings(obs).join(hucs, "station_id", "inner")
              .groupBy("huc", "yr")
              .agg(F.count("swe_in").alias("n_stations"), exact_mean("swe_in").alias("mean_swe")))
    return add_trend(yearly, ["huc"], "yr", "mean_swe").select(
        "huc", "yr", "n_stations", "mean_swe", "rolling_10yr_avg", "yoy_change")


def network_daily_swe_total(obs: DataFrame) -> DataFrame:
    """Exact sum of SWE over all reporting stations per day, with the station count."""
    return (obs.filter(F.col("swe_in").isNotNull())
            .groupBy("date")
            .agg(F.sum("swe_in").cast("decimal(15,2)").alias("total_swe"),
                 F.count("swe_in").alias("n_stations"))
            .select("date", calendar_year(F.col("date")).alias("yr"), "total_swe", "n_stations"))


def network_peak_swe_day(daily: DataFrame) -> DataFrame:
    """Per year, the day of the largest network total (earliest on ties).

    ``daily`` is the output of ``network_daily_swe_total``: one row per date.
    """
    return peak_per_group(daily, ["yr"], "total_swe", carry=["n_stations"],
                          date_alias="peak_swe_date").select(
        "yr", "peak_swe_date", F.col("total_swe").alias("peak_total_swe"), "n_stations")


def station_annual_peak(obs: DataFrame) -> DataFrame:
    """Per station and year: largest SWE, its earliest date and the count of values."""
    rows = obs.withColumn("yr", calendar_year(F.col("date")))
    return peak_per_group(rows, ["station_id", "yr"], "swe_in", count_alias="n_values",
                          date_alias="peak_date").select(
        "station_id", "yr", F.col("swe_in").alias("peak_swe"), "peak_date", "n_values")


def station_decade_mean_peak(annual_peaks: DataFrame) -> DataFrame:
    """Mean of each station's yearly peaks per decade ('1980s' ...)."""
    return (annual_peaks.withColumn("decade", decade_label(F.col("yr")))
            .groupBy("station_id", "decade")
            .agg(F.count("peak_swe").alias("n_years"),
                 as_double_mean("peak_swe").alias("mean_peak_swe")))


def basin_decade_matrix(obs: DataFrame, stations: DataFrame,
                        decades: Sequence[str] = DECADES) -> DataFrame:
    """Basin-by-decade matrix of mean yearly peak SWE, one column per decade.

    The basin is the first word of the station name.  The yearly peak is the
    largest SWE over all days and stations of the basin; a cell is the mean
    of those peaks within the decade, NULL when the basin has none there.
    """
    names = station_dimension(stations).select(
        "station_id", first_word(F.col("station_name")).alias("basin"))
    yearly = (obs.filter(F.col("swe_in").isNotNull())
              .join(names, "station_id", "inner")
              .filter(F.col("basin").isNotNull())
              .groupBy("basin", calendar_year(F.col("date")).alias("year"))
              .agg(F.max("swe_in").alias("peak")))
    per_decade = (yearly.withColumn("decade", decade_label(F.col("year")))
                  .groupBy("basin", "decade").agg(as_double_mean("peak").alias("mean_peak")))
    return (per_decade.groupBy("basin").pivot("decade", list(decades))
            .agg(F.first("mean_peak"))
            .select("basin", *[F.col(d).cast("double") for d in decades]))


def snowpack_decline(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """How fast April 1 SWE falls or rises, for each watershed code (huc) and for the whole network (huc NULL).

    Each station's April 1 values are compared with one another, never with those
    of another station, so stations that join or leave don't look like a change.
    ``in_per_decade`` is the median slope of all pairs (Theil-Sen), and ``tau`` the
    share of rising pairs less that of falling ones.  A station without two
    values adds nothing.

    A station has one value a year, so its pairs are bounded by the calendar.
    They are counted by slope before the median is taken.
    """
    hundredths = (F.col("swe_in") * 100).cast("int")
    series = april1_readings(obs).groupBy("station_id").agg(
        F.array_sort(F.collect_list(F.struct("yr", hundredths.alias("swe")))).alias("years"))
    hucs = station_dimension(stations).select("station_id", "huc")
    pairs = series.filter(F.size("years") > 1).join(hucs, "station_id", "left").select(
        "huc", F.posexplode(F.expr("""flatten(transform(years, (a, i) -> transform(
            slice(years, i + 2, size(years)), b -> (b.swe - a.swe) / (b.yr - a.yr))))""")).alias("place", "slope"))
    slopes = pairs.groupBy("huc", "slope").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("place") == 0).alias("n_stations"))
    # Every slope counts for its watershed and for the network.
    network = F.lit(None).cast("string")
    return (slopes.withColumn("huc", F.explode(F.array_distinct(F.array("huc", network))))
            .groupBy("huc").agg(
                F.sum("n_stations").alias("n_stations"), F.sum("n").alias("n_pairs"),
                (F.percentile("slope", F.lit(0.5), F.col("n")) / 10).alias("in_per_decade"),
                (F.sum(F.signum("slope") * F.col("n")) / F.sum("n")).alias("tau")))


def station_snow_season(obs: DataFrame) -> DataFrame:
    """Per station and winter, when its snow cover set in, peaked and melted out.

    A winter belongs to the water year in which it ends (October 1 to September 30).
    The peak is the earliest day with the largest SWE.  The cover set in with the first
    reading after the last bare one before the peak, and melted out on the first
    bare one after it (NULL if there is none).  Days without a value are skipped, and winters
    without snow left out.
    """
    season = ["station_id", "water_year"]
    day = epoch_day(F.col("date"))
    rows = obs.filter(F.col("swe_in").isNotNull()).select(
        "station_id", "date", "swe_in", F.year(F.add_months("date", 3)).alias("water_year"))
    by_season = Window.partitionBy(*season)
    snow = F.col("swe_in") > 0
    bare_before = F.coalesce(F.lag("swe_in").over(by_season.orderBy("date")) == 0, F.lit(True))
    marked = rows.select(
        *season, "date", "swe_in", (snow & bare_before).alias("sets_in"),
        F.max(F.struct("swe_in", (-day).alias("earliest"))).over(by_season).alias("peak"))
    peak_date = F.date_from_unix_date(-F.col("peak.earliest"))
    found = marked.filter("peak.swe_in > 0").groupBy(*season).agg(
        F.max(F.when(F.col("sets_in") & (F.col("date") <= peak_date), F.col("date"))).alias("onset_date"),
        F.any_value(peak_date).alias("peak_date"), F.any_value("peak.swe_in").alias("peak_swe"),
        F.min(F.when((F.col("swe_in") == 0) & (F.col("date") > peak_date), F.col("date"))).alias("melt_out_date"))
    return found.withColumn("melt_days", F.datediff("melt_out_date", "peak_date"))


def basin_percent_of_normal(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per watershed code (huc) and day, its SWE as a percentage of what is normal for that calendar day.

    A station's normal is the median of its values on the same month and day over all
    years; February 29 is a day of its own.  Only stations that report on a day count
    for it, in the total as in the normal, so a silent station changes neither.
    The percentage is NULL where the normal is 0.
    """
    hucs = station_dimension(stations).filter(F.col("huc").isNotNull()).select("station_id", "huc")
    same_day = Window.partitionBy("station_id", F.month("date"), F.dayofmonth("date"))
    # Medians of two-place values have at most three places, so their sum is exact.
    readings = obs.filter(F.col("swe_in").isNotNull()).select(
        "station_id", "date", "swe_in", F.median("swe_in").over(same_day).cast("decimal(8,3)").alias("normal"))
    return readings.join(hucs, "station_id").groupBy("huc", "date").agg(
        F.count(F.lit(1)).alias("n_stations"), F.sum("swe_in").cast("decimal(18,2)").alias("swe_total_in"),
        F.sum("normal").cast("double").alias("normal_total_in")).withColumn(
        "pct_of_normal", F.when(F.col("normal_total_in") != 0,
                                100 * F.col("swe_total_in").cast("double") / F.col("normal_total_in")))
