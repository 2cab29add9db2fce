"""Streamflow analyses over the curated streamflow table (FLOW), and snow-runoff links.

Summer is June 1 to August 31 inclusive.  Per-year snow tables (one row per
calendar year) are bounded by the calendar and broadcast into joins with
per-gauge tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline.functions import as_double_mean, calendar_year, is_summer
from firnline.operators.correlation import top_correlated
from firnline.operators.ranking import peak_per_group
from firnline.operators.regression import moment_names, moment_terms, simple_ols, solve_from_moments
from firnline.plans.enso import winter_means
from firnline.plans.snow import april1_readings, network_daily_swe_total, network_peak_swe_day

# Seconds per day and square feet per acre: cfs over one day -> acre-feet.
SECONDS_PER_DAY = 86400
SQFT_PER_ACRE = 43560


def summer_rows(flow: DataFrame) -> DataFrame:
    return flow.filter(is_summer(F.col("date"))).withColumn("year", calendar_year(F.col("date")))


def gauge_annual_peak(flow: DataFrame) -> DataFrame:
    """Per gauge number and year: peak discharge, its earliest date and that day's name."""
    rows = flow.withColumn("yr", calendar_year(F.col("date")))
    return peak_per_group(rows, ["site_no", "yr"], "discharge_cfs", carry=["site_name"],
                          count_alias="n_values", date_alias="peak_date").select(
        "site_no", "yr", "site_name", "peak_date",
        F.col("discharge_cfs").alias("peak_discharge_cfs"), "n_values")


def gauge_summer_mean(flow: DataFrame) -> DataFrame:
    """Per gauge number and year: June-August value count and mean discharge."""
    return summer_rows(flow).groupBy("site_no", "year").agg(
        F.count("discharge_cfs").alias("n_values"),
        as_double_mean("discharge_cfs").alias("mean_discharge_cfs"))


def summer_flow_volume(flow: DataFrame) -> DataFrame:
    """Per gauge number and year: June-August runoff in acre-feet (days present only)."""
    volume = F.sum("discharge_cfs") * SECONDS_PER_DAY / SQFT_PER_ACRE
    return summer_rows(flow).groupBy("site_no", "year").agg(
        F.count("discharge_cfs").alias("n_days"), volume.cast("double").alias("acre_ft"))


def gauge_year_coverage(flow: DataFrame) -> DataFrame:
    """Per gauge number and year: days present, days with a value, first and last day."""
    return (flow.groupBy("site_no", calendar_year(F.col("date")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.count("discharge_cfs").alias("n_values"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def snow_flow_peak_lag(obs: DataFrame, flow: DataFrame) -> DataFrame:
    """Days from the network's peak snow day to each gauge's peak flow day, per year.

    The snow peak is the day of the largest network SWE total (earliest on
    ties); every gauge-year meets its year's snow peak.  Negative lags stay.
    """
    snow_peak = network_peak_swe_day(network_daily_swe_total(obs)).select(
        "yr", "peak_swe_date", "peak_total_swe")
    flow_peak = gauge_annual_peak(flow).select(
        "site_no", "site_name", "yr", F.col("peak_date").alias("peak_flow_date"),
        "peak_discharge_cfs")
    return (flow_peak.join(F.broadcast(snow_peak), "yr", "inner")
            .select("site_no", "site_name", "yr", "peak_swe_date", "peak_flow_date",
                    F.datediff("peak_flow_date", "peak_swe_date").alias("lag_days"),
                    F.round("peak_total_swe", 1).cast("decimal(18,1)").alias("peak_total_swe"),
                    F.round("peak_discharge_cfs", 1).cast("decimal(19,1)")
                    .alias("peak_discharge_cfs"))
            .orderBy("site_no", "yr"))


def april1_annual_mean(obs: DataFrame) -> DataFrame:
    """Per year with April 1 rows: unrounded mean of the non-NULL SWE (NULL if none)."""
    return (april1_readings(obs, non_null=False)
            .groupBy(F.col("yr").alias("year")).agg(as_double_mean("swe_in").alias("swe_in")))


def snow_vs_summer_flow(obs: DataFrame, flow: DataFrame) -> DataFrame:
    """Mean summer discharge per gauge name and year beside that year's network April 1 SWE.

    Grouping is by name, so a gauge listed under two spellings gives two series.
    """
    summer = summer_rows(flow).groupBy("site_name", "year").agg(
        as_double_mean("discharge_cfs").alias("discharge_cfs"))
    return summer.join(F.broadcast(april1_annual_mean(obs)), "year", "inner").select(
        "site_name", "year", "discharge_cfs", "swe_in")


def snow_runoff_fit(pairs: DataFrame) -> DataFrame:
    """Least-squares line of summer discharge on April 1 SWE per gauge name."""
    return pairs.groupBy("site_name").agg(*simple_ols("discharge_cfs", "swe_in")).filter(
        F.col("n") > 0)


FORECAST_PREDICTORS = ("swe_in", "w_oni", "w_pdo")


def summer_flow_forecast(obs: DataFrame, flow: DataFrame, indices: DataFrame) -> DataFrame:
    """Forecast of each gauge's mean summer discharge from what is known by April 1.

    Predictors are the network April 1 mean SWE and the winter (January-February)
    means of ONI and PDO.  A gauge gets a row for each year with all of them from
    its first summer on, also for coming summers.  The linear fit is solved from
    the gauge's earlier years alone.  Where it has no unique solution, a line on SWE
    takes its place, and then the mean of the earlier summers; a gauge's first year
    has no forecast.  ``n_train`` counts the years that the fit has learned from.
    """
    xs = list(FORECAST_PREDICTORS)
    predictors = (april1_annual_mean(obs)
                  .join(winter_means(indices, "oni", "w_oni"), "year")
                  .join(winter_means(indices, "pdo", "w_pdo"), "year")
                  .dropna(subset=xs))
    summer = summer_rows(flow).groupBy("site_no", "year").agg(
        as_double_mean("discharge_cfs").alias("y"))
    newest = predictors.select(F.max("year")).scalar()
    years = summer.groupBy("site_no").agg(
        F.explode(F.sequence(F.min("year"), F.greatest(F.max("year"), newest))).alias("year"))
    rows = years.join(F.broadcast(predictors), "year").join(summer, ["site_no", "year"], "left")

    earlier = Window.partitionBy("site_no").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    terms, names = moment_terms(xs, "y"), moment_names(xs, "y")
    known = rows.withColumns({f"t_{k}": F.when(F.col("y").isNotNull(), terms[k]) for k in names})
    fitted = known.withColumns({f"t_{k}": F.sum(f"t_{k}").over(earlier) for k in names})
    moments = {k: F.col(f"t_{k}") for k in names}

    def fit(used: list[str]) -> Column:
        coefs, forecast, ok = solve_from_moments(moments, used, "y")
        for c, x in zip(coefs, used):
            forecast = forecast + c * F.col(x)
        return F.when(ok, forecast)

    return fitted.select(
        "site_no", "year", *xs, F.col("y").alias("observed_cfs"),
        F.coalesce("t_n", F.lit(0.0)).cast("long").alias("n_train"),
        F.coalesce(fit(xs), fit(["swe_in"]), F.col("t_s_y") / F.col("t_n")).alias("forecast_cfs"))


def forecast_skill(forecasts: DataFrame, min_years: int = 10) -> DataFrame:
    """Per gauge, how far the forecasts of past summers beat the mean of the summers before.

    Scored are the observed years with at least ``min_years`` years to learn
    from.  Skill is 1 for perfect forecasts, 0 for those no better than the mean,
    and NULL where the mean itself is never wrong.
    """
    earlier = Window.partitionBy("site_no").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    scored = forecasts.withColumn("mean_cfs", F.avg("observed_cfs").over(earlier)).filter(
        F.col("observed_cfs").isNotNull() & (F.col("n_train") >= max(1, min_years)))

    def rmse(forecast: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(forecast) - F.col("observed_cfs"), 2)))

    return scored.groupBy("site_no").agg(
        F.count("*").alias("n_years"), rmse("forecast_cfs").alias("rmse_cfs"),
        rmse("mean_cfs").alias("mean_rmse_cfs")).withColumn(
        "skill", F.when(F.col("mean_rmse_cfs") > 0, 1 - F.pow(F.col("rmse_cfs") / F.col("mean_rmse_cfs"), 2)))


def runoff_predictor_stations(obs: DataFrame, flow: DataFrame, top_k: int = 10, min_years: int = 10) -> DataFrame:
    """For each gauge the ``top_k`` stations whose April 1 SWE correlates best with its mean summer discharge.

    Every station is compared with every gauge over the years that both have, at least
    ``min_years``.  Position 1 has the greatest correlation; equal ones go by station_id.
    """
    summers = gauge_summer_mean(flow).filter(F.col("mean_discharge_cfs").isNotNull()).select(
        F.col("site_no").alias("key"), F.col("year").alias("period"), F.col("mean_discharge_cfs").alias("value"))
    april = april1_readings(obs).select(
        F.col("station_id").alias("key"), F.col("yr").alias("period"), F.col("swe_in").cast("double").alias("value"))
    return top_correlated(summers, april, top_k, min_years).select(
        F.col("key").alias("site_no"), "position", F.col("candidate").alias("station_id"),
        F.col("n_periods").alias("n_years"), "corr")


def streamflow_revision(current: DataFrame, fetched: DataFrame) -> DataFrame:
    """The curated streamflow table after gauge days were fetched again.

    Both tables are curated, with one row per gauge and day.  A fetched value replaces
    the current one with its site name; a day fetched without a value never erases one.
    ``previous_cfs`` is the discharge before, NULL if there was none.
    """
    key = ["site_no", "date"]

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, F.struct("site_name", "discharge_cfs").alias(name))

    both = packed(current, "old").join(packed(fetched, "new"), key, "full")
    row = F.when(F.col("new.discharge_cfs").isNotNull(), F.col("new")).otherwise(F.coalesce("old", "new"))
    return both.select(*key, row.alias("row"), F.col("old.discharge_cfs").alias("previous_cfs")).select(
        "site_no", "row.site_name", "date", "row.discharge_cfs", "previous_cfs")
