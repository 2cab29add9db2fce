"""Data-quality reports on the raw feeds and coverage of the curated tables.

Parquet enforces no keys or checks, so each rule of the curated schema is a
job that returns its violations.  All reports are grouped aggregations: the
map side pre-aggregates, so a station that floods the feed adds rows to its
own group's partial sums, not to one task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline import schemas
from firnline.functions import calendar_year, days_in_year, epoch_day, is_month_day
from firnline.operators.ranking import latest_arrival
from firnline.plans import curate
from firnline.plans.curate import SENSOR_MISSING, TEMP_RANGE, station_dimension


class RuleViolation(RuntimeError):
    """Raised by strict runs when a validation rule fails."""


def readings_dedupe_latest(readings: DataFrame) -> DataFrame:
    """Telemetry with backfill resolved: the latest arrival per station-day, unchanged."""
    return latest_arrival(readings).select(*schemas.SNOW_READINGS.fieldNames())


def observation_range_violations(readings: DataFrame, strict: bool = False) -> DataFrame:
    """Every feed row breaking a range rule, with all rule names it breaks, in rule order.

    -99.90 counts as missing, and missing passes every rule.  With ``strict``
    any such row raises RuleViolation.
    """
    sentinel = F.lit(SENSOR_MISSING).cast(schemas.MEASURE)
    v = {m: F.nullif(F.col(m), sentinel) for m in schemas.MEASURES}
    lo, hi = TEMP_RANGE
    rules = F.array_compact(F.array(
        F.when(v["swe_in"] < 0, F.lit("swe_negative")),
        F.when(v["precip_in"] < 0, F.lit("precip_negative")),
        F.when(v["snow_depth_in"] < 0, F.lit("depth_negative")),
        F.when((v["temp_avg_f"] < lo) | (v["temp_avg_f"] > hi), F.lit("temp_out_of_range")),
    ))
    violations = (readings.select("reading_seq", "station_id", "date", rules.alias("failed_rules"))
                  .filter(F.size("failed_rules") > 0))
    if strict:
        assert_no_violations(violations, "snow readings")
    return violations


def observation_quarantine(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The latest reading of each station-day that curation rejects, as sent, with all rules it breaks."""
    latest = latest_arrival(readings.select(*schemas.SNOW_READINGS.fieldNames()))
    return curate.rejected_readings(latest, stations)


def streamflow_quarantine(flow: DataFrame, backfill: DataFrame) -> DataFrame:
    """Gauge rows of both feeds that curation rejects, each as often as it was sent."""
    fields = schemas.FLOW_READINGS.fieldNames()
    rejects = curate.curate_streamflow(flow.select(*fields).unionByName(backfill.select(*fields))).rejects
    return rejects.select(*fields, F.col("failed_rules")[0].alias("failed_rule"))


def assert_no_violations(violations: DataFrame, what: str) -> None:
    """Strict mode: fail when the violation report has any row."""
    if violations.limit(1).count() > 0:
        raise RuleViolation(f"{what}: rows break validation rules")


def observation_key_duplicates(readings: DataFrame) -> DataFrame:
    """Station-days reported more than once, with the number of distinct measure tuples.

    Two NULLs count as equal when tuples are compared.
    """
    versions = readings.groupBy("station_id", "date", *schemas.MEASURES).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return versions.groupBy("station_id", "date").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_versions"),
        F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received")
    ).filter(F.col("n") > 1)


def streamflow_key_duplicates(flow: DataFrame) -> DataFrame:
    """Gauge-days appended more than once, with the number of distinct (name, value) pairs."""
    versions = flow.groupBy("site_no", "date", "site_name", "discharge_cfs").agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("site_no", "date").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_versions")).filter(F.col("n") > 1)


def observation_orphan_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations sending readings but absent from the catalogue, with their first-seen name."""
    names = readings.groupBy("station_id", "station_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.min("reading_seq").alias("first_seq"))
    per_station = names.groupBy("station_id").agg(
        F.sum("n").alias("n_readings"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"), F.min_by("station_name", "first_seq").alias("any_name"))
    return per_station.join(stations.select("station_id"), "station_id", "left_anti")


def station_name_conflicts(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations whose readings carry two or more distinct names (exact comparison)."""
    names = (readings.select("station_id", "station_name").distinct()
             .groupBy("station_id")
             .agg(F.count(F.lit(1)).alias("n_names"),
                  F.sort_array(F.collect_list("station_name")).alias("names"))
             .filter(F.col("n_names") > 1))
    catalog = station_dimension(stations).select(
        "station_id", F.col("station_name").alias("catalog_name"))
    return names.join(catalog, "station_id", "left").select(
        "station_id", "n_names", "names", "catalog_name")


def station_year_coverage(obs: DataFrame) -> DataFrame:
    """Per station and year: days present, days with SWE, days in the year, April 1 present."""
    april1 = is_month_day(F.col("date")) & F.col("swe_in").isNotNull()
    return (obs.groupBy("station_id", calendar_year(F.col("date")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.count("swe_in").alias("n_swe"),
                 F.bool_or(april1).alias("has_april1"))
            .select("station_id", "year", "n_days", "n_swe",
                    days_in_year(F.col("year")).alias("days_in_year"), "has_april1"))


def late_arrival_profile(readings: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per station: rows, rows never marked received, rows later than ``lag_days``, worst delay.

    The delay is whole days (rounded down) from the observation day's
    midnight to the arrival time, independent of the session time zone.
    """
    delay = F.floor((F.unix_seconds(F.col("received_at"))
                     - epoch_day(F.col("date")).cast("long") * 86400) / 86400).cast("long")
    return (readings.withColumn("__delay", delay)
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("received_at").isNull()).alias("n_no_arrival"),
                 F.count_if(F.col("__delay") > lag_days).alias("n_late"),
                 F.max("__delay").alias("max_delay_days")))


def elevation_band_outliers(obs: DataFrame, stations: DataFrame, band_ft: int = 1000,
                            z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` sample deviations from their elevation band's monthly mean.

    Band statistics are a grouped aggregate (one row per band and month);
    elevation and calendar bound their number, so they are broadcast and the
    readings stay where they are.
    """
    elev = station_dimension(stations).filter(F.col("elevation_ft").isNotNull()).select(
        "station_id", (F.floor(F.col("elevation_ft") / band_ft) * band_ft).cast("int").alias("band"))
    rows = (obs.filter(F.col("swe_in").isNotNull())
            .join(elev, "station_id", "inner")
            .withColumn("month", F.month("date").cast("int")))
    stats = rows.groupBy("band", "month").agg(
        (F.sum("swe_in") / F.count("swe_in")).cast("double").alias("band_mean"),
        F.stddev_samp(F.col("swe_in").cast("double")).alias("band_sd"))
    scored = rows.join(F.broadcast(stats), ["band", "month"], "inner").withColumn(
        "z_score", (F.col("swe_in").cast("double") - F.col("band_mean")) / F.col("band_sd"))
    flagged = F.col("band_sd").isNotNull() & (F.col("band_sd") != 0) & (
        F.abs(F.col("swe_in").cast("double") - F.col("band_mean")) > F.lit(z) * F.col("band_sd"))
    return scored.filter(flagged).select(
        "station_id", "date", "band", "month", "swe_in", "band_mean", "band_sd", "z_score")
