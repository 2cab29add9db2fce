"""Curated tables: observations, streamflow, monthly climate indices, stations.

Each builder returns a ``Curated`` pair: the clean table and the quarantine
of rejected rows with the rule they broke.  Both are lazy; callers that use
both should persist the shared input or write them in one job
(``plans.refresh``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline import schemas
from firnline.functions import (
    calendar_year, season_to_month, strict_decimal, strip_ws,
)
from firnline.operators.ranking import first_per_group, latest_arrival

# Marks a missing sensor value in the telemetry feed.
SENSOR_MISSING = -99.90
# Air temperature outside this range (degrees F, both ends valid) is a sensor fault.
TEMP_RANGE = (-60, 120)
# Marks a month not yet observed in the wide index file.
INDEX_MISSING = 99.99
# Marks a day without data in gauge readings.
FLOW_NO_DATA = -999999
# Study period of the gauge requests, both ends included.
FLOW_PERIOD = ("1980-10-01", "2025-09-30")
# First year kept in the monthly index tables.
INDEX_FIRST_YEAR = 1980
# Valid years of the wide index table.
PDO_YEAR_RANGE = (1850, 2030)


class Curated(NamedTuple):
    table: DataFrame
    rejects: DataFrame


def _rules(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in order; an empty array when all pass."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))


def station_dimension(stations: DataFrame) -> DataFrame:
    """One row per station id with its catalogue attributes.

    The catalogue promises unique ids; should an id repeat, the row with the
    smallest name (then watershed code and elevation) is kept, so a repeated
    id can never multiply the rows it is joined to.
    """
    return first_per_group(
        stations.filter(F.col("station_id").isNotNull()),
        ["station_id"],
        [F.col("station_name").asc_nulls_last(), F.col("huc").asc_nulls_last(),
         F.col("elevation_ft").asc_nulls_last()],
    ).select("station_id", "station_name", "huc", "elevation_ft")


def clean_measures(df: DataFrame) -> DataFrame:
    """Null the -99.90 sentinel in every measure and temperatures out of range."""
    lo, hi = TEMP_RANGE
    out = {m: F.nullif(F.col(m), F.lit(SENSOR_MISSING).cast(schemas.MEASURE))
           for m in schemas.MEASURES}
    t = out["temp_avg_f"]
    out["temp_avg_f"] = F.when(t.between(lo, hi), t)
    return df.withColumns(out)


def observation_rules(df: DataFrame, known: Column) -> Column:
    """Failed rule names of a cleaned reading, given whether its station is catalogued."""
    return _rules([
        ("unknown_station", ~known),
        ("swe_negative", F.col("swe_in") < 0),
        ("precip_negative", F.col("precip_in") < 0),
        ("depth_negative", F.col("snow_depth_in") < 0),
    ])


def classify_observations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Latest reading per station-day, cleaned, with its ``failed_rules`` array."""
    return check_observations(latest_arrival(readings.select(
        "reading_seq", "station_id", "date", *schemas.MEASURES, "received_at")), stations)


def check_observations(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings, one for each station-day, cleaned and with the ``failed_rules`` of each."""
    known_ids = stations.select("station_id").distinct().withColumn("__known", F.lit(True))
    cleaned = clean_measures(latest).join(known_ids, "station_id", "left")
    known = F.coalesce(F.col("__known"), F.lit(False))
    return cleaned.withColumn("failed_rules", observation_rules(cleaned, known)).drop("__known")


def rejected_readings(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """The readings that break a rule, as sent, with all rules that each breaks."""
    fields = schemas.SNOW_READINGS.fieldNames()
    checked = check_observations(latest.select(*fields, F.struct(*fields).alias("sent")), stations)
    return checked.filter(F.size("failed_rules") > 0).select("sent.*", "failed_rules")


def curate_observations(readings: DataFrame, stations: DataFrame) -> Curated:
    """The curated observation table: one row per accepted station-day.

    1. Backfill: per (station_id, date) the latest arrival wins (NULL
       ``received_at`` counts as earliest; ties go to the larger sequence).
    2. Cleaning: -99.90 becomes NULL; temperatures outside [-60, 120] become NULL.
    3. Validation: the winner is quarantined if its station is not
       catalogued or SWE, precipitation or depth is negative.

    Superseded readings are discarded, not quarantined, so accepted plus
    rejected pairs are exactly the distinct station-days of the feed.
    """
    return split_observations(classify_observations(readings, stations))


def split_observations(classified: DataFrame) -> Curated:
    """The accepted and the rejected rows of classified readings."""
    ok = F.size("failed_rules") == 0
    table = classified.filter(ok).select(*schemas.OBSERVATIONS.fieldNames())
    rejects = classified.filter(~ok).select(
        "reading_seq", "station_id", "date", *schemas.MEASURES, "received_at", "failed_rules")
    return Curated(table, rejects)


def distinct_arrivals(readings: DataFrame) -> DataFrame:
    """The readings that were ever the latest of their station-day: of those that arrived together, the last sent."""
    same_day = Window.partitionBy("station_id", "date").orderBy(F.col("received_at").asc_nulls_first(), "reading_seq")
    known = F.struct("received_at")
    return readings.withColumn("__next", F.lead(known).over(same_day)).filter(
        ~F.col("__next").eqNullSafe(known)).drop("__next")


def observation_versions(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every version of each curated station-day, with the time during which it held.

    The table known at a moment is what ``curate_observations`` gives over the readings that
    had arrived by then; those without ``received_at`` have always been known.  A version
    holds from ``valid_from`` (NULL: always) until just before ``valid_to`` (NULL: still).
    A resend with equal cleaned measures starts no version, and a rejected reading ends one.

    All windows share one order within a station-day, so the readings are moved and sorted once.
    """
    same_day = Window.partitionBy("station_id", "date").orderBy(F.col("received_at").asc_nulls_first(), "reading_seq")
    checked = check_observations(readings.select(
        "reading_seq", "station_id", "date", *schemas.MEASURES, "received_at"), stations)
    states = distinct_arrivals(checked.withColumn(
        "state", F.when(F.size("failed_rules") == 0, F.struct(*schemas.MEASURES))))
    changes = states.withColumn("before", F.lag("state").over(same_day)).filter(
        ~F.col("state").eqNullSafe(F.col("before")))
    return changes.withColumn("valid_to", F.lead("received_at").over(same_day)).filter(
        F.col("state").isNotNull()).select(
        "station_id", "date", F.col("received_at").alias("valid_from"), "valid_to", "state.*")


def observation_gap_fill(obs: DataFrame, report_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """OBS, completed with station-days that only landed station reports hold.

    ``report_rows`` are parsed report rows with their report's ``fetched_at``.  Of those
    for one station-day the latest fetched counts, then the larger report and line number;
    it is cleaned and checked as a reading of the feed.  Any OBS row stands as it is, even
    with NULLs; ``source`` says where a row comes from ('feed' or 'report').

    Both sides are grouped by station-day already, so the join moves no rows again.
    """
    key = ["station_id", "date"]
    latest = first_per_group(report_rows.select(*key, *schemas.MEASURES, "fetched_at", "report_id", "line_no"), key,
                             [F.desc("fetched_at"), F.desc("report_id"), F.desc("line_no")])
    accepted = check_observations(latest, stations).filter(F.size("failed_rules") == 0)

    def packed(rows: DataFrame, source: str) -> DataFrame:
        return rows.select(*key, F.struct(*schemas.MEASURES, F.lit(source).alias("source")).alias(source))

    both = packed(obs, "feed").join(packed(accepted, "report"), key, "full")
    return both.select(*key, F.coalesce("feed", "report").alias("row")).select(*key, "row.*")


def curate_streamflow(flow: DataFrame, period: tuple[str, str] = FLOW_PERIOD) -> Curated:
    """The curated streamflow table: one row per gauge and day of the study period.

    -999999 becomes NULL, days outside the period are dropped, negative
    discharge is quarantined.  Repeats of a (site_no, date) collapse to the
    largest discharge (NULL lowest), then the smallest site_name.
    """
    start, end = period
    q = F.col("discharge_cfs")
    nulled = flow.withColumn(
        "discharge_cfs", F.nullif(q, F.lit(FLOW_NO_DATA).cast(schemas.DISCHARGE)))
    in_period = nulled.filter(F.col("date").between(F.lit(start).cast("date"),
                                                    F.lit(end).cast("date")))
    negative = F.coalesce(q < 0, F.lit(False))
    rejects = in_period.filter(negative).withColumn("failed_rules",
                                                    F.array(F.lit("discharge_negative")))
    kept = in_period.filter(~negative)
    table = first_per_group(kept, ["site_no", "date"],
                            [q.desc_nulls_last(), F.col("site_name").asc()])
    return Curated(table.select(*schemas.STREAMFLOW.fieldNames()), rejects)


def oni_normalize(oni_seasons: DataFrame, first_year: int = INDEX_FIRST_YEAR) -> Curated:
    """Monthly El Nino index: (year, month, oni) from the raw seasonal file.

    A row is kept when its season code is exactly one of the twelve codes,
    its year is an integer of at least ``first_year`` and its anomaly is a
    number; earlier years are dropped, other rows quarantined.  Identical
    rows collapse; a (year, month) given two different values is quarantined
    as a conflict instead of being output.
    """
    parsed = oni_seasons.select(
        "seas", "yr", "total", "anom",
        strip_ws(F.col("yr")).try_cast("int").alias("year"),
        season_to_month(F.col("seas")).alias("month"),
        strict_decimal(F.col("anom")).alias("oni"),
    )
    early = F.coalesce(F.col("year") < first_year, F.lit(False))
    parsed = parsed.filter(~early).withColumn("failed_rules", _rules([
        ("unknown_season", F.col("month").isNull()),
        ("bad_year", F.col("year").isNull()),
        ("bad_anomaly", F.col("oni").isNull()),
    ]))
    ok = F.size("failed_rules") == 0
    bad = parsed.filter(~ok).select("seas", "yr", "total", "anom", "failed_rules")
    table, conflicts = _single_value(parsed.filter(ok), "oni")
    conflicts = conflicts.select(
        F.col("seas"), F.col("yr"), F.col("total"), F.col("anom"),
        F.array(F.lit("conflict")).alias("failed_rules"))
    return Curated(table, bad.unionByName(conflicts))


def _single_value(rows: DataFrame, value: str) -> tuple[DataFrame, DataFrame]:
    """Collapse identical (year, month, value) rows; split off months with two values."""
    distinct = rows.select("year", "month", value).distinct()
    per_month = distinct.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("__n"), F.first(value).alias(value))
    table = per_month.filter(F.col("__n") == 1).select("year", "month", value)
    clashing = per_month.filter(F.col("__n") > 1).select("year", "month")
    conflicts = rows.join(clashing, ["year", "month"], "left_semi")
    return table, conflicts


def pdo_cells(pdo_wide: DataFrame) -> DataFrame:
    """One row per month cell of the wide file: (row fields, year, month, text, value)."""
    cells = F.array(*[F.struct(F.lit(i).alias("month"), F.col(m).alias("text"))
                      for i, m in enumerate(schemas.MONTH_COLUMNS, start=1)])
    return (pdo_wide
            .withColumn("year_v", strip_ws(F.col("year")).try_cast("int"))
            .select("*", F.inline(cells))
            .withColumn("value", strict_decimal(F.col("text"))))


def pdo_normalize(pdo_wide: DataFrame, first_year: int = INDEX_FIRST_YEAR) -> Curated:
    """Long monthly index (year, month, pdo) from the raw wide file.

    A row whose year is not an integer is quarantined (this catches a whole
    record packed into the year field).  From ``first_year`` on, each month
    cell holding a number other than 99.99 gives one row; other cells are
    skipped.  Identical rows collapse; a (year, month) with two different
    values is quarantined as a conflict.
    """
    raw_cols = ["year", *schemas.MONTH_COLUMNS]
    bad_year = pdo_wide.filter(strip_ws(F.col("year")).try_cast("int").isNull()) \
        .withColumn("failed_rules", F.array(F.lit("bad_year")))
    cells = pdo_cells(pdo_wide).filter(F.col("year_v") >= first_year)
    usable = cells.filter(F.col("value").isNotNull() &
                          (F.col("value") != F.lit(INDEX_MISSING).cast(schemas.MEASURE)))
    rows = usable.select(*raw_cols, F.col("year_v").alias("__year"), "month",
                         F.col("value").alias("pdo"))
    keyed = rows.drop("year").withColumnRenamed("__year", "year")
    table, conflicts = _single_value(keyed, "pdo")
    conflict_rows = (conflicts.select(F.col("year").cast("string").alias("year"),
                                      *schemas.MONTH_COLUMNS).distinct()
                     .withColumn("failed_rules", F.array(F.lit("conflict"))))
    return Curated(table, bad_year.unionByName(conflict_rows))


def pdo_wide_clean(pdo_wide: DataFrame, year_range: tuple[int, int] = PDO_YEAR_RANGE) -> Curated:
    """Typed wide index table (year, jan..dec), all valid years kept, 99.99 nulled.

    A row is rejected when its year is not an integer in ``year_range`` or a
    non-empty month cell is not a number fitting DECIMAL(5,2).  Identical
    accepted rows collapse; two different accepted rows for one year are
    both rejected.
    """
    lo, hi = year_range
    # The twelve cells are handled as one array so the plan stays small:
    # per-column expressions multiply the optimizer's constraint work.
    cells = ", ".join(schemas.MONTH_COLUMNS)
    checked = pdo_wide.select(
        "year", *schemas.MONTH_COLUMNS,
        F.expr(r"try_cast(regexp_replace(year, '^\\s+|\\s+$', '') AS int)").alias("__year"),
        F.expr(f"transform(array({cells}), c -> regexp_replace(c, '^\\\\s+|\\\\s+$', ''))")
        .alias("__text"),
    ).withColumn("__vals", F.expr("transform(__text, c -> try_cast(c AS decimal(5,2)))"))
    checked = checked.withColumn("failed_rules", F.expr(f"""array_compact(array(
        CASE WHEN coalesce(NOT __year BETWEEN {lo} AND {hi}, true) THEN 'bad_year' END,
        CASE WHEN exists(arrays_zip(__text, __vals),
                         z -> coalesce(z.__text <> '', false) AND z.__vals IS NULL)
             THEN 'bad_number' END))"""))
    ok = F.size("failed_rules") == 0
    accepted = checked.filter(ok).select(
        F.col("__year").alias("year"),
        *[F.expr(f"nullif(__vals[{i}], {INDEX_MISSING}BD)").alias(m)
          for i, m in enumerate(schemas.MONTH_COLUMNS)],
    ).distinct()
    per_year = accepted.groupBy("year").agg(F.count(F.lit(1)).alias("__n"))
    table = accepted.join(per_year.filter(F.col("__n") == 1).select("year"), "year", "left_semi")
    clash_years = per_year.filter(F.col("__n") > 1).select(F.col("year").alias("__year"))
    raw_cols = ["year", *schemas.MONTH_COLUMNS]
    conflicts = checked.filter(ok).join(clash_years, "__year", "left_semi").select(
        *raw_cols, F.array(F.lit("conflict")).alias("failed_rules"))
    rejects = checked.filter(~ok).select(*raw_cols, "failed_rules").unionByName(conflicts)
    return Curated(table, rejects)


def climate_indices_monthly(oni: DataFrame, pdo_long: DataFrame) -> DataFrame:
    """Both monthly indices side by side, keeping months that have only one."""
    return oni.join(pdo_long, ["year", "month"], "full").select("year", "month", "oni", "pdo")


def station_catalog_extract(readings: DataFrame) -> DataFrame:
    """Station dimension from the feed: each id named by its first reading (smallest sequence).

    The feed is first reduced to one row for each name of a station, by hashing;
    only these few rows are sorted to choose a name.
    """
    names = readings.groupBy("station_id", "station_name").agg(F.min("reading_seq").alias("first_seq"))
    return names.groupBy("station_id").agg(F.min_by("station_name", "first_seq").alias("station_name"))


def with_year(df: DataFrame, date: str = "date", alias: str = "yr") -> DataFrame:
    return df.withColumn(alias, calendar_year(F.col(date)))


# Declared types of the raw climate-index fields (others are text).
INDEX_FIELD_TYPES = {
    "oni_seasons": {"yr": "int", "total": "decimal(5,2)", "anom": "decimal(5,2)"},
    "pdo_wide": {"year": "int", **{m: "decimal(5,2)" for m in schemas.MONTH_COLUMNS}},
}


def field_type_rejects(raw: DataFrame, source: str, columns: list[str],
                       types: dict[str, str]) -> DataFrame:
    """One row per field of ``raw`` that is non-empty after trimming and does not convert.

    Repeated raw rows give repeated output rows; ``row_text`` is the row's
    fields joined by ',' with NULL as empty.
    """
    row_text = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in columns])
    checks = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value"),
                 (F.coalesce(strip_ws(F.col(c)) != "", F.lit(False))
                  & strip_ws(F.col(c)).try_cast(t).isNull()).alias("bad"))
        for c, t in types.items()])
    return (raw.select(F.lit(source).alias("source"), row_text.alias("row_text"),
                       F.inline(checks))
            .filter("bad").select("source", "row_text", "column", "value"))


def index_type_rejects(oni_seasons: DataFrame, pdo_wide: DataFrame) -> DataFrame:
    """Raw climate-index fields that do not convert to their declared types."""
    oni = field_type_rejects(oni_seasons, "oni_seasons", list(schemas.ONI_SEASONS.fieldNames()),
                             INDEX_FIELD_TYPES["oni_seasons"])
    pdo = field_type_rejects(pdo_wide, "pdo_wide", list(schemas.PDO_WIDE.fieldNames()),
                             INDEX_FIELD_TYPES["pdo_wide"])
    return oni.unionByName(pdo)
