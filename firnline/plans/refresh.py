"""Whole-pipeline runs: curate every table, or ingest-curate-validate-analyse.

Each step writes its table under one run folder (replacing any previous
copy there) and later steps read the written tables back, so every stage
starts from stored data rather than an ever-growing lineage, and a failed
run can be repeated from the start.  The result is a small summary table:
one row per written table with its row count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.plans import curate, enso, flow, ingest, quality, snow
from firnline.sources.gauge_json import flatten_gauge_documents
from firnline.sources.reports import parse_station_reports
from firnline.sources.tables import RawTables


class RunWriter:
    """Writes named tables under one folder and summarises them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: list[tuple[str, str]] = []

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = f"{self.root}/{name}"
        writer = df.write.mode("overwrite")
        if partition_by:
            df = df.hint("rebalance", partition_by)
            writer = df.write.mode("overwrite").partitionBy(partition_by)
        writer.parquet(path)
        self.written.append((name, path))
        return self.spark.read.parquet(path)

    def summary(self) -> DataFrame:
        parts = [self.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit(name).alias("table"), F.lit(path).alias("path"), "n_rows")
                 for name, path in self.written]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _curate(raw: RawTables, w: RunWriter, strict: bool) -> dict[str, DataFrame]:
    """Write the five curated tables and their quarantines; return them read back.

    Observations are stored by day, so that readers of some days or years skip the other files.
    """
    stations = w.write("stations", curate.station_dimension(raw.snow_stations))
    # Both tables come from one curation of the feed, which waits on the executors' disks.
    checked = curate.classify_observations(raw.snow_readings, stations).persist(StorageLevel.DISK_ONLY)
    obs = curate.split_observations(checked)
    if strict:
        quality.assert_no_violations(obs.rejects, "observations")
    obs_table = w.write("observations", obs.table.repartitionByRange("date", "station_id").sortWithinPartitions(
        "date", "station_id"))
    w.write("observations_quarantine", obs.rejects)
    checked.unpersist()
    streamflow = curate.curate_streamflow(raw.flow_readings)
    flow_table = w.write("streamflow", streamflow.table)
    w.write("streamflow_quarantine", streamflow.rejects)
    oni = curate.oni_normalize(raw.oni_seasons)
    oni_table = w.write("oni", oni.table)
    w.write("oni_quarantine", oni.rejects)
    pdo_wide = curate.pdo_wide_clean(raw.pdo_wide)
    w.write("pdo", pdo_wide.table)
    w.write("pdo_quarantine", pdo_wide.rejects)
    pdo_long = curate.pdo_normalize(raw.pdo_wide)
    pdo_table = w.write("pdo_long", pdo_long.table)
    w.write("pdo_long_quarantine", pdo_long.rejects)
    return {"stations": stations, "obs": obs_table, "flow": flow_table, "oni": oni_table,
            "pdo": pdo_table}


def curate_all_tables(raw: RawTables, out_dir: str, strict: bool = False) -> DataFrame:
    """Create, load, clean and validate all curated tables in one repeatable run.

    Writes stations, observations, streamflow, the monthly ONI table, the
    wide and long PDO tables and every quarantine under ``out_dir``.  With
    ``strict`` a rejected observation fails the run instead.
    """
    w = RunWriter(raw.spark, out_dir)
    _curate(raw, w, strict)
    return w.summary()


def full_refresh(raw: RawTables, out_dir: str, strict: bool = False) -> DataFrame:
    """Land, ingest, curate, validate and analyse everything in order, writing every table.

    1. ingest: parse landed station reports and gauge documents, audit fetches;
    2. curate: the curated tables and quarantines (as ``curate_all_tables``);
    3. validate: range violations, duplicate keys, orphan stations, name conflicts;
    4. analyse: the trend, phase, lag and chart tables, from the written curated tables.
    """
    w = RunWriter(raw.spark, out_dir)
    reports = parse_station_reports(raw.station_reports)
    w.write("report_observations", reports.rows)
    w.write("report_rejects", reports.rejects)
    w.write("gauge_readings", flatten_gauge_documents(raw.gauge_documents))
    audit = w.write("ingest_audit", ingest.ingest_audit(raw.station_reports, raw.gauge_documents))
    w.write("ingest_totals", ingest.audit_totals(audit))

    t = _curate(raw, w, strict)
    obs, fl, oni = t["obs"], t["flow"], t["oni"]
    indices = w.write("climate_indices", curate.climate_indices_monthly(oni, t["pdo"]))

    readings = raw.snow_readings
    w.write("observation_range_violations", quality.observation_range_violations(readings))
    w.write("observation_key_duplicates", quality.observation_key_duplicates(readings))
    w.write("observation_orphan_stations",
            quality.observation_orphan_stations(readings, raw.snow_stations))
    w.write("station_name_conflicts", quality.station_name_conflicts(readings, raw.snow_stations))
    w.write("streamflow_key_duplicates", quality.streamflow_key_duplicates(raw.flow_readings))

    stations = t["stations"]
    w.write("station_trend", snow.station_trend(obs, stations))
    w.write("network_trend", snow.network_trend(obs))
    w.write("enso_phase_summary", enso.enso_phase_summary(obs, oni))
    w.write("annual_phase_series", enso.annual_phase_series(obs, oni))
    w.write("basin_decade_matrix", snow.basin_decade_matrix(obs, stations))
    w.write("snow_flow_peak_lag", flow.snow_flow_peak_lag(obs, fl))
    pairs = w.write("snow_vs_summer_flow", flow.snow_vs_summer_flow(obs, fl))
    w.write("snow_runoff_fit", flow.snow_runoff_fit(pairs))
    w.write("summer_flow_volume", flow.summer_flow_volume(fl))
    w.write("enso_swe_regression", enso.enso_swe_regression(obs, indices))
    return w.summary()
