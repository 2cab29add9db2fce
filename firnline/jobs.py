"""One ``(spark, data_dir) -> DataFrame`` function per job.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``.
Each function reads the raw tables it needs, builds the curated tables it
depends on (observations, streamflow, indices) or reads them where they are
stored (``CURATED_DIR``), and returns the job's result as a lazy DataFrame.  Jobs that write tables put them under a fresh folder
beneath the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.operators.approx import approx_distinct_per_group, group_quantiles, heavy_hitters
from firnline.operators.clipping import iterative_sigma_clip
from firnline import schemas
from firnline.plans import april, curate, enso, flow, ingest, quality, refresh, snow
from firnline.session import new_work_dir
from firnline.sources import csv_files, partitioned
from firnline.sources.gauge_json import flatten_gauge_documents
from firnline.sources.observation_store import ObservationHistory, ObservationStore
from firnline.sources.reports import parse_station_reports
from firnline.sources.tables import RawTables, table_glob
from firnline.streaming import jobs as stream_jobs


#: Session setting: the folder that ``curate_all_tables`` has written.  With it the analyses
#: read the stored curated tables; without it they curate the raw tables each time.
CURATED_DIR = "spark.firnline.curatedDir"


def _curated(t: RawTables, name: str, build: Callable[[RawTables], DataFrame]) -> DataFrame:
    folder = t.spark.conf.get(CURATED_DIR, None)
    return t.spark.read.parquet(f"{folder.rstrip('/')}/{name}") if folder else build(t)


def _build_obs(t: RawTables) -> DataFrame:
    return curate.curate_observations(t.snow_readings, t.snow_stations).table


def _build_flow(t: RawTables) -> DataFrame:
    return curate.curate_streamflow(t.flow_readings).table


def _build_oni(t: RawTables) -> DataFrame:
    return curate.oni_normalize(t.oni_seasons).table


def _build_pdo(t: RawTables) -> DataFrame:
    return curate.pdo_normalize(t.pdo_wide).table


def _obs(t: RawTables) -> DataFrame:
    return _curated(t, "observations", _build_obs)


def _flow(t: RawTables) -> DataFrame:
    return _curated(t, "streamflow", _build_flow)


def _oni(t: RawTables) -> DataFrame:
    return _curated(t, "oni", _build_oni)


def _pdo(t: RawTables) -> DataFrame:
    return _curated(t, "pdo_long", _build_pdo)


def _indices(t: RawTables) -> DataFrame:
    return curate.climate_indices_monthly(_oni(t), _pdo(t))


# Curated tables ------------------------------------------------------------

def curate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_obs(RawTables(spark, data_dir))


def observation_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    rows = parse_station_reports(t.station_reports, carry=["fetched_at"]).rows
    return curate.observation_gap_fill(_obs(t), rows, t.snow_stations)


def curate_streamflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_flow(RawTables(spark, data_dir))


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.observation_quarantine(t.snow_readings, t.snow_stations)


def streamflow_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    backfill = spark.read.parquet(f"{data_dir}/flow_backfill.parquet")
    return quality.streamflow_quarantine(RawTables(spark, data_dir).flow_readings, backfill)


def oni_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_oni(RawTables(spark, data_dir))


def pdo_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_pdo(RawTables(spark, data_dir))


def pdo_wide_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.pdo_wide_clean(RawTables(spark, data_dir).pdo_wide).table


def climate_indices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indices(RawTables(spark, data_dir))


def station_catalog_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.station_catalog_extract(RawTables(spark, data_dir).snow_readings)


# Snow analyses ---------------------------------------------------------------

def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return snow.station_trend(_obs(t), t.snow_stations)


def april1_network_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return snow.april1_network_mean(_obs(RawTables(spark, data_dir)))


def network_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return snow.network_trend(_obs(RawTables(spark, data_dir)))


def basin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return snow.basin_trend(_obs(t), t.snow_stations)


def network_daily_swe_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return snow.network_daily_swe_total(_obs(RawTables(spark, data_dir)))


def network_peak_swe_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return snow.network_peak_swe_day(snow.network_daily_swe_total(_obs(RawTables(spark, data_dir))))


def station_annual_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return snow.station_annual_peak(_obs(RawTables(spark, data_dir)))


def station_decade_mean_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return snow.station_decade_mean_peak(snow.station_annual_peak(_obs(RawTables(spark, data_dir))))


def snowpack_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return snow.snowpack_decline(_obs(t), t.snow_stations)


def station_snow_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return snow.station_snow_season(_obs(RawTables(spark, data_dir)))


def basin_percent_of_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return snow.basin_percent_of_normal(_obs(t), t.snow_stations)


def station_record_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return april.station_record_breaks(_obs(RawTables(spark, data_dir)))


def april1_swe_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return april.april1_swe_estimates(_obs(RawTables(spark, data_dir)))


def basin_decade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return snow.basin_decade_matrix(_obs(t), t.snow_stations)


# Climate analyses -----------------------------------------------------------

def winter_oni_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return enso.winter_oni_phase(_oni(RawTables(spark, data_dir)))


def enso_phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return enso.enso_phase_summary(_obs(t), _oni(t))


def basin_phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return enso.basin_phase_summary(_obs(t), t.snow_stations, _oni(t))


def station_phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return enso.station_phase_summary(_obs(t), _oni(t))


def annual_phase_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return enso.annual_phase_series(_obs(t), _oni(t))


def observations_with_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return enso.observations_with_indices(_obs(t), _indices(t))


def snow_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return enso.snow_index_correlation(_obs(t), _indices(t))


def enso_swe_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return enso.enso_swe_regression(_obs(t), _indices(t))


def enso_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return enso.enso_difference_test(_obs(t), t.snow_stations, _oni(t))


# Streamflow analyses -----------------------------------------------------------

def gauge_annual_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.gauge_annual_peak(_flow(RawTables(spark, data_dir)))


def gauge_summer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.gauge_summer_mean(_flow(RawTables(spark, data_dir)))


def summer_flow_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.summer_flow_volume(_flow(RawTables(spark, data_dir)))


def gauge_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.gauge_year_coverage(_flow(RawTables(spark, data_dir)))


def snow_flow_peak_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return flow.snow_flow_peak_lag(_obs(t), _flow(t))


def snow_vs_summer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return flow.snow_vs_summer_flow(_obs(t), _flow(t))


def snow_runoff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return flow.snow_runoff_fit(flow.snow_vs_summer_flow(_obs(t), _flow(t)))


def summer_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return flow.summer_flow_forecast(_obs(t), _flow(t), _indices(t))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.forecast_skill(summer_flow_forecast(spark, data_dir))


def runoff_predictor_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return flow.runoff_predictor_stations(_obs(t), _flow(t))


# Data quality and coverage ----------------------------------------------------

def readings_dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.readings_dedupe_latest(RawTables(spark, data_dir).snow_readings)


def observation_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.observation_range_violations(RawTables(spark, data_dir).snow_readings)


def observation_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.observation_key_duplicates(RawTables(spark, data_dir).snow_readings)


def observation_orphan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.observation_orphan_stations(t.snow_readings, t.snow_stations)


def streamflow_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.streamflow_key_duplicates(RawTables(spark, data_dir).flow_readings)


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.station_name_conflicts(t.snow_readings, t.snow_stations)


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_year_coverage(_obs(RawTables(spark, data_dir)))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(RawTables(spark, data_dir).snow_readings)


def elevation_band_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.elevation_band_outliers(_obs(t), t.snow_stations)


def iterative_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _obs(RawTables(spark, data_dir)).filter(F.col("swe_in").isNotNull()).withColumn(
        "month", F.month("date"))
    removed = iterative_sigma_clip(rows, ["station_id", "month"], ["date"], "swe_in")
    return removed.select("station_id", "date", "swe_in", "removed_round")


def index_type_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return curate.index_type_rejects(t.oni_seasons, t.pdo_wide)


# Approximate statistics -------------------------------------------------------

def approx_station_swe_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _obs(RawTables(spark, data_dir)).withColumn("month", F.month("date").cast("int"))
    return group_quantiles(rows, ["station_id", "month"], "swe_in")


def approx_daily_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = RawTables(spark, data_dir).snow_readings
    return approx_distinct_per_group(readings, ["date"], "station_id", alias="est_stations")


def approx_top_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitters(RawTables(spark, data_dir).snow_readings, "station_id", phi=0.01)


# Ingest -------------------------------------------------------------------------

def station_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_station_reports(RawTables(spark, data_dir).station_reports).rows


def report_reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_station_reports(RawTables(spark, data_dir).station_reports).rejects


def gauge_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_gauge_documents(RawTables(spark, data_dir).gauge_documents)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return ingest.ingest_audit(t.station_reports, t.gauge_documents)


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return ingest.source_manifest(t.snow_stations, t.flow_readings)


# Jobs that write tables -------------------------------------------------------

def observation_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated observations as a headed CSV folder; return it read back as text."""
    t = RawTables(spark, data_dir)
    path = f"{new_work_dir(spark, 'observation_csv')}/observations_csv"
    rows = csv_files.observation_csv_rows(_obs(t), curate.station_dimension(t.snow_stations))
    csv_files.write_observation_csv(rows, path, mode="overwrite")
    return csv_files.read_csv_text(spark, path)


def observation_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export curated observations to CSV, then bulk-load that folder by position."""
    t = RawTables(spark, data_dir)
    path = f"{new_work_dir(spark, 'observation_csv')}/observations_csv"
    rows = csv_files.observation_csv_rows(_obs(t), curate.station_dimension(t.snow_stations))
    csv_files.write_observation_csv(rows, path, mode="overwrite")
    return csv_files.load_observation_csv(spark, path)


def observation_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated observations partitioned by year; return the folder read back."""
    path = f"{new_work_dir(spark, 'observations_by_year')}/observations"
    partitioned.write_by_year(_obs(RawTables(spark, data_dir)), path)
    return spark.read.parquet(path).select(
        "station_id", "date", "swe_in", "precip_in", "snow_depth_in", "temp_avg_f",
        F.col("year").cast("int").alias("year"))


def readings_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the telemetry feed into a stored curated table; return the stored table.

    ``store_dir`` is the lasting table's folder; without it a new table is begun.
    """
    t = RawTables(spark, data_dir)
    store = ObservationStore(spark, store_dir or new_work_dir(spark, "observation_store"), t.snow_stations)
    store.merge(t.snow_readings)
    return store.observations()


def observation_versions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the telemetry feed into a stored history; return every version of each station-day.

    ``store_dir`` is the lasting history's folder; without it a new one is begun.
    """
    t = RawTables(spark, data_dir)
    store = ObservationHistory(spark, store_dir or new_work_dir(spark, "observation_history"), t.snow_stations)
    store.merge(t.snow_readings)
    return store.versions()


def streamflow_revision(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace the stored streamflow table by one with the days fetched again; return it with what was replaced.

    Rejected fetched rows go to the table ``quarantine`` beside it.  Both are versioned
    tables, so a reader sees the old table or the new one.
    """
    root = store_dir or new_work_dir(spark, "streamflow_revision")
    fetched = curate.curate_streamflow(spark.read.parquet(f"{data_dir}/flow_backfill.parquet"))
    partitioned.VersionedTable(spark, f"{root}/quarantine").replace(fetched.rejects)
    revised = partitioned.VersionedTable(spark, f"{root}/streamflow")
    revised.replace(flow.streamflow_revision(_flow(RawTables(spark, data_dir)), fetched.table))
    return revised.read()


def report_incremental_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load station reports not loaded before; return all rows loaded so far.

    ``store_dir`` is the lasting landing folder; without it a new one is begun.
    """
    landing = stream_jobs.report_landing(spark, store_dir or new_work_dir(spark, "report_landing"))
    landing.load(RawTables(spark, data_dir).station_reports)
    return landing.output("rows").select(*schemas.REPORT_OBSERVATIONS.fieldNames())


def curate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all curated tables with their quarantines; return the run summary."""
    return refresh.curate_all_tables(RawTables(spark, data_dir),
                                     new_work_dir(spark, "curated"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed payloads, curate, validate and analyse; return the run summary."""
    return refresh.full_refresh(RawTables(spark, data_dir), new_work_dir(spark, "refresh"))


# Streaming --------------------------------------------------------------------

def _stream_root(spark: SparkSession, job: str) -> str:
    return new_work_dir(spark, job)


def readings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    q, store = stream_jobs.readings_stream_ingest(
        spark, table_glob(data_dir, "snow_readings"), t.snow_stations,
        _stream_root(spark, "readings_stream"))
    q.awaitTermination()
    return store.observations()


def network_daily_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    q, totals = stream_jobs.network_daily_total_stream(
        spark, table_glob(data_dir, "snow_readings"), t.snow_stations,
        _stream_root(spark, "daily_total_stream"))
    q.awaitTermination()
    return totals.table()


def gauge_peak_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    q, store = stream_jobs.gauge_peak_stream(
        spark, table_glob(data_dir, "flow_readings"), _stream_root(spark, "gauge_peak_stream"))
    q.awaitTermination()
    return store.peaks()


def station_latest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    q, out = stream_jobs.station_latest_reading_stream(
        spark, table_glob(data_dir, "snow_readings"), _stream_root(spark, "latest_reading_stream"))
    q.awaitTermination()
    return stream_jobs.read_versioned(spark, out)


def station_catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    q, out = stream_jobs.station_catalog_stream(
        spark, table_glob(data_dir, "snow_readings"), _stream_root(spark, "station_catalog_stream"))
    q.awaitTermination()
    return stream_jobs.read_versioned(spark, out)


def report_file_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    q, landing = stream_jobs.report_file_stream_ingest(
        spark, table_glob(data_dir, "station_reports"), _stream_root(spark, "report_stream"))
    q.awaitTermination()
    return landing.output("rows").select(*schemas.REPORT_OBSERVATIONS.fieldNames())


def gauge_document_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    q, landing = stream_jobs.gauge_document_stream_ingest(
        spark, table_glob(data_dir, "gauge_documents"), _stream_root(spark, "gauge_stream"))
    q.awaitTermination()
    return landing.output("rows").select(*schemas.GAUGE_READINGS.fieldNames())


def source_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every expected source, from reports and documents read as streams."""
    t = RawTables(spark, data_dir)
    q, latest = stream_jobs.source_status_stream(
        spark, table_glob(data_dir, "station_reports"), table_glob(data_dir, "gauge_documents"),
        _stream_root(spark, "source_status_stream"))
    q.awaitTermination()
    return ingest.source_status(ingest.source_manifest(t.snow_stations, t.flow_readings), latest.read())
