"""Whole runs write what each table's own job returns, and analyses can read the stored tables."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir, same_rows
from firnline import jobs
from firnline.plans import refresh, snow
from firnline.sources.tables import RawTables


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(spark, folder, tmp_path_factory):
    """A whole refresh: the tables written, by name, and their folder."""
    root = str(tmp_path_factory.mktemp("refresh") / "run")
    rows = refresh.full_refresh(RawTables(spark, folder), root).collect()
    return {r.table: (r.path, r.n_rows) for r in rows}, root


JOBS = {
    "observations": "curate_observations", "streamflow": "curate_streamflow", "oni": "oni_normalize",
    "pdo_long": "pdo_normalize", "pdo": "pdo_wide_clean", "report_observations": "station_report_ingest",
    "report_rejects": "report_reject_lines", "gauge_readings": "gauge_document_ingest", "ingest_audit": "ingest_audit",
    "observation_key_duplicates": "observation_key_duplicates", "station_trend": "station_trend",
    "enso_phase_summary": "enso_phase_summary", "snow_flow_peak_lag": "snow_flow_peak_lag",
    "snow_vs_summer_flow": "snow_vs_summer_flow",
}


@pytest.mark.parametrize("table", sorted(JOBS))
def test_written_tables_equal_their_jobs(spark, folder, run, table):
    path, n_rows = run[0][table]
    want = [tuple(r) for r in getattr(jobs, JOBS[table])(spark, folder).collect()]
    assert n_rows == len(want) and same_rows([tuple(r) for r in spark.read.parquet(path).collect()], want)[0]


def test_quarantines_hold_the_rejected_readings(spark, folder, run):
    stored = spark.read.parquet(run[0]["observations_quarantine"][0])
    want = jobs.observation_quarantine(spark, folder)
    columns = ["reading_seq", "failed_rules"]
    assert same_rows([tuple(r) for r in stored.select(*columns).collect()],
                     [tuple(r) for r in want.select(*columns).collect()])[0]
    summary = refresh.curate_all_tables(RawTables(spark, folder), run[1] + "_again").collect()
    assert {r.table: r.n_rows for r in summary}.items() <= {k: n for k, (_, n) in run[0].items()}.items()


@pytest.mark.parametrize("job", ["station_trend", "snow_index_correlation", "snow_flow_peak_lag", "snowpack_decline"])
def test_analyses_read_stored_tables(spark, folder, run, job):
    want = [tuple(r) for r in getattr(jobs, job)(spark, folder).collect()]
    spark.conf.set(jobs.CURATED_DIR, run[1])
    try:
        found = getattr(jobs, job)(spark, folder)
        assert "snow_readings" not in found._jdf.queryExecution().executedPlan().toString()
        assert same_rows([tuple(r) for r in found.collect()], want)[0]
    finally:
        spark.conf.unset(jobs.CURATED_DIR)


def test_april_filter_lets_readers_skip_files(spark, folder, tmp_path):
    """Stored by day, only files around an April 1 are opened for rows; all years are still found."""
    table = jobs.curate_observations(spark, folder)
    path = str(tmp_path / "by_day")
    table.repartitionByRange(200, "date").write.parquet(path)
    stored = snow.april1_readings(spark.read.parquet(path))
    shown = "spark.sql.maxMetadataStringLength"
    spark.conf.set(shown, 10_000)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset(shown)
    assert "EqualTo(date,1990-04-01)" in plan.split("PushedFilters")[1]
    want = table.filter((F.month("date") == 4) & (F.dayofmonth("date") == 1) & F.col("swe_in").isNotNull())
    assert stored.count() == want.count() > 0
    days = [s for f in glob.glob(os.path.join(path, "*.parquet")) for s in [pq.ParquetFile(f).metadata.row_group(0)]
            if s.num_rows]
    dates = [s.column(1).statistics for s in days]
    near = sum(any(s.min <= s.min.replace(year=y, month=4, day=1) <= s.max for y in (s.min.year, s.max.year))
               for s in dates)
    assert near < len(days) / 2
    early = table.withColumn("date", F.add_months("date", -12 * 60)).withColumn("swe_in", F.lit(1).cast("decimal(5,2)"))
    assert snow.april1_readings(early).count() == early.filter((F.month("date") == 4) & (F.dayofmonth("date") == 1)).count()


def test_index_correlation_and_regression_equal_numpy(spark, folder):
    import numpy as np

    obs = [r for r in jobs.curate_observations(spark, folder).collect()
           if r.swe_in is not None and (r.date.month, r.date.day) == (4, 1)]
    winters = {}
    for r in jobs.climate_indices_monthly(spark, folder).collect():
        if r.month in (1, 2):
            for name in ("oni", "pdo"):
                if r[name] is not None:
                    winters.setdefault((name, r.year), []).append(float(r[name]))
    mean = {k: sum(v) / len(v) for k, v in winters.items()}
    for row in jobs.snow_index_correlation(spark, folder).collect():
        for name in ("oni", "pdo"):
            pairs = [(float(r.swe_in), mean[name, r.date.year]) for r in obs
                     if r.station_id == row.station_id and (name, r.date.year) in mean]
            assert row[f"n_{name}"] == len(pairs)
            varied = len(pairs) > 2 and all(len(set(x)) > 1 for x in zip(*pairs))
            want = np.corrcoef(*zip(*pairs))[0, 1] if varied else None
            assert row[f"corr_{name}"] == (want if want is None else pytest.approx(want, abs=1e-9))
    years = {r.year: float(r.mean_swe) for r in jobs.april1_network_mean(spark, folder).collect()}
    used = [y for y in years if ("oni", y) in mean and ("pdo", y) in mean]
    x = np.array([[1, mean["oni", y], mean["pdo", y]] for y in used])
    fit = np.linalg.lstsq(x, np.array([years[y] for y in used]), rcond=None)[0]
    row = jobs.enso_swe_regression(spark, folder).first()
    assert row.n == len(used) and [row.intercept, row.coef_oni, row.coef_pdo] == pytest.approx(fit.tolist())


def test_latest_reading_stream_keeps_the_newest_day(spark, folder):
    best = {}
    for r in RawTables(spark, folder).snow_readings.collect():
        key = (r.date, r.received_at is not None, r.received_at, r.reading_seq)
        if r.station_id not in best or key > best[r.station_id]:
            best[r.station_id] = key
    got = {r.station_id: r.reading_seq for r in jobs.station_latest_reading_stream(spark, folder).collect()}
    assert got == {k: v[-1] for k, v in best.items()}
