"""Writes, merges, restarts and streams reproduce the batch results."""

import datetime
import decimal
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import data_dir, same_rows
from rows import flow, readings, stations

from firnline import schemas
from firnline.plans import curate
from firnline.sources import csv_files, partitioned
from firnline.sources.observation_store import ObservationStore
from firnline.sources.tables import RawTables
from firnline.streaming import jobs as stream_jobs


def test_csv_round_trip_with_quoted_names(spark, workdir):
    cat = stations(spark, [(1, 'Comma, "Quoted" Peak ', None, None), (2, "Plain", None, None)])
    feed = readings(spark, [(1, 1, "x", "2001-04-01", 7.5, None, 1, -3.25, None),
                            (2, 2, "y", "2001-04-02", 0, 0, 0, 0, None)])
    obs = curate.curate_observations(feed, cat).table
    path = os.path.join(workdir, "csv")
    csv_files.write_observation_csv(csv_files.observation_csv_rows(obs, cat), path)
    text = {r.station_id: r for r in csv_files.read_csv_text(spark, path).collect()}
    assert text["1"].station_name == 'Comma, "Quoted" Peak '
    assert (text["1"].swe_in, text["1"].precip_in, text["1"].temp_avg_f) == ("7.50", None, "-3.25")
    loaded = csv_files.load_observation_csv(spark, path)
    expected = obs.join(cat.select("station_id", "station_name"), "station_id").select(
        *csv_files.OBSERVATION_CSV_SCHEMA.fieldNames())
    assert sorted(loaded.collect()) == sorted(expected.collect())
    csv_files.write_observation_csv(csv_files.observation_csv_rows(obs, cat), path, mode="append")
    assert csv_files.read_csv_text(spark, path).count() == 4


def test_csv_load_fails_on_a_bad_field(spark, workdir):
    path = os.path.join(workdir, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("station_id,station_name,date,swe_in,precip_in,snow_depth_in,temp_avg_f\n")
        f.write("1,A,2001-04-01,1.00,,,\n1,A,2001-04-02,,,,1000\n")
    with pytest.raises(csv_files.MalformedInput):
        csv_files.load_observation_csv(spark, path)


def test_csv_load_parses_the_text_once_and_keeps_what_it_checked(spark, workdir):
    path = os.path.join(workdir, "csv")
    os.makedirs(path)
    header = "station_id,station_name,date,swe_in,precip_in,snow_depth_in,temp_avg_f\n"
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write(header + '1,A,2001-04-01,1.00,,,\n1,A,2001-04-01,1.00,,,\n,"B, C",,,,,-3.5\n,,,,,,\n')
    loaded = csv_files.load_observation_csv(spark, path)
    assert loaded.schema == csv_files.OBSERVATION_CSV_SCHEMA
    with open(os.path.join(path, "part-1.csv"), "w") as f:  # comes too late to be checked
        f.write(header + "x,B,2001-04-01,,,,\n")
    day, temp = datetime.date(2001, 4, 1), decimal.Decimal("-3.50")
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted([
        (1, "A", day, 1, None, None, None), (1, "A", day, 1, None, None, None),
        (None, "B, C", None, None, None, None, temp), (None,) * 7], key=str)
    assert not any(name.endswith(".csv") for name in loaded.inputFiles())
    with pytest.raises(csv_files.MalformedInput):
        csv_files.load_observation_csv(spark, path)


def test_partitioned_write_replaces_only_written_years(spark, workdir):
    o = spark.createDataFrame([(1, datetime.date(y, 1, 1), None, None, None, None)
                               for y in (2000, 2001)], schemas.OBSERVATIONS)
    path = os.path.join(workdir, "by_year")
    partitioned.write_by_year(o, path)
    partitioned.write_by_year(o.filter(F.year("date") == 2001), path)
    back = spark.read.parquet(path)
    assert sorted(r.year for r in back.collect()) == [2000, 2001]
    assert set(os.listdir(path)) >= {"year=2000", "year=2001"}


def _batches(spark, folder):
    raw = RawTables(spark, folder)
    feed = raw.snow_readings
    # Three batches by arrival: late readings land in later batches.
    cut1, cut2 = "1995-01-01", "2015-01-01"
    ra = F.coalesce(F.col("received_at"), F.lit("1900-01-01").cast("timestamp"))
    return raw, [feed.filter(ra < cut1), feed.filter((ra >= cut1) & (ra < cut2)),
                 feed.filter(ra >= cut2)]


def test_upsert_in_batches_equals_batch_curation(spark, workdir):
    raw, parts = _batches(spark, data_dir("sf0.001"))
    store = ObservationStore(spark, workdir, raw.snow_stations)
    # The newest batch first, then the older ones, then two again: order and repeats don't matter.
    for i in (2, 0, 1, 0, 2):
        store.merge(parts[i])
    expected = curate.curate_observations(raw.snow_readings, raw.snow_stations).table
    ok, msg = same_rows([tuple(r) for r in store.observations().collect()],
                        [tuple(r) for r in expected.collect()])
    assert ok, msg


def test_changes_are_read_once_while_no_year_is_compacted(spark, workdir):
    store = ObservationStore(spark, workdir, stations(spark, [(1, "Pine Top", None, None)]))
    day = (1, "x", "2001-04-01")
    late = readings(spark, [(2, *day, 2, None, None, None, "2001-04-03 00:00:00")])
    no_key = late.withColumns({"station_id": F.lit(None).cast("long"), "date": F.lit(None).cast("date")})
    store.merge(late.unionByName(late).unionByName(no_key))
    store.merge(readings(spark, [(1, *day, 1, None, None, None, None), (3, 1, "x", "2002-04-01", 3, None, None, None, None)]))
    for years, expected in ((None, [2, 2, 3]), ([2001], [2]), ([], [])):
        latest = store.latest(years)
        assert sorted(r.reading_seq for r in latest.collect()) == expected
        assert latest._jdf.queryExecution().sparkPlan().toString().count("FileScan") <= 1
    store.compact()
    assert [r.reading_seq for r in store.latest([2001]).collect()] == [2]


def test_stopped_merges_and_compactions_are_invisible_and_can_be_repeated(spark, workdir):
    raw, parts = _batches(spark, data_dir("sf0.001"))
    store = ObservationStore(spark, workdir, raw.snow_stations, compact_after=2)
    store.merge(parts[0])
    first = store.observations().count()
    # A merge that stopped while it wrote: its folder isn't complete.
    stopped = store._write(parts[1], "changes")
    os.remove(os.path.join(workdir, "changes", stopped, "_SUCCESS"))
    # A compaction that stopped before its manifest: nothing names its folder.
    store._write(parts[2].withColumn("year", F.year("date")), "years", partition_by=["year"])
    assert store.observations().count() == first
    for part in (parts[2], parts[1]):
        store = ObservationStore(spark, workdir, raw.snow_stations, compact_after=2)  # as a new run would
        store.merge(part)
    expected = curate.curate_observations(raw.snow_readings, raw.snow_stations).table
    ok, msg = same_rows([tuple(r) for r in store.observations().collect()],
                        [tuple(r) for r in expected.collect()])
    assert ok, msg


def test_compaction_changes_no_row_and_a_late_reading_rewrites_no_year(spark, workdir):
    raw, parts = _batches(spark, data_dir("sf0.001"))
    store = ObservationStore(spark, workdir, raw.snow_stations, compact_after=3)
    expected = [tuple(r) for r in curate.curate_observations(raw.snow_readings, raw.snow_stations).table.collect()]
    for i, part in enumerate([*parts, *parts, parts[1]]):
        store.merge(part)
        if i == 2:
            assert store._files()[1] == []  # compacted
            before = store.observations()
    assert same_rows([tuple(r) for r in before.collect()], expected)[0]  # still readable after a compaction
    assert same_rows([tuple(r) for r in store.observations().collect()], expected)[0]
    some = {2001, 2010}
    assert same_rows([tuple(r) for r in store.observations(some).collect()],
                     [r for r in expected if r[1].year in some])[0]
    store.compact()

    def files():
        return {f: os.path.getsize(f) for f in glob.glob(f"{workdir}/**/*.parquet", recursive=True)}

    had = files()
    late = parts[0].filter("station_id is not null").limit(1).withColumns(
        {"received_at": F.lit("2030-01-01").cast("timestamp"), "swe_in": F.lit(1.25).cast("decimal(5,2)")})
    late = spark.createDataFrame(late.collect(), schemas.SNOW_READINGS)
    store.merge(late)
    new = {f: size for f, size in files().items() if f not in had}
    assert len(files()) == len(had) + len(new) and sum(new.values()) < 20_000
    key = late.first()
    day = (F.col("station_id") == key.station_id) & (F.col("date") == key.date)
    assert [float(r.swe_in) for r in store.observations().filter(day).collect()] in ([1.25], [])
    assert store.latest().filter(day).first().received_at.year == 2030


def test_quarantine_follows_the_current_winners(spark, workdir):
    cat = stations(spark, [(1, "Pine Top", None, None)])
    day = (1, "x", "2001-04-01")
    store = ObservationStore(spark, workdir, cat)
    store.merge(readings(spark, [(1, *day, -1, None, None, None, "2001-04-02 00:00:00")]))
    assert store.observations().count() == 0 and store.quarantine().count() == 1
    store.merge(readings(spark, [(2, *day, -2, None, None, None, "2001-04-01 00:00:00")]))
    assert [r.reading_seq for r in store.quarantine().collect()] == [1]
    store.merge(readings(spark, [(3, *day, 2, None, None, None, "2001-04-03 00:00:00")]))
    assert store.quarantine().count() == 0 and store.observations().count() == 1
    store.compact()
    assert store.quarantine().count() == 0 and store.observations().count() == 1


def test_gauge_peaks_survive_a_batch_outside_the_period(spark, workdir):
    store = stream_jobs.FlowStore(spark, workdir)
    outside = flow(spark, [("01", "A", "2025-12-01", 5)])
    store.merge(outside)
    assert store.peaks().count() == 0
    store.merge(flow(spark, [("01", "A", "2001-05-01", 7), ("01", "A", "2001-05-02", 9)]))
    store.merge(outside)
    assert [(r.yr, float(r.peak_discharge_cfs)) for r in store.peaks().collect()] == [(2001, 9.0)]


def test_a_replayed_update_keeps_the_versioned_table(spark, workdir):
    table = stream_jobs.VersionedTable(spark, os.path.join(workdir, "t"))
    rows = spark.range(20_000).selectExpr("id AS station_id", "'a' AS station_name")
    for _ in range(4):
        table.upsert(rows, ["station_id"])
    assert table.read().count() == 20_000


def test_incremental_report_load_skips_loaded_reports(spark, workdir):
    raw = RawTables(spark, data_dir("sf0.01"))
    landing = stream_jobs.report_landing(spark, workdir)
    first = raw.station_reports.filter(F.col("report_id") == 1)
    landing.load(first, batch_id=0)
    # A stopped run leaves rows without a commit; they stay invisible.
    from firnline.sources.reports import parse_station_reports
    parse_station_reports(raw.station_reports).rows.write.parquet(f"{workdir}/rows/batch=1")
    assert landing.output("rows").count() == parse_station_reports(first).rows.count()
    landing.load(raw.station_reports, batch_id=1)     # restart with all reports, report 1 again
    expected = parse_station_reports(raw.station_reports).rows
    ok, msg = same_rows([tuple(r) for r in landing.output("rows").collect()],
                        [tuple(r) for r in expected.collect()])
    assert ok, msg


def test_stream_over_many_files_with_restart(spark, workdir):
    folder = data_dir("sf0.001")
    raw = RawTables(spark, folder)
    src = os.path.join(workdir, "feed")
    for i, part in enumerate(_batches(spark, folder)[1]):
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    files = []
    for sub in sorted(os.listdir(src)):
        for f in os.listdir(os.path.join(src, sub)):
            if f.endswith(".parquet"):
                files.append(os.path.join(src, sub, f))
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    root = os.path.join(workdir, "job")
    # First run sees one file, is stopped, then a restart sees the rest.
    shutil.copy(files[0], os.path.join(landing, "f0.parquet"))
    q, store = stream_jobs.readings_stream_ingest(spark, landing, raw.snow_stations, root,
                                                  files_per_batch=1)
    q.awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        shutil.copy(f, os.path.join(landing, f"f{i}.parquet"))
    q, store = stream_jobs.readings_stream_ingest(spark, landing, raw.snow_stations, root,
                                                  files_per_batch=1)
    q.awaitTermination()
    expected = curate.curate_observations(raw.snow_readings, raw.snow_stations).table
    ok, msg = same_rows([tuple(r) for r in store.observations().collect()],
                        [tuple(r) for r in expected.collect()])
    assert ok, msg


def test_daily_totals_read_each_batch_once_and_follow_corrections(spark, workdir):
    cat = stations(spark, [(1, "Pine Top", None, None), (2, "Elk Run", None, None)])
    first = readings(spark, [
        (1, 1, "x", "2001-04-01", 7.5, None, None, None, "2001-04-02 00:00:00"),
        (2, 2, "y", "2001-04-01", 2, None, None, None, None), (3, 2, "y", "2001-04-01", 2, None, None, None, None),
        (4, 1, "x", "2002-04-01", 3, None, None, None, "2002-04-02 00:00:00"),
        (5, 9, "unknown", "2003-04-01", 3, None, None, None, None)])
    no_key = first.limit(1).withColumns({"station_id": F.lit(None).cast("long"), "date": F.lit(None).cast("date")})
    # Late: one value is corrected, and the only one of another day is removed.
    second = readings(spark, [(6, 1, "x", "2001-04-01", 8.5, None, None, None, "2009-01-01 00:00:00"),
                              (7, 1, "x", "2002-04-01", None, None, None, None, "2009-01-01 00:00:00")])
    feed, root = os.path.join(workdir, "feed"), os.path.join(workdir, "job")
    for batch, expected in ((first.unionByName(no_key), [("2001-04-01", 2001, 9.5, 2), ("2002-04-01", 2002, 3.0, 1)]),
                            (second, [("2001-04-01", 2001, 10.5, 2)])):
        batch.coalesce(1).write.mode("append").parquet(feed)
        query, totals = stream_jobs.network_daily_total_stream(spark, feed, cat, root)
        query.awaitTermination()
        assert sum(p.numInputRows for p in query.recentProgress) == batch.count()
        assert [(str(r.date), r.yr, float(r.total_swe), r.n_stations)
                for r in totals.table().orderBy("date").collect()] == expected
