"""Snowpack decline, snow seasons, percent of normal and completed records, on small made-up tables."""

import datetime as dt
import itertools
import statistics
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import data_dir, same_rows
from rows import d, obs, readings, stations
from firnline import jobs, schemas
from firnline.plans import curate, flow, snow
from firnline.plans.index_files import load_climate_indices
from firnline.sources.csv_files import MalformedInput
from firnline.sources.reports import parse_station_reports
from firnline.sources.tables import RawTables


def test_decline_equals_all_pairs_and_ignores_a_stations_level(spark):
    values = {1: {2000: 5, 2001: 7, 2004: 1}, 2: {1999: 3, 2000: 3}, 3: {2000: 9}, 4: {2001: 2, 2002: 4.5}}
    hucs = {1: "10", 2: "10", 3: "10", 4: None}
    cat = stations(spark, [(i, "x", h, None) for i, h in hucs.items()])

    def run(shift):
        table = obs(spark, [(i, f"{y}-04-01", v + shift * i) for i, x in values.items() for y, v in x.items()]
                    + [(1, "2002-04-01", None), (1, "2002-04-02", 50)])
        return {r.huc: tuple(r)[1:] for r in snow.snowpack_decline(table, cat).collect()}

    def want(ids):
        slopes = [(v - u) / (z - y) for i in ids for (y, u), (z, v) in itertools.combinations(values[i].items(), 2)]
        signs = [(s > 0) - (s < 0) for s in slopes]
        return (sum(len(values[i]) > 1 for i in ids), len(slopes), pytest.approx(10 * statistics.median(slopes)),
                pytest.approx(sum(signs) / len(signs)))

    assert run(0) == run(10) == {"10": want([1, 2, 3]), None: want([1, 2, 3, 4])}


def test_snow_season_dates(spark):
    rows = obs(spark, [
        (1, "2000-09-30", 9),                                             # another water year
        (1, "2000-10-05", 1), (1, "2000-10-06", 0), (1, "2000-11-01", 2), (1, "2000-11-02", None),
        (1, "2001-02-01", 8), (1, "2001-02-02", 8), (1, "2001-05-01", 0), (1, "2001-05-02", 1), (1, "2001-05-03", 0),
        (2, "2001-01-01", 3), (2, "2001-01-02", 2),                       # never bare
        (3, "2001-01-01", 0)])                                            # no snow
    got = {(r.station_id, r.water_year): tuple(r)[2:] for r in snow.station_snow_season(rows).collect()}
    assert got == {
        (1, 2000): (d("2000-09-30"), d("2000-09-30"), D("9.00"), None, None),
        (1, 2001): (d("2000-11-01"), d("2001-02-01"), D("8.00"), d("2001-05-01"), 89),
        (2, 2001): (d("2001-01-01"), d("2001-01-01"), D("3.00"), None, None)}


def test_percent_of_normal_by_calendar_day(spark):
    cat = stations(spark, [(1, "a", "10", None), (2, "b", "10", None), (3, "c", None, None)])
    rows = obs(spark, [(1, "2000-02-29", 4), (1, "2004-02-29", 2), (1, "2001-03-01", 10), (1, "2000-03-01", 0),
                       (2, "2000-02-29", 1), (3, "2000-02-29", 99), (2, "2001-07-01", 0), (2, "2001-07-02", None)])
    got = {str(r.date): tuple(r)[2:] for r in snow.basin_percent_of_normal(rows, cat).collect()}
    assert got == {"2000-02-29": (2, D("5.00"), 4.0, 125.0), "2004-02-29": (1, D("2.00"), 3.0, pytest.approx(200 / 3)),
                   "2000-03-01": (1, D("0.00"), 5.0, 0.0), "2001-03-01": (1, D("10.00"), 5.0, 200.0),
                   "2001-07-01": (1, D("0.00"), 0.0, None)}


def test_reports_fill_only_days_that_the_feed_lacks(spark):
    cat = stations(spark, [(1, "a", None, None), (2, "b", None, None)])
    feed = readings(spark, [(1, 1, "a", "2001-01-01", None, None, None, None, None),
                            (2, 1, "a", "2001-01-02", -1, None, None, None, None)])
    time = dt.datetime(2002, 1, 1)
    bodies = [(1, 1, time, "2001-01-01,5\n2001-01-02,6\n2001-01-03,7\n2001-01-03,8"),
              (2, 1, time + dt.timedelta(1), "2001-01-03,-99.9,1,1,130"),   # read last, so it counts
              (3, 2, time, "2001-01-03,-5"), (4, 9, time, "2001-01-03,5"), (5, 2, time, None)]
    reports = spark.createDataFrame([(i, s, "x", t, None, b) for i, s, t, b in bodies], schemas.STATION_REPORTS)
    table = curate.curate_observations(feed, cat).table
    rows = parse_station_reports(reports.union(reports), carry=["fetched_at"]).rows
    got = sorted((str(r.date), r.source, r.swe_in, r.precip_in, r.temp_avg_f)
                 for r in curate.observation_gap_fill(table, rows, cat).collect())
    assert got == [("2001-01-01", "feed", None, None, None), ("2001-01-02", "report", D("6.00"), None, None),
                   ("2001-01-03", "report", None, D("1.00"), None)]


def test_completed_record_equals_a_plain_merge(spark):
    folder = data_dir("sf0.001")
    t = RawTables(spark, folder)
    got = jobs.observation_gap_fill(spark, folder).collect()
    table = jobs.curate_observations(spark, folder).collect()
    assert same_rows([tuple(r)[:-1] for r in got if r.source == "feed"], [tuple(r) for r in table])[0]
    fetched = {r.report_id: r.fetched_at for r in t.station_reports.collect()}
    latest = {}
    for r in sorted(jobs.station_report_ingest(spark, folder).collect(),
                    key=lambda r: (fetched[r.report_id], r.report_id, r.line_no)):
        latest[r.station_id, r.date] = r
    known = {r.station_id for r in t.snow_stations.collect()}
    days = {(r.station_id, r.date) for r in table}
    want = []
    for key, r in latest.items():
        swe, precip, depth, temp = (None if r[m] == D("-99.90") else r[m] for m in schemas.MEASURES)
        temp = temp if temp is not None and -60 <= temp <= 120 else None
        if key not in days and key[0] in known and all(x is None or x >= 0 for x in (swe, precip, depth)):
            want.append((*key, swe, precip, depth, temp))
    assert want and same_rows([tuple(r)[:-1] for r in got if r.source == "report"], want)[0]


ONI = "SEAS,YR,TOTAL,ANOM\n"
PDO = "Year,Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec\n"


def test_index_files_bind_by_exact_name(spark, tmp_path):
    def load(oni, pdo):
        (tmp_path / "oni.csv").write_text(oni)
        (tmp_path / "pdo.csv").write_text(pdo)
        found = load_climate_indices(spark, str(tmp_path / "oni.csv"), str(tmp_path / "pdo.csv"))
        return sorted(map(tuple, found.table.collect())), found.oni_rejects.count(), found.pdo_rejects.count()

    # The last line holds a whole record in one field.
    pdo = PDO + "1981,1,99.99,-2.5" + "," * 9 + "\n1854" + ",1" * 12 + "\n1982 1.0 2.0\n"
    want = ([(1981, 1, D("0.50"), D("1.00")), (1981, 2, D("1.00"), None), (1981, 3, None, D("-2.50"))], 2, 1)
    lines = 'DJF,1981,26.1,0.5\nJFM,1981,x,"1"\nXXX,1981,1,1\nFMA,1981,1,n/a\n'
    assert load(ONI + lines, pdo) == want
    moved = "anom,ANOM,note,YR,SEAS\n9,0.5,\"a, b\",1981,DJF\n9,1,,1981,JFM\n9,1,,1981,XXX\n9,n/a,,1981,FMA\n"
    assert load(moved, pdo) == want
    for oni, months in ((ONI.replace("ANOM", "Anom") + lines, pdo), (ONI + lines, pdo.replace("Dec", "December"))):
        with pytest.raises(MalformedInput, match="no column"):
            load(oni, months)


def test_a_constant_index_is_no_predictor(spark):
    years = range(1985, 2000)
    oni = {y: D("0.10") for y in years} | {1999: D("1.50")}
    indices = spark.createDataFrame([(y, m, oni[y], D(y % 7) / 10) for y in years for m in (1, 2)],
                                    "year int, month int, oni decimal(5,2), pdo decimal(5,2)")
    april = obs(spark, [(1, f"{y}-04-01", 10 + y % 5) for y in years])
    gauge = spark.createDataFrame([("01", "G", dt.date(y, 7, 1), D(500 + 10 * (y % 5))) for y in years],
                                  schemas.STREAMFLOW)
    last = flow.summer_flow_forecast(april, gauge, indices).filter(F.col("year") == 1999).first()
    assert last.forecast_cfs == pytest.approx(500 + 10 * (1999 % 5))
