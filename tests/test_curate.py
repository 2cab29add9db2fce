from decimal import Decimal as D

from rows import d, flow, readings, stations

import rows
from firnline.plans import curate
from firnline import schemas


def test_latest_arrival_wins_and_rules_apply(spark):
    cat = stations(spark, [(1, "Alpha", "1", 9000), (2, "Beta", None, None)])
    feed = readings(spark, [
        # station 1, day 1: three arrivals, the latest (seq 3) wins
        (1, 1, "Alpha", "2001-04-01", 5.0, 1.0, 10.0, 20.0, "2001-04-01 10:00:00"),
        (2, 1, "Alpha", "2001-04-01", 6.0, 1.0, 10.0, 20.0, None),
        (3, 1, "Alpha", "2001-04-01", 7.0, 1.0, 10.0, 130.0, "2001-05-01 00:00:00"),
        # equal arrival time: larger sequence wins, and it is rejected (negative SWE)
        (4, 1, "Alpha", "2001-04-02", 1.0, 1.0, 1.0, 1.0, "2001-04-03 00:00:00"),
        (5, 1, "Alpha", "2001-04-02", -0.01, 1.0, 1.0, 1.0, "2001-04-03 00:00:00"),
        # sentinel becomes NULL and passes
        (6, 2, "Beta", "2001-04-01", -99.9, -99.9, 0.0, -99.9, None),
        # unknown station is rejected
        (7, 9, "Ghost", "2001-04-01", 1.0, 1.0, 1.0, 1.0, None),
    ])
    result = curate.curate_observations(feed, cat)
    table = {(r.station_id, r.date): r for r in result.table.collect()}
    assert set(table) == {(1, d("2001-04-01")), (2, d("2001-04-01"))}
    assert table[(1, d("2001-04-01"))].swe_in == D("7.00")
    assert table[(1, d("2001-04-01"))].temp_avg_f is None
    beta = table[(2, d("2001-04-01"))]
    assert beta.swe_in is None and beta.precip_in is None and beta.temp_avg_f is None
    rejects = {(r.station_id, r.date): r.failed_rules for r in result.rejects.collect()}
    assert rejects == {(1, d("2001-04-02")): ["swe_negative"], (9, d("2001-04-01")): ["unknown_station"]}


def test_curation_is_independent_of_row_order(spark):
    cat = stations(spark, [(1, "Alpha", "1", 9000)])
    rows = [(i, 1, "Alpha", "2001-04-0%d" % (1 + i % 3), float(i), 0.0, 0.0, 0.0,
             None if i % 4 == 0 else "2001-05-0%d 00:00:00" % (1 + i % 5)) for i in range(1, 30)]
    a = curate.curate_observations(readings(spark, rows), cat).table
    b = curate.curate_observations(readings(spark, rows[::-1]).repartition(7), cat).table
    assert sorted(a.collect()) == sorted(b.collect())


def test_temperature_bounds_are_inclusive(spark):
    cat = stations(spark, [(1, "Alpha", None, None)])
    feed = readings(spark, [(i, 1, "A", "2001-01-0%d" % i, 0, 0, 0, t, None)
                            for i, t in enumerate([-60.01, -60, 120, 120.01], start=1)])
    temps = {r.date.day: r.temp_avg_f for r in curate.curate_observations(feed, cat).table.collect()}
    assert temps == {1: None, 2: D("-60.00"), 3: D("120.00"), 4: None}


def test_streamflow_curation(spark):
    raw = flow(spark, [
        ("01", "A R", "1980-09-30", 5),          # before the period: dropped
        ("01", "A R", "1981-01-01", 5),
        ("01", "A River", "1981-01-01", 7),      # larger value wins
        ("01", "A R", "1981-01-02", None),
        ("01", "A River", "1981-01-02", None),   # both NULL: smaller name wins
        ("01", "A R", "1981-01-03", -999999),    # no-data code becomes NULL
        ("01", "A R", "1981-01-04", -1),         # negative: quarantined
    ])
    result = curate.curate_streamflow(raw)
    got = {(r.date.isoformat(), r.site_name, r.discharge_cfs) for r in result.table.collect()}
    assert got == {("1981-01-01", "A River", D("7.0000")), ("1981-01-02", "A R", None),
                   ("1981-01-03", "A R", None)}
    assert [r.date.isoformat() for r in result.rejects.collect()] == ["1981-01-04"]


def test_oni_normalize_rules(spark):
    raw = spark.createDataFrame([
        ("DJF", "1980", "25.1", "-0.57"), ("DJF", "1980", "25.1", "-0.57"),  # repeat collapses
        ("JFM", "1980", "25.1", " 0.10 "),
        ("djf", "1981", "25.1", "0.2"), ("XXX", "1981", "1", "0.2"),        # unknown codes
        ("FMA", "1979", "1", "0.3"),                                        # before 1980
        ("MAM", "1982", "1", "n/a"),                                        # not a number
        ("AMJ", "1983", "1", "0.1"), ("AMJ", "1983", "1", "0.2"),           # conflict
    ], schemas.ONI_SEASONS)
    result = curate.oni_normalize(raw)
    assert sorted(tuple(r) for r in result.table.collect()) == [
        (1980, 1, D("-0.57")), (1980, 2, D("0.10"))]
    reasons = sorted(r.failed_rules[0] for r in result.rejects.collect())
    assert reasons == ["bad_anomaly", "conflict", "conflict", "unknown_season", "unknown_season"]


def test_pdo_normalize_and_wide_clean(spark):
    months = [str(x / 10) for x in range(1, 13)]
    raw = spark.createDataFrame([
        ("1979", *months),
        ("1980", *(["99.99"] * 9 + ["0.1", "--", ""])),
        ("2026 0.21 0.14", *([None] * 12)),
    ], schemas.PDO_WIDE)
    long = curate.pdo_normalize(raw)
    assert sorted(tuple(r) for r in long.table.collect()) == [(1980, 10, D("0.10"))]
    assert [r.year for r in long.rejects.collect()] == ["2026 0.21 0.14"]
    wide = curate.pdo_wide_clean(raw)
    assert [r.year for r in wide.table.collect()] == [1979]
    assert sorted(r.failed_rules[0] for r in wide.rejects.collect()) == ["bad_number", "bad_year"]


def test_index_type_rejects(spark):
    oni = spark.createDataFrame([("DJF", "1990", "1000", "x"), ("JFM", "1990", "", None)],
                                schemas.ONI_SEASONS)
    pdo = spark.createDataFrame([("19x0", *(["1.0"] * 12))], schemas.PDO_WIDE)
    got = sorted((r.source, r.column, r.value, r.row_text)
                 for r in curate.index_type_rejects(oni, pdo).collect())
    assert got == [("oni_seasons", "anom", "x", "DJF,1990,1000,x"),
                   ("oni_seasons", "total", "1000", "DJF,1990,1000,x"),
                   ("pdo_wide", "year", "19x0", ",".join(["19x0"] + ["1.0"] * 12))]


def test_quarantine_reports_keep_rows_as_sent(spark):
    from firnline.plans import quality

    day = (1, "x", "2001-04-01")
    feed = rows.readings(spark, [(1, *day, -1, -99.9, None, 200, "2001-04-03 00:00:00"),
                                 (2, *day, 5, None, None, None, "2001-04-02 00:00:00"),
                                 (3, 9, "y", "2001-04-01", 1, 1, 1, 1, None)])
    got = quality.observation_quarantine(feed, rows.stations(spark, [(1, "A", None, None)])).collect()
    assert {r.reading_seq: r.failed_rules for r in got} == {1: ["swe_negative"], 3: ["unknown_station"]}
    assert {float(r.temp_avg_f) for r in got} == {200, 1}
    sent = rows.flow(spark, [("01", "A", "2001-05-01", -5), ("01", "A", "2001-05-01", -999999),
                             ("01", "A", "1970-05-01", -5)])
    again = quality.streamflow_quarantine(sent, sent).collect()
    assert [(float(r.discharge_cfs), r.failed_rule) for r in again] == [(-5, "discharge_negative")] * 2
