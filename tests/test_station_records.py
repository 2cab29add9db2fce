"""Record breaks, April 1 estimates, phase differences, runoff predictors and revisions against plain computations."""

import datetime as dt
import itertools
import math
import random
import statistics
from decimal import Decimal as D

import numpy as np
import pytest

from compare import data_dir, same_rows
from rows import flow as flow_rows, obs, readings, stations, ts
from firnline import jobs, schemas
from firnline.operators.permutation import p_value
from firnline.plans import april, curate, flow, snow
from firnline.sources.observation_store import ObservationHistory


def april_values(seed=1, n=6, years=range(1990, 2003)):
    """Made-up April 1 readings {station: {year: inches}} that share good and bad years, with gaps."""
    rng = random.Random(seed)
    factor = {y: rng.uniform(0.4, 1.8) for y in years}
    return {s: {y: round(10 * s * factor[y] * rng.uniform(0.9, 1.1), 2) for y in years if rng.random() > 0.2}
            for s in range(1, n + 1)}


def april_table(spark, values, extra=()):
    return obs(spark, [(s, f"{y}-04-01", v) for s, x in values.items() for y, v in x.items()] + list(extra))


def plain_breaks(values):
    values = {s: x for s, x in values.items() if sum(x.values())}
    share = {s: {y: v / statistics.mean(x.values()) for y, v in x.items()} for s, x in values.items()}
    found = {}
    for s, mine in share.items():
        series = [(y, mine[y] - statistics.mean(others)) for y in sorted(mine)
                  if (others := [share[o][y] for o in share if o != s and y in share[o]])]
        if not series:
            continue
        ds = [v for _, v in series]
        n = len(ds)
        best = (None, None, None)
        if n >= 3 and statistics.stdev(ds) > 1e-9:
            z = [(v - statistics.mean(ds)) / statistics.stdev(ds) for v in ds]
            scores = [k * statistics.mean(z[:k]) ** 2 + (n - k) * statistics.mean(z[k:]) ** 2 for k in range(1, n)]
            k = next(k for k in range(1, n) if scores[k - 1] > max(scores) - 1e-9)
            best = (series[k][0], scores[k - 1], statistics.mean(ds[k:]) - statistics.mean(ds[:k]))
        found[s] = (n, *best)
    return [(s, *x) for s, x in found.items()]


def test_record_breaks_equal_all_splits(spark):
    values = april_values()
    for y in values[3]:
        values[3][y] = values[3][y] * (2 if y >= 1997 else 1)
    values |= {7: {1990: 0, 1991: 0}, 8: {1990: 4.0, 1991: 5.0}, 9: {1950: 3.0}}
    got = april.station_record_breaks(april_table(spark, values, [(1, "2002-04-02", 99), (2, "2003-04-01", None)]))
    rows = [tuple(r) for r in got.collect()]
    assert same_rows(rows, plain_breaks(values))[0], same_rows(rows, plain_breaks(values))[1]
    assert next(r for r in rows if r[0] == 3)[2] == 1997


def test_estimates_never_use_the_rows_own_reading(spark):
    values = april_values()
    near = [(1, "1995-03-30", 7), (1, "1995-04-03", 9), (1, "1995-04-20", 99), (2, "1996-03-31", 4)]
    values[1].pop(1995, None)

    def run(table):
        return {(r.station_id, r.year): r for r in april.april1_swe_estimates(april_table(spark, table, near)).collect()}

    rows = run(values)
    assert set(rows) == {(s, y) for s, x in values.items() for y in range(min(x), max(x) + 1)}
    assert all(r.swe_in == (None if y not in values[s] else D(str(values[s][y]))) for (s, y), r in rows.items())
    assert rows[1, 1995].estimate_in == 8 and rows[2, 1996].estimate_in == 4
    assert all(r.estimate_in >= 0 for r in rows.values())
    for changed in (0, 500.25):
        year = sorted(values[4])[3]
        assert run(values | {4: values[4] | {year: changed}})[4, year].estimate_in == rows[4, year].estimate_in
    # Far better than the mean of the other years.
    errors = [(float(r.swe_in) - r.estimate_in, values[s][y] - statistics.mean(v for z, v in values[s].items() if z != y))
              for (s, y), r in rows.items() if r.swe_in is not None]
    ours, plain = (math.sqrt(sum(e * e for e in x)) for x in zip(*errors))
    assert ours < 0.4 * plain


def test_estimates_of_lone_and_bare_stations(spark):
    rows = april.april1_swe_estimates(april_table(spark, {1: {1990: 5.0}, 2: {1991: 0, 1993: 0}}))
    assert sorted((r.station_id, r.year, r.estimate_in) for r in rows.collect()) == [
        (1, 1990, None), (2, 1991, 0), (2, 1992, 0), (2, 1993, 0)]


def test_estimates_on_stored_tables(spark):
    rows = jobs.april1_swe_estimates(spark, data_dir("sf0.01")).filter("swe_in IS NOT NULL").collect()
    by_station = {}
    for r in rows:
        by_station.setdefault(r.station_id, []).append(r)
    ours, plain = [], []
    for mine in (x for x in by_station.values() if len(x) > 1):
        total = sum(float(r.swe_in) for r in mine)
        for r in mine:
            ours.append((float(r.swe_in) - r.estimate_in) ** 2)
            plain.append((float(r.swe_in) - (total - float(r.swe_in)) / (len(mine) - 1)) ** 2)
    assert math.sqrt(sum(ours) / sum(plain)) < 0.6


def test_p_value_counts_all_deals():
    first, second = [3.0, 1.0, 4.0], [1.0, 0.0, 2.0, 2.0]

    def difference(a, b):
        return abs(statistics.mean(a) - statistics.mean(b))

    both = first + second
    deals = [([both[i] for i in c], [both[i] for i in range(7) if i not in c]) for c in itertools.combinations(range(7), 3)]
    want = sum(difference(*deal) >= difference(first, second) - 1e-12 for deal in deals) / len(deals)
    assert p_value(np.array(first), np.array(second)) == pytest.approx(want)
    assert p_value(np.array([]), np.array(second)) is None
    # Random deals of many values: a clear difference, and none.
    assert p_value(np.arange(20.0) + 100, np.arange(20.0)) == pytest.approx(0, abs=0.001)
    assert p_value(np.arange(20.0), np.arange(20.0)) == 1


def test_runoff_predictors_equal_all_pairs(spark):
    values = april_values(seed=5, n=9, years=range(1985, 2005))
    values[8] = dict(values[2])                       # a tie
    values[9] = {y: 5.0 for y in range(1985, 2005)}   # constant
    rng = random.Random(3)
    flows = {g: {y: round(rng.uniform(50, 500), 1) for y in range(1988, 2004)} for g in ("01", "02")}
    flows["03"] = {y: 100.0 for y in range(1988, 2004)}

    def run(factor):
        gauge = spark.createDataFrame([(g, "G", dt.date(y, 7, 1), D(str(v)) * factor)
                                       for g, x in flows.items() for y, v in x.items()], schemas.STREAMFLOW)
        return [tuple(r) for r in flow.runoff_predictor_stations(
            april_table(spark, values), gauge, top_k=4, min_years=10).collect()]

    want = []
    for g, x in flows.items():
        pairs = []
        for s, v in values.items():
            years = sorted(set(x) & set(v))
            a, b = [x[y] for y in years], [v[y] for y in years]
            if len(years) >= 10 and len(set(a)) > 1 and len(set(b)) > 1:
                pairs.append((round(-statistics.correlation(a, b), 9), s, len(years)))
        want += [(g, i, s, n, -c) for i, (c, s, n) in enumerate(sorted(pairs)[:4], 1)]
    for factor in (1, 7):
        got = [(*r[:4], round(r[4], 9)) for r in run(factor)]
        assert got and sorted(got) == sorted(want)


def test_revision_replaces_values_and_never_erases(spark):
    current = flow_rows(spark, [("01", "A", "2000-01-01", 5), ("01", "A", "2000-01-02", 6), ("01", "A", "2000-01-03", None)])
    fetched = flow_rows(spark, [
        ("01", "B", "2000-01-01", 7), ("01", "B", "2000-01-02", -999999), ("01", "B", "2000-01-03", None),
        ("01", "B", "2000-01-04", None), ("02", "C", "2000-01-01", 1), ("01", "B", "2000-01-02", -3),
        ("01", "B", "1970-01-01", 3)])
    old = curate.curate_streamflow(current).table

    def run(rows):
        return sorted((r.site_no, str(r.date)[-2:], r.site_name, r.discharge_cfs, r.previous_cfs)
                      for r in flow.streamflow_revision(old, curate.curate_streamflow(rows).table).collect())

    assert run(fetched) == run(fetched.union(fetched)) == [
        ("01", "01", "B", 7, 5), ("01", "02", "A", 6, 6), ("01", "03", "A", None, None), ("01", "04", "B", None, None),
        ("02", "01", "C", 1, None)]
    assert same_rows([tuple(r)[:4] for r in flow.streamflow_revision(old, old.limit(0)).collect()],
                     [tuple(r) for r in old.collect()])[0]


def history_rows():
    """Made-up readings of two station-days and a rejected one, most sent again later."""
    return [
        (1, 1, "a", "2001-04-01", 5, 1, None, 20, None), (2, 1, "a", "2001-04-01", 6, 1, None, 20, "2001-04-02"),
        (3, 1, "a", "2001-04-01", 6, 1, -99.9, 999, "2001-04-03"), (4, 1, "a", "2001-04-01", 6, 1, None, None, "2001-04-04"),
        (5, 1, "a", "2001-04-01", -1, 1, None, 20, "2001-04-05"), (6, 1, "a", "2001-04-01", 6, 1, None, 20, "2001-04-06"),
        (7, 1, "a", "2001-04-01", 8, 1, None, 20, "2001-04-06"), (8, 1, "a", "2002-04-01", 3, None, None, None, "2002-04-02"),
        (9, 2, "b", "2001-04-01", 3, None, None, None, "2001-04-02"), (10, 1, "a", "2001-04-02", -1, None, None, None, None)]


def test_versions_give_the_table_known_at_any_moment(spark, workdir):
    cat = stations(spark, [(1, "a", None, None)])
    rows = history_rows()
    versions = [tuple(r) for r in curate.observation_versions(readings(spark, rows), cat).collect()]
    assert {(v[1].year, v[2] and v[2].day, v[3] and v[3].day, v[4]) for v in versions} == {
        (2001, None, 2, D(5)), (2001, 2, 3, D(6)), (2001, 3, 5, D(6)), (2001, 6, None, D(8)), (2002, 2, None, D(3))}

    # A history merged in small batches, one of them twice, gives the same versions.
    store = ObservationHistory(spark, workdir, cat, compact_after=3)
    for low in (6, 0, 3, 0, 9):
        store.merge(readings(spark, rows[low:low + 3]))
    assert same_rows([tuple(r) for r in store.versions().collect()], versions)[0]
    assert same_rows([tuple(r) for r in store.observations().collect()],
                     [(*v[:2], *v[4:]) for v in versions if v[3] is None])[0]

    for moment in ("1999-01-01", "2001-04-02", "2001-04-03", "2001-04-05", "2001-04-06", "2003-01-01"):
        now = ts(moment)
        known = [r for r in rows if r[8] is None or ts(r[8]) <= now]
        want = [tuple(r) for r in curate.curate_observations(readings(spark, known), cat).table.collect()]
        then = [(*v[:2], *v[4:]) for v in versions if (v[2] is None or v[2] <= now) and (v[3] is None or v[3] > now)]
        assert same_rows(then, want)[0]
        assert same_rows([tuple(r) for r in store.known_at(now).collect()], want)[0]
    trend = snow.station_trend(store.known_at(ts("2001-04-02")), cat).collect()
    assert [(r.yr, r.mean_swe) for r in trend] == [(2001, D(6))]
