import math
from decimal import Decimal as D

import numpy as np
from pyspark.sql import functions as F

from rows import d, flow, obs, stations

from firnline import schemas
from firnline.functions import classify_bins, classify_thresholds, exact_mean
from firnline.operators.trend import add_trend
from firnline.plans import flow as flow_plans, snow


def test_exact_mean_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", D("1.00")), ("a", D("1.01")), ("b", D("-1.00")), ("b", D("-1.01"))]
        + [("c", D("0.01"))] * 5000 + [("c", D("0.00"))] * 5001,
        "k string, v decimal(5,2)")
    got = {r.k: r.m for r in df.groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert got == {"a": D("1.01"), "b": D("-1.01"), "c": D("0.00")}


def test_trend_counts_rows_not_years(spark):
    df = spark.createDataFrame([(2000, D("10.00")), (2001, D("20.00")), (2015, D("60.00"))],
                               "yr int, mean_swe decimal(10,2)")
    rows = add_trend(df, [], "yr", "mean_swe").orderBy("yr").collect()
    assert [r.rolling_10yr_avg for r in rows] == [D("10.00"), D("15.00"), D("30.00")]
    assert [r.yoy_change for r in rows] == [None, D("10.00"), D("40.00")]
    eleven = spark.createDataFrame([(2000 + i, D(i + 1)) for i in range(11)],
                                   "yr int, mean_swe decimal(10,2)")
    last = add_trend(eleven, [], "yr", "mean_swe").orderBy(F.desc("yr")).first()
    assert last.rolling_10yr_avg == D("6.50")


def test_phase_classifiers(spark):
    df = spark.createDataFrame([(D(x),) if x is not None else (None,)
                                for x in ["-0.50", "-0.495", "0.495", "0.50", None]],
                               "v decimal(6,3)")
    rounded = F.round("v", 2)
    got = [(r.t, r.b) for r in df.select(classify_thresholds(rounded).alias("t"),
                                         classify_bins(F.col("v")).alias("b")).collect()]
    assert got == [("La Nina", "La Niña"), ("La Nina", "Neutral"), ("El Nino", "Neutral"),
                   ("El Nino", "Neutral"), ("Neutral", None)]


def test_peak_ties_take_earliest_date(spark):
    o = obs(spark, [(1, "2001-04-09", 30), (1, "2001-04-03", 30), (1, "2001-04-05", 10),
                    (1, "2001-04-06", None)])
    r = snow.station_annual_peak(o).first()
    assert (r.peak_swe, r.peak_date, r.n_values) == (D("30.00"), d("2001-04-03"), 3)


def test_negative_lag_is_kept(spark):
    o = obs(spark, [(1, "2001-12-31", 50), (1, "2001-03-01", 10)])
    fl = flow(spark, [("09", "G", "2001-06-01", 900), ("09", "G", "2001-07-01", 100)])
    r = flow_plans.snow_flow_peak_lag(o, fl).first()
    assert r.lag_days == -213 and r.peak_flow_date == d("2001-06-01")


def test_basin_decade_matrix(spark):
    cat = stations(spark, [(1, "Pine A", None, None), (2, "Pine B", None, None)])
    o = obs(spark, [(1, "1991-02-01", 10), (2, "1991-03-01", 30), (1, "1992-02-01", 20)])
    r = snow.basin_decade_matrix(o, cat).first()
    assert r.basin == "Pine" and r["1990s"] == 25.0 and r["1980s"] is None


def test_summer_window_is_inclusive(spark):
    fl = flow(spark, [("09", "G", day, 10) for day in
                      ["2001-05-31", "2001-06-01", "2001-08-31", "2001-09-01"]])
    r = flow_plans.gauge_summer_mean(fl).first()
    assert r.n_values == 2
    v = flow_plans.summer_flow_volume(fl).first()
    assert math.isclose(v.acre_ft, 20 * 86400 / 43560)


def test_regressions_match_numpy(spark):
    rng = np.random.default_rng(7)
    x1, x2 = rng.normal(size=40), rng.normal(size=40)
    y = 3 + 2 * x1 - 1.5 * x2 + rng.normal(scale=0.1, size=40)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)],
                               "x1 double, x2 double, y double")
    from firnline.operators.regression import simple_ols, two_regressor_ols
    r = df.agg(*two_regressor_ols("y", "x1", "x2")).first()
    coef, *_ = np.linalg.lstsq(np.c_[np.ones(40), x1, x2], y, rcond=None)
    assert np.allclose([r.intercept, r.coef_x1, r.coef_x2], coef)
    s = df.agg(*simple_ols("y", "x1")).first()
    slope, intercept = np.polyfit(x1, y, 1)
    assert np.allclose([s.slope, s.intercept, s.r2], [slope, intercept, np.corrcoef(x1, y)[0, 1] ** 2])
    constant = spark.createDataFrame([(1.0, 2.0, 3.0)] * 5, "x1 double, x2 double, y double")
    c = constant.agg(*simple_ols("y", "x1")).first()
    assert (c.n, c.slope, c.r2) == (5, None, None)


def forecast_inputs(spark, swe, w1, w2, flows):
    """Yearly values from 1981 on; there may be fewer summers than winters."""
    o = obs(spark, [(1, f"{1981 + i}-04-01", f"{s:.2f}") for i, s in enumerate(swe)])
    idx = spark.createDataFrame(
        [(1981 + i, 1, D(f"{a:.2f}"), D(f"{b:.2f}")) for i, (a, b) in enumerate(zip(w1, w2))],
        "year int, month int, oni decimal(5,2), pdo decimal(5,2)")
    return o, flow(spark, [("09", "G", f"{1981 + i}-07-01", f"{f:.2f}") for i, f in enumerate(flows)]), idx


def test_forecast_learns_from_earlier_years_and_reaches_the_coming_summer(spark):
    rng = np.random.default_rng(3)
    swe, w1, w2 = (np.round(v, 2) for v in (rng.uniform(5, 30, 20), rng.normal(size=20), rng.normal(size=20)))
    flows = np.round(100 + 20 * swe + 5 * w1 - 3 * w2 + rng.normal(scale=2, size=20), 2)[:19]
    got = flow_plans.summer_flow_forecast(*forecast_inputs(spark, swe, w1, w2, flows)).orderBy("year").collect()
    assert [r.year for r in got] == list(range(1981, 2001))
    assert [r.n_train for r in got] == list(range(20))
    assert got[0].forecast_cfs is None and got[-1].observed_cfs is None
    X = np.c_[np.ones(20), swe, w1, w2]
    for i in range(6, 20):
        coef, *_ = np.linalg.lstsq(X[:i], flows[:i], rcond=None)
        assert math.isclose(got[i].forecast_cfs, X[i] @ coef, rel_tol=1e-6)
    flows[12:] = 7
    changed = flow_plans.summer_flow_forecast(*forecast_inputs(spark, swe, w1, w2, flows)).orderBy("year").collect()
    assert [r.forecast_cfs for r in changed[:13]] == [r.forecast_cfs for r in got[:13]]


def test_forecast_skill(spark):
    swe = np.arange(16) * 1.5 % 11 + np.arange(16) / 10
    rising = flow_plans.summer_flow_forecast(*forecast_inputs(spark, swe, [0.5] * 16, [1] * 16, 3 + 2 * swe))
    [r] = flow_plans.forecast_skill(rising).collect()
    observed = np.round(3 + 2 * swe, 2)
    errors = [observed[:i].mean() - observed[i] for i in range(10, 16)]
    assert r.n_years == 6 and r.skill > 0.999
    assert math.isclose(r.mean_rmse_cfs, np.sqrt(np.mean(np.square(errors))))
    level = flow_plans.summer_flow_forecast(*forecast_inputs(spark, swe, [0.5] * 16, [1] * 16, [5] * 16))
    assert [r.skill for r in flow_plans.forecast_skill(level).collect()] == [None]
