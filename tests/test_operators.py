import math
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from firnline.operators.approx import approx_distinct_per_group, group_quantiles, heavy_hitters
from firnline.operators.clipping import iterative_sigma_clip


def brute_force_clip(values):
    """Reference: repeated three-sigma clipping on exact rationals."""
    from fractions import Fraction
    kept = dict(values)
    removed = {}
    r = 1
    while True:
        xs = [Fraction(v) for v in kept.values()]
        n = len(xs)
        if n < 3:
            break
        mean = sum(xs) / n
        var = sum((x - mean) ** 2 for x in xs) / (n - 1)
        if var == 0:
            break
        out = [k for k, v in kept.items() if (Fraction(v) - mean) ** 2 > 9 * var]
        if not out:
            break
        for k in out:
            removed[k] = r
            del kept[k]
        r += 1
    return removed


def test_clipping_matches_brute_force(spark):
    rnd = random.Random(11)
    rows, expected = [], {}
    for g in range(6):
        vals = {i: D(f"{rnd.gauss(10, 2):.2f}") for i in range(60)}
        vals[60], vals[61], vals[62] = D("80.00"), D("40.00"), D("25.00")
        if g == 0:
            vals = {i: D("5.00") for i in range(10)}          # zero deviation: nothing removed
        for k, v in vals.items():
            rows.append((g, k, v))
        expected.update({(g, k): r for k, r in brute_force_clip(vals).items()})
    df = spark.createDataFrame(rows, "g int, k int, v decimal(5,2)")
    got = {(r.g, r.k): r.removed_round for r in iterative_sigma_clip(df, ["g"], ["k"], "v").collect()}
    assert got == expected and len(got) > 0


def test_quantiles_are_group_values_within_rank_error(spark):
    rnd = random.Random(5)
    rows = [(g, D(f"{rnd.uniform(0, 50):.2f}")) for g in range(3) for _ in range(50 + 40 * g)]
    df = spark.createDataFrame(rows, "g int, v decimal(5,2)")
    for r in group_quantiles(df, ["g"], "v").collect():
        vals = sorted(v for g, v in rows if g == r.g)
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_estimates_are_bounded(spark):
    rows = [(day, s) for day in range(20) for s in range(day * 3 + 1) for _ in range(2)]
    df = spark.createDataFrame(rows, "day int, s int")
    for r in approx_distinct_per_group(df, ["day"], "s").collect():
        exact = r.day * 3 + 1
        assert 1 <= r.est <= 2 * exact and abs(r.est - exact) <= max(1, 0.05 * exact)


def test_heavy_hitters_match_exact_counts(spark):
    rows = [(1,)] * 500 + [(k,) for k in range(2, 300) for _ in range(2)]
    df = spark.createDataFrame(rows, "s int")
    got = {r.s: r.est_rows for r in heavy_hitters(df, "s", phi=0.01).collect()}
    assert got == {1: 500}
    assert df.filter(F.col("s") == 1).count() == 500
