"""Correlation and least-squares fits as Spark aggregate expressions.

Fits are computed from population (co)variances, which Spark aggregates
with a numerically stable merge, so any number of partitions combine into
one small result row per group.  Every division is guarded: a degenerate
group (too few rows, a constant side, collinear regressors) yields NULL
rather than an error or NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _both(x: str, y: str) -> Column:
    return F.col(x).isNotNull() & F.col(y).isNotNull()


def _varies(c: Column) -> Column:
    return F.min(c) < F.max(c)


def pearson(x: str, y: str, min_n: int = 3) -> tuple[Column, Column]:
    """(pair count, Pearson correlation) over rows where both are present.

    The correlation is NULL below ``min_n`` pairs or when either side is
    constant over the pairs.
    """
    pair = _both(x, y)
    xp, yp = F.when(pair, F.col(x)), F.when(pair, F.col(y))
    n = F.count(xp)
    ok = (n >= min_n) & _varies(xp) & _varies(yp)
    corr = F.covar_pop(xp, yp) / F.sqrt(F.var_pop(xp) * F.var_pop(yp))
    return n, F.when(ok, corr)


def simple_ols(y: str, x: str, min_n: int = 2) -> list[Column]:
    """n, slope, intercept and r2 of ``y = intercept + slope * x`` over complete pairs.

    slope, intercept and r2 are NULL below ``min_n`` pairs or for a constant
    ``x``; r2 is also NULL for a constant ``y``.
    """
    pair = _both(x, y)
    xp, yp = F.when(pair, F.col(x)), F.when(pair, F.col(y))
    n = F.count(xp)
    fit_ok = (n >= min_n) & _varies(xp)
    slope = F.covar_pop(xp, yp) / F.var_pop(xp)
    intercept = F.avg(yp) - slope * F.avg(xp)
    r2 = F.pow(F.covar_pop(xp, yp), 2) / (F.var_pop(xp) * F.var_pop(yp))
    return [n.alias("n"), F.when(fit_ok, slope).alias("slope"),
            F.when(fit_ok, intercept).alias("intercept"),
            F.when(fit_ok & _varies(yp), r2).alias("r2")]


def two_regressor_ols(y: str, x1: str, x2: str, min_n: int = 3,
                      tolerance: float = 1e-12) -> list[Column]:
    """n, intercept, coef_x1, coef_x2 and r2 of ``y = a + b1 x1 + b2 x2`` (rows must be complete).

    The fit is declared not unique when the regressors' covariance matrix is
    singular relative to ``tolerance``; then all but n are NULL.
    """
    s11, s22 = F.var_pop(x1), F.var_pop(x2)
    s12 = F.covar_pop(x1, x2)
    s1y, s2y, syy = F.covar_pop(x1, y), F.covar_pop(x2, y), F.var_pop(y)
    det = s11 * s22 - s12 * s12
    b1 = (s1y * s22 - s2y * s12) / det
    b2 = (s2y * s11 - s1y * s12) / det
    ok = (F.count(F.lit(1)) >= min_n) & (det > F.lit(tolerance) * s11 * s22) & (s11 > 0) & (s22 > 0)
    intercept = F.avg(y) - b1 * F.avg(x1) - b2 * F.avg(x2)
    r2 = (b1 * s1y + b2 * s2y) / syy
    return [F.count(F.lit(1)).alias("n"), F.when(ok, intercept).alias("intercept"),
            F.when(ok, b1).alias("coef_x1"), F.when(ok, b2).alias("coef_x2"),
            F.when(ok & (syy > 0), r2).alias("r2")]


# Moment sums for fits that must be re-solved per row (leave-one-out).

def moment_names(xs: Sequence[str], y: str) -> list[str]:
    names = ["n", f"s_{y}", f"s_{y}{y}"]
    for i, a in enumerate(xs):
        names += [f"s_{a}", f"s_{a}{y}"]
        names += [f"s_{a}{b}" for b in xs[i:]]
    return names


def moment_terms(xs: Sequence[str], y: str) -> dict[str, Column]:
    """Per-row contributions whose sums are the moments of the fit."""
    terms = {"n": F.lit(1.0), f"s_{y}": F.col(y), f"s_{y}{y}": F.col(y) * F.col(y)}
    for i, a in enumerate(xs):
        terms[f"s_{a}"] = F.col(a)
        terms[f"s_{a}{y}"] = F.col(a) * F.col(y)
        for b in xs[i:]:
            terms[f"s_{a}{b}"] = F.col(a) * F.col(b)
    return terms


def _det(m: list[list[Column]]) -> Column:
    if len(m) == 1:
        return m[0][0]
    if len(m) == 2:
        return m[0][0] * m[1][1] - m[0][1] * m[1][0]
    total = None
    for j in range(len(m)):
        minor = [row[:j] + row[j + 1:] for row in m[1:]]
        term = m[0][j] * _det(minor)
        total = term if total is None else (total - term if j % 2 else total + term)
    return total


def solve_from_moments(moment: dict[str, Column], xs: Sequence[str], y: str,
                       tolerance: float = 1e-9) -> tuple[list[Column], Column, Column]:
    """Coefficients and intercept of the OLS fit given moment-sum columns (Cramer's rule).

    Returns (coefficients, intercept, ok) where ``ok`` is false for a
    singular system, a constant regressor or fewer rows than parameters + 1.
    """
    n = moment["n"]

    def cov(a: str, b: str) -> Column:
        key = f"s_{a}{b}" if f"s_{a}{b}" in moment else f"s_{b}{a}"
        return moment[key] - moment[f"s_{a}"] * moment[f"s_{b}"] / n

    k = len(xs)
    c = [[cov(a, b) for b in xs] for a in xs]
    rhs = [moment[f"s_{a}{y}"] - moment[f"s_{a}"] * moment[f"s_{y}"] / n for a in xs]
    det = _det(c)
    scale = None
    for i in range(k):
        scale = c[i][i] if scale is None else scale * c[i][i]
    coefs = []
    for j in range(k):
        mj = [[rhs[i] if col == j else c[i][col] for col in range(k)] for i in range(k)]
        coefs.append(_det(mj) / det)
    intercept = moment[f"s_{y}"] / n
    for j, a in enumerate(xs):
        intercept = intercept - coefs[j] * moment[f"s_{a}"] / n
    ok = (n >= k + 2) & (F.abs(det) > F.lit(tolerance) * F.abs(scale))
    # The variance of a constant is rounding noise, tiny next to its sum of squares.
    for i, a in enumerate(xs):
        ok = ok & (c[i][i] > F.lit(tolerance) * moment[f"s_{a}{a}"])
    return coefs, intercept, ok
