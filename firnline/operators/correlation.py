"""The best correlated partners among many yearly series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Decimal places to which correlations are compared, so that rounding errors break no tie.
PLACES = 10


def _matrix(rows: pd.DataFrame, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, their standardised values by period (0 where missing), and where there is one."""
    keys, row = np.unique(rows["key"].to_numpy(), return_inverse=True)
    values, present = np.zeros((2, len(keys), len(periods)))
    column = np.searchsorted(periods, rows["period"].to_numpy())
    values[row, column], present[row, column] = rows["value"], 1
    n = present.sum(axis=1, keepdims=True)
    values = (values - values.sum(axis=1, keepdims=True) / n) * present
    spread = np.sqrt((values**2).sum(axis=1, keepdims=True) / n)
    return keys, values / np.where(spread > 0, spread, 1), present


def _correlations(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common periods and Pearson correlation of every row of x with every row of y; NaN where a side is constant."""
    n = has_x @ has_y.T
    sx, sy = x @ has_y.T, has_x @ y.T
    sxx, syy = n * (x**2 @ has_y.T), n * (has_x @ (y**2).T)
    vx, vy = sxx - sx**2, syy - sy**2
    varies = (vx > 1e-12 * sxx) & (vy > 1e-12 * syy)
    corr = (n * (x @ y.T) - sx * sy) / np.sqrt(np.where(varies, vx * vy, 1))
    return n, np.where(varies, np.clip(corr, -1, 1), np.nan)


def top_correlated(series: DataFrame, candidates: DataFrame, top_k: int, min_periods: int,
                   blocks: tuple[int, int] = (8, 32)) -> DataFrame:
    """For each series its ``top_k`` candidates with the greatest correlation over the periods that both have.

    Both tables are (key, period int, value double), without NULLs and with one value for
    each key and period.  Pairs with fewer than ``min_periods`` common periods, or with a
    side that is constant over them, are left out; equal correlations go by the smaller
    candidate.  Returns key, position, candidate, n_periods and corr.

    Every pair is compared, as in a blocked matrix product: keys are hashed into ``blocks``
    of series and candidates, and each pair of blocks is one group of work that returns
    only its best.  More blocks make the groups smaller.
    """
    def copies(rows: DataFrame, own: str, of: int, other: str, times: int) -> DataFrame:
        return rows.select("key", "period", "value", F.pmod(F.hash("key"), F.lit(of)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other))

    left = copies(series, "a", blocks[0], "b", blocks[1]).groupBy("a", "b")
    right = copies(candidates, "b", blocks[1], "a", blocks[0]).groupBy("a", "b")

    def best(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(mine) and len(theirs):
            periods = np.union1d(mine["period"], theirs["period"])
            keys, x, has_x = _matrix(mine, periods)
            others, y, has_y = _matrix(theirs, periods)
            for i, key in enumerate(keys):
                n, corr = _correlations(x[i:i + 1], has_x[i:i + 1], y, has_y)
                usable = np.flatnonzero((n[0] >= min_periods) & ~np.isnan(corr[0]))
                # Candidates are in order, and a stable sort leaves equals so.
                top = usable[np.argsort(-corr[0, usable].round(PLACES), kind="stable")][:top_k]
                found.append(pd.DataFrame({"key": key, "candidate": others[top], "n_periods": n[0, top].astype("int64"),
                                           "corr": corr[0, top]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["key", "candidate", "n_periods", "corr"])

    kinds = [df.schema["key"].dataType.simpleString() for df in (series, candidates)]
    pairs = left.cogroup(right).applyInPandas(
        best, f"key {kinds[0]}, candidate {kinds[1]}, n_periods long, corr double")
    place = Window.partitionBy("key").orderBy(F.round("corr", PLACES).desc(), "candidate")
    return pairs.withColumn("position", F.row_number().over(place)).filter(F.col("position") <= top_k).select(
        "key", "position", "candidate", "n_periods", "corr")
