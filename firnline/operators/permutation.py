"""Permutation test for the difference of two means."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: All deals are tried up to this number; beyond it, so many random ones are, with a standard error below 0.0023.
DEALS = 50_000


def array_mean(name: str) -> Column:
    """Mean of an array of doubles, NULL if it is empty."""
    total = F.aggregate(name, F.lit(0.0), lambda a, b: a + b)
    return F.when(F.size(name) > 0, total / F.size(name))


@lru_cache(maxsize=32)
def _deals(n: int, first: int) -> np.ndarray:
    """Ways to choose ``first`` of ``n`` places, one row of 0 and 1 each."""
    if comb(n, first) <= DEALS:
        chosen = np.array(list(combinations(range(n), first)))
    else:
        chosen = np.argsort(np.random.default_rng(n).random((DEALS, n)), axis=1)[:, :first]
    deals = np.zeros((len(chosen), n))
    np.put_along_axis(deals, chosen, 1, axis=1)
    return deals


def p_value(first: np.ndarray, second: np.ndarray) -> float | None:
    """Share of deals of all values to both groups whose means differ at least as much, ties included."""
    if not len(first) or not len(second):
        return None
    values = np.concatenate([first, second])
    values = values - values.mean()
    # With the overall mean at 0, the difference of means is in proportion to the first group's sum.
    sums = np.abs(_deals(len(values), len(first)) @ values)
    return float(np.mean(sums >= abs(values[:len(first)].sum()) - 1e-9 * np.abs(values).sum()))


def permutation_p_value():
    """``p_value`` as a column function of two arrays of doubles; their lengths are to be bounded."""
    @F.pandas_udf("double")
    def test(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([p_value(a, b) for a, b in zip(first, second)], dtype="float64")

    return test
