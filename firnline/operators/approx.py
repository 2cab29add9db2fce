"""Approximate statistics with stated error bounds.

Each is one grouped aggregation with mergeable partial states (quantile
summaries, HyperLogLog++ registers, counts), so work is combined on the map
side and only small states cross the network.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    quantiles: Sequence[float] = (0.5, 0.9), rank_error: float = 0.01,
                    aliases: Sequence[str] = ("p50", "p90")) -> DataFrame:
    """Exact count and approximate quantiles per group.

    Spark's quantile summary guarantees a rank error of at most
    ``n / accuracy``; accuracy is set ten times finer than ``rank_error`` so
    the bound holds with margin, and small groups come out exact.
    Each returned quantile is a value of the group.
    """
    accuracy = int(math.ceil(10 / rank_error))
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"), q.alias("__q"))
    return out.select(*keys, "n", *[F.col("__q")[i].alias(a) for i, a in enumerate(aliases)])


def approx_distinct_per_group(df: DataFrame, keys: Sequence[str], value: str,
                              rsd: float = 0.0175, alias: str = "est") -> DataFrame:
    """HyperLogLog++ distinct count per group, clamped to [1, rows of the group].

    With ``rsd`` = 0.0175 the relative standard error is 1.75%, well inside a 5%
    tolerance; the clamp keeps an estimate from being 0 or exceeding the rows.
    """
    return df.groupBy(*keys).agg(
        F.least(F.greatest(F.approx_count_distinct(value, rsd), F.lit(1)),
                F.count(F.lit(1))).cast("long").alias(alias))


def heavy_hitters(df: DataFrame, key: str, phi: float = 0.01, alias: str = "est_rows") -> DataFrame:
    """Keys holding more than ``phi`` of all rows, with their row counts.

    Per-key counts are a partially aggregated group-by, so each map task
    ships one count per key it saw.  The total row count is a scalar
    subquery (its own one-row aggregate), compared inside the filter with no
    join.  Counts are exact, so no key above ``phi * N`` is missed and none
    below is returned.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
            .filter(F.col(alias) > F.lit(phi) * total))
