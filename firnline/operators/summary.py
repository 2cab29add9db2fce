"""Group statistics over yearly values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.functions import exact_mean, round_half_away


def group_summary(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "",
                  count_alias: str = "num_years") -> DataFrame:
    """Count, exact mean, min, max (rounded to 2) and sample deviation per group.

    The deviation is the sample one, NULL for a single value, rounded to two
    places as a DOUBLE.  Each input row weighs the same.
    """
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias(count_alias),
        exact_mean(v).alias(f"avg_{prefix}"),
        round_half_away(F.min(v), 2).cast("decimal(10,2)").alias(f"min_{prefix}"),
        round_half_away(F.max(v), 2).cast("decimal(10,2)").alias(f"max_{prefix}"),
        round_half_away(F.stddev_samp(v.cast("double")), 2).alias(f"stddev_{prefix}"),
    )
