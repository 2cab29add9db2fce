"""Rolling means and year-over-year change over ordered yearly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnline.functions import round_half_away


def add_trend(df: DataFrame, keys: Sequence[str], order: str, value: str, rows: int = 10,
              scale: int = 2, mean_alias: str = "rolling_10yr_avg",
              change_alias: str = "yoy_change") -> DataFrame:
    """Add a trailing mean over ``rows`` rows and the change from the previous row.

    The frame counts rows, not years, so a gap in the years stretches it and
    the first rows average fewer values.  The change is NULL on each series'
    first row.  Both are rounded half away from zero to ``scale`` places and
    keep the value's decimal type.  An empty ``keys`` makes one series of the
    whole input; use that only on inputs bounded by the calendar (one row per
    year), since it places all rows in one partition.
    """
    dtype = df.schema[value].dataType
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    frame = w.rowsBetween(1 - rows, 0)
    v = F.col(value)
    rolling = round_half_away(F.sum(v).over(frame) / F.count(v).over(frame), scale)
    change = round_half_away(v - F.lag(v, 1).over(w), scale)
    return df.withColumns({mean_alias: rolling.cast(dtype), change_alias: change.cast(dtype)})
