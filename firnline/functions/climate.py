"""Season codes and El Nino / La Nina phase classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Overlapping three-month season codes of the seasonal index, in calendar
# order; a season's month is its middle month (DJF -> January ... NDJ -> December).
SEASON_CODES = ("DJF", "JFM", "FMA", "MAM", "AMJ", "MJJ",
                "JJA", "JAS", "ASO", "SON", "OND", "NDJ")

# Labels of the threshold classifier used by the phase summaries.
EL_NINO, LA_NINA, NEUTRAL = "El Nino", "La Nina", "Neutral"

# Labels of the right-closed bins used by the charting series: (-99, -0.5],
# (-0.5, 0.5], (0.5, 99].
BIN_EDGES = (-99.0, -0.5, 0.5, 99.0)
BIN_LABELS = ("La Niña", "Neutral", "El Niño")


def season_to_month(seas: Column) -> Column:
    """Month 1..12 of an exact season code; NULL for anything else (case-sensitive)."""
    pairs = []
    for i, code in enumerate(SEASON_CODES, start=1):
        pairs += [F.lit(code), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), seas)


def classify_thresholds(value: Column, low: float = -0.5, high: float = 0.5) -> Column:
    """'El Nino' at or above ``high``, 'La Nina' at or below ``low``, else (NULL too) 'Neutral'."""
    return (F.when(value >= F.lit(high), F.lit(EL_NINO))
            .when(value <= F.lit(low), F.lit(LA_NINA))
            .otherwise(F.lit(NEUTRAL)))


def classify_bins(value: Column, edges=BIN_EDGES, labels=BIN_LABELS) -> Column:
    """Right-closed bins: a value in (edges[i], edges[i+1]] gets labels[i]; else NULL."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (value > F.lit(lo)) & (value <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
