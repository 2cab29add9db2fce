"""Column expressions shared by the jobs; all built-in Spark functions."""

from firnline.functions.climate import (
    SEASON_CODES, classify_bins, classify_thresholds, season_to_month,
)
from firnline.functions.dates import (
    calendar_year, days_in_year, epoch_day, is_month_day, is_summer, on_month_day, strict_iso_date,
)
from firnline.functions.numeric import (
    as_double_mean, decade_label, exact_mean, round_half_away, strict_decimal,
)
from firnline.functions.text import first_word, strip_ws

__all__ = [
    "SEASON_CODES", "as_double_mean", "calendar_year", "classify_bins", "classify_thresholds",
    "days_in_year", "decade_label", "epoch_day", "exact_mean", "first_word", "is_month_day",
    "is_summer", "on_month_day", "round_half_away", "season_to_month", "strict_decimal", "strict_iso_date",
    "strip_ws",
]
