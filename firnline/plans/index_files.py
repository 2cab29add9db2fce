"""Loading the published climate-index CSV files.

The El Nino file has a line for each overlapping three-month season (SEAS, YR, ANOM),
the other a line for each year with a column for each month (Year, Jan ... Dec).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline import schemas
from firnline.plans import curate
from firnline.sources.csv_files import read_text_columns

ONI_COLUMNS = {"seas": "SEAS", "yr": "YR", "anom": "ANOM"}
PDO_COLUMNS = {"year": "Year", **{month: month.title() for month in schemas.MONTH_COLUMNS}}


class ClimateIndices(NamedTuple):
    """The monthly table (year, month, oni, pdo), and the lines of each file that were rejected."""

    table: DataFrame
    oni_rejects: DataFrame
    pdo_rejects: DataFrame


def load_climate_indices(spark: SparkSession, oni_path: str, pdo_path: str) -> ClimateIndices:
    """Load both files into one table with a row for each month that either has.

    Columns are found by their exact names, in any order; others are ignored, and a
    missing one fails the load.  Values follow the rules of ``oni_normalize`` and ``pdo_normalize``.
    """
    def read(path: str, columns: dict[str, str]) -> DataFrame:
        return read_text_columns(spark, path, [*columns.values()]).toDF(*columns)

    oni = curate.oni_normalize(read(oni_path, ONI_COLUMNS).withColumn("total", F.lit(None).cast("string")))
    pdo = curate.pdo_normalize(read(pdo_path, PDO_COLUMNS))
    return ClimateIndices(curate.climate_indices_monthly(oni.table, pdo.table), oni.rejects.drop("total"), pdo.rejects)
