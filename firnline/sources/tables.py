"""Readers for the raw input tables.

Each table is a Parquet file or folder named after the table under one data
folder.  Readers select explicit columns so Spark prunes the scan; filters
written later by the jobs are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared column order and types.

    Columns already stored with the declared type are passed through, so the
    projection adds nothing to the plan; others are cast.
    """
    schema = schemas.RAW_TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    stored = {f.name: f.dataType for f in df.schema.fields}
    if [f.name for f in df.schema.fields] == schema.fieldNames() and all(
            stored[f.name] == f.dataType for f in schema.fields):
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """Lazy access to the raw tables of one data folder; each is read once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.RAW_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]


def table_glob(data_dir: str, name: str) -> str:
    """The table's path as a file pattern, for streaming file sources.

    A streaming file source needs a folder or a pattern; the one-choice
    alternation ``{name}`` turns the path into a pattern that matches the
    table whether it is stored as a single file or as a folder.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"
