"""Headed CSV folders of curated observations, and their typed bulk load.

Files are RFC 4180 style: a quote inside a quoted field is doubled, so
names holding commas or quotes read back unchanged by any CSV reader.
NULL is written as an empty field.  Spark writes one header line per part
file; readers skip the first line of each file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firnline import schemas
from firnline.session import new_work_dir

CSV_COLUMNS = ("station_id", "station_name", "date", *schemas.MEASURES)
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "emptyValue": '""', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

OBSERVATION_CSV_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(m, schemas.MEASURE) for m in schemas.MEASURES],
])


class MalformedInput(RuntimeError):
    """A bulk load found a field that does not convert to its column type."""


def observation_csv_rows(obs: DataFrame, names: DataFrame) -> DataFrame:
    """OBS with station names, formatted as the text the CSV carries."""
    joined = obs.join(names.select("station_id", "station_name"), "station_id", "inner")
    return joined.select(
        F.col("station_id").cast("string").alias("station_id"), "station_name",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        *[F.col(m).cast("string").alias(m) for m in schemas.MEASURES])


def write_observation_csv(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the formatted rows as a headed CSV folder; ``mode`` is overwrite or append."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    rows.select(*CSV_COLUMNS).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The CSV folder with every column as text (empty fields are NULL)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST")
            .csv(path))


def read_named_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV files with the columns of ``schema``, found by their names in the header.

    Names match in any case and order, and other columns are ignored.  A missing
    column fails at once; a file whose header differs from the first one's, or a
    value that does not convert to its declared type, fails the job.
    """
    header, rows = _below_header(spark, path, "FAILFAST")
    places = {name.strip().lower(): i for i, name in reversed([*enumerate(header)])}
    columns = _found(rows, places, [name.lower() for name in schema.fieldNames()], path)
    return rows.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, schema.fields)])


def read_text_columns(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """The columns ``names`` of headed CSV files as text, an empty field as NULL.

    Names must match exactly, in any order, and other columns are ignored.  A missing column fails
    at once, and a file whose header differs from the first one's fails the job.  Fields
    that a short line lacks are NULL.
    """
    header, rows = _below_header(spark, path, "PERMISSIVE")
    places = {name: i for i, name in reversed([*enumerate(header)])}
    return rows.select(*[c.alias(name) for c, name in zip(_found(rows, places, names, path), names)])


def _below_header(spark: SparkSession, path: str, mode: str) -> tuple[list[str], DataFrame]:
    """The first file's header and the lines of all files below their headers, as text by position."""
    lines = spark.read.options(**CSV_OPTIONS | {"header": "false", "emptyValue": "", "multiLine": "true"})
    first = lines.csv(path).first()
    if first is None:
        raise MalformedInput(f"{path}: no header")
    rows = lines.schema(T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(first))])).option(
        "mode", mode).csv(path)
    is_header = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(rows.columns, first)])
    same_names = F.array_sort(F.array(*rows.columns)) == F.array_sort(F.array(*map(F.lit, first)))
    other = F.raise_error(F.lit(f"{path}: a file has another header")).cast("boolean")
    return [name or "" for name in first], rows.filter(
        F.when(is_header, F.lit(False)).when(same_names, other).otherwise(F.lit(True)))


def _found(rows: DataFrame, places: dict[str, int], names: Sequence[str], path: str) -> list[Column]:
    if missing := [name for name in names if name not in places]:
        raise MalformedInput(f"{path}: no column {', '.join(missing)}")
    return [F.col(rows.columns[places[name]]) for name in names]


def load_observation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-load a headed observation CSV folder by column position; fail on any bad field.

    Columns bind by position to the declared types.  The text is parsed once, into a
    typed table under the checkpoint root.  Every column of every row is checked, and
    one field that does not convert fails the whole load before anything is returned.
    """
    values = {f.name: F.col(f.name).try_cast(f.dataType) for f in OBSERVATION_CSV_SCHEMA.fields}
    malformed = reduce(Column.__or__, [F.col(name).isNotNull() & value.isNull() for name, value in values.items()])
    rows = read_csv_text(spark, path).select(
        *[value.alias(name) for name, value in values.items()], malformed.alias("malformed"))
    table = f"{new_work_dir(spark, 'observation_csv_load')}/observations"
    rows.write.parquet(table)
    loaded = spark.read.schema(rows.schema).parquet(table)
    # The files' statistics say where this column is never true, so that no such part is read.
    if not loaded.filter("malformed").isEmpty():
        raise MalformedInput(f"{path}: a field does not convert to its column type")
    return loaded.drop("malformed")
