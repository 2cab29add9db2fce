"""Partitioned Parquet tables: year-partitioned writes and key-based merges.

``write_by_year`` stores observations partitioned by calendar year with
dynamic partition overwrite: rewriting replaces only the years written.

``Staging`` replaces partitions of a stored table safely, and ``VersionedTable``
keeps a small table of which every change is a new version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.functions import calendar_year


def write_by_year(obs: DataFrame, path: str) -> None:
    """Write observations partitioned by year, replacing only the years present.

    The rebalance hint groups each year's rows into few tasks (one file per
    year and task instead of one per year and input task); adaptive
    execution still splits a year that is too large for one task.
    """
    (obs.withColumn("year", calendar_year(F.col("date"))).hint("rebalance", "year")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def _on_file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system for ``path``, as Spark's writers resolve it, and the path there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _on_file_system(spark, path)
    return files.exists(place)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    files, place = _on_file_system(spark, path)
    return [x.getPath().getName() for x in files.listStatus(place)] if files.exists(place) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    files, place = _on_file_system(spark, path)
    files.delete(place, True)


def replace_partitions(df: DataFrame, path: str, partitions: list[str], touched: DataFrame) -> None:
    """Write ``df`` over its partitions of a table; ``touched`` partitions without rows become empty."""
    spark = df.sparkSession
    emptied = touched.join(df.select(*partitions).distinct(), partitions, "left_anti").collect()
    (df.hint("rebalance", *partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))
    empty = spark.createDataFrame([], df.drop(*partitions).schema)
    for row in emptied:
        folder = "/".join([path, *[f"{p}={row[p]}" for p in partitions]])
        if path_exists(spark, folder):
            empty.write.mode("overwrite").parquet(folder)


class Staging:
    """Complete copies of changed partitions, each published before the next is made.

    A merge that stops while it publishes may leave the live table without some
    partition.  Its copy is then still here, and the next merge publishes it
    again before it reads the table.  A copy is removed once it is published;
    one that an earlier run left behind is marked instead.
    """

    def __init__(self, spark: SparkSession, root: str, publish: Callable[[DataFrame], None]):
        self.spark, self.root, self.publish = spark, root, publish

    def recover(self) -> None:
        """Publish what a stopped merge has left."""
        for name in list_folder(self.spark, self.root):
            files = list_folder(self.spark, f"{self.root}/{name}")
            if "_SUCCESS" in files and "_PUBLISHED" not in files:
                self.publish(self.spark.read.parquet(f"{self.root}/{name}"))
                system, marker = _on_file_system(self.spark, f"{self.root}/{name}/_PUBLISHED")
                system.create(marker).close()

    def write(self, df: DataFrame, partitions: list[str]) -> str:
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.hint("rebalance", *partitions).write.partitionBy(*partitions).parquet(path)
        return path

    def merge(self, df: DataFrame, partitions: list[str]) -> None:
        """Stage ``df``, publish it and remove the copy."""
        path = self.write(df, partitions)
        staged = self.spark.read.schema(df.schema).parquet(path)
        if not staged.isEmpty():
            self.publish(staged)
        remove_folder(self.spark, path)


class VersionedTable:
    """A small table of which every change writes a complete new version.

    The newest complete version counts, so a stop while one is written loses
    nothing, and applying the same rows again gives an equal table.  Versions
    that this object wrote are removed when two newer ones exist.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.written: list[int] = []

    def version(self) -> int | None:
        """Number of the newest complete version."""
        numbers = sorted((int(name[2:]) for name in list_folder(self.spark, self.path)
                          if name.startswith("v=")), reverse=True)
        return next((n for n in numbers if path_exists(self.spark, f"{self.path}/v={n}/_SUCCESS")), None)

    def read(self) -> DataFrame | None:
        newest = self.version()
        return None if newest is None else self.spark.read.parquet(f"{self.path}/v={newest}")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        number = 1 + (self.version() or 0)
        rows.write.mode("overwrite").parquet(f"{self.path}/v={number}")
        self.written.append(number)
        if len(self.written) > 2:
            remove_folder(self.spark, f"{self.path}/v={self.written.pop(0)}")

    def upsert(self, updates: DataFrame, keys: list[str]) -> None:
        """Replace or add the rows with the keys of ``updates``."""
        current = self.read()
        if current is not None:
            updates = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        self.replace(updates)
