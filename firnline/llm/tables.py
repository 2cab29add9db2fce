"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: later steps reread the files instead of repeating the
    work, also after an executor is lost.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{job}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_stored_order(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of a table read from Parquet files, and each row's ``place`` there, from 0.

    Spark may read files in any order, but their names count the partitions
    that were written.  ``docs`` must have all rows of its files.
    """
    rows = docs.select(*columns, F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.row_index").alias("row_index"))
    part = F.regexp_extract("file_name", r"part-(\d+)", 1).try_cast("long")
    earlier = Window.orderBy(part, "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file_name").agg(F.count("*").alias("n")).select(
        "file_name", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(files), "file_name").select(
        *columns, (F.col("before") + F.col("row_index")).alias("place"))


def held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether crc32 of the id's decimal text falls in the held-out fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
