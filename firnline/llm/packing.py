"""Packing token pieces into training sequences by linear grouping.

Documents are tokenised and cut on the executors.  Only the number of pieces
of each length, at most one row per possible length, goes to the driver, which
plans there how many sequences hold which lengths (``packing_plan``).  Every
piece then finds its place from its length and its number among the pieces of
that length.

Documents in a given order are packed in stretches, so that sequences follow
that order.  Each stretch is planned by the task that has it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.llm.packing_plan import packing_plan
from firnline.llm.tables import read_table, stored
from firnline.llm.tokens import TextEncoder, tokenizer_path

END_ID = 2
#: Documents that are packed together where sequences keep their order.
STRETCH = 4096
PIECES = ("piece int, start long, length long, ids_crc32 long, task int, number long")


def _cut(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For documents of these lengths: row, piece, start and length of every piece."""
    pieces = -(-lengths // size)
    row = np.repeat(np.arange(len(lengths)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = lengths - (pieces - 1) * size
    start = np.where(piece == 0, 0, first[row] + (piece - 1) * size)
    return row, piece, start, np.where(piece == 0, first[row], size)


def _numbers(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number each piece among those of its length, going on from ``seen``."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=len(seen))
    numbers = np.empty(len(lengths), np.int64)
    numbers[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
    numbers += seen[lengths]
    seen += counts
    return numbers


def token_pieces(docs: DataFrame, size: int, tokenizer: str) -> DataFrame:
    """One row for each piece of at most ``size`` tokens, numbered by length within its task.

    Columns other than text stay.
    """
    kept = docs.select("text", *[c for c in docs.columns if c != "text"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = TextEncoder(tokenizer), np.zeros(size + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            ids, rows = encoder.encode(batch.column(0))
            ids = np.insert(ids, rows[1:], END_ID).astype("<u4")
            rows = rows + np.arange(len(rows))
            row, piece, start, length = _cut(np.diff(rows), size)
            low = rows[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(low.tolist(), (low + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(row)) for c in batch.columns[1:]), pa.array(piece, pa.int32()),
                 pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                 pa.array(np.full(len(row), task, np.int32)), pa.array(_numbers(length, seen))],
                [*batch.schema.names[1:], "piece", "start", "length", "ids_crc32", "task", "number"])

    columns = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in kept.schema.fields[1:])
    return kept.mapInArrow(pieces, columns + PIECES)


def _find(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and numbers."""
    run = plan[np.searchsorted(plan[:, 0] << 48 | plan[:, 1], length << 48 | rank, "right") - 1]
    return run[:, 2] + rank - run[:, 1], run[:, 3]


def pack_documents(docs: DataFrame, size: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into few sequences of at most ``size`` tokens.

    A document is its token ids and an end id; null text is empty text.  Only
    documents longer than ``size`` are cut, and then only their first piece is
    shorter.  Returns one row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and the offset there.  Repeated rows are packed as
    often as they stand in ``docs``; other columns are ignored.
    """
    pieces = stored(token_pieces(docs.select("doc_id", "text"), size, tokenizer or tokenizer_path()), "token_pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = packing_plan(counts)

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = _find(plan, length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(offsets, ["length", "task"]).withColumn(
        "place", place("length", F.col("before") + F.col("number")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         "place.sequence_id", "place.offset")


def pack_in_order(docs: DataFrame, place: str, size: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Pack ``docs`` as ``pack_documents`` does, in sequences that follow their order.

    The column ``place`` numbers the documents from 0.  Each stretch of STRETCH
    documents is packed for itself, and sequence_id rises from stretch to stretch,
    within one by the first document of a sequence.
    """
    ordered = docs.select("doc_id", "text", F.col(place).cast("long").alias("doc_place"))
    pieces = token_pieces(ordered, size, tokenizer or tokenizer_path()).drop("task", "number").withColumn(
        "stretch", F.floor(F.col("doc_place") / STRETCH))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "ascending"), ("doc_place", "ascending"), ("piece", "ascending")])
        length, places = table["length"].to_numpy(), table["doc_place"].to_numpy()
        plan = packing_plan(np.bincount(length, minlength=size + 1), groups=64)
        sequence, offset = _find(plan, length, np.arange(len(length)) - np.searchsorted(length, length))
        first = np.full(sequence.max() + 1, places.max())
        np.minimum.at(first, sequence, places)
        number = np.empty(len(first), np.int64)
        number[np.argsort(first, kind="stable")] = np.arange(len(first))
        return table.drop_columns("doc_place").append_column("number", pa.array(number[sequence])).append_column(
            "offset", pa.array(offset))

    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = stored(pieces.groupBy("stretch").applyInArrow(
        pack, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, stretch long, "
              "number long, offset long"), "packed_stretches")
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = packed.groupBy("stretch").agg((F.max("number") + 1).alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return packed.join(before, "stretch").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("before") + F.col("number")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
