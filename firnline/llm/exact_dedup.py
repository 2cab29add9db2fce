"""Exact duplicate removal by content-defined chunk recipes.

Every text is cut into chunks where a rolling hash of its last 32 bytes
matches a pattern, so equal passages give equal chunks wherever they stand.
Chunks are deduplicated first: their content crosses the network once per
task that holds it, and each chunk gets an identifier that has been verified
to stand for one content only.  A document is then only its recipe, the
ordered list of chunk identifiers, and equal recipes mean equal texts.  Long
documents never move again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.llm.tables import free_name, read_table, stored
from firnline.llm.text_arrays import SEGMENT, byte_codes, text_bytes

MIN_CHUNK, MEAN_BITS, MAX_CHUNK = 512, 11, 16384


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """Per row the end positions of its chunks; an empty row has none.

    A chunk has MIN_CHUNK to MAX_CHUNK bytes (the last one may be shorter),
    about MIN_CHUNK + 2**MEAN_BITS on average.
    """
    codes = byte_codes().astype(np.uint32)
    marks = []
    for low in range(0, len(data), SEGMENT):
        begin = max(0, low - 31)
        rolling = codes[data[begin:low + SEGMENT]]
        for shift in (1, 2, 4, 8, 16):
            rolling[shift:] += rolling[:-shift] << np.uint32(shift)
        hits = np.flatnonzero(rolling >> np.uint32(32 - MEAN_BITS) == 0) + begin + 1
        marks.append(hits[hits > low])
    marks = np.concatenate(marks).tolist() if marks else []
    rows, k = [], 0
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        ends, last = [], start
        while last < end:
            while k < len(marks) and marks[k] < last + MIN_CHUNK:
                k += 1
            cut = marks[k] if k < len(marks) else end
            last = min(cut, end, last + MAX_CHUNK)
            ends.append(last)
        rows.append(ends)
    return rows


def _fingerprints(data: np.ndarray, start: int, ends: list[int], size: int) -> list[bytes]:
    view, out = memoryview(data), []
    for end in ends:
        out.append(xxhash.xxh3_128_digest(view[start:end])[:size])
        start = end
    return out


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        data = np.ascontiguousarray(data)
        rows = chunk_ends(data, offsets)
        marks = [f for start, ends in zip(offsets.tolist(), rows)
                 for f in _fingerprints(data, start, ends, size)]
        ends = np.array([0, *(e for row in rows for e in row)], np.int32)
        content = pa.Array.from_buffers(pa.binary(), len(marks),
                                        [None, pa.py_buffer(ends), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([pa.array(marks, pa.binary()), content],
                                         ["fingerprint", "chunk"])


def _recipes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        data = np.ascontiguousarray(data)
        recipes = [b"".join(_fingerprints(data, start, ends, size))
                   for start, ends in zip(offsets.tolist(), chunk_ends(data, offsets))]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(recipes, pa.binary())],
                                         [*batch.schema.names[1:], "recipe"])


def _number_variants(texts: DataFrame, chunks: DataFrame, shared: DataFrame,
                     size: int) -> DataFrame:
    """For texts with a fingerprint that several contents share: which content it is, in order."""
    variants = chunks.join(shared, "fingerprint").withColumn(
        "variant", F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, sha in zip(batch.column(0), batch.column(1)):
                data, offsets = text_bytes(pa.array([text.as_py()], pa.string()))
                ends = chunk_ends(data, offsets)[0]
                pieces = [data[a:b].tobytes() for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([sha.as_py()] * len(ends), pa.string()),
                     pa.array(range(len(ends)), pa.int32()),
                     pa.array(_fingerprints(data, 0, ends, size), pa.binary()),
                     pa.array(pieces, pa.binary())],
                    ["text_sha256", "position", "fingerprint", "chunk"])

    found = texts.select("text", "text_sha256").mapInArrow(
        occurrences, "text_sha256 string, position int, fingerprint binary, chunk binary")
    return (found.join(variants, ["fingerprint", "chunk"])
            .groupBy("text_sha256")
            .agg(F.to_json(F.sort_array(F.collect_set(F.struct("position", "variant"))))
                 .alias("variants")))


def exact_duplicates(docs: DataFrame, fingerprint_bytes: int = 16) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal, byte for byte.

    Returns one row per input row: doc_id, keep_id (largest doc_id of the
    group), group_size, kept, text_sha256.  Null text counts as empty text.
    Of rows that repeat both the text and the doc_id that stays, one is kept.
    A null doc_id is the smallest.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), "doc_id",
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    recipes = stored(
        texts.mapInArrow(partial(_recipes, size=fingerprint_bytes),
                         f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                         "text_sha256 string, recipe binary")
        .withColumn("row_id", F.monotonically_increasing_id()), "chunk_recipes")

    chunks = texts.select("text").mapInArrow(
        partial(_chunks, size=fingerprint_bytes), "fingerprint binary, chunk binary").distinct()
    shared = stored(chunks.groupBy("fingerprint").count().filter("count > 1").select("fingerprint"),
                    "shared_fingerprints")
    recipes = recipes.withColumn("variants", F.lit(""))
    if not shared.isEmpty():
        recipes = recipes.drop("variants").join(
            _number_variants(texts, chunks, shared, fingerprint_bytes), "text_sha256", "left"
        ).fillna("", ["variants"])

    recipes = recipes.withColumn("recipe_hash", F.xxhash64("recipe"))
    repeated = recipes.groupBy("recipe", "variants").agg(
        F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count("*").alias("n"),
    ).filter("n > 1").withColumn("recipe_hash", F.xxhash64("recipe"))
    joined = recipes.join(repeated, ["recipe_hash", "recipe", "variants"], "left")
    return joined.select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
        (F.col("n").isNull() | (F.col("keep.row_id") == F.col("row_id"))).alias("kept"),
        "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns.

    Rows that repeat a kept doc_id and its text leave one row; which one is
    not defined if their other columns differ.
    """
    keys = exact_duplicates(docs).groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("kept"), F.count("*").alias("copies")).filter("kept")
    keys = stored(keys.withColumnRenamed("doc_id", "kept_id"), "kept_documents")

    def matching(some: DataFrame) -> DataFrame:
        same = docs.doc_id.eqNullSafe(some.kept_id) & (
            F.sha2(F.coalesce(docs.text, F.lit("")), 256) == some.text_sha256)
        return docs.join(some, same, "left_semi")

    once, often = keys.filter("copies = 1"), keys.filter("copies > 1")
    if often.isEmpty():
        return matching(once)
    whole = free_name(docs, "whole_text")
    repeated = matching(often).withColumn(whole, F.coalesce("text", F.lit("")))
    return matching(once).unionByName(repeated.dropDuplicates(["doc_id", whole]).drop(whole))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of the ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
