"""Token-id files with Re-Pair compression and random access.

The files are Parquet tables of shards.  Documents stand in ascending doc_id
order; a row is one block of whole documents with its own grammar:

    shard, block     place of the block; blocks of a shard follow each other
    start            ids of the shard before this block
    doc_ids          the block's documents in order
    ends             int64 array: where each document's symbols end
    rules, widths    pairs of symbols and int64 expansion lengths
    symbols          uint16 array, or uint32 for a vocabulary that needs it
    vocabulary       ids below it stand for themselves

Spark writes them, so a task that is repeated after a lost executor leaves
nothing half-written behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.llm.grammar_codec import Grammar, compress, symbol_type
from firnline.llm.tables import read_table, stored
from firnline.llm.tokens import shared_encoder, tokenizer_path

END_ID = 0
BLOCK_BYTES = 1 << 22
ARRAYS = ("ends", "rules", "widths", "symbols")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about BLOCK_BYTES of text, and at least one row."""
    sizes = np.cumsum(np.diff(np.frombuffer(
        batch.column(1).cast(pa.large_string()).buffers()[1], np.int64)[:batch.num_rows + 1]))
    low = 0
    while low < batch.num_rows:
        done = int(sizes[low - 1]) if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES, "right")))
        yield batch.slice(low, high - low)
        low = high


def token_shards(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and compress them into blocks, in doc_id order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = shared_encoder(tokenizer), TaskContext.get().partitionId()
        block = start = 0
        for part in (part for batch in batches for part in _slices(batch)):
            ids, rows = encoder.encode(part.column(1))
            ids = np.insert(ids, rows[1:], END_ID)
            found = compress(ids, rows[1:] + np.arange(1, len(rows)), len(encoder.widths))
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "start": start, "n_tokens": len(ids),
                "doc_ids": part.column(0).to_pylist(), "vocabulary": found.first_rule,
                **{name: getattr(found, name).tobytes() for name in ARRAYS}}], schema)
            block, start = block + 1, start + len(ids)

    kind = docs.select("doc_id").schema["doc_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("doc_ids", pa.list_(to_arrow_type(kind))),
                        ("vocabulary", pa.int32()), *((name, pa.binary()) for name in ARRAYS)])
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(write, "shard int, block int, start long, n_tokens long, "
                               f"doc_ids array<{kind.simpleString()}>, vocabulary int, "
                               + ", ".join(f"{name} binary" for name in ARRAYS)))


def grammar_of(row: dict) -> Grammar:
    """The grammar in a row of a shard table."""
    symbol = symbol_type(row["vocabulary"])
    kinds = {"ends": np.int64, "rules": symbol, "widths": np.int64, "symbols": symbol}
    arrays = {name: np.frombuffer(row[name], kinds[name]) for name in ARRAYS}
    return Grammar(row["vocabulary"], arrays.pop("rules").reshape(-1, 2), **arrays)


def read_shards(shards: DataFrame) -> DataFrame:
    """Decode a shard table: doc_id, start (ids of all documents before), n_tokens, ids_crc32."""
    totals = shards.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows)
                    for row in batch.slice(i, 1).to_pylist()):
            found = grammar_of(row)
            ids = found.expand(found.symbols).astype("<u4")
            widths = np.append(0, np.cumsum(found.symbol_widths(found.symbols)))
            ends = widths[found.ends].tolist()
            starts = [0, *ends[:-1]]
            first = row["before"] + row["start"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], kind), pa.array([first + a for a in starts], pa.int64()),
                 pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    from pyspark.sql.pandas.types import to_arrow_type

    element = shards.schema["doc_ids"].dataType.elementType
    kind = to_arrow_type(element)
    return shards.join(F.broadcast(placed), "shard").mapInArrow(
        read, f"doc_id {element.simpleString()}, start long, n_tokens long, ids_crc32 long")


def token_file_index(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token shards, read them back and list the documents.

    Null text is empty text: its document is the end id alone.  Repeated rows
    are written as often as they stand in ``docs``, null doc_ids first; other
    columns are ignored.
    """
    return read_shards(stored(token_shards(docs, tokenizer or tokenizer_path()), "token_shards"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the ``documents`` table, as read back."""
    return token_file_index(read_table(spark, data_dir, "documents"))
