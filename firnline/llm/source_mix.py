"""Interleaving sources in target proportions by Pfair scheduling.

Time runs in slots, one block of documents each.  A source with share w may
start its block i at slot floor(i / w) and must have placed it by slot
ceil((i + 1) / w).  In each slot the released block with the earliest deadline
goes next, so every source stays less than one block from its exact share at
every moment.  The shares are exact fractions and the schedule covers the whole
run.  It is worked out on the driver, from the number of documents alone, with
one step and eight bytes for each block.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.llm.tables import read_table


def earliest_deadline_first(weights: Sequence[float], blocks: Sequence[int]) -> list[np.ndarray]:
    """For each source, with its weight and number of blocks, the slots of its blocks."""
    if not all(w > 0 for w in weights):
        raise ValueError("weights must be positive")
    total = sum(map(Fraction, weights))
    turns = [(total / Fraction(w)).as_integer_ratio() for w in weights]
    slots = [np.empty(n, np.int64) for n in blocks]
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]
    released: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, block = heappop(waiting)
            long, parts = turns[i]
            heappush(released, (-(-(block + 1) * long // parts), i, block))
        _, i, block = heappop(released)
        slots[i][block] = slot
        slot += 1
        if block + 1 < blocks[i]:
            long, parts = turns[i]
            heappush(waiting, ((block + 1) * long // parts, i, block + 1))
    return slots


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = 16,
                smoothing: float = 0.5) -> DataFrame:
    """Give all ``docs`` (doc_id, source) a place in the mixture.

    ``weights`` (source, weight), all positive, sets the target proportions of documents.
    Without it, or for a source that it lacks, the weight is the source's
    number of documents to the power ``smoothing``.  Within a source documents
    come in an order shuffled by a hash of their id.  No document is left out
    or repeated: when a source is used up its slots stay empty and the others
    keep their proportions.  A null source counts as the empty name.

    Adds block (of the source) and slot (of the mixture); a reader takes rows
    by slot.  Columns that have these two names are replaced, and all others stay.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("block", "slot")]
    names = docs.select(F.struct(*kept).alias("row"), "doc_id", F.coalesce("source", F.lit("")).alias("source_name"),
                        F.xxhash64("doc_id").alias("shuffle"))
    names = names.withColumn("bucket", F.shiftrightunsigned("shuffle", 56))
    counts: dict[str, list[tuple[int, int]]] = {}
    for name, bucket, n in sorted(names.groupBy("source_name", "bucket").count().collect()):
        counts.setdefault(name, []).append((bucket, n))
    sizes = {name: sum(n for _, n in buckets) for name, buckets in counts.items()}
    wanted = {name or "": weight for name, weight in weights.select("source", "weight").collect()
              if weight is not None} if weights is not None else {}
    schedule = earliest_deadline_first([wanted.get(name, n ** smoothing) for name, n in sizes.items()],
                                       [-(-n // block_rows) for n in sizes.values()])

    # A bucket holds consecutive documents of its source, hence consecutive blocks.
    rows, parts = [], [np.zeros(0, np.int64)]
    for (name, buckets), slots in zip(counts.items(), schedule):
        before = 0
        for bucket, n in buckets:
            rows.append((name, bucket, before))
            parts.append(slots[before // block_rows:(before + n - 1) // block_rows + 1])
            before += n
    columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()),
                                              (pa.string(), pa.int64(), pa.int64()))]
    ends = pa.array(np.cumsum([len(p) for p in parts]), pa.int32())
    plan = docs.sparkSession.createDataFrame(pa.table(
        [*columns, pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts)))],
        ["source_name", "bucket", "before", "slots"]))

    place = Window.partitionBy("source_name", "bucket").orderBy("shuffle", "doc_id")
    block = F.floor((F.col("before") + F.col("number") - 1) / block_rows)
    first = F.floor(F.col("before") / block_rows)
    return (names.withColumn("number", F.row_number().over(place))
            .join(plan, ["source_name", "bucket"])
            .select("row.*", block.alias("block"), F.get("slots", (block - first).cast("int")).alias("slot")))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every row of ``documents`` in a mixture of its sources."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))
