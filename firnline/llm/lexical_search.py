"""Ranked full-text search: the best documents for each of many queries, exactly.

The index holds documents in blocks.  For each term of a block it has a list of
the documents with that term.  Most terms of a query have short lists, a few very
long ones.  Within a block a search therefore mixes two ways:

* The short lists are read whole, term by term, and added up into one list of sums.
* That list and the long ones are then read document by document.  Each has a
  largest value.  Once the k-th best score is known, documents that stand only in
  lists whose largest values together stay under it are never looked at, and in
  these lists only the documents that can still win are looked up.

All scores are whole numbers, so the order doesn't depend on how rows are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.llm.tables import read_table, stored
from firnline.llm.text_arrays import text_bytes, word_hashes

#: Bytes of text in a block of the index.  A longer text has a block of its own.
BLOCK_BYTES = 1 << 24
#: Documents that are read together in the second way.
WINDOW = 1 << 10
#: A list is short if it has at most this part of a block's documents.
SHORT = 1 / 16
#: Terms of queries that are searched for in one pass over the index.
TERMS_AT_ONCE = 1 << 20
#: Influence of a document's length on its score, in hundredths.
LENGTH_SHARE = 90

INDEX = ("block long, term long, n_docs long, places array<int>, counts array<int>, doc_ids array<long>")


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and where each row's terms begin (and the last end).

    A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    """
    bytes_ = np.arange(256, dtype=np.uint8)
    inside = [chr(b).isalnum() or b > 127 for b in range(256)]
    data, offsets = text_bytes(column)
    return word_hashes(np.where(inside, bytes_, np.uint8(32))[data], offsets)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches (text first) cut into parts of about BLOCK_BYTES of text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(0))
        cuts = np.unique(np.append(np.searchsorted(offsets, np.arange(0, offsets[-1] + 1, BLOCK_BYTES)), len(batch)))
        for low, high in zip([0, *cuts], cuts):
            if high > low:
                yield batch.slice(low, high - low)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def _index_block(block: int, column: pa.Array, doc_ids: pa.Array) -> Iterator[pa.RecordBatch]:
    """A row for each term of the block, and one without a term for its documents."""
    found, ends = terms(column)
    lengths = np.diff(ends).astype(np.int32)
    yield pa.RecordBatch.from_pylist(
        [{"block": block, "term": None, "n_docs": int((lengths > 0).sum()), "places": None,
          "counts": lengths, "doc_ids": doc_ids.to_pylist()}], schema=_INDEX_ARROW)
    if not len(found):
        return
    order = np.argsort(found, kind="stable")
    found, rows = found[order], np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[order]
    first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])))
    counts = np.diff(np.append(first, len(found))).astype(np.int32)
    found, rows = found[first], rows[first]
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    n_docs = np.diff(np.append(starts, len(found)))
    # Documents without an id count, but no result could name them.
    named = doc_ids.is_valid().to_numpy(zero_copy_only=False)[rows]
    kept = np.append(0, np.cumsum(named))[starts]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(starts), block)), pa.array(found[starts].view(np.int64)), pa.array(n_docs),
         _lists(rows[named], kept), _lists(counts[named], kept), pa.nulls(len(starts), pa.list_(pa.int64()))],
        schema=_INDEX_ARROW)


_INDEX_ARROW = pa.schema([("block", pa.int64()), ("term", pa.int64()), ("n_docs", pa.int64()),
                          ("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())),
                          ("doc_ids", pa.list_(pa.int64()))])


def index_documents(docs: DataFrame) -> DataFrame:
    """A stored index of ``docs`` (doc_id, text): per block and term the documents and their counts."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in _blocks(batches):
            yield from _index_block(block, *part.columns)
            block += 1

    return stored(docs.select("text", F.col("doc_id").cast("long")).mapInArrow(index, INDEX), "lexical_index")


@dataclass
class Best:
    """The best documents of one query so far: at most k, best first."""

    k: int
    scores: np.ndarray
    doc_ids: np.ndarray

    def least(self) -> int:
        """What a further document must reach; equal scores may still win by their id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.append(self.scores, scores), np.append(self.doc_ids, doc_ids)
        order = np.lexsort((doc_ids, -scores))[:self.k]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray, best: Best) -> None:
    """Add to ``best`` what a block has to offer.

    Each list has the places of its documents in the block, in order, and what
    the term adds to their scores.
    """
    size, summed = len(doc_ids), np.zeros(len(doc_ids), np.int64)
    long = []
    for places, gains in lists:
        if len(places) > size * SHORT:
            long.append((int(gains.max()), places, gains))
        else:
            summed[places] += gains
    places = np.flatnonzero(summed)
    least = best.least()
    if len(places):
        gains = summed[places]
        long.append((int(gains.max()), places, gains))
        if len(places) >= best.k:
            # Whole scores are at least as high as these sums.
            least = max(least, int(np.partition(gains, -best.k)[-best.k]))
    long.sort(key=lambda x: x[0])
    reach = np.cumsum([0, *(x[0] for x in long)])  # the most that the first i lists can give
    for low in range(0, size, WINDOW):
        needed = int(np.searchsorted(reach[1:], least))  # documents only in the lists before can't win
        if needed == len(long):
            return
        scores = np.zeros(min(WINDOW, size - low), np.int64)
        for _, places, gains in long[needed:]:
            a, b = np.searchsorted(places, (low, low + WINDOW))
            scores[places[a:b] - low] += gains[a:b]
        found = np.flatnonzero(scores)
        scores = scores[found]
        for i in range(needed, 0, -1):
            open_ = scores + reach[i] >= least
            found, scores = found[open_], scores[open_]
            if not len(found):
                break
            _, places, gains = long[i - 1]
            at = np.minimum(np.searchsorted(places, found + low), len(places) - 1)
            scores = scores + np.where(places[at] == found + low, gains[at], 0)
        winners = scores >= least
        if winners.any():
            best.add(scores[winners], doc_ids[found[winners] + low])
            least = max(least, best.least())


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.ListScalar, np.ndarray, dict]]:
    """doc_ids, lengths and lists by term of each block; rows come sorted by block, the one without term first."""
    block, found = None, None
    for batch in batches:
        number, term, places, counts, doc_ids = batch.columns
        for i, (b, t) in enumerate(zip(number.to_pylist(), term.to_pylist())):
            if b != block:
                if found:
                    yield found
                ids = doc_ids[i].values
                block, found = b, (ids.fill_null(0).to_numpy(), counts[i].values.to_numpy().astype(np.int64), {})
            else:
                found[2][t] = places[i].values.to_numpy(), counts[i].values.to_numpy().astype(np.int64)
    if found:
        yield found


def _query_terms(queries: DataFrame) -> DataFrame:
    """The queries (query, text) with their different terms."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ends = terms(batch.column(0))
            rows = [np.unique(found[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.list_(pa.int64()))],
                                             ["query", "terms"])

    return queries.select("text", "query").mapInArrow(split, "query long, terms array<long>")


def _search(index: DataFrame, queries: DataFrame, k: int, n_docs: int, n_terms: int) -> DataFrame:
    """The k best documents of each block group for ``queries`` (query, terms), which fit in memory."""
    wanted = queries.select(F.explode("terms").alias("term")).distinct()
    frequencies = index.select("term", "n_docs").join(wanted, "term").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weights = {r.term: w for r in frequencies.collect()
               if (w := math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.df + 1))))}
    asked = [(r.query, [t for t in r.terms if t in weights]) for r in queries.collect()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: Best(k, np.zeros(0, np.int64), np.zeros(0, np.int64)) for query, _ in asked}
        for doc_ids, lengths, lists in _read_blocks(batches):
            penalty = 8 * (100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // max(n_terms, 1))
            gains = {t: (places, weights[t] * (1_000_000_000 * counts // (1000 * counts + penalty[places])))
                     for t, (places, counts) in lists.items() if t in weights and len(places)}
            for query, its_terms in asked:
                if found := [gains[t] for t in its_terms if t in gains]:
                    search_block(found, doc_ids, best[query])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([*best], [len(b.scores) for b in best.values()]), pa.int64()),
             *(pa.array(np.concatenate([np.zeros(0, np.int64), *(getattr(b, c) for b in best.values())]))
               for c in ("doc_ids", "scores"))], ["query", "doc_id", "score"])

    columns = index.select("block", "term", "places", "counts", "doc_ids")
    lists = columns.join(wanted, "term", "left_semi").select(*columns.columns)
    return (columns.filter("term is null").unionByName(lists)
            .repartition("block").sortWithinPartitions("block", F.asc_nulls_first("term"))
            .mapInArrow(search, "query long, doc_id long, score long"))


def search_documents(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    ``index`` comes from ``index_documents``.  Each different term of an item adds its weight, which falls with
    the number of documents that have it, times a part that grows with its count in the document
    and falls with the document's length.  Documents with a score of 0 are left out, and those with
    equal scores are in the order of doc_id.

    Null texts have no terms.  Documents without a doc_id count in the statistics but
    are not found.  Repeated documents are each found, and repeated items each answered.
    """
    n_docs, n_terms = index.filter("term is null").agg(
        F.coalesce(F.sum("n_docs"), F.lit(0)),
        F.coalesce(F.sum(F.expr("aggregate(counts, 0L, (total, n) -> total + n)")), F.lit(0))).first()
    items = stored(items.select("item_id", "text").withColumn("query", F.monotonically_increasing_id()), "search_items")
    queries = stored(_query_terms(items), "search_terms")
    total = queries.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    passes = total // TERMS_AT_ONCE + 1
    found = reduce(DataFrame.unionByName, [
        _search(index, queries.filter(F.pmod(F.xxhash64("query"), F.lit(passes)) == i), k, n_docs, n_terms)
        for i in range(passes)])
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).join(
        items.select("query", "item_id"), "query").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each ``benchmark`` item best."""
    index = index_documents(read_table(spark, data_dir, "documents"))
    return search_documents(index, read_table(spark, data_dir, "benchmark"))
