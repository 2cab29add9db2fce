"""Near-duplicate documents by an exact Jaccard join over word shingles.

Shingles are put in one random order, by their hash.  Let a be the least
overlap that a set of n shingles needs to reach the threshold.  Two similar
sets then share at least m shingles among the first n - a + m of each.  A longer prefix
costs more to send but leaves fewer false candidates, so it is lengthened in
two steps:

1. every set sends a short prefix and counts how many of its shingles stand in
   other sets' prefixes; most documents fall short of m and drop out;
2. the others, whose comparison would cost most, send a longer prefix and need
   more shared shingles.  All but the m - 1 most frequent of these must contain
   one that both partners keep; so the common passages never bring documents
   together.

Every kept shingle has a first holder.  The sets whose kept shingles have the same
one form a cluster, and only within a cluster are whole sets compared.  So sets that
a chain of others connects do not meet unless they share a shingle themselves.  Sets
similar to the cluster's first holder are not compared to each other, since they
are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.llm.graph import connected_components
from firnline.llm.tables import read_table, stored
from firnline.llm.text_arrays import shingle_sets, slices, text_bytes, word_hashes

#: Parts of a set by which its prefix is lengthened in the two steps.
SHORT, LONG = 8, 3
#: Shingles in a block of sets that one task compares to another block.
BLOCK = 200_000
#: log2 of the slots in the filter of likely sets: 8 MB.
FILTER_BITS = 26


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    return shingle_sets(*word_hashes(*text_bytes(column)), size)


def _set_id(shingles: np.ndarray) -> int:
    """64-bit hash of a set, shifted into the range of a long."""
    return xxhash.xxh3_64_intdigest(shingles) - (1 << 63)


def least_overlap(n: Column | np.ndarray | int, percent: int) -> Column | np.ndarray | int:
    """Shingles that a set of ``n`` shares at least with any similar set."""
    return -(-percent * n // 100)


def _postings(sets: list[np.ndarray], percent: int, part: int) -> pa.RecordBatch:
    """(shingle, set_id, needed) for the prefix of each set."""
    prefixes, ids, needed = [], [], []
    for shingles in sets:
        n = len(shingles)
        overlap = least_overlap(n, percent)
        prefixes.append(shingles[:n - overlap + 1 + n // part])
        ids.append(_set_id(shingles))
        needed.append(1 + overlap // part)  # the smallest partner has ``overlap`` shingles
    lengths = [len(p) for p in prefixes]
    tokens = np.concatenate(prefixes) if prefixes else np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays(
        [pa.array(tokens.view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), lengths)),
         pa.array(np.repeat(np.array(needed, np.int32), lengths))], ["shingle", "set_id", "needed"])


POSTINGS = "shingle long, set_id long, needed int"


def _shared(postings: DataFrame) -> DataFrame:
    """Postings whose shingle stands in the prefixes of several sets, with their number."""
    same = Window.partitionBy("shingle")
    return (postings.withColumns({"first": F.min("set_id").over(same), "last": F.max("set_id").over(same),
                                  "frequency": F.count("*").over(same)})
            .filter(F.col("first") != F.col("last")).drop("last"))


def _slot_filter(sets: DataFrame) -> np.ndarray:
    """A bit for each slot that a set_id of ``sets`` falls in; of fixed size, so it fits every task.

    It lets through all these sets and few others, which cost time but find no wrong links.
    """
    slot = F.shiftrightunsigned("set_id", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1), (slot % 8).cast("int"))
    octets = sets.groupBy((slot / 8).cast("int").alias("octet")).agg(F.bit_or(bit).alias("bits")).toPandas()
    found = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    found[octets["octet"]] = octets["bits"]
    return found


def _passes(found: np.ndarray, set_id: int) -> bool:
    slot = (set_id & (1 << 64) - 1) >> (64 - FILTER_BITS)
    return bool(found[slot >> 3] >> (slot & 7) & 1)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shared shingles for each pair of sets."""
    a, b = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(a, b)
    counts = np.zeros((len(left), len(right)), np.float32)

    def places(sets: list[np.ndarray], flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(common, flat)
        at[at == len(common)] = 0
        inside = common[at] == flat
        order = np.argsort(at[inside], kind="stable")
        return owner[inside][order], at[inside][order]

    if not len(common):
        return counts
    (rows, row_at), (columns, column_at) = places(left, a), places(right, b)
    for low in range(0, len(common), 2048):
        width = min(2048, len(common) - low)
        x, y = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        for matrix, owner, at in ((x, rows, row_at), (y, columns, column_at)):
            i, j = np.searchsorted(at, [low, low + width])
            matrix[owner[i:j], at[i:j] - low] = 1
        counts += x @ y.T
    return counts


def _arrays(blobs: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(blob, np.uint64) for blob in blobs]


def spanning_links(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of some true cells that join all that the true cells of a matrix join.

    There are fewer of them than rows and columns together, however many cells are true.
    """
    found: list[tuple[int, int]] = []
    new = [np.ones(n, bool) for n in similar.shape]
    for start in range(len(similar)):
        reached = [(0, start)] if new[0][start] else []
        new[0][start] = False
        while reached:
            side, i = reached.pop()
            others = np.flatnonzero((similar[:, i] if side else similar[i]) & new[1 - side])
            new[1 - side][others] = False
            reached += [(1 - side, j) for j in others.tolist()]
            found += [(j, i) if side else (i, j) for j in others.tolist()]
    rows, columns = np.array(found, np.int64).reshape(-1, 2).T
    return rows, columns


def _links(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that join all similar sets of two blocks, at most one for each set."""
        for row in (row for batch in batches for i in range(batch.num_rows)
                    for row in batch.slice(i, 1).to_pylist()):
            left, right = _arrays(row["sets"]), _arrays(row["other_sets"])
            shared = overlaps(left, right)
            union = np.array([[len(s)] for s in left]) + np.array([len(s) for s in right]) - shared
            i, j = spanning_links(100 * shared >= percent * union)
            a, b = np.array(row["ids"], np.int64)[i], np.array(row["other_ids"], np.int64)[j]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compare


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _near_first(percent: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the first member's set by whether each other member is similar to it."""
        for batch in batches:
            near = [_similar(*_arrays(pair), percent)
                    for pair in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(near, pa.bool_())],
                                             ["cluster", "set_id", "shingles", "near"])

    return mark


def clusters_of(kept: DataFrame) -> DataFrame:
    """Clusters (cluster, set_id) in which all pairs of sets with a common shingle in ``kept`` meet.

    ``kept`` (set_id, first) names the first holder of each shingle that a set keeps.  A cluster
    is called after its first holder, which belongs to it without a row.  Those that lie
    wholly within another cluster are left out.
    """
    all_members = stored(kept.select(F.col("first").alias("cluster"), "set_id").filter("cluster <> set_id").distinct(),
                         "cluster_sets")
    sizes = all_members.groupBy("cluster").agg(F.count("*").alias("n"))
    within = (all_members.join(all_members.toDF("outer", "cluster"), "cluster")
              .join(all_members.toDF("outer", "set_id"), ["outer", "set_id"], "left_semi")
              .groupBy("cluster", "outer").agg(F.count("*").alias("shared"))
              .join(sizes, "cluster").filter("shared = n"))
    return all_members.join(within, "cluster", "left_anti")


def _compare_clusters(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar ``sets`` (set_id, shingles) of the same cluster."""
    members = stored(clusters.join(sets, "set_id").join(sets.toDF("cluster", "first"), "cluster").select(
        "cluster", "set_id", "shingles", "first").mapInArrow(
        _near_first(percent), "cluster long, set_id long, shingles binary, near boolean"), "cluster_members")
    to_first = members.filter("near").select(F.col("cluster").alias("a"), F.col("set_id").alias("b"))

    order = Window.partitionBy("cluster", "near").orderBy("n", "set_id")
    blocks = stored(
        members.withColumn("n", F.length("shingles") / 8)
        .withColumn("block", F.floor(F.sum("n").over(order) / BLOCK))
        .groupBy("cluster", "near", "block").agg(
            F.collect_list("set_id").alias("ids"), F.collect_list("shingles").alias("sets"),
            F.min("n").alias("least"), F.max("n").alias("most")), "set_blocks")
    # Pairs are chosen by sizes alone.  Their sets then meet by block, so that a large cluster takes many tasks.
    sizes = blocks.select("cluster", "near", "block", "least", "most")
    fitting = (~F.col("near") & (F.col("other_near") | (F.col("block") <= F.col("other_block")))
               & (F.col("most") * 100 >= F.col("other_least") * percent)
               & (F.col("other_most") * 100 >= F.col("least") * percent))
    other = ["other_near", "other_block"]
    chosen = sizes.join(sizes.toDF("cluster", *other, "other_least", "other_most"), "cluster").filter(fitting)
    whole = blocks.select("cluster", "near", "block", "ids", "sets")
    pairs = chosen.select("cluster", "near", "block", *other).join(whole, ["cluster", "near", "block"]).join(
        whole.toDF("cluster", *other, "other_ids", "other_sets"), ["cluster", *other]).select(
        "ids", "sets", "other_ids", "other_sets")
    return to_first.unionByName(pairs.mapInArrow(_links(percent), "a long, b long").filter("a <> b"))


def near_duplicates(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Group ``docs`` (doc_id, text) that are linked by similar shingle sets.

    A set holds the distinct ``size``-word shingles of the whole text, or its
    whole word sequence if that is shorter; two sets are linked if their
    Jaccard similarity is at least ``percent`` / 100.  Returns one row per
    input row: doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to.  Texts without words, or null, are linked with nothing, not
    even each other.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch.column(1), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"])

    def short_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            yield _postings(_sets(batch.column(0), size), percent, SHORT)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = {k: s for s in _sets(batch.column(0), size) if _passes(slots, k := _set_id(s))}
            yield pa.RecordBatch.from_arrays(
                [pa.array([*found], pa.int64()), pa.array([s.tobytes() for s in found.values()], pa.binary())],
                ["set_id", "shingles"])

    def long_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _postings(_arrays(batch.column(0).to_pylist()), percent, LONG)

    texts = docs.select("doc_id", "text")
    described = stored(texts.mapInArrow(describe, f"doc_id {kind}, n_shingles long, set_id long"), "shingle_counts")
    enough = F.count("*") >= F.first("needed")
    found = _shared(texts.select("text").mapInArrow(short_prefixes, POSTINGS))
    likely = stored(found.groupBy("set_id").agg(enough.alias("enough")).filter("enough").select("set_id"),
                    "likely_sets")
    slots = _slot_filter(likely)
    sets = stored(texts.select("text").mapInArrow(whole_sets, "set_id long, shingles binary")
                  .dropDuplicates(["set_id"]), "shingle_sets")

    shared = _shared(sets.select("shingles").mapInArrow(long_prefixes, POSTINGS))
    ranks = Window.partitionBy("set_id").orderBy(F.desc("frequency"), "shingle")
    kept = shared.withColumn("place", F.row_number().over(ranks)).filter(F.col("place") >= F.col("needed"))
    links = connected_components(_compare_clusters(clusters_of(kept), sets, percent))

    classes = described.join(links.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "class", F.coalesce("component", "set_id"))
    classes = stored(classes.select("doc_id", "n_shingles", "class"), "similar_sets")
    smallest = classes.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("n")).filter("n > 1")
    return classes.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates in the ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
