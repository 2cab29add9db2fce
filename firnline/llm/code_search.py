"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments, and each segment is indexed by its value.  Two
codes less than m * (r + 1) bits apart differ by at most r bits in one of the m
segments.  So the search looks up segment values at radius 0, 1, 2, ... and a query
is finished once its k-th verified distance is below that bound: no unseen code can
then be nearer.

Segments are so short that about CELL codes share a value.  They stand in one row of
the index and are compared there.  Longer segments would leave fewer codes to compare,
but need many times the lookups, as the values within a radius multiply with the width.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.llm.tables import read_table, stored

WIDTH = 64
#: Codes that share a segment value on average.
CELL = 64
#: Most codes in a row of the index; values with more have several rows.
ROW_CODES = 1 << 12


def sign_code(vector: Column) -> Column:
    """Bit i is set where value i is positive; null without a vector. At most 64 values."""
    bits = F.transform(vector, lambda x, i: F.when(
        x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0)))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(vector) > WIDTH, F.raise_error(F.lit("a vector has over 64 values"))
                  ).otherwise(code)


def segments_for(codes: int) -> list[tuple[int, int]]:
    """Start and width of each segment in an index of so many codes."""
    count = round(WIDTH / math.log2(max(codes / CELL, 2)))
    edges = [WIDTH * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment_values(codes: DataFrame, segments: list[tuple[int, int]]) -> DataFrame:
    values = F.array(*[F.shiftrightunsigned("code", a).bitwiseAND(F.lit((1 << width) - 1))
                       for a, width in segments])
    return codes.select("*", F.posexplode(values).alias("segment", "value"))


def _index(codes: DataFrame, segments: list[tuple[int, int]]) -> DataFrame:
    """The codes (code, first_id) under each segment value: segment, value, codes."""
    values = _segment_values(codes, segments)
    crowded = values.groupBy("segment", "value").agg(
        F.ceil(F.count("*") / ROW_CODES).alias("parts")).filter("parts > 1")
    return (values.join(F.broadcast(crowded), ["segment", "value"], "left")
            .groupBy("segment", "value", F.pmod(F.xxhash64("code"), F.coalesce("parts", F.lit(1))).alias("part"))
            .agg(F.collect_list(F.struct("code", "first_id")).alias("codes")).drop("part"))


def _nearest_of(codes: str, k: int) -> Column:
    """The ``k`` nearest to ``query`` in an array of codes, of those at most ``far`` bits away."""
    def distance(c: Column) -> Column:
        return F.bit_count(F.col("query").bitwiseXOR(c["code"]))

    near = F.filter(codes, lambda c: distance(c) <= F.col("far"))
    return F.slice(F.array_sort(F.transform(near, lambda c: F.struct(
        distance(c).alias("distance"), c["first_id"].alias("first_id"), c["code"].alias("code")))), 1, k)


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``rows`` (id, code) nearest to each of ``queries`` (id, code).

    Returns query_id, rank, id, distance; equal distances go by id, and a row
    that is also a query finds itself.  Rows and queries with a null id or code
    are left out; an id that stands in ``rows`` several times with one code
    counts once.  Fewer than ``k`` rows give shorter lists.
    """
    spark = rows.sparkSession
    first_holders = Window.partitionBy("code").orderBy("id")
    holders = stored(rows.dropna(subset=["id", "code"]).select("id", "code").distinct()
                     .withColumn("place", F.row_number().over(first_holders))
                     .filter(F.col("place") <= k), "code_holders")
    codes = holders.filter("place = 1").select("code", F.col("id").alias("first_id"))
    n = codes.count()
    segments = segments_for(n)
    index = stored(_index(codes, segments), "code_segments")
    queries = queries.dropna(subset=["id", "code"]).select(
        F.col("id").alias("query_id"), F.col("code").alias("query")).distinct()
    active = stored(queries.select("query").distinct().withColumn("far", F.lit(WIDTH)), "query_codes")
    best, finished, radius = None, [], 0
    nearest = Window.partitionBy("query").orderBy("distance", "first_id")
    while n and not active.isEmpty():
        masks = spark.createDataFrame(
            [(i, sum(1 << bit for bit in bits)) for i, (_, width) in enumerate(segments)
             for bits in combinations(range(width), radius)], "segment int, mask long")
        probes = (_segment_values(active.withColumn("code", F.col("query")), segments).drop("code")
                  .join(F.broadcast(masks), "segment")
                  .withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))))
        found = probes.join(index, ["segment", "value"]).select("query", F.inline(_nearest_of("codes", k)))
        if best is not None:
            found = found.unionByName(best.join(active, "query", "left_semi"))
        best = stored(found.distinct().withColumn("place", F.row_number().over(nearest))
                      .filter(F.col("place") <= k).drop("place"), "nearest_codes")
        covered = len(segments) * (radius + 1) - 1
        state = best.groupBy("query").agg(F.max("distance").alias("far"), F.count("*").alias("n")).filter(
            F.col("n") == min(k, n)).drop("n")
        done = state.filter(F.col("far") <= covered).select("query")
        finished.append(best.join(done, "query", "left_semi"))
        active = stored(active.select("query").join(state, "query", "left").select(
            "query", F.coalesce("far", F.lit(WIDTH)).alias("far")).join(done, "query", "left_anti"), "query_codes")
        radius += 1
    if not finished:
        return queries.join(holders, F.lit(False)).selectExpr(
            "query_id", "0 as rank", "id", "0 as distance")
    result = finished[0]
    for more in finished[1:]:
        result = result.unionByName(more)
    order = Window.partitionBy("query").orderBy("distance", "id")
    lists = (result.drop("first_id").join(holders.drop("place"), "code")
             .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
    return queries.join(lists, "query").select("query_id", "rank", "id", "distance")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes for every ``embeddings`` row whose id 50 divides."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.filter("id % 50 = 0"))
