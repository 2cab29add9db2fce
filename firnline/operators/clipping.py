"""Iterative sigma clipping per group, as repeated grouped passes.

Each round aggregates the kept values of every still-active group (count,
sum, sum of squares), joins those few statistics back to the group's rows
and marks the rows outside ``sigmas`` sample deviations.  Only groups that
lost rows in a round can change in the next, so later rounds touch fewer
rows.  Rounds end when a pass removes nothing.

The test ``|x - mean| > k * sd`` is evaluated exactly on integers: with
``x`` in units of the value's last decimal place, n values, sum S and sum
of squares Q, it is ``(n x - S)^2 (n - 1) > k^2 n (n Q - S^2)``.  No
floating-point rounding can flip a borderline reading, so the fixed point
is deterministic.  Lineage is cut every round with a reliable checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.session import checkpoint_root

WIDE = "decimal(38,0)"


def iterative_sigma_clip(df: DataFrame, keys: Sequence[str], row_id: Sequence[str], value: str,
                         scale: int = 2, sigmas: int = 3) -> DataFrame:
    """Rows removed by repeated clipping, with ``removed_round``.

    ``df`` holds non-NULL decimal ``value`` rows with ``scale`` fractional
    digits; ``keys`` define independent groups and ``keys + row_id`` must be
    unique.  A group stops when fewer than 3 values are kept or their
    deviation is 0.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys, row_id = list(keys), list(row_id)
    unit = 10 ** scale
    kept = df.select(*keys, *row_id, value,
                     (F.col(value) * unit).cast("long").cast(WIDE).alias("__x")).checkpoint()
    removed: list[DataFrame] = []
    k2 = sigmas * sigmas
    for r in count(1):  # ends, since each round but the last removes a row
        stats = kept.groupBy(*keys).agg(
            F.count(F.lit(1)).cast(WIDE).alias("__n"),
            F.sum("__x").cast(WIDE).alias("__s"),
            F.sum(F.col("__x") * F.col("__x")).cast(WIDE).alias("__q"))
        spread = F.col("__n") * F.col("__q") - F.col("__s") * F.col("__s")
        stats = stats.filter((F.col("__n") >= 3) & (spread != 0)).withColumn("__spread", spread)
        d = F.col("__n") * F.col("__x") - F.col("__s")
        outside = d * d * (F.col("__n") - 1) > F.lit(k2).cast(WIDE) * F.col("__n") * F.col("__spread")
        marked = kept.join(stats, keys, "inner").filter(outside).select(*keys, *row_id, value)
        marked = marked.checkpoint()
        if marked.limit(1).count() == 0:
            break
        removed.append(marked.withColumn("removed_round", F.lit(r)))
        changed = marked.select(*keys).distinct()
        kept = (kept.join(changed, keys, "left_semi")
                .join(marked.select(*keys, *row_id), keys + row_id, "left_anti")
                .checkpoint())
    if not removed:
        return df.select(*keys, *row_id, value).limit(0).withColumn("removed_round", F.lit(0))
    out = removed[0]
    for part in removed[1:]:
        out = out.unionByName(part)
    return out
