"""Running totals over groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come earlier in a shuffled order.

    The order is that of a hash of the ``order`` columns, so reruns agree.  Each group is cut into
    about the square root of the number of rows, by hash; sums are added up within the cuts and over
    the cuts, so neither step gathers a whole group.  ``rows`` is read twice and must be cheap to read.
    """
    cuts = max(1, math.isqrt(rows.count()))
    hashed = rows.withColumn("_hash", F.xxhash64(*order)).withColumn("_cut", F.pmod("_hash", F.lit(cuts)))
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in order]
    within = Window.partitionBy(*group, "_cut").orderBy("_hash", *keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*group).orderBy("_cut").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = hashed.groupBy(*group, "_cut").agg(F.sum(value).alias("_sum"))
    sums = sums.withColumn("_base", F.sum("_sum").over(before) - F.col("_sum")).drop("_sum")
    return (
        hashed.withColumn("_sum", F.sum(value).over(within) - F.col(value))
        .join(sums, [*group, "_cut"])
        .withColumn(name, F.col("_base") + F.col("_sum"))
        .drop("_hash", "_cut", "_sum", "_base")
    )
