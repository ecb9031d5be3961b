"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the least node it is connected to: (node, component).

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    least neighbour, then every node links its smaller neighbours to the least of them.  Both keep
    the components, never add edges, and shrink a component of n nodes to a star in about log n
    rounds.  Each round is written to the checkpoint folder.  Edges with a null end are ignored.
    """
    stars = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        new = materialize(small.where("a <> b").distinct())
        if new.exceptAll(stars).isEmpty() and stars.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        stars = new
