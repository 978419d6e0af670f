"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b): the smallest node that it is connected to.

    Alternates large-star and small-star steps: every node's larger, then
    smaller neighbours are attached to its smallest one, until nothing
    changes. The number of rounds grows with the logarithm of the longest
    path. Each round is written to the shared checkpoint folder, so a lost
    executor costs one round at most.
    """
    spark = edges.sparkSession
    found = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    state = None
    while True:
        path = new_work_dir(spark, "components")
        found.write.parquet(path)
        found = spark.read.parquet(path)
        before, state = state, tuple(found.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            roots = found.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            return found.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
        both = found.union(found.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        found = small.union(least.select("u", "least")).filter("u != v").distinct()
