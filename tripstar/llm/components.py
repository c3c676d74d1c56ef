"""Connected components of a graph of any size, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """vertex and component, the smallest vertex reachable, for every vertex of ``edges`` (columns a and b).

    Each vertex points to its smallest neighbour, if that is smaller, and then
    to where this one points, until nothing changes.  The edges left between the
    ends of these paths form a smaller graph, which is solved likewise.  Every
    step is written to the shared work folder.
    """
    spark = edges.sparkSession
    path = work_dir(spark, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    pairs = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    pairs = stored(pairs, "edges")
    above = pairs.groupBy(F.col("b").alias("vertex")).agg(F.min("a").alias("component"))
    below = pairs.select(F.col("a").alias("vertex"), F.col("a").alias("component"))
    labels = above.union(below).groupBy("vertex").agg(F.min("component").alias("component"))
    labels, step = stored(labels, "0"), 0
    while True:
        step += 1
        onward = labels.select(F.col("vertex").alias("component"), F.col("component").alias("next"))
        moved = stored(labels.join(onward, "component").select("vertex", "component", "next"), str(step))
        labels = moved.select("vertex", F.col("next").alias("component"))
        if moved.where("next != component").isEmpty():
            break

    def ends(rows: DataFrame, column: str) -> DataFrame:
        of = labels.withColumnRenamed("vertex", column)
        return rows.join(of, column).drop(column).withColumnRenamed("component", column)

    left = stored(ends(ends(pairs, "a"), "b").where("a != b").distinct(), "left")
    if left.isEmpty():
        return labels
    merged = connected_components(left).select(F.col("vertex").alias("component"), F.col("component").alias("last"))
    return labels.join(merged, "component", "left").select("vertex", F.coalesce("last", "component").alias("component"))
