"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.session import fresh_folder


def _stored(edges: DataFrame) -> DataFrame:
    """Write the edges to the shared folder and read them back, which cuts the
    lineage and survives lost executors."""
    spark = edges.sparkSession
    path = fresh_folder(spark, "components")
    edges.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges``.

    ``component`` is the smallest node that can be reached.  Edges with a null
    end are ignored; loops make their node a component of its own.

    Alternates the large-star and small-star steps, which hang every node
    under ever smaller neighbours until each component is one star.  The
    number of steps grows with the logarithm of the longest chain.  Each step
    only takes minima per node and joins them back, so a node with very many
    neighbours is pre-aggregated, and its join partition can be split.
    """
    both = _stored(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    nodes = both.where("a = b").select(F.col("a").alias("node"))
    links = both.where("a <> b")
    before = None
    while True:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min("b").alias("low"))
        large = (ends.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lower = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lower, "a")
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        links = _stored(small)
        # Every node has one parent, and no parent has a parent: stars only.
        state = links.agg(F.count(F.lit(1)).alias("n"),
                          F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    linked = stars.unionByName(roots)
    loops = nodes.join(linked, "node", "left_anti").withColumn("component", F.col("node"))
    return linked.unionByName(loops)
