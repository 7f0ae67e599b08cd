"""Related pages: pages that the same other pages link to.

Every pair of links in a page's list is a shared source of two targets.  A list
is cut into parts of bounded size, and each pair of parts is a group of its own, so
the pairs of a page with very many links are made by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylark.operators.graph import graph_edges
from skylark.session import fresh_folder

#: Links of a page that are paired by one task (on average, for longer lists).
PART_LINKS = 500


def related_pages(adjacency: DataFrame, most: int = 10, part_links: int = PART_LINKS) -> DataFrame:
    """The ``most`` pages most similar to each page by the pages that link to them.

    Returns ``page, position, related_page, n_common, similarity``: the number of
    shared sources, and their share among the sources of either page.  Ties go to
    more shared sources, then to the name that sorts first.
    """
    spark = adjacency.sparkSession
    path = fresh_folder(spark, "link-targets")
    # Ids follow the order of the names, so ties can be broken without the names.
    (graph_edges(adjacency).distinct().groupBy(F.col("dst").alias("name")).agg(F.count(F.lit(1)).alias("n"))
     .orderBy("name").withColumn("id", F.monotonically_increasing_id()).write.parquet(path))
    targets = spark.read.parquet(path)

    parts = F.ceil(F.size("links") / part_links).cast("int")
    links = adjacency.select("page", parts.alias("parts"), F.explode(F.array_distinct("links")).alias("name"))
    own = F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")
    places = (links.join(targets, "name").select("page", "parts", own.alias("part"), F.struct("id", "n").alias("target"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy("page", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
              .agg(F.array_sort(F.collect_list(F.when(F.col("part") <= F.col("other"), F.col("target")))).alias("first"),
                   F.array_sort(F.collect_list(F.when(F.col("part") > F.col("other"), F.col("target")))).alias("second")))
    # Within a part each pair is taken once; between two parts all pairs are.
    partners = (F.when(F.col("low") == F.col("high"), F.expr("slice(first, at + 2, size(first))"))
                .otherwise(F.col("second")))
    pairs = (places.select("low", "high", "first", "second", F.posexplode("first").alias("at", "one"))
             .select("one", F.explode(partners).alias("two"))
             .select(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two"))
             .groupBy("one", "two").agg(F.count(F.lit(1)).alias("n_common"))
             .withColumn("similarity", F.col("n_common") / (F.col("one.n") + F.col("two.n") - F.col("n_common"))))
    directed = pairs.select("n_common", "similarity", F.inline(F.array(
        F.struct(F.col("one.id").alias("id"), F.col("two.id").alias("related")),
        F.struct(F.col("two.id").alias("id"), F.col("one.id").alias("related")))))
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), F.desc("n_common"), "related")
    best = directed.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    names = targets.select("id", F.col("name").alias("page"))
    return (best.join(names, "id").drop("id")
            .join(targets.select(F.col("id").alias("related"), F.col("name").alias("related_page")), "related")
            .select("page", "position", "related_page", "n_common", "similarity"))
