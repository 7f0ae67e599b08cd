"""Link graphs built from page records.

An adjacency table (``page, links``) becomes a vertex table (every page and
every link target, with its out-degree) and an edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.operators.components import connected_components


def graph_edges(adjacency: DataFrame) -> DataFrame:
    """One row per list element: ``src, dst`` (parallel links repeat)."""
    return adjacency.select(F.col("page").alias("src"), F.explode("links").alias("dst"))


def graph_vertices(adjacency: DataFrame) -> DataFrame:
    """Every page and every link target: ``page, out_degree, has_record``.

    ``out_degree`` is the length of the page's list (0 for a target without
    a record of its own).  Link targets are de-duplicated with a partial
    aggregate first, so a hub that receives a large share of all links adds
    one row per task to the shuffle, not one per link.
    """
    pages = adjacency.select("page", F.size("links").alias("out_degree"),
                             F.lit(True).alias("has_record"))
    targets = graph_edges(adjacency).select(F.col("dst").alias("page")).distinct()
    return (pages.join(targets, "page", "full")
            .select("page",
                    F.coalesce(F.col("out_degree"), F.lit(0)).alias("out_degree"),
                    F.coalesce(F.col("has_record"), F.lit(False)).alias("has_record")))


def dangling_pages(vertices: DataFrame) -> DataFrame:
    """Vertices with no out-links."""
    return vertices.where(F.col("out_degree") == 0).select("page", "has_record")


def graph_counts(vertices: DataFrame) -> DataFrame:
    """One row: vertices, edges, dangling vertices and the starting dangling mass.

    For lists without repeats the edge count is the sum of out-degrees, so
    one pass over the vertex table gives every figure.
    """
    return vertices.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("n_edges"),
        F.count_if(F.col("out_degree") == 0).alias("n_dangling"),
    ).select("n_vertices", "n_edges", "n_dangling",
             F.when(F.col("n_vertices") > 0,
                    F.col("n_dangling") / F.col("n_vertices")).alias("initial_dangling_mass"))


def in_degree_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Incoming link count for every vertex (0 when it has none).

    The count per target is combined map-side, so hub targets do not skew
    the shuffle.
    """
    inbound = edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (vertices.join(inbound, "page", "left")
            .select("page", F.coalesce(F.col("in_degree"), F.lit(0)).alias("in_degree"),
                    "out_degree"))


def top_in_degree(adjacency: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` vertices with the most incoming links, most first.

    Counts are exact (a partial aggregate per task, then one small shuffle)
    and the top ``k`` is taken without a global sort.  Pages take part with no
    link of their own, so that vertices nothing links to are counted as well.
    """
    links = graph_edges(adjacency).select(F.col("dst").alias("page"), F.lit(1).alias("n"))
    counts = (links.unionByName(adjacency.select("page", F.lit(0).alias("n")))
              .groupBy("page").agg(F.sum("n").alias("approx_in_degree")))
    return counts.orderBy(F.col("approx_in_degree").desc(), F.col("page").asc()).limit(k)


def unresolved_link_targets(adjacency: DataFrame, edges: DataFrame) -> DataFrame:
    """Link targets without a record of their own, with distinct linking pages.

    Sources are counted per target before the anti-join, so a hub target
    reaches the join as one row however many pages link to it.
    """
    per_target = edges.groupBy(F.col("dst").alias("page")).agg(
        F.count_distinct("src").alias("n_sources"))
    return per_target.join(adjacency.select("page"), "page", "left_anti")


def pages_without_inlinks(adjacency: DataFrame, edges: DataFrame) -> DataFrame:
    """Pages with a record that no page links to."""
    linked = edges.select(F.col("dst").alias("page")).distinct()
    return (adjacency.join(linked, "page", "left_anti")
            .select("page", F.size("links").alias("out_degree")))


def snapshot_line(page, rank_text, links) -> "F.Column":
    """``name~rank~[a~b]`` text of one vertex."""
    return F.concat(page, F.lit("~"), rank_text, F.lit("~["),
                    F.array_join(links, "~"), F.lit("]"))


def adjacency_with_targets(adjacency: DataFrame) -> DataFrame:
    """Adjacency extended with an empty list for every target without a record.

    One pass and one shuffle: each page sends its own row and a row without a
    list for every target, and a page keeps the only list it gets.
    """
    row = F.array(F.struct("page", "links"))
    targets = F.transform(F.array_distinct("links"),
                          lambda t: F.struct(t.alias("page"), F.lit(None).cast("array<string>").alias("links")))
    return (adjacency.select(F.inline(F.concat(row, targets)))
            .groupBy("page").agg(F.coalesce(F.max("links"), F.array().cast("array<string>")).alias("links")))


def page_components(adjacency: DataFrame) -> DataFrame:
    """Groups of vertices that links join in either direction:
    ``page, component, component_size``.

    A group is named by the page that sorts first.  A vertex without links is a
    group of its own.
    """
    own = adjacency.select(F.col("page").alias("a"), F.col("page").alias("b"))
    groups = connected_components(own.unionByName(graph_edges(adjacency).toDF("a", "b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("page"), "component", "component_size")
