"""PageRank-style link ranking with a teleport probability.

One synchronous step sets, for every vertex v at once::

    r'(v) = alpha / N + (1 - alpha) * (d / N + sum over edges u->v of r(u) * m(u, v) / out_degree(u))

where ``d`` is the rank held by vertices without out-links and ``m`` the
number of parallel links from u to v.  Ranks keep summing to 1.

Execution plan per step: the link lists, the edges (each with its share
``m / out_degree``) and every step's ranks are written as bucketed tables in the
session's checkpoint folder.  Lists and ranks are bucketed by page.  The links of
a page are cut into blocks of bounded size, and edges are bucketed by source and
block, so a page with very many links is spread over the buckets.  A step sends
each block a copy of its source's rank, sums the contributions per target with a
map-side partial aggregate (hub targets do not skew the shuffle) and joins the
sums to the ranks bucket by bucket.  Edges never move.  Joins are merge joins, because
broadcasting a table of ranks would send it through Spark's driver at every step.  The dangling mass of the
ranks being written, and their change from the previous step, are observed as
metrics of that same write (``DataFrame.observe``), so each step is a single job
and the next step receives the dangling mass as one number.  Writing each step's
ranks cuts the lineage and keeps the loop's state on shared storage, so a lost
executor costs at most one step.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from skylark.operators.graph import adjacency_with_targets
from skylark.session import fresh_folder

RANK_SCHEMA = StructType([
    StructField("page", StringType()),
    StructField("out_degree", IntegerType()),
    StructField("rank", DoubleType()),
])


#: Links of a page that stay together.
BLOCK_LINKS = 10_000


@dataclass
class RankGraph:
    """A graph laid out for repeated rank steps."""

    lists: DataFrame  # page, links of every vertex; bucketed by page
    edges: DataFrame  # src, block, dst, share; bucketed by src and block
    n: int
    buckets: int
    block_links: int
    folder: str
    tables: list = field(default_factory=list)

    @property
    def vertices(self) -> DataFrame:
        """Every page with its ``out_degree``."""
        return self.lists.select("page", F.size("links").alias("out_degree"))

    def sources(self, ranks: DataFrame, *columns: str) -> DataFrame:
        """The given columns of pages with links, once for each block of links."""
        last = F.floor((F.col("out_degree") - 1) / self.block_links).cast("int")
        return ranks.where("out_degree > 0").select(
            F.col("page").alias("src"), *columns, F.explode(F.sequence(F.lit(0), last)).alias("block"))

    def store(self, df: DataFrame, name: str, key: str, repartition: bool = True) -> DataFrame:
        """Write ``df`` as a table bucketed by ``key`` and read it back.

        Names get a running number, so several runs can share one graph.
        ``repartition=False`` skips the shuffle for input that is already
        hash-partitioned by ``key`` into the bucket count.
        """
        return store_bucketed(df, self.folder, f"{name}_{len(self.tables)}", [key],
                              self.buckets, self.tables, repartition)

    def discard(self, table: str) -> None:
        """Drop a table that this graph stored, with its files."""
        spark = self.lists.sparkSession
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{table.split('_', 2)[2]}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    def release(self) -> None:
        """Drop the catalog entries; the files stay in the checkpoint folder."""
        spark = self.lists.sparkSession
        for table in self.tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.tables.clear()


def store_bucketed(df: DataFrame, folder: str, name: str, keys: list[str], buckets: int,
                   registry: list, repartition: bool = True) -> DataFrame:
    """Write ``df`` under ``folder/name`` as an external table bucketed by
    ``keys`` and return the table."""
    spark = df.sparkSession
    table = f"skylark_{folder.rsplit('-', 1)[-1]}_{name}"
    if repartition:
        df = df.repartition(buckets, *keys)
    (df.write.mode("errorifexists")
     .bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", f"{folder}/{name}").saveAsTable(table))
    registry.append(table)
    return spark.table(table)


def prepare_graph(adjacency: DataFrame, buckets: int | None = None,
                  block_links: int = BLOCK_LINKS) -> RankGraph:
    """Lay out an adjacency table with one row per page: ``page, links``.

    Lists may repeat targets.  ``buckets`` defaults to
    ``spark.sql.shuffle.partitions``; choose it so that a bucket of edges suits
    one task, because the layout is fixed for all steps.
    """
    spark = adjacency.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_folder(spark, "rank-graph")
    tables: list = []
    lists = store_bucketed(adjacency_with_targets(adjacency), folder, "lists", ["page"], buckets, tables)
    links = lists.select(F.col("page").alias("src"), F.size("links").alias("out_degree"),
                         F.posexplode("links").alias("place", "dst"))
    blocks = links.withColumn("block", F.floor(F.col("place") / block_links).cast("int")).repartition(
        buckets, "src", "block")
    shares = blocks.groupBy("src", "block", "dst", "out_degree").agg(F.count(F.lit(1)).alias("links")).select(
        "src", "block", "dst", (F.col("links") / F.col("out_degree")).alias("share"))
    edges = store_bucketed(shares, folder, "edges", ["src", "block"], buckets, tables, repartition=False)
    return RankGraph(lists, edges, lists.count(), buckets, block_links, folder, tables)


def _observed_store(graph: RankGraph, ranks: DataFrame, name: str,
                    repartition: bool) -> tuple[DataFrame, dict]:
    """Store ``page, out_degree, rank`` and other columns but ``previous``, and return
    the stored ranks with the metrics observed while writing them."""
    metrics = [F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))),
                          F.lit(0.0)).alias("dangling_mass"),
               F.sum("rank").alias("rank_sum")]
    if "previous" in ranks.columns:
        change = F.abs(F.col("rank") - F.col("previous"))
        metrics += [F.sum(change).alias("l1_change"),
                    F.max(change / F.col("rank")).alias("max_relative_change")]
    observation = Observation(f"rank-{name}")
    if repartition:
        # Measured after the shuffle: tasks before it may run again after an
        # executor is lost, and would be counted twice.
        ranks = ranks.repartition(graph.buckets, "page")
    observed = ranks.observe(observation, *metrics).drop("previous")
    stored = graph.store(observed, name, "page", repartition=False)
    return stored, dict(observation.get)


def initial_ranks(graph: RankGraph, initial: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Starting ranks, 1/N or a given ``page, rank`` table (NULL means 1/N),
    with their observed dangling mass."""
    uniform = F.lit(1.0 / graph.n) if graph.n else F.lit(None).cast("double")
    if initial is None:
        ranks = graph.vertices.select("page", "out_degree", uniform.alias("rank"))
    else:
        given = initial.select("page", F.col("rank").alias("given"))
        ranks = (graph.vertices.join(given.hint("merge"), "page", "left")
                 .select("page", "out_degree", F.coalesce("given", uniform).alias("rank")))
    return _observed_store(graph, ranks, "ranks_0", True)


def dangling_mass(ranks: DataFrame) -> DataFrame:
    """One row, one column ``d``: the rank held by vertices without out-links."""
    return ranks.where(F.col("out_degree") == 0).agg(
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("d"))


def _inflow(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """What linked pages receive from the given ones: ``dst, inflow``."""
    contributions = (graph.edges.join(graph.sources(ranks, "rank").hint("merge"), ["src", "block"])
                     .select("dst", (F.col("rank") * F.col("share")).alias("c")))
    return contributions.groupBy("dst").agg(F.sum("c").alias("inflow"))


def rank_step(graph: RankGraph, ranks: DataFrame, d: float, alpha: float = 0.15) -> DataFrame:
    """One synchronous update (lazy): ``page, out_degree, rank, previous``.

    ``d`` is the dangling mass of ``ranks``.
    """
    n = float(graph.n)
    inflow = _inflow(graph, ranks)
    current = ranks.select("page", "out_degree", F.col("rank").alias("previous"))
    return (current.join(inflow.hint("merge"), current["page"] == inflow["dst"], "left")
            .select("page", "out_degree",
                    (F.lit(alpha / n) + F.lit(1.0 - alpha) *
                     (F.lit(d / n) + F.coalesce(F.col("inflow"), F.lit(0.0)))).alias("rank"),
                    "previous"))


def empty_ranks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RANK_SCHEMA)


def pagerank(graph: RankGraph, alpha: float = 0.15, iterations: int = 10,
             initial: DataFrame | None = None,
             on_step: Callable[[int, DataFrame | None, DataFrame, dict], None] | None = None,
             until: Callable[[dict], bool] | None = None) -> DataFrame:
    """Ranks after ``iterations`` synchronous steps: ``page, out_degree, rank``.

    ``on_step(i, previous, current, metrics)`` runs after each stored step
    (``i`` from 0 for the start); ``metrics`` holds the observed
    ``rank_sum``, ``dangling_mass`` and, from step 1, ``l1_change`` and
    ``max_relative_change``.  Without it, nothing reads the ranks of a step once the
    next ones are stored, so they are deleted.  ``until(metrics)`` may end the loop early.  An
    empty graph gives no rows.
    """
    if graph.n == 0:
        return empty_ranks(graph.lists.sparkSession)
    ranks, metrics = initial_ranks(graph, initial)
    if on_step is not None:
        on_step(0, None, ranks, metrics)
    for i in range(1, iterations + 1):
        before = graph.tables[-1]
        nxt, metrics = _observed_store(graph, rank_step(graph, ranks, metrics["dangling_mass"], alpha),
                                       f"ranks_{i}", repartition=False)
        if on_step is not None:
            on_step(i, ranks, nxt, metrics)
        else:
            graph.discard(before)
        ranks = nxt
        if until is not None and until(metrics):
            break
    return ranks


def pagerank_converged(graph: RankGraph, alpha: float = 0.15, tolerance: float = 1e-10,
                       max_iterations: int = 10000, initial: DataFrame | None = None) -> DataFrame:
    """Ranks at the fixed point: steps until no rank moves by more than
    ``tolerance`` relative to itself.  ``initial`` ranks near the fixed point save
    steps; they need not sum to 1.

    Teleports and dangling pages give the same rank to every page, and after the
    first step pages that nobody links to hold just that.  As all ranks together are
    known, so is the part of dangling pages.  Only the core, pages that are linked and
    link to others, therefore takes part in the further steps.  A last step over
    all links ranks every page.

    The change is observed while each step is written, so checking it costs
    no extra job.  A step shrinks the L1 distance to the fixed point by at
    least a factor ``1 - alpha``, so that distance is at most
    ``(1 - alpha) / alpha`` times the last step's L1 change; every fixed-point
    rank is at least ``alpha / N``.
    Raises ``RuntimeError`` if ranks still move after ``max_iterations`` steps.
    """
    if graph.n == 0:
        return empty_ranks(graph.lists.sparkSession)
    start, metrics = initial_ranks(graph, initial)
    kept = len(graph.tables) - 1

    def given(dangling: float) -> float:
        return (alpha + (1.0 - alpha) * dangling) / graph.n

    def received(pages: DataFrame, inflow: DataFrame, *columns) -> DataFrame:
        return pages.join(inflow.hint("merge"), pages["page"] == inflow["dst"], "left").select("page", "out_degree", *columns)

    inflow = F.coalesce(F.col("inflow"), F.lit(0.0))
    even, total = given(metrics["dangling_mass"]), alpha + (1.0 - alpha) * metrics["rank_sum"]
    pages = graph.store(received(start, _inflow(graph, start), (F.lit(even) + F.lit(1.0 - alpha) * inflow).alias("rank"),
                                 F.col("inflow").isNotNull().alias("linked")), "pages", "page", repartition=False)
    unlinked = pages.where("not linked and out_degree > 0")
    n_unlinked = unlinked.count()
    # ``steady``: what a page receives if each unlinked page holds 1.
    steady = _inflow(graph, unlinked.withColumn("rank", F.lit(1.0)))
    ranks, metrics = _observed_store(graph, received(pages.where("linked and out_degree > 0"), steady, "rank",
                                                     inflow.alias("steady")), "core", repartition=False)
    core, before = replace(graph, edges=_edges_within(graph, ranks)), graph.tables[-1]
    change = float("inf")
    for i in range(2, max_iterations + 1):
        last, even = even, given(total - (metrics["rank_sum"] or 0.0) - n_unlinked * even)
        total = alpha + (1.0 - alpha) * total
        rank = F.lit(even) + F.lit(1.0 - alpha) * (F.lit(last) * F.col("steady") + inflow)
        stepped = received(ranks, _inflow(core, ranks), rank.alias("rank"), "steady", F.col("rank").alias("previous"))
        ranks, metrics = _observed_store(graph, stepped, f"core_ranks_{i}", repartition=False)
        if i > 2:
            graph.discard(before)
        before = graph.tables[-1]
        change = max(metrics["max_relative_change"] or 0.0, abs(even - last) / even)
        if change <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks still move by {change:.3g} after {max_iterations} steps")
    settled = ranks.select(F.col("page").alias("dst"), F.col("rank").alias("inflow"))
    # Linked pages outside the core have no links, so their rank isn't passed on.
    sources = received(pages, settled, F.coalesce("inflow", F.lit(even)).alias("rank"))
    dangling = total - (metrics["rank_sum"] or 0.0) - n_unlinked * even
    ranks, _ = _observed_store(graph, rank_step(graph, sources, dangling, alpha), "ranks", repartition=False)
    for table in graph.tables[kept:-1]:
        graph.discard(table)
    return ranks.select("page", "out_degree", "rank")


def _edges_within(graph: RankGraph, pages: DataFrame) -> DataFrame:
    """The edges between the given pages, stored like those of the graph."""
    leaving = graph.edges.join(graph.sources(pages).hint("merge"), ["src", "block"])
    # An inner join, because Spark would move a semi join to all edges.
    within = leaving.join(pages.select(F.col("page").alias("dst")).hint("merge"), "dst")
    return store_bucketed(within.select("src", "block", "dst", "share"), graph.folder, f"core_edges_{len(graph.tables)}",
                          ["src", "block"], graph.buckets, graph.tables)


def iteration_stats(graph: RankGraph, alpha: float = 0.15, iterations: int = 10) -> DataFrame:
    """Per-iteration total rank, dangling mass and L1 change (NULL at 0), as
    observed while each step's ranks were written."""
    rows: list[tuple] = []

    def record(i: int, previous: DataFrame | None, current: DataFrame, metrics: dict) -> None:
        rows.append((i, metrics["rank_sum"], metrics["dangling_mass"], metrics.get("l1_change")))

    pagerank(graph, alpha, iterations, on_step=record)
    return graph.lists.sparkSession.createDataFrame(
        rows, "iteration int, rank_sum double, dangling_mass double, l1_change double")


def pagerank_for_alphas(graph: RankGraph, alphas: list[float], iterations: int = 10) -> DataFrame:
    """Ranks under several teleport probabilities at once: ``page, alpha, rank``.

    The rank table carries one column per probability, so every step is
    still one bucketed join and one exchange for all of them.  Each
    column's dangling mass is observed during the step's write.
    """
    spark = graph.lists.sparkSession
    if graph.n == 0:
        return spark.createDataFrame([], "page string, alpha double, rank double")
    n = float(graph.n)
    cols = [f"r{j}" for j in range(len(alphas))]

    def store(df: DataFrame, name: str, repartition: bool) -> tuple[DataFrame, list[float]]:
        observation = Observation(f"alphas-{name}")
        if repartition:  # before measuring, as in _observed_store
            df = df.repartition(graph.buckets, "page")
        observed = df.observe(observation, *[
            F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col(c))), F.lit(0.0)).alias(c)
            for c in cols])
        stored = graph.store(observed, name, "page", repartition=False)
        got = observation.get
        return stored, [float(got[c]) for c in cols]

    ranks, dangling = store(graph.vertices.select(
        "page", "out_degree", *[F.lit(1.0 / n).alias(c) for c in cols]), "alpha_ranks_0", True)
    for i in range(1, iterations + 1):
        contributions = graph.edges.join(graph.sources(ranks, *cols).hint("merge"), ["src", "block"]).select(
            "dst", *[(F.col(c) * F.col("share")).alias(c) for c in cols])
        inflow = contributions.groupBy("dst").agg(*[F.sum(c).alias(f"in_{c}") for c in cols])
        current = ranks.select("page", "out_degree")
        stepped = current.join(inflow.hint("merge"), current["page"] == inflow["dst"], "left").select(
            "page", "out_degree",
            *[(F.lit(a / n) + F.lit(1.0 - a) * (F.lit(d / n) + F.coalesce(F.col(f"in_{c}"), F.lit(0.0))))
              .alias(c) for a, d, c in zip(alphas, dangling, cols)])
        ranks, dangling = store(stepped, f"alpha_ranks_{i}", False)
    per_alpha = F.explode(F.array(*[
        F.struct(F.lit(float(a)).alias("alpha"), F.col(c).alias("rank")) for a, c in zip(alphas, cols)]))
    return ranks.select("page", per_alpha.alias("x")).select("page", "x.alpha", "x.rank")


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best vertices, rank descending then page descending, with
    ``position`` from 1.  Uses a bounded top-k, never a global sort."""
    best = ranks.orderBy(F.col("rank").desc(), F.col("page").desc()).limit(k)
    # The window sees at most k rows.
    order = Window.orderBy(F.col("rank").desc(), F.col("page").desc())
    return best.select(F.row_number().over(order).cast("int").alias("position"), "page", "rank")


def top_overlap(ranks: DataFrame, alphas: list[float], n: int, k: int = 100) -> DataFrame:
    """How many of the ``k`` best pages two teleport probabilities share, for each
    pair: ``teleport_a, teleport_b, n_common, overlap``.

    ``ranks`` is the output of :func:`pagerank_for_alphas` for a graph of ``n``
    vertices.  Ranks that differ only by rounding are ties.  Without vertices
    ``overlap`` is null.
    """
    level = F.round(F.col("rank") * n, 9).alias("rank")
    tops = [top_ranked(ranks.where(F.col("alpha") == a).select("page", level), k).select("page", F.lit(a).alias("alpha"))
            for a in alphas]
    listed = reduce(DataFrame.unionByName, tops).groupBy("page").agg(F.collect_set("alpha").alias("alphas"))
    pairs = [(a, b) for a in sorted(alphas) for b in sorted(alphas) if a < b]
    counts = listed.agg(*[
        F.count_if(F.array_contains("alphas", a) & F.array_contains("alphas", b)).alias(f"n{i}")
        for i, (a, b) in enumerate(pairs)])
    rows = F.inline(F.array(*[
        F.struct(F.lit(a).alias("teleport_a"), F.lit(b).alias("teleport_b"), F.col(f"n{i}").alias("n_common"))
        for i, (a, b) in enumerate(pairs)]))
    overlap = F.col("n_common") / F.lit(min(k, n)) if n else F.lit(None).cast("double")
    return counts.select(rows).withColumn("overlap", overlap)
