"""Whole link-ranking jobs: dump to graph, ranks, snapshots and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions.text import jvm_double_text
from skylark.operators import graph as G
from skylark.operators import links as L
from skylark.operators import rank as R
from skylark.session import small_batches
from skylark.sinks.background import BackgroundWrites
from skylark.sinks.batches import BatchStore
from skylark.sinks.text import write_lines, write_single_text_file

MERGE_POLICIES = {"pick_one": L.merge_pages_pick_one, "concat": L.merge_pages_concat}


def stage_classified_dump(dump: DataFrame, path: str) -> DataFrame:
    """Parse every dump line once and store the result.

    The stored table feeds both the page records and the rejected lines, so
    the XML parser runs once per line, and it cuts the lineage before the
    graph is built.
    """
    classified = L.classify_dump_lines(dump)
    # Only rejected lines are reported, so the text of the others is not stored.
    classified = classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    with small_batches(dump.sparkSession):
        classified.write.mode("errorifexists").parquet(path)
    return dump.sparkSession.read.parquet(path)


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("dump_file", "page", "links")


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("dump_file", "line", "reason")


def snapshot_lines(adjacency_all: DataFrame, ranks: DataFrame | None) -> DataFrame:
    """``name~rank~[links]`` per vertex; ``-1.0`` when there are no ranks yet."""
    if ranks is None:
        rows = adjacency_all.withColumn("rank_text", F.lit("-1.0"))
    else:
        rows = adjacency_all.join(ranks.select("page", "rank").hint("merge"), "page").withColumn(
            "rank_text", jvm_double_text("rank"))
    return rows.select("page", "links",
                       G.snapshot_line(F.col("page"), F.col("rank_text"), F.col("links")).alias("line"))


def report_lines(top: DataFrame, style: str = "spaced") -> DataFrame:
    """Report text per ranked row: ``page    rank`` or ``(page,rank)``."""
    rank_text = jvm_double_text("rank")
    if style == "spaced":
        line = F.concat(F.col("page"), F.lit("    "), rank_text)
    elif style == "tuple":
        line = F.concat(F.lit("("), F.col("page"), F.lit(","), rank_text, F.lit(")"))
    else:
        raise ValueError(f"unknown report style: {style}")
    return top.select("position", "page", "rank", line.alias("line"))


def rank_pages_job(dump: DataFrame, out_dir: str, policy: str = "pick_one", iterations: int = 10,
                   k: int = 100, alpha: float = 0.15, report_style: str = "spaced",
                   snapshots: bool = True, buckets: int | None = None) -> DataFrame:
    """Dump to ranked report.

    Writes ``<out_dir>/rejected`` (lines with reasons), ``<out_dir>/graph/0``
    (the unranked graph), ``<out_dir>/graph/<i>`` after each iteration, and
    ``<out_dir>/top`` (one text file, best first).  Returns the report rows
    ``position, page, rank``.  ``buckets`` is explained at
    :func:`skylark.operators.rank.prepare_graph`.  Any failing step raises.
    """
    classified = stage_classified_dump(dump, f"{out_dir}/parsed")
    rejected(classified).write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    adjacency = MERGE_POLICIES[policy](accepted(classified)).select("page", "links")
    graph = R.prepare_graph(adjacency, buckets)
    if snapshots:
        write_lines(snapshot_lines(graph.lists, None), f"{out_dir}/graph/0")

    try:
        # Snapshot i is written while step i + 1 computes.
        with BackgroundWrites() as writes:
            def snapshot(i: int, previous, current: DataFrame, metrics: dict) -> None:
                if snapshots and i > 0:
                    lines = snapshot_lines(graph.lists, current)
                    writes.submit(lambda: write_lines(lines, f"{out_dir}/graph/{i}"))

            ranks = R.pagerank(graph, alpha, iterations, on_step=snapshot)
            top = report_lines(R.top_ranked(ranks, k), report_style)
            write_single_text_file(top, f"{out_dir}/top", ["position"])
        return top.select("position", "page", "rank")
    finally:
        graph.release()


def build_graph_snapshot_job(dump: DataFrame, out_dir: str) -> DataFrame:
    """Parse the dump and write the unranked graph, one vertex per line."""
    classified = stage_classified_dump(dump, f"{out_dir}/parsed")
    adjacency = L.merge_pages_pick_one(accepted(classified)).select("page", "links")
    lines = snapshot_lines(G.adjacency_with_targets(adjacency), None)
    write_lines(lines, f"{out_dir}/graph")
    return lines


def incremental_adjacency_merge(dump: DataFrame, table_root: str) -> DataFrame:
    """Maintain an adjacency table by adding dump files one at a time.

    Each file is a batch with its own part of the stored table and its own log
    entry.  Lines of logged files are left out before any page is parsed, so a
    run costs what its new files cost.  Returns ``page, links, first_file`` of
    all files together: the non-empty list that sorts first, whatever the
    order of the files, and the first file with a record of the page.
    """
    store = BatchStore(dump.sparkSession, table_root)
    new = store.pending(dump, F.col("dump_file"))
    if not new.isEmpty():
        pages = L.extract_links(new).groupBy("page", "dump_file").agg(L.first_list())
        named = F.coalesce(F.nullif(F.col("dump_file"), F.lit("")), F.lit("-"))
        with small_batches(dump.sparkSession):
            store.commit(new, {"pages": pages.withColumn("batch", named).hint("rebalance", "batch")})
    rows = store.read("pages", "page string, links array<string>, dump_file string")
    return rows.groupBy("page").agg(L.first_list(), F.min("dump_file").alias("first_file"))


def refresh_ranks(dump: DataFrame, state_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Bring stored page ranks up to date with new dump files.

    ``<state_dir>/graph`` keeps the pages of every file seen so far, so only new files
    are parsed.  ``<state_dir>/ranks`` keeps the ranks of each run with its number.
    Ranking starts from the last run's ranks, which are close to the new ones
    wherever the links did not change.  Returns ``page, old_rank, rank``, with a null
    ``old_rank`` for pages that the last run didn't have.
    """
    spark = dump.sparkSession
    pages = incremental_adjacency_merge(dump, f"{state_dir}/graph").select("page", "links")
    runs = BatchStore(spark, f"{state_dir}/ranks")
    number = runs.applied().count()
    last = (runs.read("pages", "page string, rank double").where(F.col("batch") == str(number - 1))
            .select("page", F.col("rank").alias("old_rank")))
    graph = R.prepare_graph(pages)
    ranks = R.pagerank_converged(graph, tolerance=tolerance, initial=last.withColumnRenamed("old_rank", "rank"))
    batch = spark.range(1).select(F.lit(str(number)).alias("batch"))
    runs.commit(batch, {"pages": ranks.select("page", "rank", F.lit(str(number)).alias("batch"))})
    return ranks.join(last.hint("merge"), "page", "left").select("page", "old_rank", "rank")


def rank_refresh_job(dump: DataFrame, state_dir: str) -> DataFrame:
    """Rank all dump files but the last by name, then refresh the ranks with it."""
    newest = dump.agg(F.max("dump_file")).first()[0]
    earlier = dump.where(F.col("dump_file") < newest)
    if not earlier.isEmpty():
        refresh_ranks(earlier, state_dir)
    return refresh_ranks(dump, state_dir)


def search_index_job(dump: DataFrame, out_dir: str) -> DataFrame:
    """Word index of a dump: ``word, page, n_uses, rank``.

    Writes ``<out_dir>/index`` in the order of words and, within a word, of falling
    rank.  The rows are split by ranges of that order, so a word's pages lie
    together in one file or in neighbouring ones, and a word that most pages use is
    sorted by many tasks.  Returns the index, read back.
    """
    spark = dump.sparkSession
    records = accepted(stage_classified_dump(dump, f"{out_dir}/classified"))
    graph = R.prepare_graph(L.merge_pages_pick_one(records).select("page", "links"))
    ranks = R.pagerank(graph, 0.15, 10).select("page", "rank")
    order = ["word", F.desc("rank"), "page"]
    index = (L.page_words(dump).join(ranks, "page").select("word", "page", "n_uses", "rank")
             .repartitionByRange(*order).sortWithinPartitions(*order))
    with small_batches(spark):
        index.write.mode("errorifexists").parquet(f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index")
