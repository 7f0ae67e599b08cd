"""Link-graph queries over a table folder holding ``page_dump.parquet``.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylark.operators import graph as G
from skylark.operators import links as L
from skylark.operators import rank as R
from skylark.operators import related as S
from skylark.plans import link_jobs as J
from skylark.session import fresh_folder
from skylark.sources.page_dump import parse_page_dump as split_dump
from skylark.tables import read_table

#: Dump lines split at the first colon, for cross-checking in DuckDB over a
#: view named ``page_dump``.
PARSE_PAGE_DUMP_SQL = """
SELECT dump_file, substr(line, 1, strpos(line, ':') - 1) AS page, substr(line, strpos(line, ':') + 1) AS html
FROM page_dump
WHERE strpos(line, ':') > 0 AND strpos(line, ':') > 1 AND strpos(substr(line, 1, strpos(line, ':') - 1), '~') = 0"""


def dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_dump")


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump parsed once and stored in the session's checkpoint folder."""
    return J.stage_classified_dump(dump(spark, tables_dir), fresh_folder(spark, "classified-dump"))


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.accepted(classified(spark, tables_dir))


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.merge_pages_pick_one(records(spark, tables_dir)).select("page", "links")


def parse_page_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines split into page name and markup."""
    return split_dump(dump(spark, tables_dir))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page records with ordered, de-duplicated link targets."""
    return L.extract_links(dump(spark, tables_dir))


def rejected_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that yield no page record, with the reason."""
    return L.rejected_dump_lines(dump(spark, tables_dir))


def repeated_dump_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names with several accepted records and how their lists differ."""
    return L.repeated_pages(records(spark, tables_dir))


def merge_pages_pick_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One list per page: the first non-empty list in list order."""
    return L.merge_pages_pick_one(records(spark, tables_dir))


def merge_pages_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One list per page: all links of all its records, sorted."""
    return L.merge_pages_concat(records(spark, tables_dir))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page and link target with out-degree and record flag."""
    return G.graph_vertices(adjacency(spark, tables_dir))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the merged graph."""
    return G.graph_edges(adjacency(spark, tables_dir))


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices without out-links."""
    return G.dangling_pages(graph_vertices(spark, tables_dir))


def graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex, edge and dangling counts with the starting dangling mass."""
    return G.graph_counts(graph_vertices(spark, tables_dir))


def unresolved_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken links: targets without a record, with their linking pages."""
    adj = adjacency(spark, tables_dir)
    return G.unresolved_link_targets(adj, G.graph_edges(adj))


def pages_without_inlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with a record that nothing links to."""
    adj = adjacency(spark, tables_dir)
    return G.pages_without_inlinks(adj, G.graph_edges(adj))


def in_degree_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming and outgoing link counts per vertex."""
    adj = adjacency(spark, tables_dir)
    return G.in_degree_counts(G.graph_vertices(adj), G.graph_edges(adj))


def approx_in_degree_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most linked-to vertices (exact counts, bounded top-k)."""
    return G.top_in_degree(adjacency(spark, tables_dir), 100)


def dump_page_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every vertex after ten steps."""
    graph = R.prepare_graph(adjacency(spark, tables_dir))
    ranks = R.pagerank(graph, 0.15, 10)
    return ranks.select("page", "out_degree", "rank")


#: Teleport probabilities compared by the sensitivity report.
SENSITIVITY_ALPHAS = (0.10, 0.15, 0.20, 0.30)


def link_rank_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every vertex after ten steps under several teleport
    probabilities, to show how stable the ranking is."""
    graph = R.prepare_graph(adjacency(spark, tables_dir))
    return R.pagerank_for_alphas(graph, list(SENSITIVITY_ALPHAS), 10)


def rank_stability_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the 100 best pages for each pair of teleport probabilities."""
    graph = R.prepare_graph(adjacency(spark, tables_dir))
    alphas = list(SENSITIVITY_ALPHAS)
    return R.top_overlap(R.pagerank_for_alphas(graph, alphas, 10), alphas, graph.n)


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See-also suggestions: the ten pages most often linked together with each page."""
    return S.related_pages(adjacency(spark, tables_dir))


def page_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected group of each page, named by its first page, and its size."""
    return G.page_components(adjacency(spark, tables_dir))


def rank_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: update stored ranks when the last dump file arrives."""
    return J.rank_refresh_job(dump(spark, tables_dir), fresh_folder(spark, "rank-refresh-job"))


def search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: the pages that use each word, best rank first."""
    return J.search_index_job(dump(spark, tables_dir), fresh_folder(spark, "search-index-job"))


def build_graph_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: dump to the unranked snapshot text."""
    return J.build_graph_snapshot_job(dump(spark, tables_dir), fresh_folder(spark, "graph-snapshot-job"))


def rank_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: dump to graph, ten steps with snapshots, top-100 report."""
    return J.rank_pages_job(dump(spark, tables_dir), fresh_folder(spark, "rank-pages-job"))


def rank_pages_concat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job with concatenated lists, top 100 written as tuples."""
    return J.rank_pages_job(dump(spark, tables_dir), fresh_folder(spark, "rank-pages-concat-job"),
                            policy="concat", report_style="tuple", snapshots=False)


def incremental_adjacency_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the dump file by file into a stored adjacency table."""
    return J.incremental_adjacency_merge(dump(spark, tables_dir), fresh_folder(spark, "incremental-adjacency"))


def streaming_link_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines parsed as a stream; returns the appended page records."""
    from skylark.streaming.jobs import extract_links_stream
    from skylark.streaming.runner import read_output, table_stream
    work = fresh_folder(spark, "streaming-links")
    stream = table_stream(spark, tables_dir, "page_dump", dump(spark, tables_dir).schema)
    extract_links_stream(stream, f"{work}/outputs", f"{work}/checkpoint")
    return read_output(spark, f"{work}/outputs", "records",
                       "dump_file string, page string, links array<string>")
