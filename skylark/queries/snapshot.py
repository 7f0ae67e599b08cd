"""Ranking queries over a table folder holding ``rank_snapshot.parquet``.

The snapshot graph counts every list element as an edge: parallel links and
self-links included.  Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.text import jvm_double_text
from skylark.operators import graph as G
from skylark.operators import rank as R
from skylark.plans import link_jobs as J
from skylark.session import fresh_folder
from skylark.sinks.background import BackgroundWrites
from skylark.sinks.text import write_lines, write_single_text_file
from skylark.sources.snapshot import snapshot_records
from skylark.sources.snapshot import snapshot_rejects as rejects_of
from skylark.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rank_snapshot").select("line")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_records(lines(spark, tables_dir))


def graph(spark: SparkSession, tables_dir: str) -> R.RankGraph:
    return R.prepare_graph(records(spark, tables_dir).select("page", "links"))


def read_rank_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed vertex per usable name."""
    return records(spark, tables_dir)


def snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unusable snapshot lines with reason and copy count."""
    return rejects_of(lines(spark, tables_dir))


def link_rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one step from uniform ranks."""
    return R.pagerank(graph(spark, tables_dir), 0.15, 1).select("page", "rank")


def link_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after ten steps from uniform ranks."""
    return R.pagerank(graph(spark, tables_dir), 0.15, 10).select("page", "rank")


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 best vertices after ten steps."""
    return R.top_ranked(R.pagerank(graph(spark, tables_dir), 0.15, 10), 100)


def _report(spark: SparkSession, tables_dir: str, style: str) -> DataFrame:
    top = J.report_lines(top_pages(spark, tables_dir), style)
    write_single_text_file(top, fresh_folder(spark, f"ranks-report-{style}"), ["position"])
    return top.select("position", "line")


def ranks_report_spaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 written as ``page    rank`` lines in one file."""
    return _report(spark, tables_dir, "spaced")


def ranks_report_tuple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 written as ``(page,rank)`` lines in one file."""
    return _report(spark, tables_dir, "tuple")


def snapshot_table(adjacency_all: DataFrame, ranks: DataFrame) -> DataFrame:
    """``page, rank, links, line`` of every vertex."""
    rows = adjacency_all.join(ranks.select("page", "rank").hint("merge"), "page")
    return rows.select("page", "rank", "links",
                       G.snapshot_line(F.col("page"), jvm_double_text("rank"), F.col("links")).alias("line"))


def write_graph_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph with ranks after one step, written in the snapshot format."""
    adj = records(spark, tables_dir).select("page", "links")
    g = R.prepare_graph(adj)
    table = snapshot_table(g.lists, R.pagerank(g, 0.15, 1))
    out = fresh_folder(spark, "graph-snapshot")
    write_lines(table, out)
    return table


def resume_ranking_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten more steps starting from the snapshot's own ranks.

    A snapshot is written after every step, so a stopped run can resume from
    the last one.
    """
    recs = records(spark, tables_dir)
    adj = recs.select("page", "links")
    g = R.prepare_graph(adj)
    out = fresh_folder(spark, "resumed-ranking")

    try:
        # Snapshot i is written while step i + 1 computes.
        with BackgroundWrites() as writes:
            def snapshot(i: int, previous, current: DataFrame, metrics: dict) -> None:
                if i > 0:
                    table = snapshot_table(g.lists, current)
                    writes.submit(lambda: write_lines(table, f"{out}/{i}"))

            ranks = R.pagerank(g, 0.15, 10, initial=recs.select("page", "rank"), on_step=snapshot)
        return ranks.select("page", "rank")
    finally:
        g.release()


def link_ranks_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks at the fixed point of the update."""
    return R.pagerank_converged(graph(spark, tables_dir)).select("page", "rank")


def link_rank_iteration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rank, dangling mass and L1 change for iterations 0 to 10."""
    return R.iteration_stats(graph(spark, tables_dir), 0.15, 10)


_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

#: Distinct snapshot lines split at their first two '~', with validity and
#: the number of valid lines sharing the name; DuckDB over ``rank_snapshot``.
SNAPSHOT_LINES_CTE = f"""
WITH counted AS (SELECT line, count(*) AS n_copies FROM rank_snapshot GROUP BY line),
parts AS (
  SELECT line, n_copies, strpos(line, '~') AS p1,
         substr(line, 1, strpos(line, '~') - 1) AS name,
         substr(line, strpos(line, '~') + 1) AS rest
  FROM counted
),
fields AS (
  SELECT line, n_copies, p1, name, strpos(rest, '~') AS p2,
         substr(rest, 1, strpos(rest, '~') - 1) AS rank_text,
         substr(rest, strpos(rest, '~') + 1) AS link_field
  FROM parts
),
parsed AS (
  SELECT line, n_copies, name, rank_text,
         CASE WHEN substr(link_field, 2, length(link_field) - 2) = '' THEN []::VARCHAR[]
              ELSE string_split(substr(link_field, 2, length(link_field) - 2), '~') END AS links,
         p1 > 0 AND p2 > 0 AND name <> '' AND coalesce(regexp_matches(rank_text, {_DECIMAL}), false)
           AND length(link_field) >= 2 AND starts_with(link_field, '[') AND ends_with(link_field, ']') AS shape_ok
  FROM fields
),
checked AS (
  SELECT line, n_copies, name, rank_text, links,
         shape_ok AND NOT list_contains(links, '') AS valid
  FROM parsed
),
classified AS (
  SELECT *, CASE WHEN valid THEN count(*) FILTER (WHERE valid) OVER (PARTITION BY name) END AS n_valid
  FROM checked
)"""

READ_RANK_SNAPSHOT_SQL = SNAPSHOT_LINES_CTE + """
SELECT name AS page,
       CASE WHEN CAST(rank_text AS DOUBLE) = -1 THEN NULL ELSE CAST(rank_text AS DOUBLE) END AS rank,
       links
FROM classified WHERE valid AND n_valid = 1"""

SNAPSHOT_REJECTS_SQL = SNAPSHOT_LINES_CTE + """
SELECT line, CASE WHEN NOT valid THEN 'malformed' ELSE 'conflicting' END AS reason, n_copies
FROM classified WHERE NOT valid OR n_valid > 1"""

LINK_RANK_STEP_SQL = READ_RANK_SNAPSHOT_SQL.replace("SELECT name AS page,", """,
records AS (SELECT name AS page,""", 1) + """),
edges AS (SELECT page AS src, unnest(links) AS dst FROM records),
vertices AS (
  SELECT page, max(out_degree) AS out_degree FROM (
    SELECT page, len(links) AS out_degree FROM records
    UNION ALL SELECT dst, 0 FROM edges) GROUP BY page
),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE out_degree = 0) AS dangling FROM vertices),
inflow AS (
  SELECT e.dst AS page, sum(1.0 / n.n / v.out_degree) AS inflow
  FROM edges e JOIN vertices v ON v.page = e.src, n GROUP BY e.dst
)
SELECT v.page, 0.15 / n.n + 0.85 * (n.dangling / n.n / n.n + coalesce(i.inflow, 0)) AS rank
FROM vertices v CROSS JOIN n LEFT JOIN inflow i ON i.page = v.page"""


def _ranking_sql(steps: int, start: str) -> str:
    """DuckDB statement for ``steps`` synchronous updates from ``start``
    (a SELECT of ``page, rank`` over ``vertices`` and ``records``), one CTE
    per step."""
    sql = READ_RANK_SNAPSHOT_SQL.replace("SELECT name AS page,", """,
records AS (SELECT name AS page,""", 1) + f"""),
edges AS (SELECT page AS src, unnest(links) AS dst FROM records),
vertices AS (
  SELECT page, max(out_degree) AS out_degree FROM (
    SELECT page, len(links) AS out_degree FROM records
    UNION ALL SELECT dst, 0 FROM edges) GROUP BY page
),
n AS (SELECT count(*) AS n FROM vertices),
r0 AS MATERIALIZED ({start})"""
    for i in range(1, steps + 1):
        sql += f""",
r{i} AS MATERIALIZED (
  SELECT v.page, 0.15 / n.n + 0.85 * (d.d / n.n + coalesce(i.inflow, 0)) AS rank
  FROM vertices v CROSS JOIN n
  CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS d FROM r{i - 1} r JOIN vertices v ON v.page = r.page
              WHERE v.out_degree = 0) d
  LEFT JOIN (SELECT e.dst AS page, sum(r.rank / v.out_degree) AS inflow
             FROM edges e JOIN vertices v ON v.page = e.src JOIN r{i - 1} r ON r.page = e.src
             GROUP BY e.dst) i ON i.page = v.page
)"""
    return sql


#: Ten steps from uniform ranks.
LINK_RANKS_SQL = _ranking_sql(10, "SELECT page, 1.0 / (SELECT n FROM n) AS rank FROM vertices") + """
SELECT page, rank FROM r10"""

#: Ten steps from the snapshot's own ranks (1/N where missing).
RESUME_RANKING_FROM_SNAPSHOT_SQL = _ranking_sql(
    10, "SELECT v.page, coalesce(rc.rank, 1.0 / (SELECT n FROM n)) AS rank "
        "FROM vertices v LEFT JOIN records rc ON rc.page = v.page") + """
SELECT page, rank FROM r10"""

TOP_PAGES_SQL = LINK_RANKS_SQL.replace("""
SELECT page, rank FROM r10""", """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, page DESC) AS INTEGER) AS position, page, rank
FROM r10 ORDER BY rank DESC, page DESC LIMIT 100""")
