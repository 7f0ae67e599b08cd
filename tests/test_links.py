import glob
import xml.dom.minidom

import pytest
from pyspark.sql import functions as F

from skylark.operators import graph as G
from skylark.operators import links as L
from skylark.queries import links as Q
from skylark.tables import read_table
from tests.helpers import rows_of, sql_rows

# Made-up dump lines covering the link rules and every rejection reason.
DUMP_LINES = [
    'A:<html><a href="./Before.html"/><div id="bodyContent"><div><a href="../x/B.html"/></div>'
    '<a href="./C.html"/><a href="./B.html"/><a href="./A.html"/></div><a href="./After.html"/></html>',
    'B:<html><DIV id="BODYCONTENT">x: y & z<A href="./Caf%C3%A9.html"/><a href="./a+b.html"/>'
    '<a href="./100%.html"/><a href="./d~r/C.html"/></DIV></html>',
    'C:<html><div id="bodyContent"><a/><a HREF="./A.html"/><a href="./A.html#top"/>'
    '<a href="./U%7Ex.html"/><a href="http://example.com/A.html"/></div></html>',
    'D:<!DOCTYPE html SYSTEM "missing.dtd"><html>&nbsp;<a href="./A.html"/></html>',
    'User~E:<html/>',
    'Broken:<html><div id="bodyContent"><a href="./A.html"/><br></div></html>',
    'Amp:<html>x&y</html>',
    ':<html/>',
    'no separator',
]


@pytest.fixture()
def dump(spark):
    return spark.createDataFrame([("f1", line) for line in DUMP_LINES], "dump_file string, line string")


def test_extract_links_golden(dump):
    got = {r["page"]: r["links"] for r in L.extract_links(dump).collect()}
    assert got == {"A": ["B", "C"], "B": ["Café", "a b", "100%", "C"], "C": [], "D": []}


def test_rejection_reasons(dump):
    got = {r["line"]: r["reason"] for r in L.rejected_dump_lines(dump).collect()}
    assert got == {
        "User~E:<html/>": "tilde_in_name",
        DUMP_LINES[5]: "ill_formed",
        "Amp:<html>x&y</html>": "ill_formed",
        ":<html/>": "empty_name",
        "no separator": "no_colon",
    }


def test_fixture_graph_shape(dump):
    adj = L.merge_pages_pick_one(L.extract_links(dump)).select("page", "links")
    vertices = G.graph_vertices(adj)
    counts = G.graph_counts(vertices).collect()[0]
    assert (counts["n_vertices"], counts["n_edges"], counts["n_dangling"]) == (7, 6, 5)


def test_merge_policies(spark):
    records = spark.createDataFrame(
        [("f2", "A", []), ("f1", "A", ["B", "C"]), ("f3", "A", ["C"]), ("f1", "Z", [])],
        "dump_file string, page string, links array<string>")
    pick = {r["page"]: (r["links"], r["n_records"]) for r in L.merge_pages_pick_one(records).collect()}
    assert pick == {"A": (["B", "C"], 3), "Z": ([], 1)}
    concat = {r["page"]: r["links"] for r in L.merge_pages_concat(records).collect()}
    assert concat == {"A": ["B", "C", "C"], "Z": []}


def java_url_decode(text):
    """Percent-decoding as java.net.URLDecoder does it; None when it would throw."""
    out, raw, i = [], bytearray(), 0
    while i < len(text):
        c = text[i]
        if c == "%":
            pair = text[i + 1:i + 3]
            if len(pair) < 2 or any(ch not in "0123456789abcdefABCDEF" for ch in pair):
                return None
            raw.append(int(pair, 16))
            i += 3
            continue
        if raw:
            out.append(raw.decode("utf-8", errors="replace"))
            raw = bytearray()
        out.append(" " if c == "+" else c)
        i += 1
    if raw:
        out.append(raw.decode("utf-8", errors="replace"))
    return "".join(out)


def brute_force_links(line):
    """Independent reading of one dump line: DOM walk instead of SAX depth."""
    if ":" not in line:
        return None
    page, html = line.split(":", 1)
    if page == "" or "~" in page:
        return None
    try:
        doc = xml.dom.minidom.parseString(html.replace(" & ", "&amp;"))
    except Exception:
        return None
    hrefs = []

    def walk(node, inside):
        for child in node.childNodes:
            if child.nodeType != child.ELEMENT_NODE:
                continue
            name = child.tagName.lower()
            now_inside = inside or (name == "div" and child.hasAttribute("id")
                                    and child.getAttribute("id").lower() == "bodycontent")
            if inside and name == "a" and child.hasAttribute("href"):
                hrefs.append(child.getAttribute("href"))
            walk(child, now_inside)

    walk(doc, False)
    links = []
    for h in hrefs:
        decoded = java_url_decode(h)
        h = h if decoded is None else decoded
        if not (h.startswith(".") and "/" in h and h.endswith(".html")):
            continue
        target = h[h.rfind("/") + 1:-len(".html")]
        if target and "~" not in target and target not in links:
            links.append(target)
    return [t for t in links if t != page]


def test_extract_links_matches_brute_force(spark, tables):
    dump = read_table(spark, tables, "page_dump")
    expected = []
    for r in dump.collect():
        links = brute_force_links(r["line"])
        if links is not None:
            expected.append((r["dump_file"], r["line"].split(":", 1)[0], tuple(links)))
    got = [(r["dump_file"], r["page"], tuple(r["links"])) for r in L.extract_links(dump).collect()]
    assert sorted(got) == sorted(expected)
    assert L.rejected_dump_lines(dump).count() + len(got) == dump.count()


def test_parse_page_dump_matches_sql(spark, tables, duck):
    assert rows_of(Q.parse_page_dump(spark, tables)) == sql_rows(duck, Q.PARSE_PAGE_DUMP_SQL)


def test_graph_tables_are_consistent(spark, tables):
    adj = Q.adjacency(spark, tables)
    edges = G.graph_edges(adj)
    vertices = G.graph_vertices(adj)
    degrees = G.in_degree_counts(vertices, edges)
    assert degrees.agg(F.sum("in_degree")).collect()[0][0] == edges.count()
    assert edges.count() == edges.distinct().count()
    top = G.top_in_degree(adj, 100).collect()
    best = sorted((r["in_degree"] for r in degrees.collect()), reverse=True)[:100]
    assert [r["approx_in_degree"] for r in top] == best
    unresolved = {r["page"] for r in G.unresolved_link_targets(adj, edges).collect()}
    no_record = {r["page"] for r in vertices.where(~F.col("has_record")).collect()}
    assert unresolved == no_record


def test_incremental_merge_equals_pick_one(spark, tables, scratch):
    from skylark.plans import link_jobs as J
    dump = read_table(spark, tables, "page_dump")
    last = dump.agg(F.max("dump_file")).first()[0]
    J.incremental_adjacency_merge(dump.where(F.col("dump_file") < last), scratch)
    both = J.incremental_adjacency_merge(dump, scratch)  # adds the last file
    again = J.incremental_adjacency_merge(dump, scratch)  # all files are already applied
    records = L.extract_links(dump)
    first = records.groupBy("page").agg(F.min("dump_file").alias("first_file"))
    expected = L.merge_pages_pick_one(records).select("page", "links").join(first, "page")
    assert rows_of(both) == rows_of(expected)
    assert rows_of(again) == rows_of(both)


def test_rank_pages_job_outputs(dump, scratch):
    from skylark.plans import link_jobs as J
    from skylark.sources.snapshot import read_snapshot_files, snapshot_records
    spark = dump.sparkSession
    top = {r["page"]: (r["position"], r["rank"]) for r in J.rank_pages_job(dump, f"{scratch}/job").collect()}
    unranked = snapshot_records(read_snapshot_files(spark, f"{scratch}/job/graph/0")).collect()
    assert len(unranked) == 7 and all(r["rank"] is None for r in unranked)
    for i in range(1, 11):
        snap = snapshot_records(read_snapshot_files(spark, f"{scratch}/job/graph/{i}")).collect()
        assert len(snap) == 7
        assert sum(r["rank"] for r in snap) == pytest.approx(1.0, abs=1e-12)
    final = {r["page"]: r["rank"] for r in snap}
    assert {p: rank for p, (_, rank) in top.items()} == pytest.approx(final, abs=1e-15)
    report = [line for line in open(glob.glob(f"{scratch}/job/top/part-*")[0]).read().splitlines()]
    assert [line.split("    ")[0] for line in report] == sorted(top, key=lambda p: top[p][0])
    assert spark.read.parquet(f"{scratch}/job/rejected").count() == 5


def test_reports_on_a_small_graph(spark):
    records = spark.createDataFrame(
        [("f1", "A", ["B", "X"]), ("f2", "A", ["B"]), ("f2", "A", ["B"]), ("f1", "B", ["X"]), ("f1", "C", [])],
        "dump_file string, page string, links array<string>")
    assert rows_of(L.repeated_pages(records)) == [("A", 3, 2, 2)]
    adj = L.merge_pages_pick_one(records).select("page", "links")
    vertices, edges = G.graph_vertices(adj), G.graph_edges(adj)
    assert rows_of(edges) == [("A", "B"), ("B", "X")]
    assert rows_of(G.dangling_pages(vertices)) == [("C", True), ("X", False)]
    assert rows_of(G.pages_without_inlinks(adj, edges)) == [("A", 1), ("C", 0)]
    both = spark.createDataFrame([("A", "X"), ("A", "X"), ("B", "X"), ("A", "B")], "src string, dst string")
    assert rows_of(G.unresolved_link_targets(adj, both)) == [("X", 2)]
    assert rows_of(G.top_in_degree(adj, 3)) == [("A", 0), ("B", 1), ("X", 1)]
    assert rows_of(G.adjacency_with_targets(adj)) == [("A", ("B",)), ("B", ("X",)), ("C", ()), ("X", ())]


def test_unranked_snapshot_of_a_dump(dump, scratch):
    from skylark.plans import link_jobs as J
    lines = {r["page"]: r["line"] for r in J.build_graph_snapshot_job(dump, scratch).collect()}
    assert lines["A"] == "A~-1.0~[B~C]" and lines["C"] == "C~-1.0~[]" and lines["a b"] == "a b~-1.0~[]"
    written = dump.sparkSession.read.text(f"{scratch}/graph").collect()
    assert sorted(r["value"] for r in written) == sorted(lines.values())
