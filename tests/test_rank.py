import glob
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylark.operators import links as L
from skylark.operators import rank as R
from skylark.plans import link_jobs
from skylark.queries import links
from skylark.queries import snapshot as Q
from skylark.sources.snapshot import snapshot_records, snapshot_rejects

# A made-up six-vertex graph: D is dangling, E has no in-links, F is isolated.
FIXTURE = ["A~-1.0~[B~C]", "B~-1.0~[C]", "C~-1.0~[A~D]", "D~-1.0~[]", "E~-1.0~[C]", "F~-1.0~[]"]
ONE_STEP = {"A": 0.143055555556, "B": 0.143055555556, "C": 0.426388888889,
            "D": 0.143055555556, "E": 0.072222222222, "F": 0.072222222222}
TEN_STEPS = {"A": 0.200903076273, "B": 0.147393099373, "C": 0.326345668281,
             "D": 0.200903076273, "E": 0.062227539899, "F": 0.062227539899}


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def ranks_of(spark, lines, iterations, initial=None):
    recs = snapshot_records(lines_df(spark, lines))
    graph = R.prepare_graph(recs.select("page", "links"))
    return {r["page"]: r["rank"] for r in R.pagerank(graph, 0.15, iterations, initial=initial).collect()}


def test_fixture_ranks(spark):
    one = ranks_of(spark, FIXTURE, 1)
    ten = ranks_of(spark, FIXTURE, 10)
    for page in ONE_STEP:
        assert one[page] == pytest.approx(ONE_STEP[page], abs=1e-11)
        assert ten[page] == pytest.approx(TEN_STEPS[page], abs=1e-11)
    assert sum(ten.values()) == pytest.approx(1.0, abs=1e-12)


def test_top_pages_order(spark):
    recs = snapshot_records(lines_df(spark, FIXTURE))
    top = R.top_ranked(R.pagerank(R.prepare_graph(recs.select("page", "links")), 0.15, 10), 100).collect()
    assert [r["page"] for r in top] == ["C", "D", "A", "B", "F", "E"]
    assert [r["position"] for r in top] == [1, 2, 3, 4, 5, 6]


def test_variants(spark):
    pair = ranks_of(spark, ["A~-1.0~[B]", "B~-1.0~[A]"], 10)
    assert pair == {"A": pytest.approx(0.5), "B": pytest.approx(0.5)}
    renamed = [x.replace("D", "DanglingNode") for x in FIXTURE]
    got = ranks_of(spark, renamed, 10)
    assert got["DanglingNode"] == pytest.approx(TEN_STEPS["D"], abs=1e-11)
    bracketed = [x.replace("D", "D[1]") for x in FIXTURE]
    assert ranks_of(spark, bracketed, 10)["D[1]"] == pytest.approx(TEN_STEPS["D"], abs=1e-11)
    assert ranks_of(spark, [], 10) == {}


def test_snapshot_parsing_rules(spark):
    lines = ["A~-1.0~[B~B~A]", "A~-1.0~[B~B~A]", "D[1]~8.65E-7~[]", "X~1.0~[Y]", "X~2.0~[Y]",
             "Bad~abc~[Q]", "NoLinks~0.5", "NoBrackets~-1.0~Q", "~1.0~[]", "Gap~1.0~[P~~Q]"]
    recs = {r["page"]: (r["rank"], r["links"]) for r in snapshot_records(lines_df(spark, lines)).collect()}
    assert recs == {"A": (None, ["B", "B", "A"]), "D[1]": (8.65e-7, [])}
    rejects = {r["line"]: (r["reason"], r["n_copies"]) for r in snapshot_rejects(lines_df(spark, lines)).collect()}
    assert rejects["X~1.0~[Y]"] == ("conflicting", 1)
    assert {k for k, v in rejects.items() if v[0] == "malformed"} == {
        "Bad~abc~[Q]", "NoLinks~0.5", "NoBrackets~-1.0~Q", "~1.0~[]", "Gap~1.0~[P~~Q]"}


def dense_pagerank(adjacency, iterations=None, alpha=0.15, initial=None, tol=1e-15):
    names = sorted(set(adjacency) | {t for links in adjacency.values() for t in links})
    index = {n: i for i, n in enumerate(names)}
    n = len(names)
    out_degree = np.zeros(n)
    flows = []
    for src, links in adjacency.items():
        out_degree[index[src]] = len(links)
        flows.extend((index[src], index[t]) for t in links)
    r = np.full(n, 1.0 / n) if initial is None else np.array([initial.get(x, 1.0 / n) for x in names])
    step = 0
    while True:
        inflow = np.zeros(n)
        for s, t in flows:
            inflow[t] += r[s] / out_degree[s]
        d = r[out_degree == 0].sum()
        new = alpha / n + (1 - alpha) * (d / n + inflow)
        step += 1
        change = np.abs(new - r).max()
        r = new
        if (iterations is not None and step >= iterations) or (iterations is None and change < tol):
            return dict(zip(names, r))


@pytest.fixture(scope="module")
def snapshot_graph(spark, tables):
    recs = Q.records(spark, tables)
    return {r["page"]: list(r["links"]) for r in recs.collect()}, {r["page"]: r["rank"] for r in recs.collect()}


def test_ten_steps_match_dense(spark, tables, snapshot_graph):
    adjacency, _ = snapshot_graph
    expected = dense_pagerank(adjacency, 10)
    got = {r["page"]: r["rank"] for r in Q.link_ranks(spark, tables).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-12
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_converged_matches_fixed_point(spark, tables, snapshot_graph):
    adjacency, _ = snapshot_graph
    expected = dense_pagerank(adjacency, 400)
    got = {r["page"]: r["rank"] for r in Q.link_ranks_converged(spark, tables).collect()}
    assert max(abs(got[k] - expected[k]) / expected[k] for k in got) < 1e-6


def test_resume_uses_given_ranks(spark, tables, snapshot_graph):
    adjacency, given = snapshot_graph
    start = {k: v for k, v in given.items() if v is not None}
    expected = dense_pagerank(adjacency, 10, initial=start)
    got = {r["page"]: r["rank"] for r in Q.resume_ranking_from_snapshot(spark, tables).collect()}
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-12


def test_resume_in_two_legs(spark):
    recs = snapshot_records(lines_df(spark, FIXTURE))
    graph = R.prepare_graph(recs.select("page", "links"))
    three = R.pagerank(graph, 0.15, 3)
    then_seven = {r["page"]: r["rank"] for r in R.pagerank(graph, 0.15, 7, initial=three).collect()}
    for page, value in TEN_STEPS.items():
        assert then_seven[page] == pytest.approx(value, abs=1e-11)


def test_snapshot_round_trip(spark, tables):
    written = Q.write_graph_snapshot(spark, tables)
    reread = {r["page"]: (r["rank"], r["links"]) for r in snapshot_records(written.select("line")).collect()}
    original = {r["page"]: (r["rank"], r["links"]) for r in written.collect()}
    assert reread == original


def test_iteration_stats(spark, tables):
    stats = sorted(Q.link_rank_iteration_stats(spark, tables).collect(), key=lambda r: r["iteration"])
    assert [r["iteration"] for r in stats] == list(range(11))
    assert stats[0]["l1_change"] is None
    assert all(r["rank_sum"] == pytest.approx(1.0, abs=1e-9) for r in stats)


def test_iteration_stats_of_a_small_graph(spark):
    adjacency = snapshot_records(lines_df(spark, FIXTURE)).select("page", "links")
    start, one = sorted(R.iteration_stats(R.prepare_graph(adjacency), 0.15, 1).collect())
    assert start["dangling_mass"] == pytest.approx(2 / 6)
    assert one["dangling_mass"] == pytest.approx(ONE_STEP["D"] + ONE_STEP["F"])
    assert one["l1_change"] == pytest.approx(sum(abs(r - 1 / 6) for r in ONE_STEP.values()))


def test_reports(spark, tables):
    top = Q.top_pages(spark, tables).collect()
    spaced = {r["position"]: r["line"] for r in Q.ranks_report_spaced(spark, tables).collect()}
    tuples = {r["position"]: r["line"] for r in Q.ranks_report_tuple(spark, tables).collect()}
    for r in top:
        page, rank = spaced[r["position"]].split("    ")
        assert page == r["page"] and float(rank) == pytest.approx(r["rank"], rel=1e-15)
        inner = tuples[r["position"]][1:-1]
        assert inner[:inner.rfind(",")] == r["page"]


def test_rank_step_moves_no_edges(spark, tables):
    graph = Q.graph(spark, tables)
    ranks, metrics = R.initial_ranks(graph)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = R.rank_step(graph, ranks, metrics["dangling_mass"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the ranks of sources and the sums per target move.
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+?)#\d+L?(?:, (\w+?)#)?", plan)
    assert sorted(exchanges) == [("dst", ""), ("src", "block")]
    moved = plan[plan.index("Exchange hashpartitioning(src"):]
    assert "share" not in moved


def test_links_of_a_page_in_several_blocks(spark):
    lines = FIXTURE[1:] + ["A~-1.0~[B~C~B~C]"]  # parallel links leave the ranks as they are
    adjacency = snapshot_records(lines_df(spark, lines)).select("page", "links")
    graph = R.prepare_graph(adjacency, buckets=3, block_links=1)
    assert graph.edges.where("src = 'A'").agg(F.max("block")).first()[0] == 3
    ten = {r["page"]: r["rank"] for r in R.pagerank(graph, 0.15, 10).collect()}
    for page, value in TEN_STEPS.items():
        assert ten[page] == pytest.approx(value, abs=1e-11)


def test_several_alphas_in_one_loop(spark):
    recs = snapshot_records(lines_df(spark, FIXTURE))
    adj = recs.select("page", "links")
    graph = R.prepare_graph(adj)
    both = R.pagerank_for_alphas(graph, [0.15, 0.5], 10).collect()
    at_15 = {r["page"]: r["rank"] for r in both if r["alpha"] == 0.15}
    at_50 = {r["page"]: r["rank"] for r in both if r["alpha"] == 0.5}
    for page, value in TEN_STEPS.items():
        assert at_15[page] == pytest.approx(value, abs=1e-11)
    single = {r["page"]: r["rank"] for r in R.pagerank(graph, 0.5, 10).collect()}
    assert at_50 == pytest.approx(single, abs=1e-14)


def test_refreshed_ranks_equal_ranks_from_nothing(spark, tables, scratch):
    dump = links.dump(spark, tables)
    found = {r.page: r for r in link_jobs.rank_refresh_job(dump, f"{scratch}/state").collect()}
    newest = dump.agg(F.max("dump_file")).first()[0]

    def exact(lines):
        lists = dict(tuple(r) for r in L.merge_pages_pick_one(L.extract_links(lines)).select("page", "links").collect())
        names = sorted({*lists, *(t for own in lists.values() for t in own)})
        at = {name: i for i, name in enumerate(names)}
        moves = np.full((len(names), len(names)), 1 / len(names))
        for page, own in lists.items():
            if own:
                moves[at[page]] = 0
                np.add.at(moves[at[page]], [at[t] for t in own], 1 / len(own))
        ranks = np.linalg.solve(np.eye(len(names)) - 0.85 * moves.T, np.full(len(names), 0.15 / len(names)))
        return dict(zip(names, ranks.tolist(), strict=True))

    new, old = exact(dump), exact(dump.where(F.col("dump_file") < newest))
    assert {p: r["rank"] for p, r in found.items()} == pytest.approx(new, rel=1e-6)
    assert {p: r.old_rank for p, r in found.items() if r.old_rank is not None} == pytest.approx(
        {p: v for p, v in old.items() if p in new}, rel=1e-6)


def test_only_the_last_ranks_stay_stored(spark):
    graph = R.prepare_graph(spark.createDataFrame([("a", ["b"]), ("b", ["a", "c"])], "page string, links array<string>"))
    assert R.pagerank(graph, iterations=5).count() == 3
    assert len(glob.glob(f"{graph.folder.removeprefix('file:')}/ranks_*")) == 1


def test_overlap_of_top_pages(spark):
    recs = snapshot_records(lines_df(spark, FIXTURE))
    graph = R.prepare_graph(recs.select("page", "links"))
    alphas = [0.1, 0.5, 0.9]
    ranks = R.pagerank_for_alphas(graph, alphas, 10)
    tops = {a: {p for _, p in sorted(((round(r["rank"], 10), r["page"]) for r in ranks.collect() if r["alpha"] == a), reverse=True)[:3]}
            for a in alphas}
    expected = {(a, b): (len(tops[a] & tops[b]), len(tops[a] & tops[b]) / 3) for a in alphas for b in alphas if a < b}
    found = {(r["teleport_a"], r["teleport_b"]): (r["n_common"], r["overlap"]) for r in R.top_overlap(ranks, alphas, 6, 3).collect()}
    assert found == expected
    nothing = R.top_overlap(ranks.limit(0), alphas, 0).collect()
    assert [(r["n_common"], r["overlap"]) for r in nothing] == [(0, None)] * 3


def test_rank_steps_broadcast_no_ranks(spark):
    graph = R.prepare_graph(snapshot_records(lines_df(spark, FIXTURE)).select("page", "links"))
    ranks, metrics = R.initial_ranks(graph)
    for step in (R.rank_step(graph, ranks, metrics["dangling_mass"]),
                 link_jobs.snapshot_lines(graph.lists, ranks)):
        assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()


def test_only_the_core_is_ranked_at_every_step(spark, monkeypatch):
    links = {"a": ["b", "end"], "b": ["c", "c", "end"], "c": ["end"], "leaf": ["a", "b", "end"]} | {f"alone{i}": [] for i in range(15)}
    rows, store = [], R._observed_store

    def counted(*args, **kwargs):
        stored = store(*args, **kwargs)
        rows.append(stored[0].count())
        return stored

    monkeypatch.setattr(R, "_observed_store", counted)
    graph = R.prepare_graph(spark.createDataFrame(list(links.items()), "page string, links array<string>"), buckets=1)
    start = spark.createDataFrame([("a", 0.09), ("leaf", 0.04), ("end", None)], "page string, rank double")
    ranks = {r["page"]: r["rank"] for r in R.pagerank_converged(graph, tolerance=1e-3, initial=start).collect()}
    assert ranks == pytest.approx(dense_pagerank(links, len(rows) - 1, initial={"a": 0.09, "leaf": 0.04}), rel=1e-12)
    assert rows == [20] + [3] * (len(rows) - 2) + [20]


def test_settled_ranks_without_a_core(spark):
    links = {"a": ["b", "c"], "d": ["b"]} | {f"alone{i}": [] for i in range(16)}
    graph = R.prepare_graph(spark.createDataFrame(list(links.items()), "page string, links array<string>"), buckets=1)
    ranks = {r["page"]: r["rank"] for r in R.pagerank_converged(graph, tolerance=1e-7).collect()}
    assert ranks == pytest.approx(dense_pagerank(links, 400), rel=1e-6)
    assert not glob.glob(f"{graph.folder.removeprefix('file:')}/core_*")
