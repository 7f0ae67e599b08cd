"""Related pages, connected groups and the word index against plain loops."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from skylark.operators import graph, links
from skylark.operators.related import related_pages
from skylark.plans.link_jobs import search_index_job
from skylark.queries import links as queries


@pytest.fixture(scope="module")
def lists():
    """Made-up link lists with hubs, repeated links, islands and odd names."""
    rng = random.Random(4)
    names = [f"{rng.choice('aZé😀')}{i}" for i in range(60)]
    table = {n: rng.sample(names, rng.choice([0, 1, 3, 9])) for n in names[:45]}
    table[names[0]] = names[1:50] + names[1:4]
    return table | {"alone": [], "pair": ["other"]}


@pytest.mark.parametrize("part_links", [500, 7])
def test_related_pages_match_all_pairs(spark, lists, part_links):
    sources = defaultdict(set)
    for page, own in lists.items():
        for target in own:
            sources[target].add(page)
    found = defaultdict(list)
    for a, b in combinations(sources, 2):
        common = len(sources[a] & sources[b])
        if common:
            similarity = common / len(sources[a] | sources[b])
            found[a].append((-similarity, -common, b))
            found[b].append((-similarity, -common, a))
    expected = {(page, i, other, -common, -similarity) for page, own in found.items()
                for i, (similarity, common, other) in enumerate(sorted(own)[:10], 1)}
    adjacency = spark.createDataFrame(list(lists.items()), "page string, links array<string>").repartition(3)
    got = [tuple(r) for r in related_pages(adjacency, part_links=part_links).collect()]
    assert len(got) == len(expected)
    assert set(got) == expected


def test_components_join_links_in_both_directions(spark, lists):
    groups = {n: {n} for n in [*lists, *(t for own in lists.values() for t in own)]}
    for page, own in lists.items():
        for target in own:
            if groups[page] is not groups[target]:
                groups[page] |= groups[target]
                for n in groups[target]:
                    groups[n] = groups[page]
    adjacency = spark.createDataFrame(list(lists.items()), "page string, links array<string>")
    got = {tuple(r) for r in graph.page_components(adjacency).collect()}
    assert got == {(n, min(g), len(g)) for n, g in groups.items()}
    assert ("alone", "alone", 1) in got and ("pair", "other", 2) in got


# Made-up pages with tags inside words, entities, comments and text outside the content.
PAGES = [
    'A:<html>outside<div id="bodyContent">Basin basin <b>Ba</b>sin x-1é <!-- hidden -->café &amp; &#65;b'
    '<a href="./B.html" title="no">link</a></div>after</html>',
    'A:<html><DIV id="BODYCONTENT">BASIN up<!-- -->on</DIV></html>',
    'B:<html><div id="bodyContent">basin & range</div></html>',
    'C:<html><div id="bodyContent"/></html>', "D:<html>basin<br></html>", "E~:<html/>", "nothing",
]


def test_page_words(spark):
    dump = spark.createDataFrame([(p,) for p in [*PAGES, PAGES[2]]], "line string")
    got = {(r.word, r.page): r.n_uses for r in links.page_words(dump).collect()}
    assert got == {
        ("basin", "A"): 3, ("ba", "A"): 1, ("sin", "A"): 1, ("x", "A"): 1, ("1é", "A"): 1, ("café", "A"): 1,
        ("ab", "A"): 1, ("link", "A"): 1, ("upon", "A"): 1, ("basin", "B"): 1, ("range", "B"): 1}


def test_index_lists_pages_by_rank(spark, scratch):
    dump = spark.createDataFrame([("f", p) for p in PAGES], "dump_file string, line string")
    index = search_index_job(dump, f"{scratch}/job").where("word = 'basin'").collect()
    assert [r.page for r in index] == ["B", "A"]
    assert index[0]["rank"] > index[1]["rank"]


def test_index_covers_the_dump(spark, tables):
    index = queries.search_index_job(spark, tables)
    assert index.where("rank is null or n_uses < 1").count() == 0
    assert index.select("word", "page").distinct().count() == index.count()
    words = Counter(r.word for r in index.select("word").collect())
    assert all(re.fullmatch(r"\w+", w) and w == w.lower() for w in words)
