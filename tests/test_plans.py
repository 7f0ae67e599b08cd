"""Checks on the physical plans of representative queries."""

import re

from skylark.queries import links, snapshot, weather


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_means_aggregates_partially_and_prunes(spark, tables):
    plan = executed_plan(weather.station_means(spark, tables))
    assert "partial_avg" in plan
    read = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert read == "struct<station_id:string,element:string,value:string>"
    assert "element" in re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)


def test_top_pages_has_no_global_sort(spark, tables):
    plan = executed_plan(snapshot.top_pages(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_link_parser_runs_once_per_line(spark, tables):
    plan = executed_plan(links.extract_links(spark, tables))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
