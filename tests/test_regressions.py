"""Small inputs, made up here, for rules that larger tables seldom touch."""

import os

import pytest
from pyspark.sql import functions as F

from skylark.functions.text import is_decimal
from skylark.operators import rank as R
from skylark.operators.components import connected_components
from skylark.plans import weather_jobs
from skylark.plans.forest_jobs import scoring_rows
from skylark.queries import links, weather
from skylark.tables import read_table
from tests.helpers import rows_of


def test_streams_read_tables_of_part_files(spark, tables, scratch):
    for name in ("observations", "page_dump"):
        read_table(spark, tables, name).limit(2000).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert rows_of(weather.streaming_station_means(spark, scratch)) == rows_of(weather.station_means(spark, scratch))
    assert links.streaming_link_extraction(spark, scratch).count() == links.extract_links(spark, scratch).count() > 0


def test_a_number_ends_its_text(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("1.5e3",), (None,)], "t string")
    assert [r[0] for r in rows.select(is_decimal("t")).collect()] == [True, False, True, False]


def test_scoring_quarantines_lines_with_a_bad_label_and_feature(spark, tables):
    lines = read_table(spark, tables, "scoring_checklists").where("line_no between 1 and 5")
    fields = F.split("line", ",")
    bad = F.transform(fields, lambda x, i: F.when(i.isin(26, 960, 2, 3, 12, 13), "bad").otherwise(x))
    lines = lines.withColumn("line", F.when(F.col("line_no") == 2, F.array_join(bad, ",")).otherwise(F.col("line")))
    usable, quarantine = scoring_rows(lines)
    assert usable.count() + quarantine.count() == lines.count()
    assert quarantine.where("line_no = 2").count() > 0


def test_ranks_that_do_not_settle_are_an_error(spark):
    adjacency = spark.createDataFrame([("a", ["b"]), ("b", ["a"]), ("c", ["a"])], "page string, links array<string>")
    graph = R.prepare_graph(adjacency, buckets=2)
    with pytest.raises(RuntimeError):
        R.pagerank_converged(graph, max_iterations=2)


def test_incremental_summaries_run_again(spark, tables, scratch):
    feed = read_table(spark, tables, "observations").limit(3000)
    runs = [rows_of(weather_jobs.incremental_station_summaries(feed, scratch)) for _ in range(2)]
    assert runs[0] == runs[1]
    assert len(os.listdir(f"{scratch}/summaries")) == 1  # the second run stored nothing


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (4, 5), (6, 6), (7, None), (9, 8), (8, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 8: 1, 9: 1, 4: 4, 5: 4, 6: 6}
