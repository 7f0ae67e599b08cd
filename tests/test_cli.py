import bz2

import pytest

from skylark.__main__ import main, resolve
from skylark.queries import weather
from skylark.tables import read_table


def test_resolve_names():
    assert resolve("weather.station_means") is weather.station_means
    for bad in ("nope.station_means", "weather._private", "weather.missing", "weather"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_run_writes_output(spark, data_root, scratch):
    main(["weather.station_summaries", f"{data_root}/sf0.001", "--output", f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["station_id", "tmin_sum", "tmin_count", "tmax_sum", "tmax_count"]
    assert written.count() == weather.station_summaries(spark, f"{data_root}/sf0.001").count()


def test_jobs_on_raw_files(spark, tables, scratch):
    # Made-up readings and pages.
    with open(f"{scratch}/feed.csv", "w") as file:
        file.write("ZZX00000001,20200101,TMAX,100,,,E\nZZX00000001,20200102,TMAX,200\nZZX00000001,20200101,TMIN,-50\n")
    main(["station-means", f"{scratch}/feed.csv", "--output", f"{scratch}/means"])
    assert [r["value"] for r in spark.read.text(f"{scratch}/means/means").collect()] == ["ZZX00000001, -50.0, 150.0"]

    page = '{}:<html><div id="bodyContent"><a href="./{}.html"/></div></html>\n'
    with bz2.open(f"{scratch}/pages.bz2", "wt") as file:
        file.write(page.format("A", "A") + page.format("B", "A") + page.format("C", "A"))
    main(["rank-pages", f"{scratch}/pages.bz2", "--output", f"{scratch}/ranks"])
    assert [r["value"].split()[0] for r in spark.read.text(f"{scratch}/ranks/top").collect()] == ["A", "C", "B"]


def test_saved_forest_scores_raw_checklists(spark, tables, scratch):
    for name in ("checklists", "scoring_checklists"):
        rows = read_table(spark, tables, name).orderBy("file_name", "line_no").collect()
        first = [r["line"] for r in rows if r["file_name"] == rows[0]["file_name"]]
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write("\n".join(first) + "\n")
    main(["train-presence", f"{scratch}/checklists.csv", "--output", f"{scratch}/forest"])
    main(["predict-presence", f"{scratch}/scoring_checklists.csv", "--model", f"{scratch}/forest/model",
          "--output", f"{scratch}/seen"])
    predictions = spark.read.option("header", True).csv(f"{scratch}/seen/predictions").count()
    assert predictions + spark.read.parquet(f"{scratch}/seen/quarantine").count() == len(first) - 1 > 0
    with pytest.raises(SystemExit):
        main(["predict-presence", scratch, "--output", f"{scratch}/none"])
