import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylark.operators import links as L
from skylark.operators import weather as W
from skylark.plans import weather_jobs as WJ
from skylark.queries import weather as Q
from skylark.sources.observations import typed_observations
from skylark.streaming import jobs as S
from skylark.streaming.runner import file_stream, read_output
from skylark.tables import read_table
from tests.helpers import rows_of


def write_one_file(df, path):
    """Write ``df`` as a single Parquet file at ``path``."""
    tmp = f"{path}.tmp"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-") and f.endswith(".parquet")][0]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shutil.copy(f"{tmp}/{part}", path)


def land_in_files(df, folder, n_files, prefix):
    """Split a table into ``n_files`` single Parquet files by arrival order."""
    ordered = df.withColumn("_bucket", F.ntile(n_files).over(
        Window.orderBy("loaded_at", "station_id", "obs_date")))
    for i in range(1, n_files + 1):
        write_one_file(ordered.where(F.col("_bucket") == i).drop("_bucket"),
                       f"{folder}/{prefix}-{i:03d}.parquet")


def test_stream_means_survive_restart(spark, tables, scratch):
    feed = read_table(spark, tables, "observations")
    staged = f"{scratch}/staged"
    land_in_files(feed, staged, 6, "observations")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    names = sorted(n for n in os.listdir(staged) if n.endswith(".parquet"))
    for name in names[:3]:
        shutil.copy(f"{staged}/{name}", f"{landing}/{name}")
    S.running_station_summaries(file_stream(spark, landing, "observations-*", feed.schema),
                                ["station_id"], f"{scratch}/table", f"{scratch}/ckpt")
    for name in names[3:]:
        shutil.copy(f"{staged}/{name}", f"{landing}/{name}")
    S.running_station_summaries(file_stream(spark, landing, "observations-*", feed.schema),
                                ["station_id"], f"{scratch}/table", f"{scratch}/ckpt")
    got = S.current_means(spark, f"{scratch}/table", ["station_id"])
    assert rows_of(got) == rows_of(Q.station_means(spark, tables))


def test_validation_exactly_once(spark, tables, scratch):
    feed = read_table(spark, tables, "observations")
    land_in_files(feed, f"{scratch}/landing", 4, "observations")
    for _ in range(2):  # the second run finds nothing new
        S.validate_feed(file_stream(spark, f"{scratch}/landing", "observations-*", feed.schema),
                        f"{scratch}/out", f"{scratch}/ckpt")
    quarantine = read_output(spark, f"{scratch}/out", "quarantine", S.QUARANTINE_SCHEMA)
    assert rows_of(quarantine) == rows_of(W.observation_rejects(feed))
    clean = read_output(spark, f"{scratch}/out", "clean",
                        "station_id string, obs_date string, element string, value string, loaded_at timestamp")
    temps = feed.where(F.col("element").isin("TMIN", "TMAX"))
    assert clean.count() + quarantine.count() == temps.count()


def test_link_stream_matches_batch(spark, tables, scratch):
    dump = read_table(spark, tables, "page_dump")
    for i, name in enumerate(sorted(r["dump_file"] for r in dump.select("dump_file").distinct().collect())):
        write_one_file(dump.where(F.col("dump_file") == name), f"{scratch}/landing/page_dump-{i:03d}.parquet")
    S.extract_links_stream(file_stream(spark, f"{scratch}/landing", "page_dump-*", dump.schema),
                           f"{scratch}/out", f"{scratch}/ckpt")
    records = read_output(spark, f"{scratch}/out", "records", "dump_file string, page string, links array<string>")
    rejected = read_output(spark, f"{scratch}/out", "rejected", "dump_file string, line string, reason string")
    assert rows_of(records) == rows_of(L.extract_links(dump))
    assert rows_of(rejected) == rows_of(L.rejected_dump_lines(dump))


def test_incremental_summaries_resume(spark, tables, scratch):
    feed = read_table(spark, tables, "observations")
    day = WJ.utc_day(F.col("loaded_at"))
    cutoff = feed.agg(F.percentile_approx("loaded_at", 0.5).alias("mid")).select(
        WJ.utc_day(F.col("mid"))).collect()[0][0]
    # The first run sees only the days before the cutoff day, complete.
    WJ.incremental_station_summaries(feed.where(day < F.lit(cutoff)),
                                     f"{scratch}/table")
    # The second run sees the whole feed; days applied by the first run are skipped.
    resumed = WJ.incremental_station_summaries(feed, f"{scratch}/table")
    readings = W.temperature_readings(typed_observations(feed))
    expected = W.with_means(W.summarize(readings, ["station_id"]))
    cols = ["station_id", "tmin_sum", "tmin_count", "tmax_sum", "tmax_count", "tmin_avg", "tmax_avg"]
    assert rows_of(resumed.select(*cols)) == rows_of(expected.select(*cols))
