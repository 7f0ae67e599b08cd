from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from skylark.operators import weather as W
from skylark.plans import weather_jobs as J
from skylark.queries import weather as Q
from skylark.sources.observations import read_feed_csv, typed_observations
from tests.helpers import rows_of, sql_rows

# Made-up feed records: two stations with temperatures, one without, a
# station id containing TMAX, and odd rows (bad value, bad year, lower-case
# element, an exact repeat).
FEED_CSV = """S1,18820101,TMAX,40,,,E,
S1,18800101,TMAX,10,,,E,
S1,18800102,TMAX,20,,,E,
S1,18800101,TMIN,-5,,,E,
S1,18800101,PRCP,99,,,E,
S2,18800101,TMIN,-2
S2,18800102,TMIN,0
S3,18800101,PRCP,7,,,E,
TMAX4,18800101,PRCP,7,,,E,
S4,18x01101,TMAX,5
S4,19000101,TMAX,T
S4,19000101,tmax,50
S5,19010101,TMIN,-1
S5,19010101,TMIN,-1
"""


@pytest.fixture()
def feed(spark, scratch):
    path = f"{scratch}/feed.csv"
    with open(path, "w") as fh:
        fh.write(FEED_CSV)
    return read_feed_csv(spark, path)


def test_station_means_golden(feed):
    readings = W.temperature_readings(typed_observations(feed))
    got = {r["station_id"]: (r["tmin_avg"], r["tmax_avg"]) for r in W.station_means(readings).collect()}
    assert got["S1"] == (-5.0, pytest.approx(70 / 3))
    assert got["S2"] == (-1.0, None)
    assert got["S4"] == (None, 5.0)
    assert got["S5"] == (-1.0, None)
    assert "S3" not in got and "TMAX4" not in got


def test_means_job_text(feed, scratch):
    lines = {r["station_id"]: r["line"] for r in J.station_means_job(feed, f"{scratch}/out").collect()}
    assert lines["S1"] == "S1, -5.0, 23.333334"
    assert lines["S2"] == "S2, -1.0, None"
    assert lines["S5"] == "S5, -1.0, None"
    quarantined = feed.sparkSession.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [(r["station_id"], r["reason"]) for r in quarantined] == [("S4", "bad_value")]


def test_series_job_text(feed, scratch):
    lines = {r["station_id"]: r["line"] for r in J.station_series_job(feed, f"{scratch}/out").collect()}
    assert lines["S1"] == "S1, [(1880, -5.0, 15.0), (1882, None, 40.0)]"
    assert lines["S2"] == "S2, [(1880, -1.0, None)]"
    assert "S4" not in lines  # its only TMAX with a number has an unreadable year
    reasons = sorted(r["reason"] for r in feed.sparkSession.read.parquet(f"{scratch}/out/quarantine").collect())
    assert reasons == ["bad_value", "bad_year"]


def test_merged_means_never_average_means(feed):
    readings = W.temperature_readings(typed_observations(feed))
    yearly = W.summarize(W.yearly_readings(readings), ["station_id", "year"])
    merged = {r["station_id"]: r["tmax_avg"] for r in W.merged_means(yearly, ["station_id"]).collect()}
    assert merged["S1"] == pytest.approx(70 / 3)


def test_summaries_merge_over_any_split(spark, tables):
    readings = Q.readings(spark, tables)
    parts = readings.randomSplit([0.2, 0.3, 0.5], seed=7)
    partials = None
    for p in parts:
        s = W.summarize(p, ["station_id"])
        partials = s if partials is None else partials.unionByName(s)
    merged = W.merged_means(partials, ["station_id"])
    assert rows_of(merged) == rows_of(W.station_means(readings))


def test_series_explodes_to_yearly_means(spark, tables):
    series = Q.station_series(spark, tables)
    exploded = series.select("station_id", F.explode("series").alias("e")).select(
        "station_id", "e.year", "e.tmin_avg", "e.tmax_avg")
    assert rows_of(exploded) == rows_of(Q.yearly_means(spark, tables))


@pytest.mark.parametrize("name", [
    "read_observations", "observation_rejects", "temperature_readings", "station_means",
    "station_summaries", "station_year_summaries", "merged_station_means", "yearly_means",
    "station_series", "all_station_yearly_means", "station_years_missing_measure",
    "station_coverage_gaps", "station_trend",
])
def test_queries_match_sql(spark, tables, duck, name):
    got = getattr(Q, name)(spark, tables)
    assert rows_of(got) == sql_rows(duck, getattr(Q, name.upper() + "_SQL"))


def test_station_year_layout_files(spark, tables, scratch):
    readings = Q.readings(spark, tables)
    out = J.station_year_layout(readings, f"{scratch}/layout")
    assert rows_of(out) == rows_of(readings)
    per_file = out.withColumn("file", F.input_file_name())
    assert per_file.groupBy("station_id").agg(F.count_distinct("file").alias("n")).where("n > 1").count() == 0
    # Within each file rows are sorted by station and then year, NULLs last.
    for f in [r["file"] for r in per_file.select("file").distinct().collect()][:5]:
        keys = [(r["station_id"], r["year"]) for r in
                spark.read.parquet(f).select("station_id", "year").collect()]
        as_sortable = [(s, y is None, y or 0) for s, y in keys]
        assert as_sortable == sorted(as_sortable)


def test_approximations_within_bounds(spark, tables, duck):
    approx = {r["year"]: r["approx_stations"] for r in Q.approx_station_count_per_year(spark, tables).collect()}
    exact = dict(duck.execute(Q.ALL_STATION_YEARLY_MEANS_SQL.replace(
        "SELECT year, avg(tmin) AS tmin_avg, avg(tmax) AS tmax_avg, count(DISTINCT station_id) AS n_stations",
        "SELECT year, count(DISTINCT station_id)")).fetchall())
    assert set(approx) == set(exact)
    assert all(abs(approx[y] - exact[y]) <= 0.05 * exact[y] for y in exact)

    values = {}
    for r in Q.readings(spark, tables).where("tmax IS NOT NULL").select("station_id", "tmax").collect():
        values.setdefault(r["station_id"], []).append(r["tmax"])
    for r in Q.approx_tmax_quantiles(spark, tables).collect():
        xs = sorted(values[r["station_id"]])
        n = len(xs)
        assert r["n_readings"] == n
        assert r["q25"] <= r["q50"] <= r["q75"]
        for q, p in ((r["q25"], 0.25), (r["q50"], 0.5), (r["q75"], 0.75)):
            lo = sum(1 for x in xs if x < q)
            hi = sum(1 for x in xs if x <= q)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


# Made-up readings of one station and element; the last good one must win.
DAILY_ROWS = [
    ("S1", "20010203", "TMAX", "10", None, 1), ("S1", "20010203", "TMAX", "30", "", 2), ("S1", "20010203", "TMAX", "20", None, 2),
    ("S1", "20010203", "TMAX", "99", "G", 3), ("S1", "20010203", "TMIN", "-4.5", None, 1), ("S1", "20010203", "SNOW", "7", None, 1),
    ("S1", "20010230", "PRCP", "1", None, 1), ("S1", "2001020", "PRCP", "1", None, 1), ("S1", "00000101", "PRCP", "1", None, 1),
    ("S1", "20010204", "PRCP", "T", "G", 1), ("s1", "20010204", "PRCP", "0", None, 1), ("s1", "20010204", "PRCP", "0", None, 1),
]


def test_daily_weather_keeps_the_latest_good_reading(spark, scratch):
    feed = spark.createDataFrame(DAILY_ROWS, "station_id string, obs_date string, element string, value string, q_flag string, t long")
    feed = feed.withColumn("loaded_at", F.timestamp_seconds("t"))
    daily = J.daily_weather_job(feed, f"{scratch}/daily")
    assert sorted((r.station_id, str(r.obs_date), r.tmin, r.tmax, r.prcp) for r in daily.collect()) == [
        ("S1", "2001-02-03", -4.5, 30.0, None), ("s1", "2001-02-04", None, None, 0.0)]
    rejected = spark.read.parquet(f"{scratch}/daily/quarantine")
    assert sorted((r.obs_date, r.reason) for r in rejected.collect()) == [
        ("00000101", "bad_date"), ("2001020", "bad_date"), ("20010203", "failed_quality"),
        ("20010204", "bad_value"), ("20010230", "bad_date")]
    assert spark.read.parquet(f"{scratch}/daily/daily").where("year = 2001").count() == 2


def test_daily_weather_matches_sql(spark, tables, duck):
    assert rows_of(Q.daily_weather_job(spark, tables)) == sql_rows(duck, Q.DAILY_WEATHER_SQL)


def test_station_records_match_sql(spark, tables, duck):
    assert rows_of(Q.station_records(spark, tables)) == sql_rows(duck, Q.STATION_RECORDS_SQL)


def test_equal_and_first_values_are_no_records(spark):
    rows = [("A", "2001-01-01", 5.0, None), ("A", "2001-01-02", 5.0, 1.0), ("A", "2001-01-09", 6.0, 1.0),
            ("A", "2001-02-01", None, 0.5), ("B", "2001-01-05", 9.0, None), (None, "2001-01-05", None, None)]
    daily = spark.createDataFrame(rows, "station_id string, day string, tmax double, tmin double").withColumn("obs_date", F.to_date("day"))
    found = sorted((r.station_id, str(r.obs_date), r.kind, r.value, r.previous_value, str(r.previous_date))
                   for r in W.station_records(daily).collect())
    assert found == [("A", "2001-01-09", "high", 6.0, 5.0, "2001-01-01"), ("A", "2001-02-01", "low", 0.5, 1.0, "2001-01-02")]


def test_anomalies_match_sql(spark, tables, duck):
    found = {r["year"]: tuple(r)[1:] for r in Q.yearly_temperature_anomalies(spark, tables).collect()}
    expected = {year: tuple(rest) for year, *rest in duck.execute(Q.YEARLY_TEMPERATURE_ANOMALIES_SQL).fetchall()}
    assert found.keys() == expected.keys()
    for year, values in expected.items():
        assert found[year] == pytest.approx(values, abs=1e-6), year


def test_a_constant_shift_of_a_station_changes_no_anomaly(spark):
    rows = [("A", f"{y}0{m}01", y, float(y % 7 + m), None) for y in range(1955, 2000, 3) for m in (1, 2)]
    rows += [("B", "19700101", 1970, None, 5.0), ("B", "19990101", 1999, None, 8.0), ("C", "19990101", 1999, 1.0, None)]
    schema = "station_id string, obs_date string, year int, tmin double, tmax double"
    plain = spark.createDataFrame(rows, schema)
    moved = plain.withColumn("tmin", F.col("tmin") + F.when(F.col("station_id") == "A", 100).otherwise(0))
    found = {r["year"]: r for r in W.yearly_anomalies(plain).collect()}
    assert found[1999].tmax_anomaly == 3.0 and found[1999].tmin_anomaly is None and found[1999].n_stations == 1
    assert rows_of(W.yearly_anomalies(moved)) == rows_of(W.yearly_anomalies(plain))


def test_digests_answer_any_period(spark, tables, duck, scratch):
    feed = Q.feed(spark, tables)
    first = feed.where(F.to_date("loaded_at") < "2026-02-01")
    J.temperature_digest_job(first, f"{scratch}/digests").count()
    found = {r.period: r for r in J.temperature_digest_job(feed, f"{scratch}/digests").collect()}
    values, stations = {}, {}
    for station, day, value in duck.execute(Q.READINGS_CTE + """
            SELECT station_id, strftime(try_strptime(obs_date, '%Y%m%d'), '%Y-%m'), tmax FROM readings
            WHERE tmax IS NOT NULL AND regexp_matches(obs_date, '^[0-9]{8}$') AND obs_date >= '00010101'
              AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL""").fetchall():
        for period in (day, day[:4], day[:3] + "0s"):
            values.setdefault(period, []).append(value)
            stations.setdefault(period, set()).add(station)
    assert found.keys() == values.keys()
    for period, own in values.items():
        own.sort()
        r, n = found[period], len(own)
        assert r.n_readings == n
        assert r.approx_stations == pytest.approx(len(stations[period]), rel=0.05)
        for q, share in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            low, high = bisect_left(own, q) + 1, bisect_right(own, q)
            assert low <= high and low - 0.01 * n - 1 <= share * n <= high + 0.01 * n + 1, period
