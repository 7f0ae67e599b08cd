"""Whole weather jobs: read the feed, write results and quarantines.

Each job takes the raw feed as a DataFrame (see
:mod:`skylark.sources.observations` for readers) and an output folder on
shared storage, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions.text import before_first
from skylark.operators import weather as W
from skylark.sinks.batches import BatchStore
from skylark.sinks.text import write_lines
from skylark.sources.observations import typed_observations


def _with_loaded_at(feed: DataFrame) -> DataFrame:
    if "loaded_at" in feed.columns:
        return feed
    return feed.withColumn("loaded_at", F.lit(None).cast("timestamp"))


def _read_lines(feed: DataFrame, path: str) -> DataFrame:
    lines = feed.sparkSession.read.text(path)
    return lines.select(before_first("value", ",").alias("station_id"), F.col("value").alias("line"))


def station_means_job(feed: DataFrame, out_dir: str) -> DataFrame:
    """Per-station mean TMIN/TMAX as ``STATION, TMIN, TMAX`` text lines.

    Writes ``<out_dir>/means`` (text) and ``<out_dir>/quarantine`` (Parquet:
    temperature rows whose value is missing or not a number).
    """
    feed = _with_loaded_at(feed)
    rejects = W.observation_rejects(feed).where(F.col("reason") == "bad_value")
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    readings = W.temperature_readings(typed_observations(feed))
    write_lines(W.means_lines(W.station_means(readings)), f"{out_dir}/means")
    return _read_lines(feed, f"{out_dir}/means")


def station_series_job(feed: DataFrame, out_dir: str) -> DataFrame:
    """Per-station yearly means as ``STATION, [(Y, TMIN, TMAX), ...]`` lines.

    Writes ``<out_dir>/series`` (text) and ``<out_dir>/quarantine`` (Parquet:
    temperature rows with a bad value or an unreadable year).
    """
    feed = _with_loaded_at(feed)
    W.observation_rejects(feed).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    readings = W.temperature_readings(typed_observations(feed))
    write_lines(W.series_lines(W.station_series(W.yearly_means(readings))), f"{out_dir}/series")
    return _read_lines(feed, f"{out_dir}/series")


def daily_weather_job(feed: DataFrame, out_dir: str) -> DataFrame:
    """One current row per station and day, stored by year.

    Writes ``<out_dir>/daily`` (Parquet, one folder per year) and
    ``<out_dir>/quarantine`` (TMIN, TMAX and PRCP rows that cannot be used, with
    the reason).  Returns the daily table, read back.
    """
    checked = W.checked_daily_readings(_with_loaded_at(feed))
    (checked.where(F.col("reason").isNotNull()).drop("day", "number")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    daily = W.daily_weather(checked).withColumn("year", F.year("obs_date"))
    # Rows of a year come together in few files; a large year is split again.
    daily.hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(f"{out_dir}/daily")
    stored = feed.sparkSession.read.schema(daily.schema).parquet(f"{out_dir}/daily")
    return stored.select("station_id", "obs_date", *[e.lower() for e in W.DAILY_ELEMENTS])


def temperature_digest_job(feed: DataFrame, table_root: str) -> DataFrame:
    """Answer questions on TMAX for months, years and decades from stored digests.

    Each UTC day of ``loaded_at`` is a batch that adds its own digests to the table
    under ``table_root``; batches that are already there are not read again.  Digests
    are kept per day, so they can be merged for any span of days.  Returns
    ``period, n_readings, approx_stations, q25, q50, q75``, from the table alone.
    """
    store = BatchStore(feed.sparkSession, table_root)
    new = store.pending(feed, utc_day(F.col("loaded_at")))
    if not new.isEmpty():
        readings = W.temperature_readings(typed_observations(new), carry=["loaded_at"])
        named = F.coalesce(utc_day(F.col("loaded_at")).cast("string"), F.lit("-"))
        digests = W.daily_digests(readings.withColumn("batch", named), ["batch"])
        store.commit(new, {"digests": digests.hint("rebalance", "batch")})
    digests = store.read("digests", W.DIGEST_SCHEMA)
    year = F.date_format("day", "yyyy")
    periods = F.array(F.date_format("day", "yyyy-MM"), year, F.concat(F.left(year, F.lit(3)), F.lit("0s")))
    return W.merged_digests(digests.withColumn("period", F.explode(periods)), ["period"])


def station_year_layout(readings: DataFrame, out_dir: str) -> DataFrame:
    """Write counted readings clustered by station, sorted by station and year.

    All rows of a station land in one task and so in one file.
    """
    W.cluster_by_station(readings).write.mode("errorifexists").parquet(out_dir)
    return readings.sparkSession.read.parquet(out_dir)


def utc_day(ts) -> "F.Column":
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / micros_per_day).cast("int"))


def incremental_station_summaries(feed: DataFrame, table_root: str) -> DataFrame:
    """Maintain per-station sums and counts, one arrival day at a time.

    Each UTC day of ``loaded_at`` is a batch with its own part of the stored
    table and its own log entry.  Logged days are left out of the feed before it
    is summarised, so no day is counted twice and a run costs what its new
    days cost.  Several new days are summarised in one pass.  A day is a unit:
    run the job over complete days only.  Returns the stored summaries, merged
    per station, with means.
    """
    store = BatchStore(feed.sparkSession, table_root)
    day = utc_day(F.col("loaded_at"))
    new = store.pending(feed, day)
    if not new.isEmpty():
        readings = W.temperature_readings(typed_observations(new), carry=["loaded_at"]).withColumn("day", day)
        days = W.summarize(readings, ["day", "station_id"])
        named = F.coalesce(F.col("day").cast("string"), F.lit("-"))
        store.commit(new, {"summaries": days.withColumn("batch", named).hint("rebalance", "batch")})
    rows = store.read("summaries", f"day date, station_id string, {W.SUMMARY_SCHEMA}")
    merged = rows.groupBy("station_id").agg(*[F.sum(c).alias(c) for c in W.SUMMARY_COLUMNS],
                                            F.max("day").alias("last_loaded_day"))
    return W.with_means(merged).select(
        "station_id", "tmin_sum", "tmin_count", "tmax_sum", "tmax_count",
        "tmin_avg", "tmax_avg", "last_loaded_day")
