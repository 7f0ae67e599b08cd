"""Weather queries over a table folder holding ``observations.parquet``.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Where
plain SQL can state the same result, a DuckDB statement over a view named
``observations`` sits next to the function, for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylark.operators import weather as W
from skylark.plans import weather_jobs as J
from skylark.session import fresh_folder
from skylark.sources.observations import typed_observations
from skylark.tables import read_table

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_YEAR = "CASE WHEN regexp_matches(obs_date, '^[0-9]{4}') THEN CAST(substr(obs_date, 1, 4) AS INTEGER) END"

#: Counted temperature readings, shared by the statements below.
READINGS_CTE = f"""
WITH readings AS (
  SELECT station_id, obs_date, {_YEAR} AS year,
         CASE WHEN element = 'TMIN' THEN TRY_CAST(value AS DOUBLE) END AS tmin,
         CASE WHEN element = 'TMAX' THEN TRY_CAST(value AS DOUBLE) END AS tmax
  FROM observations
  WHERE element IN ('TMIN', 'TMAX') AND coalesce(regexp_matches(value, {_DECIMAL}), false)
)"""


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.temperature_readings(typed_observations(feed(spark, tables_dir)))


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row, typed: parsed value and year, flags dropped."""
    return typed_observations(feed(spark, tables_dir)).select(
        "station_id", "obs_date", "element", "value", "year", "loaded_at")


READ_OBSERVATIONS_SQL = f"""
SELECT station_id, obs_date, element,
       CASE WHEN coalesce(regexp_matches(value, {_DECIMAL}), false) THEN TRY_CAST(value AS DOUBLE) END AS value,
       {_YEAR} AS year, loaded_at
FROM observations"""


def observation_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature rows with a bad value or an unreadable year."""
    return W.observation_rejects(feed(spark, tables_dir))


OBSERVATION_REJECTS_SQL = f"""
SELECT station_id, obs_date, element, value, loaded_at,
       CASE WHEN NOT coalesce(regexp_matches(value, {_DECIMAL}), false) THEN 'bad_value' ELSE 'bad_year' END AS reason
FROM observations
WHERE element IN ('TMIN', 'TMAX')
  AND (NOT coalesce(regexp_matches(value, {_DECIMAL}), false) OR {_YEAR} IS NULL)"""


def temperature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted readings routed to ``tmin`` or ``tmax``."""
    return readings(spark, tables_dir)


TEMPERATURE_READINGS_SQL = READINGS_CTE + "\nSELECT station_id, obs_date, year, tmin, tmax FROM readings"


def station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station."""
    return W.station_means(readings(spark, tables_dir))


STATION_MEANS_SQL = READINGS_CTE + """
SELECT station_id, avg(tmin) AS tmin_avg, avg(tmax) AS tmax_avg FROM readings GROUP BY station_id"""


def station_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable per-station sums and counts."""
    return W.summarize(readings(spark, tables_dir), ["station_id"])


STATION_SUMMARIES_SQL = READINGS_CTE + """
SELECT station_id, coalesce(sum(tmin), 0) AS tmin_sum, count(tmin) AS tmin_count,
       coalesce(sum(tmax), 0) AS tmax_sum, count(tmax) AS tmax_count
FROM readings GROUP BY station_id"""


def station_year_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable per-station-year sums and counts."""
    return W.summarize(W.yearly_readings(readings(spark, tables_dir)), ["station_id", "year"])


STATION_YEAR_SUMMARIES_SQL = READINGS_CTE + """
SELECT station_id, year, coalesce(sum(tmin), 0) AS tmin_sum, count(tmin) AS tmin_count,
       coalesce(sum(tmax), 0) AS tmax_sum, count(tmax) AS tmax_count
FROM readings WHERE year IS NOT NULL GROUP BY station_id, year"""


def merged_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station means merged from per-station-year sums and counts."""
    return W.merged_means(station_year_summaries(spark, tables_dir), ["station_id"])


MERGED_STATION_MEANS_SQL = READINGS_CTE + """
SELECT station_id, avg(tmin) AS tmin_avg, avg(tmax) AS tmax_avg
FROM readings WHERE year IS NOT NULL GROUP BY station_id"""


def yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and year."""
    return W.yearly_means(readings(spark, tables_dir))


YEARLY_MEANS_SQL = READINGS_CTE + """
SELECT station_id, year, avg(tmin) AS tmin_avg, avg(tmax) AS tmax_avg
FROM readings WHERE year IS NOT NULL GROUP BY station_id, year"""


def station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-ordered list of yearly means per station."""
    return W.station_series(yearly_means(spark, tables_dir))


STATION_SERIES_SQL = READINGS_CTE + """,
yearly AS (
  SELECT station_id, year, avg(tmin) AS tmin_avg, avg(tmax) AS tmax_avg
  FROM readings WHERE year IS NOT NULL GROUP BY station_id, year
)
SELECT station_id,
       list(struct_pack(year := year, tmin_avg := tmin_avg, tmax_avg := tmax_avg) ORDER BY year) AS series
FROM yearly GROUP BY station_id"""


def all_station_yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled means per year over all stations, with the station count."""
    return W.all_station_yearly_means(readings(spark, tables_dir))


ALL_STATION_YEARLY_MEANS_SQL = READINGS_CTE + """
SELECT year, avg(tmin) AS tmin_avg, avg(tmax) AS tmax_avg, count(DISTINCT station_id) AS n_stations
FROM readings WHERE year IS NOT NULL GROUP BY year"""


def station_years_missing_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-years with only TMIN or only TMAX readings."""
    return W.station_years_missing_measure(readings(spark, tables_dir))


STATION_YEARS_MISSING_MEASURE_SQL = READINGS_CTE + """
SELECT station_id, year, CASE WHEN count(tmin) = 0 THEN 'TMIN' ELSE 'TMAX' END AS missing,
       count(*) AS n_readings
FROM readings WHERE year IS NOT NULL
GROUP BY station_id, year
HAVING (count(tmin) = 0) <> (count(tmax) = 0)"""


def station_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years without readings inside each station's first-to-last span."""
    return W.station_coverage_gaps(readings(spark, tables_dir))


STATION_COVERAGE_GAPS_SQL = READINGS_CTE + """,
present AS (SELECT DISTINCT station_id, year FROM readings WHERE year IS NOT NULL),
spans AS (SELECT station_id, min(year) AS first_year, max(year) AS last_year FROM present GROUP BY station_id)
SELECT s.station_id, g.year, s.first_year, s.last_year
FROM spans s, LATERAL (SELECT unnest(range(s.first_year, s.last_year + 1)) AS year) g
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.station_id = s.station_id AND p.year = g.year)"""


def station_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station slope of yearly mean TMAX over the years."""
    return W.station_trend(readings(spark, tables_dir))


STATION_TREND_SQL = READINGS_CTE + """,
yearly AS (
  SELECT station_id, year, avg(tmax) AS y FROM readings
  WHERE year IS NOT NULL AND tmax IS NOT NULL GROUP BY station_id, year
)
SELECT station_id, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, year) END AS tmax_slope_per_year
FROM yearly GROUP BY station_id"""


def approx_station_count_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per year."""
    return W.approx_station_count_per_year(readings(spark, tables_dir))


def approx_tmax_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate TMAX quartiles per station."""
    return W.approx_tmax_quantiles(readings(spark, tables_dir))


def station_year_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted readings written clustered by station; returns the written rows."""
    return J.station_year_layout(readings(spark, tables_dir), fresh_folder(spark, "station-year-layout"))


STATION_YEAR_LAYOUT_SQL = TEMPERATURE_READINGS_SQL


def station_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole means job; returns the written lines."""
    return J.station_means_job(feed(spark, tables_dir), fresh_folder(spark, "station-means-job"))


def station_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole series job; returns the written lines."""
    return J.station_series_job(feed(spark, tables_dir), fresh_folder(spark, "station-series-job"))


def incremental_station_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the feed day by day into a stored summary table."""
    return J.incremental_station_summaries(feed(spark, tables_dir),
                                           fresh_folder(spark, "incremental-station-summaries"))


INCREMENTAL_STATION_SUMMARIES_SQL = READINGS_CTE.replace(
    "SELECT station_id, obs_date,", "SELECT station_id, obs_date, loaded_at,") + """
SELECT station_id, coalesce(sum(tmin), 0) AS tmin_sum, count(tmin) AS tmin_count,
       coalesce(sum(tmax), 0) AS tmax_sum, count(tmax) AS tmax_count,
       avg(tmin) AS tmin_avg, avg(tmax) AS tmax_avg,
       max(CAST(timezone('UTC', loaded_at) AS DATE)) AS last_loaded_day
FROM readings GROUP BY station_id"""


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from skylark.streaming.runner import table_stream
    schema = feed(spark, tables_dir).schema
    return table_stream(spark, tables_dir, "observations", schema)


def streaming_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station means kept current by a stateful stream over the feed."""
    from skylark.streaming.jobs import current_means, running_station_summaries
    work = fresh_folder(spark, "streaming-station-means")
    running_station_summaries(_feed_stream(spark, tables_dir), ["station_id"],
                              f"{work}/table", f"{work}/checkpoint")
    return current_means(spark, f"{work}/table", ["station_id"])


STREAMING_STATION_MEANS_SQL = STATION_MEANS_SQL


def streaming_yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-year means kept current by a stateful stream, late rows included."""
    from skylark.streaming.jobs import current_means, running_station_summaries
    work = fresh_folder(spark, "streaming-yearly-means")
    running_station_summaries(_feed_stream(spark, tables_dir), ["station_id", "year"],
                              f"{work}/table", f"{work}/checkpoint")
    return current_means(spark, f"{work}/table", ["station_id", "year"])


STREAMING_YEARLY_MEANS_SQL = YEARLY_MEANS_SQL


def streaming_observation_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed feed split into clean readings and a quarantine; returns the quarantine."""
    from skylark.streaming.jobs import QUARANTINE_SCHEMA, validate_feed
    from skylark.streaming.runner import read_output
    work = fresh_folder(spark, "streaming-validation")
    validate_feed(_feed_stream(spark, tables_dir), f"{work}/outputs", f"{work}/checkpoint")
    return read_output(spark, f"{work}/outputs", "quarantine", QUARANTINE_SCHEMA)


STREAMING_OBSERVATION_VALIDATION_SQL = OBSERVATION_REJECTS_SQL


DAILY_WEATHER_SQL = f"""
WITH counted AS (
  SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element, loaded_at,
         TRY_CAST(value AS DOUBLE) AS number
  FROM observations
  WHERE element IN ('TMIN', 'TMAX', 'PRCP') AND coalesce(regexp_matches(value, {_DECIMAL}), false)
    AND coalesce(q_flag, '') = '' AND regexp_matches(obs_date, '^[0-9]{{8}}$') AND obs_date >= '00010101'
    AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
),
winners AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY loaded_at DESC, number DESC) = 1
)
SELECT station_id, obs_date, max(number) FILTER (element = 'TMIN') AS tmin,
       max(number) FILTER (element = 'TMAX') AS tmax, max(number) FILTER (element = 'PRCP') AS prcp
FROM winners GROUP BY 1, 2"""


def daily_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: one current row per station and day, stored by year."""
    return J.daily_weather_job(feed(spark, tables_dir), fresh_folder(spark, "daily-weather-job"))


STATION_RECORDS_SQL = f"""
WITH daily AS ({DAILY_WEATHER_SQL}),
measures AS (
  SELECT station_id, obs_date, 'high' AS kind, tmax AS value, tmax AS height FROM daily WHERE tmax IS NOT NULL
  UNION ALL
  SELECT station_id, obs_date, 'low', tmin, -tmin FROM daily WHERE tmin IS NOT NULL
),
beaten AS (
  SELECT *, max(height) OVER (PARTITION BY station_id, kind ORDER BY obs_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM measures
),
first_days AS (SELECT station_id, kind, height, value, min(obs_date) AS obs_date FROM measures GROUP BY ALL)
SELECT b.station_id, b.obs_date, b.kind, b.value, f.value AS previous_value, f.obs_date AS previous_date
FROM beaten b JOIN first_days f ON f.station_id = b.station_id AND f.kind = b.kind AND f.height = b.best
WHERE b.height > b.best"""


def station_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a station measured a new record high or low."""
    return W.station_records(W.daily_weather(W.checked_daily_readings(feed(spark, tables_dir))))


YEARLY_TEMPERATURE_ANOMALIES_SQL = READINGS_CTE + """,
monthly AS (
  SELECT *, substr(obs_date, 5, 2) AS month FROM readings
  WHERE year IS NOT NULL AND substr(obs_date, 5, 2) BETWEEN '01' AND '12' AND regexp_matches(substr(obs_date, 5, 2), '^[0-9]{2}$')
),
normals AS (
  SELECT station_id, month, avg(tmin) AS tmin_normal, avg(tmax) AS tmax_normal
  FROM monthly WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2
),
anomalies AS (
  SELECT year, station_id, tmin - tmin_normal AS tmin, tmax - tmax_normal AS tmax
  FROM monthly JOIN normals USING (station_id, month)
)
SELECT year, avg(tmin) AS tmin_anomaly, avg(tmax) AS tmax_anomaly, count(DISTINCT station_id) AS n_stations
FROM anomalies WHERE tmin IS NOT NULL OR tmax IS NOT NULL GROUP BY 1"""


def yearly_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean deviation from each station's own 1961-1990 normals."""
    return W.yearly_anomalies(readings(spark, tables_dir))


def temperature_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: TMAX figures of every month, year and decade from stored digests."""
    return J.temperature_digest_job(feed(spark, tables_dir), fresh_folder(spark, "temperature-digest-job"))
