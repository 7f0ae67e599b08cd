"""Station temperature statistics.

Means are always computed from sums and counts, so any split of the input
can be summarised separately and merged later with the same result; a mean
of means is never taken.  Every aggregate here is algebraic, so Spark runs a
partial aggregate before the shuffle and a station holding a large share of
the rows costs no more network than any other station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.functions.text import as_col, is_decimal, jvm_float_text, parse_decimal, year_prefix
from skylark.sources.observations import TEMPERATURE_ELEMENTS, is_temperature

SUMMARY_COLUMNS = ("tmin_sum", "tmin_count", "tmax_sum", "tmax_count")
SUMMARY_SCHEMA = "tmin_sum double, tmin_count long, tmax_sum double, tmax_count long"


def temperature_readings(typed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Counted readings, one row each, routed to a ``tmin`` or ``tmax`` column.

    ``typed`` is the output of :func:`skylark.sources.observations.typed_observations`.
    A reading counts when its element is exactly ``TMIN`` or ``TMAX`` and its
    value parsed.  Repeated rows stay repeated.  ``carry`` names further
    input columns to keep.
    """
    return (typed
            .where(is_temperature("element") & F.col("value").isNotNull())
            .select(
                "station_id", "obs_date", "year",
                F.when(F.col("element") == "TMIN", F.col("value")).alias("tmin"),
                F.when(F.col("element") == "TMAX", F.col("value")).alias("tmax"),
                *carry,
            ))


def observation_rejects(feed: DataFrame) -> DataFrame:
    """Temperature records the statistics cannot use, with a reason.

    Only ``TMIN``/``TMAX`` rows are examined.  ``bad_value``: the value is
    missing or not a decimal number.  ``bad_year``: the date does not start
    with four digits.  A row with both problems is ``bad_value``.
    """
    reason = (F.when(~is_decimal("value"), F.lit("bad_value"))
              .when(year_prefix("obs_date").isNull(), F.lit("bad_year")))
    return (feed
            .where(F.col("element").isin(*TEMPERATURE_ELEMENTS))
            .select("station_id", "obs_date", "element", "value", "loaded_at",
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def summarize(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial aggregate: per key, the sum and count of each measure.

    A sum is 0 when its measure has no reading.  Summing the columns over
    any split of ``readings`` gives the same totals.
    """
    return readings.groupBy(*keys).agg(
        F.coalesce(F.sum("tmin"), F.lit(0.0)).alias("tmin_sum"),
        F.count("tmin").alias("tmin_count"),
        F.coalesce(F.sum("tmax"), F.lit(0.0)).alias("tmax_sum"),
        F.count("tmax").alias("tmax_count"),
    )


def with_means(summaries: DataFrame) -> DataFrame:
    """Add ``tmin_avg``/``tmax_avg`` = sum / count (NULL for a zero count)."""
    return summaries.select(
        "*",
        F.when(F.col("tmin_count") > 0, F.col("tmin_sum") / F.col("tmin_count")).alias("tmin_avg"),
        F.when(F.col("tmax_count") > 0, F.col("tmax_sum") / F.col("tmax_count")).alias("tmax_avg"),
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final aggregate: add up sums and counts per key (no division)."""
    return summaries.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in SUMMARY_COLUMNS])


def merged_means(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Means per key from partial summaries: total sum over total count."""
    return with_means(merge_summaries(summaries, keys)).select(*keys, "tmin_avg", "tmax_avg")


def station_means(readings: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station, each over its own readings."""
    return readings.groupBy("station_id").agg(
        F.avg("tmin").alias("tmin_avg"), F.avg("tmax").alias("tmax_avg"))


def yearly_readings(readings: DataFrame) -> DataFrame:
    """Counted readings that have a readable year."""
    return readings.where(F.col("year").isNotNull())


def yearly_means(readings: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station and year (years with readings only)."""
    return (yearly_readings(readings)
            .groupBy("station_id", "year")
            .agg(F.avg("tmin").alias("tmin_avg"), F.avg("tmax").alias("tmax_avg")))


def station_series(yearly: DataFrame) -> DataFrame:
    """One year-ordered list of yearly means per station.

    A station's list has one entry per year with readings, so its size is
    bounded by the span of years, not by the number of readings.
    """
    entry = F.struct(F.col("year").cast("int").alias("year"),
                     F.col("tmin_avg").alias("tmin_avg"),
                     F.col("tmax_avg").alias("tmax_avg"))
    return (yearly.groupBy("station_id")
            .agg(F.array_sort(F.collect_list(entry)).alias("series")))


def all_station_yearly_means(readings: DataFrame) -> DataFrame:
    """Pooled means per year over all stations, and the number of stations.

    Built from per-station-year summaries: the pooled mean weighs every
    reading equally, and each station contributes one summary row per year,
    so counting summary rows counts distinct stations without a distinct
    aggregate.
    """
    per_station_year = summarize(yearly_readings(readings), ["station_id", "year"])
    pooled = per_station_year.groupBy("year").agg(
        F.sum("tmin_sum").alias("tmin_sum"), F.sum("tmin_count").alias("tmin_count"),
        F.sum("tmax_sum").alias("tmax_sum"), F.sum("tmax_count").alias("tmax_count"),
        F.count(F.lit(1)).alias("n_stations"))
    return with_means(pooled).select("year", "tmin_avg", "tmax_avg", "n_stations")


def station_years_missing_measure(readings: DataFrame) -> DataFrame:
    """Station-years with readings of exactly one of TMIN and TMAX."""
    s = summarize(yearly_readings(readings), ["station_id", "year"])
    return (s.where((F.col("tmin_count") == 0) != (F.col("tmax_count") == 0))
            .select("station_id", "year",
                    F.when(F.col("tmin_count") == 0, F.lit("TMIN")).otherwise(F.lit("TMAX")).alias("missing"),
                    (F.col("tmin_count") + F.col("tmax_count")).alias("n_readings")))


def station_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Years without temperature readings inside each station's span.

    One row per station and missing year between its first and last year
    with readings.  A station's candidate years are generated from its own
    span (at most the width of the feed's time range), then the years it
    has are removed with an anti-join on (station, year), which is
    co-partitioned with the per-station-year summary.
    """
    present = yearly_readings(readings).groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("n"))
    spans = present.groupBy("station_id").agg(F.min("year").alias("first_year"),
                                              F.max("year").alias("last_year"))
    candidates = spans.select(
        "station_id", "first_year", "last_year",
        F.explode(F.sequence("first_year", "last_year")).alias("year"))
    return (candidates.join(present.select("station_id", "year"), ["station_id", "year"], "left_anti")
            .select("station_id", "year", "first_year", "last_year"))


def station_trend(readings: DataFrame) -> DataFrame:
    """Least-squares slope of yearly mean TMAX against the year, per station.

    Uses the station's yearly means (one point per year with TMAX readings)
    and the algebraic sums n, sum x, sum y, sum xy and sum x^2, so both
    steps aggregate partially.  The slope is NULL for a station with fewer
    than two such years.
    """
    yearly = (yearly_readings(readings).where(F.col("tmax").isNotNull())
              .groupBy("station_id", "year").agg(F.avg("tmax").alias("y")))
    x = F.col("year").cast("double")
    sums = yearly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_years"), F.sum(x).alias("sx"), F.sum("y").alias("sy"),
        F.sum(x * F.col("y")).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    denominator = F.col("n_years") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("n_years") >= 2) & (denominator != 0),
                   (F.col("n_years") * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator)
    return sums.select("station_id", "n_years", "first_year", "last_year",
                       slope.alias("tmax_slope_per_year"))


def approx_station_count_per_year(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting stations per year.

    The sketch is merged map-side, so each task ships one small sketch per
    year whatever the number of readings.
    """
    return (yearly_readings(readings).groupBy("year")
            .agg(F.approx_count_distinct("station_id", rsd).cast("double").alias("approx_stations")))


def approx_tmax_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of each station's TMAX readings.

    ``percentile_approx`` keeps a mergeable quantile summary per station,
    so a station with a large share of the feed is summarised in parallel.
    The returned values are always actual readings; the rank error is at
    most ``n / accuracy``.
    """
    q = F.percentile_approx("tmax", [0.25, 0.5, 0.75], accuracy)
    return (readings.where(F.col("tmax").isNotNull())
            .groupBy("station_id")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("n_readings"))
            .select("station_id", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"), "n_readings"))


def cluster_by_station(readings: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Lay rows out for per-station scans: one partition per station group,
    rows ordered by station and year (NULL years last)."""
    parts = (readings.repartition(num_partitions, "station_id") if num_partitions
             else readings.repartition("station_id"))
    return parts.sortWithinPartitions(F.col("station_id"), F.col("year").asc_nulls_last())


def means_lines(means: DataFrame) -> DataFrame:
    """``STATION, TMIN, TMAX`` text per station (32-bit float text or None)."""
    return means.select(
        "station_id",
        F.concat_ws(", ", F.col("station_id"), jvm_float_text("tmin_avg"),
                    jvm_float_text("tmax_avg")).alias("line"))


def series_lines(series: DataFrame) -> DataFrame:
    """``STATION, [(Y, TMIN, TMAX), ...]`` text per station."""
    def entry(e):
        return F.concat(F.lit("("), e["year"].cast("string"), F.lit(", "),
                        jvm_float_text(e["tmin_avg"]), F.lit(", "),
                        jvm_float_text(e["tmax_avg"]), F.lit(")"))
    return series.select(
        "station_id",
        F.concat(F.col("station_id"), F.lit(", ["),
                 F.array_join(F.transform("series", entry), ", "), F.lit("]")).alias("line"))


#: Elements of the daily table, in the order of its columns.
DAILY_ELEMENTS = ("TMIN", "TMAX", "PRCP")


def day_of(date_text) -> Column:
    """The date written as exactly eight digits ``YYYYMMDD``, else NULL."""
    text = as_col(date_text)
    day = F.try_to_timestamp(F.when(text.rlike(r"^[0-9]{8}\z") & ~text.startswith("0000"), text),
                             F.lit("yyyyMMdd"))
    return day.cast("date")


def checked_daily_readings(feed: DataFrame) -> DataFrame:
    """TMIN, TMAX and PRCP rows with their day, number and, if unusable, ``reason``.

    ``bad_value`` is a missing or non-decimal value, ``bad_date`` a text that is no
    real day, and ``failed_quality`` any quality flag; the first one counts.
    """
    reason = (F.when(~is_decimal("value"), F.lit("bad_value"))
              .when(day_of("obs_date").isNull(), F.lit("bad_date"))
              .when(F.coalesce(F.col("q_flag"), F.lit("")) != "", F.lit("failed_quality")))
    return (feed.where(F.col("element").isin(*DAILY_ELEMENTS))
            .select("station_id", "obs_date", "element", "value", "q_flag", "loaded_at",
                    day_of("obs_date").alias("day"), parse_decimal("value").alias("number"), reason.alias("reason")))


def daily_weather(checked: DataFrame) -> DataFrame:
    """The current reading of each element per station and day:
    ``station_id, obs_date, tmin, tmax, prcp``.

    Of several usable readings the one loaded last wins, and the highest of those
    loaded at the same time.  The winner is a maximum, so it is found partially
    before the shuffle.
    """
    def latest(element: str) -> Column:
        return F.max(F.when(F.col("element") == element, F.struct("loaded_at", "number")))["number"].alias(element.lower())

    return (checked.where(F.col("reason").isNull())
            .groupBy("station_id", F.col("day").alias("obs_date")).agg(*[latest(e) for e in DAILY_ELEMENTS]))


def station_records(daily: DataFrame) -> DataFrame:
    """Days with a new highest ``tmax`` or lowest ``tmin`` of their station:
    ``station_id, obs_date, kind, value, previous_value, previous_date``.

    ``daily`` has one row per station and day, so a station's window is no longer
    than the calendar, however many readings it sent.  A station's first value is
    no record, nor is an equal one.  ``previous_date`` is the first day that had the
    value now beaten.
    """
    measures = F.explode(F.array(
        F.struct(F.lit("high").alias("kind"), F.col("tmax").alias("value"), F.col("tmax").alias("height")),
        F.struct(F.lit("low").alias("kind"), F.col("tmin").alias("value"), (-F.col("tmin")).alias("height"))))
    values = (daily.select("station_id", "obs_date", measures.alias("m")).select("station_id", "obs_date", "m.*")
              .where(F.col("value").isNotNull()))
    earlier = Window.partitionBy("station_id", "kind").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct("height", (-F.unix_date("obs_date")).alias("age"), "value", "obs_date")).over(earlier)
    return (values.withColumn("best", best).where(F.col("height") > F.col("best.height"))
            .select("station_id", "obs_date", "kind", "value",
                    F.col("best.value").alias("previous_value"), F.col("best.obs_date").alias("previous_date")))


def yearly_anomalies(readings: DataFrame, first: int = 1961, last: int = 1990) -> DataFrame:
    """Yearly mean deviation from each station's own normals:
    ``year, tmin_anomaly, tmax_anomaly, n_stations``.

    A normal is the mean of a station's readings of one element and calendar month
    in the years ``first`` to ``last``.  Readings are summed per station, year and
    month once; normals and deviations follow from those sums, because the
    deviations of ``n`` readings add up to their sum minus ``n`` normals.
    """
    month = F.substring("obs_date", 5, 2)
    monthly = summarize(yearly_readings(readings).where(month.rlike("^(0[1-9]|1[0-2])")),
                        ["station_id", "year", month.alias("month")])
    normals = merged_means(monthly.where(F.col("year").between(first, last)), ["station_id", "month"])
    joined = monthly.join(normals, ["station_id", "month"])
    known = {m: F.col(f"{m}_avg").isNotNull() & (F.col(f"{m}_count") > 0) for m in ("tmin", "tmax")}
    stations = (joined.where(known["tmin"] | known["tmax"]).groupBy("year", "station_id")
                .agg(*[F.sum(F.when(known[m], F.col(f"{m}_sum") - F.col(f"{m}_count") * F.col(f"{m}_avg"))).alias(f"{m}_off")
                       for m in known],
                     *[F.sum(F.when(known[m], F.col(f"{m}_count"))).alias(f"{m}_n") for m in known]))
    return stations.groupBy("year").agg(
        *[(F.sum(f"{m}_off") / F.sum(f"{m}_n")).alias(f"{m}_anomaly") for m in known],
        F.count(F.lit(1)).alias("n_stations"))


#: Sketch sizes: distinct stations to about 1%, quantile ranks to about 0.5%.
STATION_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 800
DIGEST_SCHEMA = "day date, n_readings long, stations binary, quantiles binary"


def daily_digests(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mergeable summaries of the TMAX readings of each day: their number, a sketch
    of the distinct stations and a sketch of the value quantiles."""
    return (readings.where(F.col("tmax").isNotNull()).withColumn("day", day_of("obs_date")).where(F.col("day").isNotNull())
            .groupBy("day", *keys).agg(
                F.count(F.lit(1)).alias("n_readings"),
                F.hll_sketch_agg("station_id", STATION_SKETCH_BITS).alias("stations"),
                F.kll_sketch_agg_double("tmax", QUANTILE_SKETCH_SIZE).alias("quantiles")))


def merged_digests(digests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What the digests of any days say together, for each of ``keys``:
    ``n_readings, approx_stations, q25, q50, q75``."""
    merged = digests.groupBy(*keys).agg(
        F.sum("n_readings").alias("n_readings"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).cast("double").alias("approx_stations"),
        F.kll_merge_agg_double("quantiles").alias("all"))
    return merged.select(*keys, "n_readings", "approx_stations",
                         *[F.kll_sketch_get_quantile_double("all", F.lit(q / 100)).alias(f"q{q}") for q in (25, 50, 75)])
