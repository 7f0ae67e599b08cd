"""Reading the daily weather feed.

The feed is one record per reading: station, date text, element code and
value text, followed by flags that the statistics ignore.  It arrives either
as a Parquet table with named columns or as headerless CSV files; both are
read into the same typed shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skylark.functions.text import parse_decimal, year_prefix

#: The four leading fields of a feed record; later fields are ignored.
FEED_CSV_SCHEMA = StructType([
    StructField("station_id", StringType()),
    StructField("obs_date", StringType()),
    StructField("element", StringType()),
    StructField("value", StringType()),
])

#: The element codes that carry temperatures (compared case-sensitively).
TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan headerless feed CSV (a file, a folder or a glob).

    Fields are split on every comma with no quoting; fields after the fourth
    are ignored, and short records get NULLs.  Compressed files are
    decompressed by the reader.
    """
    return (spark.read
            .option("header", "false")
            .option("quote", "")
            .option("escape", "")
            .option("mode", "PERMISSIVE")
            .schema(FEED_CSV_SCHEMA)
            .csv(path))


def typed_observations(feed: DataFrame) -> DataFrame:
    """Add the parsed ``value`` (double) and ``year`` (int) to raw feed rows.

    Every row is kept.  ``value`` is NULL when the text is missing or not a
    decimal number; ``year`` is NULL unless the date starts with four digits.
    Carries ``loaded_at`` through when the feed has it.
    """
    cols = [
        F.col("station_id"),
        F.col("obs_date"),
        F.col("element"),
        parse_decimal("value").alias("value"),
        year_prefix("obs_date").alias("year"),
    ]
    if "loaded_at" in feed.columns:
        cols.append(F.col("loaded_at"))
    return feed.select(*cols)


def is_temperature(element_col="element"):
    c = F.col(element_col) if isinstance(element_col, str) else element_col
    return c.isin(*TEMPERATURE_ELEMENTS)
