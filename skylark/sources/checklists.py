"""Reading wide survey checklist files by field position.

Each file starts with one header line, which is never data.  A data line is
split on every comma, with no quoting or trimming; fields are addressed by
position.  A line with fewer fields than the last projected position is a
short row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylark.functions.text import parse_decimal

#: Field positions of the event id and of the label species' count.
EVENT_ID_FIELD = 0
LABEL_FIELD = 26

#: Field positions of the 30 model features, in vector-slot order: location
#: and time (2-7), effort (12-14, 16), habitat covariates (955-958, 960, 962,
#: 963, 966, 967) and further covariates (1090-1100).
FEATURE_FIELDS = (2, 3, 4, 5, 6, 7, 12, 13, 14, 16, 955, 956, 957, 958, 960, 962, 963, 966, 967,
                  1090, 1091, 1092, 1093, 1094, 1095, 1096, 1097, 1098, 1099, 1100)

#: The projected fields: the features plus field 1101, which is read but
#: not used by the model.
PROJECTED_FIELDS = FEATURE_FIELDS + (1101,)

#: Field positions of the month and of the species counts.
MONTH_FIELD = 5
SPECIES_FIELDS = range(19, 955)

#: A data line needs at least this many fields.
MIN_FIELDS = 1102


def read_checklist_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw checklist CSV files into ``file_name, line_no, line``.

    Line numbers count from 0 within each file, so line 0 is the file's
    header.  They are exact without gathering a file in one task: rows are
    counted per file split, the counts are summed up per file in split
    order, and each row adds its position inside its split (row ids are
    consecutive within a split).
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.col("value").alias("line")))
    blocks = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"),
                                                  F.min("row_id").alias("first_id"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "block", "first_id",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return (raw.join(offsets, ["file_name", "block"])
            .select("file_name", (F.col("offset") + F.col("row_id") - F.col("first_id")).alias("line_no"),
                    "line"))


def read_checklist_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``file_name, line_no, line`` table (line 0 of a file is its header)."""
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def checklist_records(lines: DataFrame) -> DataFrame:
    """Data lines split by position.

    Columns: ``file_name, line_no, n_fields, event_id, raw_label, fields``
    where ``fields`` holds the 31 projected raw texts (NULL past the end of
    a short line).  Header lines (``line_no`` 0) are dropped.

    The split is bound once as a lambda variable, so each evaluation of the
    record splits the line once, however many positions it reads.
    """
    def pick(parts):
        return F.struct(F.get(parts, EVENT_ID_FIELD).alias("event_id"),
                        F.get(parts, LABEL_FIELD).alias("raw_label"),
                        F.array(*[F.get(parts, p) for p in PROJECTED_FIELDS]).alias("fields"))

    record = F.transform(F.array(F.split(F.col("line"), ",", -1)), pick)[0]
    # Counting commas is cheaper than splitting; filters on the field count
    # are pushed below the projection and then need no split of their own.
    n_fields = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit(""))) + 1
    return (lines.where(F.col("line_no") != 0)
            .select("file_name", "line_no", n_fields.cast("int").alias("n_fields"), record.alias("_rec"))
            .select("file_name", "line_no", "n_fields", "_rec.event_id", "_rec.raw_label", "_rec.fields"))


def read_checklists(lines: DataFrame) -> DataFrame:
    """Usable-width data lines: ``file_name, line_no, event_id, raw_label, fields``."""
    return (checklist_records(lines).where(F.col("n_fields") >= MIN_FIELDS)
            .select("file_name", "line_no", "event_id", "raw_label", "fields"))


def species_lines(lines: DataFrame) -> DataFrame:
    """Data lines with all species counts: ``file_name, line_no, complete, month,
    species``.

    ``complete`` tells whether the line has all fields.  ``month`` is NULL unless
    its field is a whole number from 1 to 12.
    """
    fields = F.split(F.col("line"), ",", -1)
    month = parse_decimal(F.get("fields", F.lit(MONTH_FIELD)))
    return (lines.where(F.col("line_no") != 0)
            .select("file_name", "line_no", fields.alias("fields"))
            .select("file_name", "line_no", (F.size("fields") >= MIN_FIELDS).alias("complete"),
                    F.when(month.between(1, 12) & (month == F.floor(month)), month.cast("int")).alias("month"),
                    F.slice("fields", SPECIES_FIELDS.start + 1, len(SPECIES_FIELDS)).alias("species")))
