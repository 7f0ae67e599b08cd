"""Reading a static wiki page dump.

A dump line is ``name:xhtml``: the page name ends at the first colon.  Dump
files may be bzip2-compressed text; Spark's text reader decompresses them
and splits them across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.text import after_first, before_first


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan dump text files (plain or ``.bz2``) into ``dump_file, line``."""
    return spark.read.text(path).select(
        F.input_file_name().alias("dump_file"), F.col("value").alias("line"))


def name_rejection(line_col="line") -> "F.Column":
    """Why a line yields no page name, or NULL when its name is usable.

    ``no_colon``: the line has no colon.  ``empty_name``: nothing before the
    first colon.  ``tilde_in_name``: the name contains ``~``.
    """
    line = F.col(line_col) if isinstance(line_col, str) else line_col
    page = before_first(line, ":")
    return (F.when(F.instr(line, ":") == 0, F.lit("no_colon"))
            .when(page == "", F.lit("empty_name"))
            .when(page.contains("~"), F.lit("tilde_in_name")))


def parse_page_dump(dump: DataFrame) -> DataFrame:
    """Split lines into ``dump_file, page, html``, dropping unusable names.

    Repeats are kept; nothing is decoded, trimmed or case-folded.
    """
    return (dump.where(name_rejection("line").isNull())
            .select("dump_file", before_first("line", ":").alias("page"),
                    after_first("line", ":").alias("html")))
