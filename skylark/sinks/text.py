"""Writing text outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row, in parallel (one part file per task)."""
    df.select(column).write.mode("errorifexists").text(path)


def write_single_text_file(df: DataFrame, path: str, order_by: Sequence[str],
                           column: str = "line") -> None:
    """Write all rows as one text file, in ``order_by`` order.

    Meant for outputs that are small by construction, such as a top-k report.
    """
    (df.coalesce(1).sortWithinPartitions(*order_by).select(column)
     .write.mode("errorifexists").text(path))


def write_ordered_csv(df: DataFrame, path: str, order_by: Sequence[str],
                      single_file: bool = True) -> None:
    """Write CSV with a header, rows in ``order_by`` order.

    ``single_file=True`` sends the finished rows to one task, which sorts them
    (spilling to disk) and writes one file; the work that produces them stays
    spread over the cluster.  ``single_file=False`` writes range-sorted
    partitions in parallel; the part files, taken in name order, hold the rows
    in order.  Blanks around a text are kept.
    """
    out = df.repartition(1).sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
    (out.write.mode("errorifexists").option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
