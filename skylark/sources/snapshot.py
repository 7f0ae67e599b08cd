"""Reading link-graph snapshots written as text.

A snapshot line is ``name~rank~[target~target~...]``: the name and rank end
at the first two ``~``; only the outer pair of brackets is stripped from the
link field, so names such as ``D[1]`` survive.  A rank of -1 means "not
ranked yet".  Exact repeated lines count once; a name with two different
valid lines is ambiguous and is rejected rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.text import is_decimal


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan snapshot text files into a ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def parse_snapshot_line(line) -> "F.Column":
    """One struct ``page, rank, links, valid`` per snapshot line.

    The line and its link list are each split once, bound as lambda
    variables, however many parts are read from them.
    """
    line = F.col(line) if isinstance(line, str) else line
    empty = F.array().cast("array<string>")

    def from_parts(parts):
        name = F.get(parts, 0)
        rank_text = F.get(parts, 1)
        link_field = F.get(parts, 2)
        bracketed = (F.length(link_field) >= 2) & link_field.startswith("[") & link_field.endswith("]")
        inner = F.substr(link_field, F.lit(2), F.length(link_field) - 2)

        def from_links(links):
            valid = F.coalesce(
                (F.size(parts) == 3) & (name != "") & is_decimal(rank_text) & bracketed
                & ~F.exists(links, lambda x: x == ""), F.lit(False))
            rank_value = rank_text.try_cast("double")
            return F.struct(name.alias("page"), F.when(rank_value != -1.0, rank_value).alias("rank"),
                            links.alias("links"), valid.alias("valid"))

        links = F.when(inner == "", empty).otherwise(F.split(inner, "~", -1))
        return F.transform(F.array(links), from_links)[0]

    return F.transform(F.array(F.split(line, "~", 3)), from_parts)[0]


def classify_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Distinct snapshot lines with their parse and status.

    Columns: ``line, n_copies, page, rank, links, status``.  ``status`` is
    ``ok``, ``malformed`` or ``conflicting`` (its name has another, different
    valid line).  Repeated lines are merged by a partial aggregate first.
    Valid lines per name are counted with a partial aggregate and joined
    back, which adaptive execution can split if one name is very frequent;
    malformed lines skip that join.
    """
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_copies"))
    parsed = (counted.select("line", "n_copies", parse_snapshot_line("line").alias("p"))
              .select("line", "n_copies",
                      F.when(F.col("p.valid"), F.col("p.page")).alias("page"),
                      F.when(F.col("p.valid"), F.col("p.rank")).alias("rank"),
                      F.when(F.col("p.valid"), F.col("p.links")).alias("links"),
                      F.col("p.valid").alias("valid")))
    valid = parsed.where(F.col("valid"))
    per_name = valid.groupBy("page").agg(F.count(F.lit(1)).alias("n_lines"))
    named = valid.join(per_name, "page").select(
        "line", "n_copies", "page", "rank", "links",
        F.when(F.col("n_lines") > 1, F.lit("conflicting")).otherwise(F.lit("ok")).alias("status"))
    malformed = parsed.where(~F.col("valid")).select(
        "line", "n_copies", "page", "rank", "links", F.lit("malformed").alias("status"))
    return named.unionByName(malformed)


def snapshot_records(lines: DataFrame) -> DataFrame:
    """One typed vertex per usable name: ``page, rank, links``.

    Distinct valid lines are grouped by name with partial aggregates; a
    name is usable when exactly one distinct valid line carries it.
    """
    distinct_valid = (lines.select("line").distinct()
                      .select(parse_snapshot_line("line").alias("p"))
                      .where(F.col("p.valid"))
                      .select("p.page", "p.rank", "p.links"))
    return (distinct_valid.groupBy("page")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.any_value("rank").alias("rank"),
                 F.any_value("links").alias("links"))
            .where(F.col("n_lines") == 1)
            .select("page", "rank", "links"))


def snapshot_rejects(lines: DataFrame) -> DataFrame:
    """Distinct unusable lines: ``line, reason, n_copies``."""
    return (classify_snapshot_lines(lines).where(F.col("status") != "ok")
            .select("line", F.col("status").alias("reason"), "n_copies"))
