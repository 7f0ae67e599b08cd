"""From dump lines to page records with their outgoing links.

One pass classifies every dump line: either it becomes a page record
(``page`` plus its ordered, de-duplicated link targets) or it is rejected
with a reason.  The XML parse runs once per line in an Arrow UDF; all
other steps are JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.functions.markup import content_hrefs_column, content_text_column
from skylark.functions.text import after_first, before_first
from skylark.sources.page_dump import name_rejection

#: A kept link starts with '.', has a '/', and ends in '.html'; the target
#: is the text after the last '/' and before '.html'.
LINK_TARGET_PATTERN = r"(?s)^\..*/([^/]*)\.html\z"


def escape_spaced_ampersands(html: Column) -> Column:
    """Replace each `` & `` by ``&amp;`` (the surrounding spaces go too)."""
    return F.replace(html, F.lit(" & "), F.lit("&amp;"))


def decode_href(href: Column) -> Column:
    """Percent-decode as UTF-8 (``+`` becomes a space); keep the raw text
    when decoding fails."""
    return F.coalesce(F.try_url_decode(href), href)


def href_target(href: Column) -> Column:
    """Page name a decoded href points to, or '' when it is not a page link."""
    target = F.regexp_extract(href, LINK_TARGET_PATTERN, 1)
    return F.when(target.contains("~"), F.lit("")).otherwise(target)


def links_from_hrefs(hrefs: Column, page: Column) -> Column:
    """Ordered distinct link targets from raw hrefs, without self-links."""
    targets = F.transform(hrefs, lambda h: href_target(decode_href(h)))
    kept = F.filter(targets, lambda t: t != "")
    return F.array_remove(F.array_distinct(kept), page)


def classify_dump_lines(dump: DataFrame) -> DataFrame:
    """Every dump line with either its page record or its rejection reason.

    Columns: ``dump_file, line, page, links, reason``.  ``reason`` is NULL
    for accepted lines; otherwise ``links`` is NULL and ``reason`` is the
    first of ``no_colon``, ``empty_name``, ``tilde_in_name`` and
    ``ill_formed`` that applies.
    """
    by_name = name_rejection("line")
    staged = dump.select(
        "dump_file", "line",
        by_name.alias("name_reason"),
        before_first("line", ":").alias("page"),
        after_first("line", ":").alias("html"))
    # Lines rejected by name reach the parser as NULL and cost nothing there.
    parsed = staged.select(
        "dump_file", "line", "name_reason", "page",
        content_hrefs_column(
            F.when(F.col("name_reason").isNull(), escape_spaced_ampersands(F.col("html")))
        ).alias("hrefs"))
    reason = F.coalesce(F.col("name_reason"),
                        F.when(F.col("hrefs").isNull(), F.lit("ill_formed")))
    return parsed.select(
        "dump_file", "line",
        F.when(reason.isNull(), F.col("page")).alias("page"),
        F.when(reason.isNull(), links_from_hrefs(F.col("hrefs"), F.col("page"))).alias("links"),
        reason.alias("reason"))


def extract_links(dump: DataFrame) -> DataFrame:
    """Accepted page records: ``dump_file, page, links`` (repeats kept)."""
    return (classify_dump_lines(dump).where(F.col("reason").isNull())
            .select("dump_file", "page", "links"))


def rejected_dump_lines(dump: DataFrame) -> DataFrame:
    """Rejected lines with their reason: ``dump_file, line, reason``."""
    return (classify_dump_lines(dump).where(F.col("reason").isNotNull())
            .select("dump_file", "line", "reason"))


def repeated_pages(records: DataFrame) -> DataFrame:
    """Page names with two or more records, and how their lists differ."""
    return (records.groupBy("page")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("links").alias("n_distinct_lists"),
                 F.count_distinct("dump_file").alias("n_files"))
            .where(F.col("n_records") >= 2))


def first_list() -> Column:
    """Aggregate of ``links``: the non-empty list that sorts first, else empty.

    Lists compare element by element with a prefix first, which is Spark's
    array ordering; strings compare by code point.  The choice does not
    depend on record order, so any batching of the input gives the same
    result.
    """
    empty = F.array().cast("array<string>")
    return F.coalesce(F.min(F.when(F.size("links") > 0, F.col("links"))), empty).alias("links")


def merge_pages_pick_one(records: DataFrame) -> DataFrame:
    """One list per page, chosen by :func:`first_list`."""
    return records.groupBy("page").agg(first_list(), F.count(F.lit(1)).alias("n_records"))


def merge_pages_concat(records: DataFrame) -> DataFrame:
    """One list per page: all its records' links together, sorted, with
    parallel links kept."""
    return records.groupBy("page").agg(
        F.array_sort(F.flatten(F.collect_list("links"))).alias("links"))


#: A word: letters, combining marks and numbers of any script.
WORD_PATTERN = r"([\p{L}\p{M}\p{N}]+)"


def page_words(dump: DataFrame) -> DataFrame:
    """How often each accepted page uses each lower-cased word: ``word, page, n_uses``.

    Only text inside the content area counts, and a line that is repeated exactly
    counts once.
    """
    pages = (dump.where(name_rejection("line").isNull()).select("line").distinct()
             .select(before_first("line", ":").alias("page"),
                     content_text_column(escape_spaced_ampersands(after_first("line", ":"))).alias("text")))
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN))
    return (pages.select("page", F.explode(words).alias("word"))
            .groupBy("word", "page").agg(F.count(F.lit(1)).alias("n_uses")))
