"""Shards that all follow the mixture of the whole corpus.

Proportional stratified interleaving: the rows of each source are shuffled
with a seed and ranked; a row's fractional rank is its place in its source
between 0 and 1.  In the order of fractional ranks the sources alternate in
proportion to their sizes, so any cut of that order holds every source's
share, to within one row.

Ranks are counted in buckets of bounded size, with the buckets' totals as
offsets, so neither a large source nor the global order passes one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.llm.sized import stored
from skylark.tables import read_table

#: Rows with the same remainder of their shuffled order, on average.
ROWS_PER_BUCKET = 50_000
#: Buckets that each remainder is cut into.  A bucket is sorted by one task with all
#: columns, so it should hold a few megabytes of text.
PARTS = 16


def interleave_shards(docs: DataFrame, shards: int, stratum: str = "source",
                      key: tuple[str, ...] = ("doc_id",), seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard).

    Shards differ by at most one row.  Slots count from 0 without gaps.  Rows
    with a null ``stratum`` are a source of their own.  Rows with equal ``key``
    columns are interchangeable: repeated rows are placed one by one.  Columns
    that are already called ``shard`` or ``slot`` are replaced.  An empty table
    stays empty; with fewer rows than shards, some shards are empty.
    """
    total = docs.count()
    remainders = max(1, -(-total // ROWS_PER_BUCKET))
    buckets = remainders * PARTS
    keep = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                       F.struct(F.col(stratum).isNull().alias("missing"),
                                F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("name")).alias("stratum"),
                       F.xxhash64(F.lit(seed), *key).alias("order"),
                       F.struct(*key).alias("key"))
    # The four highest bits of the order, from -8 to 7, tell the part.
    rows = rows.withColumn("bucket", F.pmod(F.shiftrightunsigned("order", 1), F.lit(remainders)) * PARTS
                           + F.shiftright("order", 60) + PARTS // 2)
    counts = stored(rows.groupBy("stratum", "bucket").agg(F.count(F.lit(1)).alias("n")), "stratum-counts")
    earlier = Window.partitionBy("stratum").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("stratum", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                            F.sum("n").over(Window.partitionBy("stratum")).alias("size"))
    inside = Window.partitionBy("stratum", "bucket").orderBy("order", "key")
    ranked = (rows.withColumn("inside", F.row_number().over(inside))
              .join(offsets, ["stratum", "bucket"])
              .withColumn("odd", 2 * (F.col("before") + F.col("inside")) - 1))
    # A row's fractional rank is odd / (2 * size).  Slices of that range take
    # the place of the buckets; how many rows come before a slice follows from
    # the sizes of the sources alone.
    slices = counts.groupBy("stratum").agg(F.sum("n").alias("size")).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    before = slices.groupBy("slice").agg(F.sum(F.expr(
        f"if(slice = 0, 0, (2 * size * slice + {buckets - 1}) div (2 * {buckets}))")).alias("earlier"))
    order = Window.partitionBy("slice").orderBy(F.col("odd") / F.col("size"), F.xxhash64("stratum"), "stratum")
    placed = (ranked.withColumn("slice", F.expr(f"cast((odd * {buckets}) div (2 * size) as int)"))
              .withColumn("within", F.row_number().over(order) - 1)
              .join(before, "slice")
              .withColumn("place", F.col("earlier") + F.col("within"))
              .withColumn("shard", F.expr(f"cast((place * {shards}) div {max(total, 1)} as int)")))
    slot = F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}")
    return placed.select("row.*", "shard", slot.alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by at most one."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source",
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return interleave_shards(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
