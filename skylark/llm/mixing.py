"""Mixing sources to target weights, in DataFrame functions only.

Every source has a weight and gets its share of the words of the mix, up to a
limit on how often its documents may repeat; what a limited source cannot take
goes to the others by weight.

Documents of a source are permuted with a seed and laid end to end.  The mix
takes words from the start of that line up to the target, beginning again when
the line ends.  The line is cut into blocks of equal size, and a splitting tree
deals the blocks to output shards: at each node, the number of blocks that each
source sends to the left half is drawn from the multivariate hypergeometric
distribution, so block totals stay exact at every level.  Which blocks fill a
shard's quota is a random permutation, and rows are shuffled inside the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.llm.sized import join_narrow, stored
from skylark.tables import read_table

ROWS_PER_BUCKET = 50_000
#: Blocks a shard holds on average.  The tree has that many leaves per shard,
#: whatever the size of the corpus.
BLOCKS_PER_SHARD = 64


def word_count(text: str = "text") -> Column:
    """Number of runs of non-blank characters; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Target size per source, for ``sizes`` with ``source`` and ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn.  All
    targets together are ``share`` times all sizes.  No target exceeds
    ``repeats`` times its source.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy("full_at", "number")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (sizes.withColumn("number", F.row_number().over(named) - 1)
            .withColumn("weight", F.element_at(cycle, (F.col("number") % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * float(repeats))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("wanted", share * F.sum("source_size").over(Window.partitionBy())))
    # Sources fill up in the order of cap / weight.  The level is the amount
    # per weight at which the sources that are not yet full take the rest.
    rest = F.col("wanted") - F.coalesce(
        F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = rest / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levels = rows.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "number", "level"))).over(
        Window.partitionBy())["level"]
    target = F.least(F.col("cap"), F.coalesce(reached * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", "number", target.alias("target"))


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal the blocks of each source to ``2 ** levels`` shards.

    ``quotas`` has one row with ``quota``, the blocks of each source by number.
    Returns a row per shard with its own ``quota``.  Block totals of shards
    differ by at most one, and every source's blocks are all dealt.
    """
    def ticket(state: Column, _: Column) -> Column:
        draw = F.pmod(F.xxhash64(F.lit(seed), state["node"], state["all"]), F.lit(1 << 40)) / float(1 << 40)
        left = (draw * state["all"] < state["left"]).cast("long")
        return F.struct((state["left"] - left).alias("left"), (state["all"] - 1).alias("all"),
                        (state["taken"] + left).alias("taken"), state["node"].alias("node"))

    def source(state: Column, quota: Column) -> Column:
        start = F.struct(state["left"].alias("left"), state["all"].alias("all"),
                         F.lit(0).cast("long").alias("taken"), state["node"].alias("node"))
        end = F.aggregate(F.array_repeat(F.lit(0), quota.cast("int")), start, ticket)
        return F.struct(end["left"].alias("left"), end["all"].alias("all"), state["node"].alias("node"),
                        F.concat(state["lefts"], F.array(end["taken"])).alias("lefts"))

    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "quota")
    for _ in range(levels):
        total = F.aggregate("quota", F.lit(0).cast("long"), lambda a, q: a + q)
        start = F.struct(F.floor(total / 2).cast("long").alias("left"), total.alias("all"),
                         F.col("shard").alias("node"), F.array().cast("array<bigint>").alias("lefts"))
        lefts = F.aggregate("quota", start, source)["lefts"]
        rights = F.zip_with("quota", "lefts", lambda q, taken: q - taken)
        nodes = (nodes.withColumn("lefts", lefts)
                 .select(F.explode(F.array(
                     F.struct((F.col("shard") * 2).alias("shard"), F.col("lefts").alias("quota")),
                     F.struct((F.col("shard") * 2 + 1).alias("shard"), rights.alias("quota")))).alias("node"))
                 .select("node.*"))
    return nodes


def plan_mixture(docs: DataFrame, size: Column, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                 repeats: int = 2, levels: int = 4, seed: int = 29) -> DataFrame:
    """Add to each document what the mix takes of it.

    ``docs`` needs ``doc_id``, ``source`` and what ``size`` reads.  New columns
    are ``size``, ``source_size``, ``target`` (of the source), ``taken``
    (``size`` times the copies in the mix) and ``shards``, the output shard of
    each copy; they replace columns with these names.  A source is taken in
    whole documents, so it meets its target to within half a document.  A null
    source is a source of its own.  Documents of size 0 cost nothing and are
    taken if their place in the line is.  Without any words nothing is taken.
    """
    added = ("size", "source_size", "target", "taken", "shards")
    keep = [c for c in docs.columns if c.lower() not in added]
    buckets = max(1, -(-docs.count() // ROWS_PER_BUCKET))
    rows = (docs.withColumn("size", size)
            .select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "source", "size",
                    F.xxhash64(F.lit(seed), "doc_id", "size").alias("order"), "doc_id")
            .withColumn("bucket", F.pmod(F.shiftrightunsigned("order", 1), F.lit(buckets))))
    sums = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "bucket-sizes")
    targets = stored(source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")),
                                    weights, share, repeats), "source-targets")

    shards = 2 ** levels
    words = targets.agg(F.sum("target").alias("all")).first()["all"] or 0.0
    block = max(1.0, words / (shards * BLOCKS_PER_SHARD))
    quotas = targets.agg(F.transform(F.array_sort(F.collect_list(F.struct("number", "target"))),
                                     lambda s: F.ceil(s["target"] / block).cast("long")).alias("quota"))
    tickets = (split_quotas(quotas, levels, seed)
               .select("shard", F.posexplode("quota").alias("number", "n"))
               .select("number", "shard", F.explode(F.expr("if(n > 0, sequence(1, n), array())")).alias("ticket")))
    permuted = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "shard", "ticket"), "shard", "ticket")
    dealt = (tickets.withColumn("block", F.row_number().over(permuted) - 1)
             .groupBy("number").agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "shard"))),
                                                lambda b: b["shard"].cast("int")).alias("dealt")))

    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
               .join(targets.join(dealt, "number", "left"), sums["source"].eqNullSafe(targets["source"]))
               .select(sums["source"].alias("name"), F.col("bucket").alias("part"), "before", "source_size", "target",
                       "dealt"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size")
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lined = rows.withColumn("after", F.sum("size").over(inside))
    offsets = stored(offsets, "source-offsets")
    placed = join_narrow(lined, offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("part")),
                         limit=20_000)
    start = F.col("before") + F.col("after") - F.col("size")
    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)),
                                  lambda e: e * F.col("source_size") + start + F.col("size") / 2),
                      lambda middle: middle < F.col("target"))
    chosen = F.transform(copies, lambda middle: F.element_at("dealt", (F.floor(middle / block) + 1).cast("int")))
    return placed.select("row.*", "size", "source_size", "target",
                         (F.col("size") * F.size(copies)).alias("taken"), chosen.alias("shards"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns
    of ``docs``.  Rows are grouped by output shard within each written file and
    shuffled inside it.  See :func:`plan_mixture` for the options."""
    planned = plan_mixture(docs, word_count(), **options)
    rows = planned.withColumn("output_shard", F.explode("shards"))
    return (rows.sortWithinPartitions("output_shard", F.xxhash64(F.lit(31), "doc_id", "size"))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents, 1.5 times their size, takes of each."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", "source", word_count().alias("words"))
    return plan_mixture(counted, F.col("words")).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")
