"""URL filter: a few fixed rules, and character models for everything else.

URLs that a rule allows or blocks are the examples of two character models, one
for accepted and one for rejected URLs.  A model of variable order predicts each
character from up to :data:`ORDER` characters before it: Witten-Bell smoothing
mixes the estimates of all orders and rests on the shorter ones where a context is
rare.  A URL's score is the difference of its log-likelihoods under both models,
divided by its length.  A fifth of the examples is kept out of the models, and the
score that separates those best becomes the limit for URLs without a rule.

Character sequences are counted and scored as tables, so the models may outgrow
any machine.  Every distinct URL counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm.sized import join_weighted, stored
from skylark.tables import read_table

#: Characters of context.
ORDER = 5
#: One of so many examples sets the limit instead of training the models.
FOLDS = 5
#: Scores are sorted into bins of this width to choose the limit.
BIN = 0.01
_START, _END = "\x02", "\x03"

#: ``(verdict, rule)``: a host with its subdomains, and the start of a path.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _windows(texts: DataFrame) -> DataFrame:
    """Every character of the texts with the :data:`ORDER` ones before it."""
    letters = F.split(F.concat(F.lit(_START * ORDER), "text", F.lit(_END)), "")
    places = F.sequence(F.lit(1), F.size("letters") - ORDER)
    return (texts.withColumn("letters", letters)
            .withColumn("gram", F.explode(F.transform(places, lambda i: F.array_join(
                F.slice("letters", i, ORDER + 1), "")))).drop("letters", "text"))


def _smoothed(grams: DataFrame) -> DataFrame:
    """The log-likelihood ratio of the last character of each gram.

    ``grams`` has one row per gram with its count among ``accepted`` and
    ``rejected`` examples.
    """
    classes = ["accepted", "rejected"]
    letters = F.greatest(F.count_distinct(F.right("gram", F.lit(1))), F.lit(1))
    estimate = grams.agg(*[(1 / letters).alias(f"p_{c}") for c in classes]).withColumn("shorter", F.lit(""))
    for order in range(ORDER + 1):
        level = grams.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(*[F.sum(c).alias(c) for c in classes])
        level = level.select("*", F.left("gram", F.lit(order)).alias("context"), F.right("gram", F.lit(order)).alias("shorter"))
        contexts = level.groupBy("context").agg(*[F.sum(c).alias(f"all_{c}") for c in classes],
                                                *[F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in classes])
        mixed = [F.when(F.col(f"all_{c}") > 0,
                        (F.col(c) + F.col(f"kinds_{c}") * F.col(f"p_{c}")) / (F.col(f"all_{c}") + F.col(f"kinds_{c}")))
                 .otherwise(F.col(f"p_{c}")).alias(f"p_{c}") for c in classes]
        estimate = level.join(contexts, "context").join(estimate, "shorter").select(F.col("gram").alias("shorter"), *mixed)
    return estimate.select(F.col("shorter").alias("gram"), F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def likelihood_ratios(texts: DataFrame) -> DataFrame:
    """Score texts by the models of accepted and rejected ones: ``id, score``.

    ``texts`` has distinct ``id, text`` and ``accepts``: true and false for the
    examples, null for others.  Examples are not scored themselves.
    """
    windows = _windows(texts)
    asked = F.col("accepts").isNull()
    grams = stored(windows.groupBy("gram").agg(
        F.count_if("accepts").alias("accepted"), F.count_if(~F.col("accepts")).alias("rejected"),
        F.count_if(asked).alias("asked")), "url-grams")
    total = grams.agg(F.coalesce(F.sum("asked"), F.lit(0))).first()[0]
    ratios = _smoothed(grams).join(grams.where("asked > 0").select("gram", "asked"), "gram")
    return (join_weighted(windows.where(asked), stored(ratios, "url-ratios"), "gram", "asked", total)
            .groupBy("id").agg(F.avg("ratio").alias("score")))


def best_limit(scores: DataFrame) -> float:
    """The limit that tells accepted from rejected scores best, each class weighing
    the same; the one nearest to 0 of several, and 0 if a class has no scores."""
    bins = (scores.groupBy(F.greatest(F.least(F.floor(F.col("score") / BIN), F.lit(2000)), F.lit(-2000)).alias("bin"))
            .agg(F.count_if("accepts").alias("accepted"), F.count_if(~F.col("accepts")).alias("rejected"))
            .orderBy("bin").collect())
    accepted, rejected = sum(b.accepted for b in bins), sum(b.rejected for b in bins)
    if not accepted or not rejected:
        return 0.0
    best, below, above = (-1.0, 0.0, 0.0), 0, accepted
    for b in bins:
        best = max(best, (below / rejected + above / accepted, -abs(b.bin * BIN), b.bin * BIN))
        below, above = below + b.rejected, above - b.accepted
    return best[2]


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Judge every page's URL: ``page_id, host, path, rule, verdict, score``.

    The longest fitting rule decides; ``rule`` and ``verdict`` are its own.  URLs that
    no rule fits are allowed if their ``score`` reaches the limit, and only they have
    a score.  A null URL or one without ``://`` has an empty host and path and is
    scored as an empty text.  Repeated rows stay, other columns are ignored, and an
    empty table gives no rows.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("found"),
                         F.concat("host", "path").alias("text"))
    texts = pages.groupBy("text").agg(F.count("*").alias("pages"), F.max(F.col("found.verdict") == "allow").alias("allowed"))
    texts = stored(texts.withColumn("id", F.monotonically_increasing_id()), "url-texts")
    kept_out = F.pmod(F.xxhash64("text"), F.lit(FOLDS)) == 0
    scores = stored(likelihood_ratios(texts.select("id", "text", F.when(~kept_out, F.col("allowed")).alias("accepts"))),
                    "url-scores")
    limit = best_limit(scores.join(texts.where("allowed is not null").select("id", F.col("allowed").alias("accepts")), "id"))

    open_texts = texts.where("allowed is null").join(scores, "id").select("text", "pages", "score")
    ruled = pages.where("found is not null").withColumn("score", F.lit(None).cast("double"))
    total = texts.where("allowed is null").agg(F.coalesce(F.sum("pages"), F.lit(0))).first()[0]
    scored = join_weighted(pages.where("found is null"), open_texts, "text", "pages", total)
    return ruled.unionByName(scored).select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("score") >= limit, "allow").otherwise("block")).alias("verdict"), "score")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the URL of every row of ``pages``."""
    return judged_urls(read_table(spark, tables_dir, "pages"), RULES)
