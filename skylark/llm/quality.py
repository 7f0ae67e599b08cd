"""Document quality by hierarchical empirical Bayes.

A small classifier judges each text by its form: symbols, capitals, digits and
repeated words.  What it finds on a site adds evidence: the mean quality of a
host, and of a path on that host, are estimated as posteriors of a Beta
distribution.  A site with few documents is shrunk toward the level above it,
and hosts toward the corpus.  How strongly is itself estimated from how much
sites really differ.  The final quality combines the odds of the text with the
odds of its path relative to the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm.logistic import fit_logistic
from skylark.llm.sized import join_narrow, stored
from skylark.llm.textblocks import TextBlock, text_blocks, word_hashes, word_spans
from skylark.tables import read_table

FIGURES = ("symbols", "exclamations", "capitals", "digits", "repeats")
#: Labelled documents, at most, for the classifier.
FIT_ROWS = 20_000
#: Documents' worth of evidence that a level may add at most to the one below.
MOST_STRENGTH = 1e6

_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*+<=>@[\\]^_`{|}~"))
_BANGS = np.arange(256) == ord("!")
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)


def text_figures(block: TextBlock) -> np.ndarray:
    """The shares of :data:`FIGURES` in each text; zeros for an empty one."""
    def sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[bounds[1:]] - total[bounds[:-1]]

    begin, end, first = word_spans(block)
    words = word_hashes(block, begin, end)
    repeated = np.zeros(len(words), bool)
    repeated[1:] = words[1:] == words[:-1]
    repeated[first[:-1][np.diff(first) > 0]] = False
    size = np.maximum(np.diff(block.bounds), 1)
    shares = [sums(kind[block.data], block.bounds) / size for kind in (_SYMBOLS, _BANGS, _CAPITALS, _DIGITS)]
    return np.column_stack([*shares, sums(repeated, first) / np.maximum(np.diff(first), 1)])


def _log_odds(chance: Column) -> Column:
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), chance))
    return F.log(chance / (1 - chance))


def _strength(sites: DataFrame, above: str) -> float:
    """How many documents the level above counts for, by the method of moments.

    Sites that differ no more than chance would make them get the most.
    """
    chance = F.greatest(F.col(above) * (1 - F.col(above)), F.lit(1e-9))
    row = sites.where("n > 1").agg(
        F.sum("n").alias("n"), F.sum(chance * F.col("n")).alias("variance"),
        F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col(above)) ** 2).alias("between"),
        F.sum(chance).alias("by_chance")).first()
    if not row["n"]:
        return MOST_STRENGTH
    excess = max(row["between"] - row["by_chance"], 0.0) / row["n"]
    return min(MOST_STRENGTH, max(1.0, row["variance"] / row["n"] / max(excess, 1e-12) - 1))


def judge_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Judge every document; returns ``doc_id``, ``text_quality`` (classifier),
    ``host_quality``, ``path_quality`` (posterior means), ``quality`` (all
    combined, 0 to 1) and ``keep`` (``quality`` of at least a half).

    ``docs`` needs ``doc_id``, ``text`` and the two site columns; ``labels``
    needs ``doc_id`` and ``quality`` (0 or 1; other values are ignored).  A null
    host or path is a site of its own.  An empty text shows no fault and is
    judged by that and its site.  Repeated rows get equal results.  Without
    labels of both classes, the share of good labels decides (kept if none).
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [*(block.rows.column(c) for c in ("doc_id", "host", "path")),
                 *(pa.array(c) for c in text_figures(block).T)], ["doc_id", "host", "path", *FIGURES])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                        F.col(path).cast("string").alias("path"), "text")
    columns = ", ".join(f"{c} double" for c in FIGURES)
    measured = stored(texts.mapInArrow(measure, f"doc_id long, host string, path string, {columns}"),
                      "quality-figures")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    sample = (measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id")
              .limit(FIT_ROWS).toArrow())
    label = sample.column("label").to_numpy().astype(float)
    fit = fit_logistic(np.column_stack([sample.column(c).to_numpy() for c in FIGURES]), label)
    logit = F.lit(float(fit["weights"][0]))
    for c, centre, scale, weight in zip(FIGURES, fit["centre"], fit["scale"], fit["weights"][1:], strict=True):
        logit = logit + (F.col(c) - float(centre)) * float(weight / scale)
    judged = measured.select("doc_id", "host", "path", (1 / (1 + F.exp(-logit))).alias("text_quality"))

    paths = stored(judged.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"),
                                                      F.sum("text_quality").alias("good")), "path-quality")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    hosts = (paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
             .withColumn("overall", F.lit(total).cast("double")))
    strength = _strength(hosts, "overall")
    hosts = hosts.select(F.col("host").alias("site"),
                         ((F.col("good") + strength * F.col("overall")) / (F.col("n") + strength)).alias("host_quality"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("site")))
    strength = _strength(paths, "host_quality")
    paths = stored(paths.select(
        "site", F.col("path").alias("section"), "host_quality",
        ((F.col("good") + strength * F.col("host_quality")) / (F.col("n") + strength)).alias("path_quality")),
        "site-quality")
    joined = join_narrow(judged, paths, F.col("host").eqNullSafe(F.col("site"))
                         & F.col("path").eqNullSafe(F.col("section")))
    odds = (_log_odds(F.col("text_quality")) + _log_odds(F.col("path_quality"))
            - _log_odds(F.lit(total).cast("double")))
    quality = 1 / (1 + F.exp(-odds))
    return joined.select("doc_id", "text_quality", "host_quality", "path_quality", quality.alias("quality"),
                         (quality >= 0.5).alias("keep"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all their columns.

    A document goes if a row with its ``doc_id`` is rejected.  Rows with a null
    ``doc_id`` stay.
    """
    rejected = judge_quality(docs, labels, **options).where("not keep").select("doc_id").distinct()
    return join_narrow(docs, stored(rejected, "rejected"), "doc_id", "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, with their source as host and language as path."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
