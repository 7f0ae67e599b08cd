"""Toxicity scores from two class-conditional Kneser-Ney models.

Both models predict each byte of a lower-cased word from up to six bytes
before it, back to the blank before the word.  A model takes what it can from
the texts of its class.  Where these say little, it backs off to continuation
counts that both share and that come from all documents, labelled or not, so a
rare expression speaks for neither class.

A word's evidence is the difference of its two log-likelihoods.  A document is
judged by this difference per word, and by the shares of its words that exceed
several levels of evidence: a toxic text is mostly made of harmless words, and in
some languages toxic words look much like others.  A logistic fit on labelled
documents that the counts did not see turns these figures into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm.logistic import fit_logistic
from skylark.llm.sized import join_narrow, stored
from skylark.llm.textblocks import TextBlock, mix, text_blocks, word_hashes, word_spans
from skylark.tables import read_table

ORDER = 7
DISCOUNT = 0.75
#: Pseudo-counts that the shared model adds to every context of a class.
SHARED_COUNTS = 5.0
#: Byte sequences whose evidence is sent to all tasks.  That of rarer ones is
#: joined to the documents that hold them.
MODEL_GRAMS = 4_000_000
#: Labelled documents, at most, for the logistic fit.
FIT_ROWS = 20_000
#: Levels of a word's evidence, and the share that is added before logarithms.
LEVELS = (1, 2, 3, 4)
LEAST_SHARE = 0.005
#: More evidence than this in one word counts as this much.
MOST_EVIDENCE = 8.0
FIGURES = ("per_word", "second_word", *[f"share_over_{level}" for level in LEVELS])

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def word_grams(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the given words, and the blank that ends them, in context.

    A gram packs the byte (lowest) and up to ``ORDER - 1`` bytes before it,
    which begin with the blank before the word.  Returns the grams and the
    position of each word's first gram.
    """
    lengths = end - begin + 1
    starts = np.cumsum(lengths) - lengths
    total = int(lengths.sum())
    place = np.arange(total) - np.repeat(starts, lengths)
    letters = _LOWER[data[np.minimum(np.repeat(begin, lengths) + place, len(data) - 1)]]
    letters[starts + lengths - 1] = 32
    grams = letters.copy()
    for j in range(1, ORDER):
        before = np.zeros(total, np.uint64)
        before[j:] = letters[:-j]
        before[place < j] = 0
        before[place == j - 1] = 32
        grams |= before << np.uint64(8 * j)
    return grams, starts


def distinct_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of one occurrence of each word, the number of the word at
    each place, and the first place of each text."""
    begin, end, first = word_spans(block)
    _, sample, number = np.unique(word_hashes(block, begin, end), return_index=True, return_inverse=True)
    return begin[sample], end[sample], number, first


class Lookup:
    """Values by 64-bit key, for whole arrays of keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(3 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.zeros(1 << self.bits, np.float32)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == 0]
            self.keys[slots[free]] = keys[free]
            self.values[slots[free]] = values[free]
            left = left[self.keys[slots[left]] != keys[left]]
            slots[left] = (slots[left] + 1) % len(self.keys)
        # The last writer of a slot wins both arrays, as both are written in order.

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key (0 if unknown), and whether it is known."""
        slots = self._slots(keys)
        found = self.keys[slots]
        left = np.flatnonzero((found != keys) & (found != 0))
        while len(left):
            slots[left] = (slots[left] + 1) % len(self.keys)
            found[left] = self.keys[slots[left]]
            left = left[(found[left] != keys[left]) & (found[left] != 0)]
        known = found == keys
        return np.where(known, self.values[slots], np.float32(0)), known


def evidence(grams: np.ndarray, common: Lookup, rare: Lookup | None = None) -> np.ndarray:
    """Toxic minus ordinary log-likelihood of each gram."""
    result, known = common.get(grams)
    if rare is not None:
        rest = np.flatnonzero(~known)
        result[rest] = rare.get(grams[rest])[0]
    return result


def figures(block: TextBlock, common: Lookup, rare: Lookup | None = None) -> np.ndarray:
    """Per text: evidence per word, evidence of the second most suspicious word,
    and the logarithms of the shares of words above each level."""
    begin, end, number, first = distinct_words(block)
    result = np.zeros((len(block), len(FIGURES)))
    result[:, 2:] = np.log(LEAST_SHARE)
    if not len(begin):
        return result
    grams, starts = word_grams(block.data, begin, end)
    words = np.add.reduceat(evidence(grams, common, rare).astype(float), starts)[number]
    size = np.maximum(np.diff(first), 1)
    for column, values in enumerate([words, None, *[words > level for level in LEVELS]]):
        if values is not None:
            sums = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
            mean = (sums[first[1:]] - sums[first[:-1]]) / size
            result[:, column] = np.log(mean + LEAST_SHARE) if column else mean
    for i in np.flatnonzero(np.diff(first) > 1):
        result[i, 1] = min(np.partition(words[first[i]:first[i + 1]], -2)[-2], MOST_EVIDENCE)
    return result


def _count_grams(docs: DataFrame) -> DataFrame:
    """Occurrences of each gram in all texts and in those of each class."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            begin, end, number, first = distinct_words(block)
            if not len(begin):
                continue
            grams, starts = word_grams(block.data, begin, end)
            grams, of = np.unique(grams, return_inverse=True)
            label = block.rows.column("toxic").fill_null(-1).to_numpy()
            label = np.repeat(label, np.diff(first))
            word = np.repeat(np.arange(len(starts)), end - begin + 1)
            totals = [np.bincount(of, np.bincount(number, chosen, len(starts))[word])
                      for chosen in (np.ones(len(label)), label == 1, label == 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.astype(np.int64)), *[pa.array(t.astype(np.int64)) for t in totals]],
                ["gram", "everywhere", "toxic", "ordinary"])

    counts = docs.select("text", "toxic").mapInArrow(
        count, "gram long, everywhere long, toxic long, ordinary long")
    return counts.groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("everywhere", "toxic", "ordinary")])


def _shared_probability(counts: DataFrame) -> DataFrame:
    """Kneser-Ney probability of a gram's last byte after one byte less of
    context, from the number of different bytes before it.

    Nothing comes before the blank that begins a word, so sequences that begin
    there count as often as they occur.  Returns ``suffix``, the gram without its
    first byte, and ``shared``.
    """
    levels, level = [], counts.select(F.col("gram").alias("suffix"), "everywhere")
    for size in range(ORDER - 1, 0, -1):
        level = level.groupBy(_suffix("suffix", size).alias("suffix")).agg(
            F.count(F.lit(1)).alias("kinds"), F.sum("everywhere").alias("everywhere"))
        if size > 1:
            begins = F.shiftright("suffix", 8 * (size - 1)).isin(0, 32)
            level = level.withColumn("kinds", F.when(begins, F.col("everywhere")).otherwise(F.col("kinds")))
        level = stored(level, f"gram-suffixes-{size}")
        levels.append((size, level.drop("everywhere")))
    result = None
    for size, level in reversed(levels):
        level = level.withColumn("context", F.shiftright("suffix", 8))
        contexts = level.groupBy("context").agg(F.sum("kinds").alias("total"), F.count(F.lit(1)).alias("follow"))
        level = level.join(contexts, "context")
        if result is None:
            level = level.withColumn("shorter", F.lit(1 / 256))
        else:
            level = (level.withColumn("end", _suffix("suffix", size - 1))
                     .join(result.select(F.col("suffix").alias("end"), F.col("shared").alias("shorter")), "end"))
        own = F.greatest(F.col("kinds") - DISCOUNT, F.lit(0.0)) / F.col("total")
        result = level.select("suffix", (own + DISCOUNT * F.col("follow") / F.col("total") * F.col("shorter")).alias("shared"))
    return result


def _suffix(gram: str, size: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << (8 * size)) - 1))


def gram_evidence(counts: DataFrame) -> DataFrame:
    """``gram``, ``everywhere`` and its ``evidence``: the toxic minus the ordinary
    log-likelihood of its last byte.  Grams without any evidence are left out."""
    counts = counts.withColumn("context", F.shiftright("gram", 8)).withColumn("suffix", _suffix("gram", ORDER - 1))
    classes = ("toxic", "ordinary")
    contexts = counts.groupBy("context").agg(
        *[F.sum(c).alias(f"{c}_total") for c in classes],
        *[F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_kinds") for c in classes])
    likelihood = []
    for c in classes:
        total = F.col(f"{c}_total") + SHARED_COUNTS
        backoff = (DISCOUNT * F.col(f"{c}_kinds") + SHARED_COUNTS) / total
        likelihood.append(F.log(F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / total + backoff * F.col("shared")))
    return (counts.join(contexts, "context").join(_shared_probability(counts), "suffix")
            .select("gram", "everywhere", (likelihood[0] - likelihood[1]).cast("float").alias("evidence"))
            .where("evidence <> 0"))


def _common_evidence(grams: DataFrame) -> tuple[Lookup, DataFrame | None]:
    """The evidence of the most frequent grams, at most ``MODEL_GRAMS``, and the
    table of all others, if there are any."""
    level, total = 1, grams.count()
    kept = total
    while kept > MODEL_GRAMS:
        level *= 2
        kept = grams.where(F.col("everywhere") >= level).count()
    table = grams.where(F.col("everywhere") >= level).select("gram", "evidence").toArrow()
    common = Lookup(table.column("gram").to_numpy().astype(np.uint64), table.column("evidence").to_numpy())
    return common, grams.where(F.col("everywhere") < level) if kept < total else None


def _rare_evidence(texts: DataFrame, common, rare: DataFrame) -> DataFrame:
    """For each text, by ``key``, the grams that are not common and their evidence."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            begin, end, number, first = distinct_words(block)
            if not len(begin):
                continue
            grams, _ = word_grams(block.data, begin, end)
            unknown = ~common.value.get(grams)[1]
            word = np.repeat(np.arange(len(begin)), end - begin + 1)[unknown]
            grams, count = grams[unknown], np.bincount(word, minlength=len(begin))
            start, size = np.cumsum(count) - count, count[number]
            text = np.repeat(np.repeat(np.arange(len(block)), np.diff(first)), size)
            place = np.arange(size.sum()) + np.repeat(start[number] - np.cumsum(size) + size, size)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("key").take(pa.array(text)), pa.array(grams[place].astype(np.int64))], ["key", "gram"])

    found = texts.select("key", "text").mapInArrow(find, "key long, gram long").distinct()
    return found.join(rare.select("gram", "evidence"), "gram").groupBy("key").agg(
        F.collect_list("gram").alias("grams"), F.collect_list("evidence").alias("evidence"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text for toxicity; learn from ``labels`` only.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1; other values are ignored).  Returns ``doc_id``, the
    ``score`` from 0 to 1, and the :data:`FIGURES` behind it.  A fifth of the labelled
    documents is kept from the class counts and used for the logistic fit.
    Null, empty and blank texts have no evidence and get the score of a text
    without suspicious words.  Repeated rows get equal scores.  Without labels of both classes
    every score is the smoothed share of toxic labels.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .withColumn("fit", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0))
    known = stored(known, "toxicity-labels")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = join_narrow(texts, known.where("not fit").select("doc_id", "toxic"), "doc_id", "left")
    grams = stored(gram_evidence(stored(_count_grams(counted), "gram-counts")), "gram-evidence")
    common, rare = _common_evidence(grams)
    common = docs.sparkSession.sparkContext.broadcast(common)
    if rare is not None:
        texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
        texts = texts.join(stored(_rare_evidence(texts, common, rare), "rare-grams"), "key", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            own = None
            if "grams" in block.rows.schema.names:
                own = Lookup(block.rows.column("grams").flatten().to_numpy().astype(np.uint64),
                             block.rows.column("evidence").flatten().to_numpy())
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), *[pa.array(c) for c in figures(block, common.value, own).T]],
                ["doc_id", *FIGURES])

    columns = ", ".join(f"{c} double" for c in FIGURES)
    scored = stored(texts.mapInArrow(score, f"doc_id long, {columns}"), "toxicity-figures")
    sample = (scored.join(known.where("fit"), "doc_id")
              .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(FIT_ROWS).toArrow())
    fit = fit_logistic(np.column_stack([sample.column(c).to_numpy() for c in FIGURES]),
                       sample.column("toxic").to_numpy().astype(float), ridge=0.1)
    logit = F.lit(float(fit["weights"][0]))
    for c, centre, scale, weight in zip(FIGURES, fit["centre"], fit["scale"], fit["weights"][1:], strict=True):
        logit = logit + (F.col(c) - float(centre)) * float(weight / scale)
    return scored.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"), *FIGURES)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels.

    Documents whose id has a CRC-32 divisible by five are held out: their
    labels are never read, so their scores measure the accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), *FIGURES)
