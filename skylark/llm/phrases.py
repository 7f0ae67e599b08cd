"""Collocations: frequent phrases whose words stick together.

The search goes by phrase length.  A phrase of ``k`` words can only be
frequent if its first and its last ``k - 1`` words are.  So the frequent phrases
of one length are packed into a double-array trie, which is broadcast, and NumPy
moves all positions of a block of text through it at once, word by word.  Where
two neighbouring positions both end in accepting states, the ``k`` words from the
first are a candidate.  Candidates are counted per block, and Spark sums the
counts of all blocks.

A trie holds at most :data:`TRIE_PHRASES` phrases.  If there are more, the next
length takes every sequence of words as a candidate.  That costs a larger
shuffle and gives the same counts.

Words are compared by 64-bit hashes of their bytes and their language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylark.llm.sized import join_narrow, stored
from skylark.llm.textblocks import TextBlock, lowered_words, mix, text_blocks, word_hashes, word_spans
from skylark.tables import read_table

#: Phrases up to which a trie is built and broadcast (about 100 bytes each).
TRIE_PHRASES = 1_000_000
LONGEST = 4
#: Words are rows of bytes in the trie, so that no node has over 256 children.
_FAN_OUT = 256
#: Nodes with more children than this get a row of the arrays of their own.
_WIDE = 16

_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_SEPARATOR = _PIECE_END.copy()
_SEPARATOR[[0x20, 0x09]] = True


@dataclass
class PhraseTrie:
    """Phrases of equal length as a double-array trie.

    ``base[s] + b`` is the state that byte ``b`` leads to from state ``s``, if
    ``check`` names ``s`` there.  ``number`` is positive in accepting states.
    """

    words: np.ndarray
    shifts: list[int]
    base: np.ndarray
    check: np.ndarray
    number: np.ndarray

    @classmethod
    def build(cls, phrases: np.ndarray) -> PhraseTrie:
        """Pack distinct phrases, one row of word hashes each."""
        words, codes = np.unique(phrases, return_inverse=True)
        codes = codes.reshape(phrases.shape)
        shifts = [s for s in (24, 16, 8, 0) if s == 0 or len(words) > 1 << s]
        steps = np.stack([codes[:, j] >> s & 255 for j in range(phrases.shape[1]) for s in shifts], 1)
        steps = steps[np.lexsort(steps.T[::-1])]
        # Rows that share their first bytes share nodes; node 0 is the root.
        fresh = np.ones(steps.shape, bool)
        fresh[1:] = np.logical_or.accumulate(steps[1:] != steps[:-1], axis=1)
        node = np.cumsum(fresh, axis=0) + np.concatenate([[0], np.cumsum(fresh.sum(0))[:-1]])
        parent = np.concatenate([np.zeros((len(steps), 1), np.int64), node[:, :-1]], 1)[fresh]
        child, byte = node[fresh], steps[fresh]
        place, size = _pack(parent, byte, len(child) + 1)
        slot = np.zeros(len(child) + 1, np.int64)
        slot[child] = place[parent] + byte
        base, check, number = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.zeros(size, np.int32)
        base[slot] = place
        check[slot[child]] = slot[parent]
        number[slot[node[:, -1]]] = np.arange(1, len(steps) + 1)
        return cls(words, shifts, base, check, number)

    def accepted(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The number of the phrase that starts at each word, 0 if none does."""
        result = np.zeros(len(hashes), np.int64)
        codes = np.searchsorted(self.words, hashes)
        codes[codes == len(self.words)] = 0
        codes[self.words[codes] != hashes] = -1
        alive = np.flatnonzero(codes[:max(0, len(codes) - length + 1)] >= 0)
        state = np.zeros(len(alive), np.int64)
        for level in range(length):
            for shift in self.shifts:
                code = codes[alive + level]
                target = self.base[state] + (code >> shift & 255)
                good = (code >= 0) & (self.check[target] == state)
                alive, state = alive[good], target[good]
        result[alive] = self.number[state]
        return result


def _pack(parent: np.ndarray, byte: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """Choose a base per node so that no two nodes' children share a place.

    All nodes still open try random places at once; those without a clash stay.
    """
    children = np.bincount(parent, minlength=nodes)
    wide = np.flatnonzero(children > _WIDE)
    size = _FAN_OUT * (len(wide) + 3) + 4 * len(parent)
    place, taken, claim = np.ones(nodes, np.int64), np.zeros(size, bool), np.zeros(size, np.int64)
    taken[0] = True
    place[wide] = 1 + _FAN_OUT * np.arange(len(wide))
    fixed = children[parent] > _WIDE
    taken[place[parent[fixed]] + byte[fixed]] = True
    parent, byte = parent[~fixed], byte[~fixed]
    rng = np.random.default_rng(1)
    while len(parent):
        open_nodes = np.unique(parent)
        place[open_nodes] = rng.integers(1, size - _FAN_OUT, len(open_nodes))
        spots = place[parent] + byte
        claim[spots] = np.arange(len(spots))
        clash = taken[spots] | (claim[spots] != np.arange(len(spots)))
        again = np.isin(parent, parent[clash])
        taken[spots[~again]] = True
        parent, byte = parent[again], byte[again]
    return place, size


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash, text and piece of every word of a block."""
    begin, end, first = word_spans(block, _SEPARATOR)
    text = np.repeat(np.arange(len(block)), np.diff(first))
    langs = block.rows.column("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big")
                      for lang in langs.dictionary.to_pylist()], np.uint64)
    hashes = mix(word_hashes(block, begin, end) ^ seeds[langs.indices.to_numpy()][text])
    piece = np.cumsum(_PIECE_END[block.data])[begin] + text
    return begin, end, hashes, text, piece


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every word: ``lang, w1, word, n`` with ``w1`` its hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            begin, end, hashes, text, _ = _words(block)
            found, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("lang").take(pa.array(text[at])), pa.array(found.view(np.int64)),
                 lowered_words(block, begin[at], end[at]), pa.array(n)], ["lang", "w1", "word", "n"])
    rows = docs.mapInArrow(count, "lang string, w1 long, word string, n long")
    return rows.groupBy("lang", "w1", "word").agg(F.sum("n").alias("n"))


def extended_counts(docs: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Occurrences of the phrases of ``length`` words of which both parts, without
    the last and without the first word, are among the ``shorter`` ones."""
    spark, names = docs.sparkSession, [f"w{i + 1}" for i in range(length)]
    trie = None
    if shorter.limit(TRIE_PHRASES + 1).count() <= TRIE_PHRASES:
        known = shorter.select(names[:-1]).toArrow()
        if not known.num_rows:
            return spark.createDataFrame([], ", ".join(f"{w} long" for w in [*names, "n"]))
        trie = spark.sparkContext.broadcast(
            PhraseTrie.build(np.stack([c.to_numpy().view(np.uint64) for c in known.columns], 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            _, _, hashes, _, piece = _words(block)
            start = np.flatnonzero(piece[length - 1:] == piece[:max(0, len(piece) - length + 1)])
            if trie:
                state = trie.value.accepted(hashes, length - 1)
                start = start[(state[start] > 0) & (state[start + 1] > 0)]
                keys = state[start] << 32 | state[start + 1]
            else:
                keys = np.zeros(len(start), np.uint64)
                for i in range(length):
                    keys = mix(keys + hashes[start + i])
            _, at, inverse = np.unique(keys, return_index=True, return_inverse=True)
            columns = [pa.array(hashes[start[at] + i].view(np.int64)) for i in range(length)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.bincount(inverse, minlength=len(at)))],
                                             [*names, "n"])
    rows = docs.mapInArrow(count, ", ".join(f"{w} long" for w in [*names, "n"]))
    return rows.groupBy(names).agg(F.sum("n").alias("n"))


def _exact(number: Column) -> Column:
    return number.cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80) -> DataFrame:
    """Phrases of 2 to 4 words that occur ``least`` times, and how firmly they hold.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends;
    phrases lie within a piece.  Counts are per ``lang`` (null: ``und``).  Cutting a
    phrase of count ``a`` in two parts of counts ``l`` and ``r`` gives the score
    ``floor(2000000 * a / (l + r))``; its weakest cut counts.  A phrase is left out
    if a longer one that holds it has ``covered_percent`` of its count.

    Returns ``lang, phrase, a, l, r, n, score`` with ``n`` the language's words.
    Null and empty texts have no words, repeated rows count each time, other
    columns of ``docs`` are ignored, and an empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(word_counts(docs), "word-counts")
    frequent = [words.where(F.col("n") >= least).select("w1", "n")]
    for length in range(2, LONGEST + 1):
        found = extended_counts(docs, frequent[-1], length).where(F.col("n") >= least)
        frequent.append(stored(found, "phrase-counts"))

    def keyed(level: DataFrame, length: int) -> DataFrame:
        return level.select(F.array(*[f"w{i + 1}" for i in range(length)]).alias("words"), "n")

    counts = keyed(frequent[0], 1)
    phrases = None
    for length, level in enumerate(frequent[1:], 2):
        level = keyed(level, length)
        counts = counts.union(level)
        phrases = level if phrases is None else phrases.union(level)
    size = F.size("words")

    inner = F.expr("""flatten(transform(sequence(2, greatest(size(words) - 1, 2)), k ->
        transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))""")
    covers = (phrases.where(size > 2).select(F.explode(inner).alias("words"), F.col("n").alias("longer"))
              .groupBy("words").agg(F.max("longer").alias("longer")))
    kept = (phrases.join(covers, "words", "left")
            .where(F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("n")) * covered_percent)))

    cuts = (kept.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .withColumn("first", F.expr("slice(words, 1, cut)"))
            .withColumn("rest", F.expr("slice(words, cut + 1, size(words) - cut)"))
            .join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
            .join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest"))
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    spelled = (scored.select("words", "a", "weakest", F.posexplode("words").alias("at", "w1"))
               .join(words.where(F.col("n") >= least).select("w1", "lang", "word"), "w1")
               .groupBy("words", "a", "weakest", "lang")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelling")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (join_narrow(spelled, totals, "lang")
            .select("lang", F.array_join("spelling.word", " ").alias("phrase"), "a", "weakest.l", "weakest.r", "n",
                    "weakest.score"))


def best_phrases(phrases: DataFrame, most: int) -> DataFrame:
    """Each language's ``most`` best phrases, numbered by ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language of ``documents``."""
    best = best_phrases(collocations(read_table(spark, tables_dir, "documents")), 2000)
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
