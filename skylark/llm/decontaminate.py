"""Finding benchmark items in training documents.

Three words in order, with up to two others between them, seed the search.  A
copy that reaches half of the full alignment score keeps at least ``n / 3 - 2``
seeds of an item of ``n`` words, whichever of its words were changed.  So an item
can do without that many of its most common seeds, less one, and every copy still
shares a rarer one with it.  Passages with too few words of the item to reach the wanted score are left out first.
The others are aligned with the item by the Smith-Waterman algorithm on words,
which also scores edited and paraphrased copies, with words changed, added or
left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm.sized import join_narrow, stored
from skylark.llm.textblocks import TextBlock, mix, text_blocks, word_hashes, word_spans
from skylark.tables import read_table

#: Places of a seed's second and third word after its first.
SEED_SHAPES = ((1, 2), (1, 3), (2, 3), (2, 4), (1, 4), (3, 4))
#: Words from the first to the last of the longest seed.
SEED_REACH = 5
#: Bits of a seed's hash that are looked up first.
FILTER_BITS = 25
#: Seeds, and words of passages, compared with items at a time.
SEEDS, PASSAGE_WORDS = 500_000, 2_000_000
#: Text of the benchmark that is searched for at a time, in bytes.
GROUP_BYTES = 4_000_000
MATCH, MISMATCH, GAP = 2, -1, -1


def _seeds(words: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Hashes of the seeds of one shape, by the place of their first word."""
    count, factor = max(0, len(words) - shape[1]), np.uint64(0x9E3779B97F4A7C15)
    second, third = (words[j:j + count] for j in shape)
    return (words[:count] * factor + second) * factor + third


def _rare_starts(commonness: np.ndarray, least: float) -> np.ndarray:
    """Whether seeds that begin at each word of an item are needed, given how
    common its words are."""
    size = len(commonness)
    spare = max(0, int(np.ceil((4 * least - 1) * size / 3 - 2)) - 1)
    kept = np.ones(size, bool)
    if spare:
        kept[np.argsort(-(commonness[:-2] + commonness[1:-1] + commonness[2:]), kind="stable")[:spare]] = False
    return kept


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word arrays: its score, and the first and
    last word (exclusive) in ``text``.

    One row of the table is computed at a time.  Gaps along the row are a
    running maximum, because every further word of a gap costs the same.
    """
    width = len(text)
    score, origin = np.zeros(width + 1, np.int64), np.arange(width + 1)
    best, place = 0, (0, 0)
    slope = np.arange(width + 1) * -GAP
    for word in item:
        step = np.where(text == word, MATCH, MISMATCH)
        new, source = score + GAP, origin.copy()
        diagonal = score[:-1] + step
        better = diagonal >= new[1:]
        new[1:][better], source[1:][better] = diagonal[better], origin[:-1][better]
        fresh = new <= 0
        new[fresh], source[fresh] = 0, np.arange(width + 1)[fresh]
        level = new + slope
        top = np.maximum.accumulate(level)
        at = np.maximum.accumulate(np.where(level == top, np.arange(width + 1), 0))
        score, origin = top - slope, source[at]
        end = int(np.argmax(score))
        if score[end] > best:
            best, place = int(score[end]), (int(origin[end]), end)
    return best, *place


class ItemIndex:
    """Benchmark items with an index of their word sequences."""

    def __init__(self, ids: list, texts: list[str], least: float = 0.5):
        self.ids, self.words = ids, []
        hashes, owners, offsets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        for block in text_blocks(iter([batch])):
            begin, end, first = word_spans(block)
            words = word_hashes(block, begin, end)
            self.words += [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        known, count = np.unique(np.concatenate([*self.words, np.empty(0, np.uint64)]), return_counts=True)
        for number, words in enumerate(self.words):
            kept = _rare_starts(np.log(count[np.searchsorted(known, words)]), least)
            places = [np.flatnonzero(kept[:max(0, len(words) - shape[1])]) for shape in SEED_SHAPES]
            found = np.concatenate([_seeds(words, shape)[p] for shape, p in zip(SEED_SHAPES, places, strict=True)])
            found, sample = np.unique(found, return_index=True)
            hashes.append(found)
            owners.append(np.full(len(found), number))
            offsets.append(np.concatenate(places)[sample])
        hashes, self.owners, self.offsets = (np.concatenate(x) for x in (hashes, owners, offsets))
        order = np.argsort(hashes, kind="stable")
        self.owners, self.offsets = self.owners[order], self.offsets[order]
        self.sequences, self.start, self.length = np.unique(hashes[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.sequences >> np.uint64(64 - FILTER_BITS)] = True
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.members = np.zeros(1 << 24, bool)
        if self.words:
            self.members[self._member(np.concatenate(self.words), np.repeat(np.arange(len(self.words)), self.sizes))] = True

    @staticmethod
    def _member(words: np.ndarray, items: np.ndarray) -> np.ndarray:
        return mix(words + mix(items.astype(np.uint64) + np.uint64(1))) >> np.uint64(40)

    def find(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The block's words, the first word of each text, and the places and
        numbers of the indexed sequences in it."""
        begin, end, first = word_spans(block)
        words = word_hashes(block, begin, end)
        places, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for shape in SEED_SHAPES:
            found = _seeds(words, shape)
            place = np.flatnonzero(self.filter[found >> np.uint64(64 - FILTER_BITS)])
            at = np.minimum(np.searchsorted(self.sequences, found[place]), len(self.sequences) - 1)
            known = self.sequences[at] == found[place]
            place, at = place[known], at[known]
            inside = place + shape[1] < first[np.searchsorted(first, place, "right")]
            places.append(place[inside])
            numbers.append(at[inside])
        places, numbers = np.concatenate(places), np.concatenate(numbers)
        order = np.argsort(places, kind="stable")
        return words, first, places[order], numbers[order]

    def matches(self, block: TextBlock, least: float) -> Iterator[tuple[int, int, float, int, int]]:
        """Text, item, score and word range of each item found in the block."""
        words, first, places, numbers = self.find(block)
        texts = np.searchsorted(first, places, "right") - 1
        # Whole texts are taken together, up to about SEEDS pairs of place and item.
        ends = np.append(np.flatnonzero(np.diff(texts)) + 1, len(texts)) if len(texts) else np.empty(0, np.int64)
        groups = np.cumsum(self.length[numbers])[ends - 1] // SEEDS
        cuts = ends[:-1][np.diff(groups) > 0]
        for own in np.split(np.arange(len(texts)), cuts):
            yield from self._matches(words, first, texts[own], places[own], numbers[own], least)

    def _matches(self, words: np.ndarray, first: np.ndarray, texts: np.ndarray, places: np.ndarray,
                 numbers: np.ndarray, least: float) -> Iterator[tuple[int, int, float, int, int]]:
        if not len(texts):
            return
        length = self.length[numbers]
        entry = np.arange(length.sum()) + np.repeat(self.start[numbers] - np.cumsum(length) + length, length)
        text, place, item = np.repeat(texts, length), np.repeat(places, length), self.owners[entry]
        order = np.lexsort((place, item, text))
        text, item, place, offset = text[order], item[order], place[order], self.offsets[entry][order]
        pair = (np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)
        near = np.flatnonzero(pair | (np.diff(place, prepend=0) > self.sizes[item]))
        last = np.append(near[1:], len(text)) - 1
        size = self.sizes[item[near]]
        low = np.maximum(first[text[near]], place[near] - size)
        high = np.minimum(first[text[near] + 1], place[last] + SEED_REACH + size)
        able = self._shared_words(words, low, high, item[near]) >= least * size
        new = np.flatnonzero(pair)
        able = np.logical_or.reduceat(able, np.searchsorted(near, new))
        stops = np.append(new[1:], len(text))
        for a, b in zip(new[able], stops[able], strict=True):
            low, high = first[text[a]], first[text[a] + 1]
            score, start, stop = self._best(words[low:high], self.words[item[a]], place[a:b] - low, offset[a:b], least)
            if score >= least:
                yield int(text[a]), int(item[a]), score, start, stop

    def _shared_words(self, words: np.ndarray, low: np.ndarray, high: np.ndarray, items: np.ndarray) -> np.ndarray:
        """How many words of each passage its item has: never too few, but
        sometimes too many, as equal hashes are not told apart."""
        count, sizes = np.zeros(len(low), np.int64), high - low
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PASSAGE_WORDS)) + 1
        for part in np.split(np.arange(len(low)), cuts):
            size = sizes[part]
            start = np.cumsum(size) - size
            place = np.arange(size.sum()) + np.repeat(low[part] - start, size)
            known = self.members[self._member(words[place], np.repeat(items[part], size))]
            count[part] = np.add.reduceat(known.astype(np.int64), start)
        return count

    @staticmethod
    def _best(text: np.ndarray, item: np.ndarray, places: np.ndarray, offsets: np.ndarray,
              least: float) -> tuple[float, int, int]:
        size, best = len(item), (0.0, 0, 0)
        start = places[0] - offsets[0]
        if start >= 0 and np.array_equal(text[start:start + size], item):
            return 1.0, int(start), int(start + size)
        for near in np.split(places, np.flatnonzero(np.diff(places) > size) + 1):
            low = max(0, int(near[0]) - size)
            passage = text[low:int(near[-1]) + SEED_REACH + size]
            # Only words that both have can add to the score.
            if min(np.isin(passage, item).sum(), np.isin(item, passage).sum()) >= least * size:
                score, a, b = align(item, passage)
                best = max(best, (score / (MATCH * size), low + a, low + b))
        return best


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of documents and the benchmark items they hold.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``score`` (alignment score as a
    share of a full match, at least ``least``) and the matching words of the
    document, ``first_word`` up to ``last_word`` exclusive.  A pair has one row,
    for its best passage; repeated rows give repeated pairs.  Texts and items
    that are null or have under three words match nothing.

    The benchmark is taken in groups of about ``GROUP_BYTES``.  A group is sent
    to all tasks, which read whole documents; no document is moved.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, score double, first_word long, last_word long"
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    groups = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES)
    result = docs.sparkSession.createDataFrame([], schema)
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow()
        index = ItemIndex(rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), least)
        if len(index.sequences):
            result = result.unionByName(texts.mapInArrow(_matcher(texts, index, least), schema))
    return result


def _matcher(texts: DataFrame, index: ItemIndex, least: float):
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = list(shared.value.matches(block, least))
            if found:
                text, item, score, start, stop = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id").take(pa.array(text)),
                     pa.array([shared.value.ids[i] for i in item], pa.int64()), pa.array(score, pa.float64()),
                     pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                    ["doc_id", "item_id", "score", "first_word", "last_word"])

    return match


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows with a null ``doc_id`` stay.
    """
    found = stored(find_benchmark_items(docs, benchmark, least).select("doc_id").distinct(), "contaminated")
    return join_narrow(docs, found, "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold a passage of the benchmark, with the item."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
