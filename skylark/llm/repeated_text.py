"""Removing long passages that occur more than once, byte by byte.

Every byte covered by a string of ``length`` bytes that also starts elsewhere is
removed.  Sorting all suffixes would show these strings as neighbours with a
common prefix of at least ``length``.  Most suffixes have no such neighbour, so
the sort is confined to those that may, and follows the way of induced sorting:

1. **Sampling.** Among the short substrings of the first half of every string of
   ``length`` bytes, the one with the least hash is its anchor.  Equal strings
   have equal anchors, and about one byte in a hundred is one.
2. **Naming.** An anchor stands for a run of strings.  The part that all of them
   share is its name.  If the name is unique, no string of the run is repeated.
   If the whole stretch of the run occurs twice, all of them are.
3. **Inducing.** The remaining anchors are sorted with their text by Spark,
   whose sort spills to disk.  From their order and common prefixes follow those
   of the suffixes one byte earlier: within equal suffixes, the byte in front
   decides, and the common prefix grows by one.  This is repeated up to the
   start of each run.
4. **Counting.** A name is sorted by one task, so one with very many different
   stretches is not sorted.  Its runs are cut into short ones, which are named
   and decided in the same way.  The strings of those still open are hashed and
   counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm.sized import join_narrow, stored
from skylark.llm.textblocks import TextBlock, byte_hashes, text_blocks
from skylark.tables import read_table

#: Bytes of the substrings that are compared to find anchors.
SAMPLE = 16
#: Sorted anchors handled at a time; a name's anchors stay together.  Their texts are
#: held several times, as a matrix and its comparisons.
GROUP_ROWS = 4_000
#: Different stretches of a name beyond which its strings are counted, not sorted.
CROWD = 500
#: Strings in the short runs that such names are cut into.
SHORT_RUN = 16
#: Bytes of text that are worked on at a time.
SLICE = 1 << 18
RUN = "name long, stretch long, key long, anchor int, low int, high int"


def anchor_runs(block: TextBlock, length: int) -> np.ndarray:
    """Name, stretch, text number, anchor, first and last start of each run.

    Starts are the places where a string of ``length`` bytes begins.  The block is
    searched slice by slice, so that memory doesn't grow with the length of a text.
    """
    found, start, size = [], 0, len(block.data)
    while start + length <= size:
        stop = min(start + max(SLICE, 4 * length), size)
        bounds = np.clip(block.bounds, start, stop) - start
        runs = _slice_runs(TextBlock(block.rows, block.data[start:stop], bounds), length)
        start, shift = stop - length + 1, start
        if len(runs) and stop < size and runs[-1, 5] + shift == stop - length:
            # The next slice may continue the last run, so it finds that run anew.
            start, runs = runs[-1, 4] + shift, runs[:-1]
        runs[:, 3:] += (shift - block.bounds[runs[:, 2]])[:, None]
        found.append(runs)
    return np.concatenate(found) if found else np.empty((0, 6), np.int64)


def _slice_runs(block: TextBlock, length: int) -> np.ndarray:
    """The runs of a slice, with places counted from its start."""
    size, half = len(block.data), length // 2
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))
    starts = np.flatnonzero(np.arange(size) + length <= ends)
    if not len(starts):
        return np.empty((0, 6), np.int64)
    substring = byte_hashes(block)
    # The least hash of each window, found from the minima of the parts before
    # and after the next multiple of the window's size.  The place in the low
    # bits lets the leftmost of equal substrings win.
    bits = np.uint64(max(SLICE, 4 * length).bit_length())
    places = size - SAMPLE + 1
    keys = np.full(-(-(places + half) // half) * half, 2**64 - 1, np.uint64)
    keys[:places] = (substring(np.arange(places), SAMPLE) >> bits << bits) | np.arange(places, dtype=np.uint64)
    parts = keys.reshape(-1, half)
    ahead = np.minimum.accumulate(parts, axis=1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(behind[starts], ahead[starts + half - 1]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    anchor, low, high = anchors[first], starts[first], starts[np.append(first[1:], len(starts)) - 1]
    text = np.searchsorted(block.bounds, low, "right") - 1
    name = substring(anchor, length - half + 1)
    stretch = substring(low, high + length - low) ^ (high - low).astype(np.uint64)
    return np.column_stack([name.view(np.int64), stretch.view(np.int64), text, anchor, low, high])


def induce(group: np.ndarray, before: list[bytes], after: list[bytes], length: int) -> list[np.ndarray]:
    """For sorted anchors, tell which strings of each run occur elsewhere.

    ``group`` numbers the names; within a name, anchors are sorted by the text
    ``after`` them.  ``before`` is the text from the start of the run to the
    anchor.  Entry ``d`` of a result is true if the string that starts ``d``
    bytes before the anchor has an equal one in the group.
    """
    count = len(group)
    width = max(map(len, after))
    text = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in after), np.uint8).reshape(count, width)
    sizes = np.array([len(t) for t in after])
    # common[i]: bytes that suffix i shares with the one sorted before it.
    differ = np.ones((count, width + 1), bool)
    differ[1:, :width] = text[1:] != text[:-1]
    common = np.minimum(differ.argmax(1), np.minimum(sizes, np.roll(sizes, 1)))
    common[np.flatnonzero(np.diff(group, prepend=group[0] - 1))] = -1
    repeated = [np.zeros(len(b) + 1, bool) for b in before]
    order, distance = np.arange(count), 0
    left = np.array([len(b) for b in before])
    while len(order):
        near = np.maximum(common, np.append(common[1:], -1))
        for i in order[near >= length]:
            repeated[i][distance] = True
        distance += 1
        # Suffixes one byte longer: those of the same class that have the same
        # byte in front stay together, in the same order.
        alive = np.flatnonzero(left[order] >= distance)
        front = np.array([before[i][-distance] for i in order[alive]], np.int64)
        classes = np.cumsum(common < 0)[alive]
        moved = np.lexsort((front, classes))
        place, key = alive[moved], (classes * 256 + front)[moved]
        same = np.flatnonzero(key[1:] == key[:-1]) + 1
        merged = np.full(len(place), -1)
        if len(same):
            # What two suffixes share is the least that any between them share.
            pairs = np.column_stack([place[same - 1] + 1, place[same] + 1]).ravel()
            merged[same] = np.minimum.reduceat(np.append(common, -1), pairs)[::2] + 1
        order, common = order[place], merged
        # A suffix alone in its class can have no equal string any more.
        paired = (common >= 0) | (np.append(common[1:], -1) >= 0)
        order, common = order[paired], common[paired]
    return repeated


def _runs(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=SLICE):
            runs = anchor_runs(block, length)
            keys = block.rows.column("key").to_numpy()[runs[:, 2]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs[:, 0].copy()), pa.array(runs[:, 1].copy()), pa.array(keys),
                 *(pa.array(runs[:, c].astype(np.int32)) for c in (3, 4, 5))],
                ["name", "stretch", "key", "anchor", "low", "high"])

    return texts.mapInArrow(find, RUN)


def _with_runs(texts: DataFrame, wanted: DataFrame, purpose: str) -> DataFrame:
    """The texts that have wanted runs, with a list of these."""
    by_text = wanted.groupBy("key").agg(F.collect_list(F.struct("name", "anchor", "low", "high", "decided")).alias("runs"))
    return join_narrow(texts, stored(by_text, purpose), "key", limit=200_000)


def _short_runs(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The wanted runs cut at every ``SHORT_RUN`` bytes before their anchors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=SLICE):
            lists = block.rows.column("runs")
            runs, text = lists.flatten(), np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy())
            anchor, low, high = (runs.field(c).to_numpy().astype(np.int64) for c in ("anchor", "low", "high"))
            near, far = (anchor - high) // SHORT_RUN, (anchor - low) // SHORT_RUN
            count = far - near + 1
            of = np.repeat(np.arange(len(count)), count)
            part = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - near, count)
            # All strings that start between these two places share what the name covers.
            last = anchor[of] - part * SHORT_RUN
            low, high = np.maximum(low[of], last - SHORT_RUN + 1), np.minimum(high[of], last)
            base, substring = block.bounds[text[of]], byte_hashes(block)
            name = substring(base + last, length - SHORT_RUN + 1)
            stretch = substring(base + low, high + length - low) ^ (high - low).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), pa.array(stretch.view(np.int64)), block.rows.column("key").take(pa.array(text[of])),
                 *(pa.array(c.astype(np.int32)) for c in (anchor[of], low, high))],
                ["name", "stretch", "key", "anchor", "low", "high"])

    return _with_runs(texts, wanted, "crowded-runs").mapInArrow(cut, RUN)


def _counted(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Repeated ranges of the runs, found by counting all their strings."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=SLICE):
            lists = block.rows.column("runs")
            runs, text = lists.flatten(), np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy())
            low, high = (runs.field(c).to_numpy().astype(np.int64) for c in ("low", "high"))
            count = high - low + 1
            start = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            of = np.repeat(text, count)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("key").take(pa.array(of)), pa.array(start.astype(np.int32)),
                 pa.array(byte_hashes(block)(block.bounds[of] + start, length).view(np.int64)),
                 runs.field("decided").take(pa.array(np.repeat(np.arange(len(count)), count)))],
                ["key", "start", "string", "decided"])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                key, start = (batch.column(c).to_numpy() for c in ("key", "start"))
                first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)]))
                last = np.append(first[1:], len(key)) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[first]), pa.array(start[first]), pa.array((start[last] + length).astype(np.int32))],
                    ["key", "start", "stop"])

    found = _with_runs(texts, wanted, "counted-runs").mapInArrow(strings, "key long, start int, string long, decided boolean")
    repeated = found.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return (join_narrow(found.where("not decided"), stored(repeated, "repeated-strings"), "string")
            .select("key", "start").mapInArrow(join_up, "key long, start int, stop int"))


def _induced(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Repeated ranges of the runs that only a sort can decide."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=SLICE):
            keys, runs = block.rows.column("key").to_pylist(), block.rows.column("runs").to_pylist()
            rows = [(r["name"], key, r["anchor"], r["decided"], text[r["low"]:r["anchor"]],
                     text[r["anchor"]:r["high"] + length])
                    for key, own, text in zip(keys, runs, block.texts(), strict=True) for r in own]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("name", "key", "anchor", "decided", "before", "after"), row, strict=True)) for row in rows],
                pa.schema([("name", pa.int64()), ("key", pa.int64()), ("anchor", pa.int32()), ("decided", pa.bool_()),
                           ("before", pa.binary()), ("after", pa.binary())]))

    def ranges(rows: list[tuple]) -> pa.RecordBatch:
        names, keys, anchors, decided, before, after = zip(*rows, strict=True)
        group = np.cumsum(np.diff(np.array(names), prepend=names[0]) != 0)
        found = []
        for key, anchor, known, repeated in zip(keys, anchors, decided, induce(group, before, after, length), strict=True):
            edges = [] if known else np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]]))).reshape(-1, 2)
            found += [(key, anchor - int(b) + 1, anchor - int(a) + length) for a, b in edges]
        return pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.int64()), *(pa.array([f[j] for f in found], pa.int32()) for j in (1, 2))],
            ["key", "start", "stop"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(rows) >= GROUP_ROWS and row[0] != rows[-1][0]:
                    yield ranges(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield ranges(rows)

    return (_with_runs(texts, wanted, "undecided-runs")
            .mapInArrow(cut, "name long, key long, anchor int, decided boolean, before binary, after binary")
            .repartition("name").sortWithinPartitions("name", "after")
            .mapInArrow(sort, "key long, start int, stop int"))


def _merged(ranges: DataFrame) -> DataFrame:
    """One row per text with its ranges joined where they touch."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ranges")
            # Row numbers in the high bits keep the ranges of different texts apart.
            row = np.repeat(np.arange(batch.num_rows) << 32, lists.value_lengths().to_numpy())
            start, stop = (row + lists.flatten().field(c).to_numpy() for c in ("start", "stop"))
            order = np.argsort(start)
            start, reach = start[order], np.maximum.accumulate(stop[order])
            first = np.flatnonzero(np.append(True, start[1:] > reach[:-1])[:len(start)])
            counts = np.bincount(start[first] >> 32, minlength=batch.num_rows)
            offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            spans = start[first], reach[np.append(first[1:], len(start)) - 1] if len(first) else first
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.ListArray.from_arrays(offsets, pa.array((s & 0xFFFFFFFF).astype(np.int32)))
                                        for s in spans)], ["key", "starts", "stops"])

    return (ranges.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
            .mapInArrow(merge, "key long, starts array<int>, stops array<int>"))


def _decided(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The ranges of runs that are repeated as a whole, and one run of each
    stretch whose name also has others."""
    stretches = runs.groupBy("name", "stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "anchor", "low", "high")).alias("first"))
    stretches = stored(stretches.join(
        runs.groupBy("name").agg(F.count(F.lit(1)).alias("all")).where("all > 1"), "name"), "repeated-names")
    whole = (runs.join(stretches.where("n > 1").select("name", "stretch"), ["name", "stretch"])
             .select("key", F.col("low").alias("start"), (F.col("high") + length).alias("stop")))
    return whole, stretches.where("n < all").select("name", "first.*", (F.col("n") > 1).alias("decided"))


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """The byte ranges to remove, for ``texts`` with ``key`` and ``text``."""
    whole, wanted = _decided(stored(_runs(texts, length), "anchor-runs"), length)
    crowds = stored(wanted.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("name"),
                    "crowded-names")
    if not crowds.isEmpty():
        short = _short_runs(texts, join_narrow(wanted, crowds, "name", "left_semi"), length)
        parts, rest = _decided(stored(short, "short-runs"), length)
        whole = whole.unionByName(parts).unionByName(_counted(texts, rest, length))
        wanted = join_narrow(wanted, crowds, "name", "left_anti")
    return _merged(whole.unionByName(_induced(texts, wanted, length)))


def remove_repeated_text(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove the bytes covered by strings of ``length`` bytes that occur twice.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the remaining
    bytes.  These may begin or end inside a character.  Strings are compared as
    they are before anything is removed, never across texts, and may overlap.
    So repeated rows of ``length`` bytes or more are removed wholly.  Null,
    empty and shorter texts are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"), "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=SLICE):
            rows = []
            spans = zip(*(block.rows.column(c).to_pylist() for c in ("starts", "stops")), strict=True)
            for text, (starts, stops) in zip(block.texts(), spans, strict=True):
                kept = b"".join(text[a:b] for a, b in zip([0, *stops], [*starts, len(text)], strict=True))
                rows.append((len(text), len(text) - len(kept), len(starts), kept))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), *(pa.array([r[j] for r in rows], pa.int64()) for j in range(3)),
                 pa.array([r[3] for r in rows], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    ranges = stored(repeated_ranges(texts.select("key", "text"), length), "repeated-ranges")
    cut = join_narrow(texts, ranges, "key", limit=500_000).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    # Most texts stay as they are, so Python never sees them.
    whole = F.coalesce("text", F.lit("")).cast("binary")
    none = F.lit(0).cast("long")
    untouched = join_narrow(texts, ranges.select("key"), "key", "left_anti", limit=500_000).select(
        "doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
        whole.alias("kept"))
    return untouched.unionByName(cut)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of all documents without repeated strings of 400 bytes."""
    kept = remove_repeated_text(read_table(spark, tables_dir, "documents"))
    # Stored, because only then the texts reach Python in small batches.
    return stored(kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")),
                  "kept-digests")
