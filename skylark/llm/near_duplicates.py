"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two texts link when their shingle sets overlap by at least ``percent`` of
their union.  The join works with prefixes that adapt to their cost:

1. **Frequencies.** Every shingle of every text is counted in a hashed table
   of fixed size.  It orders shingles from rare to common.
2. **Common prefixes.** Two sets that link must share ``l`` shingles among the
   rarest ``n - ceil(percent * n) + l`` of each.  Prefix shingles are sorted by
   Spark; texts that hold the same one are chained to the first of them.  That
   gives one edge per text and shingle, however many texts share it.  A text
   that shares fewer than ``l`` with any others links with nothing.  The rest
   may each drop the weakest edges for just under half of ``l`` shingles: of
   the shingles that two linked sets share, one is still kept by both.  So
   chance meetings fall away, and the remaining edges form small clusters.
   Links exist only within clusters.
3. **Adaptive prefixes.** In a cluster, each text estimates what a prefix
   longer by ``l - 1`` would cost: its postings, plus the texts that may share
   ``l`` of them and must be verified.  It takes the cheapest ``l``.  A pair is
   verified only if it shares as many prefix shingles as the smaller ``l`` of
   the two.  Verification is exact.  A text is compared only with texts that
   it is not yet connected to, and only one link per pair of groups is output.

Equal sets are one node from the start.  A large cluster is cut into blocks,
and every pair of blocks is a separate piece of work, so no task holds it all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.llm.sized import join_narrow, stored
from skylark.llm.textblocks import shingle_sets, text_blocks
from skylark.operators.components import connected_components
from skylark.tables import read_table

TABLE_BITS = 20
PIECE = 1 << 14
_SCAN_COLUMNS = ["doc_id", "node", "n_shingles", "piece", "counts"]
#: Prefix shingles that a text must share with others to be a candidate: at
#: least SHARED, and one for every SHARED_PART of its set.  Long texts meet more
#: others by chance, so they take longer prefixes and must share more of them.
SHARED, SHARED_PART = 12, 8
#: Shingles in a block of a cluster; two blocks are compared in one task.
BLOCK_SHINGLES = 400_000
#: Verifying a pair costs about as much as scanning so many postings.
VERIFY_COST = 16


def _node(shingles: np.ndarray) -> int:
    """The signed 64-bit id of a shingle set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _overlap_needed(sizes, percent: int):
    """Least overlap of a set with any set it links to."""
    return -(-sizes * percent // 100)


def _scan(docs: DataFrame, words: int) -> DataFrame:
    """One row per text with its node and size, and the hashed shingle counts
    of each task in pieces (rows without a node)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.uint32)
        for block in text_blocks(batches):
            sets = list(shingle_sets(block, words))
            slots = (np.concatenate(sets) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            table += np.bincount(slots, minlength=len(table)).astype(np.uint32)
            empty = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array([_node(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 empty.cast(pa.int32()), empty.cast(pa.binary())], _SCAN_COLUMNS)
        if table.any():
            pieces = table.reshape(-1, PIECE)
            empty = pa.nulls(len(pieces), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [empty, empty, empty, pa.array(range(len(pieces)), pa.int32()),
                 pa.array([p.tobytes() for p in pieces], pa.binary())], _SCAN_COLUMNS)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, node long, n_shingles long, piece int, counts binary")


def _frequencies(scanned: DataFrame) -> np.ndarray:
    """Add up the tasks' counts; the table has the same size for any input."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                ["piece", "counts"])

    table = np.zeros(1 << TABLE_BITS, np.int64)
    pieces = scanned.where("piece is not null").select("piece", "counts").repartition("piece")
    for row in pieces.mapInArrow(add, "piece int, counts binary").toLocalIterator():
        table[row["piece"] * PIECE:][:PIECE] += np.frombuffer(row["counts"], np.int64)
    return table


def _ordered(*keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """The arrays sorted together, the first one leading."""
    order = np.lexsort(keys[::-1])
    return tuple(k[order] for k in keys)


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Marks where any of the sorted arrays has a new value."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _candidate_edges(docs: DataFrame, words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """For texts that share prefix shingles with others: ``a`` is the text,
    ``b`` the first text with that shingle, ``n`` the number of shingles behind
    the edge and ``need`` how many ``a`` must share in all."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(frequencies, 2**32 - 1).astype(np.uint32))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for block in text_blocks(batches):
            tokens, nodes, needs = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
            for shingles in shingle_sets(block, words):
                if len(shingles):
                    rare = np.lexsort((shingles, counts[shingles >> np.uint64(64 - TABLE_BITS)]))
                    overlap = _overlap_needed(len(shingles), percent)
                    need = min(max(SHARED, len(shingles) // SHARED_PART), overlap)
                    tokens.append(shingles[rare[:len(shingles) - overlap + need]])
                    nodes.append(np.full(len(tokens[-1]), _node(shingles)))
                    needs.append(np.full(len(tokens[-1]), need, np.int32))
            token, node, need = _ordered(np.concatenate(tokens).view(np.int64), np.concatenate(nodes),
                                         np.concatenate(needs))
            new = _changes(token, node)
            yield pa.RecordBatch.from_arrays([pa.array(c[new]) for c in (token, node, need)], ["token", "node", "need"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, counted = None, False  # the current shingle with its first text
        for batch in batches:
            if not batch.num_rows:
                continue
            token, node, need = (c.to_numpy() for c in batch.columns)
            if last is not None:  # in front, so that its run can go on
                token, node, need = (np.concatenate([[x], column]) for x, column in
                                     zip(last, (token, node, need), strict=True))
            first = _changes(token)
            run, start = np.cumsum(first) - 1, np.flatnonzero(first)
            head = node[start][run]
            shared = (np.bincount(run, node != head) > 0)[run]
            ended = bool(shared[-1] or (start[-1] == 0 and counted))
            shared[0] &= not counted
            last, counted = (token[-1], head[-1], need[start[-1]]), ended
            a, b, size = _ordered(node[shared], head[shared], need[shared])
            if len(a):
                new = np.flatnonzero(_changes(a, b))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[new]), pa.array(b[new]), pa.array(np.diff(np.append(new, len(a)))),
                     pa.array(size[new].astype(np.int32))], ["a", "b", "n", "need"])

    return (docs.select("text").mapInArrow(prefixes, "token long, node long, need int")
            .repartition("token").sortWithinPartitions("token", "node")
            .mapInArrow(chain, "a long, b long, n long, need int"))


def _clusters(edges: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The candidate texts, and the clusters of their edges without weak ones."""
    edges = edges.groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("need").alias("need"))
    text = Window.partitionBy("a")
    weakest = text.orderBy("n", "b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The other text of a link may be smaller, and so may its ``need`` be.
    spare = F.expr(f"(need * {percent} div 100 - 2) div 2")
    edges = stored(edges.withColumn("all", F.sum("n").over(text)).withColumn("sum", F.sum("n").over(weakest))
                   .where("all >= need").select("a", "b", (F.col("sum") > spare).alias("strong")), "candidate-edges")
    return edges.select("a").distinct(), connected_components(edges.where("strong"))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all elements of the given slices, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def link_sets(sets: list[np.ndarray], percent: int, sides: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets connected by an overlap of ``percent``.

    Sets on side 2 are compared with all others; sets on sides 0 and 1 only
    with those of another side.  Returns pairs of positions, each a true link.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((token, count[token], owner))
    token = token[order]
    shortest = sizes - _overlap_needed(sizes, percent) + 1
    least = np.empty(len(sets), np.int64)
    for i, (a, n) in enumerate(zip(starts, sizes, strict=True)):
        postings = np.cumsum(count[token[a:a + n]] - 1)[shortest[i] - 1:]
        # At most postings / l other texts can share l of the prefix.
        least[i] = 1 + np.argmin(postings * (1 + VERIFY_COST / np.arange(1, len(postings) + 1)))
    lengths = shortest + least - 1
    prefix = token[_ranges(starts, lengths)]
    offsets = np.cumsum(lengths) - lengths
    # Postings: the texts that have a shingle in their prefix, by shingle.
    posted = np.repeat(np.arange(len(sets)), lengths)[np.argsort(prefix, kind="stable")]
    many = np.bincount(prefix, minlength=len(count))
    posting = np.cumsum(many) - many
    group, marked, links = np.arange(len(sets)), np.zeros(len(count), np.int64), []
    for i in range(len(sets) - 1):
        own = prefix[offsets[i]:offsets[i] + lengths[i]]
        own = own[many[own] > 1]
        if not len(own):
            continue
        matches = np.bincount(posted[_ranges(posting[own], many[own])], minlength=len(sets))[i + 1:]
        size = sizes[i + 1:]
        near = ((matches >= np.minimum(least[i], least[i + 1:])) & (group[i + 1:] != group[i])
                & (100 * np.minimum(size, sizes[i]) >= percent * np.maximum(size, sizes[i]))
                & ((sides[i + 1:] != sides[i]) | (sides[i] == 2)))
        near = np.flatnonzero(near) + i + 1
        if not len(near):
            continue
        own = token[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        overlap = np.add.reduceat(marked[token[_ranges(starts[near], sizes[near])]],
                                  np.cumsum(sizes[near]) - sizes[near])
        marked[own] = 0
        for j in near[100 * overlap >= percent * (sizes[near] + sizes[i] - overlap)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _cluster_links(docs: DataFrame, words: int, percent: int, members: DataFrame) -> DataFrame:
    """Verified links within the clusters, enough to connect every group.

    ``members`` has one document for each set: ``doc_id``, ``cluster`` and
    ``n_shingles``.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = list(shingle_sets(block, words))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("cluster"), block.rows.column("blocks"),
                 pa.array([_node(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                ["cluster", "blocks", "node", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, work in groupby(rows, key=lambda row: row[0]):
            _, sides, nodes, shingles = zip(*work, strict=True)
            links = link_sets([np.frombuffer(s, np.uint64) for s in shingles], percent, np.array(sides))
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([nodes[k] for k in end], pa.int64()) for end in zip(*links, strict=True)], ["a", "b"])

    blocks = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("texts"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = stored(members.join(blocks.where("texts > 1"), "cluster").select("doc_id", "cluster", "blocks"),
                    "cluster-members")
    rows = (join_narrow(docs.select("doc_id", "text"), placed, "doc_id")
            .mapInArrow(sets, "cluster long, blocks int, node long, shingles binary")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    side = F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1)
    work = F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))
    return (rows.select(work.alias("work"), side.alias("side"), "node", "shingles")
            .repartition("work").sortWithinPartitions("work", "node")
            .mapInArrow(link, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links lead to, for every row.  Documents without words (null, empty or
    blank texts) link with nothing.  Repeated rows give repeated results.  A
    null ``doc_id`` stays null and never names a group with other members.
    An empty table gives an empty result.
    """
    scanned = stored(_scan(docs, words), "shingle-scan")
    texts = scanned.where("piece is null").select("doc_id", "node", "n_shingles")
    candidates, clusters = _clusters(_candidate_edges(docs, words, percent, _frequencies(scanned)), percent)
    members = (texts.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
               .join(candidates.select(F.col("a").alias("node")), "node")
               .join(clusters.withColumnRenamed("component", "cluster"), "node"))
    links = connected_components(_cluster_links(docs, words, percent, members))
    groups = join_narrow(texts.where("n_shingles > 0"), stored(links, "groups"), "node", "left").withColumn(
        "group", F.coalesce("component", "node"))
    first = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (groups.join(first, "group").select("doc_id", "n_shingles", "component_id")
            .unionByName(texts.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group: the one with the smallest ``doc_id``.

    All columns are kept.  Rows that repeat a ``doc_id`` count as one document
    and leave one row.  Rows with a null ``doc_id`` all stay.
    """
    groups = stored(near_duplicate_groups(docs, words, percent), "near-duplicates")
    dropped = groups.where("component_id < doc_id").select("doc_id").distinct()
    kept = join_narrow(docs, stored(dropped, "dropped"), "doc_id", "left_anti")
    repeated = stored(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                      .select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    return join_narrow(kept, repeated, "doc_id", "left_anti").unionByName(
        join_narrow(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, overlap 85%."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)
