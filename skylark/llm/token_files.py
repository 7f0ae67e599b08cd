"""Token ids in compact binary files, in the order of documents.

Ids are stored in patched frame-of-reference blocks.  From each block of ids
the minimum is subtracted.  The rest is packed at the width that suffices for
nine out of ten; of wider values the low bits are packed and the whole value is
kept in an exception list.  An index holds where each block starts, so a block
can be read alone.

A file is a Parquet table with a row for each group of consecutive documents:
``part`` and ``start`` (files in order, and ids before the group in its file),
``doc_ids``, ``lengths`` (ids of each document) and the packed ``ids``.  Spark
writes and commits it, so it works on any shared storage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.llm.sized import join_narrow, stored
from skylark.llm.textblocks import text_blocks
from skylark.llm.transducer import Transducer, tokenizer_file
from skylark.session import fresh_folder
from skylark.tables import read_table

BLOCK = 512
#: Share of a block's values that its width must hold.
FITTING = 0.9
SCHEMA = "part int, start long, doc_ids array<long>, lengths array<long>, ids binary"


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def pack_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids; :func:`unpack_ids` reverses it.

    Layout, all little-endian: the number of ids and of exceptions (64 bits
    each); per block its minimum, the start of its packed words (32 bits each)
    and its width (8 bits); then the packed words, and the places (64 bits) and
    values (32 bits) of the exceptions.
    """
    blocks = -(-len(ids) // BLOCK)
    values = np.empty(blocks * BLOCK, np.uint32)
    values[:len(ids)] = ids
    values[len(ids):] = ids[-1] if len(ids) else 0
    values = values.reshape(blocks, BLOCK)
    least = values.min(1, initial=2**32 - 1).astype(np.uint32)
    values = values - least[:, None]
    at = int(FITTING * BLOCK)
    widths = _bit_lengths(np.partition(values, at, axis=1)[:, at]) if blocks else np.empty(0, np.int64)
    limits = (np.uint64(1) << widths.astype(np.uint64)) - np.uint64(1)
    places = np.flatnonzero(values > limits[:, None])
    exceptions = values.ravel()[places]
    starts = np.cumsum(widths * (BLOCK // 32)) - widths * (BLOCK // 32)
    words = np.zeros(int(widths.sum()) * (BLOCK // 32), np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        lanes = np.ascontiguousarray((values[rows] & np.uint32(2**int(width) - 1)).reshape(-1, 32).T)
        packed = np.zeros((width, lanes.shape[1]), np.uint32)
        for j in range(32):
            word, shift = divmod(j * int(width), 32)
            packed[word] |= lanes[j] << np.uint32(shift)
            if shift + width > 32:
                packed[word + 1] |= lanes[j] >> np.uint32(32 - shift)
        size = int(width) * (BLOCK // 32)
        words[starts[rows][:, None] + np.arange(size)] = packed.T.reshape(len(rows), size)
    return b"".join([np.array([len(ids), len(places)], "<i8").tobytes(), least.tobytes(),
                     starts.astype("<u4").tobytes(), widths.astype(np.uint8).tobytes(), words.tobytes(),
                     places.astype("<i8").tobytes(), exceptions.tobytes()])


def unpack_ids(packed: bytes) -> np.ndarray:
    """The ids that :func:`pack_ids` packed."""
    size, outliers = np.frombuffer(packed, "<i8", 2).tolist()
    blocks = -(-size // BLOCK)
    least, starts = np.frombuffer(packed, "<u4", 2 * blocks, 16).reshape(2, blocks)
    widths = np.frombuffer(packed, np.uint8, blocks, 16 + 8 * blocks).astype(np.int64)
    words = np.frombuffer(packed, "<u4", int(widths.sum()) * (BLOCK // 32), 16 + 9 * blocks)
    values = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        source = words[starts[rows].astype(np.int64)[:, None] + np.arange(int(width) * (BLOCK // 32))]
        source = np.ascontiguousarray(source.reshape(-1, width).T)
        lanes = np.empty((32, source.shape[1]), np.uint32)
        for j in range(32):
            word, shift = divmod(j * int(width), 32)
            lanes[j] = source[word] >> np.uint32(shift)
            if shift + width > 32:
                lanes[j] |= source[word + 1] << np.uint32(32 - shift)
        values[rows] = (lanes & np.uint32(2**int(width) - 1)).T.reshape(len(rows), BLOCK)
    end = len(packed) - 12 * outliers
    values.ravel()[np.frombuffer(packed, "<i8", outliers, end)] = np.frombuffer(packed, "<u4", outliers,
                                                                               end + 8 * outliers)
    return (values + least[:, None]).ravel()[:size]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every text, append ``end_id`` and write all ids to ``path``.

    Documents lie in ascending order of ``doc_id``, a null one first.  Null and
    empty texts have the end id only.  Repeated rows are written again.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, part, start = Transducer(definition.value), TaskContext.get().partitionId(), 0
        for block in text_blocks(batches):
            ids, lengths = transducer.encode(block)
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()),
                 *(pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), column)
                   for column in (block.rows.column("doc_id"), pa.array(lengths + 1))),
                 pa.array([pack_ids(ids)], pa.binary())], ["part", "start", "doc_ids", "lengths", "ids"])
            start += len(ids)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_token_files`: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and the CRC-32 of the ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, lengths, packed = (column[row] for column in batch.columns)
                ids, lengths = memoryview(unpack_ids(packed.as_py()).astype("<u4")), lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), part.as_py(), np.int32)), doc_ids.values,
                     pa.array(start.as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "within", "n_tokens", "ids_crc32"])

    groups = spark.read.schema(SCHEMA).parquet(path)
    sizes = groups.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(sizes.groupBy("part").agg(F.sum("n").alias("n"))
                   .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "token-parts")
    rows = groups.mapInArrow(decode, "part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return join_narrow(rows, parts, "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to files and return what these hold."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1, path)
    return read_token_files(spark, path)
