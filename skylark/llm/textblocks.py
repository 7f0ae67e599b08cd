"""Whole texts as NumPy byte arrays, straight from Arrow batches.

The text-heavy operators run inside ``mapInArrow``.  These helpers cut an
Arrow batch into blocks of a few megabytes, so that the memory of a task does
not depend on the batch, and find and hash the words of a block without
making Python strings.  One text is never cut; a single huge text is a block
of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: A fixed random 64-bit value per byte, and the odd base of the
#: polynomial word hash with its inverse modulo 2**64.
_EXACT_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE = _EXACT_VALUE[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers: dict[int, np.ndarray] = {}


@dataclass
class TextBlock:
    """Consecutive rows of a batch with their texts as one byte array.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``; a null text is empty.
    """

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return self.rows.num_rows

    def texts(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        for a, b in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True):
            yield raw[a:b]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut batches into blocks of about ``block_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        _, offsets, data = texts.buffers()
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + block_bytes, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield TextBlock(batch.slice(start, stop - start), data[bounds[start]:bounds[stop]],
                            bounds[start:stop + 1] - bounds[start])
            start = stop


def word_spans(block: TextBlock, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of non-blank bytes, and the number of
    the first word of each text (with the total as last entry).  ``blank``
    tells for each byte value whether it separates words."""
    solid = ~blank[block.data]
    size = len(solid)
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = block.bounds[:-1][np.diff(block.bounds) > 0]
    starts[edges] = solid[edges]
    last = edges[edges > 0] - 1
    ends[last] = solid[last]
    if size:
        ends[-1] = solid[-1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, block.bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(1 << size.bit_length(), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:size]


def word_hashes(block: TextBlock, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased."""
    size = len(block.data)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[block.data] * _power_table(_BASE, size), out=sums[1:])
    return mix((sums[end] - sums[begin]) * _power_table(_BASE_INVERSE, size + 1)[begin])


def shingle_sets(block: TextBlock, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A shingle is ``words`` consecutive words.  A text with fewer words has
    one shingle, its whole word sequence; a text without words has none.
    """
    begin, end, first = word_spans(block)
    hashes = word_hashes(block, begin, end)
    factors = [np.uint64(pow(_BASE, 2 * j + 1, 2**64)) for j in range(words)]
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for j, factor in enumerate(factors):
        runs += hashes[j:j + len(runs)] * factor
    runs = mix(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(runs[a:b - words + 1])
        elif b > a:
            short = sum(int(h) * int(f) for h, f in zip(hashes[a:b], factors, strict=False))
            yield mix(np.array([(short + b - a) % 2**64], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def lowered_words(block: TextBlock, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given words as strings, with A-Z lower-cased."""
    ends = np.cumsum(end - begin)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + (end - begin), end - begin)
    data = _LOWER[block.data[places]].astype(np.uint8)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def byte_hashes(block: TextBlock) -> Callable[[np.ndarray, int | np.ndarray], np.ndarray]:
    """A function that hashes the ``length`` bytes from each given place."""
    size = len(block.data)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_EXACT_VALUE[block.data] * _power_table(_BASE, size), out=sums[1:])
    back = _power_table(_BASE_INVERSE, size + 1)
    return lambda places, length: mix((sums[places + length] - sums[places]) * back[places])
