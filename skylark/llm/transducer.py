"""Token counts and ids of whole texts by a compiled finite-state transducer.

White space always ends a token, so it brings the tokenizer back to its start
state.  A run of non-blank bytes is therefore one transition from the start
state to itself, annotated with the tokens it emits.  Transitions are compiled
from the tokenizer when a run is first seen, many at a time, and kept in a
table of bounded size.  As every piece of text between blanks maps the start
state to itself, composing the maps of all pieces is a prefix sum of their
counts.  It is taken over a block of many texts at once, so long and short
texts cost the same per byte.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm.textblocks import TextBlock, byte_hashes, text_blocks, word_hashes, word_spans
from skylark.tables import read_table

#: Compiled transitions that a task keeps.  Beyond it, runs are compiled again.
TABLE_SIZE = 250_000
#: Runs given to the tokenizer in one text.
COMPILE_RUNS = 2_000
#: Words whose ids tell whether a tokenizer takes letters and stops apart and
#: maps bytes to characters in the byte-level way.
PROBES = ("a", "Word", "word.", "Straße,", "Élan...", "çedilla", "ÿ,.", "ābc")
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The byte-level alphabet: printable bytes stand for themselves, the others for
#: the characters from 256 on.
_ALPHABET = {b: b for b in _SHOWN} | {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, in ``TOKENIZER_DIR`` unless a folder is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Transducer:
    """The transitions of a tokenizer whose tokens never span white space.

    ``definition`` is the text of a ``tokenizers`` JSON file.  Its normaliser
    must treat A-Z like a-z.  Strings of special tokens inside texts are handled
    as the library does by default.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # Spark runs a task per core, so the library must not start threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        specials = self.tokenizer.get_added_tokens_decoder()
        self.specials = [t.content for t in specials.values()]
        self.mark, self.mark_id = next(((t.content, i) for i, t in specials.items()
                                        if not (t.lstrip or t.rstrip or t.single_word)), (None, -1))
        self.table: dict[int, bytes] = {}
        self.stops: dict[str, bytes] = {"": b""}
        self.model = self.tokenizer.model
        self.direct = all(self._letters(w) == own for w, own in zip(PROBES, self._encode(list(PROBES)), strict=True))

    def _encode(self, runs: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]

    def _letters(self, run: str) -> bytes | None:
        """The ids of a run of Latin letters and the stops after it, straight
        from the merge rules; None for any other run."""
        word = run.lower()
        core = word.rstrip(".,")
        if not core.isalpha() or max(core) > "\u024f":
            return None
        stops = word[len(core):]
        if stops not in self.stops:
            self.stops[stops] = self._encode([stops])[0]
        ids = [t.id for t in self.model.tokenize(core.encode().decode("latin-1").translate(_ALPHABET))]
        return array("I", ids).tobytes() + self.stops[stops]

    def compile(self, runs: list[str]) -> list[bytes]:
        """The ids that each run emits.

        Plain words take the short way.  Others are joined by a special token, which ends a token as a blank does
        and shows where one run's ids stop.
        """
        result = [self._letters(run) if self.direct else None for run in runs]
        others = [k for k, ids in enumerate(result) if ids is None]
        plain = [k for k in others if self.mark and not any(s in runs[k] for s in self.specials)]
        groups = [plain[a:a + COMPILE_RUNS] for a in range(0, len(plain), COMPILE_RUNS)]
        joined = [self.mark.join(runs[k] for k in group) for group in groups]
        for group, ids in zip(groups, self._encode(joined), strict=True):
            ids = np.frombuffer(ids, np.uint32)
            cuts = np.concatenate([[-1], np.flatnonzero(ids == self.mark_id), [len(ids)]])
            for k, a, b in zip(group, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                result[k] = ids[a + 1:b].tobytes()
        rest = sorted(set(others) - set(plain))
        for k, ids in zip(rest, self._encode([runs[k] for k in rest]), strict=True):
            result[k] = ids
        return result

    def _keys(self, block: TextBlock, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each run.  Only runs with a special token's string, in
        whatever case, are told apart by case, as the library does."""
        keys, raw = word_hashes(block, begin, end), block.data.tobytes().lower()
        places = []
        for special in {s.encode().lower() for s in self.specials if s}:
            at = raw.find(special)
            while at >= 0:
                places.append(at)
                at = raw.find(special, at + 1)
        if places:
            runs = np.unique(np.searchsorted(begin, places, "right") - 1)
            runs = runs[runs >= 0]
            keys[runs] = byte_hashes(block)(begin[runs], end[runs] - begin[runs])
        return keys

    def emitted(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the block's distinct runs, one after another, the length
        of each, the run at each place and the first place of each text."""
        begin, end, first = word_spans(block)
        keys, sample, number = np.unique(self._keys(block, begin, end), return_index=True, return_inverse=True)
        keys = keys.tolist()
        ids = [self.table.get(key) for key in keys]
        new = [k for k, known in enumerate(ids) if known is None]
        raw = block.data.tobytes()
        spans = zip(begin[sample[new]].tolist(), end[sample[new]].tolist(), strict=True)
        for k, emitted in zip(new, self.compile([raw[a:b].decode() for a, b in spans]), strict=True):
            ids[k] = emitted
            if len(self.table) < TABLE_SIZE:
                self.table[keys[k]] = emitted
        return (np.frombuffer(b"".join(ids), np.uint32), np.array([len(i) // 4 for i in ids], np.int64), number, first)

    def counts(self, block: TextBlock) -> np.ndarray:
        """Number of tokens of each text."""
        _, lengths, number, first = self.emitted(block)
        before = np.concatenate([[0], np.cumsum(lengths[number])])
        return before[first[1:]] - before[first[:-1]]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the count of each text."""
        ids, lengths, number, first = self.emitted(block)
        size = lengths[number]
        before = np.cumsum(size) - size
        place = np.arange(size.sum()) + np.repeat((np.cumsum(lengths) - lengths)[number] - before, size)
        total = np.concatenate([[0], np.cumsum(size)])
        return ids[place], total[first[1:]] - total[first[:-1]]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add up the tokens of every text; returns ``doc_id``, ``n_bytes`` (UTF-8)
    and ``n_tokens``.

    ``tokenizer`` is the path of a JSON file on the machine that plans the job;
    its content is sent to the tasks.  No begin, end or added tokens are
    counted.  Null, empty and blank texts have none.  Repeated rows give
    repeated results.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(definition.value)
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(np.diff(block.bounds)), pa.array(transducer.counts(block))],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2,048."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
