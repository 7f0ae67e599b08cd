"""Repair of chat transcripts that lost, repeated or mixed up turns.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  The cheapest edits that make one sound are found by
parsing its turns with a weighted repair grammar in Chomsky normal form.  Its
symbols are ``[p, q]``: turns that lead from state ``p`` of a sound conversation to
state ``q``.  A single turn is kept, given another role or deleted; ``[p, q]`` also
splits into ``[p, r] [r, q]``, and turns may be inserted anywhere.  A cell of the
chart holds the cheapest way to read a span as each symbol, as its cost and its
audit, the initials of the edits.  Spans are joined bottom-up, each with the next one
of its length.  As every symbol can split between any two turns, one split per span
finds the cheapest edits.

Spark orders the turns and marks their faults.  A conversation is read as a
stream, so its texts are never in memory together; parsing takes some tens of bytes
per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylark.llm.sized import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: State after reading a role's initial: 0 nothing yet, 1 system, 2 user, 3 assistant.
_STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_COMPLETE = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
_BLANKS = " \t\n\x0b\f\r"

#: A chart cell: cost and audit of the cheapest reading per pair of states.
Cell = dict[tuple[int, int], tuple[int, str]]

_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _join(left: Cell, right: Cell) -> Cell:
    """The cheapest readings of two neighbouring spans as one."""
    joined: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (other, q), (more, rest) in right.items():
            if r == other:
                reading = cost + more, audit + rest
                if (p, q) not in joined or reading < joined[p, q]:
                    joined[p, q] = reading
    return joined


def _insertions() -> Cell:
    """The cheapest insertions between any two states."""
    step = {(p, p): (0, "") for p in range(4)}
    step |= {(p, q): (INSERT, "I") for (p, initial), q in _STEPS.items() if initial in _ROLES}
    return _join(_join(step, step), step)


_INSERTED = _insertions()


@lru_cache
def _turn(initial: str, fault: str) -> Cell:
    """The readings of one turn, with insertions around it."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for (p, role), q in _STEPS.items():
            if role == initial:
                cell[p, q] = KEEP + extra, "K"
            elif role in _ROLES:
                cell[p, q] = REROLE + extra, "R"
    return _join(_join(_INSERTED, cell), _INSERTED)


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns ``(initial, fault)``.

    Of equally cheap audits the least one in ASCII order is taken.
    """
    spans = [_turn(initial, fault) for initial, fault in turns] or [_INSERTED]
    while len(spans) > 1:
        pairs = [_join(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[len(pairs) * 2:]
    return min(spans[0][0, q] for q in _COMPLETE if (0, q) in spans[0])


def _roles(audit: str) -> Iterator[str | None]:
    """The role initial that each edit leaves, None for a deletion."""
    left = len(audit) - audit.count("D")
    expected = "s" if left % 2 else "u"
    for edit in audit:
        if edit == "D":
            yield None
        else:
            yield expected
            expected = "a" if expected == "u" else "u"


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, their fault and whether the
    role may not follow the one before."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    last = F.substring(F.rtrim(F.col("text"), F.lit(_BLANKS)), -1, 1)
    before = F.lag(initial).over(order)
    fault = (F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated").otherwise(""))
    return (rows.withColumns({
                "place": F.row_number().over(order),
                "illegal": before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au"),
                "new_turn": F.col("turn").isNotNull() & ~F.lag("turn").over(order).eqNullSafe(F.col("turn"))})
            .withColumns({"initial": initial, "fault": fault}))


def _grouped(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Give ``work`` the rows of one conversation after the other, by place."""
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {columns}"
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        ready, size = [], 0
        for conv, group in groupby(stream, itemgetter(0)):
            for result in work(group):
                ready.append((conv, *result))
                size += len(result[-1] or "") + 100
                if size > 1 << 20:
                    yield _batch(ready, names, kinds)
                    ready, size = [], 0
        yield _batch(ready, names, kinds)

    kinds = [field.dataType.simpleString() for field in rows.sparkSession.createDataFrame([], schema).schema]
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str], kinds: list[str]) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), types.get(k)) for c, k in zip(columns, kinds, strict=True)], names)


def _diagnosed(group: Iterator[tuple]) -> Iterator[tuple]:
    """One report of a conversation's faults and cheapest repair."""
    faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
    illegal = distinct = 0
    least = most = None
    turns = []
    for _, _, turn, initial, fault, wrong, new in group:
        faults[fault] += 1
        illegal += wrong
        distinct += new
        if turn is not None:
            least, most = turn if least is None else least, turn
        turns.append((initial, fault))
    gaps = 0 if least is None else most - least + 1 - distinct
    yield (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits(turns))


def _edited(group: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that a repair leaves.  The first row of the
    group holds the audit, the others hold the turns."""
    audit = next(group)[2]
    for edit, initial in zip(audit, _roles(audit), strict=True):
        role, text = next(group)[3:5] if edit != "I" else ("", "")
        if edit != "D":
            yield (role if edit == "K" else _ROLES[initial]), text


class ConversationRepair:
    """Faults and cheapest repairs of all conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns are
    taken by ``turn``, nulls first, then by role and text.  A null role or text
    counts as empty, and repeated rows are repeated turns.
    """

    def __init__(self, turns: DataFrame) -> None:
        self.turns = stored(_ordered(turns), "ordered-turns")
        narrow = self.turns.select("conv_id", "place", "turn", "initial", "fault", "illegal", "new_turn")
        self.diagnosed = stored(_grouped(narrow, _diagnosed, _REPORT), "conversation-faults")

    def _with_audits(self) -> DataFrame:
        audits = self.diagnosed.select("conv_id", F.lit(0).alias("place"), "audit")
        return audits.unionByName(self.turns.select("conv_id", "place", "role", "text"), allowMissingColumns=True)

    def repaired(self) -> DataFrame:
        """The repaired conversations: ``conv_id, turn, role, text``, turns from 0."""
        return _grouped(self._with_audits(), lambda g: ((i, *t) for i, t in enumerate(_edited(g))),
                        "turn long, role string, text string")

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """One row per conversation: the missing numbers between its turns
        (``gaps``), turns by their first fault (``blank``, ``duplicate``,
        ``truncated``), neighbours whose roles may not follow each other
        (``illegal``), ``cost`` and ``audit`` of the repair, and the SHA-256 of the
        repaired ``role:text`` lines.

        ``conversations`` may name ids that must have a row even if no turn is left.
        """
        def digest(group: Iterator[tuple]) -> Iterator[tuple]:
            total, between = hashlib.sha256(), ""
            for role, text in _edited(group):
                total.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield (total.hexdigest(),)

        hashes = _grouped(self._with_audits(), digest, "repaired_sha256 string")
        parts = self.diagnosed.unionByName(hashes, allowMissingColumns=True)
        if conversations is not None:
            parts = parts.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
        counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        return parts.groupBy("conv_id").agg(
            *[_first(c, F.lit(0).cast("long")) for c in counts], _first("audit", F.lit("")),
            _first("repaired_sha256", F.lit(hashlib.sha256().hexdigest())))


def _first(name: str, default: Column) -> Column:
    return F.coalesce(F.max(name), default).alias(name)
