"""Conversation repair against a search over all edits of short, made-up chats."""

import hashlib
import itertools
import random
import re

import pytest

from skylark.llm.conversations import ConversationRepair, cheapest_edits

COSTS = {"K": 0, "R": 1, "D": 2}


def all_repairs(turns, insertions=1):
    """Every (cost, audit, roles) that ends in a sound conversation."""
    for edits in itertools.product("KRD", repeat=len(turns)):
        if any(e != "D" and fault in ("blank", "duplicate") for e, (_, fault) in zip(edits, turns, strict=True)):
            continue
        cost = sum(COSTS[e] + 5 * (e != "D" and fault == "truncated") for e, (_, fault) in zip(edits, turns, strict=True))
        options = [[initial] if e == "K" else ["u", "a"] if e == "R" else [""]
                   for e, (initial, _) in zip(edits, turns, strict=True)]
        for roles in itertools.product(*options):
            if re.fullmatch("(s?(ua)+)?", "".join(roles)):
                yield cost, "".join(edits), roles
            for at in range(len(turns) + 1) if insertions else ():
                for new in "ua":
                    if re.fullmatch("(s?(ua)+)?", "".join([*roles[:at], new, *roles[at:]])):
                        yield cost + 5, "".join([*edits[:at], "I", *edits[at:]]), None


def test_cheapest_edits_match_all_edits():
    rng = random.Random(6)
    for _ in range(400):
        turns = [(rng.choice("suuaax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(6))]
        cost, audit, _ = min(all_repairs(turns), key=lambda r: r[:2])
        assert cheapest_edits(turns) == (cost, audit), turns


def test_a_long_conversation_is_repaired():
    cost, audit = cheapest_edits([("s", "")] + [("u", ""), ("a", "")] * 20_000 + [("u", "")])
    assert (cost, len(audit), audit.count("D")) == (2, 40_002, 1)


@pytest.fixture(scope="module")
def chats(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, None, "user", "Who?"), (2, 3, "user", "Who?"), (2, 5, "assistant", "Me.\n "), (2, 5, "assistant", "Me.\n "),
        (3, 1, "assistant", "No end"), (4, 0, None, None), (4, 7, "tool", "é."), (4, 8, "assistant", "Ok."),
    ]
    rows = [(*r, "x", 1) for r in rows]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, place int")


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_and_repaired_turns(spark, chats):
    repair = ConversationRepair(chats.repartition(4))
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    report = {r.conv_id: tuple(r)[1:] for r in repair.report(ids).collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (1, 0, 2, 0, 2, 4, "KDKD", digest("user:Who?", "assistant:Me.\n ")),
        3: (0, 0, 0, 1, 0, 2, "D", digest()),
        4: (6, 1, 0, 0, 2, 3, "DRK", digest("user:é.", "assistant:Ok.")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
    }
    repaired = sorted(tuple(r) for r in repair.repaired().collect())
    assert repaired == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Who?"), (2, 1, "assistant", "Me.\n "), (4, 0, "user", "é."), (4, 1, "assistant", "Ok.")]


def test_no_turns_give_an_empty_report(chats):
    assert ConversationRepair(chats.limit(0)).report().count() == 0
