"""Phrase counts and scores against plain loops over made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from skylark.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, w1 string"


def invented_rows():
    """Random words with fixed expressions, odd blanks, nulls and repeated rows."""
    rng = random.Random(3)
    words = ["it", "Ümit", "of", "a", "The", "x1", "zé", "run", "’s", "(b)"]
    fixed = ["ad hoc", "rule of\tthumb", "New York  City Hall", "et al"]
    ends = [" ", " ", " ", "  ", ", ", ". ", "\n", "\r\n", "\x0b", "!"]
    rows = []
    for i in range(120):
        parts = [rng.choice(words if rng.random() < 0.6 else fixed) + rng.choice(ends) for _ in range(rng.choice([1, 9, 80]))]
        rows.append((i, "".join(parts), ["en", None, "und", ""][i % 4], 1, "x"))
    return [*rows, rows[5], rows[5], (900, None, "en", 1, "x"), (901, "", None, 1, "x"), (902, " \t\n", "xx", 1, "x"),
            (903, "so it goes " * 40, "hot", 1, "x")]


def plain_collocations(rows, least, covered):
    counts, totals = Counter(), Counter()
    for _, text, lang, _, _ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    result = set()
    for (lang, *words), a in found.items():
        spaced = f" {' '.join(words)} "
        if any(100 * b >= covered * a for (other, *longer), b in found.items()
               if other == lang and len(longer) > len(words) and spaced in f" {' '.join(longer)} "):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((2000000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        result.add((lang, " ".join(words), a, left, right, totals[lang], score))
    return result


@pytest.mark.parametrize("most", [1_000_000, 3])
def test_collocations_match_plain_counts(spark, monkeypatch, most):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", most)
    rows = invented_rows()
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=5).collect()
    expected = plain_collocations(rows, 5, 80)
    assert len(expected) > 20
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_best_phrases_break_ties_by_count_then_text(spark):
    rows = [("en", "b c", 40, 9), ("en", "é a", 40, 9), ("en", "b b", 40, 9), ("en", "z z", 50, 9), ("de", "a a", 1, 1)]
    best = phrases.best_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 3)
    assert sorted((r.lang, r["rank"], r.phrase) for r in best.collect()) == [
        ("de", 1, "a a"), ("en", 1, "z z"), ("en", 2, "b b"), ("en", 3, "b c")]


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie_accepts_exactly_its_phrases():
    rng = np.random.default_rng(4)
    words = rng.integers(0, 2**63, 3000).astype(np.uint64)
    known = np.unique(words[rng.integers(0, 3000, (20_000, 2)) ** 2 // 3000], axis=0)
    trie = phrases.PhraseTrie.build(known)
    text = np.concatenate([known.ravel(), rng.integers(0, 2**63, 50).astype(np.uint64)])
    pairs = {tuple(p) for p in known.tolist()}
    expected = [(a, b) in pairs for a, b in zip(text.tolist(), text[1:].tolist(), strict=False)] + [False]
    state = trie.accepted(text, 2)
    assert (state > 0).tolist() == expected
    assert len(np.unique(state[:len(known) * 2:2])) == len(known)
