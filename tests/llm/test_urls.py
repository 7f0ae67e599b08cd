"""URL rules and character models against plain Python on made-up URLs."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from skylark.llm import urls

SCHEMA = "page_id long, url string, text string, id int"


def plain_verdict(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fitting = []
    for verdict, rule in urls.RULES:
        site, start = rule.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fitting.append((len(rule), rule, verdict))
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def plain_ratio(text, examples):
    """Witten-Bell smoothed log-likelihood difference per character."""
    counts = {True: defaultdict(Counter), False: defaultdict(Counter)}
    letters = set()
    for known, accepts in [*examples, (text, None)]:
        padded = "\x02" * urls.ORDER + known + "\x03"
        for i in range(urls.ORDER, len(padded)):
            letters.add(padded[i])
            for k in range(urls.ORDER + 1) if accepts is not None else ():
                counts[accepts][padded[i - k:i]][padded[i]] += 1

    def chance(accepts, before, letter):
        p = 1 / len(letters)
        for k in range(urls.ORDER + 1):
            seen = counts[accepts].get(before[len(before) - k:])
            if seen:
                p = (seen[letter] + len(seen) * p) / (seen.total() + len(seen))
        return p

    padded = "\x02" * urls.ORDER + text + "\x03"
    steps = range(urls.ORDER, len(padded))
    return sum(math.log(chance(True, padded[i - urls.ORDER:i], padded[i]) / chance(False, padded[i - urls.ORDER:i], padded[i]))
               for i in steps) / len(steps)


@pytest.mark.parametrize("frequent", [100_000, 1])
def test_ratios_match_plain_models(spark, monkeypatch, frequent):
    monkeypatch.setattr("skylark.llm.sized.FREQUENT_KEYS", frequent)
    examples = [("a.org/news/1", True), ("b.org/néws/22", True), ("", True), ("win.com/bets", False), ("x.com/win/win", False)]
    rows = [(i, t, a) for i, (t, a) in enumerate(examples)] + [(9, "a.org/win😀", None)]
    found = urls.likelihood_ratios(spark.createDataFrame(rows, "id long, text string, accepts boolean")).collect()
    assert [r.id for r in found] == [9]
    assert found[0].score == pytest.approx(plain_ratio("a.org/win😀", examples))


def test_rules_and_models_judge_all_urls(spark):
    rng = random.Random(8)
    good, bad = ["garden", "history", "library"], ["casino", "jackpot", "freebets"]
    odd = [None, "", "no scheme.org/x", "http://", "HTTP://A.ORG", "http://a.org/", "http://b.Example.org/es/1#x",
           "x://example.org/en/1?q", "x://example.org/en/2", "x://notexample.org/es/", "x://a.com/fr", "x://com/fr/é",
           "x://a.com/de/\n?", "x://u:p@a.com:80/de/", "x://a.org?x://b.com/de/", "x://a.net/" + "long/" * 9000]
    rows = [f"https://{rng.choice(good)}{i % 9}.org/{rng.choice(good)}/{i}" for i in range(150)]
    rows += [f"https://{rng.choice(bad)}{i % 9}.com/de/{rng.choice(bad)}/{i}" for i in range(150)]
    asked = [(f"http://{w}7.net/{w}/{i}", w in good) for i in range(20) for w in good + bad]
    table = [(i, u, "x", 1) for i, u in enumerate([*odd, *odd[:6], *rows, *(u for u, _ in asked)])]
    table.append(table[-1])
    found = urls.judged_urls(spark.createDataFrame(table, SCHEMA).repartition(3), urls.RULES).collect()
    assert len(found) == len(table)
    by_id = {r.page_id: r for r in found}
    for i, url, *_ in table:
        host, path, rule, verdict = plain_verdict(url)
        r = by_id[i]
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    truth = dict(asked)
    right = sum(by_id[i].verdict == ("allow" if truth[u] else "block") for i, u, *_ in table[:-1] if u in truth)
    assert right / len(asked) > 0.95


def test_no_pages_give_no_verdicts(spark):
    assert urls.judged_urls(spark.createDataFrame([], SCHEMA), urls.RULES).count() == 0
