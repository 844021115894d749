"""Repost influence and untagged mentions on small made-up posts."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tagpulse.operators.influence import link_influence, repost_links
from tagpulse.operators.trends import untagged_mentions


def dense_influence(links):
    """The walk's long-run shares from a linear system."""
    accounts = sorted({a for link in links for a in link})
    number = {a: i for i, a in enumerate(accounts)}
    follow = np.zeros((len(accounts), len(accounts)))
    for source, target in links:
        follow[number[target], number[source]] = 1
    degree = follow.sum(0)
    follow = np.where(degree > 0, follow / np.maximum(degree, 1), 1 / len(accounts))
    return dict(zip(accounts, np.linalg.solve(np.eye(len(accounts)) - 0.85 * follow, np.full(len(accounts), 0.15 / len(accounts))), strict=True))


def test_links_come_from_reposts(spark):
    posts = [
        ("Ann", "RT @bob: hi"), ("ann", "RT @BOB: again"), ("bob", "RT @Bob: own"), (None, "RT @bob: x"), ("", "RT @bob: x"),
        ("cy", "rt @bob: x"), ("cy", " RT @bob: x"), ("cy", "RT @b-b: x"), ("cy", "RT @bob x"), ("cy", "x\nRT @bob: x"), ("dee", "RT @e_1: x"), ("dee", None),
    ]
    found = repost_links(spark.createDataFrame(posts, "author string, text string"))
    assert sorted(map(tuple, found.collect())) == [("ann", "bob"), ("dee", "e_1")]


@pytest.mark.parametrize("shape", ["random", "circle", "chain", "none"])
def test_influence_equals_the_dense_solution(spark, shape):
    rng = random.Random(8)
    links = {
        "random": {(f"a{rng.randrange(40)}", f"b{rng.randrange(40)}"[rng.randrange(2) :]) for _ in range(120)},
        "circle": {("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")},
        "chain": {(f"{i:02}", f"{i + 1:02}") for i in range(30)},
        "none": set(),
    }[shape]
    rows = link_influence(spark.createDataFrame(sorted(links), "source string, target string")).collect()
    if not links:
        assert rows == []
        return
    expected = dense_influence(links)
    assert {r["account"] for r in rows} == set(expected)
    assert sum(r["influence"] for r in rows) == pytest.approx(1, abs=1e-9)
    for r in rows:
        assert r["influence"] == pytest.approx(expected[r["account"]], rel=1e-3)
        assert r["n_reposters"] == sum(target == r["account"] for _, target in links)


def test_untagged_mentions(spark):
    posts = [
        (1, ["Omicron", "wave"], "no word"),
        (2, [], "#Omicron and OMICRON! omicrons"),
        (2, [], "wave"),
        (3, None, "omicron_wave Omicrón"),
        (4, ["omicron", None, ""], "omicron wave wave"),
        (5, ["東京"], None),
        (6, [], "in 東京, 東京"),
    ]
    found = untagged_mentions(spark.createDataFrame(posts, "id long, tags array<string>, text string")).collect()
    tags, words = defaultdict(set), defaultdict(set)
    for i, own, text in posts:
        tags[i] |= {t.lower() for t in own or () if t}
        words[i] |= {w.lower() for w in re.findall(r"\w+", text or "")}
    expected = {}
    for tag in set().union(*tags.values()):
        carried, named = sum(tag in t for t in tags.values()), sum(tag in words[i] and tag not in tags[i] for i in words)
        expected[tag] = (carried, named, named / (carried + named))
    assert {r["tag"]: tuple(r)[1:] for r in found} == expected
