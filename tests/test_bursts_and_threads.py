"""Tag bursts and discussions against brute force, on small made-up posts."""

import datetime as dt
import itertools
import math
import os
import random

import pytest

from tagpulse.operators.bursts import tag_bursts
from tagpulse.operators.threads import write_threads

START = dt.datetime(2024, 3, 1)


def bursts_by_hand(posts):
    """Try every set of hours."""
    single = {i: (int((at - START).total_seconds() // 3600), {t.lower() for t in tags or () if t}) for i, at, tags in posts}
    hours = range(min(h for h, _ in single.values()), max(h for h, _ in single.values()) + 1)
    totals = {h: sum(at == h for at, _ in single.values()) for h in hours}
    rows = set()
    for tag in set().union(*(tags for _, tags in single.values())):
        uses = {h: sum(at == h and tag in tags for at, tags in single.values()) for h in hours}
        share = sum(uses.values()) / len(single)
        gain = {h: uses[h] * math.log(2) - totals[h] * share for h in hours}
        best = (0, 0, ())
        for size in range(1, len(hours) + 1):
            for chosen in itertools.combinations(hours, size):
                runs = 1 + sum(b > a + 1 for a, b in itertools.pairwise(chosen))
                best = max(best, (round(sum(gain[h] for h in chosen) - runs * math.log(len(hours)), 9), -size, chosen))
        chosen = best[2]
        starts = [h for h in chosen if h - 1 not in chosen]
        for start in starts:
            end = next(h for h in itertools.count(start) if h + 1 not in chosen)
            run = range(start, end + 1)
            rows.add((tag, start, end, sum(uses[h] for h in run), round(sum(gain[h] for h in run), 6)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_bursts_are_the_best_sets_of_hours(spark, seed):
    rng = random.Random(seed)
    posts = []
    for i in range(260):
        hour = rng.choice([0, 1, 2, 3, 5, 6, 8, 9, 10])
        tags = [t for t, hot in (("A", (1, 2)), ("b", (5, 6, 8)), ("rare", (0,)), ("steady", ())) if rng.random() < (0.8 if hour in hot else 0.05)]
        posts.append((i, START + dt.timedelta(hours=hour, minutes=rng.randrange(60)), [*tags, *(["a", "", None] if "A" in tags else [])]))
    posts += posts[:40] + [(1000, START, None)]
    found = tag_bursts(spark.createDataFrame(posts, "post_id long, created_at timestamp, hashtags array<string>")).collect()
    hours = [[int((r[c] - START).total_seconds() // 3600) for c in ("start_hour", "end_hour")] for r in found]
    expected = bursts_by_hand(posts)
    assert {(r["tag"], *h, r["n_posts"], round(r["strength"], 6)) for r, h in zip(found, hours, strict=True)} == expected
    assert len(expected) > 1


def test_threads_of_any_shape(spark, scratch):
    rng = random.Random(3)
    replies = {i: i - 1 for i in range(1001, 1300)}  # one long exchange
    replies |= {1000: None, 1: 1, 2: 3, 3: 2, 10: 5, 11: 5, 12: None, 20: 21, 21: None}
    replies |= {i: rng.choice([None, 2000, rng.randrange(2000, 2100)]) for i in range(2001, 2100)}
    posts = [(i, START + dt.timedelta(minutes=i), rng.choice(["Ann", "ann", "Bob", "cy"]), to) for i, to in replies.items()]
    found = write_threads(spark.createDataFrame(posts + posts[:50], "post_id long, created_at timestamp, screen_name string, reply_to long"), scratch)
    group = {i: {i} for i in {*replies, *(t for t in replies.values() if t)}}
    for i, to in replies.items():
        if to and group[i] is not group[to]:
            group[i] |= group[to]
            for member in group[to]:
                group[member] = group[i]
    by_id, expected, threads = {p[0]: p for p in posts}, set(), {}
    for members in {id(g): g for g in group.values()}.values():
        own = [by_id[i] for i in members if i in by_id]
        first = min(p[0] for p in own)
        threads |= {p[0]: first for p in own}
        times = [p[1] for p in own]
        expected.add((first, len(own), len({p[2].lower() for p in own}), len(members) - len(own), min(times), max(times)))
    assert {tuple(r) for r in found.collect()} == expected
    assert dict(map(tuple, spark.read.parquet(os.path.join(scratch, "posts")).collect())) == threads
