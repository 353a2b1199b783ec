"""The Jaccard join against plain Python, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlens.llm.jaccard import jaccard_groups, part_keys, region_links


def shingles(text, size):
    words = (text or "").split()
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10 ** 6)}"
    return " ".join(words)


def plain_groups(rows, percent, size=3):
    sets, group = [shingles(t, size) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (name, _), g in zip(rows, group):
        least[g] = min((x for x in (least.get(g), name) if x is not None), default=None)
    return sorted(((name, len(s), least[g]) for (name, _), s, g in zip(rows, sets, group)), key=str)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "two words"), (1004, "two  words"), (1005, "one"), (None, "two words"), (1006, "a b c"), (1006, "a b c")]
    for family in range(6):
        base = [f"f{family}x{draw.randrange(900)}" for _ in range(draw.choice([9, 12, 60, 300]))]
        rows += [(len(rows), edited(draw, base, draw.randrange(5))) for _ in range(25)]
    base = [f"hot{k}" for k in range(80)]
    rows += [(len(rows), edited(draw, base, draw.randrange(4))) for _ in range(90)]
    return rows


@pytest.mark.parametrize("percent, limit", [(90, 1 << 20), (80, 900)])
def test_groups_equal_all_pairs(spark, texts, percent, limit):
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, set string, region int").repartition(3)
    got = jaccard_groups(documents, percent=percent, limit=limit)
    assert sorted(map(tuple, got.collect()), key=str) == plain_groups(texts, percent)


def test_no_documents(spark):
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_close_sets_share_a_key():
    draw = np.random.default_rng(1)
    for size in [1, 5, 8, 9, 10, 13, 40, 200, 1500]:
        for percent in (75, 90):
            for _ in range(40):
                a = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
                gone = int(draw.integers(0, size * (100 - percent) // 100 + 1))
                new = draw.integers(0, 1 << 63, max(0, (size - gone) * 100 // percent - size), dtype=np.uint64)
                b = np.unique(np.concatenate([draw.permutation(a)[gone:], new]))
                common = len(np.intersect1d(a, b))
                if common and 100 * common >= percent * len(np.union1d(a, b)):
                    assert len(np.intersect1d(part_keys(a, percent), part_keys(b, percent)))


def test_regions_are_parted_without_losing_links():
    draw = np.random.default_rng(2)
    sets = []
    for _ in range(12):
        base = draw.integers(0, 1 << 62, 60, dtype=np.uint64)
        for _ in range(25):
            kept = base[draw.random(60) > draw.choice([0.01, 0.1])]
            sets.append(np.unique(np.concatenate([kept, draw.integers(0, 1 << 62, draw.integers(0, 4), dtype=np.uint64)])))

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[b] if g == group[a] else g for g in group]
        return [group.index(g) for g in group]

    every = [(a, b) for a in range(len(sets)) for b in range(a) if 10 * len(np.intersect1d(sets[a], sets[b])) >= 9 * len(np.union1d(sets[a], sets[b]))]
    assert groups(region_links(sets, 90)) == groups(every)
