"""The trie of conversation beginnings against plain Python, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from marketlens.llm.conversations import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(turns, ids):
    talks = {i: [] for i in ids}
    for conv, turn, role, text, _ in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members, rows = {}, []
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(conv)
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: [c for c in members if len(c) == len(n) + 1 and c[:len(n)] == n]
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)), sum(not children(n) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("subtrees", [1, 1000])
def test_equals_plain_python_with_odd_turns(spark, subtrees):
    draw = random.Random(5)
    texts = ["hi", "hi there", None, "", "a\tb  c", "é"]
    turns = [(conv, draw.choice([None, 1, 2, 3, 4]), draw.choice(["user", None]), draw.choice(texts), "x") for conv in range(-20, 40) for _ in range(draw.randint(1, 5))]
    # one beginning that most share, a repeated turn and a turn without conversation
    turns += [(conv, t, "user", "same words here", "x") for conv in range(100, 150) for t in range(conv % 7)] + turns[:1] + [(None, 1, "user", "lost", "x")]
    ids = sorted({t[0] for t in turns} - {None} | {900, 901, *range(100, 150)})
    got = prefix_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long"), subtrees, queue_limit=3)
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_trie(turns, ids), key=key)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_spills_and_merges():
    draw = random.Random(2)
    items = [(draw.randint(0, 30), k) for k in range(500)]
    queue = SpillingQueue(limit=20)
    for item in items:
        queue.push(item)
    assert len(queue.runs) > 10
    assert [i for k in range(31) for i in queue.take((k,))] == sorted(items)
    assert list(queue.take((0,))) == []
