"""The prefix trie against a plain one.  All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from intake.llm import ordered, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        rows.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("width", [2, 3, 8])
def test_trie_equals_plain_one(spark, width):
    draw = random.Random(width)
    paths = [[(draw.choice(["user", "assistant"]), draw.choice(["", "yes", "no é", "漢字", "a longer one"])) for _ in range(draw.choice([0, 1, 2, 3, 9, 20]))]
             for _ in range(15)]
    made = {}
    for c in draw.sample(range(-50, 1000), 70):
        base = draw.choice(paths)
        made[c] = base[:draw.randint(0, 20)] + draw.choice(paths)[:draw.randint(0, 4)]
    rows = [(c, 10 * k if k else None, role or None, text or None, 7) for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "without an id", 0)], SCHEMA)
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in made], "conv_id long"), width=width).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain_trie(made)


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    got = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,), (3,), (3,), (None,)], "conv_id long")).collect()
    assert {tuple(r) for r in got} == plain_trie({3: [], 4: []})


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(1, 0, "user", "hello", 0), (1, 0, "user", "hello", 0), (2, 5, "user", "hello", 0)]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == plain_trie({1: [("user", "hello")] * 2, 2: [("user", "hello")]})


def test_places_go_on_over_tasks(spark):
    draw = random.Random(2)
    rows = [(1 if k % 3 else draw.randrange(9), k, draw.randrange(5)) for k in range(3000)]
    got = ordered.with_places(spark.createDataFrame(rows, "id long, k long, size long").repartition(5), "id", ["k"], "size").collect()
    n, total = defaultdict(int), defaultdict(int)
    for row in sorted(got):
        assert (row.place, row.before) == (n[row.id], total[row.id])
        n[row.id] += 1
        total[row.id] += row.size
    assert len(got) == 3000


def test_runs_go_on_over_batches():
    keys, sizes = np.array([1, 1, 2, 2, 2, 3]), np.array([1, 2, 3, 4, 5, 6])
    for cut in range(7):
        place, before, carried = ordered.runs(keys[:cut], sizes[:cut], None)
        rest = ordered.runs(keys[cut:], sizes[cut:], carried)
        assert np.r_[place, rest[0]].tolist() == [0, 1, 0, 1, 2, 0] and np.r_[before, rest[1]].tolist() == [0, 1, 0, 3, 7, 0]
