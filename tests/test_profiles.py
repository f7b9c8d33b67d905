"""Profiles of delivered files, references between feeds and running totals, on feeds made up for the tests."""

import json
import os
import random

import pytest
from intake.operators.orphans import orphan_counts, rule_out
from helpers import contract, landing

PROFILES = {
    "int": ["1", "-7", "+3", "", None],
    "bigint": ["1", "3000000000"],
    "double": ["1", "2.5", "1e3"],
    "boolean": ["true", "FALSE"],
    "date": ["2026-01-31", "2024-02-29"],
    "timestamp": ["2026-01-31", "2026-01-31T10:00Z"],
    "string": ["1", " "],           # white space alone is a value
    "no values": ["", None],
    "impossible dates": ["2026-02-30", "2026-13-01"],
    "19 of 20": ["5"] * 19 + ["five"],
    "18 of 19": ["5"] * 18 + ["five"],
}


TEXTS = ['{"a": 1, "b": null, "a": 2}', '{"A": {"x": 1}, " a": [1]}', '{"caf\\u00e9": "x"}', "{}", "[]", '[{"a": 1}, {"b": 2}]', '{"a": 1} x', '{"a": 1},{"b": 2}',
         "{'a': 1}", '{"a": ', '"{}"', "7", "", " ", None, '{"a": NaN}']


@pytest.mark.parametrize("words", [1, 64, 1 << 20])
def test_orphans_against_brute_force(spark, words):
    rng = random.Random(words)
    names = [None, "", " k1", "K1"] + [f"k{i}" for i in range(400)]
    references = [(rng.choice("abc"), rng.choice("xy"), "k1" if rng.random() < 0.3 else rng.choice(names)) for _ in range(3000)]
    keys = [(rng.choice("xy"), rng.choice(names[:120])) for _ in range(200)] + [("x", "k1")] * 50
    left = spark.createDataFrame(references, "file string, kind string, key string")
    right = spark.createDataFrame(keys, "kind string, key string")
    known = {k for k in keys if k[1] is not None}
    wanted = {f: (sum(r[0] == f for r in references), sum(r[0] == f and r[2] is None for r in references),
                  sum(r[0] == f and r[2] is not None and r[1:] not in known for r in references)) for f in "abc"}
    assert {r.file: (r.rows, r.null_rows, r.orphan_rows) for r in orphan_counts(left, right, ["file"], ["kind", "key"], words).collect()} == wanted
    if words > 64:  # a filter with room settles nearly all orphans before the join
        unsettled = rule_out(left, right, ["kind", "key"], words).where("_possible").join(right, ["kind", "key"], "left_anti").where("key is not null")
        assert unsettled.count() < 0.01 * sum(w[2] for w in wanted.values())


def test_orphans_without_keys(spark):
    left = spark.createDataFrame([("a", "k"), ("a", None)], "file string, key string")
    assert [tuple(r) for r in orphan_counts(left, left.limit(0), ["file"], ["key"]).collect()] == [("a", 2, 1, 1)]
