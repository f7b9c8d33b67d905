"""Spelling variants and language identification.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from intake.llm import language_id, spelling_variants

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "su"], "bb": ["sch", "ei", "ung", "ver", "ack"], "cc": ["ção", "nho", "os", "da", "lh"]}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(texts):
    counts = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: sorted((v for v in words if one_edit(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] for w, v in near.items() if v and words[v[0]] >= 10 * words[w]}
    rows = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return rows


@pytest.mark.parametrize("symbols", [2, 6])
def test_variants_equal_plain_comparison(spark, symbols):
    draw = random.Random(symbols)
    words = ["".join(draw.choices("abcé", k=draw.randint(6, 9))) for _ in range(60)] + ["a" * k for k in range(6, 12)]
    for w in words[:40]:
        at = draw.randrange(len(w))
        words += [w[:at] + w[at + 1:], w[:at] + draw.choice("abÿ") + w[at:], w[:at] + "ê" + w[at + 1:]]
    bag = [w for k, w in enumerate(words) for _ in range(draw.choice([1, 2, 3, 25, 300]))] + ["Aaaaaaaa", "ÉÉÉÉÉÉÉé", "ééééÉÉÉé"] * 2
    bag += ["chained"] * 2 + ["chainede"] * 20 + ["chainedee"] * 200 + ["xchainedee"] * 2000 + ["q" * 40_000] * 2 + ["q" * 40_001] * 20
    draw.shuffle(bag)
    texts = [None, "", " 1 ", *(draw.choice([" ", "-", "\n", "1"]).join(bag[k:k + 50]) for k in range(0, len(bag), 50))]
    got = spelling_variants.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4), symbols=symbols).collect()
    assert len(got) == len({r.word for r in got}) and {tuple(r) for r in got} == plain_variants(texts)


def test_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([(None,), ("",), ("short words",)], "text string")).count() == 0


def sentence(draw, name):
    return " ".join("".join(draw.choices(SYLLABLES[name], k=draw.randint(1, 4))) for _ in range(draw.randint(3, 40)))


def test_language_of_unseen_texts(spark):
    draw = random.Random(4)
    rows = [(k, name := draw.choice([*SYLLABLES]), sentence(draw, name), "clash") for k in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, "nothing known", ""), (None, "aa", None, "")], "doc_id long, lang string, text string, language string")
    model = language_id.train(docs.where("doc_id < 400 or doc_id is null"))
    assert model.languages == ["aa", "bb", "cc"]
    found = docs.where("doc_id >= 400 and lang is not null").withColumn("found", language_id.identify(F.col("text"), model)).collect()
    assert sum(r.found.language == r.lang for r in found) >= 0.98 * len(found) and all(0 < r.found.score <= 1 for r in found)
    assert model.identify("漢字")[0] in SYLLABLES
    assert model.identify("sch" * 300_000)[0] == "bb"
    for text in (None, "", " 12 _ \n!"):
        assert model.identify(text) == ("und", 0.0)


def test_falls_back_to_shorter_grams():
    model = language_id.LanguageModel(["a", "b"], language_id.np.zeros(2), {"word": 0}, language_id.np.array([[-1.0, -2.0]]), {"ab": 0, "a": 1, "b": 2},
                                      language_id.np.array([[-3.0, -4.0], [-5.0, -6.0], [-7.0, -8.0]]))
    assert model.evidence("word").tolist() == [-1, -2]
    assert model.evidence("abb").tolist() == [-3, -4]
    assert model.evidence("ba").tolist() == [-6, -7]
    assert model.evidence("zz").tolist() == [0, 0]


def test_no_languages_to_learn(spark):
    docs = spark.createDataFrame([(1, None, "text")], "doc_id long, lang string, text string")
    assert language_id.train(docs).identify("text") == ("und", 0.0)
