"""Toxic documents and their offending sentences, learned from document labels only.

Multiple-instance learning: a document is a bag of sentences, and it is toxic if at
least one of them is.  Each sentence has its own chance of being toxic, and a noisy-or
combines these into the chance of the document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 2_000
MIN_TOXIC_DOCS = 3

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
WORD = re.compile(r"[^\W\d_]+")
STEM_LETTERS = 4


def terms_of(text: str) -> set[str]:
    """The lower-case words of ``text``, and the beginnings of the longer ones, which inflected words share."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:STEM_LETTERS] + "-" for w in words if len(w) > STEM_LETTERS}


@dataclass(frozen=True)
class SentenceModel:
    """``leak`` is the chance that a document without any known term is toxic."""

    leak: float
    bias: float
    weights: dict[str, float]

    def document(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and (start, length, score) of each sentence with a known term."""
        found = []
        if not self.weights.keys().isdisjoint(terms_of(text)):
            for m in SENTENCE.finditer(text):
                terms = self.weights.keys() & terms_of(m[0])
                if terms:
                    odds = self.bias + sum(self.weights[t] for t in sorted(terms))
                    found.append((m.start(), m.end() - m.start(), float(1 / (1 + np.exp(-odds)))))
        return 1 - (1 - self.leak) * float(np.prod([1 - s[2] for s in found])), found


def train(docs: DataFrame, labels: DataFrame, label: str, id: str = "doc_id", text: str = "text",
          max_rows: int = MAX_TRAINING_ROWS, max_terms: int = MAX_TERMS) -> SentenceModel:
    """Fit the model to at most ``max_rows`` labelled documents, those whose ids have the smallest hashes.

    Terms are the words and word beginnings at least three times as frequent among toxic documents as
    among the others, at most ``max_terms``, the most telling first.  Only the terms of
    the chosen documents' sentences reach the Spark driver.  Without toxic documents
    there are no terms, and every score is the leak.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select(F.col(id).alias("_id"), F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(terms_of(t or "")) for t in texts.to_pylist()], pa.list_(pa.string()))

    seen = rows.select("y", F.explode(words.asNondeterministic()("_text")).alias("term")).groupBy("term").agg(
        F.sum("y").alias("bad"), F.count("*").alias("all"))
    lift = (F.col("bad") + 0.1) / (toxic + 1) / ((F.col("all") - F.col("bad") + 0.1) / (n - toxic + 1))
    telling = (seen.where(F.col("bad") >= MIN_TOXIC_DOCS).where(lift >= 3)
               .orderBy((F.col("bad") * F.log(lift)).desc(), "term").limit(max_terms))
    terms = {r.term: k for k, r in enumerate(telling.select("term").collect())}

    @F.arrow_udf("array<array<int>>")
    def bags(texts: pa.Array) -> pa.Array:
        return pa.array([[sorted(terms[t] for t in found) for m in SENTENCE.finditer(value or "")
                          if (found := terms.keys() & terms_of(m[0]))] for value in texts.to_pylist()],
                        pa.list_(pa.list_(pa.int32())))

    found = rows.select("y", bags.asNondeterministic()("_text").alias("bags")).orderBy("y", "bags").collect()
    return fit(np.array([r.y for r in found], float), [r.bags for r in found], list(terms))


def fit(labels: np.ndarray, bags: list[list[list[int]]], terms: list[str], steps: int = 400, rate: float = 0.1,
        ridge: float = 0.02) -> SentenceModel:
    """Maximise the likelihood of the document labels under the noisy-or, by Adam's method."""
    known = np.array([bool(b) for b in bags], bool)
    leak = float((labels[~known].sum() + 0.1) / ((~known).sum() + 10))
    document = np.array([d for d, bag in enumerate(bags) for _ in bag], np.int64)
    sizes = [len(s) for bag in bags for s in bag]
    sentence, term = np.repeat(np.arange(len(sizes)), sizes), np.array([t for bag in bags for s in bag for t in s], np.int64)
    values = np.r_[-2.0, np.ones(len(terms))]  # the bias, then a weight for each term
    slow, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if len(document) else 1):
        chance = 1 / (1 + np.exp(-(values[0] + np.bincount(sentence, values[1 + term], len(sizes)))))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(labels))) * (1 - leak)
        pull = np.where(labels > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)[document] * chance
        slope = np.r_[pull.sum(), np.bincount(term, pull[sentence], len(terms))] + ridge * np.r_[0, values[1:]]
        slow, square = 0.9 * slow + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values -= rate * (slow / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return SentenceModel(leak, float(values[0]), dict(zip(terms, values[1:].tolist())))


def score(text: Column, model: SentenceModel) -> Column:
    """A struct of the document's ``score`` and its ``sentences`` that are rather toxic than not.

    Each sentence has its start and length in characters and its own score.  A null
    text counts as an empty one and scores the leak.
    """

    @F.arrow_udf("struct<score: double, sentences: array<struct<start: long, length: long, score: double>>>")
    def scores(texts: pa.Array) -> pa.Array:
        found = [model.document(t or "") for t in texts.to_pylist()]
        spans = [[dict(zip(("start", "length", "score"), s)) for s in sentences if s[2] >= 0.5] for _, sentences in found]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array(spans, kind)],
                                          names=["score", "sentences"])

    return scores.asNondeterministic()(text)
