"""The language of whole texts, word by word.

A known word counts by its frequency in each language.  An unknown one counts by its
characters: the longest n-grams that are known in it, or else the next shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000
MAX_WORDS = 50_000
MAX_GRAMS = 100_000
LONGEST_GRAM = 5
MIN_COUNT = 3
CACHED_WORDS = 200_000
UNKNOWN = "und"

WORD = re.compile(r"[^\W\d_]+")


def grams_of(word: str, size: int) -> list[str]:
    """The character n-grams of a word, its borders marked by spaces."""
    padded = f" {word} "
    return [padded[k:k + size] for k in range(len(padded) - size + 1)] if size > 1 else list(word)


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Log frequencies in each language from counts, a row for each term, with half an occurrence added to each."""
    return np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts) + 1))


@dataclass
class LanguageModel:
    """``words`` and ``grams`` give the row of a term in ``word_logs`` and ``gram_logs``, which have a column for each language."""

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    word_logs: np.ndarray
    grams: dict[str, int]
    gram_logs: np.ndarray

    def unseen(self, word: str) -> np.ndarray:
        """Evidence of an unknown word: the mean over its longest known n-grams."""
        for size in range(LONGEST_GRAM, 0, -1):
            found = [self.grams[g] for g in grams_of(word, size) if g in self.grams]
            if found:
                return self.gram_logs[found].mean(axis=0)
        return np.zeros(len(self.languages))

    @cached_property
    def _cache(self) -> dict[str, np.ndarray]:
        return {}

    def evidence(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return self.word_logs[known]
        if len(word) > 100:  # too rare to keep
            return self.unseen(word)
        if word not in self._cache:
            if len(self._cache) >= CACHED_WORDS:
                self._cache.clear()
            self._cache[word] = self.unseen(word)
        return self._cache[word]

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; UNKNOWN and 0 without a letter or a language."""
        words = Counter(WORD.findall((text or "").lower()))
        if not words or not self.languages:
            return UNKNOWN, 0.0
        total = self.prior + np.array(list(words.values()), float) @ np.array([self.evidence(w) for w in words])
        chance = np.exp(total - total.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def train(docs: DataFrame, language: str = "lang", id: str = "doc_id", text: str = "text", max_rows: int = MAX_TRAINING_ROWS,
          max_words: int = MAX_WORDS, max_grams: int = MAX_GRAMS) -> LanguageModel:
    """Learn from at most ``max_rows`` documents with a language, those whose ids have the smallest hashes.

    The model keeps the ``max_words`` most frequent words and the ``max_grams`` most frequent n-grams of
    these documents, which bounds what reaches the Spark driver and the tasks.  Single letters are always kept.
    """
    known = docs.where(F.col(language).isNotNull())
    chosen = known.select(F.col(id).alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(max_rows).distinct()
    rows = known.select(F.col(id).alias("_id"), F.col(language).alias("_lang"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")

    @F.arrow_udf("array<struct<word: string, n: long>>")
    def count(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))
        return pa.array([[{"word": w, "n": n} for w, n in Counter(WORD.findall((t or "").lower())).items()] for t in texts.to_pylist()], kind)

    @F.arrow_udf("array<string>")
    def split(words: pa.Array) -> pa.Array:
        return pa.array([[g for size in range(1, LONGEST_GRAM + 1) for g in grams_of(w, size)] for w in words.to_pylist()], pa.list_(pa.string()))

    sizes = dict(rows.groupBy("_lang").count().orderBy("_lang").collect())
    languages = list(sizes)

    def table(terms: DataFrame, limit: int, always: Column) -> tuple[dict[str, int], np.ndarray]:
        by_language = [F.sum(F.when(F.col("_lang") == name, F.col("n")).otherwise(0)).alias(f"n{k}") for k, name in enumerate(languages)]
        top = terms.groupBy("term").agg(F.sum("n").alias("n"), *by_language).where(always | (F.col("n") >= MIN_COUNT)).orderBy(
            always.desc(), F.desc("n"), "term").limit(limit).collect()
        return {r[0]: k for k, r in enumerate(top)}, log_shares(np.array([r[2:] for r in top], float).reshape(len(top), len(languages)))

    words = rows.select("_lang", F.inline(count.asNondeterministic()("_text"))).groupBy("_lang", "word").agg(F.sum("n").alias("n"))
    grams = words.select("_lang", "n", F.explode(split.asNondeterministic()("word")).alias("term"))
    return LanguageModel(languages, np.log(np.array(list(sizes.values()), float) / max(sum(sizes.values()), 1)),
                         *table(words.withColumnRenamed("word", "term"), max_words, F.lit(False)),
                         *table(grams, max_grams, F.char_length("term") == 1))


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language`` and ``score``, its probability.

    A text that is null or has no letter is in no language (UNKNOWN, score 0).
    """
    @F.arrow_udf("struct<language: string, score: double>")
    def found(texts: pa.Array) -> pa.Array:
        results = [model.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in results], pa.string()), pa.array([r[1] for r in results], pa.float64())],
                                          names=["language", "score"])

    return found.asNondeterministic()(text)
