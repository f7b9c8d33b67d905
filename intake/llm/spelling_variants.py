"""Spelling variants: which words differ by one letter, and which of them is the usual form.

Letters are hashed to a few symbols.  Words that differ by one edit then have reduced words that differ by one
edit at most, so each distinct reduced word is expanded into its one-edit neighbours, these are joined to the
reduced vocabulary, and the pairs of words behind them are checked letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.llm.tables import stage

RUN = re.compile("[A-Za-zÀ-ÿ]+")  # letters of western European languages, as Latin-1 orders them
LOWER = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}
SYMBOLS = 6
TASK_WORDS = 300_000  # distinct words that a task counts before it hands them on
MATRIX_LETTERS = 1 << 20
BASE = 0x9E3779B97F4A7C15  # of the numbers that stand for reduced words
ROUNDS = 5  # each form is ten times as frequent as the last, so a count of 64 bits allows 19 steps, under 2**5


def word_counts(docs: DataFrame, text: str, min_letters: int) -> DataFrame:
    """(word, n) of the runs of letters in all texts, A to Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(RUN.findall(value.as_py() or ""))
                if len(found) >= TASK_WORDS:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    def rows(found: Counter[str]) -> pa.RecordBatch:
        long = {w: n for w, n in found.items() if len(w) >= min_letters}
        return pa.RecordBatch.from_arrays([pa.array([w.translate(LOWER) for w in long], pa.string()), pa.array(long.values(), pa.int64())],
                                          names=["word", "n"])

    return docs.select(F.col(text)).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, symbols) of words of equal length, a row of symbols for each word."""
    table = ((np.arange(256, dtype=np.uint64) * np.uint64(2654435761) >> np.uint64(9)) % np.uint64(symbols)).astype(np.uint64)
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, MATRIX_LETTERS // max(int(length), 1))
        for at in range(0, len(places), step):
            some = places[at:at + step]
            letters = np.frombuffer("".join(words[k] for k in some).encode("latin-1"), np.uint8)
            yield some, table[letters].reshape(len(some), int(length))


def _weights(length: int) -> np.ndarray:
    """BASE to the powers length - 1 down to 0, modulo 2**64."""
    return np.r_[np.uint64(1), np.full(max(length - 1, 0), BASE, np.uint64)].cumprod(dtype=np.uint64)[:length][::-1]


def _size(length: int) -> np.uint64:
    return np.uint64(length * 0xD6E8FEB86659FD93 % 2**64)


def reduced_keys(words: list[str], symbols: int) -> np.ndarray:
    """A number for each word's reduced word.  Different ones seldom share a number, and then only cost a comparison."""
    keys = np.zeros(len(words), np.uint64)
    for places, reduced in _by_length(words, symbols):
        keys[places] = (reduced * _weights(reduced.shape[1])).sum(axis=1, dtype=np.uint64) + _size(reduced.shape[1])
    return keys.view(np.int64)


def neighbours(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in ``words``, keys) of each reduced word itself and those that one edit makes of it.

    An insertion is left out, since the longer word gives the same pair by a deletion; so is the
    replacement of a symbol by a smaller one.
    """
    inverse = np.uint64(pow(BASE, -1, 2**64))
    for places, reduced in _by_length(words, symbols):
        n, length = reduced.shape
        parts = reduced * _weights(length)
        whole = parts.sum(axis=1, dtype=np.uint64)
        yield places, whole + _size(length)
        before = parts.cumsum(axis=1, dtype=np.uint64) - parts
        dropped = before * inverse + (whole[:, None] - before - parts) + _size(length - 1)
        row, col = np.nonzero(np.c_[reduced[:, 1:] != reduced[:, :-1], np.ones((n, 1), bool)])  # one deletion for a run of equal symbols
        yield places[row], dropped[row, col]
        for more in range(1, symbols):
            row, col = np.nonzero(reduced + np.uint64(more) < symbols)
            yield places[row], whole[row] + _weights(length)[col] * np.uint64(more) + _size(length)


def near_pairs(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(a, a_n, b, b_n) for each pair of ``words`` (word, n) that one inserted, deleted or replaced letter tells apart."""
    @F.arrow_udf("long")
    def key(values: pa.Array) -> pa.Array:
        return pa.array(reduced_keys(values.to_pylist(), symbols), pa.int64())

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source = batch.column(0).to_numpy()
            for places, keys in neighbours(batch.column(1).to_pylist(), symbols):
                yield pa.RecordBatch.from_arrays([pa.array(source[places], pa.int64()), pa.array(keys.view(np.int64), pa.int64())],
                                                 names=["source", "key"])

    keyed = stage(words.select("word", "n", key.asNondeterministic()("word").alias("key")), "words")
    variants = keyed.groupBy("key").agg(F.min("word").alias("word")).mapInArrow(expand, "source long, key long")
    reached = variants.join(keyed.select("key", F.col("word").alias("b"), F.col("n").alias("b_n")), "key")
    pairs = reached.join(keyed.select(F.col("key").alias("source"), F.col("word").alias("a"), F.col("n").alias("a_n")), "source")
    # Words with the same reduced word meet both ways round, and those whose numbers agree by chance may do so too.
    near = pairs.where((F.col("source") != F.col("key")) | (F.col("a") < F.col("b"))).where(F.levenshtein("a", "b", 1) == 1)
    swapped = F.col("a") > F.col("b")
    ordered = near.select(*[F.when(swapped, F.col(x)).otherwise(F.col(y)).alias(y) for x, y in (("b", "a"), ("b_n", "a_n"), ("a", "b"), ("a_n", "b_n"))])
    return ordered.dropDuplicates(["a", "b"])


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2, ratio: int = 10,
                      symbols: int = SYMBOLS) -> DataFrame:
    """The words of all texts with their near words and usual forms: word, form, root, n, n_near, form_n.

    Words are runs of letters with at least ``min_letters`` letters and ``min_count`` occurrences.  A
    word's ``form`` is its most frequent near word (of equally frequent ones, the first in code-point order), if that
    is at least ``ratio`` times as frequent; ``root`` is where the forms lead in the end.  Null and empty texts
    have no words.  ``ratio`` is 10 or more.
    """
    if ratio < 10:
        raise ValueError("ratio must be 10 or more, or forms could lead on for too long")
    words = stage(word_counts(docs, text, min_letters).where(F.col("n") >= min_count), "words")
    pairs = stage(near_pairs(words, symbols), "pairs")
    ways = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")).union(pairs.select("b", "a", "a_n"))
    near = ways.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    told = words.join(near, "word", "left").select("word", "n", "n_near", F.col("best.other").alias("other"), (-F.col("best.col1")).alias("other_n"))
    usual = F.col("other_n") >= ratio * F.col("n")
    formed = stage(told.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("other")).alias("form"),
                               F.when(usual, F.col("other_n")).alias("form_n")), "forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ROUNDS):  # each round doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
