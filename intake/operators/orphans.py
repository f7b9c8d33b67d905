"""References without a counterpart, counted with most references settled before any join of keys.

The known keys are folded into a Bloom filter held as a table: each key sets a few bits of one 64-bit word.  The table
has at most ``words`` rows, whatever the number of keys, so it can be broadcast.  References that the filter rules out
are orphans for certain and are only counted.  The others are counted per key, so that a key that occurs often is
one row for each group, and then joined with the keys themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most 16 bytes a row; up to about eight million keys the filter rules out nearly every orphan.  More keys make it
# weaker, and more references then reach the join.
FILTER_WORDS = 1 << 20
BITS_PER_KEY = 4


def _word(on: list[str], words: int) -> Column:
    return F.pmod(F.xxhash64(*on), F.lit(words))


def _bits(on: list[str]) -> Column:
    """The bits that a key sets in its word, each chosen by six bits of a second hash."""
    second = F.xxhash64(F.lit("bits"), *on)
    one = F.lit(1).cast("long")
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
                                     for i in range(BITS_PER_KEY)])


def rule_out(references: DataFrame, keys: DataFrame, on: list[str], words: int = FILTER_WORDS) -> DataFrame:
    """``references`` with ``_possible``: FALSE where no row of ``keys`` has equal columns ``on``, TRUE where one may have."""
    table = keys.select(_word(on, words).alias("_word"), _bits(on).alias("_set")).groupBy("_word").agg(F.bit_or("_set").alias("_set"))
    found = references.withColumn("_word", _word(on, words)).join(F.broadcast(table), "_word", "left")
    return found.withColumn("_possible", F.coalesce(F.col("_set").bitwiseAND(_bits(on)) == _bits(on), F.lit(False))).drop("_word", "_set")


def orphan_counts(references: DataFrame, keys: DataFrame, by: list[str], on: list[str], words: int = FILTER_WORDS) -> DataFrame:
    """Per group ``by``: ``rows``, ``null_rows`` with a NULL among ``on``, and ``orphan_rows`` that equal no row of ``keys`` there.

    Values compare exactly.  Repeated keys count once, and a NULL key matches nothing.
    """
    known = keys.select(*on).dropna().distinct()
    marked = rule_out(references.select(*by, *on), known, on, words)
    blank = reduce(Column.__or__, [F.col(c).isNull() for c in on])
    state = F.when(blank, "null").when(F.col("_possible"), "possible").otherwise("orphan")
    marked = marked.withColumn("_state", state)
    open_keys = [F.when(F.col("_state") == "possible", F.col(c)).alias(c) for c in on]
    counted = marked.select(*by, "_state", *open_keys).groupBy(*by, "_state", *on).agg(F.count("*").alias("_n"))
    joined = counted.join(known.withColumn("_known", F.lit(True)), on, "left")
    orphan = (F.col("_state") != "null") & F.col("_known").isNull()
    return joined.groupBy(*by).agg(F.sum("_n").alias("rows"), F.sum(F.when(F.col("_state") == "null", F.col("_n")).otherwise(0)).alias("null_rows"),
                                   F.sum(F.when(orphan, F.col("_n")).otherwise(0)).alias("orphan_rows"))
