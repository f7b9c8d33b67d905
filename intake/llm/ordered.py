"""Places of rows within their group, counted without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intake.llm.tables import stage


def runs(keys: np.ndarray, sizes: np.ndarray, carried: tuple | None) -> tuple[np.ndarray, np.ndarray, tuple | None]:
    """How many rows, and how much size, come before each row in its run of equal keys.

    ``carried`` is the key, rows and size of the run that the previous batch ended with;
    the same is returned for the next batch.
    """
    n = len(keys)
    if not n:
        return keys[:0], sizes[:0], carried
    first = np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], np.arange(n), 0))
    sums = np.cumsum(sizes) - sizes
    place, before = np.arange(n) - first, sums - sums[first]
    if carried is not None and carried[0] == keys[0]:
        place, before = place + (first == 0) * carried[1], before + (first == 0) * carried[2]
    return place, before, (keys[-1], place[-1] + 1, before[-1] + sizes[-1])


def with_places(df: DataFrame, key: str, order: list, size: str) -> DataFrame:
    """``df`` with ``place``, the number of earlier rows of the same key, and ``before``, the sum of their ``size``.

    ``key`` and ``size`` are whole numbers without nulls.  Rows are sorted over all tasks at once, so the rows of
    one key may lie in many of them; only keys that go on in a further task need a correction.
    """
    names = df.columns
    at_key, at_size = names.index(key), names.index(size)
    schema = T.StructType([*df.schema.fields, *(T.StructField(n, T.LongType()) for n in ("_place", "_before", "_task"))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, carried = TaskContext.get().partitionId(), None
        for batch in batches:
            place, before, carried = runs(batch.column(at_key).to_numpy(), batch.column(at_size).to_numpy(), carried)
            new = [pa.array(place, pa.int64()), pa.array(before, pa.int64()), pa.array(np.full(len(place), task), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=schema.names)

    placed = stage(df.repartitionByRange(key, *order).sortWithinPartitions(key, *order).mapInArrow(count, schema), "places")
    totals = placed.groupBy(key, "_task").agg(F.count("*").alias("n"), F.sum(size).alias("sum"))
    earlier = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # At most one key of each task began in an earlier one, so this table has fewer rows than there are tasks.
    moved = totals.select(key, "_task", F.sum("n").over(earlier).alias("_n"), F.sum("sum").over(earlier).alias("_sum")).where("_n > 0")
    return placed.join(F.broadcast(moved), [key, "_task"], "left").select(
        *names, (F.col("_place") + F.coalesce("_n", F.lit(0))).alias("place"),
        (F.col("_before") + F.coalesce("_sum", F.lit(0))).alias("before"))
