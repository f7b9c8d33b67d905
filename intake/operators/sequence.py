"""Ordered running sums within a file that stay parallel when one file is huge.

A window partitioned by file alone puts every line of a file into one task,
and a single backfill file may hold a large share of all lines.  The running
sum is therefore computed in two levels: lines are cut into fixed-size
chunks of consecutive line numbers, chunk totals are summed per file (a
small table), and each chunk then adds its offset to a running sum computed
inside the chunk.  No task ever holds more than one chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_CHUNK_LINES = 1 << 16


def running_sum(df: DataFrame, *, key: str, order: str, value: str, out: str,
                chunk_lines: int = DEFAULT_CHUNK_LINES, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``key`` up to this row in ``order``.

    ``order`` must be an integral column whose values are unique within a key.
    With ``inclusive=False`` the current row is left out.
    """
    chunk = "__chunk"
    staged = df.withColumn(chunk, F.floor(F.col(order) / F.lit(chunk_lines)))
    totals = staged.groupBy(key, chunk).agg(F.sum(value).alias("__chunk_total"))
    offsets = totals.withColumn(
        "__chunk_offset",
        F.coalesce(
            F.sum("__chunk_total").over(
                Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__chunk_total")
    upper = Window.currentRow if inclusive else -1
    inner = Window.partitionBy(key, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    return (
        staged.join(offsets, [key, chunk], "inner")
        .withColumn(out, F.col("__chunk_offset") + F.coalesce(F.sum(value).over(inner), F.lit(0)))
        .drop(chunk, "__chunk_offset")
    )


def _open_before(closed: Column, opened: Column, before: WindowSpec) -> tuple[Column, Column]:
    """Whether something is open before each row, if nothing or something was open before the first.

    ``closed`` and ``opened`` say whether it is open after a row that began closed or open.  Rows where
    they agree fix the state; of the others, some swap it.
    """
    swaps = F.coalesce(F.sum((closed & ~opened).cast("int")).over(before), F.lit(0)) % 2 == 1
    fixed = F.last(F.when(closed == opened, closed != swaps), ignorenulls=True).over(before)
    return F.coalesce(fixed, F.lit(False)) != swaps, F.coalesce(fixed, F.lit(True)) != swaps


def group_starts(df: DataFrame, *, key: str, order: str, closed: str, opened: str, out: str,
                 chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Add ``out``: the ``order`` of the last row, up to this one, before which nothing was open.

    The boolean columns ``closed`` and ``opened`` say whether something (a quoted field) is open after the
    row if nothing or something was open before it.  A key begins with nothing open.  Each chunk is worked
    out for both cases, and one small row per chunk then tells which of them holds.
    """
    chunk = F.floor(F.col(order) / F.lit(chunk_lines))
    inner = Window.partitionBy(key, "__chunk").orderBy(order)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    after_closed, after_opened = F.col(closed), F.col(opened)
    if_closed, if_opened = _open_before(after_closed, after_opened, before)
    rows = df.withColumn("__chunk", chunk).withColumns({"__if_closed": if_closed, "__if_opened": if_opened})
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"__start{k}": F.max(F.when(~F.col(c), F.col(order))).over(upto)
                             for k, c in enumerate(("__if_closed", "__if_opened"))})

    ends = rows.groupBy(key, "__chunk").agg(
        *[F.max_by(F.when(F.col(c), after_opened).otherwise(after_closed), order).alias(f"__end{k}")
          for k, c in enumerate(("__if_closed", "__if_opened"))],
        F.max("__start0").alias("__last0"), F.max("__start1").alias("__last1"))
    earlier = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    state, _ = _open_before(F.col("__end0"), F.col("__end1"), earlier)
    ends = ends.withColumn("__open", state)
    last = F.when(F.col("__open"), F.col("__last1")).otherwise(F.col("__last0"))
    ends = ends.select(key, "__chunk", "__open", F.max(last).over(earlier).alias("__carried"))
    start = F.when(F.col("__open"), F.col("__start1")).otherwise(F.col("__start0"))
    return rows.join(ends, [key, "__chunk"]).withColumn(out, F.coalesce(start, F.col("__carried"))).drop(
        "__chunk", "__if_closed", "__if_opened", "__start0", "__start1", "__open", "__carried", closed, opened)
