"""Joins against per-file tables with a checked broadcast.

Manifests, registries and failure lists have one row per file.  They are
small next to the line table but still grow with the number of deliveries,
so a broadcast is only requested when their row count is known to be under
a limit.  Beyond it both sides are shuffled, and the lines of a large file are
dealt over several tasks, since one file may hold a large part of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a per-file table only up to this many rows.  Paths and run ids take at most about
# a kilobyte a row, so this is 50 MB at most.
BROADCAST_ROW_LIMIT = 50_000
# The same for tables of nothing but a file's number and a short name, at most 64 bytes a row.
NARROW_ROW_LIMIT = 16 * BROADCAST_ROW_LIMIT
TASK_LINES = 1 << 18  # of one file that a shuffle gives to one task


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", *,
               small_rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when ``small_rows`` proves it fits."""
    if small_rows is not None and small_rows <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def join_files(lines: DataFrame, files: DataFrame, *, files_rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT,
               task_lines: int = TASK_LINES) -> DataFrame:
    """Join ``lines`` with the columns of their ``files``, whose ``line_count`` tells how large each is (not returned).

    If the files are too many for a broadcast, those of more than ``task_lines`` lines are cut into parts.  These files
    are few, so the number of their parts is known to all tasks.
    """
    own = files.drop("line_count")
    if files_rows is not None and files_rows <= limit:
        return lines.join(F.broadcast(own), "file_id")
    parts = F.broadcast(files.where(F.col("line_count") > task_lines).groupBy("file_id").agg(
        F.ceil(F.max("line_count") / task_lines).alias("_parts")))
    count = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = lines.join(parts, "file_id", "left").withColumn("_part", F.pmod(F.xxhash64("line_no"), count)).drop("_parts")
    own = own.join(parts, "file_id", "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), count - 1))).drop("_parts")
    return dealt.join(own, ["file_id", "_part"]).drop("_part")
