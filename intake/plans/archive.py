"""Moving loaded files out of the landing area.

A file is moved to its contract's archive folder as ``<file_name>.<run_id>`` once its PROCESSED registry
row stands.  In a landing zone held as tables a move is only a row of the archive log.  Files
of a folder tree are moved by the executors; a move that was already made counts as made, so archiving
can be repeated after a stop.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intake.contract import Contract
from intake.plans.lake import ARCHIVE, ERRORS, OUTCOMES, Lake, LoadInterrupted
from intake.sources.landing import LandingZone

ARCHIVE_FAILURE = "ARCHIVE_FAILURE"


def move_file(root: str, source: str, target: str) -> str | None:
    """Move ``source`` to ``target``, both relative to ``root``; what went wrong, if anything did."""
    from pyarrow.fs import FileSystem, FileType

    try:
        store, base = FileSystem.from_uri(root)
        old, new = f"{base}/{source}", f"{base}/{target}"
        here, there = (info.type == FileType.File for info in store.get_file_info([old, new]))
        if here and there:
            return f"{target} exists"
        if not here:
            return None if there else f"{source} is missing"
        store.create_dir(new.rpartition("/")[0], recursive=True)
        store.move(old, new)
        return None
    except Exception as exc:  # of one file; the others go on
        return str(exc) or type(exc).__name__


def _moved(moves: DataFrame, root: str, lake: Lake, label: str) -> tuple[DataFrame, str]:
    """``moves`` with what went wrong with each, as a table in its folder: every file is moved once."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [move_file(root, r["file_path"], r["archive_dir"] + r["archive_name"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("run_id"), pa.array(found, pa.string())], names=["run_id", "problem"])

    folder = f"{lake.root}/_moves/{label}"
    tasks = moves.sparkSession.sparkContext.defaultParallelism
    moves.select("file_path", "archive_dir", "archive_name", "run_id").repartition(tasks).mapInArrow(
        move, "run_id string, problem string").write.parquet(folder)
    return moves.join(moves.sparkSession.read.schema("run_id string, problem string").parquet(folder), "run_id"), folder


def archive_files(lake: Lake, landing: LandingZone, done: DataFrame, contracts: list[Contract], when: datetime, label: str) -> None:
    """Move the loaded files among ``done`` (outcome rows) and log each move.

    A failed move is logged as an error, and the file stays processed.
    """
    named = [c for c in contracts if c.archive_path]
    if not named:
        return
    folder = F.coalesce(*[F.when(F.col("dataset") == c.dataset, F.lit(c.archive_path)) for c in named])
    moves = done.where(F.col("status") == "SUCCESS").withColumn("archive_dir", folder).where("archive_dir is not null").withColumn(
        "archive_name", F.concat("file_name", F.lit("."), "run_id"))
    staged = None
    if landing.root:
        moves, staged = _moved(moves, landing.root, lake, label)
    else:
        moves = moves.withColumn("problem", F.lit(None).cast("string"))
    at = F.lit(when).cast("timestamp")
    try:
        lake.append_control(ARCHIVE, moves.where("problem is null").select(
            "dataset", "file_id", "file_path", "file_name", "archive_dir", "archive_name", "run_id", at.alias("archived_at")))
        failed = moves.where("problem is not null")
    except LoadInterrupted:
        raise
    except Exception as exc:
        failed = moves.withColumn("problem", F.lit(str(exc)))
    if not failed.isEmpty():
        lake.append_control(ERRORS, _errors(failed, at))
    if staged:
        lake.drop_folder(staged)


def _errors(failed: DataFrame, at: Column) -> DataFrame:
    return failed.select("run_id", "dataset", "file_path", at.alias("error_ts"), F.lit(ARCHIVE_FAILURE).alias("error_type"),
                         F.col("problem").alias("error_message"))


def finish_archiving(lake: Lake, landing: LandingZone, contracts: list[Contract], when: datetime, label: str) -> None:
    """Archive what loads that were stopped after their PROCESSED rows left in the landing area."""
    committed = lake.committed_runs().withColumnRenamed("_run_id", "run_id")
    left = lake.control(OUTCOMES).join(committed, "run_id", "left_semi").join(lake.control(ARCHIVE), "run_id", "left_anti")
    archive_files(lake, landing, left, contracts, when, label)
