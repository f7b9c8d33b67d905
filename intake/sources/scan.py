"""Scan the listed files of one dataset: lines joined with per-file facts, then parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.contract import Contract
from intake.operators.joins import NARROW_ROW_LIMIT, join_files
from intake.sources.landing import LandingZone
from intake.sources.readers import read_feed

STAGED_LINES = "file_id bigint, line_no bigint, line string, dataset string"


def scan_files(contract: Contract, landing: LandingZone, files: DataFrame, *,
               extra: list[str] | None = None, files_rows: int | None = None,
               mode: str | None = None, keep_raw: bool = False) -> DataFrame:
    """Parse the files in ``files`` (file_id, file_path, first_line_no, line_count, ...) under ``contract``.

    Rows carry ``_source_file`` (the file's path) and any ``extra`` per-file
    columns.  Only the line table is large; the per-file side is broadcast
    when ``files_rows`` shows it is small.
    """
    extra = [c for c in (extra or []) if c not in ("file_id", "first_line_no", "line_count", "_source_file")]
    per_file = files.select("file_id", "first_line_no", "line_count", F.col("file_path").alias("_source_file"), *extra)
    lines = join_files(landing.lines.select("file_id", "line_no", "line"), per_file, files_rows=files_rows)
    return read_feed(contract, lines, ["_source_file", *extra], mode=mode, keep_raw=keep_raw)


def scan_listed(contract: Contract, landing: LandingZone, listed: DataFrame, **kw) -> DataFrame:
    """Parse every listed file of ``contract``'s dataset."""
    return scan_files(contract, landing, listed.where(F.col("dataset") == contract.dataset), **kw)


def stage_lines(landing: LandingZone, files: DataFrame, path: str, files_rows: int) -> DataFrame:
    """Write the lines of ``files`` to ``path``, a folder for each dataset, and return them with their ``dataset``."""
    join_files(landing.lines.select("file_id", "line_no", "line"), files.select("file_id", "dataset", "line_count"),
               files_rows=files_rows, limit=NARROW_ROW_LIMIT).write.partitionBy("dataset").parquet(path)
    return files.sparkSession.read.schema(STAGED_LINES).parquet(path)
