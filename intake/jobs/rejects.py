"""Rejected records as they were delivered, for their producers to correct and send again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.contract import CORRUPT_COLUMN, ERRORS_COLUMN, Contract
from intake.functions.rules import with_errors
from intake.jobs.common import current_contracts, table
from intake.plans.lake import Lake
from intake.sources.landing import LandingZone
from intake.sources.readers import MALFORMED, delimited_records, read_feed, strip_cr
from intake.sources.scan import stage_lines

MALFORMED_CODE = "MALFORMED"
REJECTS = "line_no bigint, record string, codes array<string>, dataset string, file_path string"


def rejected_records(contract: Contract, lines: DataFrame) -> DataFrame:
    """(file_path, line_no, record, codes) of the records that a load of ``lines`` rejects.

    ``lines`` are those of the files to load: ``file_id``, ``line_no``, ``line``, ``first_line_no``, ``file_path``.  A record
    is rejected if it has a reason code, or if it is malformed where that drops the record or fails its file; the other
    records of a failed file are not rejected.  A record with a parse error has only that code.
    """
    texts = lines.withColumn("record", strip_cr(F.col("line")))
    if contract.file_format == "delimited" and contract.multiline:
        texts = delimited_records(lines, ["file_path"], contract.delimiter).withColumns({"line": F.col("__text"), "record": F.col("__text")})
        contract = contract.with_changes(multiline=False)  # each record is one text now
    strict = contract.file_format == "delimited" and contract.mode != "PERMISSIVE"
    rows = read_feed(contract, texts, ["file_path", "record"], mode="PERMISSIVE").withColumns(
        {"_source_file": F.col("file_path"), "_ingest_ts": F.current_timestamp(), "_run_id": F.lit(None).cast("string")})
    codes = F.col(ERRORS_COLUMN)
    if contract.has_corrupt_column:
        codes = F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.array(F.lit(f"{CORRUPT_COLUMN}:PARSE_ERROR"))).otherwise(codes)
    if strict:
        codes = F.when(F.col(MALFORMED), F.array(F.lit(MALFORMED_CODE))).otherwise(codes)
    rejected = with_errors(rows, contract).withColumn("codes", codes).where(F.size("codes") > 0)
    if strict and contract.mode == "FAILFAST":
        failing = rejected.where(F.col(MALFORMED)).select("file_path").distinct().withColumn("_fails", F.lit(True))
        rejected = rejected.join(failing, "file_path", "left").where(F.col(MALFORMED) | F.col("_fails").isNull())
    return rejected.select("line_no", "record", "codes", "file_path")


def write_rejects(landing: LandingZone, files: DataFrame, contracts: list[Contract], lake: Lake) -> DataFrame:
    """Write one JSON Lines file for each of ``files`` with rejected records, in line order, and return what they hold.

    They lie at ``<lake>/rejects/dataset=.../file_path=...``.  Multi-line JSON feeds have no line for a row and are left out.
    """
    chosen = [c for c in contracts if not (c.file_format == "json" and c.multiline)]
    files = files.where(F.col("dataset").isin([c.dataset for c in chosen]))
    staged = f"{lake.root}/_rejects_lines"
    lines = stage_lines(landing, files, staged, files.count()).join(files.select("file_id", "first_line_no", "file_path"), "file_id")
    found = [rejected_records(c, lines.where(F.col("dataset") == c.dataset)).withColumn("dataset", F.lit(c.dataset)) for c in chosen]
    # A file's rejects pass through one task, sorted on disk where they are many, since they become one file.
    reduce(DataFrame.unionByName, found).repartition("dataset", "file_path").sortWithinPartitions("dataset", "file_path", "line_no").write.partitionBy(
        "dataset", "file_path").json(f"{lake.root}/rejects")
    lake.drop_folder(staged)
    return lake.spark.read.schema(REJECTS).json(f"{lake.root}/rejects")


def return_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the pending files that a load would reject, as delivered, with the reasons."""
    lake = Lake.fresh(spark)
    landing, contracts = LandingZone.from_folder(spark, folder), current_contracts(spark, folder)
    landing.listed(contracts, table(spark, folder, "file_registry")).write.parquet(f"{lake.root}/files")
    return write_rejects(landing, spark.read.parquet(f"{lake.root}/files"), contracts, lake).select("dataset", "file_path", "line_no", "record", "codes")
