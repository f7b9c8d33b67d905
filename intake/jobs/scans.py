"""Scan jobs: parse listed files under their current contract, without loading them.

The registry is ignored here: every listed file is read.  Files of a failing
FAILFAST read contribute no rows, and lines dropped as malformed count
nowhere, exactly as in a load.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.contract import Contract
from intake.functions.rules import is_valid, with_errors
from intake.jobs.common import contract_for, current_contracts
from intake.operators.dedup import dedup_contract
from intake.operators.joins import NARROW_ROW_LIMIT, join_small
from intake.plans.lake import Lake
from intake.sources.landing import LandingZone
from intake.sources.readers import MALFORMED
from intake.sources.scan import scan_listed, stage_lines


def listed_rows(spark: SparkSession, folder: str, contract: Contract, *, mode: str | None = None,
                keep_raw: bool = False, apply_failfast: bool = True) -> DataFrame:
    """Parsed rows of every listed file of the contract's dataset.

    Under FAILFAST, files with a malformed line are left out entirely.  Rules that
    use the load time or run id see the present time and NULL.
    """
    landing = LandingZone.from_folder(spark, folder)
    listed = landing.listed([contract])
    # Counted by name alone, so that the lines are not shuffled by file: one file may hold a large part of them.
    n = landing.candidates([contract]).count()
    rows = scan_listed(contract, landing, listed, mode=mode, keep_raw=keep_raw, files_rows=n)
    if apply_failfast and contract.file_format == "delimited" and (mode or contract.mode).upper() == "FAILFAST":
        failing = rows.where(F.col(MALFORMED)).select("file_id").distinct()
        rows = join_small(rows, failing, "file_id", "left_anti", small_rows=n, limit=NARROW_ROW_LIMIT)
    return rows.withColumns({"_ingest_ts": F.current_timestamp(), "_run_id": F.lit(None).cast("string")})


def checked_rows(spark: SparkSession, folder: str, contract: Contract, *, keep_parse_errors: bool = False) -> DataFrame:
    """Listed rows with ``_errors``; rows with a parse error are left out unless asked for."""
    rows = with_errors(listed_rows(spark, folder, contract), contract)
    if contract.has_corrupt_column and not keep_parse_errors:
        rows = rows.where(F.col("_corrupt_record").isNull())
    return rows


def _scan(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    c = contract_for(spark, folder, dataset)
    lead = ["_raw_line"] if c.file_format == "fixed" else []
    return listed_rows(spark, folder, c).select(*lead, *c.declared_names, "_source_file")


def delimited_scan_member(spark: SparkSession, folder: str) -> DataFrame:
    """Member CSV files as typed rows; fields bind by position, short rows get NULLs."""
    return _scan(spark, folder, "member")


def delimited_scan_shipment(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe-delimited shipment files without header; malformed lines are dropped."""
    return _scan(spark, folder, "shipment")


def delimited_scan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-delimited Latin-1 ledger files under FAILFAST: a file with a malformed line gives no rows."""
    return _scan(spark, folder, "ledger_entry")


def json_lines_scan(spark: SparkSession, folder: str) -> DataFrame:
    """App event JSON Lines; lines that fail to parse keep their raw text in ``_corrupt_record``."""
    return _scan(spark, folder, "app_event")


def multiline_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor batch files, each one JSON document, as one row per reading."""
    return _scan(spark, folder, "sensor_batch")


def fixed_width_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Account snapshots sliced by character position, keeping each raw line."""
    return _scan(spark, folder, "account_snapshot")


def multiline_delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Support tickets whose quoted fields hold line breaks, delimiters and escaped quotes."""
    return _scan(spark, folder, "support_ticket")


def over_feeds(spark: SparkSession, folder: str, contracts: list[Contract],
               report: Callable[[Contract, LandingZone, DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The listed files of ``contracts``, and the rows that ``report(contract, its landing zone, files)`` gives for all of them.

    The lines of listed files are written once, a folder for each dataset, and each report parses its own; so the
    line table is read for the listing and once more, however many feeds there are.  Both results are written tables.
    """
    lake = Lake.fresh(spark)
    landing = LandingZone.from_folder(spark, folder)
    landing.listed(contracts).write.parquet(f"{lake.root}/files")
    files = spark.read.parquet(f"{lake.root}/files")
    lines = stage_lines(landing, files, f"{lake.root}/lines", files.count())
    found = [report(c, LandingZone(files, lines.where(F.col("dataset") == c.dataset).drop("dataset")), files) for c in contracts]
    reduce(DataFrame.unionByName, found).write.parquet(f"{lake.root}/report")
    lake.drop_folder(f"{lake.root}/lines")
    return files, spark.read.parquet(f"{lake.root}/report")


def breaks_read(contract: Contract) -> Column:
    """TRUE for a row that makes the read of its file fail."""
    return F.col(MALFORMED) if contract.mode == "FAILFAST" and contract.file_format == "delimited" else F.lit(False)


def counted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed file of every feed with the rows its read yields (``rows``), those with a reason code (``invalid``),
    and whether a malformed line makes the read fail (``fails``).
    """
    def count(c: Contract, landing: LandingZone, files: DataFrame) -> DataFrame:
        rows = scan_listed(c, landing, files).withColumns({"_ingest_ts": F.current_timestamp(), "_run_id": F.lit(None).cast("string")})
        return with_errors(rows, c).groupBy("file_id").agg(
            F.count("*").alias("rows"), F.count_if(~is_valid()).alias("invalid"), F.max(breaks_read(c)).alias("fails"))

    contracts = current_contracts(spark, folder)
    files, counts = over_feeds(spark, folder, contracts, count)
    formats = F.coalesce(*[F.when(F.col("dataset") == c.dataset, F.lit(c.file_format)) for c in contracts])
    return files.join(counts, "file_id", "left").na.fill(0, ["rows", "invalid"]).select(
        "dataset", formats.alias("file_format"), "file_path", "rows", "invalid", F.coalesce("fails", F.lit(False)).alias("fails"))


def contract_driven_read(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each listed file yields under its dataset's reader settings; FAILFAST failures flagged."""
    return counted_files(spark, folder).select(
        "dataset", "file_format", "file_path", F.when(~F.col("fails"), F.col("rows")).alias("parsed_rows"), F.col("fails").alias("read_failed"))


def malformed_row_policy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipment file, rows kept under PERMISSIVE, DROPMALFORMED and FAILFAST, from one full parse."""
    c = contract_for(spark, folder, "shipment")
    rows = listed_rows(spark, folder, c, mode="PERMISSIVE")
    landing = LandingZone.from_folder(spark, folder)
    listed = landing.listed([c])
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if(F.col(MALFORMED)).alias("malformed")
    )
    zero = F.lit(0).cast("long")
    data = F.coalesce(F.col("data_rows"), zero)
    bad = F.coalesce(F.col("malformed"), zero)
    return listed.join(per_file, "file_id", "left").select(
        "file_path", data.alias("data_rows"), data.alias("permissive_rows"),
        (data - bad).alias("dropmalformed_rows"), (bad > 0).alias("failfast_fails"),
    )


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Member rows that pass every rule, as silver receives them before dedup."""
    c = contract_for(spark, folder, "member")
    rows = checked_rows(spark, folder, c)
    return rows.where(is_valid()).select(*c.declared_names, "_source_file")


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Member rows that fail at least one rule, with their ordered reasons."""
    c = contract_for(spark, folder, "member")
    rows = checked_rows(spark, folder, c)
    return rows.where(~is_valid()).select(*c.declared_names, "_source_file", "_errors")


def latest_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid member row per member_id within each file."""
    c = contract_for(spark, folder, "member")
    rows = checked_rows(spark, folder, c).where(is_valid())
    return dedup_contract(rows, c, scope=["_source_file"]).select(*c.declared_names, "_source_file")


def latest_row_per_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """One valid sensor reading per sensor and minute within each file: the greatest reading_id."""
    c = contract_for(spark, folder, "sensor_batch")
    rows = checked_rows(spark, folder, c).where(is_valid())
    return dedup_contract(rows, c, scope=["_source_file"]).select(*c.declared_names, "_source_file")


DEDUP_DATASETS = ("member", "app_event", "shipment", "sensor_batch", "support_ticket")


def approx_distinct_keys_per_file(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate per file of the distinct dedup keys among valid rows (partial aggregation,
    no shuffle of rows), to size dedup before loading."""
    contracts = [c for c in current_contracts(spark, folder) if c.dataset in DEDUP_DATASETS and c.dedup_enabled]
    landing = LandingZone.from_folder(spark, folder)
    listed = landing.listed(contracts)
    parts = []
    for c in contracts:
        rows = checked_rows(spark, folder, c, keep_parse_errors=True).where(is_valid())
        key = F.struct(*[F.col(k) for k in c.dedup_keys])
        est = rows.groupBy("file_id").agg(F.approx_count_distinct(key, relative_sd).alias("approx"))
        parts.append(
            listed.where(F.col("dataset") == c.dataset).join(est, "file_id", "left").select(
                "dataset", "file_path", F.coalesce(F.col("approx"), F.lit(0)).cast("double").alias("approx_keys")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
