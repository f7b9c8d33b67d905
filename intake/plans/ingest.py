"""One load batch: every pending file of every selected contract.

1. List the landing zone and drop files the registry records as processed.
2. Give each file a run id, materialise this manifest, append DISCOVERED.
3. Per dataset: parse all its pending files in one scan, add ``_errors``,
   keep the result in a folder of the batch, count per file, write bronze, silver (valid rows, latest per key
   within the file) and quarantine (invalid rows with reasons).
4. Append audit rows, error rows for failed files, then PROCESSED or FAILED
   registry events; that last append is the commit point of each file.
5. Archive the committed files of contracts that name an archive folder.

The number of Spark actions depends on the number of datasets, not on the
number of files.  A file that fails (a malformed line under FAILFAST) or a
dataset that raises does not stop the others; the batch reports failure
after everything else is done.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.contract import ERRORS_COLUMN, RAW_LINE_COLUMN, Contract, ContractError
from intake.functions.rules import errors_column, reason_codes, with_errors
from intake.operators.dedup import dedup_contract
from intake.operators.joins import NARROW_ROW_LIMIT, join_small
from intake.plans.archive import archive_files
from intake.plans.lake import (AUDIT, CONTROL_SCHEMAS, ERRORS, MANIFESTS, OUTCOMES, REASONS, REGISTRY,
                               Lake, LoadInterrupted)
from intake.sources.landing import LandingZone, redelivered_files
from intake.sources.scan import scan_files, stage_lines

RESULT_COLUMNS = ["dataset", "file_path", "run_id", "status", "record_count", "valid_count",
                  "invalid_count", "silver_count", "message"]
INGESTION_FAILURE = "INGESTION_FAILURE"
CONTRACT_FAILURE = "CONTRACT_FAILURE"


@dataclass
class BatchResult:
    batch_id: str
    ingested_at: datetime
    outcomes: DataFrame  # one row per attempted file, RESULT_COLUMNS and more
    failed_files: int
    unread_contracts: int = 0  # documents that do not even name their files

    @property
    def failed(self) -> bool:
        return self.failed_files > 0 or self.unread_contracts > 0

    def result(self) -> DataFrame:
        return self.outcomes.select(*RESULT_COLUMNS)


class BatchFailed(RuntimeError):
    """Raised by :func:`run` with ``raise_on_failure`` after all other files are done."""

    def __init__(self, result: BatchResult):
        super().__init__(f"{result.failed_files} file(s) and {result.unread_contracts} contract(s) failed in batch {result.batch_id}")
        self.result = result


def run_id_for(batch_id: str, path: Column) -> Column:
    """A fresh id per file attempt, derived from the batch id so that recomputation repeats it."""
    h = F.sha2(F.concat(F.lit(batch_id + "|"), path), 256)
    return F.concat_ws("-", *[F.substring(h, s, n) for s, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def preflight(spark: SparkSession, contract: Contract) -> None:
    """Resolve a contract's encoding, rules and dedup settings against an empty frame before any write."""
    if contract.problem:
        raise ContractError(f"{contract.dataset}: {contract.problem}")
    contract.charset
    empty = spark.createDataFrame([], contract.spark_schema())
    for name in ("_source_file", "_run_id"):
        empty = empty.withColumn(name, F.lit(None).cast("string"))
    empty = empty.withColumn("_ingest_ts", F.lit(None).cast("timestamp"))
    if contract.file_format == "fixed":
        empty = empty.withColumn(RAW_LINE_COLUMN, F.lit(None).cast("string"))
    try:
        checked = empty.withColumn(ERRORS_COLUMN, errors_column(contract))
        dedup_contract(checked, contract, scope=["_source_file"]).schema
    except Exception as exc:  # analysis errors of user-written rules
        raise ContractError(f"{contract.dataset}: {exc}") from exc


def unusable(spark: SparkSession, contracts: list[Contract]) -> dict[str, str]:
    """What is wrong with each dataset whose contract fails :func:`preflight`."""
    found = {}
    for c in contracts:
        try:
            preflight(spark, c)
        except ContractError as exc:
            found[c.dataset] = str(exc)
    return found


def select_contracts(contracts: list[Contract], run_mode: str = "ALL", dataset: str | None = None) -> list[Contract]:
    """ALL: every contract.  ONE: exactly the named dataset (exact, case-sensitive)."""
    mode = run_mode.upper()
    if mode == "ALL":
        if not contracts:
            raise ContractError("no contracts to run")
        return list(contracts)
    if mode == "ONE":
        if not dataset or not dataset.strip():
            raise ContractError("run mode ONE needs a dataset name")
        chosen = [c for c in contracts if c.dataset == dataset]
        if not chosen:
            raise ContractError(f"no contract for dataset {dataset!r}")
        return chosen
    raise ContractError(f"unknown run mode {run_mode!r}")


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _ts(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def run(spark: SparkSession, landing: LandingZone, contracts: list[Contract], lake: Lake, *,
        run_mode: str = "ALL", dataset: str | None = None, archive: bool = True,
        batch_time: datetime | None = None, raise_on_failure: bool = False,
        parallel_datasets: int = 4, redelivered: bool = False, problems: dict[str, str] | None = None) -> BatchResult:
    """Load every pending file of the selected contracts as one batch.

    With ``redelivered``, load instead the files that were modified after they were last processed.  Once
    processed, the new load replaces the older one in all layers; if it fails, the older rows stay.

    Files of a dataset whose contract cannot be used fail, or stay pending if it cannot even be read; the others
    load.  If no contract can be used, nothing is written.

    Loads may overlap: each file is committed by the first that gets there, and the others drop it from their outcomes.
    This does not hold for feeds that overwrite bronze, or for stores without an atomic rename of folders.

    ``problems`` is what :func:`unusable` found for these contracts, where many batches share one such check.
    """
    chosen = select_contracts(contracts, run_mode, dataset)
    broken = unusable(spark, chosen) if problems is None else {c.dataset: problems[c.dataset] for c in chosen if c.dataset in problems}
    if len(broken) == len(chosen):
        raise ContractError("; ".join(broken.values()))
    batch_id = uuid.uuid4().hex
    started = _now()
    batch_ts = batch_time or started

    unread = [c.dataset for c in chosen if not c.landing_path]
    if unread:
        lake.append_control(ERRORS, spark.createDataFrame(
            [(batch_id, name, None, batch_ts, CONTRACT_FAILURE, broken[name]) for name in unread], CONTROL_SCHEMAS[ERRORS]))
    chosen = [c for c in chosen if c.landing_path]

    commit = lake.commits()
    if redelivered:
        listed = redelivered_files(landing.listed(chosen), lake.registry())
    else:
        listed = landing.listed(chosen, lake.registry())
    # The manifest is written once and read back: run ids and the file set stay
    # fixed for the rest of the batch, whatever is recomputed later.
    lake.append_control(MANIFESTS, listed.select(
        F.lit(batch_id).alias("batch_id"), "*", run_id_for(batch_id, F.col("file_path")).alias("run_id")))
    manifest = lake.control(MANIFESTS).where(F.col("batch_id") == batch_id)
    files_per_dataset = {r[0]: r[1] for r in manifest.groupBy("dataset").count().collect()}
    if not files_per_dataset:
        empty = spark.createDataFrame([], CONTROL_SCHEMAS[OUTCOMES])
        return BatchResult(batch_id, batch_ts, empty, 0, len(unread))

    lake.append_control(REGISTRY, manifest.select(
        "dataset", "file_path", "file_name", "file_size", _ts(batch_ts).alias("discovered_at"),
        F.lit(None).cast("timestamp").alias("processed_at"), "run_id", F.lit("DISCOVERED").alias("status"),
    ))

    # One scan of the line table per batch: the pending lines are written once, a folder per
    # dataset, and each dataset then reads its own.
    staged = f"{lake.root}/_pending/{batch_id}"
    outcomes = []
    try:
        pending_lines = stage_lines(landing, manifest, f"{staged}/lines", sum(files_per_dataset.values()))
        jobs = [(c, files_per_dataset[c.dataset]) for c in chosen if files_per_dataset.get(c.dataset)]

        def load(item):
            contract, n = item
            failure = broken.get(contract.dataset)
            files = manifest.where(F.col("dataset") == contract.dataset)
            own = LandingZone(landing.files, pending_lines.where(F.col("dataset") == contract.dataset).drop("dataset"))
            try:
                if failure is None:
                    outcome = load_dataset(contract, own, files, lake, batch_ts, f"{staged}/{uuid.uuid4().hex}", files_rows=n)
            except LoadInterrupted:
                raise
            except Exception as exc:
                failure = str(exc)
            if failure is not None:
                outcome = _all_failed(files, failure)
            return outcome.withColumn("batch_id", F.lit(batch_id)).withColumn("ingested_at", _ts(batch_ts))

        # Datasets are independent: their Spark jobs run side by side, so a
        # small feed does not wait behind a large one.
        with ThreadPoolExecutor(max_workers=max(1, min(parallel_datasets, len(jobs)))) as pool:
            futures = [pool.submit(load, j) for j in jobs]
            errors = []
            for f in futures:
                try:
                    outcomes.append(f.result())
                except BaseException as exc:
                    errors.append(exc)
            if errors:
                raise errors[0]
        combined = outcomes[0]
        for o in outcomes[1:]:
            combined = combined.unionByName(o)
        # Files that another load has processed meanwhile are its own; this attempt leaves nothing that a reader sees.
        others = lake.processed_since(commit)
        lake.append_control(OUTCOMES, combined if others is None else combined.join(others, ["dataset", "file_path"], "left_anti"))
    finally:
        lake.drop_folder(staged)
    done = lake.control(OUTCOMES).where(F.col("batch_id") == batch_id)
    done_ts = batch_ts + max(_now() - started, timedelta(microseconds=1))

    lake.append_control(AUDIT, done.select(
        "run_id", "dataset", "file_path", _ts(batch_ts).alias("ingested_at"), "record_count", "valid_count",
        "invalid_count", "status", "message",
    ))
    failed_files = done.where(F.col("status") == "FAILED")
    n_failed = failed_files.count()
    if n_failed:
        lake.append_control(ERRORS, failed_files.select(
            "run_id", "dataset", "file_path", _ts(done_ts).alias("error_ts"),
            F.lit(INGESTION_FAILURE).alias("error_type"), F.col("message").alias("error_message"),
        ))
    is_ok = F.col("status") == "SUCCESS"
    lake.commit_files(done.select(
        "dataset", "file_path", "file_name", "file_size", _ts(done_ts).alias("discovered_at"),
        F.when(is_ok, _ts(done_ts)).alias("processed_at"), "run_id",
        F.when(is_ok, F.lit("PROCESSED")).otherwise(F.lit("FAILED")).alias("status"),
    ), since=commit)
    if archive:
        own = done
        if lake.commits() > commit + 1:  # another load committed meanwhile, and moves its files itself
            own = done.join(lake.registry().where("status = 'PROCESSED'").select("run_id"), "run_id", "left_semi")
        archive_files(lake, landing, own, chosen, done_ts, batch_id)

    result = BatchResult(batch_id, batch_ts, done, n_failed, len(unread))
    if raise_on_failure and result.failed:
        raise BatchFailed(result)
    return result


def _all_failed(files: DataFrame, message: str) -> DataFrame:
    return files.select(
        "dataset", "file_id", "file_path", "file_name", "file_size", "run_id",
        F.lit("FAILED").alias("status"), F.lit(0).cast("long").alias("record_count"),
        F.lit(0).cast("long").alias("valid_count"), F.lit(0).cast("long").alias("invalid_count"),
        F.lit(0).cast("long").alias("silver_count"), F.lit(None).cast("long").alias("malformed_lines"),
        F.lit(message).alias("message"),
    )


def parse_batch(contract: Contract, landing: LandingZone, files: DataFrame, batch_ts: datetime, *,
                files_rows: int | None = None, mode: str | None = None) -> DataFrame:
    """Parsed rows of ``files`` with lineage and ``_errors`` (not yet split or written)."""
    per_file = files.withColumn("_run_id", F.col("run_id"))
    parsed = scan_files(contract, landing, per_file, extra=["_run_id"], files_rows=files_rows, mode=mode)
    return with_errors(parsed.withColumn("_ingest_ts", _ts(batch_ts)), contract)  # rules may use the load time


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a table at ``path``."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_dataset(contract: Contract, landing: LandingZone, files: DataFrame, lake: Lake, batch_ts: datetime, work: str, *,
                 files_rows: int | None = None) -> DataFrame:
    """Parse, validate and write one dataset's pending files.

    Returns the outcome rows (one per file).  They are computed from tables in
    the new folder ``work``, which the caller deletes once the outcomes are written.

    The parsed rows are written there once and feed one per-file aggregate and
    the three layer writes, whose plans then do not hold the parser.  The aggregate also counts the distinct dedup
    keys among valid rows, which is exactly the number of rows the file
    contributes to silver, so nothing is read back.
    """
    rows = _written(parse_batch(contract, landing, files, batch_ts, files_rows=files_rows), f"{work}/rows")
    bad = F.size(F.col(ERRORS_COLUMN)) > 0
    if contract.dedup_enabled:
        keys = F.struct(*[F.col(k) for k in contract.dedup_keys])
        silver_rows = F.count_distinct(F.when(~bad, keys))
    else:
        silver_rows = F.count_if(~bad)
    stats = _written(rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("__records"),
        F.count_if(bad).alias("__invalid"),
        F.count_if(F.col("_malformed")).alias("__malformed"),
        silver_rows.alias("__silver"),
    ), f"{work}/counts")
    failfast = contract.mode == "FAILFAST" and contract.file_format == "delimited"
    fails = (F.col("__malformed") > 0) if failfast else F.lit(False)
    totals = stats.agg(
        F.count_if(fails).alias("failing"),
        F.sum(F.when(~fails, F.col("__invalid")).otherwise(0)).alias("invalid"),
    ).collect()[0]
    kept = rows
    if totals["failing"]:
        failing = stats.where(fails).select("file_id")
        kept = join_small(rows, failing, "file_id", "left_anti", small_rows=totals["failing"], limit=NARROW_ROW_LIMIT)
    # bronze: every parsed row, before validation results are used
    mode = contract.write_mode
    if totals["failing"] and mode == "overwrite" and totals["failing"] == files.count():
        mode = "append"  # no file succeeded, so there is nothing to replace the table with
    lake.write(kept.select(*contract.layer_columns), lake.layer_path(contract, "bronze"), mode=mode)
    silver = dedup_contract(kept.where(~bad), contract, scope=["file_id"])
    lake.write(silver.select(*contract.layer_columns), lake.layer_path(contract, "silver"))
    if totals["invalid"]:
        lake.write(kept.where(bad).select(*contract.layer_columns, ERRORS_COLUMN),
                   lake.layer_path(contract, "quarantine"))
        lake.append_control(REASONS, reason_codes(kept.where(bad), contract, "_run_id").groupBy(
            F.col("_run_id").alias("run_id"), F.lit(contract.dataset).alias("dataset"), "code").agg(
            F.count(F.lit(1)).alias("rows")))
    failed = F.coalesce(fails, F.lit(False))
    zero = F.lit(0).cast("long")
    records = F.coalesce(F.col("__records"), zero)
    invalid = F.coalesce(F.col("__invalid"), zero)
    outcome = files.join(stats, "file_id", "left").select(
        "dataset", "file_id", "file_path", "file_name", "file_size", "run_id",
        F.when(failed, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
        F.when(failed, zero).otherwise(records).alias("record_count"),
        F.when(failed, zero).otherwise(records - invalid).alias("valid_count"),
        F.when(failed, zero).otherwise(invalid).alias("invalid_count"),
        F.when(failed, zero).otherwise(F.coalesce(F.col("__silver"), zero)).alias("silver_count"),
        F.coalesce(F.col("__malformed"), zero).alias("malformed_lines"),
        F.when(failed, F.concat(F.lit("FAILFAST: "), F.col("__malformed").cast("string"),
                                F.lit(" malformed line(s) in file"))).alias("message"),
    )
    return outcome
