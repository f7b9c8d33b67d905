"""Jobs that run a load and then report on the tables it wrote.

Each starts from empty layers and the folder's file registry (and, where
stated, its audit table), runs one or more batches, and reads the written
tables back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.contract import ERRORS_COLUMN
from intake.functions.rules import is_valid, with_errors
from intake.jobs.common import Workspace, contract_versions, workspace
from intake.plans import ingest
from intake.plans.merge import merge_latest, scd2_history
from intake.plans.lake import ARCHIVE, AUDIT, ERRORS, Lake, LoadInterrupted
from intake.sources.landing import LandingZone


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _layer_rows(ws: Workspace, layer: str, *, committed_only: bool = False) -> DataFrame:
    """Rows per dataset of one layer (0 where the table does not exist)."""
    parts = []
    for c in ws.contracts:
        df = ws.lake.read_layer(c, layer, committed_only=committed_only)
        n = df.count() if df is not None else 0
        parts.append((c.dataset, n))
    return ws.spark.createDataFrame(parts, "dataset string, rows bigint")


def _layer_shape(ws: Workspace, layer: str, *, only_existing: bool = False) -> DataFrame:
    records = []
    for c in ws.contracts:
        df = ws.lake.read_path(ws.lake.layer_path(c, layer))
        if df is None:
            if only_existing:
                continue
            records.append((c.dataset, 0, ",".join(c.layer_columns)))
            continue
        cols = c.layer_columns + ([ERRORS_COLUMN] if layer == "quarantine" else [])
        records.append((c.dataset, df.count(), ",".join(col for col in cols if col in df.columns)))
    return ws.spark.createDataFrame(records, "dataset string, rows bigint, column_names string")


def bronze_write(spark: SparkSession, folder: str) -> DataFrame:
    """After one batch: bronze rows and column order per dataset (raw line, declared, lineage)."""
    ws = workspace(spark, folder)
    ws.run()
    return _layer_shape(ws, "bronze")


def silver_write(spark: SparkSession, folder: str) -> DataFrame:
    """After one batch: silver rows and column order per dataset; silver exists even when empty."""
    ws = workspace(spark, folder)
    ws.run()
    return _layer_shape(ws, "silver")


def quarantine_write(spark: SparkSession, folder: str) -> DataFrame:
    """After one batch: quarantine rows and columns per dataset that had invalid rows."""
    ws = workspace(spark, folder)
    ws.run()
    return _layer_shape(ws, "quarantine", only_existing=True)


def audit_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append one batch's audit rows to the existing audit table and summarise it per dataset and status."""
    ws = workspace(spark, folder, seed_audit=True)
    ws.run()
    return ws.lake.control(AUDIT).groupBy("dataset", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("record_count").cast("long").alias("record_count"))


def error_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """The error rows one batch appends: one per failed file attempt."""
    ws = workspace(spark, folder)
    ws.run()
    return ws.lake.control(ERRORS).select("dataset", "file_path", "run_id", "error_type", "error_message")


def file_registry_events(spark: SparkSession, folder: str) -> DataFrame:
    """Registry events one batch adds per attempted file, in time order."""
    ws = workspace(spark, folder)
    result = ws.run()
    runs = result.outcomes.select("run_id")
    new = ws.lake.registry().join(runs, "run_id", "left_semi")
    rank = F.when(F.col("status") == "DISCOVERED", 0).otherwise(1)
    return new.groupBy("dataset", "file_path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("discovered_at", rank.alias("r"), "status"))),
                    lambda e: e["status"]).alias("events"),
        F.coalesce(F.max(F.when(F.col("status") == "PROCESSED", F.col("processed_at").isNotNull())),
                   F.lit(False)).alias("processed_at_set"),
    )


def lineage_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per SUCCESS file of one batch: its bronze rows, run ids across layers, and the batch load times."""
    ws = workspace(spark, folder)
    result = ws.run()
    ok = result.outcomes.where(F.col("status") == "SUCCESS").select("dataset", "file_path", "run_id")
    per_layer = []
    for c in ws.contracts:
        for layer in ("bronze", "silver", "quarantine"):
            df = ws.lake.read_layer(c, layer, committed_only=False)
            if df is not None:
                per_layer.append(df.select("_source_file", "_run_id", "_ingest_ts",
                                           F.lit(layer == "bronze").alias("is_bronze")))
    rows = _union(per_layer).join(ok.select(F.col("file_path").alias("_source_file")), "_source_file", "left_semi")
    ingest_times = rows.agg(F.countDistinct("_ingest_ts")).collect()[0][0]
    per_file = rows.groupBy("_source_file").agg(
        F.count_if("is_bronze").alias("bronze_rows"),
        F.countDistinct("_run_id").alias("run_ids"),
        F.max("_run_id").alias("some_run"), F.min("_run_id").alias("other_run"),
    )
    return ok.join(per_file, ok.file_path == per_file._source_file, "left").select(
        "dataset", "file_path", F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("long").alias("bronze_rows"),
        F.coalesce(F.col("run_ids"), F.lit(0)).cast("long").alias("run_ids"),
        ((F.coalesce(F.col("some_run"), F.col("run_id")) == F.col("run_id"))
         & (F.coalesce(F.col("other_run"), F.col("run_id")) == F.col("run_id"))).alias("matches_audit"),
        F.lit(ingest_times).cast("long").alias("ingest_times"),
    )


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per dataset and reason code for one full load."""
    ws = workspace(spark, folder)
    ws.run()
    return ws.lake.reason_counts()


def cross_file_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Member ids that survive in silver from two or more files (dedup is per file)."""
    ws = workspace(spark, folder)
    ws.run(run_mode="ONE", dataset="member")
    silver = ws.lake.read_layer(ws.contract("member"), "silver")
    return silver.groupBy("member_id").agg(
        F.countDistinct("_source_file").alias("files"), F.count(F.lit(1)).alias("rows")
    ).where(F.col("files") >= 2)


def archive_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files moved to their archive folder after one full load, with their new names."""
    ws = workspace(spark, folder)
    ws.run(archive=True)
    return ws.lake.control(ARCHIVE).select("dataset", "file_path", "archive_dir", "archive_name")


def rerun_after_complete_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full load twice without archiving; the second run skips every processed file."""
    ws = workspace(spark, folder)
    ws.run(archive=False)
    first = _layer_rows(ws, "bronze").withColumnRenamed("rows", "bronze_rows_first")
    first = spark.createDataFrame(first.collect(), first.schema)
    second_result = ws.run(archive=False)
    attempts = second_result.outcomes.groupBy("dataset").agg(F.count(F.lit(1)).alias("second_run_attempts"))
    second = _layer_rows(ws, "bronze").withColumnRenamed("rows", "bronze_rows_second")
    silver = _layer_rows(ws, "silver").withColumnRenamed("rows", "silver_rows_second")
    return first.join(second, "dataset").join(silver, "dataset").join(attempts, "dataset", "left").select(
        "dataset", "bronze_rows_first", "bronze_rows_second", "silver_rows_second",
        F.coalesce(F.col("second_run_attempts"), F.lit(0)).cast("long").alias("second_run_attempts"))


def committed_layer_rows(ws: Workspace) -> DataFrame:
    records = []
    for c in ws.contracts:
        counts = []
        for layer in ("bronze", "silver", "quarantine"):
            df = ws.lake.read_layer(c, layer)
            counts.append(df.count() if df is not None else 0)
        records.append((c.dataset, *counts))
    return ws.spark.createDataFrame(
        records, "dataset string, bronze_rows bigint, silver_rows bigint, quarantine_rows bigint")


def resume_after_interrupted_load(spark: SparkSession, folder: str, stop_after_writes: int = 6) -> DataFrame:
    """Stop the full load after a write, run it again to completion, and count committed rows."""
    ws = workspace(spark, folder, write_budget=stop_after_writes)
    try:
        ws.run()
    except LoadInterrupted:
        pass
    ws.lake.write_budget = None
    ws.run()
    return committed_layer_rows(ws)


def overlapping_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Two full loads of one landing area at the same time; per dataset, the files committed and the rows that readers see."""
    ws = workspace(spark, folder)
    known = ws.lake.registry().where("status = 'PROCESSED'").select("run_id").distinct()
    known.write.parquet(f"{ws.lake.root}/_known_runs")
    with ThreadPoolExecutor(max_workers=2) as pool:
        for load in [pool.submit(ingest.run, spark, ws.landing, ws.contracts, Lake(spark, ws.lake.root), archive=False) for _ in range(2)]:
            load.result()
    known = spark.read.schema("run_id string").parquet(f"{ws.lake.root}/_known_runs")
    events = ws.lake.registry().where("status = 'PROCESSED'").join(known, "run_id", "left_anti")
    loaded = events.groupBy("dataset").agg(F.count("*").alias("loaded_files"))
    return committed_layer_rows(ws).join(loaded, "dataset", "left").na.fill(0, ["loaded_files"]).select(
        "dataset", "loaded_files", "bronze_rows", "silver_rows", "quarantine_rows")


def failing_file_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger files that break a FAILFAST read, with their number of malformed data lines.

    Every line is checked in the load's own scan, so the failing files come
    from the per-file counts of that scan rather than from repeated reads of
    smaller groups; the other files load and the failing ones get FAILED
    audit, error and registry rows.
    """
    ws = workspace(spark, folder)
    result = ws.run(run_mode="ONE", dataset="ledger_entry")
    return result.outcomes.where(F.col("status") == "FAILED").select("file_path", "malformed_lines")


def additive_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Load member files delivered before v2 under v1, then the rest under v2, into one widening silver."""
    versions = sorted([c for c in contract_versions(spark, folder) if c.dataset == "member"], key=lambda c: c.version)
    ws = workspace(spark, folder)
    results = []
    for i, c in enumerate(versions):
        files = ws.landing.files
        if i + 1 < len(versions):
            files = files.where(F.col("modified_at") < F.lit(versions[i + 1].valid_from).cast("timestamp"))
        if c.valid_from is not None and i > 0:
            files = files.where(F.col("modified_at") >= F.lit(c.valid_from).cast("timestamp"))
        archived = ws.lake.control(ARCHIVE)
        landing = LandingZone(files, ws.landing.lines, archived)
        r = ingest.run(spark, landing, [c], ws.lake)
        results.append(r.outcomes.select("file_path", "run_id", F.lit(c.version).alias("contract_version")))
    latest = versions[-1]
    silver = ws.lake.read_layer(latest, "silver")
    new_cols = [col.name for col in latest.columns if col.name not in versions[0].declared_names]
    has_new = F.lit(False)
    for name in new_cols:
        has_new = has_new | F.col(name).isNotNull()
    per_run = silver.groupBy(F.col("_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("silver_rows"), F.count_if(has_new).alias("phone_rows"))
    zero = F.lit(0).cast("long")
    return _union(results).join(per_run, "run_id", "left").select(
        "file_path", F.col("contract_version").cast("int"),
        F.coalesce(F.col("silver_rows"), zero).alias("silver_rows"),
        F.coalesce(F.col("phone_rows"), zero).alias("phone_rows"))


def _valid_members(ws: Workspace) -> DataFrame:
    """Load the member feed; every valid row of every file, before dedup within a file."""
    ws.run(run_mode="ONE", dataset="member")
    c = ws.contract("member")
    return with_errors(ws.lake.read_layer(c, "bronze"), c).where(is_valid())


def silver_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge valid member rows of all pending files into one current row per member_id.

    The earlier half of the deliveries is merged first; the later half then updates its keys.
    """
    ws = workspace(spark, folder)
    valid = _valid_members(ws)
    c = ws.contract("member")
    delivered = ws.landing.files.groupBy(F.col("file_path").alias("_source_file")).agg(F.min("modified_at").alias("_delivered"))
    rows = valid.join(delivered, "_source_file", "left")
    middle = rows.agg(F.percentile_approx("_delivered", 0.5)).first()[0]
    later = F.coalesce(F.col("_delivered") > F.lit(middle), F.lit(False))
    for batch in (~later, later):
        table_path = merge_latest(ws.lake, c, rows.where(batch).select(*c.declared_names))
    return ws.lake.read_path(table_path).select(*c.declared_names)


def silver_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full member history: one row per distinct version with its validity interval.

    It is built from all valid rows, since silver keeps one row per member and file.
    """
    ws = workspace(spark, folder)
    return scd2_history(_valid_members(ws), ws.contract("member"))
