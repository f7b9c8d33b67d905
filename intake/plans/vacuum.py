"""Cleaning layer tables: rows that no reader of the lake sees leave the storage, and small data files are merged."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.contract import Contract
from intake.plans.corrections import LAYERS
from intake.plans.lake import REGISTRY, WRITE_COLUMN, Lake

SMALL_FILE = 64 * 1024 * 1024  # bytes; data files below this are merged
MERGED_FILE = 4 * SMALL_FILE  # least size of merged files where there is enough to fill them


def data_files(lake: Lake, path: str) -> DataFrame:
    """(file, bytes) of a table's data files, from their listing alone."""
    listed = lake.spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="part-*").load(path)
    return listed.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))


def clean_layer(lake: Lake, contract: Contract, layer: str, running_since: datetime | None = None) -> None:
    """Keep only the rows that ``layer`` shows, in as few data files as they fill.

    Rows of stopped attempts go, and so do rows that a newer load or a revision replaced.  Only data files that hold such rows
    or are small are written again; the others stay as they are.  After a stop the table is as before or cleaned: the next
    read or cleaning through a lake ends what was begun.

    A load that still runs has no PROCESSED row either.  Name a time before its start as ``running_since``, and all
    attempts since then are left alone; without it no load may run.
    """
    path = lake.layer_path(contract, layer)
    stored = lake.read_path(path)
    if stored is None:
        return
    shown = lake.committed_runs(layer)
    if running_since:
        begun = lake.control(REGISTRY).where((F.col("status") == "DISCOVERED") & (F.col("discovered_at") >= F.lit(running_since)))
        shown = shown.union(begun.select("run_id", F.lit(None).cast("string"))).distinct()
    written = F.col(WRITE_COLUMN) if WRITE_COLUMN in stored.columns else F.lit(None).cast("string")
    # Rows are counted for each file and attempt before anything is shuffled.
    held = stored.groupBy(F.col("_metadata.file_path").alias("file"), F.col("_run_id").alias("run"), written.alias("written")).agg(F.count("*").alias("rows"))
    seen = (F.col("run") == F.col("_run_id")) & F.col("written").eqNullSafe(F.col(WRITE_COLUMN))
    kept = held.join(shown.withColumn("kept", F.lit(True)), seen, "left").groupBy("file").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("kept"), F.col("rows")).otherwise(0)).alias("kept"))
    # The driver lists a table's data files for every read in any case.
    files = data_files(lake, path).join(kept, "file", "left").na.fill(0).where((F.col("bytes") < SMALL_FILE) | (F.col("kept") < F.col("rows"))).collect()
    if len(files) <= 1 and all(f.kept == f.rows for f in files):
        return

    spark = lake.spark
    to_path = lambda name: spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name)).toString()
    rows = spark.read.schema(stored.schema).format(lake.table_format).load([to_path(f.file) for f in files])
    if WRITE_COLUMN in rows.columns:
        runs = shown.withColumnsRenamed({"_run_id": "_run", WRITE_COLUMN: "_write"})
        rows = rows.join(runs, (F.col("_run_id") == F.col("_run")) & F.col(WRITE_COLUMN).eqNullSafe(F.col("_write")), "left_semi")
    else:
        rows = rows.join(shown.where(F.col(WRITE_COLUMN).isNull()).select("_run_id"), "_run_id", "left_semi").select(*stored.columns)
    size = sum(f.bytes * f.kept // max(f.rows, 1) for f in files)
    merge = f"{lake.root}/_merges/{uuid.uuid4().hex}"
    rows.repartition(max(1, size // MERGED_FILE)).write.format(lake.table_format).save(f"{merge}/rows")
    lake._count_write()
    spark.createDataFrame([(path, [f.file for f in files])], "target string, replaced array<string>").coalesce(1).write.parquet(f"{merge}/draft")
    lake.rename(f"{merge}/draft", f"{merge}/plan")  # from here on the merge is decided
    lake._count_write()
    lake.finish_merges()


def clean_layers(lake: Lake, contracts: list[Contract], running_since: datetime | None = None) -> DataFrame:
    """Clean all layer tables; for each, the rows that its data files now hold and how many of these files are small."""
    def clean(contract: Contract) -> list[tuple]:
        done = []
        for layer in LAYERS:
            clean_layer(lake, contract, layer, running_since)
            stored = lake.read_path(lake.layer_path(contract, layer))
            if stored is not None:
                small = data_files(lake, lake.layer_path(contract, layer)).where(F.col("bytes") < SMALL_FILE).count()
                done.append((contract.dataset, layer, stored.count(), small))
        return done

    with ThreadPoolExecutor(max_workers=4) as pool:  # tables are independent
        found = [row for rows in pool.map(clean, contracts) for row in rows]
    return lake.spark.createDataFrame(found, "dataset string, layer string, rows bigint, small_files bigint")
