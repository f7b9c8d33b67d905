"""Corrections to loaded layers: rows checked again under a corrected contract, and rows erased from storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intake.contract import ERRORS_COLUMN, Contract
from intake.functions.rules import is_valid, with_errors
from intake.operators.dedup import dedup_contract
from intake.plans.lake import Lake

LAYERS = ("bronze", "silver", "quarantine")


def _split(checked: DataFrame, contract: Contract) -> dict[str, DataFrame]:
    """Silver and quarantine rows of checked rows, as a load would split them."""
    silver = dedup_contract(checked.where(is_valid()), contract, scope=["_source_file"])
    return {"silver": silver.select(*contract.layer_columns),
            "quarantine": checked.where(~is_valid()).select(*contract.layer_columns, ERRORS_COLUMN)}


def release_quarantined(lake: Lake, contract: Contract) -> DataFrame:
    """Check quarantined rows again under ``contract``, and move those that pass now into silver.

    Returns (_source_file, released_rows) for the files that changed.  Only their rows are written again; silver
    still keeps the latest row of each key and file.  A second release finds nothing to do.
    """
    held = lake.read_layer(contract, "quarantine")
    if held is None:
        return lake.spark.createDataFrame([], "_source_file string, released_rows bigint")
    rechecked = with_errors(held.withColumnRenamed(ERRORS_COLUMN, "_before"), contract)
    changed = rechecked.groupBy("_run_id", "_source_file").agg(
        F.count_if(is_valid()).alias("released_rows"), F.count_if(F.col("_before") != F.col(ERRORS_COLUMN)).alias("changed"))
    # The counts are written down, since the revision below changes what they are counted from.
    folder = f"{lake.root}/_released/{uuid.uuid4().hex}"
    changed.where("changed > 0").write.parquet(folder)
    changed = lake.spark.read.schema(changed.schema).parquet(folder)
    if not changed.isEmpty():
        runs = changed.select("_run_id")
        stored = lake.read_layer(contract, "silver").withColumn(ERRORS_COLUMN, F.array().cast("array<string>"))
        rows = stored.unionByName(rechecked.drop("_before")).join(runs, "_run_id", "left_semi")
        lake.revise(contract, runs, _split(rows, contract))
    return changed.select("_source_file", "released_rows")


def rebuild_from_bronze(lake: Lake, contract: Contract) -> None:
    """Derive the silver and quarantine rows of all loaded files anew from bronze, under ``contract`` as it stands now."""
    bronze = lake.read_layer(contract, "bronze")
    if bronze is not None:
        lake.revise(contract, lake.committed_runs().select("_run_id").join(bronze.select("_run_id").distinct(), "_run_id"),
                    _split(with_errors(bronze, contract), contract))


def erase_rows(lake: Lake, path: str, condition: Column) -> tuple[int, int]:
    """Erase the rows of a table that meet ``condition`` from its data files; (rows erased, rows left).

    Only files that hold such rows are written again, each under its own name, and a file
    is replaced in one step.  After a stop the rest can be erased by another call.  Rows that no reader
    sees any more, such as those of replaced loads, are erased as well.
    """
    spark = lake.spark
    table = lake.read_path(path)
    # How many data files a table has is bounded by its writes, and the driver lists them for each read in any case.
    met = F.coalesce(condition, F.lit(False))
    found = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count_if(met).alias("erased"), F.count("*").alias("rows")).collect()
    touched = [r.file for r in found if r.erased]
    if touched:
        hadoop = spark._jvm.org.apache.hadoop
        to_path = lambda name: hadoop.fs.Path(spark._jvm.java.net.URI(name))
        staged = f"{lake.root}/_erasing/{uuid.uuid4().hex}"
        numbers = spark.createDataFrame(list(enumerate(touched)), "_file int, _name string")
        paths = [to_path(name).toString() for name in touched]
        left = spark.read.option("mergeSchema", "true").schema(table.schema).format(lake.table_format).load(paths)
        rows = left.select("*", F.col("_metadata.file_path").alias("_name")).where(~met).join(numbers, "_name").drop("_name")
        rows.repartition("_file").write.partitionBy("_file").format(lake.table_format).save(f"{staged}/rows")
        # A file without rows left is replaced by an empty one.
        for number in [k for k, name in enumerate(touched) if next(r.erased == r.rows for r in found if r.file == name)]:
            spark.createDataFrame([], table.schema).coalesce(1).write.format(lake.table_format).save(f"{staged}/rows/_file={number}")
        files = hadoop.fs.FileContext.getFileContext(to_path(touched[0]).toUri(), spark._jsc.hadoopConfiguration())
        replace = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
        replace[0] = hadoop.fs.Options.Rename.OVERWRITE
        for number, name in enumerate(touched):
            parts = files.util().listStatus(hadoop.fs.Path(f"{staged}/rows/_file={number}"))
            part = next(p.getPath() for p in parts if p.getPath().getName().startswith("part-"))
            files.rename(part, to_path(name), replace)
        lake.drop_folder(staged)
    erased = sum(r.erased for r in found)
    return erased, sum(r.rows for r in found) - erased


def erase_key(lake: Lake, contracts: list[Contract], column: str, value: str) -> DataFrame:
    """Erase the rows whose ``column`` equals ``value`` from every layer of the feeds that declare the column."""
    done = []
    for contract in contracts:
        for layer in LAYERS if column in contract.declared_names else ():
            if lake.layer_exists(contract, layer):
                done.append((contract.dataset, layer, *erase_rows(lake, lake.layer_path(contract, layer), F.col(column) == value)))
    return lake.spark.createDataFrame(done, "dataset string, layer string, erased_rows bigint, remaining_rows bigint")
