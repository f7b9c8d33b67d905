"""Jobs that look after a lake: catalog tables, control tables, redelivered files, corrected rules, erased rows."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.contract import ERRORS_COLUMN, Contract
from intake.jobs.common import Workspace, contract_versions, table, workspace
from intake.plans import ingest
from intake.plans.catalog import publish_tables
from intake.plans.corrections import LAYERS, erase_key, rebuild_from_bronze, release_quarantined
from intake.plans.lake import AUDIT, ERRORS, REGISTRY, Lake
from intake.sources.landing import LandingZone


def rows_per_file(ws: Workspace, contract: Contract, layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """(file_path, <layer>_rows ...) of the rows that the layers show; files without rows in any of them are absent."""
    parts = []
    for layer in layers:
        rows = ws.lake.read_layer(contract, layer)
        if rows is not None:
            parts.append(rows.select(F.col("_source_file").alias("file_path"), F.lit(layer).alias("layer")))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every.groupBy("file_path").agg(*[F.count_if(F.col("layer") == layer).alias(f"{layer}_rows") for layer in layers])


def _per_file(result: ingest.BatchResult, counts: list[DataFrame], *columns: str) -> DataFrame:
    every = counts[0]
    for part in counts[1:]:
        every = every.union(part)
    names = [n for n in every.columns if n != "file_path"]
    return result.outcomes.select("file_path", *columns).join(every, "file_path", "left").na.fill(0, names)


def load_catalog_tables(spark: SparkSession, folder: str, switch: str = "2026-04-01T00:00:00Z", table_format: str = "parquet") -> DataFrame:
    """Load in two runs, files from before ``switch`` under the contracts of that time first, and read each layer by table name."""
    ws = workspace(spark, folder)
    ws.lake.table_format = table_format
    at = datetime.fromisoformat(switch)
    cut = F.lit(at).cast("timestamp")
    older = contract_versions(spark, folder)
    in_force = {r.contract_id for r in table(spark, folder, "feed_contracts").where(F.col("valid_from") < cut).groupBy("dataset").agg(
        F.max_by("contract_id", "version").alias("contract_id")).collect()}
    prefix = f"lake_{uuid.uuid4().hex[:12]}_"
    early = LandingZone(ws.landing.files.where(F.col("modified_at") < cut), ws.landing.lines)
    ingest.run(spark, early, [c for c in older if c.contract_id in in_force], ws.lake)
    publish_tables(ws.lake, [c for c in older if c.contract_id in in_force], prefix)
    ws.run()
    names = publish_tables(ws.lake, ws.contracts, prefix)
    found = []
    for (dataset, layer), name in names.items():
        rows = spark.table(name)
        found.append((dataset, layer, name.replace("`", "").removeprefix(prefix), rows.count(), ",".join(sorted(rows.columns))))
    return spark.createDataFrame(found, "dataset string, layer string, table_name string, rows bigint, column_names string")


def control_table_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the control tables twice beside an audit log and a registry that hold rows already."""
    lake = Lake.fresh(spark)
    lake.seed_control(AUDIT, table(spark, folder, "audit_log"))
    lake.seed_control(REGISTRY, table(spark, folder, "file_registry"))
    lake.setup_control_tables()
    lake.setup_control_tables()
    found = []
    for name in (AUDIT, ERRORS, REGISTRY):
        rows = lake.control(name)
        found.append((name, rows.count(), ",".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)))
    return spark.createDataFrame(found, "table_name string, rows bigint, column_types string")


def reload_redelivered(ws: Workspace) -> DataFrame:
    """Load the redelivered files of a lake again; one row for each, with the rows that bronze then shows of it."""
    result = ws.run(redelivered=True)
    counts = [rows_per_file(ws, c, ("bronze",)) for c in ws.contracts if ws.lake.layer_exists(c, "bronze")]
    return _per_file(result, counts or [spark_empty(ws.spark)], "dataset", "status", "record_count", "valid_count", "invalid_count", "silver_count").select(
        "dataset", "file_path", "status", "record_count", "valid_count", "invalid_count", "silver_count", "bronze_rows")


def spark_empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "file_path string, bronze_rows bigint")


def erase_member_rows(spark: SparkSession, folder: str, member_id: str = "M000000000") -> DataFrame:
    """Erase one member from every layer of every feed that names members, after one full load."""
    ws = workspace(spark, folder)
    ws.run()
    return erase_key(ws.lake, ws.contracts, "member_id", member_id)


def release_corrected_quarantine(spark: SparkSession, folder: str, tier: str = "PLATINUM") -> DataFrame:
    """Load the member feed, allow one more tier, and release the quarantined rows that then pass."""
    ws = workspace(spark, folder)
    result = ws.run(run_mode="ONE", dataset="member")
    contract = ws.contract("member")
    rules = [v | {"values": [*v["values"], tier]} if v["rule"] == "in" and v.get("col") == "tier" else v for v in contract.raw["validations"]]
    corrected = contract.with_changes(validations=rules)
    released = release_quarantined(ws.lake, corrected).withColumnRenamed("_source_file", "file_path")
    loaded = _per_file(result, [rows_per_file(ws, corrected, ("silver", "quarantine"))], "status").where("status = 'SUCCESS'")
    return loaded.join(released, "file_path", "left").na.fill(0, ["released_rows"]).select("file_path", "released_rows", "silver_rows", "quarantine_rows")


# Rules over what a load adds to a row: the line as it was delivered, and the time of the load.
LINEAGE_RULES = [
    {"rule": "expr", "expression": "length(_raw_line) = 81", "message": "LINE_LENGTH"},
    {"rule": "expr", "expression": "last_txn_at <= _ingest_ts", "message": "AFTER_LOAD"},
]


def account_feed_lineage_rules(spark: SparkSession, folder: str, load_time: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Load the account feed with LINEAGE_RULES besides its own, as of ``load_time``; per file, the quarantined rows that carry each."""
    ws = workspace(spark, folder)
    contract = ws.contract("account_snapshot")
    contract = contract.with_changes(validations=[*(contract.raw.get("validations") or []), *LINEAGE_RULES])
    result = ingest.run(spark, ws.landing, [contract], ws.lake, batch_time=datetime.fromisoformat(load_time))
    loaded = result.outcomes.select("file_path", "record_count", "invalid_count")
    names = {rule["message"]: f"{rule['message'].lower()}_rows" for rule in LINEAGE_RULES}
    quarantined = ws.lake.read_layer(contract, "quarantine")
    if quarantined is None:
        return loaded.withColumns({n: F.lit(0).cast("long") for n in names.values()})
    counts = quarantined.groupBy(F.col("_source_file").alias("file_path")).agg(
        *[F.count_if(F.array_contains(ERRORS_COLUMN, code)).alias(n) for code, n in names.items()])
    return loaded.join(counts, "file_path", "left").na.fill(0, list(names.values()))


def rebuild_layers_from_bronze(spark: SparkSession, folder: str, required: str = "email") -> DataFrame:
    """Load all feeds, require one more member column, and derive silver and quarantine of every feed anew from bronze."""
    ws = workspace(spark, folder)
    result = ws.run()
    member = ws.contract("member")
    columns = [c | {"nullable": False} if c["name"] == required else c for c in member.raw["schema"]]
    contracts = [c.with_changes(schema=columns) if c is member else c for c in ws.contracts]
    for c in contracts:
        rebuild_from_bronze(ws.lake, c)
    counts = [rows_per_file(ws, c) for c in contracts if ws.lake.layer_exists(c, "bronze")]
    return _per_file(result, counts, "dataset", "status").where("status = 'SUCCESS'").drop("status").select(
        "dataset", "file_path", "bronze_rows", "silver_rows", "quarantine_rows")
