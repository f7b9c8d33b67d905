"""Do the loaded feeds fit together?  References from one feed to the rows of another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.jobs.common import Workspace, workspace
from intake.operators.orphans import orphan_counts

# dataset: (its referring column, the dataset referred to, the column there)
REFERENCES = {
    "shipment": ("member_id", "member", "member_id"),
    "support_ticket": ("member_id", "member", "member_id"),
    "ledger_entry": ("account_no", "account_snapshot", "account_no"),
}


def _silver(ws: Workspace, dataset: str, column: str, refers_to: str) -> DataFrame:
    rows = ws.lake.read_layer(ws.contract(dataset), "silver")
    if rows is None:
        return ws.spark.createDataFrame([], "file_path string, refers_to string, key string")
    return rows.select(F.col("_source_file").alias("file_path"), F.lit(refers_to).alias("refers_to"), F.col(column).alias("key"))


def cross_feed_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """After one full load: per loaded file, the silver rows whose member or account is in no loaded file."""
    ws = workspace(spark, folder)
    outcomes = ws.run().outcomes
    present = {c.dataset for c in ws.contracts if not c.problem}
    links = {d: link for d, link in REFERENCES.items() if {d, link[1]} <= present}
    references, keys = None, None
    for dataset, (column, other, _) in links.items():
        part = _silver(ws, dataset, column, other)
        references = part if references is None else references.unionByName(part)
    for other, column in {(other, column) for _, other, column in links.values()}:
        part = _silver(ws, other, column, other)
        keys = part if keys is None else keys.unionByName(part)
    counts = orphan_counts(references, keys, ["file_path"], ["refers_to", "key"]).withColumnRenamed("rows", "silver_rows")
    loaded = outcomes.where((F.col("status") == "SUCCESS") & F.col("dataset").isin(*links)).select("dataset", "file_path")
    return loaded.join(counts, "file_path", "left").na.fill(0, ["silver_rows", "null_rows", "orphan_rows"]).select(
        "dataset", "file_path", "silver_rows", "null_rows", "orphan_rows")
