"""Silver tables across files: one current row per key, or the full version history.

Plain Parquet cannot update rows in place, so a merge writes a new version
of the table (existing rows plus incoming rows, reduced to the latest per
key) into its own folder and records it in a control table; readers take
the newest recorded version.  Rerunning a merge with the same rows gives the
same table.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intake.contract import CORRUPT_COLUMN, Contract
from intake.operators.dedup import latest_per_key
from intake.plans.lake import CONTROL_SCHEMAS, Lake

BEFORE_ALL = "1700-01-01"  # older than any row of a feed
MERGES = "silver_merge_versions"
CONTROL_SCHEMAS.setdefault(MERGES, T.StructType([
    T.StructField("table_path", T.StringType()),
    T.StructField("version_path", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
]))


def current_version(lake: Lake, table_path: str) -> str | None:
    versions = lake.control(MERGES).where(F.col("table_path") == table_path)
    row = versions.orderBy(F.col("created_at").desc()).select("version_path").first()
    return row[0] if row else None


def merge_latest(lake: Lake, contract: Contract, incoming: DataFrame, *, table_path: str | None = None) -> str:
    """Upsert ``incoming`` into the one-row-per-key table: matched keys are replaced by a newer
    row (greater ``dedup_order_col``; ties to the smallest remaining columns), new keys inserted.
    Returns the folder of the new version."""
    table_path = table_path or lake.layer_path(contract, "silver") + "_current"
    cols = [c for c in contract.declared_names if c != CORRUPT_COLUMN]
    current = current_version(lake, table_path)
    rows = incoming.select(*cols)
    if current is not None:
        rows = lake.read_path(current).select(*cols).unionByName(rows)
    keys = list(contract.dedup_keys)
    rest = [c for c in cols if c not in keys and c != contract.dedup_order_col]
    merged = latest_per_key(rows, keys, contract.dedup_order_col, rest)
    version = f"{table_path}/v-{uuid.uuid4().hex}"
    lake.write(merged, version, mode="overwrite")
    lake.append_control(MERGES, lake.spark.createDataFrame(
        [(table_path, version, datetime.now(timezone.utc))], CONTROL_SCHEMAS[MERGES]))
    return version


def next_in_key(df: DataFrame, keys: list[str], order: str, out: str, *, bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``out``: the next greater ``order`` value among rows of the same key (NULL for the last).

    ``order`` values must be unique within a key; NULL comes before all others.  A key's rows are split
    into time buckets so a hot key is spread over many tasks: the next value
    is found inside the bucket, and the last row of a bucket takes the first
    value of the key's next non-empty bucket from a small per-bucket table.
    """
    before_all = F.lit(-2**62)
    bucket = F.coalesce(F.floor(F.unix_micros(F.col(order)) / F.lit(bucket_seconds * 1_000_000)), before_all)
    staged = df.withColumn("__bucket", bucket)
    firsts = staged.groupBy(*keys, "__bucket").agg(F.min(order).alias("__first"))
    bridges = firsts.select(
        *[F.col(k).alias(f"__b_{i}") for i, k in enumerate(keys)], F.col("__bucket").alias("__b_bucket"),
        F.lead("__first").over(Window.partitionBy(*keys).orderBy("__bucket")).alias("__bridge"))
    local = F.lead(order).over(Window.partitionBy(*keys, "__bucket").orderBy(order))
    # NULL keys form one group, so the join compares keys null-safely
    same = F.col("__bucket") == F.col("__b_bucket")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__b_{i}"))
    return (staged.withColumn(out, local)
            .join(bridges, same, "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("__bridge")))
            .drop("__bucket", "__b_bucket", "__bridge", *[f"__b_{i}" for i in range(len(keys))]))


def scd2_history(rows: DataFrame, contract: Contract) -> DataFrame:
    """One row per distinct version of each key with ``valid_from`` (its order value), ``valid_to``
    (the next version's) and ``is_current``.  Of versions with equal order values, the one that the dedup
    tie-break chooses holds from then on; the others were replaced at once, so their interval is
    empty.  Versions without an order value come before all dated ones, with a NULL ``valid_from``; those
    replaced at once end at BEFORE_ALL.
    """
    keys = list(contract.dedup_keys)
    order = contract.dedup_order_col
    cols = [c for c in contract.declared_names if c != CORRUPT_COLUMN]
    rest = [c for c in cols if c not in keys and c != order]
    versions = latest_per_key(rows.select(*cols), keys + [order], order, rest)
    history = next_in_key(versions, keys, order, "valid_to").select(
        *cols,
        F.col(order).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    replaced = rows.select(*cols).subtract(versions.select(*cols)).select(
        *cols,
        F.col(order).alias("valid_from"),
        F.coalesce(F.col(order), F.lit(BEFORE_ALL).cast("timestamp")).alias("valid_to"),
        F.lit(False).alias("is_current"),
    )
    return history.unionByName(replaced)
