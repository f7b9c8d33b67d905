"""Rule reports: how each contract rule treats the rows of every listed file.

Rows are those a load would read from every listed file of the dataset under
its current contract (registry ignored).  Files of a failing FAILFAST read
and lines dropped as malformed count nowhere, and rows with a parse error
are left out, since their other fields are not reliable.  Each report is one
aggregation per dataset: conditional counts in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.contract import Contract
from intake.functions.rules import rule_failure
from intake.jobs.common import contract_for, current_contracts, per_dataset
from intake.jobs.scans import checked_rows, counted_files, listed_rows
from intake.sources.landing import LandingZone


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts(spark: SparkSession, folder: str, contract: Contract, named: list[tuple[dict, Column]]) -> list[dict]:
    """Evaluate several conditional counts in one pass; returns one dict per (labels, count)."""
    if not named:
        return []
    rows = checked_rows(spark, folder, contract)
    agg = rows.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(named)]).collect()[0]
    return [dict(labels, n=agg[f"c{i}"], failed_rows=agg[f"c{i}"]) for i, (labels, _) in enumerate(named)]


def _rule_counts(spark: SparkSession, folder: str, kind: str, schema: str, label) -> DataFrame:
    def one(c):
        return _counts(spark, folder, c, [(label(c, r), rule_failure(r, c)) for r in c.validations if r.rule == kind])

    records = [rec for recs in per_dataset(current_contracts(spark, folder), one) for rec in recs]
    cols = [f.split()[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(r[k] for k in cols) for r in records], schema)


def allowed_values_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per 'in' rule: rows whose value is not NULL and not exactly one of the listed values."""
    return _rule_counts(spark, folder, "in", "dataset string, column_name string, failed_rows bigint",
                        lambda c, r: {"dataset": c.dataset, "column_name": r.col})


def regex_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per regex rule: rows whose non-NULL value the pattern does not find (unanchored search)."""
    return _rule_counts(spark, folder, "regex",
                        "dataset string, column_name string, pattern string, failed_rows bigint",
                        lambda c, r: {"dataset": c.dataset, "column_name": r.col, "pattern": r.pattern})


def range_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per range rule: rows outside the inclusive bounds; NULL never fails."""
    return _rule_counts(spark, folder, "range", "dataset string, column_name string, failed_rows bigint",
                        lambda c, r: {"dataset": c.dataset, "column_name": r.col})


def sql_expression_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per expr rule: rows where the expression is FALSE (NULL passes), under the rule's code."""
    return _rule_counts(spark, folder, "expr", "dataset string, code string, failed_rows bigint",
                        lambda c, r: {"dataset": c.dataset, "code": r.code})


def null_guard_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per guarded rule (when_not_null with col): rows the guard skipped and rows that still failed."""
    def one(c):
        named = []
        for i, r in enumerate(c.validations, start=1):
            if r.when_not_null and r.col:
                labels = {"dataset": c.dataset, "rule_no": i, "column_name": r.col}
                named.append(({**labels, "what": "skipped"}, F.col(r.col).isNull()))
                named.append(({**labels, "what": "failed"}, rule_failure(r, c)))
        return _counts(spark, folder, c, named)

    by_rule: dict[tuple, dict] = {}
    for recs in per_dataset(current_contracts(spark, folder), one):
        for rec in recs:
            key = (rec["dataset"], rec["rule_no"], rec["column_name"])
            by_rule.setdefault(key, {})[rec["what"]] = rec["n"]
    records = [(ds, no, col, v["skipped"], v["failed"]) for (ds, no, col), v in by_rule.items()]
    return spark.createDataFrame(
        records, "dataset string, rule_no int, column_name string, skipped_rows bigint, failed_rows bigint"
    )


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per required column (nullable false): parsed rows where it is NULL; zeros included."""
    def one(c):
        return _counts(spark, folder, c, [({"dataset": c.dataset, "column_name": col.name}, F.col(col.name).isNull())
                                          for col in c.columns if not col.nullable])

    records = [(r["dataset"], r["column_name"], r["n"])
               for recs in per_dataset(current_contracts(spark, folder), one) for r in recs]
    return spark.createDataFrame(records, "dataset string, column_name string, null_rows bigint")


def error_reason_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: the exact ordered reason lists of invalid rows, with how many rows carry each."""
    parts = []
    for c in current_contracts(spark, folder):
        rows = checked_rows(spark, folder, c).where(F.size("_errors") > 0)
        parts.append(rows.groupBy(F.array_join("_errors", ",").alias("reasons")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(c.dataset).alias("dataset"), "reasons", "rows"))
    return _union(parts)


def not_null_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per app event file: rows without a parse error whose event_id is NULL (JSON null or absent)."""
    c = contract_for(spark, folder, "app_event")
    rows = checked_rows(spark, folder, c)
    per_file = rows.groupBy("file_id").agg(F.count_if(F.col("event_id").isNull()).alias("n"))
    listed = LandingZone.from_folder(spark, folder).listed([c])
    return listed.join(per_file, "file_id", "left").select(
        "file_path", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("null_event_id_rows"))


def parse_error_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per app event file: non-blank lines, and lines flagged through the corrupt-record column."""
    c = contract_for(spark, folder, "app_event")
    rows = listed_rows(spark, folder, c)
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_corrupt_record").isNotNull()).alias("bad"))
    listed = LandingZone.from_folder(spark, folder).listed([c])
    zero = F.lit(0).cast("long")
    return listed.join(per_file, "file_id", "left").select(
        "file_path", F.coalesce(F.col("rows"), zero).alias("rows"),
        F.coalesce(F.col("bad"), zero).alias("parse_error_rows"))


def per_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed file of every feed: rows read, valid and quarantined, before any dedup; files whose read fails are left out."""
    return counted_files(spark, folder).where(~F.col("fails")).select(
        "dataset", "file_path", F.col("rows").alias("record_count"), (F.col("rows") - F.col("invalid")).alias("valid_count"),
        F.col("invalid").alias("invalid_count"))


def type_conversion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column of the member and account feeds: non-empty raw values, and those that
    did not convert and became NULL, over every row of every listed file."""
    records = []
    for dataset in ("member", "account_snapshot"):
        c = contract_for(spark, folder, dataset)
        rows = listed_rows(spark, folder, c, mode="PERMISSIVE", keep_raw=True)
        typed = [col for col in c.data_columns if col.type.strip().lower() != "string"]
        exprs = []
        for col in typed:
            raw = F.col(f"`raw:{col.name}`")
            nonempty = raw.isNotNull() & (raw != "")
            exprs += [F.count_if(nonempty).alias(f"n_{col.name}"),
                      F.count_if(nonempty & F.col(col.name).isNull()).alias(f"f_{col.name}")]
        agg = rows.agg(*exprs).collect()[0]
        records += [(dataset, col.name, agg[f"n_{col.name}"], agg[f"f_{col.name}"]) for col in typed]
    return spark.createDataFrame(
        records, "dataset string, column_name string, nonempty_values bigint, failed_values bigint")


def _slice_parse(spark: SparkSession, folder: str, column: str, out: str) -> DataFrame:
    c = contract_for(spark, folder, "account_snapshot")
    rows = listed_rows(spark, folder, c, keep_raw=True)
    return rows.groupBy(F.col(f"`raw:{column}`").alias(f"{column}_text")).agg(
        F.first(column).alias(out), F.count(F.lit(1)).alias("lines"))


def fixed_width_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct opened_on slice of the account feed and the date it parses to (yyyyMMdd)."""
    return _slice_parse(spark, folder, "opened_on", "opened_on")


def fixed_width_timestamp_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct last_txn_at slice of the account feed and the UTC timestamp it parses to."""
    return _slice_parse(spark, folder, "last_txn_at", "last_txn_at")
