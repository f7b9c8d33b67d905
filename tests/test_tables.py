"""Jobs over the shared table folders: SQL cross-checks and load invariants."""
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from intake.jobs import  rule_reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def _duck(folder, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("audit_log", "file_registry", "landing_files", "feed_lines", "feed_contracts"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.sql(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def test_results_do_not_depend_on_partitioning(spark, folder):
    base = sorted(tuple(r) for r in rule_reports.per_file_counts(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in rule_reports.per_file_counts(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
    assert F is not None


def test_distinct_key_estimates_are_within_ten_percent(spark, folder):
    from intake.functions.rules import is_valid
    from intake.jobs import scans
    from intake.jobs.common import current_contracts

    approx = {r.file_path: r.approx_keys for r in scans.approx_distinct_keys_per_file(spark, folder).collect()}
    for c in current_contracts(spark, folder):
        if c.dataset not in scans.DEDUP_DATASETS:
            continue
        rows = scans.checked_rows(spark, folder, c, keep_parse_errors=True).where(is_valid())
        exact = rows.groupBy("_source_file").agg(F.count_distinct(F.struct(*c.dedup_keys)).alias("n")).collect()
        for r in exact:
            assert abs(approx[r._source_file] - r.n) <= 0.1 * r.n
