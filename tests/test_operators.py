import random

import pytest
from pyspark.sql import functions as F

from intake.operators.dedup import latest_per_key
from intake.operators.joins import join_files
from intake.operators.sequence import running_sum


def test_running_sum_matches_brute_force_across_chunks(spark):
    rnd = random.Random(7)
    rows = []
    for f in range(3):
        n = 0
        for i in range(200):
            n += rnd.randint(1, 3)  # gaps in line numbers
            rows.append((f, n, rnd.randint(0, 5)))
    df = spark.createDataFrame(rows, "file_id long, line_no long, v long")
    got = {(r.file_id, r.line_no): (r.inc, r.exc) for r in
           running_sum(running_sum(df, key="file_id", order="line_no", value="v", out="inc", chunk_lines=16),
                       key="file_id", order="line_no", value="v", out="exc", chunk_lines=7,
                       inclusive=False).collect()}
    total: dict = {}
    for f, n, v in sorted(rows):
        before = total.get(f, 0)
        total[f] = before + v
        assert got[(f, n)] == (before + v, before)


def test_latest_per_key_against_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["k1", "k2", None, "HOT"]) if i % 3 else "HOT", rnd.choice([None, 1, 2, 3]),
             rnd.choice([None, "a", "b"]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, x string, i int")
    got = {r.k: (r.t, r.x, r.i) for r in latest_per_key(df, ["k"], "t", ["x", "i"]).collect()}

    def sort_key(r):
        # greatest t first (NULL last), then smallest x (NULL last), then smallest i
        return (r[1] is None, -(r[1] or 0), r[2] is None, r[2] or "", r[3])

    expected = {}
    for r in rows:
        if r[0] not in expected or sort_key(r) < sort_key(expected[r[0]]):
            expected[r[0]] = r
    assert got == {k: v[1:] for k, v in expected.items()}


def test_latest_per_key_plans_a_partial_limit(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("t"))
    plan = latest_per_key(df, ["k"], "t", [])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("files_rows", [3, None])
def test_join_files_gives_each_line_its_file_once(spark, files_rows):
    lines = spark.createDataFrame([(f, n, f"{f}-{n}") for f, size in ((1, 500), (2, 3), (3, 1), (4, 2)) for n in range(size)], "file_id long, line_no long, line string")
    files = spark.createDataFrame([(1, 500, "a"), (2, 3, "b"), (3, 1, "c")], "file_id long, line_count long, path string")
    got = join_files(lines, files, files_rows=files_rows, task_lines=50)
    assert got.columns == ["file_id", "line_no", "line", "path"]
    assert sorted(map(tuple, got.collect())) == sorted((f, n, f"{f}-{n}", p) for f, size, p in ((1, 500, "a"), (2, 3, "b"), (3, 1, "c")) for n in range(size))


def test_join_files_deals_out_a_large_file(spark):
    """More files than can be sent to all tasks: no task gets all lines of the largest."""
    lines = spark.range(4000).select(F.lit(1).cast("long").alias("file_id"), F.col("id").alias("line_no"))
    files = spark.createDataFrame([(1, 4000, "a")], "file_id long, line_count long, path string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put these few rows into one task again
    try:
        joined = join_files(lines, files.hint("merge"), files_rows=10**9, task_lines=100)
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(per_task) == 4000
    assert max(per_task) < 2000
