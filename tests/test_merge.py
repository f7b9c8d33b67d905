from datetime import datetime

from intake.plans.lake import CONTROL_SCHEMAS, Lake
from intake.plans.merge import merge_latest, scd2_history
from helpers import contract

SCHEMA = "id string, age int, tier string, seen_at timestamp"
ROWS = [
    ("a", 1, "A", datetime(2026, 1, 1)), ("a", 2, "B", datetime(2026, 1, 3)), ("a", 3, "A", None),
    ("b", 1, "B", datetime(2026, 1, 2)), ("b", 0, "A", datetime(2026, 1, 2)),   # tie: smallest age wins
    (" a", 9, "A", datetime(2026, 1, 9)),                                        # keys compare exactly
]


def test_merge_in_batches_equals_one_merge_and_is_idempotent(spark, lake_base):
    c = contract()
    once = Lake.fresh(spark, lake_base)
    path = merge_latest(once, c, spark.createDataFrame(ROWS, SCHEMA))
    expected = sorted(tuple(r) for r in once.read_path(path).collect())
    assert expected == [(" a", 9, "A", datetime(2026, 1, 9)), ("a", 2, "B", datetime(2026, 1, 3)),
                        ("b", 0, "A", datetime(2026, 1, 2))]
    twice = Lake.fresh(spark, lake_base)
    merge_latest(twice, c, spark.createDataFrame(ROWS[3:], SCHEMA))
    path = merge_latest(twice, c, spark.createDataFrame(ROWS[:3], SCHEMA))
    assert sorted(tuple(r) for r in twice.read_path(path).collect()) == expected
    again = merge_latest(twice, c, spark.createDataFrame(ROWS, SCHEMA))
    assert sorted(tuple(r) for r in twice.read_path(again).collect()) == expected


def test_history_intervals(spark):
    c = contract()
    rows = ROWS + [ROWS[0], ("a", 4, "A", None)]  # a repeated row is no new version
    found = scd2_history(spark.createDataFrame(rows, SCHEMA), c).collect()
    hist = {(r.id, r.valid_from, r.age): (r.valid_to, r.is_current) for r in found}
    assert hist[("a", datetime(2026, 1, 1), 1)] == (datetime(2026, 1, 3), False)
    assert hist[("a", datetime(2026, 1, 3), 2)] == (None, True)
    assert hist[("b", datetime(2026, 1, 2), 0)] == (None, True)
    assert hist[("b", datetime(2026, 1, 2), 1)] == (datetime(2026, 1, 2), False)  # replaced at once
    assert hist[("a", None, 3)] == (datetime(2026, 1, 1), False)  # undated: before all others
    assert hist[("a", None, 4)] == (datetime(1700, 1, 1), False)
    assert len(hist) == len(found) == 7


def test_control_tables_setup_is_repeatable(spark, lake_base):
    lake = Lake.fresh(spark, lake_base)
    lake.setup_control_tables()
    lake.setup_control_tables()
    for name, schema in CONTROL_SCHEMAS.items():
        df = lake.control(name)
        assert df.count() == 0 and [f.name for f in df.schema.fields] == schema.fieldNames()


def test_next_in_key_against_brute_force(spark):
    import random
    from datetime import timedelta

    from intake.plans.merge import next_in_key

    rnd = random.Random(5)
    base = datetime(2026, 1, 1)
    rows = {}
    for _ in range(400):
        k = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        rows[(k, base + timedelta(hours=rnd.randint(0, 24 * 20), seconds=rnd.randint(0, 59)))] = None
    df = spark.createDataFrame(list(rows), "k string, t timestamp")
    got = {(r.k, r.t): r.nxt for r in next_in_key(df, ["k"], "t", "nxt", bucket_seconds=3600).collect()}
    for (k, t) in rows:
        later = [t2 for (k2, t2) in rows if k2 == k and t2 > t]
        assert got[(k, t)] == (min(later) if later else None)
