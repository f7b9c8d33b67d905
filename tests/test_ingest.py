import os
from pyspark.sql import functions as F

from intake.plans import ingest
from intake.plans.lake import ARCHIVE, AUDIT, ERRORS, Lake, LoadInterrupted
from helpers import contract, landing

PEOPLE = {
    "landing/people/a.csv": [
        "id,age,tier,seen_at",
        "p1,30,A,2026-01-01 10:00:00",
        "p1,31,A,2026-01-02 10:00:00",   # newer row for the same key wins
        "p2,130,B,2026-01-01",           # age out of range
        ",5,A,2026-01-01",               # missing id
        "p3,x,C,tbd",                    # PERMISSIVE: bad values become NULL, tier fails
        "p4,4,A,",                       # NULL order value
        "p4,4,B,",                       # tie on NULL order: smallest tier wins
    ],
    "landing/people/header_only.csv": ["id,age,tier,seen_at"],
    "landing/people/b.csv": ["id,age,tier,seen_at", "p1,40,B,2026-02-01"],
    "landing/people/_skip.csv": ["id,age,tier,seen_at", "p9,1,A,2026-01-01"],
}


def _run(spark, lake, lz, c, **kw):
    return {r.file_path: r for r in ingest.run(spark, lz, [c], lake, **kw).result().collect()}


def test_batch_counts_layers_and_control_rows(spark, lake_base):
    lz, c = landing(spark, PEOPLE), contract()
    lake = Lake.fresh(spark, lake_base)
    got = _run(spark, lake, lz, c)
    a = got["landing/people/a.csv"]
    assert (a.status, a.record_count, a.valid_count, a.invalid_count, a.silver_count) == ("SUCCESS", 7, 4, 3, 2)
    assert got["landing/people/header_only.csv"].record_count == 0
    assert "landing/people/_skip.csv" not in got
    silver = {(r._source_file, r.id): r for r in lake.read_layer(c, "silver").collect()}
    assert silver[("landing/people/a.csv", "p1")].age == 31
    assert silver[("landing/people/a.csv", "p4")].tier == "A"
    bronze = lake.read_layer(c, "bronze")
    quarantine = lake.read_layer(c, "quarantine")
    assert bronze.count() == 8 and quarantine.count() == 3
    assert bronze.columns == ["id", "age", "tier", "seen_at", "_source_file", "_ingest_ts", "_run_id"]
    assert bronze.select("_ingest_ts").distinct().count() == 1
    reasons = sorted(r._errors for r in quarantine.collect())
    assert reasons == [["age:RANGE"], ["id:NOT_NULL"], ["tier:IN_SET"]]
    assert lake.control(AUDIT).count() == 3
    events = lake.registry().groupBy("status").count().collect()
    assert {r.status: r["count"] for r in events} == {"DISCOVERED": 3, "PROCESSED": 3}
    names = sorted(r.archive_name.split(".")[0] for r in lake.control(ARCHIVE).collect())
    assert names == ["a", "b", "header_only"]


def test_rerun_skips_everything(spark, lake_base):
    lz, c = landing(spark, PEOPLE), contract()
    lake = Lake.fresh(spark, lake_base)
    _run(spark, lake, lz, c, archive=False)
    before = lake.read_layer(c, "bronze").count()
    assert _run(spark, lake, lz, c, archive=False) == {}
    assert lake.read_layer(c, "bronze").count() == before


def test_failfast_file_fails_alone(spark, lake_base):
    c = contract(mode="FAILFAST")
    lz = landing(spark, {"landing/people/good.csv": ["h", "p1,1,A,2026-01-01"],
                         "landing/people/bad.csv": ["h", "p2,1,A,2026-01-01", "p3,yes,A,2026-01-01"]})
    lake = Lake.fresh(spark, lake_base)
    got = _run(spark, lake, lz, c)
    assert got["landing/people/good.csv"].status == "SUCCESS"
    bad = got["landing/people/bad.csv"]
    assert (bad.status, bad.record_count) == ("FAILED", 0) and bad.message
    assert lake.read_layer(c, "bronze").count() == 1
    assert lake.control(ERRORS).select("error_type").collect()[0][0] == "INGESTION_FAILURE"
    # FAILED does not block a retry
    again = _run(spark, lake, lz, c)
    assert list(again) == ["landing/people/bad.csv"]


def test_resume_after_any_write_equals_one_clean_load(spark, lake_base):
    lz, c = landing(spark, PEOPLE), contract()
    clean = Lake.fresh(spark, lake_base)
    _run(spark, clean, lz, c)
    expected = [clean.read_layer(c, layer).count() for layer in ("bronze", "silver", "quarantine")]
    for budget in (1, 2, 3, 4, 5, 7):
        lake = Lake.fresh(spark, lake_base, write_budget=budget)
        try:
            _run(spark, lake, lz, c)
        except LoadInterrupted:
            pass
        lake.write_budget = None
        _run(spark, lake, lz, c)
        got = [lake.read_layer(c, layer).count() for layer in ("bronze", "silver", "quarantine")]
        assert got == expected, budget
        final = lake.registry().where(F.col("status") != "DISCOVERED").groupBy("file_path").count()
        assert all(r["count"] == 1 for r in final.collect())


def test_run_mode_one_rejects_blank_and_unknown(spark, lake_base):
    import pytest
    from intake.contract import ContractError
    lake = Lake.fresh(spark, lake_base)
    for name in ("", "  ", "People", "nope"):
        with pytest.raises(ContractError):
            ingest.run(spark, landing(spark, PEOPLE), [contract()], lake, run_mode="ONE", dataset=name)
    assert lake.read_path(lake.control_path("ingestion_file_registry")) is None


def test_unusable_contract_fails_only_its_own_files(spark, lake_base):
    good = contract()
    bad = contract(dataset="cards", landing_path="landing/cards/", validations=[{"rule": "expr", "expression": "no_column > 1"}],
                   target={**good.raw["target"], "bronze_table": "b", "silver_table": "s", "quarantine_table": "q"})
    lz = landing(spark, PEOPLE | {"landing/cards/a.csv": ["id,age,tier,seen_at", "p1,1,A,2026-01-01"]})
    lake = Lake.fresh(spark, lake_base)
    got = {r.file_path: r for r in ingest.run(spark, lz, [good, bad], lake, parallel_datasets=1).result().collect()}
    assert got["landing/cards/a.csv"].status == "FAILED" and "no_column" in got["landing/cards/a.csv"].message
    alone = _run(spark, Lake.fresh(spark, lake_base), lz, good)
    assert {p: r.record_count for p, r in got.items() if r.dataset == "people"} == {p: r.record_count for p, r in alone.items()}
    assert os.listdir(f"{lake.root}/_pending") == []  # the lines staged for the batch are gone


def test_reason_counts_are_those_of_the_quarantined_rows(spark, lake_base):
    lake, c = Lake.fresh(spark, lake_base), contract()
    lines = ["id,age,tier,seen_at", "p1,1,A,2026-01-01", "p2,200,C,2026-01-01", ",1,C,2026-01-01"]
    for n in (1, 2):
        _run(spark, lake, landing(spark, {f"landing/people/{n}.csv": lines}, start_id=n), c)
        assert {r.code: r.rows for r in lake.reason_counts().collect()} == {"age:RANGE": n, "tier:IN_SET": 2 * n, "id:NOT_NULL": n}


def test_rules_may_use_load_time_and_raw_line(spark, lake_base):
    rules = [{"rule": "expr", "expression": "seen_at <= _ingest_ts", "message": "FUTURE"}]
    lines = ["id,age,tier,seen_at", "p1,1,A,2026-01-01", "p2,2,A,2999-01-01"]
    lake = Lake.fresh(spark, lake_base)
    got = _run(spark, lake, landing(spark, {"landing/people/a.csv": lines}), contract(validations=rules))
    assert (got["landing/people/a.csv"].valid_count, got["landing/people/a.csv"].invalid_count) == (1, 1)

    fixed = contract(dataset="cards", file_format="fixed", landing_path="landing/cards/",
                     fixed_layout=[{"name": "id", "type": "string", "start": 1, "length": 2},
                                   {"name": "seen_at", "type": "string", "start": 3, "length": 2}],
                     validations=[{"rule": "expr", "expression": "length(_raw_line) = 4", "message": "LENGTH"}])
    got = _run(spark, Lake.fresh(spark, lake_base), landing(spark, {"landing/cards/a.txt": ["p101", "p2"]}, start_id=9), fixed)
    assert (got["landing/cards/a.txt"].valid_count, got["landing/cards/a.txt"].invalid_count) == (1, 1)
