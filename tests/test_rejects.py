"""Rejected records and rules over lineage columns, on feeds made up for the tests."""

from intake.jobs.rejects import return_rejected_lines
from intake.jobs.upkeep import account_feed_lineage_rules
from helpers import contract, job_folder

HEAD = "id,age,tier,seen_at"


def feed(name, **more):
    target = {"catalog": "lake", "schema": "raw", "bronze_table": f"{name}_b", "silver_table": f"{name}_s", "quarantine_table": f"{name}_q"}
    return contract(dataset=name, landing_path=f"landing/{name}/", target=target, **more)


def rejected(spark, folder):
    return sorted((r.file_path.removeprefix("landing/"), r.line_no, r.record, r.codes) for r in return_rejected_lines(spark, folder).collect())


def test_rejected_lines_come_back_as_delivered(spark, lake_base):
    files = {
        "landing/lenient/a b%20.csv": [HEAD, 'p1,200,"C",\r', "p2,5,A,", "p3,5,A,,,,"],
        "landing/dropped/a.csv": [HEAD, "p1,5,A,,,,", "p1,5,A,", "p2,-1,A,"],
        "landing/strict/a.csv": [HEAD, "p1,500,A,", "p2,5,A,,,,"],
        "landing/strict/b.csv": [HEAD, "p1,500,A,"],
        "landing/quoted/a.csv": [HEAD, '"p', '1",500,A,', "p2,5,A,", ",5,A,"],
        "landing/events/a.json": ['{"id": "a"}', '{"id": ', '{"age": 3}'],
        "landing/lenient/loaded.csv": [HEAD, "p1,200,C,"],
    }
    contracts = [feed("lenient"), feed("dropped", mode="DROPMALFORMED"), feed("strict", mode="FAILFAST"), feed("quoted", multiline=True),
                 feed("events", file_format="json", capture_corrupt=True)]
    folder = job_folder(spark, lake_base, files, contracts, processed=[("lenient", "landing/lenient/loaded.csv")])
    assert rejected(spark, folder) == [
        ("dropped/a.csv", 2, "p1,5,A,,,,", ["MALFORMED"]),
        ("dropped/a.csv", 4, "p2,-1,A,", ["age:RANGE"]),
        ("events/a.json", 2, '{"id": ', ["_corrupt_record:PARSE_ERROR"]),
        ("events/a.json", 3, '{"age": 3}', ["id:NOT_NULL"]),
        ("lenient/a b%20.csv", 2, 'p1,200,"C",', ["age:RANGE", "tier:IN_SET"]),
        ("quoted/a.csv", 2, '"p\n1",500,A,', ["age:RANGE"]),
        ("quoted/a.csv", 5, ",5,A,", ["id:NOT_NULL"]),
        ("strict/a.csv", 3, "p2,5,A,,,,", ["MALFORMED"]),
        ("strict/b.csv", 2, "p1,500,A,", ["age:RANGE"]),
    ]


def test_nothing_rejected(spark, lake_base):
    assert rejected(spark, job_folder(spark, lake_base, {"landing/people/a.csv": [HEAD, "p1,5,A,"]}, [contract()])) == []


def test_rules_see_the_delivered_line_and_the_load_time(spark, lake_base):
    layout = [{"name": "account_no", "start": 1, "length": 10},
              {"name": "last_txn_at", "start": 11, "length": 14, "type": "timestamp", "format": "yyyyMMddHHmmss"}]
    accounts = feed("account_snapshot", file_format="fixed", fixed_layout=layout, validations=[], ingestion={})
    at = lambda text, width=81, end="": f"{'A1':<10}{text:<14}".ljust(width) + end
    lines = [at("20260401000000"), at("20260401000001"), at("", end="\r"), at("20260401000001", 80), "", at("20250101000000", 82)]
    folder = job_folder(spark, lake_base, {"landing/account_snapshot/a.dat": lines}, [accounts])
    assert [tuple(r) for r in account_feed_lineage_rules(spark, folder).collect()] == [("landing/account_snapshot/a.dat", 6, 4, 3, 2)]
