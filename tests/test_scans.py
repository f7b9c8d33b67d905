"""Scans of listed files: how the lines reach the parser."""
from __future__ import annotations

import re

import pytest
from helpers import contract, job_folder

from intake.jobs import rule_reports, scans
from intake.operators.joins import join_files

FEEDS = {
    "failfast": ({"mode": "FAILFAST"}, ["id,age,tier,seen_at", "1,20,A,"]),
    "documents": ({"file_format": "json", "multiline": True}, ['[{"id": "1",', '  "age": 20, "tier": "A"}]']),
}
REPORTS = {
    "error_reason_collection": rule_reports,
    "sql_expression_rule": rule_reports,
    "range_rule": rule_reports,
    "regex_rule": rule_reports,
    "required_columns_check": rule_reports,
    "latest_row_per_composite_key": scans,
}

SPREAD = ["error_reason_collection", "sql_expression_rule", "range_rule", "regex_rule", "required_columns_check", "latest_row_per_composite_key"]


@pytest.fixture()
def no_small_tables(spark):
    """Spark takes no table for small by itself."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def shuffled_text(rows, capsys) -> list[str]:
    """The columns of each shuffle in the plan of ``rows`` that carries lines or parsed values."""
    rows.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled
    return [columns for columns in shuffled if re.search(r"\b(line|tier)#", columns)]


@pytest.mark.parametrize("feed", FEEDS)
def test_lines_are_not_shuffled_by_file(spark, lake_base, capsys, no_small_tables, feed):
    """One file may hold a large part of all lines, which no task should get."""
    changes, lines = FEEDS[feed]
    people = contract(**changes)
    folder = job_folder(spark, f"{lake_base}/tables", {"landing/people/a": lines}, [people])
    rows = scans.checked_rows(spark, folder, people)
    assert [r.age for r in rows.collect()] == [20]
    assert shuffled_text(rows, capsys) == []


@pytest.mark.parametrize("report", REPORTS)
def test_reports_do_not_shuffle_lines_by_file(spark, lake_base, capsys, no_small_tables, monkeypatch, report):
    rules = [{"rule": "range", "col": "age", "max": 10}, {"rule": "regex", "col": "tier", "pattern": "B"}, {"rule": "expr", "expression": "age < 10", "code": "OLD"}]
    feed = contract(dataset="sensor_batch", mode="FAILFAST", validations=rules)
    folder = job_folder(spark, f"{lake_base}/tables", {"landing/people/a": ["id,age,tier,seen_at", "1,20,A,", "2,5,B,"]}, [feed])
    read, checked_rows = [], scans.checked_rows
    monkeypatch.setattr(REPORTS[report], "checked_rows", lambda *a, **k: read.append(checked_rows(*a, **k)) or read[-1])
    assert getattr(REPORTS[report], report)(spark, folder).count() == 1
    assert [shuffled_text(rows, capsys) for rows in read] == [[]]


@pytest.mark.parametrize("report", SPREAD)
def test_reports_deal_out_large_files_among_very_many(spark, lake_base, capsys, no_small_tables, monkeypatch, report):
    """Where the files are too many to be sent to all tasks, lines are shuffled, but a large file goes to several tasks."""
    monkeypatch.setitem(join_files.__kwdefaults__, "limit", 0)
    rules = [{"rule": "range", "col": "age", "max": 10}, {"rule": "regex", "col": "tier", "pattern": "B"}, {"rule": "expr", "expression": "age < 10", "code": "OLD"}]
    feed = contract(dataset="sensor_batch", mode="FAILFAST", validations=rules)
    folder = job_folder(spark, f"{lake_base}/tables", {"landing/people/a": ["id,age,tier,seen_at", "1,20,A,", "2,5,B,"]}, [feed])
    read, checked_rows = [], scans.checked_rows
    monkeypatch.setattr(REPORTS[report], "checked_rows", lambda *a, **k: read.append(checked_rows(*a, **k)) or read[-1])
    assert getattr(REPORTS[report], report)(spark, folder).count() == 1
    shuffles = [columns for rows in read for columns in shuffled_text(rows, capsys)]
    assert shuffles and all("_part#" in columns for columns in shuffles)
