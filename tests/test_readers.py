import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from intake.sources.readers import read_feed
from helpers import contract, landing


def _read(spark, c, files, mode=None, **kw):
    lz = landing(spark, files)
    lines = lz.lines.join(lz.files.select("file_id", F.col("file_path").alias("_source_file")), "file_id")
    lines = lines.join(lz.line_stats().select("file_id", "first_line_no"), "file_id")
    return read_feed(c, lines, ["_source_file"], mode=mode, **kw).orderBy("file_id", "line_no").collect()


def test_delimited_binds_by_position_and_flags_malformed(spark):
    c = contract()
    rows = _read(spark, c, {"landing/people/a.csv": [
        "id,age,tier,seen_at",          # header, skipped unchecked
        "p1,30,A,2026-01-01 10:00:00\r",  # CRLF line end
        "",                             # blank line: no row
        'p2,"4,0",B,2026-01-02',        # quoted comma: not an int
        "p3,,A",                        # too few fields
        "p4,5,A,2026-01-03,extra",      # too many fields
        'p"5,7,"q\\"uote",tbd',         # escaped quote, unconvertible time
    ]})
    assert [r.id for r in rows] == ["p1", "p2", "p3", "p4", 'p"5']
    assert rows[0].seen_at == datetime(2026, 1, 1, 10) and rows[0].age == 30
    assert [r._malformed for r in rows] == [False, True, True, True, True]
    assert rows[1].age is None and rows[2].seen_at is None and rows[3].tier == "A"
    assert rows[4].tier == 'q"uote'


def test_dropmalformed_removes_bad_lines(spark):
    c = contract(header=False, mode="DROPMALFORMED")
    rows = _read(spark, c, {"landing/people/a.csv": ["p1,1,A,2026-01-01", "p2,x,A,2026-01-01", "p3,3"]})
    assert [r.id for r in rows] == ["p1"]


def test_multiline_records_span_lines(spark):
    c = contract(delimiter=";", multiline=True, schema=[
        {"name": "id", "type": "bigint"}, {"name": "body", "type": "string"}, {"name": "closed", "type": "boolean"}],
        validations=[], ingestion={})
    rows = _read(spark, c, {"landing/people/t.csv": [
        "id;body;closed",
        '1;"first line',
        "",
        'third; with \\"quote\\"";true',
        "",
        '2;plain;FALSE',
        '3;"one ""line"" only";no',
    ]})
    assert [r.id for r in rows] == [1, 2, 3]
    assert rows[0].body == 'first line\n\nthird; with "quote"' and rows[0].closed is True
    assert rows[1].closed is False
    assert rows[2].closed is None and rows[2]._malformed


def test_json_lines_flags_parse_errors(spark):
    c = contract(file_format="json", schema=[
        {"name": "id", "type": "string"}, {"name": "amount", "type": "double"},
        {"name": "at", "type": "timestamp"}, {"name": "payload", "type": "string"},
        {"name": "_corrupt_record", "type": "string"}], validations=[], ingestion={})
    rows = _read(spark, c, {"landing/people/e.jsonl": [
        '{"id": "a", "amount": 1.5, "at": "2026-01-01T00:00:00Z", "payload": {"k": [1, 2]}, "extra": 1}',
        '{"id": "b", "amount": "2.5"}',
        '{"id": "c", "at": "tbd"}',
        '{"id": "d", "amount": null',
        "   ",
        '{"amount": 3}\r',
    ]})
    assert len(rows) == 5
    assert rows[0].payload == '{"k":[1,2]}' and rows[0]._corrupt_record is None
    assert [r._corrupt_record is not None for r in rows] == [False, True, True, True, False]
    assert rows[4].id is None and rows[4].amount == 3.0


def test_multiline_json_documents(spark):
    c = contract(file_format="json", multiline=True, schema=[
        {"name": "id", "type": "string"}, {"name": "v", "type": "double"}], validations=[], ingestion={})
    rows = _read(spark, c, {
        "landing/people/a.json": ["[", '  {"id": "x", "v": 1},', '  {"id": "y"}', "]"],
        "landing/people/b.json": ['{"id": "z",', ' "v": 2.5}'],
        "landing/people/c.json": ['[{"id": "broken",'],
    })
    assert [(r.id, r.v) for r in rows] == [("x", 1.0), ("y", None), ("z", 2.5), (None, None)]


def test_fixed_width_slices_characters(spark):
    c = contract(file_format="fixed", fixed_layout=[
        {"name": "code", "start": 1, "length": 3, "type": "string", "trim": True, "nullable": False},
        {"name": "n", "start": 4, "length": 5, "type": "int", "trim": True},
        {"name": "name", "start": 9, "length": 4, "type": "string"},
        {"name": "d", "start": 13, "length": 8, "type": "date", "format": "yyyyMMdd", "trim": True},
    ], validations=[], ingestion={})
    rows = _read(spark, c, {"landing/people/f.dat": ["ab  12.7éè  20240229\r", "", "xyz"]})
    assert rows[0]._raw_line == "ab  12.7éè  20240229"
    assert (rows[0].code, rows[0].n, rows[0].name, str(rows[0].d)) == ("ab", 12, "éè  ", "2024-02-29")
    assert (rows[1].code, rows[1].n, rows[1].name) == ("", None, "")
    assert rows[2].code == "xyz" and rows[2].name == ""


def test_quoted_fields_across_lines_match_a_whole_file_reader(spark):
    """Random texts give the records that Spark's multi-line CSV reader finds, in chunks of three lines too."""
    import os
    import random
    import tempfile

    from intake.operators.sequence import group_starts
    from intake.sources.readers import open_field_patterns

    rng = random.Random(5)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files, expected = {}, {}
    for n in range(60):
        # made-up lines with stray and doubled quotes, and escaped ones within a field
        lines = ["".join(rng.choices(['"', ";", "a", "b c", ';"x\\"y', '";"', '5"'], k=rng.randint(1, 6))) for _ in range(8)]
        files[f"landing/people/{n}.csv"] = lines
        with open(os.path.join(root, f"{n}.csv"), "w") as out:
            out.write("\n".join(lines) + "\n")
    read = spark.read.csv(root, schema=", ".join(f"c{k} string" for k in range(60)), sep=";", multiLine=True, escape="\\")
    for name, count in read.groupBy(F.regexp_extract("_metadata.file_path", "([^/]*)$", 1)).count().collect():
        expected[f"landing/people/{name}"] = count
    zone = landing(spark, files)
    outside, inside = open_field_patterns(";")
    marked = zone.lines.select("file_id", "line_no", F.col("line").rlike(outside).alias("o"), F.col("line").rlike(inside).alias("i"))
    for chunk in (3, 65536):
        starts = group_starts(marked, key="file_id", order="line_no", closed="o", opened="i", out="start", chunk_lines=chunk)
        found = starts.groupBy("file_id").agg(F.count_distinct("start").alias("n")).join(zone.files, "file_id")
        assert {r.file_path: r.n for r in found.collect()} == expected


def test_stray_quote_in_a_plain_field_does_not_join_records(spark):
    c = contract(delimiter=";", multiline=True, header=False, validations=[], ingestion={}, schema=[
        {"name": "id", "type": "bigint"}, {"name": "body", "type": "string"}, {"name": "closed", "type": "boolean"}])
    rows = _read(spark, c, {"landing/people/t.csv": ['1;size 5" pipe;true', "2;b;false", '3;"c', 'd";true']})
    assert [(r.id, r.body) for r in rows] == [(1, 'size 5" pipe'), (2, "b"), (3, "c\nd")]


def test_json_line_with_text_after_its_object_is_malformed(spark):
    c = contract(file_format="json", schema=[{"name": "id", "type": "string"}], validations=[], ingestion={})
    rows = _read(spark, c, {"landing/people/e.jsonl": [
        '{"id":"a"}', '{"id":"a"} xx', '{"id":"a"} {"id":"b"}', '{"id":"a"}]', '{"id":"}]"} ', "{}"]})
    assert [r._malformed for r in rows] == [False, True, True, True, False, False]


@pytest.mark.parametrize("changes", [{}, {"multiline": True}, {"file_format": "json"}, {"file_format": "json", "multiline": True}])
def test_each_value_is_converted_once(spark, changes):
    """Conversions are most of the work of a load, so whether a value is malformed must follow from its one conversion."""
    schema = [{"name": "id", "type": "string"}, {"name": "day", "type": "date"}, {"name": "_corrupt_record", "type": "string"}]
    zone = landing(spark, {"landing/people/a": ["x"]})
    rows = read_feed(contract(schema=schema, validations=[], ingestion={}, **changes), zone.lines.withColumn("first_line_no", F.lit(0).cast("long")))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"cast\([^()]* as date\)", plan)) == 1
