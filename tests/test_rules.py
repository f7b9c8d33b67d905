from intake.functions.rules import errors_column
from helpers import contract


def _errors(spark, c, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(errors_column(c)).collect()]


def test_reason_order_and_null_passes(spark):
    c = contract(validations=[
        {"rule": "not_null", "col": "id"},
        {"rule": "regex", "col": "tier", "pattern": "^[A-Z]$"},
        {"rule": "range", "col": "age", "min": 0, "max": 120},
        {"rule": "in", "col": "tier", "values": ["A", "B"]},
        {"rule": "expr", "expression": "age IS NULL OR age < 100", "message": "TOO_OLD"},
        {"rule": "expr", "expression": "tier <> 'C'"},
    ])
    schema = "id string, age int, tier string, seen_at timestamp"
    got = _errors(spark, c, [(None, 130, "c", None), ("x", None, None, None), ("y", 120, "C", None),
                             ("z", 0, "A", None)], schema)
    assert got[0] == ["id:NOT_NULL", "tier:REGEX", "age:RANGE", "tier:IN_SET", "TOO_OLD"]
    assert got[1] == []
    assert got[2] == ["tier:IN_SET", "TOO_OLD", "EXPR_FAIL:tier <> 'C'"]
    assert got[3] == []


def test_null_guard_only_matters_for_null_aware_rules(spark):
    c = contract(validations=[
        {"rule": "not_null", "col": "tier", "when_not_null": True},
        {"rule": "expr", "expression": "tier IS NOT NULL", "message": "NO_TIER", "col": "tier", "when_not_null": True},
        {"rule": "expr", "expression": "tier IS NOT NULL", "message": "NO_TIER_UNGUARDED"},
    ])
    got = _errors(spark, c, [("a", 1, None, None)], "id string, age int, tier string, seen_at timestamp")
    assert got == [["NO_TIER_UNGUARDED"]]


def test_empty_value_list_fails_every_non_null(spark):
    c = contract(validations=[{"rule": "in", "col": "tier", "values": []}])
    got = _errors(spark, c, [("a", 1, "A", None), ("b", 1, None, None)], "id string, age int, tier string, seen_at timestamp")
    assert got == [["tier:IN_SET"], []]


def test_numeric_range_on_a_text_column_compares_numbers(spark):
    c = contract(validations=[{"rule": "range", "col": "tier", "min": 0, "max": 120}])
    rows = [("a", 1, text, None) for text in ("30", "100", "121", "-1", None)]
    got = _errors(spark, c, rows, "id string, age int, tier string, seen_at timestamp")
    assert got == [[], [], ["tier:RANGE"], ["tier:RANGE"], []]


def test_number_text_with_a_line_break_does_not_match(spark):
    from intake.functions.convert import INTEGER_TEXT

    rows = spark.createDataFrame([("12",), ("12\n",)], "t string")
    assert [r[0] for r in rows.select(rows.t.rlike(INTEGER_TEXT)).collect()] == [True, False]
