from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intake.functions.convert import convert


def _one(spark, values, dtype, **kw):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(convert(F.col("v"), dtype, **kw)).collect()]


def test_integers_are_strict(spark):
    got = _one(spark, ["12", "+5", "-7", " 33", "12.7", "2147483648", "forty", None], T.IntegerType())
    assert got == [12, 5, -7, None, None, None, None, None]


def test_fixed_width_integer_keeps_integer_part(spark):
    got = _one(spark, ["12.7", "-3.9", ".5", "12.", "7", "x.5"], T.IntegerType(), fixed=True)
    assert got == [12, -3, 0, 12, 7, None]


def test_decimal_rounds_half_up_and_overflows_to_null(spark):
    got = _one(spark, ["12.345", "12.355", "1e3", "99999999999.99", "abc", "-0.005"], T.DecimalType(12, 2))
    assert got == [Decimal("12.35"), Decimal("12.36"), Decimal("1000.00"), None, None, Decimal("-0.01")]


def test_double_accepts_numbers_only(spark):
    assert _one(spark, ["1.5", "-2e3", "NaN", "1,5", " 1"], T.DoubleType()) == [1.5, -2000.0, None, None, None]


def test_boolean_any_case(spark):
    assert _one(spark, ["true", "FALSE", "True", "yes", "1"], T.BooleanType()) == [True, False, True, None, None]


def test_date_iso_only(spark):
    got = _one(spark, ["2026-02-28", "2026-02-30", "2026-2-3", "28/02/2026"], T.DateType())
    assert got == [date(2026, 2, 28), None, None, None]


def test_timestamp_iso_forms_default_to_utc(spark):
    got = _one(spark, ["2026-01-05 10:00:00", "2026-01-05T10:00:00.5Z", "2026-01-05", "2026-01-05T12:00:00+02:00",
                       "2026-13-01T00:00:00Z", "2026", "03/01/2026 10:15", "tbd"], T.TimestampType())
    utc = timezone.utc
    assert got[:4] == [datetime(2026, 1, 5, 10, tzinfo=utc).astimezone(utc).replace(tzinfo=None),
                       datetime(2026, 1, 5, 10, 0, 0, 500000),
                       datetime(2026, 1, 5), datetime(2026, 1, 5, 10)]
    assert got[4:] == [None, None, None, None]


@pytest.mark.parametrize("text,expected", [("20250229", None), ("20251301", None), ("00000000", None),
                                           ("20240229", date(2024, 2, 29)), ("2024022", None), ("", None)])
def test_patterned_date(spark, text, expected):
    assert _one(spark, [text], T.DateType(), fmt="yyyyMMdd") == [expected]


def test_patterned_timestamp(spark):
    got = _one(spark, ["20260130143023", "20260130253023", "2026013014302"], T.TimestampType(),
               fmt="yyyyMMddHHmmss")
    assert got == [datetime(2026, 1, 30, 14, 30, 23), None, None]
