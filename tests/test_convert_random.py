"""Random texts typed by Spark and by a plain-Python statement of the same rules agree."""
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from intake.functions.convert import convert

PIECES = ["0", "1", "7", "9", "12", "+", "-", ".", "e", "E", " ", "a", "00", "2026", "-01", "-31", "-02-30"]


def _python(text, kind):
    if text is None or text == "":
        return None
    if kind == "int":
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        v = int(text)
        return v if -2**31 <= v < 2**31 else None
    if kind == "decimal":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return None
        try:
            q = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except ArithmeticError:
            return None
        return q if len(q.as_tuple().digits) <= 12 or q == 0 else None
    if kind == "double":
        return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None


def test_random_texts(spark):
    rnd = random.Random(17)
    texts = ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 5))) for _ in range(3000)]
    texts += ["true", "FALSE", "tRuE", "2024-02-29", "2023-02-29", "99999999999.99", "9999999999.995", "1e3", ".5"]
    kinds = {"int": T.IntegerType(), "decimal": T.DecimalType(12, 2), "double": T.DoubleType(),
             "boolean": T.BooleanType(), "date": T.DateType()}
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", *[convert(F.col("v"), t).alias(k) for k, t in kinds.items()]).collect()
    for row in got:
        for k in kinds:
            expected = _python(row.v, k)
            assert row[k] == expected, (k, row.v, row[k], expected)


def _python_timestamp(text):
    from datetime import datetime, timedelta, timezone

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?"
                     r"(Z|[+-]\d{2}(?::?\d{2})?)?)?", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    offset = timedelta(0)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        offset = sign * timedelta(hours=int(digits[:2]), minutes=int(digits[2:] or 0))
        if abs(offset) > timedelta(hours=18):
            return None
    return (t - offset).replace(tzinfo=timezone.utc)


def test_random_timestamps(spark):
    from datetime import timezone

    rnd = random.Random(23)
    texts = []
    for _ in range(1500):
        date_part = f"{rnd.choice(['2026', '2024', '1999'])}-{rnd.randint(0, 13):02d}-{rnd.randint(0, 32):02d}"
        parts = [date_part]
        if rnd.random() < 0.8:
            parts.append(rnd.choice(["T", " "]) + f"{rnd.randint(0, 25):02d}:{rnd.randint(0, 61):02d}")
            if rnd.random() < 0.7:
                parts.append(f":{rnd.randint(0, 61):02d}")
                if rnd.random() < 0.5:
                    parts.append("." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 6))))
            if rnd.random() < 0.5:
                parts.append(rnd.choice(["Z", "+02:00", "-0530", "+01", "+14:00"]))
        texts.append("".join(parts))
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for row in df.select("v", convert(F.col("v"), T.TimestampType()).alias("t")).collect():
        got = row.t.replace(tzinfo=timezone.utc) if row.t is not None else None
        assert got == _python_timestamp(row.v), (row.v, row.t)
