"""Exact round trips: rows rendered as delimited text parse back unchanged."""
import random
import string

import pytest
from pyspark.sql import functions as F

from intake.sources.readers import read_feed
from helpers import contract, landing

ALPHABET = string.ascii_letters + string.digits + " ,;|\"'éß€-_."


def _rows(rnd, n, multiline):
    chars = ALPHABET + ("\n" if multiline else "")
    out = []
    for i in range(n):
        text = "".join(rnd.choice(chars) for _ in range(rnd.randint(0, 25)))
        out.append((f"k{i}", text if text.strip() else f"x{text}x", rnd.choice([None, rnd.randint(-999, 999)])))
    return out


def _render(rows, sep):
    """Feed format: a field holding the delimiter, a quote or a line break is quoted, and quotes
    inside it are escaped with a backslash; an empty field is NULL."""
    def field(v):
        if v is None:
            return ""
        v = str(v)
        if sep in v or '"' in v or "\n" in v:
            return '"' + v.replace('"', '\\"') + '"'
        return v
    text = "\n".join(sep.join(field(v) for v in r) for r in [("id", "text", "n"), *rows])
    return text.split("\n")


@pytest.mark.parametrize("sep,multiline", [(",", False), (";", True), ("|", True), ("\t", False)])
def test_delimited_round_trip(spark, sep, multiline):
    rnd = random.Random(11)
    rows = _rows(rnd, 300, multiline)
    c = contract(delimiter=sep, multiline=multiline, schema=[
        {"name": "id", "type": "string"}, {"name": "text", "type": "string"}, {"name": "n", "type": "int"}],
        validations=[], ingestion={})
    lz = landing(spark, {"landing/people/r.csv": _render(rows, sep)})
    lines = lz.lines.join(lz.files.select("file_id", F.col("file_path").alias("_source_file")), "file_id")
    lines = lines.join(lz.line_stats().select("file_id", "first_line_no"), "file_id")
    got = {r.id: (r.id, r.text, r.n) for r in read_feed(c, lines, ["_source_file"]).collect()}
    assert got == {r[0]: r for r in rows}
