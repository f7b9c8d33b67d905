"""Contract-driven parsing of landing lines into typed rows.

Input is the line table of the files to read, already joined with their
per-file facts: ``file_id``, ``line_no``, ``line``, ``first_line_no`` and any
``carry`` columns (lineage such as ``_source_file``) that pass through.
Output has one row per record with the declared columns typed, the carry
columns, and ``_malformed``: TRUE where a record has the wrong number of
fields or a non-empty value that does not convert.  Fixed-width rows also get
``_raw_line``.

Parsing uses Spark's own CSV and JSON parsers (``from_csv``, ``from_json``)
and plain string functions, so it is JVM-side and split by line.  Only two
feed shapes need more than one line at a time: delimited files whose quoted
fields span lines (a record starts where no quoted field is open) and
multi-line JSON, where the whole file is one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intake.contract import CORRUPT_COLUMN, RAW_LINE_COLUMN, Contract, ContractError
from intake.functions.convert import convert, failed
from intake.operators.sequence import group_starts

MALFORMED = "_malformed"
_FIELD_COUNT_MISMATCH = "__field_count_mismatch"
_JSON_CORRUPT = "__json_corrupt"


def strip_cr(line: Column) -> Column:
    """A trailing carriage return (CRLF file) ends the line; it is not part of the value."""
    return F.when(F.contains(line, F.lit("\r")), F.regexp_replace(line, "\r$", "")).otherwise(line)


def _session_tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")


def emit(df: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Project ``keep`` plus the computed ``fields`` through a one-row generator.

    Filters on parsed values (dropping malformed rows, leaving out parse
    errors) may not travel below the parse: the optimizer would push them
    under the join that restricts lines to this dataset's files and copy
    the parser into the filter once per field.  A generator's output cannot
    be pushed through, so every line is parsed once, and only lines of the
    files being read.

    Spark works out each field by itself here, so a part that two fields share
    is worked out twice: whatever follows from other fields belongs above.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _flagged(contract: Contract, rows: DataFrame, bad: list[Column]) -> DataFrame:
    """``rows`` with ``_malformed``, TRUE where one of ``bad`` is, and the contract's column for the text of such records."""
    rows = rows.withColumn(MALFORMED, _any(bad))
    return rows.withColumn(CORRUPT_COLUMN, F.when(F.col(MALFORMED), F.col("__text"))) if contract.has_corrupt_column else rows


# --------------------------------------------------------------------- delimited
def open_field_patterns(delimiter: str) -> tuple[str, str]:
    """Patterns of lines that end inside a quoted field: begun outside one, and begun inside one.

    A quote opens a field only as its first character; elsewhere it is text.  Inside, the next
    quote without a backslash closes the field, and what follows up to the delimiter is text.
    """
    sep = "".join(f"\\{c}" if c in r"\^$.|?*+()[]{}" else c for c in delimiter)
    body = r'(?:[^"\\]++|\\.)*+'
    rest = f"(?:(?!{sep}).)*+{sep}"  # of a field, with its delimiter
    fields = f'(?:(?:"{body}"|(?!")){rest})*+'
    return (f'(?s)\\A{fields}"{body}\\\\?\\z',
            f'(?s)\\A{body}(?:"{rest}{fields}"{body})?+\\\\?\\z')


def delimited_records(lines: DataFrame, carry: list[str], delimiter: str) -> DataFrame:
    """Rebuild records whose quoted fields span lines, joining their lines with ``\\n``."""
    outside, inside = open_field_patterns(delimiter)
    text = lines.withColumn("__text", strip_cr(F.col("line")))
    marked = text.withColumns({"__outside": F.col("__text").rlike(outside), "__inside": F.col("__text").rlike(inside)})
    numbered = group_starts(marked, key="file_id", order="line_no", closed="__outside", opened="__inside", out="__record")
    grouped = numbered.groupBy("file_id", "__record", "first_line_no", *carry).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "__text"))).alias("__parts"))
    return grouped.select(
        "file_id", F.col("__record").alias("line_no"), "first_line_no", *carry,
        F.array_join(F.transform("__parts", lambda p: p["__text"]), "\n").alias("__text"),
    )


def read_delimited(contract: Contract, lines: DataFrame, carry: list[str] | None = None, *,
                   mode: str | None = None, keep_raw: bool = False) -> DataFrame:
    """Delimited text: header line skipped unchecked, fields bind by position, ``"`` quotes,
    ``\\`` escapes, blank lines give no row, an empty field is NULL.

    ``mode`` overrides the contract's malformed-row policy: PERMISSIVE keeps a
    malformed row with NULLs, DROPMALFORMED drops it, FAILFAST keeps it flagged
    so the caller can fail its file.
    """
    carry = list(carry or [])
    mode = (mode or contract.mode).upper()
    if contract.multiline:
        recs = delimited_records(lines, carry, contract.delimiter)
    else:
        recs = lines.select("file_id", "line_no", "first_line_no", *carry, strip_cr(F.col("line")).alias("__text"))
    if contract.header:
        recs = recs.where(F.col("line_no") != F.col("first_line_no"))
    recs = recs.where(F.trim(F.col("__text")) != "")

    cols = contract.data_columns
    schema = T.StructType(
        [T.StructField(f"__raw{i}", T.StringType()) for i in range(len(cols))]
        + [T.StructField(_FIELD_COUNT_MISMATCH, T.StringType())]
    )
    options = {
        "sep": contract.delimiter,
        "quote": '"',
        "escape": "\\",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _FIELD_COUNT_MISMATCH,
    }
    parsed = recs.withColumn("__fields", F.from_csv(F.col("__text"), schema.simpleString(), options))
    tz = _session_tz(lines)
    mismatch = F.col("__fields").getField(_FIELD_COUNT_MISMATCH).isNotNull().alias(_FIELD_COUNT_MISMATCH)
    typed, bad, raws = [], [F.col(_FIELD_COUNT_MISMATCH)], []
    for i, c in enumerate(cols):
        raw = F.col("__fields").getField(f"__raw{i}")
        typed.append(convert(raw, c.data_type, session_time_zone=tz).alias(c.name))
        raws.append(raw.alias(f"raw:{c.name}"))
        if not isinstance(c.data_type, T.StringType):
            bad.append(failed(F.col(f"raw:{c.name}"), F.col(c.name)))
    text = ["__text"] if contract.has_corrupt_column else []
    out = _flagged(contract, emit(parsed, ["file_id", "line_no", *carry, *text], [*typed, *raws, mismatch]), bad)
    if mode == "DROPMALFORMED":
        out = out.where(~F.col(MALFORMED))
    keep = [f"raw:{c.name}" for c in cols] if keep_raw else []
    return out.select("file_id", "line_no", *carry, *contract.declared_names, *keep, MALFORMED)


# -------------------------------------------------------------------------- json
def _json_field_type(dtype: T.DataType) -> T.DataType:
    # Dates and timestamps are read as text and converted under the feed rules;
    # numbers and booleans keep Spark's JSON typing, where a quoted number is an error.
    if isinstance(dtype, (T.DateType, T.TimestampType)):
        return T.StringType()
    return dtype


def _typed_json(contract: Contract, struct: Column, tz: str) -> tuple[list[Column], list[Column]]:
    """The fields to emit, and which of them show a value that did not convert."""
    typed, bad = [], []
    for c in contract.data_columns:
        raw = struct.getField(c.name)
        if isinstance(c.data_type, (T.DateType, T.TimestampType)):
            typed += [convert(raw, c.data_type, session_time_zone=tz).alias(c.name), raw.alias(f"raw:{c.name}")]
            bad.append(failed(F.col(f"raw:{c.name}"), F.col(c.name)))
        else:
            typed.append(raw.alias(c.name))
    return typed, bad


def read_json_lines(contract: Contract, lines: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """JSON Lines: one object per non-blank line, fields bind by name, missing keys are NULL,
    unknown keys are ignored, an object in a string field becomes its compact JSON text.  A line that
    is an array gives a row for each of its elements.

    A line that is not valid JSON or holds a value that does not convert is
    malformed; a declared ``_corrupt_record`` column then holds the line.
    """
    carry = list(carry or [])
    recs = lines.select("file_id", "line_no", *carry, strip_cr(F.col("line")).alias("__text"))
    recs = recs.where(F.trim(F.col("__text")) != "")
    elements = F.when(F.col("__text").rlike(r"\A\s*\["), F.from_json("__text", "array<string>"))
    recs = recs.select("file_id", "line_no", *carry, F.explode(F.coalesce(elements, F.array("__text"))).alias("__text"))
    schema = T.StructType(
        [T.StructField(c.name, _json_field_type(c.data_type)) for c in contract.data_columns]
        + [T.StructField(_JSON_CORRUPT, T.StringType())]
    )
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _JSON_CORRUPT,
            "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = recs.withColumn("__obj", F.from_json(F.col("__text"), schema, opts))
    struct = F.col("__obj")
    typed, bad = _typed_json(contract, struct, _session_tz(lines))
    # from_json stops after the first object; in an array, text after it is an error or a second element,
    # unless the only closing brace is the last character.
    text = F.rtrim("__text")
    more = (F.instr(text, "}") != F.length(text)) & text.rlike(r"\A\s*\{") & ~(text.endswith("}") & F.coalesce(
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False)))
    invalid = _any([struct.isNull(), struct.getField(_JSON_CORRUPT).isNotNull(), more]).alias("__invalid")
    text = ["__text"] if contract.has_corrupt_column else []
    out = _flagged(contract, emit(parsed, ["file_id", "line_no", *carry, *text], [*typed, invalid]), [F.col("__invalid"), *bad])
    return out.select("file_id", "line_no", *carry, *contract.declared_names, MALFORMED)


def json_documents(lines: DataFrame, carry: list[str]) -> DataFrame:
    """The text of each file as ``__text``."""
    return lines.groupBy("file_id", *carry).agg(
        F.sort_array(F.collect_list(F.struct("line_no", strip_cr(F.col("line")).alias("t")))).alias("__parts")
    ).select("file_id", *carry, F.array_join(F.transform("__parts", lambda p: p["t"]), "\n").alias("__text"))


def read_json_documents(contract: Contract, lines: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Multi-line JSON: each file is one document.  A top-level array gives one row per element,
    an object one row, and a document that is not valid JSON one row with every column NULL.

    A document cannot be parsed in pieces, so each file's lines are gathered
    in one task, as Spark's own multi-line JSON reader does per file.
    """
    carry = list(carry or [])
    element = T.StructType([T.StructField(c.name, _json_field_type(c.data_type)) for c in contract.data_columns])
    is_array = F.col("__text").rlike(r"^\s*\[")
    docs = json_documents(lines, carry).withColumn("__object", F.when(~is_array, F.from_json(F.col("__text"), element)))
    docs = docs.withColumn("__elements", F.when(is_array, F.from_json(F.col("__text"), T.ArrayType(element))).when(
        F.col("__object").isNotNull(), F.array("__object")))
    exploded = docs.select(
        "file_id", *carry, "__text", F.col("__elements").isNull().alias("__invalid"),
        F.posexplode(F.coalesce("__elements", F.array(F.lit(None).cast(element)))).alias("line_no", "__obj"),
    )
    struct = F.col("__obj")
    typed, bad = _typed_json(contract, struct, _session_tz(lines))
    text = ["__text"] if contract.has_corrupt_column else []
    out = _flagged(contract, emit(exploded, ["file_id", "line_no", *carry, "__invalid", *text], typed), [F.col("__invalid"), *bad])
    return out.select("file_id", "line_no", *carry, *contract.declared_names, MALFORMED)


# ------------------------------------------------------------------------- fixed
def read_fixed(contract: Contract, lines: DataFrame, carry: list[str] | None = None, *,
               keep_raw: bool = False) -> DataFrame:
    """Fixed-width text: every line is a row, blank lines too; each field is the slice of
    ``length`` characters from 1-based ``start`` (short lines give short or empty slices),
    trimmed on request; a blank string stays ``''``.  ``_raw_line`` keeps the line.
    """
    carry = list(carry or [])
    text = F.col("__text")
    tz = _session_tz(lines)
    typed, raws = [], []
    for c in contract.data_columns:
        raw = F.substring(text, c.start, c.length)
        if c.trim:
            raw = F.trim(raw)
        typed.append(convert(raw, c.data_type, fmt=c.format, fixed=True, session_time_zone=tz).alias(c.name))
        raws.append(raw.alias(f"raw:{c.name}"))
    return emit(lines.withColumn("__text", strip_cr(F.col("line"))), ["file_id", "line_no", *carry],
                [text.alias(RAW_LINE_COLUMN), *typed, *(raws if keep_raw else []), F.lit(False).alias(MALFORMED)])


# ----------------------------------------------------------------------- by kind
def read_feed(contract: Contract, lines: DataFrame, carry: list[str] | None = None, *,
              mode: str | None = None, keep_raw: bool = False) -> DataFrame:
    """Parse with the reader the contract's ``file_format`` names."""
    if contract.file_format == "delimited":
        return read_delimited(contract, lines, carry, mode=mode, keep_raw=keep_raw)
    if contract.file_format == "json":
        if contract.multiline:
            return read_json_documents(contract, lines, carry)
        return read_json_lines(contract, lines, carry)
    if contract.file_format == "fixed":
        return read_fixed(contract, lines, carry, keep_raw=keep_raw)
    raise ContractError(f"unknown file_format {contract.file_format!r}")
