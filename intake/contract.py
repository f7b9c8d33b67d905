"""Feed contracts: what a dataset's files look like and which rows are valid.

A contract is a small JSON document.  It is configuration, not data: a
deployment has one per dataset version, so contracts are read onto the
driver and turned into Spark schemas and column expressions there.
"""

from __future__ import annotations

import codecs
import json
import re
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import types as T

FORMATS = ("delimited", "json", "fixed")
RULES = ("not_null", "regex", "range", "in", "expr")
# Keys each rule needs besides its name.
RULE_KEYS = {
    "regex": ("col", "pattern"),
    "range": ("col",),
    "in": ("col", "values"),
    "not_null": ("col",),
    "expr": ("expression",),
}
CORRUPT_COLUMN = "_corrupt_record"
RAW_LINE_COLUMN = "_raw_line"
LINEAGE_COLUMNS = ("_source_file", "_ingest_ts", "_run_id")
ERRORS_COLUMN = "_errors"

# Character sets that Spark decodes, by the names of Python's codecs.
CHARSETS = {"utf-8": "UTF-8", "ascii": "US-ASCII", "iso8859-1": "ISO-8859-1", "utf-16": "UTF-16", "utf-16-be": "UTF-16BE",
            "utf-16-le": "UTF-16LE", "utf-32": "UTF-32"}

_DECIMAL = re.compile(r"^decimal\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)$")
_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


class ContractError(ValueError):
    """A contract that cannot be used to load data."""


def spark_type(type_name: str) -> T.DataType:
    """Map a contract type name (case and surrounding spaces ignored) to a Spark type."""
    name = str(type_name).strip().lower()
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = _DECIMAL.match(name)
    if m:
        precision, scale = int(m.group(1)), int(m.group(2))
        if 0 < precision <= 38 and scale <= precision:
            return T.DecimalType(precision, scale)
    raise ContractError(f"unsupported type {type_name!r}")


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    nullable: bool = True
    start: int | None = None
    length: int | None = None
    trim: bool = False
    format: str | None = None

    @property
    def data_type(self) -> T.DataType:
        return spark_type(self.type)


@dataclass(frozen=True)
class Rule:
    rule: str
    col: str | None = None
    pattern: str | None = None
    min: Any = None
    max: Any = None
    values: tuple | None = None
    expression: str | None = None
    message: str | None = None
    when_not_null: bool = False

    @property
    def code(self) -> str:
        """The reason code a failing row carries."""
        if self.rule == "not_null":
            return f"{self.col}:NOT_NULL"
        if self.rule == "regex":
            return f"{self.col}:REGEX"
        if self.rule == "range":
            return f"{self.col}:RANGE"
        if self.rule == "in":
            return f"{self.col}:IN_SET"
        if self.rule == "expr":
            return self.message if self.message else f"EXPR_FAIL:{self.expression}"
        raise ContractError(f"unknown rule {self.rule!r}")


@dataclass(frozen=True)
class Target:
    catalog: str
    schema: str
    bronze_table: str
    silver_table: str
    quarantine_table: str


@dataclass(frozen=True)
class Contract:
    """One dataset's feed description, parsed from its JSON document."""

    dataset: str
    file_format: str
    landing_path: str
    archive_path: str
    target: Target
    columns: tuple[Column, ...]
    delimiter: str = ","
    header: bool = True
    encoding: str = "UTF-8"
    multiline: bool = False
    mode: str = "PERMISSIVE"
    validations: tuple[Rule, ...] = ()
    write_mode: str = "append"
    dedup_keys: tuple[str, ...] = ()
    dedup_order_col: str | None = None
    version: int = 1
    valid_from: datetime | None = None
    contract_id: int | None = None
    problem: str | None = None  # why the document cannot be used, if so
    raw: dict = field(default_factory=dict, compare=False, repr=False)

    # ------------------------------------------------------------------ build
    @classmethod
    def from_json(cls, text: str, **extra) -> "Contract":
        return cls.from_dict(json.loads(text), **extra)

    @classmethod
    def from_dict(cls, doc: dict, **extra) -> "Contract":
        problems = check_contract_doc(doc)
        if problems:
            raise ContractError("; ".join(problems))
        fmt = str(doc["file_format"]).strip().lower()
        if fmt == "fixed":
            cols = tuple(
                Column(
                    name=c["name"],
                    type=str(c.get("type", "string")),
                    nullable=bool(c.get("nullable", True)),
                    start=int(c["start"]),
                    length=int(c["length"]),
                    trim=bool(c.get("trim", False)),
                    format=c.get("format"),
                )
                for c in doc["fixed_layout"]
            )
        else:
            cols = tuple(
                Column(name=c["name"], type=str(c.get("type", "string")), nullable=bool(c.get("nullable", True)))
                for c in doc.get("schema", [])
            )
        if doc.get("capture_corrupt") and fmt != "fixed" and CORRUPT_COLUMN not in [c.name for c in cols]:
            cols = cols + (Column(CORRUPT_COLUMN, "string"),)
        rules = tuple(
            Rule(
                rule=str(v["rule"]).strip().lower(),
                col=v.get("col"),
                pattern=v.get("pattern"),
                min=v.get("min"),
                max=v.get("max"),
                values=tuple(v["values"]) if v.get("values") is not None else None,
                expression=v.get("expression"),
                message=v.get("message"),
                when_not_null=bool(v.get("when_not_null", False)),
            )
            for v in doc.get("validations", []) or []
        )
        ing = doc.get("ingestion", {}) or {}
        tgt = doc["target"]
        return cls(
            dataset=doc["dataset"],
            file_format=fmt,
            landing_path=_dir(doc["landing_path"]),
            archive_path=_dir(doc.get("archive_path") or ""),
            target=Target(
                catalog=tgt["catalog"],
                schema=tgt["schema"],
                bronze_table=tgt["bronze_table"],
                silver_table=tgt["silver_table"],
                quarantine_table=tgt["quarantine_table"],
            ),
            columns=cols,
            delimiter=doc.get("delimiter", ","),
            header=bool(doc.get("header", True)),
            encoding=doc.get("encoding") or "UTF-8",
            multiline=bool(doc.get("multiline", False)),
            mode=str(doc.get("mode", "PERMISSIVE")).upper(),
            validations=rules,
            write_mode=str(ing.get("write_mode", "append")).lower(),
            dedup_keys=tuple(ing.get("dedup_keys") or ()),
            dedup_order_col=ing.get("dedup_order_col"),
            raw=doc,
            **extra,
        )

    @classmethod
    def unusable(cls, dataset: str, text: str, problem: str, **extra) -> "Contract":
        """A stand-in for a document that cannot be used.  Its files can still be listed if it names their folder."""
        try:
            doc = json.loads(text)
        except (TypeError, ValueError):
            doc = None
        doc = doc if isinstance(doc, dict) else {}
        return cls(dataset=dataset, file_format="", landing_path=_dir(doc.get("landing_path") or ""), archive_path="",
                   target=Target("", "", "", "", ""), columns=(), problem=problem, raw=doc, **extra)

    def with_changes(self, **changes) -> "Contract":
        doc = json.loads(json.dumps(self.raw))
        for key, value in changes.items():
            if key in ("write_mode", "dedup_keys", "dedup_order_col"):
                doc.setdefault("ingestion", {})[key] = value
            else:
                doc[key] = value
        return Contract.from_dict(doc, version=self.version, valid_from=self.valid_from, contract_id=self.contract_id)

    # ------------------------------------------------------------------ views
    @property
    def charset(self) -> str:
        """Spark's name of the files' encoding."""
        try:
            return CHARSETS[codecs.lookup(self.encoding.strip()).name]
        except (KeyError, LookupError):
            raise ContractError(f"unsupported encoding {self.encoding!r}") from None

    @property
    def declared_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def data_columns(self) -> list[Column]:
        """Declared columns that come from the file (the corrupt-record column does not)."""
        return [c for c in self.columns if c.name != CORRUPT_COLUMN]

    @property
    def has_corrupt_column(self) -> bool:
        return self.file_format != "fixed" and CORRUPT_COLUMN in self.declared_names

    @property
    def layer_columns(self) -> list[str]:
        """Bronze and silver column order: raw line (fixed-width), declared columns, lineage."""
        lead = [RAW_LINE_COLUMN] if self.file_format == "fixed" else []
        return lead + self.declared_names + list(LINEAGE_COLUMNS)

    @property
    def dedup_enabled(self) -> bool:
        return bool(self.dedup_keys) and bool(self.dedup_order_col)

    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise ContractError(f"{self.dataset}: no column {name!r}")


def _dir(path: str) -> str:
    path = str(path).strip()
    if path and not path.endswith("/"):
        path += "/"
    return path


def check_contract_doc(doc: Any) -> list[str]:
    """Everything wrong with a contract document, checked before any data is touched."""
    return check_loading(doc) + check_description(doc) if isinstance(doc, dict) else ["contract is not a JSON object"]


def check_loading(doc: dict) -> list[str]:
    """What is wrong with where and how the files are to be loaded."""
    problems = [f"missing key {key}" for key in ("dataset", "landing_path", "target") if key not in doc]
    tgt = doc.get("target")
    if isinstance(tgt, dict):
        for key in ("catalog", "schema", "bronze_table", "silver_table", "quarantine_table"):
            if not tgt.get(key):
                problems.append(f"target.{key} missing")
    elif "target" in doc:
        problems.append("target is not an object")
    mode = str(doc.get("mode", "PERMISSIVE")).upper()
    if mode not in ("PERMISSIVE", "DROPMALFORMED", "FAILFAST"):
        problems.append(f"unknown mode {doc.get('mode')!r}")
    ing = doc.get("ingestion", {}) or {}
    wm = str(ing.get("write_mode", "append")).lower()
    if wm not in ("append", "overwrite"):
        problems.append(f"unknown write_mode {ing.get('write_mode')!r}")
    return problems


def check_description(doc: dict) -> list[str]:
    """What is wrong with the description of the rows: format, columns, rules and dedup."""
    problems: list[str] = []
    fmt = str(doc.get("file_format", "")).strip().lower()
    if fmt not in FORMATS:
        problems.append(f"unknown file_format {doc.get('file_format')!r}")
    if fmt == "fixed":
        cols = doc.get("fixed_layout")
        if not isinstance(cols, list) or not cols:
            problems.append("fixed_layout missing")
            cols = []
        for c in cols:
            try:
                start, length = int(c.get("start")), int(c.get("length"))
            except (TypeError, ValueError):
                problems.append(f"fixed_layout {c.get('name')!r}: start and length must be integers")
                continue
            if start <= 0 or length <= 0:
                problems.append(f"fixed_layout {c.get('name')!r}: start and length must be positive")
    else:
        cols = doc.get("schema")
        if not isinstance(cols, list) or not cols:
            problems.append("schema missing")
            cols = []
    names = []
    for c in cols:
        if not isinstance(c, dict) or not c.get("name"):
            problems.append("column without a name")
            continue
        names.append(c["name"])
        try:
            spark_type(c.get("type", "string"))
        except ContractError as exc:
            problems.append(f"column {c['name']!r}: {exc}")
    if len(set(names)) != len(names):
        problems.append("duplicate column names")
    if doc.get("capture_corrupt"):
        names.append(CORRUPT_COLUMN)
    for i, v in enumerate(doc.get("validations", []) or [], start=1):
        if not isinstance(v, dict):
            problems.append(f"validation {i} is not an object")
            continue
        rule = str(v.get("rule", "")).strip().lower()
        if rule not in RULES:
            problems.append(f"validation {i}: unknown rule {v.get('rule')!r}")
            continue
        for key in RULE_KEYS[rule]:
            if v.get(key) is None:
                problems.append(f"validation {i} ({rule}): missing {key}")
        if rule == "in" and v.get("values") is not None and not isinstance(v.get("values"), list):
            problems.append(f"validation {i} (in): values must be a list")
        if v.get("col") is not None and v.get("col") not in names:
            problems.append(f"validation {i} ({rule}): unknown column {v.get('col')!r}")
    ing = doc.get("ingestion", {}) or {}
    keys, order = ing.get("dedup_keys"), ing.get("dedup_order_col")
    if bool(keys) != bool(order):
        problems.append("dedup_keys and dedup_order_col must be set together")
    for k in list(keys or []) + ([order] if order else []):
        if k not in names:
            problems.append(f"dedup column {k!r} is not declared")
    return problems


def check_contract_text(text: str) -> list[str]:
    try:
        doc = json.loads(text)
    except (TypeError, ValueError) as exc:
        return [f"not valid JSON: {exc}"]
    return check_contract_doc(doc)


def load_contracts(contracts: DataFrame, *, current_only: bool = True) -> list[Contract]:
    """Contracts from a table of versions (contract_id, dataset, version, valid_from, contract_json).

    With ``current_only`` only the highest version of each dataset is kept, whether it can be used or
    not; superseded documents are not even parsed.  A document that cannot be used gives a contract with
    a ``problem``.  Contract tables hold one row per contract version, so they are read onto
    the Spark driver; they never grow with the data.
    """
    rows = contracts.select("contract_id", "dataset", "version", "valid_from", "contract_json").collect()
    rows.sort(key=lambda r: (r.dataset, r.version))
    if current_only:
        rows = list({r.dataset: r for r in rows}.values())
    out = []
    for r in rows:
        extra = {"version": r.version, "valid_from": r.valid_from, "contract_id": r.contract_id}
        problems = check_contract_text(r.contract_json)
        out.append(Contract.unusable(r.dataset, r.contract_json, "; ".join(problems), **extra) if problems
                   else Contract.from_json(r.contract_json, **extra))
    return out
