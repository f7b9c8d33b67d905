"""Row rules of a contract as one projection that adds the ``_errors`` column.

Each rule contributes its code only where its failure condition is TRUE, so
a rule whose condition is NULL passes.  Codes come in a fixed order: required
columns, the parse-error flag, then the validations in contract order; a
code fired twice is kept once, at its first place.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intake.contract import CORRUPT_COLUMN, ERRORS_COLUMN, Contract, Rule


def _bound(value, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DateType, T.TimestampType)) or isinstance(value, (date, datetime)):
        return F.lit(value).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit(str(value))
    return F.lit(value)


def _comparable(value, dtype: T.DataType) -> Column:
    """A value of a contract as a literal that compares with a column; NULL for text that does not convert to its type."""
    if not isinstance(value, str) or isinstance(dtype, T.StringType):
        return _bound(value, dtype)
    exact = isinstance(dtype, (T.IntegralType, T.DecimalType))  # keeps the decimals that the column's own type would round away
    return F.lit(value).try_cast("decimal(38,18)" if exact else dtype)


def rule_failure(rule: Rule, contract: Contract) -> Column:
    """Boolean failure condition of one validation (NULL counts as a pass)."""
    col = F.col(rule.col) if rule.col else None
    if rule.rule == "not_null":
        cond = col.isNull()
    elif rule.rule == "regex":
        cond = ~col.rlike(rule.pattern)
    elif rule.rule == "range":
        dtype = contract.column(rule.col).data_type
        if isinstance(dtype, T.StringType) and all(isinstance(b, (int, float)) for b in (rule.min, rule.max) if b is not None):
            col, dtype = col.try_cast("double"), T.DoubleType()  # numbers held as text compare as numbers
        parts = []
        if rule.min is not None:
            parts.append(col < _comparable(rule.min, dtype))
        if rule.max is not None:
            parts.append(col > _comparable(rule.max, dtype))
        if not parts:
            cond = F.lit(False)
        elif len(parts) == 1:
            cond = parts[0]
        else:
            cond = parts[0] | parts[1]
    elif rule.rule == "in":
        dtype = contract.column(rule.col).data_type
        values = [_comparable(v, dtype) for v in (rule.values or ())]
        listed = F.coalesce(col.isin(*values), F.lit(False)) if values else F.lit(False)  # a NULL among the values equals nothing
        cond = col.isNotNull() & ~listed
    elif rule.rule == "expr":
        cond = ~F.expr(rule.expression)
    else:
        raise ValueError(f"unknown rule {rule.rule!r}")
    if rule.when_not_null and col is not None:
        cond = col.isNotNull() & cond
    return cond


def reason_checks(contract: Contract) -> list[tuple[str, Column]]:
    """(code, failure condition) pairs in reporting order."""
    checks: list[tuple[str, Column]] = [
        (f"{c.name}:NOT_NULL", F.col(c.name).isNull()) for c in contract.columns if not c.nullable
    ]
    if contract.has_corrupt_column:
        checks.append((f"{CORRUPT_COLUMN}:PARSE_ERROR", F.col(CORRUPT_COLUMN).isNotNull()))
    checks.extend((r.code, rule_failure(r, contract)) for r in contract.validations)
    return checks


def errors_column(contract: Contract) -> Column:
    """``array<string>`` of distinct reason codes in reporting order; ``[]`` for a clean row."""
    checks = reason_checks(contract)
    if not checks:
        return F.array().cast(T.ArrayType(T.StringType()))
    codes = [F.when(cond, F.lit(code)) for code, cond in checks]
    found = F.array_distinct(F.filter(F.array(*codes), lambda x: x.isNotNull()))
    # Most rows are clean, and for them no list is built.
    return F.when(F.coalesce(*codes).isNull(), F.array().cast(T.ArrayType(T.StringType()))).otherwise(found)


def with_errors(df: DataFrame, contract: Contract) -> DataFrame:
    return df.withColumn(ERRORS_COLUMN, errors_column(contract))


def is_valid() -> Column:
    return F.size(F.col(ERRORS_COLUMN)) == 0


def reason_codes(rows: DataFrame, contract: Contract, *keep: str) -> DataFrame:
    """One row per (row, code), with the columns ``keep``; a row with a parse error counts only under that code."""
    parse_error = f"{CORRUPT_COLUMN}:PARSE_ERROR"
    codes = F.col(ERRORS_COLUMN)
    if contract.has_corrupt_column:
        codes = F.when(F.array_contains(codes, parse_error), F.array(F.lit(parse_error))).otherwise(codes)
    return rows.select(*keep, F.explode(codes).alias("code"))
