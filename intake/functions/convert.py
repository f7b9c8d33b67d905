"""Lenient typing of raw text fields.

Every conversion is a built-in Spark expression, so it stays inside
whole-stage code generation.  A value that does not convert becomes NULL;
callers compare the raw text with the result to tell an empty field from a
bad one.  The accepted forms are strict on purpose: Spark's own casts trim
spaces and accept partial dates such as ``2026`` or ``2026-1-5``, which a
feed contract does not allow, so each cast is guarded by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text forms, as Java regular expressions; unlike $, \z does not match before a last line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ZERO_TEXT = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)
FULL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"  # with seconds, the form of most values
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
# A decimal text in a fixed-width integer field: the integer part is kept.
FIXED_DECIMAL_TEXT = r"^([+-]?)([0-9]*)\.[0-9]*\z"


def _guarded(raw: Column, pattern: str, dtype: T.DataType) -> Column:
    return F.when(raw.rlike(pattern), raw.try_cast(dtype))


def iso_timestamp(raw: Column) -> Column:
    """ISO 8601 date-time with ``T`` or a space, optional fraction and zone; a bare date is midnight.

    Text without a zone is UTC, whatever the session time zone is.
    """
    # seconds are optional in the text but Spark's cast needs them before a zone
    seconds = F.regexp_replace(raw, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(Z|[+-].*)?$", "$1:00$2")
    with_time = F.when(raw.rlike(DATE_TEXT), F.concat(raw, F.lit("T00:00:00"))).otherwise(seconds)
    zoned = F.when(with_time.rlike(ZONE_SUFFIX), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    other = F.when(raw.rlike(TIMESTAMP_TEXT), zoned.try_cast(T.TimestampType()))
    # Most values need no change but a zone, so the patterns of the other forms are not tried on them.
    return F.when(raw.rlike(FULL_TIMESTAMP + r"Z\z"), raw.try_cast(T.TimestampType())).when(
        raw.rlike(FULL_TIMESTAMP + r"\z"), F.concat(raw, F.lit("Z")).try_cast(T.TimestampType())).otherwise(other)


def patterned_date(raw: Column, fmt: str) -> Column:
    return F.try_to_date(raw, fmt)


def patterned_timestamp(raw: Column, fmt: str, session_time_zone: str = "UTC") -> Column:
    """Timestamp by a Java date-time pattern, read as UTC wall-clock time."""
    parsed = F.try_to_timestamp(raw, F.lit(fmt))
    if session_time_zone.upper() not in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        parsed = F.from_utc_timestamp(parsed, session_time_zone)
    return parsed


def convert(raw: Column, dtype: T.DataType, *, fmt: str | None = None, fixed: bool = False,
            session_time_zone: str = "UTC") -> Column:
    """Typed value of a raw text field under the feed typing rules; NULL when it does not convert.

    int/bigint: optional sign and digits in range (fixed-width fields keep the
    integer part of a decimal text); decimal(p,s): a number, rounded half-up to
    s places, NULL beyond p digits; double/float: a number; boolean: true or
    false in any case; date ``yyyy-MM-dd``; timestamp: ISO 8601 (see
    :func:`iso_timestamp`).  With ``fmt``, dates and timestamps follow that
    pattern instead.
    """
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        text = raw
        if fixed:
            text = F.when(
                raw.rlike(FIXED_DECIMAL_TEXT) & raw.rlike("[0-9]"),
                F.concat(F.regexp_extract(raw, FIXED_DECIMAL_TEXT, 1), F.lit("0"),
                         F.regexp_extract(raw, FIXED_DECIMAL_TEXT, 2)),
            ).otherwise(raw)
        return _guarded(text, INTEGER_TEXT, dtype)
    if isinstance(dtype, T.DecimalType):
        # a zero with any exponent is 0, which Spark's cast refuses when the exponent is out of range
        return F.when(raw.rlike(ZERO_TEXT), F.lit(0).cast(dtype)).otherwise(_guarded(raw, NUMBER_TEXT, dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _guarded(raw, NUMBER_TEXT, dtype)
    if isinstance(dtype, T.BooleanType):
        low = F.lower(raw)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.DateType):
        if fmt:
            return patterned_date(raw, fmt)
        return _guarded(raw, DATE_TEXT, dtype)
    if isinstance(dtype, T.TimestampType):
        if fmt:
            return patterned_timestamp(raw, fmt, session_time_zone)
        return iso_timestamp(raw)
    raise TypeError(f"no conversion to {dtype.simpleString()}")


def failed(raw: Column, typed: Column) -> Column:
    """TRUE where a non-empty raw value did not convert."""
    return raw.isNotNull() & (raw != F.lit("")) & typed.isNull()
