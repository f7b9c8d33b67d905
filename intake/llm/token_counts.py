"""Token counts of the fields or sections of a text that is encoded once, as a whole."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intake.llm.tokens import encode, ranks_path, token_bytes

SPANS = "array<struct<start: long, end: long>>"
RULES = ("first", "last", "share")


def join_fields(*fields: Column, separator: str = "\n") -> tuple[Column, Column]:
    """One text of several fields, and the span of each field in it; a null field is an empty one."""
    texts = [F.coalesce(f.cast("string"), F.lit("")) for f in fields]
    spans, start = [], F.lit(0).cast("long")
    for text in texts:
        end = start + F.char_length(text)
        spans.append(F.struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    return F.concat_ws(separator, *texts), F.array(*spans)


def count_tokens(docs: DataFrame, id: str = "doc_id", text: str = "text", sections: Column | None = None,
                 rule: str = "first", tokenizers: str | None = None) -> DataFrame:
    """(id, section, start, end, n_tokens), one row for each section of each document.

    The text is encoded once, so the counts of a document's sections add up to the
    tokens of the whole text.  ``sections`` holds character spans, in order and without
    overlaps; by default each line with its line break is a section.  Tokens
    outside all sections count for a section with the number -1, without a span.

    A token that crosses a border counts for the section of its ``first`` or its
    ``last`` character, or for each by the ``share`` of its characters there.  All
    tokens of one multi-byte character span that character.  A null or empty text has
    one empty line, with no tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    path = ranks_path(tokenizers)
    by_line = sections is None

    @F.arrow_udf("array<struct<section: int, start: long, end: long, n_tokens: double>>")
    def count(texts: pa.Array, spans: pa.Array) -> pa.Array:
        per_text, parts = [0], []
        for value, given in zip(texts.to_pylist(), spans.to_pylist()):
            starts, ends = token_spans(value or "", path)
            rows = line_spans(value or "") if by_line else np.array([(s["start"], s["end"]) for s in given or ()], np.int64).reshape(-1, 2)
            counts = attribute(starts, ends, rows, rule)
            outside = counts[-1:] > 1e-9
            numbers = np.r_[np.arange(len(rows)), np.full(outside.sum(), -1)]
            parts.append((numbers, np.r_[rows[:, 0], numbers[len(rows):]], np.r_[rows[:, 1], numbers[len(rows):]],
                          np.r_[counts[:-1], counts[-1:][outside]]))
            per_text.append(per_text[-1] + len(numbers))
        number, start, end, n = (np.concatenate(c) for c in zip(*parts)) if parts else [np.zeros(0)] * 4
        missing = number < 0
        rows = pa.StructArray.from_arrays([pa.array(number, pa.int32()), pa.array(start, pa.int64(), mask=missing),
                                           pa.array(end, pa.int64(), mask=missing), pa.array(n, pa.float64())],
                                          names=["section", "start", "end", "n_tokens"])
        return pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), rows)

    spans = F.lit(None).cast(SPANS) if by_line else sections.cast(SPANS)
    counted = docs.select(F.col(id).alias("id"), count.asNondeterministic()(F.col(text), spans).alias("found"))
    return counted.select("id", F.inline("found"))


def token_spans(text: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of each token of ``text``."""
    ends = token_bytes(path)[np.array(encode(text, path), np.int64)].cumsum()
    character = (np.frombuffer(text.encode(), np.int8) >= -64).cumsum() - 1  # of each byte
    return character[np.r_[0, ends[:-1]][:len(ends)]], character[ends - 1] + 1


def line_spans(text: str) -> np.ndarray:
    """Start and end of each line, its line break included."""
    lengths = np.fromiter(map(len, text.split("\n")), np.int64)
    ends = (lengths + 1).cumsum()
    return np.stack([ends - lengths - 1, np.minimum(ends, len(text))], axis=1)


def attribute(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, then those outside all: a join of intervals by their sorted ends."""
    n = len(sections)

    def at(places: np.ndarray) -> np.ndarray:
        found = np.searchsorted(sections[:, 1], places, side="right")  # the first section that ends after the place
        inside = found < n
        inside[inside] = sections[found[inside], 0] <= places[inside]
        return np.where(inside, found, n)

    first, last = at(starts), at(ends - 1)
    if rule != "share":
        return np.bincount(first if rule == "first" else last, minlength=n + 1).astype(float)
    whole = (first == last) & (first < n)
    counts = np.bincount(first[whole], minlength=n + 1).astype(float)
    for start, end in zip(starts[~whole], ends[~whole]):
        np.add.at(counts, at(np.arange(start, end)), 1 / (end - start))
    return counts
