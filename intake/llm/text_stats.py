"""Statistics of whole texts, computed on Arrow batches inside the tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = b"#*$%&|<>"
WORD_SPACE = b" \t\n\x0b\x0c\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHAPES = ("n_lines", "n_distinct_words", "top_word", "upper", "lower", "digits", "marks", "stops", "bars", "wide",
          "symbol_words", "shout_words", "longest_line")

# Classes of UTF-8 bytes.
_SPACE, _SYMBOL, _UPPER, _LOWER, _DIGIT, _MARK, _STOP, _BAR, _WIDE, _INNER, _OTHER = range(11)
_CLASS = np.full(256, _OTHER, np.uint8)
for _chars, _name in ((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER), (b"abcdefghijklmnopqrstuvwxyz", _LOWER),
                      (b"0123456789", _DIGIT), (b"!?", _MARK), (b".,;:", _STOP), (SYMBOLS, _SYMBOL), (b"|", _BAR),
                      (WORD_SPACE, _SPACE)):
    _CLASS[list(_chars)] = _name
_CLASS[128:192] = _INNER
_CLASS[192:] = _WIDE


def repeated_words(ids: np.ndarray, window: int = 3) -> int:
    """Words that lie in a window of ``window`` words found twice or more, each counted once."""
    n = len(ids) - window + 1
    if n < 2:
        return 0
    keys = ids[:n]
    for k in range(1, window):
        if int(keys.max()) >= 2**31:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = (keys << 31) | ids[k:k + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    if not same.any():
        return 0
    found = np.zeros(n, bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    covered = np.zeros(len(ids), bool)
    for k in range(window):
        covered[k:k + n] |= found
    return int(covered.sum())


def count_text(text: bytes | None, shapes: bool) -> tuple[int, ...]:
    """COUNTS of one text, then SHAPES if asked for; a null text counts as an empty one."""
    text = text or b""
    words = text.split()
    kinds = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=11)
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    lines = text.split(b"\n")
    seen: set[bytes] = set()
    again = 0
    for line in lines:
        if line in seen:
            again += bool(line.strip())
        else:
            seen.add(line)
    counts = (len(words), len(text) - int(kinds[_INNER]) - int(kinds[_SPACE]), int(kinds[_SYMBOL] + kinds[_BAR]), again,
              repeated_words(ids))
    if not shapes:
        return counts
    top = int(np.bincount(ids).max()) if words else 0
    symbol_words = sum(w[-1] in SYMBOLS for w in words)
    shouts = sum(w[-1] == 33 for w in words)
    return counts + (len(lines), len(index), top, *(int(kinds[k]) for k in (_UPPER, _LOWER, _DIGIT, _MARK, _STOP, _BAR, _WIDE)),
                     symbol_words, shouts, max(map(len, lines)))


def text_counts(text: Column, shapes: bool = False) -> Column:
    """A struct of COUNTS, and of SHAPES if asked for, of the whole text."""
    names = COUNTS + SHAPES if shapes else COUNTS

    @F.arrow_udf(T.StructType([T.StructField(n, T.LongType()) for n in names]))
    def counts(texts: pa.Array) -> pa.Array:
        rows = [count_text(t, shapes) for t in texts.cast(pa.binary()).to_pylist()]
        table = np.array(rows, np.int64).reshape(len(rows), len(names))
        return pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(len(names))], names=list(names))

    # Spark may copy a deterministic function into a filter and so run it twice.
    return counts.asNondeterministic()(text)
