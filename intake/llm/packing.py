"""Best-fit packing of pieces into sequences, after a Martello-Toth reduction."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intake.llm.tables import stage

GROUP_ROWS = 200_000  # pieces of one length that one window ranks

Pattern = tuple[int, ...]  # the lengths that share a sequence, in order


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in one of as few sequences as possible.

    Pieces of one length are interchangeable, so the packing is worked out from
    the number of pieces of each length, at most ``capacity`` numbers whatever the
    data volume.  The pieces are then numbered within their length and take the
    places in that order.  Many pieces of one length are numbered in groups of about
    GROUP_ROWS, each from where the group before ends.

    Each piece is used once, repeated rows too.  An empty table gives an empty one.
    Lengths must lie between 1 and ``capacity``.
    """
    pieces = stage(pieces, "pieces")
    size = F.col(length)
    counts = {r[0]: r[1] for r in pieces.groupBy(size).count().collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    lengths, firsts, sequences, offsets = places(pack_lengths(counts, capacity))

    groups = F.lit([1 + counts.get(n, 0) // GROUP_ROWS for n in range(capacity + 1)])
    mark = F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns])
    marked = pieces.withColumn("_mark", mark).withColumn("_group", F.pmod("_mark", F.get(groups, size.cast("int"))))
    before = _group_starts(marked.groupBy(size.alias("n"), "_group").count().collect())
    group_keys, group_firsts = before

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(size: pa.Array, group: pa.Array, number: pa.Array) -> pa.Array:
        size, group, number = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (size, group, number))
        number = number - 1 + group_firsts[np.searchsorted(group_keys, size << 40 | group)]
        at = np.searchsorted(lengths << 48 | firsts, size << 48 | number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + number - firsts[at]), pa.array(offsets[at])],
                                          names=["sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy(size, "_group").orderBy("_mark"))
    placed = marked.withColumn("_number", number).withColumn("_place", place.asNondeterministic()(size, "_group", "_number"))
    own = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*own, "_place.sequence_id", "_place.offset")


def _group_starts(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of (length, group), and the pieces of that length in the groups before."""
    rows = sorted(tuple(r) for r in rows)
    used: Counter = Counter()
    firsts = []
    for n, _, count in rows:
        firsts.append(used[n])
        used[n] += count
    return np.array([n << 40 | group for n, group, _ in rows], np.int64), np.array(firsts, np.int64)


def places(patterns: dict[Pattern, int]) -> tuple[np.ndarray, ...]:
    """Runs of places as sorted arrays: length, number of its first piece, its sequence, offset there."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns.items():
        offset = 0
        for n in pattern:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack_lengths(counts: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """How often each pattern of lengths is used, so that ``counts`` pieces of each length are packed."""
    left = Counter({n: c for n, c in counts.items() if c})
    packed = reduce_dominated(left, capacity)
    packed.update(best_fit(left, capacity))
    return packed


def reduce_dominated(left: Counter, capacity: int) -> Counter:
    """Fix the sets that provably belong to some best packing, and take them out of ``left``.

    A piece beside which nothing fits is alone.  A piece and the largest partner that fits are
    fixed if no set of pieces that fits beside the piece is larger than the partner:
    in any packing, that set and the partner can then change places.  Fixing
    pieces makes room for more such proofs, so the search repeats until none is left.
    """
    fixed: Counter = Counter()
    found = True
    while found:
        found = False
        for n in sorted(left, reverse=True):
            while left[n] > 0:
                partner, times = _dominating(left, n, capacity - n)
                if not times:
                    break
                pattern = (n, partner) if partner else (n,)
                fixed[pattern] += times
                left.subtract({k: times * pattern.count(k) for k in set(pattern)})
                found = True
        for n in [n for n, c in left.items() if not c]:
            del left[n]
    return fixed


def _dominating(left: Counter, n: int, room: int) -> tuple[int, int]:
    """The partner (0: none) that dominates all other company of ``n``, and how many such pairs there are."""
    fitting = [k for k, c in left.items() if k <= room and c > (k == n)]
    if not fitting:
        return 0, left[n]
    partner = max(fitting)
    times = left[n] // 2 if partner == n else min(left[n], left[partner])
    if partner == room:
        return partner, times
    sums, within = 1, (1 << room + 1) - 1
    for k in fitting:  # all sums of these lengths, as bits; repeats beyond their number only make the proof stricter
        step = k
        while step <= room:
            sums |= sums << step & within
            step *= 2
    return (partner, times) if sums.bit_length() - 1 <= partner else (0, 0)


def best_fit(left: Counter, capacity: int) -> Counter:
    """Pack by decreasing length, each piece where the least room remains."""
    open_: dict[int, Counter] = defaultdict(Counter)  # by room that remains
    for n in sorted(left, reverse=True):
        count = left[n]
        while count:
            room = min((r for r, found in open_.items() if r >= n and found), default=None)
            if room is None:
                each = min(count, capacity // n)
                times = count // each
                open_[capacity - n * each][(n,) * each] += times
                count -= times * each
                continue
            pattern, there = open_[room].popitem()
            times = min(there, count)
            if there > times:
                open_[room][pattern] = there - times
            open_[room - n][(*pattern, n)] += times
            count -= times
    return sum(open_.values(), Counter())
