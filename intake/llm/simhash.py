"""Near-duplicate documents by SimHash fingerprints, linked by meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intake.llm.components import connected_components
from intake.llm.tables import stage

SEED = 42
BITS = 64
NEIGHBOURS = 8  # fingerprints of one screening key compared one by one; larger groups all pass the screen


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; no words: zero."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()  # bytes: changes A-Z only, splits at ASCII white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint_of(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of each text; a null text counts as an empty one."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return of.asNondeterministic()(text)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component, root) for each document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component`` is the smallest id that links reach.  Equal fingerprints are one
    node from the start, so copies are never paired.  Empty texts share the
    fingerprint zero and are copies of each other.  Repeated rows stay repeated.
    Where documents share an id, groups may share a component; ``root``, a fingerprint, tells them apart.
    """
    found = stage(docs.select(F.col(id).alias("id"), fingerprint_of(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    nodes = found.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(ball_links(nodes.select("fingerprint"), max_bits))
    rooted = stage(nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")), "groups")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    return found.join(rooted.join(smallest, "root").select("fingerprint", "component", "root"), "fingerprint").select(
        "id", "fingerprint", "component", "root")


def ball_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` of each other, directly or in steps.

    Every fingerprint emits all variants within half of ``max_bits``.  Two
    fingerprints within ``max_bits`` share a variant, and those that share one are
    within twice the half radius.  The fingerprints of a variant are therefore
    linked as a chain, each to the next, instead of in all pairs.

    Only fingerprints that pass :func:`screen` emit variants: the others provably
    have no partner.
    """
    radius = (max_bits + 1) // 2
    masks = _masks(BITS, radius)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _slices(batches, 256):
            yield _batch(("variant", "fingerprint"), (own[:, None] ^ masks).ravel(), np.repeat(own, len(masks)))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, prints in _runs(batches, 1):
            near = (keys[1:] == keys[:-1]) & (_distance(prints[1:], prints[:-1]) <= max_bits)
            yield _batch(("a", "b"), *np.unique(np.stack([prints[:-1][near], prints[1:][near]]), axis=1))

    emitted = screen(nodes, max_bits).mapInArrow(variants, "variant long, fingerprint long")
    if max_bits % 2:  # the half radius is rounded up, so neighbours in a chain may be too far apart
        a, b = emitted, emitted.withColumnRenamed("fingerprint", "other")
        pairs = a.join(b, "variant").where("fingerprint < other").select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
        return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()
    return _by_key(emitted, "variant").mapInArrow(chain, "a long, b long").distinct()


def screen(nodes: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that can have a partner within ``max_bits``.

    Of two such fingerprints, one half differs in at most half of the bits, and so
    meets in the middle itself: each half emits its variants within a quarter.
    Fingerprints that share a variant of a half are compared in full.  In groups of
    more than NEIGHBOURS + 1 all pass uncompared, so that no group is paired up.
    """
    half = BITS // 2
    masks = _masks(half, (max_bits // 2 + 1) // 2)

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _slices(batches, 8192):
            bits = own.view(np.uint64)
            low, high = (bits & np.uint64(2**half - 1)).view(np.int64), (bits >> np.uint64(half)).view(np.int64)
            keys = np.stack([low[:, None] ^ masks, (high[:, None] ^ masks) | 1 << half], axis=1)
            yield _batch(("half", "fingerprint"), keys.ravel(), np.repeat(own, 2 * len(masks)))

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, prints in _runs(batches, NEIGHBOURS + 1):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            passed = np.repeat(sizes > NEIGHBOURS + 1, sizes)
            for k in range(1, min(NEIGHBOURS, len(keys) - 1) + 1):
                near = (keys[k:] == keys[:-k]) & (_distance(prints[k:], prints[:-k]) <= max_bits)
                passed[k:] |= near
                passed[:-k] |= near
            yield _batch(("fingerprint",), np.unique(prints[passed]))

    emitted = nodes.mapInArrow(halves, "half long, fingerprint long")
    return _by_key(emitted, "half").mapInArrow(partners, "fingerprint long").distinct()


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits that differ; of a signed number, numpy would count the bits of the absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _masks(bits: int, radius: int) -> np.ndarray:
    """All patterns of at most ``radius`` of the lowest ``bits`` bits."""
    found = [sum(1 << k for k in flips) for r in range(radius + 1) for flips in combinations(range(bits), r)]
    return np.array(found, np.uint64).view(np.int64)


def _by_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key, "fingerprint")


def _batch(names: tuple[str, ...], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=list(names))


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        for start in range(0, len(values), size):
            yield values[start:start + size]


def _runs(batches: Iterator[pa.RecordBatch], carry: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(key, fingerprint) arrays of sorted batches, each starting with the last ``carry`` + 1 rows of the one before."""
    keys = prints = np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys[-carry - 1:], batch.column(0).to_numpy(zero_copy_only=False)])
        prints = np.concatenate([prints[-carry - 1:], batch.column(1).to_numpy(zero_copy_only=False)])
        yield keys, prints
