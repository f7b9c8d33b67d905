"""Documents scored by the cross-entropy difference of two language models.

Both models predict a token from the two before it, so they see words, their order and
phrasing.  One has read a target, the other all documents.  They share one vocabulary, the
byte-level BPE ids, and one way of smoothing, so their losses can be subtracted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.llm.tables import blocks_of, stage
from intake.llm.tokens import encode, encoder, ranks_path

UNIT_BITS = 16  # a token takes one unit, its id plus one; zero stands before the start of a text
LAST = (1 << UNIT_BITS) - 1
ANYWHERE = 1 << 3 * UNIT_BITS  # in place of the two tokens before
BLOCK_CHARS = 8_000_000  # texts that share one list of distinct runs
BUCKET_TOKENS = 2_000_000  # tokens whose runs are summed at once
SMOOTHING = 10.0


def runs(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each token with the two before it in its text, packed into 48 bits."""
    units = tokens.astype(np.int64) + 1
    place = np.arange(len(units)) - np.repeat(sizes.cumsum() - sizes, sizes)
    packed = units.copy()
    for k in (1, 2):
        packed[k:] |= np.where(place[k:] >= k, units[:-k], 0) << UNIT_BITS * k
    return packed


def lookups(distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys whose counts predict these sorted runs, and the places of each run's three keys.

    A prediction needs the counts of the run, of its first two tokens whatever
    follows (a last unit of zero), and of its last token anywhere.
    """
    keys, places, size = [], [], 0
    for level in (distinct, distinct & ~LAST, distinct & LAST | ANYWHERE):
        found, at = np.unique(level, return_inverse=True)
        keys.append(found)
        places.append(at + size)
        size += len(found)
    return np.concatenate(keys), np.stack(places)


def totals_of(places: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The count of each key, from those of the runs."""
    return sum(np.bincount(place, counts, size) for place in places).astype(np.int64)


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys by bucket, and each key's bucket in that order."""
    mixed = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    bucket = (mixed % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def pack(values: np.ndarray) -> bytes:
    """Numbers in little space: first all their first bytes, then all their second bytes, and so on."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(pa.input_stream(packed.as_buffer(), compression="zstd").read(), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def read_block(rows: pa.RecordBatch | pa.Table, row: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, whether each is of the target, their numbers of tokens, and all tokens."""
    ids, targets, sizes = (rows[c][row].values for c in ("ids", "targets", "sizes"))
    return ids, targets.to_numpy(zero_copy_only=False), sizes.to_numpy(), unpack(rows["tokens"][row], np.uint8).view("<u2")


def score(docs: DataFrame, target: str, id: str = "doc_id", text: str = "text", smoothing: float = SMOOTHING,
          tokenizers: str | None = None) -> DataFrame:
    """(id, n_tokens, score): the mean loss difference per token; the lower, the more like the target.

    The column ``target`` tells which documents the target model reads; the other model reads all.
    A document is scored by what both have read in the other documents, so that belonging to
    the target is no advantage in itself.  A null or empty text has no tokens and the score zero.

    A model's chance for a token is its count after the two before it, with
    ``smoothing`` further counts spread by how frequent each token is in the
    model's own text, each token of the vocabulary having been seen once more.

    Documents are gathered into blocks that send each distinct run once.  Its count in the other
    blocks returns to the block, so neither model is ever held in one place.
    """
    path = ranks_path(tokenizers)
    vocabulary = encoder(path).n_vocab

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, texts in blocks_of(batches, BLOCK_CHARS):
            found = [np.array(encode(t, path), "<u2") for t in texts]
            columns = [block, [r["id"] for r in rows], [bool(r["target"]) for r in rows], [len(f) for f in found], pack(np.concatenate(found).view(np.uint8))]
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)], names=names)

    names = ["block", "ids", "targets", "sizes", "tokens"]
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()]
    own = docs.select(F.struct(F.col(id).cast("long").alias("id"), F.col(target).alias("target")), F.col(text))
    blocks = stage(own.mapInArrow(gather, "block long, ids array<long>, targets array<boolean>, sizes array<long>, tokens binary"), "tokens")
    read = blocks.select(F.inline(F.arrays_zip("targets", "sizes")))
    totals = read.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in (("t", F.when(F.col("targets"), F.col("sizes"))), ("n", F.col("sizes")))]).first().asDict()
    buckets = 1 + totals["n"] // BUCKET_TOKENS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, targets, sizes, tokens = read_block(batch, row)
                distinct, at = np.unique(runs(tokens, sizes), return_inverse=True)
                keys, places = lookups(distinct)
                order, bucket = by_bucket(keys, buckets)
                n, t = (totals_of(places, np.bincount(a, minlength=len(distinct)), len(keys))[order] for a in (at, at[np.repeat(targets, sizes)]))
                found, starts = np.unique(bucket, return_index=True)
                parts = [[pack(p) for p in np.split(c, starts[1:])][:len(found)] for c in (keys[order], t, n)]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), batch["block"][row].as_py())), *(pa.array(p, pa.binary()) for p in parts)],
                                                 names=["bucket", "block", "keys", "t", "n"])

    def add(rows: pa.Table) -> pa.Table:
        parts = {c: [unpack(x) for x in rows[c]] for c in ("keys", "t", "n")}
        distinct, at = np.unique(np.concatenate(parts["keys"]), return_inverse=True)
        ends = np.cumsum([len(k) for k in parts["keys"]])[:-1]
        others = []
        for c in ("t", "n"):
            own = np.concatenate(parts[c])
            total = np.bincount(at, own, len(distinct)).astype(np.int64)  # exact up to 2**53
            others.append(pa.array([pack(p) for p in np.split(total[at] - own, ends)], pa.binary()))
        return pa.table([rows["bucket"], rows["block"], *others], names=["bucket", "block", "t", "n"])

    def rate(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, targets, sizes, tokens = read_block(block, 0)
        distinct, at = np.unique(runs(tokens, sizes), return_inverse=True)
        keys, places = lookups(distinct)
        order, _ = by_bucket(keys, buckets)
        answers = answers.sort_by("bucket")
        pairs, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(distinct) + at, return_counts=True)
        owner, run = np.divmod(pairs, max(len(distinct), 1))
        own = []  # how often the document itself has each key
        for place in places:
            _, same = np.unique(owner * len(keys) + place[run], return_inverse=True)
            own.append(np.bincount(same, times)[same])
        losses = []
        for c, member in (("t", targets), ("n", np.ones_like(targets))):
            counts = totals_of(places, np.bincount(at[np.repeat(member, sizes)], minlength=len(distinct)), len(keys))
            counts[order] += np.concatenate([np.zeros(0, np.int64), *map(unpack, answers[c])])
            seen, before, anywhere = (counts[place[run]] - n * member[owner] for place, n in zip(places, own))
            total = totals[c] - (sizes * member)[owner]
            losses.append(-np.log((seen + smoothing * (anywhere + 1) / (total + vocabulary)) / (before + smoothing)))
        sums = np.bincount(owner, times * (losses[0] - losses[1]), len(sizes))
        return pa.table([ids, pa.array(sizes), pa.array(sums / np.maximum(sizes, 1))], names=["id", "n_tokens", "score"])

    counted = blocks.mapInArrow(count, "bucket long, block long, keys binary, t binary, n binary")
    answers = counted.groupBy("bucket").applyInArrow(add, "bucket long, block long, t binary, n binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(rate, "id long, n_tokens long, score double")
