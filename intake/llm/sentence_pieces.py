"""SentencePiece encoding of whole texts, as a relational lattice of words and pieces.

Each word is exploded into its substrings, these are joined to the table of pieces, and the
pieces found, grouped by word again, are folded into the word's encoding.  A word ends where no
piece holds the two characters on both sides, so the words of a text are encoded one by one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intake.llm.tables import texts_of

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
BLOCK_CHARS = 48_000_000  # texts that share one list of distinct words
SHARED_PARTITIONS = 1000  # input partitions that share the encoding of a word
LATTICE_GROWTH = 8  # a word grows so much in the lattice that its rows are dealt over this many times more partitions
WINDOW = 128  # characters; longer words are exploded window by window


def model_path(folder: str | None = None) -> str:
    """The model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


@cache
def _model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@cache
def surfaces(path: str) -> list[bytes]:
    """What each id stands for, a space still being SPACE."""
    model = _model(path)
    pieces = [model.id_to_piece(k) for k in range(model.vocab_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(k) else b"" if model.is_control(k) else p.encode() for k, p in enumerate(pieces)]


def piece_table(path: str) -> list[tuple[str, int, float]]:
    """(piece, id, score) of the pieces that text can give, without those for single bytes.

    In a model of merges, a piece that no two pieces of its score or better form is never reached.
    """
    model = _model(path)
    found = {model.id_to_piece(k): (k, model.get_score(k)) for k in range(model.vocab_size())
             if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))}

    def reached(piece: str) -> bool:
        score = found[piece][1]
        better = lambda part: len(part) == 1 or part in found and found[part][1] >= score
        return len(piece) == 1 or any(better(piece[:k]) and better(piece[k:]) for k in range(1, len(piece)))

    return [(p, *v) for p, v in found.items() if reached(p)]


@cache
def _neighbours(path: str) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character, 0 if it is in no piece, and which two follow one another in some piece."""
    pieces = [p for p, _, _ in piece_table(path)]
    characters = sorted({ord(c) for p in pieces for c in p})
    numbers = np.zeros(0x110000, np.int32)
    numbers[characters] = np.arange(1, len(characters) + 1)
    joined = np.zeros((len(characters) + 1,) * 2, bool)
    for p in pieces:
        at = numbers[[ord(c) for c in p]]
        joined[at[:-1], at[1:]] = True
    return numbers, joined


def words_of(text: str, path: str) -> list[str]:
    """``text`` with SPACE for spaces, cut wherever no piece can reach across."""
    if not text:
        return []
    numbers, joined = _neighbours(path)
    marked = SPACE + text.replace(" ", SPACE)
    at = numbers[np.frombuffer(marked.encode("utf-32-le"), "<u4")]
    cuts = (np.flatnonzero(~joined[at[:-1], at[1:]]) + 1).tolist()
    return [marked[a:b] for a, b in zip([0, *cuts], [*cuts, len(marked)])]


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed, all low bytes first: most numbers are small."""
    return zstandard.compress(numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), 9)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), "u1").reshape(4, -1).T).view("<u4").ravel()


def fold_merges(edges: Column, length: Column) -> Column:
    """The ids of a word under a model of merges.

    Merges happen from the best score down, from left to right.  A piece forms if both
    its ends are still borders when its turn comes; the borders inside it then go.
    """
    ordered = F.sort_array(edges)
    borders = F.unhex(F.repeat(F.lit("01"), length + 1))
    border = lambda cuts, at: F.substring(cuts, at + 1, F.lit(1)) == F.lit(b"\x01")
    inside = lambda e: F.unhex(F.repeat(F.lit("00"), e["size"] - 1))
    merge = lambda cuts, e: F.when((e["size"] > 1) & border(cuts, e.start) & border(cuts, e.start + e["size"]),
                                   F.overlay(cuts, inside(e), e.start + 2)).otherwise(cuts)
    left = lambda cuts: F.filter(edges, lambda e: F.substring(cuts, e.start + 1, e["size"] + 1) == F.concat(F.lit(b"\x01"), inside(e), F.lit(b"\x01")))
    placed = lambda cuts: F.sort_array(F.transform(left(cuts), lambda e: F.struct(e.start.alias("start"), e.ids.alias("ids"))))
    return F.aggregate(ordered, borders, merge, lambda cuts: F.flatten(placed(cuts).ids))


def fold_viterbi(edges: Column, length: Column) -> Column:
    """The ids of a word under a unigram model: the path of pieces with the greatest sum of scores."""
    ordered = F.sort_array(F.transform(edges, lambda e: F.struct(e.start.alias("start"), e["size"].alias("size"), (-e.rank).alias("score"), e.ids.alias("ids"))))
    state = lambda score, ids: F.struct(score.alias("score"), ids.alias("ids"))
    none = F.array().cast("array<int>")
    first = F.transform(F.sequence(F.lit(0), length), lambda k: state(F.when(k == 0, F.lit(0.0)).otherwise(F.lit(float("-inf"))), none))

    def extend(best: Column, e: Column) -> Column:
        start = F.get(best, e.start)
        score = start.score + e.score
        return F.transform(best, lambda x, k: F.when((k == e.start + e["size"]) & (score > x.score), state(score, F.concat(start.ids, e.ids))).otherwise(x))

    return F.get(F.aggregate(ordered, first, extend), length).ids


def encode_words(words: DataFrame, keys: list[str], pieces: DataFrame, longest: int, fold=fold_merges, carry: tuple[str, ...] = ()) -> DataFrame:
    """(keys, carry, ids) for words given as (keys, carry, at, text, own, length).

    ``text`` begins at character ``at`` of a word of ``length`` characters, and the first ``own``
    characters of it start substrings here; a long word has several such rows.
    A character that is no piece gives the ids of its bytes.  The columns ``carry`` travel with a word's first character.
    """
    starts = words.select(*keys, *carry, "length", "at", "text", F.explode(F.sequence(F.lit(0), F.col("own") - 1)).alias("from"))
    room = F.least(F.lit(longest), F.char_length("text") - F.col("from"))
    sizes = starts.select(*keys, *carry, "length", "at", "text", "from", F.explode(F.sequence(F.lit(1), room)).alias("size"))
    first = (F.col("at") == 0) & (F.col("from") == 0) & (F.col("size") == 1)
    exploded = sizes.select(*keys, *[F.when(first, F.col(c)).alias(c) for c in carry], "length", (F.col("at") + F.col("from")).alias("start"), "size",
                            F.substring(F.col("text"), F.col("from") + 1, F.col("size")).alias("piece"))
    # The vocabulary is a fixed file of some ten thousand pieces.
    found = exploded.join(F.broadcast(pieces), "piece", "left").where("id is not null or size = 1")
    octets = F.hex(F.encode("piece", "UTF-8"))
    codes = F.transform(F.sequence(F.lit(1), F.length(octets), F.lit(2)), lambda k: F.conv(F.substring(octets, k, F.lit(2)), 16, 10).cast("int") + 3)
    ids = F.when(F.col("id").isNotNull(), F.array("id")).otherwise(codes)
    rank = -F.coalesce("score", F.lit(-1e6))
    edges = found.groupBy(*keys, "length").agg(F.collect_list(F.struct(rank.alias("rank"), "start", "size", ids.alias("ids"))).alias("edges"),
                                                *[F.first(c, ignorenulls=True).alias(c) for c in carry])
    return edges.select(*keys, *carry, fold(F.col("edges"), F.col("length")).alias("ids"))


def encode(docs: DataFrame, id: str = "doc_id", text: str = "text", tokenizers: str | None = None, decoded: str | None = None) -> DataFrame:
    """(id, ids) with the piece ids of each whole text; a null or empty text has none.

    ``decoded`` names a further column for the text that the ids decode to, as :func:`decode` gives it.  The tasks that put
    the ids together then decode them too; a column of :func:`decode` would need a second Python process beside each.

    Documents are gathered into blocks that list their distinct words once.  The lists of many
    blocks are brought together, so that the lattice sees a word once for all of them, and each
    block gets the encodings of its words back.  A frequent word counts once a block, and once
    per SHARED_PARTITIONS in the lattice, so it is no hot key.  ``docs`` must give the same rows in
    the same order when it is read again, as a table does.
    """
    path = model_path(tokenizers)
    table = piece_table(path)
    longest = max(len(p) for p, _, _ in table)
    spark = docs.sparkSession
    pieces = spark.createDataFrame(table, "piece string, id int, score double")
    own = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in groupby(texts_of(batches, BLOCK_CHARS), itemgetter(0)):
            words = iter(dict.fromkeys(chain.from_iterable(words_of(text, path) for _, _, text in rows)))
            for start in count(0, 10_000):
                some = list(islice(words, 10_000))
                if not some:
                    break
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(some)), pa.array(range(start, start + len(some)), pa.int32()), pa.array(some, pa.string())],
                                                 names=["block", "number", "word"])

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in groupby(texts_of(batches, BLOCK_CHARS), itemgetter(0)):
            index: dict[str, int] = {}
            ids, found = [], []
            for _, key, text in rows:
                ids.append(key)
                found.append(np.array([index.setdefault(w, len(index)) for w in words_of(text, path)], "<u4"))
            del index
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([[len(f) for f in found]], pa.list_(pa.int64())),
                                              pa.array([_packed(np.concatenate(found))], pa.binary())], names=["block", "doc_ids", "sizes", "numbers"])

    listed = own.mapInArrow(list_words, "block long, number int, word string")
    digest = F.unhex(F.md5(F.encode("word", "UTF-8")))
    partitions = LATTICE_GROWTH * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = listed.withColumn("share", F.floor(F.shiftright("block", 32) / SHARED_PARTITIONS)).repartition(partitions, digest, "share").withColumn("digest", digest)
    words = dealt.groupBy("digest", "share").agg(F.first("word").alias("word"), F.collect_list(F.struct("block", "number")).alias("places"))
    words = words.withColumn("length", F.char_length("word"))
    windows = words.select("digest", "share", "places", "length", "word", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(WINDOW))).alias("at"))
    windows = windows.select("digest", "share", "places", "length", "at", F.substring(F.col("word"), F.col("at") + 1, F.lit(WINDOW + longest - 1)).alias("text"),
                             F.least(F.lit(WINDOW), F.col("length") - F.col("at")).alias("own"))
    encoded = encode_words(windows, ["digest", "share"], pieces, longest, carry=("places",)).select(F.inline("places"), "ids")
    numbered = own.mapInArrow(number_words, "block long, doc_ids array<long>, sizes array<long>, numbers binary")

    def assemble(block: pa.Table, words: pa.Table) -> pa.Table:
        doc_ids, sizes = (block.column(c).combine_chunks().flatten() for c in ("doc_ids", "sizes"))
        numbers = _unpacked(block.column("numbers")[0].as_py())
        lists = words.sort_by("number").column("ids").combine_chunks()
        offsets, values = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
        lengths, ends_of_texts, batches = np.diff(offsets), np.r_[0, sizes.to_numpy().cumsum()], []
        for start in range(0, len(doc_ids), 500):
            texts = ends_of_texts[start:start + 501]
            given = numbers[texts[0]:texts[-1]]
            n = lengths[given]
            ends = n.cumsum()
            ids = values[np.repeat(offsets[given] - ends + n, n) + np.arange(n.sum())] if len(given) else np.zeros(0, np.int32)
            rows = pa.ListArray.from_arrays(pa.array(np.r_[0, ends][texts - texts[0]], pa.int32()), pa.array(ids, pa.int32()))
            columns = {"id": doc_ids[start:start + 500], "ids": rows} | ({decoded: texts_from(rows, path)} if decoded else {})
            batches.append(pa.RecordBatch.from_pydict(columns))
        return pa.Table.from_batches(batches)

    schema = "id long, ids array<int>" + (f", `{decoded}` string" if decoded else "")
    return numbered.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assemble, schema)


def texts_from(lists: pa.Array, path: str) -> pa.Array:
    """The text of each list of piece ids."""
    # The surfaces taken one after another lie in one buffer, already joined.
    taken = pa.array(surfaces(path), pa.large_binary()).take(lists.flatten())
    _, offsets, data = taken.buffers()
    ids_before = np.r_[0, pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).cumsum()]
    ends = np.frombuffer(offsets, np.int64)[ids_before].tolist() if len(taken) else [0] * len(ids_before)
    joined = memoryview(data or b"")
    found = [str(joined[a:b], "utf-8", "replace").replace(SPACE, " ").removeprefix(" ") for a, b in zip(ends, ends[1:])]
    return pa.array(found, pa.string())


def decode(ids: Column, tokenizers: str | None = None) -> Column:
    """The text of piece ids; bytes that are no valid UTF-8 become the replacement character."""
    path = model_path(tokenizers)

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return texts_from(lists, path)

    return text.asNondeterministic()(ids)
