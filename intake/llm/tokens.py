"""Whole texts as token ids of a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's authors split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
# Unicode's white space, as \s in PATTERN.  The matcher of PATTERN runs out of stack on very long runs of it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary's rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


@cache
def encoder(path: str):
    """The encoding of a rank file; each worker process loads it once."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, path: str) -> list[int]:
    """The token ids of a whole text; names of special tokens in it are ordinary text.

    PATTERN makes one part of a run of white space, without its last character if
    something follows; such long runs are handed to the merges directly.
    """
    known, ids, start = encoder(path), [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += known.encode_ordinary(text[start:run.start()])
        ids += known._encode_single_piece(text[run.start():end])
        start = end
    return ids + known.encode_ordinary(text[start:]) if start else known.encode_ordinary(text)


@cache
def token_bytes(path: str) -> np.ndarray:
    """The number of bytes of each token id."""
    known = encoder(path)
    return np.array([len(known.decode_single_token_bytes(k)) for k in range(known.n_vocab)], np.int64)


def token_pieces(docs: DataFrame, capacity: int, end_id: int, id: str = "doc_id", text: str = "text",
                 tokenizers: str | None = None) -> DataFrame:
    """(id, piece, start, length, ids) for the pieces of each document's tokens, its end mark included.

    A document of up to ``capacity`` tokens is one piece.  A longer one is cut so
    that all pieces but the first are full.  ``ids`` holds the piece's token ids as
    little-endian unsigned 32-bit numbers.  A null text is an empty one: its only
    token is the end mark.  Names of special tokens in a text are ordinary text.
    """
    path = ranks_path(tokenizers)

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids: binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        per_text, pieces, starts, lengths, ids = [0], [], [], [], []
        for value in texts.to_pylist():
            found = np.array([*encode(value or "", path), end_id], "<u4")
            bounds = [0, *range(len(found) % capacity or capacity, len(found) + 1, capacity)]
            for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                pieces.append(k)
                starts.append(a)
                lengths.append(b - a)
                ids.append(found[a:b].tobytes())
            per_text.append(len(pieces))
        rows = pa.StructArray.from_arrays([pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                                           pa.array(ids, pa.binary())], names=["piece", "start", "length", "ids"])
        return pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), rows)

    return docs.select(F.col(id).alias("id"), cut.asNondeterministic()(F.col(text)).alias("cut")).select("id", F.inline("cut"))
