"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are cut into blocks of turns, one column for each place in a block.  A ROLLUP over these
columns aggregates every prefix within a block at once; a later block is keyed by the node that the
earlier ones lead to, so conversations of any length take the same number of steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intake.llm.ordered import with_places
from intake.llm.tables import stage
from intake.operators.sequence import running_sum

BLOCK_TURNS = 8
CHUNK_BLOCKS = 1 << 16  # blocks of one conversation that a task may hold
CHUNK_IDS = 1 << 16  # conversation ids that are joined into one text
KEY = "decimal(38,0)"


def node_key(*parts: Column) -> Column:
    """A number of 96 bits for the given values; nulls are passed over."""
    high, low = (F.xxhash64(F.lit(seed), *parts) for seed in (0, 1))
    return high.cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + low.bitwiseAND(2**32 - 1).cast("decimal(10,0)")


def turn_blocks(turns: DataFrame, width: int) -> DataFrame:
    """(id, block, t1 to t<width>, prior) from (id, place, turn), ``prior`` being the node before the block."""
    cells = turns.groupBy("id", F.expr(f"place div {width}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "turn"))).alias("cells"))
    wide = cells.select("id", "block", *[F.get("cells", F.lit(k))["turn"].alias(f"t{k + 1}") for k in range(width)])
    keyed = stage(wide.withColumn("own", node_key("block", *wide.columns[2:])), "blocks")
    return running_sum(keyed, key="id", order="block", value="own", out="prior", chunk_lines=CHUNK_BLOCKS, inclusive=False).withColumn(
        "prior", F.col("prior").cast(KEY)).drop("own")


def prefixes(blocks: DataFrame, width: int, measures: list[str]) -> DataFrame:
    """One row for each distinct prefix of one turn or more: key, parent, depth, last (its last turn) and ``measures``."""
    turns = [f"t{k + 1}" for k in range(width)]
    found = blocks.sparkSession.sql(
        f"SELECT block, prior, {', '.join(turns)}, {width} - bit_count(grouping_id()) AS level, {', '.join(measures)} FROM {{blocks}} "
        f"GROUP BY block, prior, t1, ROLLUP ({', '.join(turns[1:])})", blocks=blocks)
    last = F.get(F.array(*turns), F.col("level") - 1)
    above = [F.when(F.col("level") > k + 1, F.col(t)) for k, t in enumerate(turns)]
    # Shorter conversations leave the last columns of their block empty; those groups are no prefixes.
    return found.where(last.isNotNull()).select(
        (F.col("prior") + node_key("block", *turns)).cast(KEY).alias("key"),
        F.when(F.col("level") == 1, F.col("prior")).otherwise(F.col("prior") + node_key("block", *above)).cast(KEY).alias("parent"),
        (F.col("block") * width + F.col("level")).alias("depth"), last.alias("last"), *found.columns[3 + width:])


def id_digests(ends: DataFrame) -> DataFrame:
    """(key, digest) from (key, id): the SHA-256 of each key's ids in ascending order, joined by commas.

    The ids are sorted and joined in many tasks, also those of one key.  Only the digest itself reads the
    texts of a key one after the other, a batch at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {}
            for key, id in zip(*(c.to_pylist() for c in batch.columns)):
                rows.setdefault(key, []).append(id)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows, pa.decimal128(38, 0)), pa.array([v[0] for v in rows.values()], pa.int64()),
                pa.array([",".join(map(str, v)) for v in rows.values()], pa.string())], names=["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if key == current:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256(ids.encode())
            yield _digests(done)
        if state:
            yield _digests([(current, state.hexdigest())])

    texts = ends.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(join, f"key {KEY}, first long, ids string")
    return texts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, f"key {KEY}, digest string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.decimal128(38, 0)), pa.array([d for _, d in rows], pa.string())],
                                      names=["key", "digest"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text", width: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), from the empty one on.

    A conversation's turns are ordered by ``turn``, null first; equal ones by role, then by a digest of the text.
    Null roles and texts are empty ones, repeated rows are repeated turns, and rows without an id belong to no
    conversation.  ``conversations`` may name ids without turns.  Without any conversation there are no nodes.

    A node is named by its smallest member and its depth.  Columns: ``id``, ``depth``, ``parent_id`` (the parent's
    smallest member, null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (in its subtree, itself included),
    ``saved`` (characters that its subtree holds once instead of once for each member) and ``ends_sha256`` (of
    the ids that end here, ascending and joined by commas).

    A conversation *owns* the nodes whose smallest member it is: the last ones on its path, from some turn on.
    What it shares with smaller ids is its ``lead``.  Sums of leads over a node's members give ``saved``, and each leaf has
    one owner, so both come out of a ROLLUP, without a walk over the tree.
    """
    said, who = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    short = turns.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(turn).alias("turn"), who.alias("role"),
        F.unhex(F.md5(F.concat(F.char_length(who).cast("string"), F.lit(":"), who, said))).alias("digest"), F.char_length(said).cast("long").alias("chars"))
    placed = with_places(stage(short, "turns"), "id", [F.col("turn").asc_nulls_first(), "role", "digest"], "chars")
    totals = placed.groupBy("id").agg(F.count("*").alias("turns"), F.sum("chars").alias("chars"))
    if conversations is not None:
        named = conversations.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.lit(0).alias("turns"), F.lit(0).alias("chars"))
        totals = totals.unionByName(named).groupBy("id").agg(F.max("turns").alias("turns"), F.max("chars").alias("chars"))
    totals = stage(totals, "conversations")

    # Long conversations hold many blocks, so what is known of a conversation is dealt out by chunk.
    def by_chunk(df: DataFrame) -> DataFrame:
        return df.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.expr(f"turns div {width * CHUNK_BLOCKS}"))))

    blocks = turn_blocks(placed.select("id", "place", F.struct("digest", "chars", "before").alias("turn")), width)
    blocks = stage(blocks.withColumn("chunk", F.expr(f"block div {CHUNK_BLOCKS}")).join(by_chunk(totals.drop("chars")), ["id", "chunk"]), "blocks")

    owned = prefixes(blocks, width, ["min(id) AS id", "max(turns) AS longest"]).groupBy("id").agg(
        F.count("*").alias("nodes"), F.sum("last.chars").alias("own"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"))
    shares = stage(totals.join(owned, "id", "left").select(
        "id", "turns", (F.col("turns") - F.coalesce("nodes", F.lit(0)) + 1).alias("joins"),
        (F.col("chars") - F.coalesce("own", F.lit(0))).alias("lead"), F.coalesce("leaf", F.lit(0)).alias("leaf")), "shares")

    measures = ["min(id) AS id", "count(*) AS n_convs", "min(joins) AS joins", "sum(leaf) AS n_leaves", "sum(lead) - min(lead) AS lead"]
    below = prefixes(blocks.drop("turns").join(by_chunk(shares), ["id", "chunk"]), width, measures).select(
        "key", "parent", "depth", "id", "n_convs", "joins", "n_leaves", (F.col("lead") - (F.col("n_convs") - 1) * F.col("last.before")).alias("saved"))
    root = shares.selectExpr(*measures).where("n_convs > 0").selectExpr(
        f"CAST(0 AS {KEY}) AS key", f"CAST(NULL AS {KEY}) AS parent", "0L AS depth", "id", "n_convs", "joins", "greatest(n_leaves, 1L) AS n_leaves", "lead AS saved")
    nodes = stage(below.union(root), "nodes")

    last = blocks.where(f"block = (turns - 1) div {width}").select(
        (F.col("prior") + node_key("block", *[f"t{k + 1}" for k in range(width)])).cast(KEY).alias("key"), "id")
    ends = id_digests(last.union(totals.where("turns = 0").select(F.lit(0).cast(KEY), "id")))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    # A node has its parent's smallest member unless its own joins the path here.
    joining = nodes.where("joins = depth and depth > 0").select("parent", F.col("key").alias("child"))
    parents = joining.join(nodes.select(F.col("key").alias("parent"), F.col("id").alias("above")), "parent").select(F.col("child").alias("key"), "above")
    return nodes.join(children, "key", "left").join(ends, "key", "left").join(parents, "key", "left").select(
        "id", "depth", F.when(F.col("depth") > 0, F.coalesce("above", "id")).alias("parent_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
