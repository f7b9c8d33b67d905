"""Shared helpers: whole tables of a folder, and tables written half-way through a job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from intake.plans.lake import checkpoint_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path below the checkpoint folder, which the driver and all executors share."""
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: an executor lost later costs a read of the table,
    not the work that led to it.
    """
    path = shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(batches: Iterator[pa.RecordBatch], size_limit: int) -> Iterator[tuple[int, int, str]]:
    """(block number, id, text) of (id, text) rows, cut into the blocks of :func:`blocks_of`, of which none is held."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            yield block, key.as_py(), text
            size += len(text)
            if size >= size_limit:
                block, size = block + 1, 0


def blocks_of(batches: Iterator[pa.RecordBatch], size_limit: int) -> Iterator[tuple[int, list, list[str]]]:
    """(block number, ids, texts) for runs of (id, text) rows with about ``size_limit`` characters.

    A task numbers its blocks by itself, so a table read again gives the same blocks.
    """
    for block, rows in groupby(texts_of(batches, size_limit), itemgetter(0)):
        _, ids, texts = map(list, zip(*rows))
        yield block, ids, texts
