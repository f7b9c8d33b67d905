"""From raw documents to training sequences: filter, remove near duplicates, pack.

STAGES lists the steps.  Each takes (spark, docs, folder) and returns a
DataFrame; ``run`` writes every result to the shared checkpoint folder and
hands the table to the next step.  All steps but the last return the columns of
``documents``; a null text counts as an empty one throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.llm import quality_classifier, quality_rules, queries, simhash
from intake.llm.tables import read, stage

MIN_QUALITY = 0.5


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that neither the rules nor their host's verdict reject."""
    judged = quality_rules.judge_documents(docs.withColumnRenamed("quality", "_own_quality"))
    return judged.where("quality.kept").drop("quality").withColumnRenamed("_own_quality", "quality")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier finds rather good than bad."""
    model = queries.quality_model(docs, read(spark, folder, "labels"))
    return docs.withColumn("_score", quality_classifier.score(F.col("text"), model)).where(F.col("_score") >= MIN_QUALITY).drop("_score")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once.

    Different texts that share an id are different documents.  A document without an id
    stays: no group can name it.
    """
    named = docs.where("doc_id is not null")
    groups = simhash.near_duplicates(named, shingle_words=4, max_bits=4)
    first = groups.where("id = component").groupBy(F.col("id").alias("_kept"), "root").agg(F.min("fingerprint").alias("_first")).drop("root")
    marked = named.withColumn("_fingerprint", simhash.fingerprint_of(F.col("text"), shingle_words=4))
    kept = marked.join(first, (F.col("doc_id") == F.col("_kept")) & (F.col("_fingerprint") == F.col("_first")))
    return kept.dropDuplicates(["doc_id", "_fingerprint"]).select(docs.columns).union(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of the remaining documents in training sequences."""
    return queries.packed_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents of ``folder`` to their places in training sequences."""
    docs = read(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
