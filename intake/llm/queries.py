"""The operators applied to the tables of a folder, each to all rows and whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.llm import (cross_entropy, embedding_join, language_id, packing, quality_classifier, quality_rules, sentence_pieces, simhash,
                        token_counts, tokens, toxicity, warc)
from intake.llm.tables import read, shared_path
from intake.llm.text_stats import COUNTS

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
LIKELY = 0.7


def held_out(id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(F.col(id).cast("string")) % folds == fold


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the final verdict for each document."""
    judged = quality_rules.judge_documents(read(spark, folder, "documents"))
    return judged.select("doc_id", *[f"quality.{c}" for c in COUNTS],
                         *[f"quality.{c}" for c in ("base_failed", "kept", "failed_rules", "host_failure_rate")])


def packed_documents(docs: DataFrame) -> DataFrame:
    """The place of each document's token pieces in training sequences."""
    pieces = tokens.token_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    digests = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packed_documents(read(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.Trees:
    return quality_classifier.train(docs, labels.where(~held_out("doc_id", 4, 2)), "quality")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood that each document is of good quality, learned outside the held-out fold."""
    docs = read(spark, folder, "documents")
    model = quality_model(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), quality_classifier.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def count_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document; a token that crosses a line break belongs to the line where it starts."""
    counted = token_counts.count_tokens(read(spark, folder, "documents"))
    return counted.select(F.col("id").alias("doc_id"), "section", "start", "end", "n_tokens")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood that each document is toxic, and its offending sentences, learned outside the held-out fold."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~held_out("doc_id", 3, 1)), "toxic")
    scored = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), toxicity.score(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= LIKELY).cast("int").alias("predicted"),
                         "found.sentences")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as the archives give it back: written as WARC records, then read again."""
    path = shared_path(spark, "archive")
    warc.write_archive(read(spark, folder, "pages"), path)

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)", 1).try_cast("long")

    return warc.read_archive(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                                 page("refers_to").alias("refers_to"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of each embedding; the smallest id of a group is kept."""
    found = embedding_join.near_duplicates(read(spark, folder, "embeddings"), min_cosine=0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document, with length and checksum of the text that they decode to."""
    encoded = sentence_pieces.encode(read(spark, folder, "documents"), decoded="text")
    return encoded.select(F.col("id").alias("doc_id"), "ids", F.size("ids").alias("n_ids"), F.char_length("text").alias("decoded_chars"),
                          F.crc32("text").alias("decoded_crc32"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to those marked as good than to the corpus at large; lower is closer."""
    docs = read(spark, folder, "documents")
    # Labels grow with the documents, so both are always shuffled, whatever their size.
    good = read(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("_good")).distinct().hint("merge")
    return cross_entropy.score(docs.join(good, "doc_id", "left"), target="_good").withColumnRenamed("id", "doc_id")


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned outside the held-out fold."""
    docs = read(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out("doc_id", 3, 1)))
    named = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
