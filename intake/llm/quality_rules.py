"""Quality rules for documents, with a verdict on each host shared by all its documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intake.llm.tables import stage
from intake.llm.text_stats import COUNTS, text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURES = 0.6

# Rules that count towards a host's failure rate; only "short" and "repetitive" reject a document by themselves.
RULES = {
    "short": f"_counts.n_words < {MIN_WORDS}",
    "repetitive": f"100 * _counts.n_repeat_words > {MAX_REPEAT_PERCENT} * _counts.n_words",
    "symbols": "10 * _counts.n_symbols > _counts.word_chars",
    "long_words": "_counts.word_chars > 12 * _counts.n_words",
}


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``docs`` with a struct column ``quality``: counts, failed rules, host rate and ``kept``.

    A document fails by itself if it is short or repetitive.  The failures of all
    RULES are counted per host.  The host's rate is shrunk towards the rate of all
    hosts: a beta prior is fitted to the hosts' rates by their mean and variance, and the host
    is rejected if its posterior mean exceeds ``max_host_failures``.  So a host
    with three bad documents is not condemned, and one with thousands is.

    A null text is an empty one.  Documents without a host form no host: only
    the rules judge them.  Hosts are counted before the shuffle, and their verdicts
    are joined back, so a host may hold any share of the documents.  Other columns
    stay as they are, except a column named ``quality``, which is replaced.
    """
    rated = docs.withColumn("_counts", text_counts(F.col(text)))
    failed = F.filter(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in RULES.items()]), lambda r: r.isNotNull())
    rated = rated.withColumn("_failed", failed).withColumn("_host", F.col(host))
    verdicts = host_verdicts(rated, max_host_failures)
    joined = rated.join(verdicts, "_host", "left")
    base_failed = F.expr(f"({RULES['short']}) or ({RULES['repetitive']})")
    quality = F.struct(*[F.col(f"_counts.{c}").alias(c) for c in COUNTS], F.col("_failed").alias("failed_rules"),
                       base_failed.alias("base_failed"), F.col("_host_rate").alias("host_failure_rate"),
                       (~base_failed & ~_rejected()).alias("kept"))
    return joined.withColumn("quality", quality).select(*[F.col(f"`{c}`") for c in docs.columns if c != "quality"], "quality")


def _rejected() -> Column:
    return F.coalesce(F.col("_host_rejected"), F.lit(False))


def host_verdicts(rated: DataFrame, max_failures: float) -> DataFrame:
    """One row per host: its shrunken failure rate and whether that rejects it."""
    hosts = (rated.where("_host is not null").groupBy("_host")
             .agg(F.count("*").alias("n"), F.count(F.when(F.size("_failed") > 0, 1)).alias("bad")))
    hosts = stage(hosts, "hosts")
    rates = hosts.select((F.col("bad") / F.col("n")).alias("rate")).agg(F.avg("rate"), F.var_pop("rate")).first()
    mean, var = rates[0] or 0.0, rates[1] or 0.0
    # Moments of a beta distribution; hosts that all agree give the strongest prior, worth 1000 documents.
    mass = min(1000.0, max(2.0, mean * (1 - mean) / var - 1)) if var else 1000.0
    rate = (F.col("bad") + mean * mass) / (F.col("n") + mass)
    return hosts.select("_host", rate.alias("_host_rate"), (rate > max_failures).alias("_host_rejected"))
