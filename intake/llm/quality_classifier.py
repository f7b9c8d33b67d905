"""Document quality from text statistics, by gradient-boosted trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intake.llm.boosted_trees import Trees, fit
from intake.llm.text_stats import COUNTS, SHAPES, count_text, text_counts

MAX_TRAINING_ROWS = 20_000


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and means from the counts of text_stats (COUNTS, then SHAPES), one row for each text."""
    c = dict(zip(COUNTS + SHAPES, counts.T.astype(float)))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    by_word = [c[k] / words for k in ("word_chars", "n_repeat_words", "n_distinct_words", "top_word", "symbol_words", "shout_words")]
    by_char = [c[k] / chars for k in ("n_symbols", "upper", "lower", "digits", "marks", "stops", "bars", "wide")]
    return np.stack([np.log1p(c["n_words"]), c["n_dup_lines"] / lines, c["n_words"] / lines, np.log1p(c["longest_line"]),
                     *by_word, *by_char], axis=1)


def train(docs: DataFrame, labels: DataFrame, label: str, id: str = "doc_id", text: str = "text",
          max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Fit trees to at most ``max_rows`` labelled documents, those whose ids have the smallest hashes.

    Only the statistics of these documents reach the Spark driver, some 20 numbers
    each.  Rows with a null label are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select(F.col(id).alias("_id"), F.col(label).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    rows = (docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
            .select("_label", text_counts(F.col("_text"), shapes=True).alias("c")).select("_label", "c.*").toPandas().to_numpy())
    rows = rows[np.lexsort(rows.T)] if len(rows) else rows.reshape(0, 1 + len(COUNTS + SHAPES))
    return fit(features(rows[:, 1:]), rows[:, 0].astype(float))


def score(text: Column, model: Trees) -> Column:
    """The probability of label 1 for a whole text; a null text counts as an empty one."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        counts = np.array([count_text(t, shapes=True) for t in texts.cast(pa.binary()).to_pylist()], np.int64)
        return pa.array(model.scores(features(counts.reshape(-1, len(COUNTS + SHAPES)))))

    return scores.asNondeterministic()(text)
