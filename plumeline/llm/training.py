"""Label cleaning and size-limited document sampling for training classifiers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when, xxhash64

from plumeline.llm.corpus import null_to_empty


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring null or invalid values and dropping ids with conflicts."""
    label = col(label_col).cast("int")
    return (
        labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .dropna()
    )


def sample_texts(docs: DataFrame, candidates: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of ``candidates`` (one row per ``doc_id``) and join their ``text`` from ``docs``.

    The ids with the smallest hashes are selected, so the sample is uniform and deterministic across clusters.
    """
    matched = candidates.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return texts.groupBy(*candidates.columns).agg(F.min("text").alias("text"))


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -log_odds))
