"""Document quality classifier with hierarchical empirical Bayes priors for host and path.

A logistic regression scores each text on shape features: character-class bigrams and repetition. These
need no vocabulary, so the model generalises across languages. The scores are then aggregated by path and
by host. Each host's rate of good documents is shrunk towards the corpus rate, and each path's rate towards
its host's, with the amount of shrinkage estimated from the between-group variance. The path's posterior
is then used as the prior and combined with the text's log-likelihood ratio.
"""

import functools
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, when

from plumeline.functions.columns import ColumnOrName
from plumeline.llm.corpus import (
    document_key,
    null_to_empty,
    apply_text_udf,
    exclude_documents,
)
from plumeline.llm.training import binary_labels, sample_texts, sigmoid
from plumeline.operators.skew import lookup
from plumeline.session import checkpoint

MAX_TRAINING_ROWS = 20_000

# Character classes for bytes. Two more classes cover all remaining ASCII bytes and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES) + (byte > 0x7F),
    )
    for byte in range(256)
)

_RIDGE_PENALTY = 0.01
_MAX_NEWTON_STEPS = 200
_MIN_RATE = 1e-4

# Pseudo-count bounds for a parent's rate: at least one document, and effectively infinite if groups don't differ.
_WEIGHT_RANGE = (1.0, 1e15)


@dataclass(frozen=True)
class TextClassifier:
    """Weights for :func:`shape_features`, and the log odds of a good document in the training data."""

    weights: np.ndarray
    base_log_odds: float

    def evidence(self, text: ColumnOrName = "text") -> Column:
        """Return the text's log-likelihood ratio for good versus bad documents."""
        weights = self.weights
        base_log_odds = self.base_log_odds
        return apply_text_udf(
            lambda text_bytes: float(shape_features(text_bytes) @ weights)
            - base_log_odds,
            "double",
            text,
        )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> TextClassifier:
    """Train on at most ``max_rows`` documents whose ``doc_id`` has a ``quality`` of 1 or 0 in ``labels``.

    Null and conflicting labels are ignored. If either class has no examples, the classifier has zero weights
    and even prior odds, so only blank texts are rejected.
    """
    sample = sample_texts(docs, binary_labels(labels, "quality"), max_rows)
    rows = sample.select(
        "doc_id",
        "label",
        apply_text_udf(shape_features, "array<double>").alias("features"),
    )
    rows = rows.toArrow().sort_by("doc_id")
    num_features = len(shape_features(b""))
    features = rows["features"].combine_chunks().flatten().to_numpy()
    is_good = rows["label"].to_numpy()
    n_good = int(is_good.sum())
    n_bad = int((1 - is_good).sum())
    if not (n_good and n_bad):
        return TextClassifier(np.zeros(num_features), 0.0)
    return TextClassifier(
        _fit_logistic(features.reshape(-1, num_features), is_good),
        float(np.log((n_good + 1) / (n_bad + 1))),
    )


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: ColumnOrName = "source",
    path: ColumnOrName = "lang",
) -> DataFrame:
    """Score each input row, returning its ``doc_key``, ``doc_id``, ``score`` and ``kept`` flag.

    ``score`` is the probability that the document is good, and ``kept`` is true if it is at least 0.5.
    ``text_score`` is the probability based on the text alone; ``host_rate`` and ``path_rate`` are leave-one-out
    posterior means. ``host`` and ``path`` identify the document's site and the section within it. For crawled
    text, derive them with ``url_host`` and ``url_path``.

    Null or whitespace-only texts score 0 and are excluded from site statistics. A null host or path is treated
    as an empty string. Duplicate rows get identical results, and each one counts towards its site's statistics.
    Extra columns are ignored, and empty input returns no rows.
    """
    is_blank = ~null_to_empty("text").rlike(r"\S")
    scored_docs = checkpoint(
        docs.select(
            document_key().alias("doc_key"),
            null_to_empty(host).alias("host"),
            null_to_empty(path).alias("path"),
            when(is_blank, float("-inf"))
            .otherwise(classifier.evidence())
            .alias("evidence"),
        )
    ).withColumn("text_score", _sigmoid(col("evidence") + classifier.base_log_odds))

    text_score = col("text_score")
    non_blank = (col("evidence") > float("-inf")).cast("long")
    aggs = (
        F.sum(non_blank).alias("n"),
        F.sum(text_score).alias("good"),
        F.sum(text_score * text_score).alias("squares"),
    )
    path_stats = checkpoint(scored_docs.groupBy("host", "path").agg(*aggs))
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    corpus_rate, corpus_weight, host_weight = _estimate_hyperparameters(
        path_stats.where(col("n") > 0)
    )

    host_rate = (col("host_good") - text_score + corpus_weight * corpus_rate) / (
        col("host_n") - non_blank + corpus_weight
    )
    path_rate = (col("good") - text_score + host_weight * host_rate) / (
        col("n") - non_blank + host_weight
    )
    score = F.round(_sigmoid(col("evidence") + _log_odds(path_rate)), 9)
    return lookup(
        scored_docs, lookup(path_stats, host_stats, ["host"]), ["host", "path"]
    ).select(
        "doc_key",
        "doc_key.doc_id",
        "text_score",
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        score.alias("score"),
        (score >= 0.5).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: ColumnOrName = "source",
    path: ColumnOrName = "lang",
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, with all their columns.

    If any copy of a duplicated document is rejected, all of its copies are dropped.
    """
    return exclude_documents(
        docs, score_quality(docs, classifier, host, path).where(~col("kept"))
    )


def shape_features(text: bytes) -> np.ndarray:
    """Return an intercept, length and repetition features, and the square root of each character-class bigram's frequency."""
    char_classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    bigram_counts = np.bincount(
        char_classes[:-1] * _CHAR_CLASS_COUNT + char_classes[1:],
        minlength=_CHAR_CLASS_COUNT**2,
    )
    words, lines = text.split(), text.splitlines()
    summary_features = [
        1.0,
        np.log1p(len(words)) / 10,
        1 / np.sqrt(1 + len(words)),
        len(set(words)) / max(1, len(words)),
        sum(map(len, set(lines))) / max(1, sum(map(len, lines))),
    ]
    return np.concatenate(
        [summary_features, np.sqrt(bigram_counts / max(1, len(text) - 1))]
    )


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            np.logaddexp(0, margins).sum()
            - targets @ margins
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - targets) + _RIDGE_PENALTY * weights
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError("the quality classifier did not converge")


def _estimate_hyperparameters(path_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate, its weight as a prior for hosts, and a host rate's weight as a prior for paths.

    The weights are pseudo-counts, computed as ratios of variance components from a nested ANOVA over all documents.
    """
    n = col("n").cast("double")
    score_sum = col("good")
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "good", "squares")),
        count("*").alias("paths"),
        F.sum(score_sum * score_sum / n).alias("by_path"),
        F.sum(n * n).alias("path_sizes"),
    )
    anova_terms = {name: col(name) for name in host_stats.columns[1:]} | {
        "hosts": lit(1),
        "by_host": score_sum * score_sum / n,
        "host_sizes": n * n,
        "path_sizes_in_host": col("path_sizes") / n,
    }
    totals = host_stats.agg(
        *(F.sum(term).alias(name) for name, term in anova_terms.items())
    ).first()
    if totals.n is None:
        return 0.5, _WEIGHT_RANGE[1], _WEIGHT_RANGE[1]

    within = _variance_component(
        totals.squares - totals.by_path, totals.n - totals.paths
    )
    between_paths = _variance_component(
        totals.by_path - totals.by_host - (totals.paths - totals.hosts) * within,
        totals.n - totals.path_sizes_in_host,
    )
    explained = (totals.hosts - 1) * within + (
        totals.path_sizes_in_host - totals.path_sizes / totals.n
    ) * between_paths
    between_hosts = _variance_component(
        totals.by_host - totals.good**2 / totals.n - explained,
        totals.n - totals.host_sizes / totals.n,
    )
    compute_weight = functools.partial(_shrinkage_weight, within)
    return (
        totals.good / totals.n,
        compute_weight(between_hosts),
        compute_weight(between_paths),
    )


def _variance_component(sum_of_squares: float, degrees_of_freedom: float) -> float:
    return (
        max(0.0, sum_of_squares / degrees_of_freedom)
        if degrees_of_freedom > 0.5
        else 0.0
    )


def _shrinkage_weight(within: float, between: float) -> float:
    return float(np.clip(within / between if between else np.inf, *_WEIGHT_RANGE))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _log_odds(rate: Column) -> Column:
    """Return smoothed log odds, so that strong text evidence can still override an all-good or all-bad site."""
    return log((rate + _MIN_RATE) / (1 - rate + _MIN_RATE))
