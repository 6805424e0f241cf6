"""A toxicity classifier trained only on confirmed toxic examples and unlabelled text.

Moderators confirm abuse but rarely label a text as clean. Unlabelled text is a mixture of both classes,
so the negative-class risk is estimated as the risk on unlabelled text minus the prior-weighted risk on
positives. A flexible model can drive that estimate below zero by overfitting, which non-negative
positive-unlabelled (nnPU) learning (Kiryo et al., 2017) corrects for.

The model is linear in the words and word prefixes that a text contains. Weights are non-negative, so
padding abuse with harmless text cannot lower its score.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, desc, explode, lit, log

from plumeline.functions.columns import ColumnOrName
from plumeline.llm.corpus import apply_text_udf
from plumeline.llm.training import sample_texts, sigmoid
from plumeline.session import checkpoint

MAX_POSITIVES = 5_000
MAX_UNLABELLED = 30_000

_WORD = re.compile(r"\w+")
_STEM_LETTERS = (4, 6)

# Feature selection thresholds: a term's minimum G statistic and the minimum estimated toxic share of its documents.
_MIN_SIGNIFICANCE = 6.0
_MIN_TOXIC_SHARE = 0.3


_STEPS, _LEARNING_RATE = 600, 0.1
_SPARSITY, _DROPOUT = 0.1, 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per term. A term ending in a hyphen matches all words with that prefix."""

    weights: dict[str, float]
    bias: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Score the full text from 0 to 1. Null or empty text gets the minimum score."""
        weights, bias = self.weights, self.bias

        def score_text(text_bytes: bytes) -> float:
            return float(
                sigmoid(
                    bias
                    + math.fsum(
                        weights[term]
                        for term in weights.keys() & text_terms(text_bytes)
                    )
                )
            )

        return apply_text_udf(score_text, "double", text)


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit a model with each ``doc_id`` in ``confirmed`` as a positive. ``prior`` is the toxic share of ``docs``.

    The two limits cap the sample sizes, and every significant term in the samples becomes a feature. Null ids
    are excluded and duplicate ids are sampled once. With no confirmed documents, nothing is classified as toxic.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    positives = sample_texts(docs, confirmed.select("doc_id").distinct(), max_positives)
    unlabelled = sample_texts(docs, docs.select("doc_id").distinct(), max_unlabelled)
    sample = checkpoint(
        positives.withColumn("positive", lit(True)).union(
            unlabelled.withColumn("positive", lit(False))
        )
    )
    terms = _select_significant_terms(sample, prior)
    if not terms:
        return ToxicityModel({}, -math.inf)

    vocab = {term: index for index, term in enumerate(terms)}
    term_ids = apply_text_udf(
        lambda text: sorted(vocab[term] for term in vocab.keys() & text_terms(text)),
        "array<int>",
    )
    features = (
        sample.select("positive", "doc_id", term_ids.alias("held"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrices = (
        _DocumentTermMatrix(
            features["held"].filter(pc.equal(features["positive"], label)), len(terms)
        )
        for label in (True, False)
    )
    *weights, bias = _minimise_risk(*matrices, prior).tolist()
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights) if weight > 0}, bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for each input row.

    Null texts are treated as empty, duplicate rows and null ids pass through, extra columns are ignored and
    empty input returns no rows. No shuffle is required.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def text_terms(text: bytes) -> set[str]:
    words = set(_WORD.findall(text.decode(errors="replace").lower()))
    return words.union(
        *(
            [word[:size] + "-" for word in words if len(word) >= size]
            for size in _STEM_LETTERS
        )
    )


def _select_significant_terms(sample: DataFrame, prior: float) -> list[str]:
    """Return the terms that are significantly more frequent in positives than in unlabelled text (G-test)."""
    is_positive = col("positive")
    num_positives, num_unlabelled = sample.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    if not num_positives:
        return []
    pooled_rate = (col("in_positives") + col("in_unlabelled")) / (
        num_positives + num_unlabelled
    )

    def deviance(count_col: str, sample_size: int) -> Column:
        return (
            2
            * col(count_col)
            * coalesce(log(col(count_col) / (sample_size * pooled_rate)), lit(0.0))
        )

    return [
        term
        for (term,) in sample.select(
            is_positive,
            explode(apply_text_udf(text_terms, "array<string>")).alias("term"),
        )
        .groupBy("term")
        .agg(
            count_if(is_positive).alias("in_positives"),
            count_if(~is_positive).alias("in_unlabelled"),
        )
        .where(
            prior * col("in_positives") / num_positives
            >= _MIN_TOXIC_SHARE * col("in_unlabelled") / num_unlabelled
        )
        .withColumn(
            "significance",
            deviance("in_positives", num_positives)
            + deviance("in_unlabelled", num_unlabelled),
        )
        .where(col("significance") >= _MIN_SIGNIFICANCE)
        .orderBy(desc("significance"), "term")
        .select("term")
        .collect()
    ]


class _DocumentTermMatrix:
    """A sparse binary document-term matrix. The last element of the parameter vector is the bias."""

    def __init__(self, term_ids: pa.ChunkedArray, num_terms: int):
        term_ids = term_ids.combine_chunks()
        self.size, self.terms = len(term_ids), num_terms
        self._rows = term_ids.value_parent_indices().to_numpy()
        self._columns = term_ids.flatten().to_numpy()

    def risk(self, parameters: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, assuming every document has ``label`` (1 or -1)."""
        margins = (
            np.bincount(self._rows, parameters[self._columns], self.size)
            + parameters[-1]
        )
        losses = sigmoid(-label * margins)
        grads = -label * losses * (1 - losses) / self.size
        return losses.mean(), np.append(
            np.bincount(self._columns, grads[self._rows], self.terms), grads.sum()
        )


def _minimise_risk(
    positives: _DocumentTermMatrix, unlabelled: _DocumentTermMatrix, prior: float
) -> np.ndarray:
    """Minimise the non-negative risk with projected Adam. An L1 penalty drops terms that affect few predictions.

    Each step applies feature dropout, so that a term is not underweighted because it co-occurs with another.
    """
    rng = np.random.default_rng(0)
    parameters = np.append(np.ones(positives.terms), math.log(prior / (1 - prior)))
    l1_penalty = np.append(
        np.full(positives.terms, _SPARSITY * prior / positives.size), 0
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        keep_mask = np.append(rng.random(positives.terms) >= _DROPOUT, True)
        _, positive_grad = positives.risk(keep_mask * parameters, 1)
        positive_as_negative_risk, positive_as_negative_grad = positives.risk(
            keep_mask * parameters, -1
        )
        unlabelled_risk, unlabelled_grad = unlabelled.risk(keep_mask * parameters, -1)
        negative_grad = unlabelled_grad - prior * positive_as_negative_grad
        is_overfitting = unlabelled_risk - prior * positive_as_negative_risk < 0
        risk_grad = (
            -negative_grad if is_overfitting else prior * positive_grad + negative_grad
        )
        grad = l1_penalty + keep_mask * risk_grad

        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters[:-1] = parameters[:-1].clip(0)
    return parameters
