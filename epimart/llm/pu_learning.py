"""Positive-unlabelled (PU) learning: train a classifier without labelled negatives.

The risk is the non-negative estimator of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017). The class prior is the best-bin estimate of Garg et al.,
"Mixture Proportion Estimation and PU Learning: A Modern Approach" (2021).
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from epimart.llm.frames import materialize_compacted, sanitize_text

MAX_EXAMPLES = 10_000

_N_ITERATIONS = 400
_LEARNING_RATE = 0.1
# Adam's decay rates (beta1, beta2) for the gradient's first and second moments.
_DECAY_RATES = 0.9, 0.99
# Probability that the error of a proportion used to estimate the prior exceeds its confidence margin.
_MARGIN_RISK = 0.1


class LinearModel(NamedTuple):
    """Feature weights, bias and the positive class prior used in training."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, weighted_sums: np.ndarray) -> np.ndarray:
        """Add the bias to each weighted feature sum and return its sigmoid, from 0 to 1."""
        return 0.5 + 0.5 * np.tanh((weighted_sums + self.bias) / 2)


def sample_training_examples(
    documents: DataFrame, positive_ids: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` positive documents, and up to ``limit`` from all documents.

    Each row has a ``text`` and is flagged ``is_positive``, ``is_unlabelled`` or both. Sampling uses
    a hash of the id, so it doesn't depend on row order. Rows with a null id are excluded, and
    duplicate ids use the text that sorts first.
    """

    def sample_ids(ids: DataFrame, is_positive: bool) -> DataFrame:
        sampled = (
            ids.distinct().orderBy(xxhash64("doc_id", lit(is_positive))).limit(limit)
        )
        return sampled.withColumn("positive", lit(is_positive))

    ids = documents.select("doc_id").dropna()
    positives = ids.join(positive_ids.select("doc_id"), "doc_id", "left_semi")
    labels = (
        sample_ids(positives, True)
        .union(sample_ids(ids, False))
        .groupBy("doc_id")
        .agg(
            F.max("positive").alias("is_positive"),
            (~F.min("positive")).alias("is_unlabelled"),
        )
    )
    # Safe to broadcast because both samples are capped at ``limit`` rows.
    rows = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(labels), "doc_id"
    )
    examples = rows.groupBy(*labels.columns).agg(F.min("text").alias("text"))
    return materialize_compacted(examples, "examples")


def fit(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    ridge: float,
    prior: float | None = None,
) -> LinearModel:
    """Fit a linear model with non-negative weights by minimising the non-negative PU risk.

    A fraction ``prior`` of the unlabelled rows is positive and the rest negative, so the loss on
    negatives is estimated as the unlabelled loss minus the positives' contribution. An estimate
    below zero indicates overfitting, in which case the gradient step increases it instead.

    Uses sigmoid loss with balanced class weights. The prior is estimated if not given. If either
    input is empty, every score is 0.5.
    """
    if prior is not None and not 0 <= prior < 1:
        raise ValueError("the class prior must lie in [0, 1)")
    parameters = np.zeros(positive.shape[1] + 1)
    if not len(positive) or not len(unlabelled):
        return LinearModel(parameters[1:], 0.0, prior or 0.0)
    prior = estimate_prior(positive, unlabelled, ridge) if prior is None else prior

    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _N_ITERATIONS + 1):
        model = LinearModel(parameters[1:], parameters[0], prior)
        positive_score, positive_grad = _mean_score_and_gradient(model, positive)
        unlabelled_score, unlabelled_grad = _mean_score_and_gradient(model, unlabelled)
        negative_grad = (unlabelled_grad - prior * positive_grad) / (1 - prior)
        is_overfit = unlabelled_score < prior * positive_score
        gradient = -negative_grad if is_overfit else negative_grad - positive_grad
        gradient[1:] += ridge * parameters[1:]

        first_moment += (1 - _DECAY_RATES[0]) * (gradient - first_moment)
        second_moment += (1 - _DECAY_RATES[1]) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _DECAY_RATES[1] ** step)) + 1e-8
        parameters = (
            parameters
            - _LEARNING_RATE * first_moment / (1 - _DECAY_RATES[0] ** step) / scale
        )
        parameters[1:] = np.maximum(parameters[1:], 0)
    return LinearModel(parameters[1:], float(parameters[0]), prior)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, ridge: float) -> float:
    """Estimate the fraction of positives among the unlabelled rows.

    Each of two folds is scored by a positive-versus-unlabelled model trained on the other. Assuming
    only positives get the top scores, the fraction of unlabelled rows above a high threshold is the
    prior times the fraction of positive rows above it. The chosen threshold minimises the upper
    confidence bound on that ratio.
    """
    scores = np.zeros(len(positive)), np.zeros(len(unlabelled))
    for fold in (0, 1):
        model = fit(positive[fold::2], unlabelled[fold::2], ridge, prior=0.0)
        for sample_scores, features in zip(scores, (positive, unlabelled), strict=True):
            sample_scores[1 - fold :: 2] = model.score(
                features[1 - fold :: 2] @ model.weights
            )
    thresholds = np.unique(scores[0])
    positive_frac, unlabelled_frac = (
        1 - np.searchsorted(np.sort(s), thresholds) / len(s) for s in scores
    )
    margin = sum(np.sqrt(np.log(4 / _MARGIN_RISK) / (2 * len(s))) for s in scores)
    best = np.argmin((unlabelled_frac + margin) / positive_frac)
    return float(
        min(
            unlabelled_frac[best] / positive_frac[best],
            len(unlabelled) / (len(unlabelled) + 1),
        )
    )


def _mean_score_and_gradient(
    model: LinearModel, features: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score and its gradient with respect to the bias and weights."""
    scores = model.score(features @ model.weights.astype(features.dtype))
    logit_grads = scores * (1 - scores) / len(features)
    return scores.mean(), np.append(
        logit_grads.sum(), logit_grads.astype(features.dtype) @ features
    )
