"""Fit a logistic sentence classifier from document labels only (multiple-instance learning).

A document is a bag of sentences and is positive if any sentence is: ``1 - prod(1 - p_sentence)``.
In terms of the *hazard* ``-ln(1 - p)``, which is the softplus of the logit, the product becomes a
sum. The hazard of a sentence with no features is subtracted as a baseline, so document length
alone does not raise the score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_START_LEAK, _START_WEIGHT = -4.0, 0.5
# With a higher bias, weak evidence across many sentences would score like one clear insult.
_HIGHEST_BIAS, _HIGHEST_LEAK = -7.0, -2.0
_SHOWN_SENTENCES = 0.3
_STEP_SIZE, _MOMENTUM, _SMOOTHING = 0.3, 0.9, 0.99


@dataclass(frozen=True)
class Bags:
    """Labelled documents, stored as a sparse representation of their sentences' features.

    Sentences with no features have zero hazard and are omitted.
    """

    labels: np.ndarray
    bag_of_sentence: np.ndarray
    sentence_of_entry: np.ndarray
    feature_of_entry: np.ndarray


def logits_to_hazards(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to hazards, ``-ln(1 - p)``."""
    return np.logaddexp(0, logits)


def sentence_hazards(weight_sums: np.ndarray, bias: float) -> np.ndarray:
    """Compute sentence hazards from summed feature weights. Used in both training and scoring."""
    return logits_to_hazards(bias + weight_sums) - logits_to_hazards(bias)


def hazards_to_probabilities(hazards: np.ndarray) -> np.ndarray:
    """Convert total hazards to the probability that at least one event occurs."""
    return -np.expm1(-hazards)


def loss_gradient(bags: Bags, parameters: np.ndarray) -> np.ndarray:
    """Return the gradient of the total log loss. ``parameters`` is ``[*weights, bias, leak]``."""
    weights = parameters[:-2]
    bias = parameters[-2]
    leak = parameters[-1]
    n_sentences = len(bags.bag_of_sentence)
    n_bags = len(bags.labels)
    weight_sums = np.bincount(
        bags.sentence_of_entry, weights[bags.feature_of_entry], n_sentences
    )
    bag_hazards = np.bincount(
        bags.bag_of_sentence, sentence_hazards(weight_sums, bias), n_bags
    )
    bag_grad = 1 - bags.labels / hazards_to_probabilities(
        bag_hazards + logits_to_hazards(leak)
    )
    hazard_grad = bag_grad[bags.bag_of_sentence]
    logit_grad = hazard_grad / (1 + np.exp(-bias - weight_sums))
    entry_grad = logit_grad[bags.sentence_of_entry]
    weight_grad = np.bincount(bags.feature_of_entry, entry_grad, len(weights))
    bias_grad = logit_grad.sum() - hazard_grad.sum() * hazards_to_probabilities(
        logits_to_hazards(bias)
    )
    return np.append(
        weight_grad,
        [bias_grad, bag_grad.sum() * hazards_to_probabilities(logits_to_hazards(leak))],
    )


def fit_noisy_or(
    bags: Bags, n_features: int, penalty: float, n_steps: int
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, sentence bias and leak using projected Adam with an elastic net.

    Weights are non-negative, so no word can cancel out an offensive one. The leak is an extra
    instance in every bag. It absorbs positive labels that no sentence explains, which would
    otherwise be attributed to common words until every long document scored as positive.

    One sentence is enough to explain a label, so a naive fit learns only the most frequent insults.
    Each step therefore applies dropout, masking most sentences of the positive bags at random.
    The penalty is warmed up so that rare features are not zeroed before they have had an effect.
    """
    parameters = np.append(
        np.full(n_features, _START_WEIGHT), [_HIGHEST_BIAS, _START_LEAK]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    keep_prob = np.where(bags.labels[bags.bag_of_sentence], _SHOWN_SENTENCES, 1)
    rng = np.random.default_rng(0)
    for step in range(1, n_steps + 1):
        keep_mask = (rng.random(len(keep_prob)) < keep_prob)[bags.sentence_of_entry]
        sampled_bags = replace(
            bags,
            sentence_of_entry=bags.sentence_of_entry[keep_mask],
            feature_of_entry=bags.feature_of_entry[keep_mask],
        )
        gradient = loss_gradient(sampled_bags, parameters)
        gradient[:-2] += (
            penalty * min(1, 3 * step / n_steps) * (1 + parameters[:-2] / 2)
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SMOOTHING**step)) + 1e-8
        parameters -= (
            _STEP_SIZE
            * (1 - step / n_steps)
            * first_moment
            / (1 - _MOMENTUM**step)
            / scale
        )
        parameters[:-2] = np.maximum(parameters[:-2], 0)
        parameters[-2:] = np.minimum(parameters[-2:], [_HIGHEST_BIAS, _HIGHEST_LEAK])
    return parameters[:-2], float(parameters[-2]), float(parameters[-1])
