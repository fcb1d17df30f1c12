"""Positive-unlabelled (PU) learning for a linear classifier (Kiryo et al., 2017)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tripflow.llm.descent import adam

_STEPS = 400
_LEARNING_RATE = 0.15
# Regularisation strengths, in units of misclassified positive examples. L1 scales |w| and L2 scales w**2 / 2.
_L1_PENALTY = 0.03
_L2_PENALTY = 0.05


class SparseExamples(NamedTuple):
    """A COO sparse matrix of ``size`` examples, where ``values[i]`` is feature ``columns[i]`` of example ``rows[i]``."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LinearClassifier:
    """A binary classifier whose log odds are ``bias`` plus the weighted sum of the features."""

    weights: np.ndarray
    bias: float

    def probabilities(self, examples: SparseExamples) -> np.ndarray:
        """Return the positive-class probability of each example."""
        weighted_sums = np.bincount(
            examples.rows,
            examples.values * self.weights[examples.columns],
            examples.size,
        )
        return np.exp(-np.logaddexp(0, -weighted_sums - self.bias))


def log_odds(probability: float) -> float:
    """Return the logit of ``probability``, clipping the input away from 0 and 1 to keep the result finite."""
    probability = min(max(probability, 1e-9), 1 - 1e-9)
    return float(np.log(probability / (1 - probability)))


def fit_non_negative_pu(
    examples: SparseExamples, is_positive: np.ndarray, num_features: int, prior: float
) -> LinearClassifier:
    """Minimise the non-negative PU risk under the sigmoid loss, with regularised, non-negative weights.

    ``prior`` is the fraction of unlabelled examples that are positive. The negative-class risk is therefore the risk
    of labelling all unlabelled examples negative, minus ``prior`` times the risk of labelling the positives negative.
    This estimate drops below zero only if the model overfits the positives, in which case the step performs
    gradient ascent on it instead.
    """
    weight_per_positive = prior / is_positive.sum()
    positive_risk_weights = weight_per_positive * is_positive
    negative_risk_weights = ~is_positive / (~is_positive).sum() - positive_risk_weights

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-1]
        probs = LinearClassifier(weights, parameters[-1]).probabilities(examples)
        grad_probs = (
            negative_risk_weights - positive_risk_weights
            if negative_risk_weights @ probs >= 0
            else -negative_risk_weights
        )
        grad_logits = grad_probs * probs * (1 - probs)
        grad_weights = np.bincount(
            examples.columns, examples.values * grad_logits[examples.rows], num_features
        )
        return np.append(
            grad_weights + weight_per_positive * (_L1_PENALTY + _L2_PENALTY * weights),
            grad_logits.sum(),
        )

    zeros = np.zeros(num_features)
    fitted_parameters = adam(
        compute_gradient,
        np.append(zeros, log_odds(prior)),
        _STEPS,
        _LEARNING_RATE,
        lowest=np.append(zeros, -np.inf),
    )
    return LinearClassifier(fitted_parameters[:-1], float(fitted_parameters[-1]))
