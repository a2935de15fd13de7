"""Fit sentence scores to document labels, where a document is positive if any of its sentences is."""

import numpy as np
import pyarrow as pa

_N_ITERATIONS = 400
_LEARNING_RATE = 0.2
_INITIAL_BIAS = -6.0
_MIN_BIAS = -16.0


def fit_noisy_or(bags: pa.Table, prior_stds: np.ndarray) -> tuple[float, np.ndarray]:
    """Return MAP estimates of the bias and feature weights, using projected Adam (Kingma and Ba, 2015).

    Each row of ``bags`` is a document with ``label``, ``n_sentences`` and ``cued``, the feature ids of each sentence
    that has any. A sentence is positive with probability sigmoid(bias + sum of its feature weights). Weights are
    non-negative, since benign words do not offset toxic ones, and each has a normal prior whose standard deviation is
    given in ``prior_stds``. This favours features that explain many documents and shrinks those that merely co-occur
    with them.
    """
    labels = bags["label"].to_numpy()
    bag_features = bags["cued"].combine_chunks()
    n_features = len(prior_stds)
    if not labels.any():
        return _MIN_BIAS, np.zeros(n_features)
    bag_indices = bag_features.value_parent_indices().to_numpy()
    sentences = bag_features.flatten()
    sentence_indices = sentences.value_parent_indices().to_numpy()
    feature_ids = sentences.flatten().to_numpy()
    n_featureless = (
        bags["n_sentences"].to_numpy() - bag_features.value_lengths().to_numpy()
    )

    def compute_gradient(bias: float, weights: np.ndarray) -> np.ndarray:
        # A sentence's hazard is -log P(negative), so a document's hazard is the sum over its sentences.
        hazards = np.logaddexp(
            0,
            bias + np.bincount(sentence_indices, weights[feature_ids], len(sentences)),
        )
        baseline_hazard = np.logaddexp(0, bias)
        bag_probs = -np.expm1(
            -(
                n_featureless * baseline_hazard
                + np.bincount(bag_indices, hazards, len(labels))
            )
        )
        hazard_grads = 1 - labels / np.maximum(bag_probs, 1e-12)
        logit_grads = hazard_grads[bag_indices] * -np.expm1(-hazards)
        bias_grad = logit_grads.sum() + (
            hazard_grads * n_featureless
        ).sum() * -np.expm1(-baseline_hazard)
        return np.append(
            bias_grad,
            np.bincount(feature_ids, logit_grads[sentence_indices], n_features)
            + weights / prior_stds**2,
        )

    params = np.append(_INITIAL_BIAS, np.zeros(n_features))
    lower_bounds = np.append(_MIN_BIAS, np.zeros(n_features))
    first_moment = second_moment = np.zeros_like(params)
    for step in range(1, _N_ITERATIONS + 1):
        grad = compute_gradient(params[0], params[1:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            params
            - _LEARNING_RATE * min(1, 2 * (1 - step / _N_ITERATIONS)) * direction,
            lower_bounds,
        )
    return float(params[0]), params[1:]
