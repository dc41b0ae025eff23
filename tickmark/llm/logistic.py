"""Logistic regression on a bounded number of examples, each a list of `family=value` features."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Values seen in fewer examples than this share one weight per family, also used for unseen values.
_MIN_EXAMPLES = 4
_L2_PENALTY = 0.05
_NUM_ITERATIONS = 250
_INITIAL_LEARNING_RATE = 0.4
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.95


class LogisticModel(dict[str, float]):
    """Feature weights. Rare and unseen values fall back to the weight under their family name."""

    def __missing__(self, feature: str) -> float:
        return self.get(feature.partition("=")[0], 0.0)

    def log_odds(self, features: Iterable[str]) -> float:
        """Sum the weights of an example's features."""
        return sum(map(self.__getitem__, features))


def fit_logistic_regression(
    examples: pa.ListArray, positive_counts: np.ndarray, total_counts: np.ndarray
) -> LogisticModel:
    """Fit a model to per-example positive and total counts, using Adam with L2 regularization."""
    if not len(examples):
        return LogisticModel()
    encoded = examples.flatten().dictionary_encode()
    feature_counts = np.bincount(encoded.indices)
    pooled_features = [
        feature if count >= _MIN_EXAMPLES else feature.partition("=")[0]
        for feature, count in zip(
            encoded.dictionary.to_pylist(), feature_counts.tolist()
        )
    ]
    vocabulary = pa.array(pooled_features).dictionary_encode()
    feature_indices = vocabulary.indices.to_numpy().astype(np.intp)[encoded.indices]
    lengths = examples.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths

    weights, first_moment, second_moment = np.zeros((3, len(vocabulary.dictionary)))
    for step in range(1, _NUM_ITERATIONS + 1):
        probabilities = (
            1 + np.tanh(np.add.reduceat(weights[feature_indices], offsets) / 2)
        ) / 2
        gradient = np.bincount(
            feature_indices,
            np.repeat(total_counts * probabilities - positive_counts, lengths),
        )
        gradient += _L2_PENALTY * weights
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        weights -= (
            _INITIAL_LEARNING_RATE
            * (1 - step / _NUM_ITERATIONS)
            * first_moment
            / np.sqrt(second_moment + 1e-12)
        )
    return LogisticModel(zip(vocabulary.dictionary.to_pylist(), weights.tolist()))
