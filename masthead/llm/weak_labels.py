"""Weak supervision: train a classifier from noisy labeler votes, without ground truth.

Expectation-maximization estimates each labeler's reliability from its agreement with the others
(Dawid and Skene, 1979). The resulting soft labels then train a logistic classifier, which also
has a feature that no labeler uses, so it can classify candidates on which all labelers abstain.

Candidates with the same votes and feature value are interchangeable in both steps, so training
needs only pattern counts. Spark aggregates these over the whole corpus, and the number of patterns
does not grow with corpus size.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# One vote per labeler: 1 (positive), -1 (negative) or 0 (abstain).
Votes = tuple[int, ...]

# Strength of each labeler's reliability prior, as a pseudo-count of votes.
PRIOR_VOTES = 20
WEIGHT_PENALTY = 5.0
ITERATIONS = 100


@dataclass(frozen=True)
class VoteClassifier:
    """Logistic classifier whose logit is the weighted sum of a candidate's votes.

    If all labelers abstain, the logit falls back to the weight of the candidate's ``shape``.
    """

    reliabilities: tuple[float, ...]
    vote_weights: tuple[float, ...]
    shape_weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[Votes, str], int], priors: Sequence[float]
    ) -> "VoteClassifier":
        """Fit the classifier from candidate counts per (votes, shape) pattern."""
        vote_counts: Counter[Votes] = Counter()
        for (votes, _), count in pattern_counts.items():
            vote_counts[votes] += count
        reliabilities = estimate_reliabilities(vote_counts, priors)
        log_odds = dict(enumerate(map(_logit, reliabilities)))

        # Add a shape-only copy of each example, so the shape learns to predict without votes.
        examples = []
        for (votes, shape), count in pattern_counts.items():
            if any(votes):
                vote_features = dict(enumerate(votes))
                label = _predict_probability(log_odds, vote_features)
                examples.append((vote_features, label, count))
                examples.append(({shape: 1}, label, count))
        weights = _fit_logistic_regression(examples, log_odds)
        return cls(reliabilities, tuple(map(weights.pop, log_odds)), dict(weights))


def estimate_reliabilities(
    vote_counts: Mapping[Votes, int], priors: Sequence[float]
) -> tuple:
    """Estimate each labeler's accuracy. Only patterns with at least two votes are informative."""
    overlap_counts = {
        votes: count for votes, count in vote_counts.items() if sum(map(abs, votes)) > 1
    }
    reliabilities = tuple(priors)
    for _ in range(ITERATIONS):
        log_odds = dict(enumerate(map(_logit, reliabilities)))
        correct_votes, total_votes = [PRIOR_VOTES * prior for prior in priors], [
            PRIOR_VOTES
        ] * len(priors)
        for votes, count in overlap_counts.items():
            posterior = _predict_probability(log_odds, dict(enumerate(votes)))
            for labeler, vote in enumerate(votes):
                correct_votes[labeler] += (
                    count * {1: posterior, -1: 1 - posterior, 0: 0}[vote]
                )
                total_votes[labeler] += count * abs(vote)
        reliabilities = tuple(
            correct / total for correct, total in zip(correct_votes, total_votes)
        )
    return reliabilities


def _fit_logistic_regression(
    examples: list[tuple[dict, float, int]], initial_weights: dict
) -> dict:
    """Fit a logistic regression to soft labels using damped coordinate-wise Newton steps.

    An L2 penalty shrinks the weights toward ``initial_weights``.
    """
    examples_by_feature = defaultdict(list)
    for example in examples:
        for feature in example[0]:
            examples_by_feature[feature].append(example)
    weights = dict.fromkeys(examples_by_feature, 0.0) | initial_weights
    for _ in range(ITERATIONS):
        for feature, feature_examples in examples_by_feature.items():
            gradient = WEIGHT_PENALTY * (
                weights[feature] - initial_weights.get(feature, 0)
            )
            hessian = WEIGHT_PENALTY
            for features, label, count in feature_examples:
                predicted = _predict_probability(weights, features)
                gradient += count * (predicted - label) * features[feature]
                hessian += count * predicted * (1 - predicted) * features[feature] ** 2
            weights[feature] -= max(-1, min(1, gradient / hessian))
    return weights


def _predict_probability(weights: Mapping, features: Mapping) -> float:
    return 0.5 + 0.5 * math.tanh(
        sum(weights[name] * x for name, x in features.items()) / 2
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
