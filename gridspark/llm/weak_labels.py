"""Weak supervision: learn from noisy labeling functions using only the count of each vote pattern."""

from dataclasses import dataclass

import numpy as np

from gridspark.llm.optimise import sigmoid

# Prior probability that a labeling function votes when its label is correct, and when it is incorrect.
PRIOR_RIGHT, PRIOR_WRONG = 0.35, 0.015
PRIOR_SHARE = 0.2
# Strength of the priors, as a pseudo-count of examples.
PRIOR_WEIGHT = 30.0


@dataclass(frozen=True)
class LabelModel:
    """Generative label model with a class prior and vote rates for each labeling function.

    ``share`` is the fraction of positive examples. ``right`` and ``wrong`` are each function's vote rates
    when its label is correct and incorrect. A function either abstains or emits its label in ``signs``,
    and functions are conditionally independent given the true label (Dawid and Skene, 1979).
    """

    signs: np.ndarray
    share: float
    right: np.ndarray
    wrong: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, signs: np.ndarray, counts: np.ndarray, steps: int = 200
    ) -> "LabelModel":
        """Fit by expectation-maximisation. ``votes`` has one row per vote pattern, with frequencies in ``counts``."""
        model = cls(
            signs,
            PRIOR_SHARE,
            np.full(len(signs), PRIOR_RIGHT),
            np.full(len(signs), PRIOR_WRONG),
        )
        for _ in range(steps):
            p_positive = model.posterior(votes)
            p_correct = np.where(
                signs > 0, p_positive[:, None], 1 - p_positive[:, None]
            )
            correct_rate = _smoothed_rate(
                counts @ (p_correct * votes), counts @ p_correct, PRIOR_RIGHT
            )
            incorrect_rate = _smoothed_rate(
                counts @ ((1 - p_correct) * votes),
                counts @ (1 - p_correct),
                PRIOR_WRONG,
            )
            # A labeling function may be uninformative but never worse than chance, which would allow label switching.
            class_prior = _smoothed_rate(counts @ p_positive, counts.sum(), PRIOR_SHARE)
            model = cls(
                signs,
                class_prior,
                correct_rate,
                np.minimum(incorrect_rate, correct_rate),
            )
        return model

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the bias (the log odds when all labeling functions abstain) and the weight of each vote."""
        vote_weights = self.signs * np.log(self.right / self.wrong)
        abstain_weights = self.signs * np.log((1 - self.right) / (1 - self.wrong))
        return (
            float(np.log(self.share / (1 - self.share)) + abstain_weights.sum()),
            vote_weights - abstain_weights,
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        bias, weights = self.log_odds()
        return sigmoid(bias + votes @ weights)


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + PRIOR_WEIGHT * prior) / (trials + PRIOR_WEIGHT)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft targets by Newton's method, with a unit Gaussian prior centred on ``prior``."""
    weights = prior.copy()
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights
