"""Gibbs sampling steps for a hierarchical Pitman-Yor bigram model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words
that follow it. Each of its tables is a customer of the shared root restaurant, which has a uniform base
distribution. Prediction depends only on the table count per dish. These counts are conditionally
independent given an auxiliary gamma variable per restaurant (``openness``) and the root's random ``mass``
per word. A sweep can therefore resample them in parallel across any number of shards and still be an
exact blocked Gibbs step:

1. Given the table counts, sample each restaurant's auxiliary variable and each word's mass.
2. Given those, sample the table count of each pair that occurs more than once.
3. Given the summed counts, sample the root table count of each word.
"""

from dataclasses import dataclass, field

import numpy as np

from gridspark.llm.draws import Draws
from gridspark.llm.optimise import sigmoid
from gridspark.llm.stirling import (
    estimate_table_moments,
    log_scaled_stirling,
    log_stirling_table,
)
from gridspark.llm.words import mix64

# Up to this size, enumerating all table counts is faster than rejection sampling. Both methods are exact.
MAX_TABULATED_CUSTOMERS = 1024
# The root needs about strength / discount random draws in addition to one per table.
MAX_STRENGTH_DISCOUNT_RATIO = 1e6
# Key of the root restaurant, and of the token that represents all out-of-vocabulary words.
EMPTY_CONTEXT = np.zeros(1, np.int64)


@dataclass(frozen=True)
class PitmanYorProcess:
    """The Pitman-Yor process for one level of the hierarchy."""

    discount: float
    strength: float
    _known: list[np.ndarray] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and 0 < self.strength <= MAX_STRENGTH_DISCOUNT_RATIO * self.discount
        ):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength within a million times it."
            )

    def __reduce__(self):
        """Pickle without the cached Stirling numbers, which are faster to recompute in each task than to send."""
        return type(self), (self.discount, self.strength)

    def draw_openness(self, tables: np.ndarray, rng: Draws) -> np.ndarray:
        """Sample each restaurant's auxiliary weight for a new table, given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: Draws
    ) -> np.ndarray:
        """Sample the table count per dish. ``weights`` is the restaurant's auxiliary variable times the parent probability."""
        tables = np.minimum(customers, 1).astype(np.int64)
        log_weights = np.log(
            np.broadcast_to(np.maximum(weights, 1e-300), customers.shape)
        )
        small_dishes = np.flatnonzero(
            (customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS)
        )
        widths = 2 ** np.frexp(customers[small_dishes] - 1)[1]
        for width in np.unique(widths)[::-1].tolist():
            dishes = small_dishes[widths == width]
            log_probs = self._log_stirling(width)[customers[dishes], 1 : width + 1].T
            log_probs = log_probs + np.outer(range(width), log_weights[dishes])
            cumulative_mass = np.cumsum(
                np.exp(log_probs - log_probs.max(axis=0)), axis=0
            )
            tables[dishes] += (
                cumulative_mass < rng[dishes].uniform("tables") * cumulative_mass[-1]
            ).sum(axis=0)
        if len(large_dishes := np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)):
            tables[large_dishes] = self._draw_by_rejection(
                customers[large_dishes], log_weights[large_dishes], rng[large_dishes]
            )
        return tables

    def _log_stirling(self, customers: int) -> np.ndarray:
        if not self._known or len(self._known[0]) <= customers:
            self._known[:] = [log_stirling_table(self.discount, customers)]
        return self._known[0]

    def _draw_by_rejection(
        self, customers: np.ndarray, log_weights: np.ndarray, rng: Draws
    ) -> np.ndarray:
        """Sample table counts by rejection sampling from a two-piece geometric envelope.

        The log probability is concave in the table count, so the line through any two adjacent points is
        an upper bound. The envelope uses one such line on each side of the mode.
        """

        def log_mass(dishes, tables: np.ndarray) -> np.ndarray:
            return (
                log_scaled_stirling(self.discount, customers[dishes], tables)
                + tables * log_weights[dishes]
            )

        mean, std = estimate_table_moments(self.discount, customers, log_weights)
        split_point, *anchors = np.clip(
            np.rint([mean, mean - std - 1, mean + std]), 1, customers - 1
        )
        anchors, support_sizes = np.array(anchors), np.array(
            [split_point, customers - split_point]
        )
        anchor_log_mass, next_log_mass = log_mass(
            slice(None), np.array([anchors, anchors + 1])
        )
        slopes = next_log_mass - anchor_log_mass
        peaks = np.array([split_point, customers]) - (slopes <= 0) * (support_sizes - 1)
        rates = np.maximum(np.abs(slopes), 1e-15)
        log_areas = (
            anchor_log_mass
            + slopes * (peaks - anchors)
            + np.log(np.expm1(-rates * support_sizes) / np.expm1(-rates))
        )
        right_prob = sigmoid(log_areas[1] - log_areas[0])

        def propose(dishes: np.ndarray, rng: Draws) -> tuple[np.ndarray, np.ndarray]:
            side = (rng.uniform("side") < right_prob[dishes]).astype(np.intp), dishes
            steps = (
                -np.log1p(
                    rng.uniform("steps") * np.expm1(-rates[side] * support_sizes[side])
                )
                // rates[side]
            )
            tables = peaks[side] + np.where(slopes[side] > 0, -1, 1) * np.minimum(
                steps, support_sizes[side] - 1
            )
            return tables, log_mass(dishes, tables) - anchor_log_mass[side] - slopes[
                side
            ] * (tables - anchors[side])

        return rng.accepted(propose)


@dataclass(frozen=True)
class GibbsSweep:
    """The sampling steps of one sweep. Words are keyed by hash; the base distribution is uniform over ``distinct`` + 1 words."""

    contexts: PitmanYorProcess
    root: PitmanYorProcess
    distinct: int
    seed: int
    number: int

    def context_openness(self, words: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return self.contexts.draw_openness(tables, self._draws(words, "openness"))

    def root_openness(self, tables: int) -> float:
        return self.root.draw_openness(
            np.array([tables]), self._draws(EMPTY_CONTEXT, "root openness")
        ).item()

    def masses(
        self,
        words: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray,
        openness: float,
    ) -> np.ndarray:
        """Sample each word's root mass, summed over its occupied and unoccupied tables."""
        occupied = self._draws(words, "occupied").gamma(
            customers - self.root.discount * tables
        )
        return occupied + self.unoccupied_masses(words, openness)

    def unoccupied_masses(self, words: np.ndarray, openness: float) -> np.ndarray:
        discount = self.root.discount
        return self._draws(words, "unoccupied").tilted_stable(
            discount, openness / discount / (self.distinct + 1)
        )

    def pair_tables(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        customers: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        pair_keys = mix64(contexts.view(np.uint64)) + words.view(np.uint64)
        return self.contexts.draw_tables(
            customers, weights, self._draws(pair_keys, "pair tables")
        )

    def rescaled_openness(self, openness: float, mass: float, customers: int) -> float:
        """Resample the root's total ``mass`` for the new customer count and return the rescaled auxiliary variable."""
        new_mass = (
            self._draws(EMPTY_CONTEXT, "total mass")
            .gamma(np.array([self.root.strength + customers]))
            .item()
        )
        return (
            openness * (new_mass / mass) ** self.root.discount
            if customers
            else openness
        )

    def root_tables(
        self, words: np.ndarray, customers: np.ndarray, openness: float
    ) -> np.ndarray:
        return self.root.draw_tables(
            customers, openness / (self.distinct + 1), self._draws(words, "root tables")
        )

    def _draws(self, keys: np.ndarray, stream_name: str) -> Draws:
        return Draws(keys.view(np.uint64)).fork(self.seed, self.number, stream_name)
