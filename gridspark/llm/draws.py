"""Deterministic random numbers derived from a key.

A word or pair gets the same draws in every shard, task and attempt, so sampled results do not depend
on how the corpus is partitioned or on retries after an executor failure.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash

from gridspark.llm.words import HASH_BASE, mix64

MAX_ATTEMPTS = 1000


@dataclass(frozen=True)
class Draws:
    """One independent random stream for each of the unsigned ``keys``."""

    keys: np.ndarray

    def __getitem__(self, index) -> "Draws":
        return Draws(self.keys[index])

    def fork(self, *salt: int | str) -> "Draws":
        return Draws(
            mix64(self.keys ^ np.uint64(xxhash.xxh64_intdigest(repr(salt).encode())))
        )

    def uniform(self, salt: str) -> np.ndarray:
        """Sample uniformly from the open interval (0, 1)."""
        return ((self.fork(salt).keys >> 12) + 0.5) / 2**52

    def accepted(
        self, propose: Callable[[np.ndarray, "Draws"], tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Run rejection sampling. ``propose`` returns values and log acceptance probabilities for the given indices."""
        values = np.empty(len(self.keys))
        pending = np.arange(len(self.keys))
        for attempt in range(MAX_ATTEMPTS):
            if not len(pending):
                return values
            draws = self[pending].fork(attempt)
            values[pending], log_accept_prob = propose(pending, draws)
            pending = pending[~(np.log(draws.uniform("keep")) <= log_accept_prob)]
        raise ArithmeticError(
            f"{len(pending)} draws were rejected {MAX_ATTEMPTS} times."
        )

    def gamma(self, shapes: np.ndarray) -> np.ndarray:
        """Sample from gamma distributions with positive ``shapes``, following Marsaglia and Tsang (2000)."""

        def propose(indices: np.ndarray, draws: Draws) -> tuple[np.ndarray, np.ndarray]:
            scale = shapes[indices] + 2 / 3
            normal = np.sqrt(-2 * np.log(draws.uniform("radius"))) * np.cos(
                np.pi * draws.uniform("angle")
            )
            cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100) ** 3
            return scale * cube, normal**2 / 2 + scale * (1 - cube + np.log(cube))

        return self.accepted(propose) * self.uniform("lower shape") ** (1 / shapes)

    def tilted_stable(self, index: float, mass: float) -> np.ndarray:
        """Sample from an exponentially tilted stable distribution using Kanter's (1975) formula.

        The Laplace transform is ``exp(mass - mass * (1 + s) ** index)``. Each value is a sum of enough
        terms to keep the acceptance rate per term above one third.
        """
        num_terms = max(int(np.ceil(mass)), 1)

        def propose(_: np.ndarray, draws: Draws) -> tuple[np.ndarray, np.ndarray]:
            angle = np.pi * draws.uniform("angle")
            exponential = -np.log(draws.uniform("time"))
            power = (
                mass
                / num_terms
                / np.sin(angle)
                * (np.sin((1 - index) * angle) / exponential) ** (1 - index)
            )
            value = np.sin(index * angle) * np.exp(
                np.minimum(np.log(power) / index, 700)
            )
            return value, -value

        term_keys = mix64(
            self.keys[:, None]
            + np.arange(num_terms, dtype=np.uint64) * np.uint64(HASH_BASE)
        )
        return (
            Draws(term_keys.ravel())
            .accepted(propose)
            .reshape(-1, num_terms)
            .sum(axis=1)
        )
