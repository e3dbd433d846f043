"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables `t` for each dish's `c` customers.
The arrangements with that count have total weight `S(c, t)`, a generalised Stirling number (Teh, 2006). Given one
auxiliary gamma variable per restaurant and the parent probability of each dish, dishes are independent, with

    p(t) proportional to S(c, t) * (opening rate * parent probability) ** t

so each dish's seating is resampled in a single draw, vectorised across all dishes and restaurants.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from sparehouse.llm.arrays import run_offsets

TABULATED_CUSTOMERS = 512


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def new_table_weight(self, n_tables: np.ndarray | float) -> np.ndarray | float:
        """Return the unnormalised probability of opening a new table, whose dish is drawn from the parent."""
        return self.strength + self.discount * n_tables

    def old_table_weight(
        self, n_customers: np.ndarray, n_tables: np.ndarray
    ) -> np.ndarray:
        """Return the unnormalised probability of joining one of a dish's existing tables."""
        return n_customers - self.discount * n_tables

    def draw_opening_rates(
        self, n_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's gamma variable given its total table count. The mean is `new_table_weight`."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + n_tables
        )

    def draw_tables(
        self, n_customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count, where `weights` is the opening rate times the parent probability."""
        n_tables = np.ones(len(n_customers), np.int64)
        weights = np.maximum(weights, 1e-100)
        exact_indices = np.flatnonzero(
            (n_customers > 1) & (n_customers <= TABULATED_CUSTOMERS)
        )
        exact_indices = exact_indices[
            np.argsort(n_customers[exact_indices].astype(np.uint16), kind="stable")
        ]
        for start, end in pairwise(run_offsets(n_customers[exact_indices])):
            dishes = exact_indices[start:end]
            count = n_customers[dishes[0]]
            logits = log_stirling(self.discount)[count, 1 : count + 1] + np.log(
                weights[dishes, None]
            ) * np.arange(count)
            cum_weights = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            n_tables[dishes] += (
                cum_weights < rng.random((len(dishes), 1)) * cum_weights[:, -1:]
            ).sum(axis=1)
        approx_indices = np.flatnonzero(n_customers > TABULATED_CUSTOMERS)
        n_tables[approx_indices] = self._draw_for_crowds(
            n_customers[approx_indices], weights[approx_indices], rng
        )
        return n_tables

    def _draw_for_crowds(
        self, n_customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts from a binomial approximation for dishes too large for the Stirling number table.

        The binomial matches the conditional mean and variance, both derived from the saddle point `z` of the
        generating function, `exp(weight * (1 - (1 - z) ** d) / d)`.
        """
        d = self.discount
        low = np.full(len(n_customers), -600.0)
        high = np.zeros(len(n_customers))
        for _ in range(60):
            log_gap = (low + high) / 2
            exceeds_count = np.log(-weights * np.expm1(log_gap)) + (
                d - 1
            ) * log_gap > np.log(n_customers)
            low = np.where(exceeds_count, log_gap, low)
            high = np.where(exceeds_count, high, log_gap)
        mean = -weights * np.expm1(d * low) / d
        success_prob = n_customers / (1 + (1 - d) * np.expm1(-low)) / mean
        n_trials = np.clip(
            np.round(mean / success_prob), np.ceil(mean), 2**53
        ).astype(np.int64)
        return np.minimum(1 + rng.binomial(n_trials - 1, mean / n_trials), n_customers)


@cache
def log_stirling(discount: float) -> np.ndarray:
    """Tabulate `log S(c, t)` using the recurrence in which each customer opens a new table or joins an existing one."""
    log_s = np.full((TABULATED_CUSTOMERS + 1, TABULATED_CUSTOMERS + 1), -np.inf)
    log_s[1, 1] = 0
    for n_customers in range(1, TABULATED_CUSTOMERS):
        n_tables = np.arange(1, n_customers + 1)
        log_s[n_customers + 1, n_tables] = log_s[n_customers, n_tables] + np.log(
            n_customers - discount * n_tables
        )
        log_s[n_customers + 1, 1:] = np.logaddexp(
            log_s[n_customers + 1, 1:], log_s[n_customers, :-1]
        )
    return log_s
