"""Vectorised Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Suppose each dish has ``c`` customers at ``t`` tables, with ``T`` tables in the restaurant. Given
discount ``d``, strength ``s`` and the dish's parent probability ``p``, the probability of these
counts is proportional to ``Gamma(s / d + T)`` times the product of ``S(c, t) (d p)^t``, where ``S``
is a generalised Stirling number (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney",
2006). Dishes are conditionally independent given an auxiliary variable ``g ~ Gamma(s / d + T)``.
Each sweep samples one ``g`` per restaurant, then resamples every dish's table count.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from holdfast.llm.arrays import find_run_boundaries

# Dishes with more customers than this are sampled with a saddle-point approximation.
EXACT_CUSTOMERS = 64
_NEWTON_STEPS = 12
# With at least this many dishes, adding row by row is faster than a cumsum over each column.
_WIDE_ROW = 200


@dataclass(frozen=True)
class PitmanYorPrior:
    """The parameters of a Pitman-Yor process."""

    discount: float = 0.8
    strength: float = 2.0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def predictive(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of each dish given the customer and table counts."""
        backoff_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff_mass) / (
            self.strength + total_customers
        )

    def reseat(
        self,
        restaurant_ids: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray | float,
        n_sweeps: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample the table counts of the given dishes, holding all other dishes fixed.

        Args:
            restaurant_ids: Restaurant index of each dish.
            customers: Customer count of each dish; must be at least one.
            tables: Current table count of each dish.
            total_tables: Current table count of each restaurant, including the fixed dishes.
            parent_prob: Probability of each dish in the parent restaurant.
            n_sweeps: Number of Gibbs sweeps.
            rng: Random number generator.
        """
        fixed_tables = total_tables - np.bincount(
            restaurant_ids, tables, len(total_tables)
        )
        capped = np.minimum(customers, EXACT_CUSTOMERS + 1).astype(np.uint8)
        order = np.argsort(capped, kind="stable")
        dishes_by_count = [
            order[a:b] for a, b in pairwise(find_run_boundaries(capped[order]))
        ]
        log_stirling = self.log_stirling(capped.max(initial=0))
        tables = tables.copy()
        for _ in range(n_sweeps):
            totals = fixed_tables + np.bincount(
                restaurant_ids, tables, len(fixed_tables)
            )
            auxiliary = rng.gamma(self.strength / self.discount + totals)
            weights = np.maximum(
                self.discount * auxiliary[restaurant_ids] * parent_prob, 1e-300
            )
            for dishes in dishes_by_count:
                if (count := capped[dishes[0]]) > EXACT_CUSTOMERS:
                    tables[dishes] = self._draw_many(
                        customers[dishes], weights[dishes], rng
                    )
                else:
                    tables[dishes] = _sample_table_counts_exact(
                        log_stirling[count], weights[dishes], rng
                    )
        return tables

    def log_stirling(self, max_customers: int) -> list[np.ndarray]:
        """Return the logs of ``S(c, 1), ..., S(c, c)`` for each ``c`` up to ``max_customers``."""
        rows = [np.zeros(0), np.zeros(1)]
        for count in range(1, max_customers):
            existing_table_term = rows[-1] + np.log(
                count - self.discount * np.arange(1, count + 1)
            )
            rows.append(
                np.logaddexp(
                    np.append(existing_table_term, -np.inf),
                    np.append(-np.inf, rows[-1]),
                )
            )
        return rows

    def _draw_many(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts with the saddle-point approximation.

        The mean comes from solving ``weights z (1 - z)^(d - 1) = customers`` for the logit of z.
        """
        target = logit = np.log(customers) - np.log(weights)
        for _ in range(_NEWTON_STEPS):
            softplus = np.logaddexp(0, logit)
            slope = 1 - self.discount * np.exp(logit - softplus)
            logit = logit - (logit - self.discount * softplus - target) / slope
        mean = (
            -weights / self.discount * np.expm1(-self.discount * np.logaddexp(0, logit))
        )
        return 1 + rng.binomial(customers - 1, np.minimum(mean / customers, 1))


def _sample_table_counts_exact(
    log_stirling: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    logits = np.arange(len(log_stirling), dtype=float)[:, None] * np.log(weights)
    logits += log_stirling[:, None]
    logits -= logits.max(axis=0)
    cumulative = np.exp(logits, out=logits)
    if len(weights) < _WIDE_ROW:
        cumulative = cumulative.cumsum(axis=0)
    else:
        for prev_row, row in pairwise(cumulative):
            row += prev_row
    return 1 + (cumulative < rng.random(len(weights)) * cumulative[-1]).sum(axis=0)
