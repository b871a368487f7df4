"""Gibbs updates for a Pitman-Yor Chinese restaurant process (CRP).

In CRP terms, customers are tokens and each table serves one dish, a word type. Predictions depend only on the number of
tables per dish. Conditional on all other state, the c customers of a dish occupy t tables with probability proportional to

    S(c, t) * table_weight ** t

where S, the generalised Stirling number, sums over all seating arrangements (Teh, 2006). A single draw therefore
resamples all customers of a dish.
"""

import math

import numpy as np

_MAX_EXACT_CUSTOMERS = 512
_MAX_MATRIX_CELLS = 1 << 20
STRENGTH_GRID = 2.0 ** np.arange(-2, 16, 0.25)
"""Candidate values for the strength parameter, with a uniform prior over the grid."""


def sample_new_table_weight(
    tables: np.ndarray, strength: float, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary new-table weight, given its table count in `tables`.

    A restaurant's dishes are conditionally independent given this weight, so they can be resampled on different
    executors. Multiplying it by a dish's parent probability gives that dish's table weight for `sample_table_counts`.
    """
    return discount * rng.gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray,
    table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables for each dish, given its customer count and table weight."""
    tables = np.minimum(customers, 1)
    table_weights = np.maximum(table_weights, 1e-300)
    stirling = log_stirling(
        int(min(customers.max(initial=1), _MAX_EXACT_CUSTOMERS)), discount
    )
    for width in 2 ** np.arange(1, _MAX_EXACT_CUSTOMERS.bit_length()):
        bucket = np.flatnonzero((customers > width // 2) & (customers <= width))
        for start in range(0, len(bucket), _MAX_MATRIX_CELLS // width):
            dishes = bucket[start : start + _MAX_MATRIX_CELLS // width]
            logits = stirling[customers[dishes], 1 : width + 1]
            logits += np.log(table_weights[dishes, None]) * np.arange(logits.shape[1])
            cum_weights = np.cumsum(
                np.exp(logits - logits.max(axis=1, keepdims=True)), axis=1
            )
            tables[dishes] = 1 + (
                cum_weights < rng.random((len(dishes), 1)) * cum_weights[:, -1:]
            ).sum(axis=1)
    needs_approx = customers > _MAX_EXACT_CUSTOMERS
    tables[needs_approx] = _sample_table_counts_approx(
        customers[needs_approx], table_weights[needs_approx], discount, rng
    )
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) up to `max_customers` by recurrence: the last customer either opens a table or joins one."""
    stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    stirling[0, 0] = 0
    for c in range(max_customers):
        existing_table_term = stirling[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        stirling[c + 1, 1 : c + 2] = np.logaddexp(
            stirling[c, : c + 1], np.append(existing_table_term, -np.inf)
        )
    return stirling


def _sample_table_counts_approx(
    customers: np.ndarray,
    table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts for large customer counts, using a normal approximation.

    The mean and variance come from the saddle point of the generating function of S.
    """
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_customers = np.log(-table_weights * np.expm1(mid)) + (
            discount - 1
        ) * mid > np.log(customers)
        low = np.where(exceeds_customers, mid, low)
        high = np.where(exceeds_customers, high, mid)
    gap = np.exp(low)
    mean = table_weights * (1 - gap**discount) / discount
    variance = np.maximum(
        mean - customers * gap / (gap + (1 - discount) * (1 - gap)), 0
    )
    return np.clip(
        np.rint(1 + mean + np.sqrt(variance) * rng.standard_normal(len(mean))),
        1,
        customers,
    )


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log likelihood of each `STRENGTH_GRID` value, given per-restaurant customer and table totals.

    The result is additive across restaurants.
    """

    def sum_log_rising_factorials(bases: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values, frequencies = np.unique(counts[counts > 1], return_counts=True)
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return (
            log_gamma(bases[:, None] + values) - log_gamma(bases[:, None] + 1)
        ) @ frequencies

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, tables
    ) - sum_log_rising_factorials(STRENGTH_GRID, customers)


def sample_strength(log_likelihood: np.ndarray, rng: np.random.Generator) -> float:
    return float(
        STRENGTH_GRID[np.argmax(log_likelihood + rng.gumbel(size=len(STRENGTH_GRID)))]
    )


def predictive_probability(
    dish_counts: tuple[np.ndarray, np.ndarray],
    totals: tuple[np.ndarray, np.ndarray],
    parent_probs: np.ndarray,
    strength: float,
    discount: float,
) -> np.ndarray:
    """Return a dish's predictive probability from the (customers, tables) counts of the dish and of its restaurant."""
    return (
        dish_counts[0]
        - discount * dish_counts[1]
        + (strength + discount * totals[1]) * parent_probs
    ) / (strength + totals[0])
