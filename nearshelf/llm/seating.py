"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish. Given one
auxiliary gamma variable per restaurant, these counts are independent: c customers of a dish occupy
t tables with probability proportional to S(c, t) * (discount * gamma * parent probability) ** t,
where S is a generalized Stirling number (Teh, 2006). All dishes can thus be resampled in parallel.

Every draw is a deterministic function of a 64-bit key, regardless of which task computes it.
"""

from __future__ import annotations

import numpy as np

from nearshelf.llm.arrays import group_indices_by_key

# Above this many customers, the table count is sampled from a normal approximation.
TABULATED_CUSTOMERS = 128


def mix_keys(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Derive new keys from ``keys`` and ``salt`` using the SplitMix64 finalizer."""
    bits = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31


def draw_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Draw gamma variates with shape >= 1 by rejection sampling (Marsaglia and Tsang, 2000)."""
    samples = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    while len(pending):
        scale = shapes[pending] - 1 / 3
        normal = _draw_normal(keys)
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-50) ** 3
        rejected = np.log(_draw_uniform(keys, 3)) >= normal**2 / 2 + scale * (
            1 - cube + np.log(cube)
        )
        samples[pending] = scale * cube
        pending = pending[rejected]
        keys = mix_keys(keys[rejected], 4)
    return samples


def draw_tables(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count t, with P(t) proportional to S(customers, t) * weight ** t."""
    table_counts = np.minimum(customer_counts, 1)
    multi_customer_rows = np.flatnonzero(customer_counts > 1)
    log_stirling = log_stirling_numbers(TABULATED_CUSTOMERS, discount)
    for count, indices in group_indices_by_key(
        np.minimum(customer_counts[multi_customer_rows], TABULATED_CUSTOMERS + 1)
    ):
        rows = multi_customer_rows[indices]
        if count > TABULATED_CUSTOMERS:
            table_counts[rows] = _draw_tables_approx(
                customer_counts[rows], weights[rows], discount, keys[rows]
            )
            continue
        candidates = np.arange(1, count + 1)[:, None]
        logits = log_stirling[count, candidates] + candidates * np.log(weights[rows])
        cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        table_counts[rows] = 1 + (
            cum_weights < _draw_uniform(keys[rows], 0) * cum_weights[-1]
        ).sum(axis=0)
    return table_counts


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t), where S is the total weight of seating c customers at t tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for n_customers in range(1, max_customers):
        table_counts = np.arange(1, n_customers + 1)
        log_stirling[n_customers + 1, table_counts] = log_stirling[
            n_customers, table_counts
        ] + np.log(n_customers - discount * table_counts)
        log_stirling[n_customers + 1, 1:] = np.logaddexp(
            log_stirling[n_customers + 1, 1:], log_stirling[n_customers, :-1]
        )
    return log_stirling


def _draw_tables_approx(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample from a normal with the mean and variance at the generating function's saddle point z.

    The function is exp(weight / discount * (1 - (1 - z) ** discount)), and z is found by bisection
    on its logit.
    """
    target_log_ratio = np.log(customer_counts / weights)
    logit = np.zeros(len(customer_counts))
    for step in 0.5 ** np.arange(-9, 30):
        log_ratio = (1 - discount) * np.logaddexp(0, logit) - np.logaddexp(0, -logit)
        logit += np.where(log_ratio < target_log_ratio, step, -step)
    mean = -weights / discount * np.expm1(-discount * np.logaddexp(0, logit))
    variance = mean - customer_counts * np.exp(
        -np.logaddexp(0, logit + np.log1p(-discount))
    )
    z = np.exp(-np.logaddexp(0, -logit))
    samples = mean + z + np.sqrt(np.maximum(variance, 0)) * _draw_normal(keys)
    return np.clip(np.rint(samples), 1, customer_counts)


def _draw_uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    return ((mix_keys(keys, salt) >> 12) + 0.5) / 2**52


def _draw_normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_draw_uniform(keys, 1))) * np.cos(
        2 * np.pi * _draw_uniform(keys, 2)
    )
