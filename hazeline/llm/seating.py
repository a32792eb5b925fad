"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish. In a
restaurant with discount d, strength s and T tables, the dishes are coupled by the factor
s (s + d) ... (s + (T - 1) d). Sampling an auxiliary variable g from Gamma(s / d + T) makes them
conditionally independent: given g, a dish with c customers and parent probability p has t tables
with probability proportional to

    S(c, t) * (d * g * p) ** t

where the generalised Stirling number S sums over all seatings of c customers at t tables (Teh, "A
Bayesian Interpretation of Interpolated Kneser-Ney", 2006). All dishes in all restaurants can
therefore be resampled in parallel, on any machine. ``d * g`` is the restaurant's *new-table rate*.
"""

import numpy as np

TABULATED_CUSTOMERS = 256


def sample_new_table_rates(
    rng: np.random.Generator, table_counts: np.ndarray, discount: float, strength: float
) -> np.ndarray:
    return discount * rng.standard_gamma(strength / discount + table_counts)


def sample_table_counts(
    rng: np.random.Generator,
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Sample each dish's table count. Its rate is the new-table rate times its parent probability.

    Dishes with up to `TABULATED_CUSTOMERS` customers use the exact distribution. Larger ones use a
    binomial approximation matched to that distribution's saddle-point mean and variance, so the
    cost per dish is constant even if it accounts for a third of the corpus.
    """
    table_counts = np.minimum(customer_counts, 1)
    rates = np.maximum(rates, 1e-100)
    capped = np.minimum(customer_counts, TABULATED_CUSTOMERS + 1).astype(np.int16)
    order = np.argsort(capped, kind="stable")
    starts = np.searchsorted(capped[order], np.arange(TABULATED_CUSTOMERS + 2))

    log_stirling = np.zeros(1)
    for n_customers in range(1, min(int(capped.max(initial=0)), TABULATED_CUSTOMERS)):
        log_existing = log_stirling + np.log(
            n_customers - discount * np.arange(1, n_customers + 1)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
        )
        if len(exact_idx := order[starts[n_customers + 1] : starts[n_customers + 2]]):
            table_counts[exact_idx] = _sample_exact(rng, log_stirling, rates[exact_idx])
    if len(approx_idx := order[starts[-1] :]):
        table_counts[approx_idx] = _sample_by_moments(
            rng, customer_counts[approx_idx], rates[approx_idx], discount
        )
    return table_counts


def _sample_exact(
    rng: np.random.Generator, log_stirling: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    log_weights = log_stirling[:, None] + np.outer(
        np.arange(len(log_stirling)), np.log(rates)
    )
    cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
    return 1 + (cumulative < rng.random(len(rates)) * cumulative[-1]).sum(axis=0)


def _sample_by_moments(
    rng: np.random.Generator,
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Sample table counts from a binomial matched to the saddle-point mean and variance.

    With z = 1 - gap, the customers after the first have the generating function
    gap ** (d - 1) * exp(rate / d * (1 - gap ** d)), whose exponent counts the additional tables.
    """
    low = np.full(len(rates), -40.0)
    high = np.full(len(rates), 40.0)
    for _ in range(40):
        log_odds = (low + high) / 2
        odds = np.exp(log_odds)
        log_gap = -np.log1p(odds)
        other_table_customers = odds * rates * np.exp(discount * log_gap)
        is_too_high = (
            odds * (1 - discount) + other_table_customers > customer_counts - 1
        )
        low = np.where(is_too_high, low, log_odds)
        high = np.where(is_too_high, log_odds, high)

    mean = -rates / discount * np.expm1(discount * log_gap)
    customer_variance = (1 - discount) * odds * (
        1 + odds + other_table_customers
    ) + other_table_customers
    success_prob = np.clip(other_table_customers**2 / customer_variance / mean, 1e-9, 1)
    trials = np.maximum(np.round(mean / success_prob), np.ceil(mean)).astype(np.int64)
    return np.minimum(1 + rng.binomial(trials, mean / trials), customer_counts)
