"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating only through the number of tables per dish, so all customers of a dish are resampled in
one blocked Gibbs step. With discount d, the seatings of c customers at t tables have total weight S(c, t) * rate^t,
where S is the generalised Stirling number and ``rate`` is the weight of opening a new table.
"""

import numpy as np

# Above this many customers, use a saddle-point approximation of the conditional; its error is within sampling noise.
TABULATED_CUSTOMERS = 256
_CELLS_AT_ONCE = 1 << 20


def sample_new_table_rates(
    tables: np.ndarray | float,
    discount: float,
    concentration: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the auxiliary variable that makes each restaurant's dishes conditionally independent.

    Dishes interact only through the product of (concentration + i * discount) over the restaurant's tables. That is a
    moment of a gamma variable, so given the variable every table contributes the same factor: the returned rate.
    """
    return discount * rng.standard_gamma(concentration / discount + tables)


def sample_table_counts(
    customers: np.ndarray, rate: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of occupied tables for each dish, given its customer count."""
    tables = np.minimum(customers, 1)
    log_rate = np.log(
        np.maximum(np.broadcast_to(rate, customers.shape).astype(np.float64), 1e-300)
    )
    order = np.argsort(
        np.minimum(customers, TABULATED_CUSTOMERS + 1).astype(np.int16), kind="stable"
    )
    starts = np.searchsorted(
        np.minimum(customers[order], TABULATED_CUSTOMERS + 1),
        np.arange(TABULATED_CUSTOMERS + 2),
    )

    log_stirling = np.zeros(1)
    for count in range(2, min(int(customers.max(initial=0)), TABULATED_CUSTOMERS) + 1):
        log_existing_table = log_stirling + np.log(
            count - 1 - discount * np.arange(1, count)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.insert(log_stirling, 0, -np.inf)
        )
        dishes = order[starts[count] : starts[count + 1]]
        for start in range(0, len(dishes), _CELLS_AT_ONCE // count):
            batch_idx = dishes[start : start + _CELLS_AT_ONCE // count]
            log_weights = log_stirling[:, None] + np.outer(
                np.arange(count), log_rate[batch_idx]
            )
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[batch_idx] = 1 + (
                cumulative < rng.random(len(batch_idx)) * cumulative[-1]
            ).sum(axis=0)

    high_count_idx = order[starts[-1] :]
    tables[high_count_idx] = _sample_tables_binomial(
        customers[high_count_idx], log_rate[high_count_idx], discount, rng
    )
    return tables


def _sample_tables_binomial(
    customers: np.ndarray,
    log_rate: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts, approximating the tables after the first by a binomial with matching mean and variance.

    Their generating function is the coefficient of z^(c-1) in (1-z)^(d-1) * exp(rate * (1 - (1-z)^d) / d). Its saddle
    point is found by bisection on the log-odds of z.
    """
    rate = np.exp(log_rate)
    low = np.full(len(customers), -50.0)
    high = np.full(len(customers), 50.0)
    for _ in range(40):
        mid = (low + high) / 2
        odds = np.exp(mid)
        other_customers = rate * odds * (1 + odds) ** -discount
        above_target = other_customers + (1 - discount) * odds > customers - 1
        low = np.where(above_target, low, mid)
        high = np.where(above_target, mid, high)
    mean = -rate * np.expm1(-discount * np.log1p(odds)) / discount
    curvature = other_customers * (1 + (1 - discount) * odds) + (
        1 - discount
    ) * odds * (1 + odds)
    trials = np.ceil(
        np.clip(
            (mean / other_customers) ** 2 * curvature,
            np.maximum(mean, 1),
            customers - 1,
        )
    )
    return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
