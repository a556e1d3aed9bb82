"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

A concentration step, or C-step (Rousseeuw and Van Driessen, 1999), refits the mean and covariance
to the rows nearest the current estimate, which lowers the determinant. Each step runs as one
aggregation: moments are summed in narrow distance bins ("shells"), and the innermost shells are
then combined. A task therefore handles only a few hundred shells per group, whatever its row count.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate, literal
from shelfsort.llm.blocks import Columns, flat_map_rows
from shelfsort.operators.lookup import Lookup

_FIT_KEYS = ["stratum", "start"]
_ESTIMATE_SCHEMA = (
    "stratum string, start string, centre array<double>, whitening array<double>, "
    "log_determinant double, settled boolean, rows double"
)
_SHELLS_PER_DOUBLING = 16
_NORMAL_IQR = 1.349


def fit_mcd(
    points_df: DataFrame,
    resolution: Sequence[float],
    support_fraction: float,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit each ``stratum`` and return its ``centre``, ``whitening`` matrix and number of ``rows``.

    Each stratum is fitted from two initializations: its mean and covariance, and its medians and
    interquartile ranges. The fit with the smaller final determinant is returned.

    Args:
        points_df: Materialized rows with a non-null ``stratum`` and a feature vector ``x``.
        resolution: Noise scale of each feature. Its square is added to the variance, so a nearly
            constant feature cannot make the covariance singular.
        support_fraction: Fraction of a stratum's rows used for the estimate.
        tolerance: A fit has converged when a step lowers its log determinant by less than this.
    """
    n_dims = len(resolution)
    noise_cov = np.diag(np.square(resolution))
    # Consistency correction: a truncated normal sample underestimates the variance by this factor.
    correction = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )

    def initialize_estimates(row: Columns) -> Columns:
        mean, covariance = _mean_and_covariance(np.array(row["moments"]), n_dims)
        q1, median, q3 = np.array(row["quartiles"]).T
        iqr_cov = np.diag(np.square((q3 - q1) / _NORMAL_IQR))
        initial = {
            "mean": (mean, covariance + noise_cov),
            "median": (median, iqr_cov + noise_cov),
        }
        initial_state = {
            "log_determinant": [math.inf] * 2,
            "rows": row["moments"][:1] * 2,
        }
        return _build_estimate_rows(row["stratum"], initial, math.inf) | initial_state

    def run_c_step(row: Columns) -> Columns:
        moments = np.array([shell["moments"] for shell in row["shells"]])
        counts = moments[:, 0]
        remaining = math.ceil(support_fraction * counts.sum()) - (
            counts.cumsum() - counts
        )
        mean, covariance = _mean_and_covariance(
            (remaining / counts).clip(0, 1) @ moments, n_dims
        )
        refitted = {row["start"]: (mean, correction * covariance + noise_cov)}
        threshold = row["log_determinant"] - tolerance
        return _build_estimate_rows(row["stratum"], refitted, threshold) | {
            "rows": [counts.sum()]
        }

    summary_df = aggregate(
        points_df, ["stratum"], _moments(n_dims), _quartiles(resolution)
    )
    estimates = Lookup.store(
        flat_map_rows(summary_df, initialize_estimates, _ESTIMATE_SCHEMA), _FIT_KEYS
    )
    exploded_df = points_df.selectExpr("*", "explode(array('mean', 'median')) AS start")
    converged_dfs = []
    group_cols = [*_FIT_KEYS, "log_determinant"]
    shell_expr = f"floor({_SHELLS_PER_DOUBLING} * log2(0.01 + {squared_distance(n_dims)})) AS shell"
    while not converged_dfs or estimates.totals["unsettled"]:
        joined_df = estimates.attach(
            exploded_df, "centre", "whitening", "log_determinant", "settled"
        )
        shells_df = aggregate(
            joined_df.filter("NOT settled"), [*group_cols, shell_expr], _moments(n_dims)
        )
        fits_df = aggregate(
            shells_df,
            group_cols,
            "sort_array(collect_list(struct(shell, moments))) AS shells",
        )
        updated_df = flat_map_rows(fits_df, run_c_step, _ESTIMATE_SCHEMA)
        estimates = Lookup.store(
            updated_df, _FIT_KEYS, totals=["count_if(NOT settled) AS unsettled"]
        )
        converged_dfs.append(estimates.table.filter("settled"))
    best_fit_expr = "min(struct(log_determinant, centre, whitening, rows)) AS best"
    best_fits_df = aggregate(
        reduce(DataFrame.unionByName, converged_dfs), ["stratum"], best_fit_expr
    )
    return best_fits_df.select("stratum", "best.centre", "best.whitening", "best.rows")


def shrink_estimates(
    estimates_df: DataFrame, hierarchy_expr: str, min_reliable_rows: float
) -> DataFrame:
    """Shrink each stratum's centre and scatter matrix towards its parent's shrunk estimate.

    An estimate from n rows has weight ``1 - exp(-(n / min_reliable_rows) ** 2)``. This is close to
    0 while a few outliers could still distort the estimate, and then quickly approaches 1.

    Args:
        estimates_df: Output of :func:`fit_mcd`.
        hierarchy_expr: SQL expression for the array of strata from the root down to the row's own
            ``stratum``.
        min_reliable_rows: Row count needed for a robust estimate, about five per feature.
    """

    def apply_shrinkage(row: Columns) -> Columns:
        centre = scatter = 0.0
        for level in row["levels"]:
            cholesky_factor = np.linalg.inv(
                np.reshape(level["whitening"], (len(level["centre"]), -1))
            )
            weight = (
                -math.expm1(-((level["rows"] / min_reliable_rows) ** 2))
                if level["depth"]
                else 1
            )
            centre = (1 - weight) * centre + weight * np.array(level["centre"])
            scatter = (
                1 - weight
            ) * scatter + weight * cholesky_factor @ cholesky_factor.T
        whitening = np.linalg.inv(np.linalg.cholesky(scatter)).ravel()
        return {
            "stratum": [row["member"]],
            "centre": [centre],
            "whitening": [whitening],
        }

    lookup = Lookup.store(estimates_df, ["stratum"])
    ancestors_expr = f"posexplode({hierarchy_expr}) AS (depth, stratum)"
    ancestors_df = lookup.table.selectExpr("stratum AS member", ancestors_expr)
    levels_expr = (
        "sort_array(collect_list(struct(depth, rows, centre, whitening))) AS levels"
    )
    levels_df = aggregate(
        lookup.attach(ancestors_df, "rows", "centre", "whitening"),
        ["member"],
        levels_expr,
    )
    return flat_map_rows(
        levels_df,
        apply_shrinkage,
        "stratum string, centre array<double>, whitening array<double>",
    )


def squared_distance(n_dims: int) -> str:
    """Build SQL for the squared Mahalanobis distance of ``x``, given ``centre`` and ``whitening``."""

    def whitened_component(row: int) -> str:
        terms = (
            f"whitening[{row * n_dims + i}] * (x[{i}] - centre[{i}])"
            for i in range(row + 1)
        )
        return " + ".join(terms)

    return (
        f"({' + '.join(f'pow({whitened_component(row)}, 2)' for row in range(n_dims))})"
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection.

    This is the squared distance within which a normal vector falls with the given ``probability``.
    """
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        middle = (low + high) / 2
        is_below = _chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the power series of the lower incomplete gamma function."""
    half = value / 2
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return math.fsum(
        math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
    )


def _moments(n_dims: int) -> str:
    """Build a SQL aggregate of the row count, feature sums and sums of pairwise products."""
    pairs = itertools.combinations_with_replacement(range(n_dims), 2)
    terms = [
        "1D",
        *(f"x[{i}]" for i in range(n_dims)),
        *(f"x[{i}] * x[{j}]" for i, j in pairs),
    ]
    return f"array({', '.join(f'sum({term})' for term in terms)}) AS moments"


def _quartiles(resolution: Sequence[float]) -> str:
    """Build a SQL aggregate of each feature's quartiles.

    Values are rounded to a grid to bound the distinct values that ``percentile`` holds in memory.
    """
    steps = [literal(noise_scale / 4) for noise_scale in resolution]
    rounded = (f"rint(x[{i}] / {step}) * {step}" for i, step in enumerate(steps))
    quartiles = (f"percentile({value}, array(0.25, 0.5, 0.75))" for value in rounded)
    return f"array({', '.join(quartiles)}) AS quartiles"


def _mean_and_covariance(
    moments: np.ndarray, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    mean, products = np.split(moments[1:] / moments[0], [n_dims])
    second_moments = np.empty((n_dims, n_dims))
    upper_indices = np.triu_indices(n_dims)
    second_moments[upper_indices] = second_moments.T[upper_indices] = products
    return mean, second_moments - np.outer(mean, mean)


def _build_estimate_rows(
    stratum: str, estimates: dict[str, tuple], threshold: float
) -> Columns:
    """Build one row per initialization from its centre and scatter matrix.

    A row is marked ``settled`` (converged) unless its log determinant is below ``threshold``.
    """
    centres, scatters = zip(*estimates.values())
    cholesky_factors = np.linalg.cholesky(np.array(scatters))
    log_determinants = 2 * np.log(np.linalg.diagonal(cholesky_factors)).sum(axis=1)
    return {
        "stratum": [stratum] * len(estimates),
        "start": list(estimates),
        "centre": [centre.tolist() for centre in centres],
        "whitening": [inverse.ravel() for inverse in np.linalg.inv(cholesky_factors)],
        "log_determinant": log_determinants,
        "settled": ~(log_determinants < threshold),
    }
