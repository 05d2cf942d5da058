"""Minimum covariance determinant (MCD) estimates and robust distances for many strata of any size.

The estimate is the mean and covariance of the most tightly clustered half of a stratum, which
prevents outlier masking. Following Rousseeuw and Van Driessen's FAST-MCD (1999), many random starts
are tried on a sample, and the best is refined on all rows with concentration steps (C-steps) until
its determinant converges. Each pass aggregates moments by distance bin, so a task holds at most a
histogram.
"""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log,
    xxhash64,
)

from threadmood.llm.batches import Columns, map_groups
from threadmood.operators.ordering import top_k_per_group
from threadmood.operators.skew import salted_lookup
from threadmood.workspace import materialise

START_ROWS = 1_000
N_STARTS = 20
BINS_PER_E_FOLD = 32
TOLERANCE = 0.01
INLIER_TAIL = 0.025
MAX_BROADCAST_STRATA = 20_000

_ESTIMATE = """
    stratum bigint, centre array<double>, whitener array<double>, log_det double, gain double
"""


def chi_square_cutoff(tail_prob: float, dof: int) -> float:
    """Return the upper-tail chi-square critical value using the Wilson-Hilferty approximation."""
    return (
        dof * (1 - 2 / (9 * dof) - _cube_root_distribution(dof).inv_cdf(tail_prob)) ** 3
    )


def _cube_root_distribution(dof: int) -> NormalDist:
    return NormalDist(0, (2 / (9 * dof)) ** 0.5)


def _consistency_factor(tail_prob: float, dof: int) -> float:
    """Return the correction for covariance shrinkage caused by trimming a normal distribution."""
    adjusted_dof = dof + 2
    cube_root = (chi_square_cutoff(tail_prob, dof) / adjusted_dof) ** (1 / 3)
    return (1 - tail_prob) / _cube_root_distribution(adjusted_dof).cdf(
        cube_root - 1 + 2 / (9 * adjusted_dof)
    )


@dataclass(frozen=True)
class Ellipsoid:
    """Location and covariance estimate, storing the covariance as its inverse Cholesky factor."""

    centre: np.ndarray
    whitener: np.ndarray

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, tail_prob: float, min_spread: float
    ) -> "Ellipsoid":
        """Fit from the outer products of ``(1, *vector)``, summed after trimming ``tail_prob``."""
        means = moments / moments[0, 0]
        centre = means[0, 1:]
        scatter = (means[1:, 1:] - np.outer(centre, centre)) * _consistency_factor(
            tail_prob, len(centre)
        )
        cholesky_factor = np.linalg.cholesky(
            scatter + min_spread**2 * np.eye(len(centre))
        )
        return cls(centre, np.linalg.inv(cholesky_factor))

    @property
    def log_det(self) -> float:
        """Log-determinant of the covariance matrix."""
        return -2 * np.log(np.diag(self.whitener)).sum()

    def as_row(self, stratum: pa.Scalar, prev_log_det: float) -> Columns:
        """Return the stratum's estimate, lowest log-determinant so far and latest improvement."""
        return {
            "stratum": [stratum.as_py()],
            "centre": [self.centre],
            "whitener": [self.whitener.ravel()],
            "log_det": [min(self.log_det, prev_log_det)],
            "gain": [prev_log_det - self.log_det],
        }


def fit_min_covariance_determinant(vectors: np.ndarray, min_spread: float) -> Ellipsoid:
    """Run C-steps on in-memory vectors from several random starts and return the best estimate."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    rng = np.random.default_rng(0)

    def fit_subset(indices: np.ndarray) -> Ellipsoid:
        return Ellipsoid.from_moments(
            augmented[indices].T @ augmented[indices], 0.5, min_spread
        )

    def run_c_steps(current: Ellipsoid) -> Ellipsoid:
        prev_log_det = np.inf
        while True:
            distances = (((vectors - current.centre) @ current.whitener.T) ** 2).sum(
                axis=1
            )
            current = fit_subset(
                np.argsort(distances, kind="stable")[: _support_size(*vectors.shape)]
            )
            if current.log_det > prev_log_det - TOLERANCE / 10:
                return current
            prev_log_det = current.log_det

    initial_estimates = (
        fit_subset(rng.permutation(len(vectors))[: augmented.shape[1]])
        for _ in range(N_STARTS)
    )
    return min(
        map(run_c_steps, initial_estimates), key=lambda estimate: estimate.log_det
    )


def _support_size(n_rows: int, n_dims: int) -> int:
    return (n_rows + n_dims + 1) // 2


@dataclass(frozen=True)
class Strata:
    """Row counts for all strata, with MCD estimates for those that have enough rows."""

    table: DataFrame
    n_strata: int
    n_dims: int

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add each ``vector``'s squared Mahalanobis ``distance``; null without an estimate."""
        if self.n_strata <= MAX_BROADCAST_STRATA:
            joined_df = df.join(broadcast(self.table), "stratum")
        else:
            joined_df = salted_lookup(
                df, self.table, "stratum", "n_rows", spread_by="row_no"
            )
        dims = range(self.n_dims)
        centred = [col("vector")[j] - col("centre")[j] for j in dims]
        whitened = (
            sum(col("whitener")[i * self.n_dims + j] * centred[j] for j in range(i + 1))
            for i in dims
        )
        return joined_df.withColumn(
            "distance", sum(F.pow(value, 2) for value in whitened)
        )


def fit_strata(df: DataFrame, n_dims: int, min_rows: int, min_spread: float) -> Strata:
    """Fit each ``stratum`` with at least ``min_rows`` non-null ``vector`` values, using them all.

    Rows must have a unique ``row_no``. ``min_spread`` squared is added to every variance so that a
    near-constant feature does not make every row that differs on it an outlier. A final, standard
    reweighting step refits the estimate on all inliers of the raw MCD estimate.
    """
    valid_df = df.filter(isnotnull("vector"))
    sizes_df = materialise(
        df.groupBy("stratum").agg(count("*").alias("n_rows")), "stratum-sizes"
    )
    n_strata = sizes_df.count()
    upper_indices = np.triu_indices(n_dims + 1)

    def materialise_strata(estimates_df: DataFrame) -> Strata:
        strata_df = materialise(
            sizes_df.join(estimates_df, "stratum", "left"), "estimates"
        )
        return Strata(strata_df, n_strata, n_dims)

    def fit_sample(sample: pa.Table) -> Columns:
        if len(sample) < min_rows:
            return dict.fromkeys(
                ("stratum", "centre", "whitener", "log_det", "gain"), ()
            )
        vectors = np.array(sample.sort_by("place")["vector"].to_pylist())
        return fit_min_covariance_determinant(vectors, min_spread).as_row(
            sample["stratum"][0], np.inf
        )

    def refit(strata: Strata, condition: Column, tail_prob: float) -> Strata:
        def fit_histogram(histogram: pa.Table) -> Columns:
            bin_moments = np.array(histogram.sort_by("bin")["moments"].to_pylist())
            counts = bin_moments[:, 0]
            moments = np.zeros((n_dims + 1, n_dims + 1))
            n_support = (
                _support_size(counts.sum(), n_dims)
                if tail_prob == 0.5
                else counts.sum()
            )
            bin_weights = np.clip((n_support - counts.cumsum()) / counts + 1, 0, 1)
            moments[upper_indices] = moments.T[upper_indices] = (
                bin_weights @ bin_moments
            )
            estimate = Ellipsoid.from_moments(moments, tail_prob, min_spread)
            return estimate.as_row(
                histogram["stratum"][0], histogram["log_det"][0].as_py()
            )

        augmented = [lit(1.0), *(col("vector")[j] for j in range(n_dims))]
        moment_sums = array(
            *(F.sum(augmented[i] * augmented[j]) for i, j in zip(*upper_indices))
        )
        distance_bin = floor(log(col("distance") + 1e-3) * BINS_PER_E_FOLD).alias("bin")
        distances_df = strata.with_distance(valid_df).filter(condition)
        histograms_df = distances_df.groupBy("stratum", "log_det", distance_bin).agg(
            moment_sums.alias("moments")
        )
        return materialise_strata(
            map_groups(histograms_df, ["stratum"], fit_histogram, _ESTIMATE)
        )

    sample_df = top_k_per_group(
        valid_df, ["stratum"], [xxhash64("vector")], START_ROWS, "place"
    )
    strata = materialise_strata(
        map_groups(sample_df, ["stratum"], fit_sample, _ESTIMATE)
    )
    while not strata.table.filter(col("gain") > TOLERANCE).isEmpty():
        strata = refit(strata, isnotnull("centre"), 0.5)
    return refit(
        strata, col("distance") <= chi_square_cutoff(INLIER_TAIL, n_dims), INLIER_TAIL
    )
