"""Poisson demand model with three main effects: zone factor * hour-of-week factor * weather factor.

The *terms* are the hours of the week and the weather codes. Each hour has one code, so the date range bounds the
number of terms. Their coefficients are held in memory, and the cost is linear in their number. The number of zones
is unbounded, so zones stay distributed: given the term coefficients, each zone's factor depends only on its own rows.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, count, lit, struct

from tripflow.functions import nested_literal
from tripflow.model.features import LABEL
from tripflow.schemas import ZONE_HOUR
from tripflow.sources.local import create_local_dataframe
from tripflow.storage.scratch import checkpoint

_WEEK_HOUR = ["day_of_week", "pickup_hour"]
# Scaling all hour factors up and all zone factors down leaves predictions unchanged.
# The Hessian's eigenvalues in such directions are only rounding noise.
_MIN_EIGENVALUE = 1e-12
_PROBED_CODES = 32
_PROBED_STEPS = 8


class Factors(NamedTuple):
    """The three fitted factor tables. Hour and weather factors each have a geometric mean of 1."""

    zone_factors: DataFrame
    hour_factors: DataFrame
    weather_factors: DataFrame


def fit_factors(
    demand: DataFrame, tolerance: float = 1e-10, max_passes: int = 200
) -> Factors:
    """Fit factors so that expected and actual demand totals match for every zone, hour of the week and weather code.

    Each pass runs one Spark job and takes one Newton step, until all totals agree within the relative ``tolerance``.
    Iterative proportional fitting would take thousands of passes when one zone-hour dominates.
    The Hessian is never materialized: tasks multiply it by a bounded number of direction vectors, the *probes*.
    """
    hours, codes, actual = _index_terms(demand)
    zones = checkpoint(
        _join_on_weather_code(demand.join(hours, _WEEK_HOUR), codes)
        .groupBy("location_id", "hour_term", "code_term")
        .agg(count("*").alias("rows"), F.sum(LABEL).alias("trips"))
        .groupBy("location_id")
        .agg(
            F.sum("trips").alias("trips"),
            collect_list(struct("hour_term", "code_term", "rows")).alias("cells"),
        )
    )

    log_factors = np.zeros(len(actual))
    hour_count = hours.count()
    steps = deque(maxlen=_PROBED_STEPS)
    for _ in range(max_passes):
        probes = _build_probe_matrix(actual, hour_count, steps)
        stats = _aggregate_newton_stats(zones, log_factors, hour_count, probes)
        if np.allclose(stats.expected, actual, rtol=tolerance, atol=0):
            return _build_factor_tables(zones, hours, codes, log_factors)
        steps.append(_damped_newton_step(actual, stats, probes))
        log_factors = log_factors + steps[-1]
    raise RuntimeError(f"The demand factors did not settle within {max_passes} passes")


def expected_demand(demand: DataFrame, factors: Factors) -> DataFrame:
    """Return each zone-hour's actual demand and its expected demand, the product of its three factors."""
    joined_df = demand.join(factors.zone_factors, "location_id").join(
        factors.hour_factors, _WEEK_HOUR
    )
    product = col("zone_factor") * col("hour_factor") * col("weather_factor")
    return _join_on_weather_code(joined_df, factors.weather_factors).select(
        *ZONE_HOUR, LABEL, product.alias("expected_demand")
    )


def _join_on_weather_code(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join on the weather code using null-safe equality."""
    join_condition = col("weathercode").eqNullSafe(col("code"))
    return df.join(
        lookup_df.withColumnRenamed("weathercode", "code"), join_condition
    ).drop("code")


def _index_terms(demand: DataFrame) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Return lookup tables of term indices for hours of the week and weather codes, plus total demand per term.

    Indices are consecutive from 0 across both tables, with hours first.
    """
    spark = demand.sparkSession
    hours, codes = (
        demand.groupBy(*keys).sum(LABEL).collect()
        for keys in (_WEEK_HOUR, ["weathercode"])
    )
    indexed_terms = [(*row[:-1], term) for term, row in enumerate(hours + codes)]
    return (
        create_local_dataframe(
            spark,
            indexed_terms[: len(hours)],
            "day_of_week BIGINT, pickup_hour BIGINT, hour_term INT",
        ),
        create_local_dataframe(
            spark, indexed_terms[len(hours) :], "weathercode DOUBLE, code_term INT"
        ),
        np.array([row[-1] for row in hours + codes], float),
    )


def _build_probe_matrix(
    actual: np.ndarray, hour_count: int, steps: Sequence[np.ndarray]
) -> np.ndarray:
    """Build probe columns spanning each hour, each of the highest-demand codes, and recent steps of the other codes."""
    probed_terms = np.append(
        np.arange(hour_count),
        hour_count + np.argsort(-actual[hour_count:])[:_PROBED_CODES],
    )
    unit_vectors = np.arange(len(actual))[:, None] == probed_terms
    is_unprobed = ~unit_vectors.any(axis=1)
    scale = np.sqrt(actual)[:, None]
    return (
        np.linalg.qr(
            scale
            * np.column_stack(
                [
                    unit_vectors,
                    *(step * is_unprobed for step in steps if is_unprobed.any()),
                ]
            )
        )[0]
        / scale
    )


class _NewtonStats(NamedTuple):
    """Per-term statistics summed over all zones, with each zone scaled to match its actual total.

    The Hessian is ``expected`` on the diagonal, plus the code-by-hour cross terms ``with_hours``, minus the Schur
    complement correction from eliminating the zone factors. ``absorbed`` is that correction times the probes.
    """

    expected: np.ndarray
    with_hours: np.ndarray
    absorbed: np.ndarray


def _aggregate_newton_stats(
    zones: DataFrame, log_factors: np.ndarray, hour_count: int, probes: np.ndarray
) -> _NewtonStats:
    term_count = len(log_factors)
    shape = (len(log_factors), 1 + hour_count + probes.shape[1])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in (
            full_batch.slice(start, 256)
            for full_batch in batches
            for start in range(0, len(full_batch), 256)
        ):
            trips = batch["trips"].to_numpy()
            zone_idx = batch["cells"].value_parent_indices().to_numpy()
            hour_idx, code_idx, row_counts = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            weights = row_counts * np.exp(log_factors[hour_idx] + log_factors[code_idx])
            cell_expected = weights * (trips / np.bincount(zone_idx, weights))[zone_idx]
            zone_expected = np.zeros((len(batch), term_count))
            for term_idx in (hour_idx, code_idx):
                np.add.at(zone_expected, (zone_idx, term_idx), cell_expected)
            sums[:, 0] += zone_expected.sum(axis=0)
            np.add.at(sums, (code_idx, 1 + hour_idx), cell_expected)
            sums[:, 1 + hour_count :] += (zone_expected.T / trips) @ (
                zone_expected @ probes
            )
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"place": nonzero_idx, "value": sums.flat[nonzero_idx]})

    totals = (
        zones.mapInArrow(aggregate_partition, "place BIGINT, value DOUBLE")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros(shape)
    sums.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return _NewtonStats(
        sums[:, 0], sums[:, 1 : 1 + hour_count], sums[:, 1 + hour_count :]
    )


def _eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (
        eigenvalues[eigenvalues > _MIN_EIGENVALUE],
        eigenvectors[:, eigenvalues > _MIN_EIGENVALUE],
    )


def _damped_newton_step(
    actual: np.ndarray, stats: _NewtonStats, probes: np.ndarray
) -> np.ndarray:
    """Compute a Newton step with logarithmic damping, which prevents overshooting (Sun and Tran-Dinh, 2019).

    The zone correction uses a Nystrom approximation, which is exact along the probes and never overestimates.
    The Hessian is then a diagonal plus a low-rank matrix, and is inverted within the span of the low-rank part.
    """
    scale = np.sqrt(stats.expected)
    probe_eigenvalues, probe_eigenvectors = _eigenpairs(probes.T @ stats.absorbed)
    correction = (
        stats.absorbed
        @ probe_eigenvectors
        / np.sqrt(probe_eigenvalues)
        / scale[:, None]
    )
    hour_basis = np.eye(*stats.with_hours.shape)
    cross_terms = stats.with_hours / np.outer(scale, scale @ hour_basis)
    gradient = (actual - stats.expected) / scale

    basis = np.linalg.qr(
        np.column_stack([hour_basis, cross_terms, correction, gradient])
    )[0]
    projected_cross = (basis.T @ cross_terms) @ (hour_basis.T @ basis)
    correction = basis.T @ correction
    eigenvalues, eigenvectors = _eigenpairs(
        np.eye(len(projected_cross))
        + projected_cross
        + projected_cross.T
        - correction @ correction.T
    )
    step = (
        basis @ (eigenvectors @ (gradient @ basis @ eigenvectors / eigenvalues)) / scale
    )
    # Upper bound on how much the step can change the log ratio between any two cells.
    max_shift = 2 * np.ptp(step)
    return step * np.log1p(max_shift) / max_shift if max_shift else step


def _build_factor_tables(
    zones: DataFrame, hours: DataFrame, codes: DataFrame, log_factors: np.ndarray
) -> Factors:
    centered_logs = [
        part - part.sum() / max(len(part), 1)
        for part in np.split(log_factors, [hours.count()])
    ]
    term_factors = nested_literal(
        np.exp(np.concatenate(centered_logs)).tolist(), "ARRAY<DOUBLE>"
    )

    def add_cell_weight(acc: Column, cell: Column) -> Column:
        return (
            acc
            + cell["rows"]
            * term_factors[cell["hour_term"]]
            * term_factors[cell["code_term"]]
        )

    zone_factor = col("trips") / aggregate("cells", lit(0.0), add_cell_weight)
    return Factors(
        zones.select("location_id", zone_factor.alias("zone_factor")),
        hours.select(*_WEEK_HOUR, term_factors[col("hour_term")].alias("hour_factor")),
        codes.select(
            "weathercode", term_factors[col("code_term")].alias("weather_factor")
        ),
    )
