"""Behavioural segmentation by k-means on profile vectors, deterministic under any partitioning.

MLlib's k-means initialization depends on partitioning and can leave clusters empty. Here, initial
centres are sampled by id, and each iteration sums fixed-point integers so that summation order
doesn't affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, ln, pmod, size, xxhash64

from tillhouse.functions.vectors import (
    slice_batches,
    is_valid_vector,
    squared_distances,
    to_unit_matrix,
)
from tillhouse.runtime import persisted

# The fit has converged when at most this fraction of rows would change segment.
CONVERGENCE_THRESHOLD = 0.01

_FIXED_POINT_SCALE = 2**22
_DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class _IterationResult:
    """Cluster statistics from one k-means iteration, and the change from the previous centres."""

    sizes: np.ndarray
    means: np.ndarray
    moved: float
    improvement: float


def segment_profiles(
    profiles: DataFrame, num_segments: int = 12, dim: int = 384, max_iter: int = 100
) -> DataFrame:
    """Assign a ``segment`` and ``centre_distance`` to each valid vector of dimension ``dim``.

    Vectors are L2-normalized, and a segment's centre is the mean of its vectors. Raises
    ``RuntimeError`` if k-means doesn't converge within ``max_iter`` iterations.
    """
    valid_profiles = profiles.filter(
        (size("embedding") == dim) & is_valid_vector("embedding")
    )
    with persisted(valid_profiles.select("profile_id", "embedding")) as points:
        centres, means = _fit_kmeans(points, num_segments, dim, max_iter)
    return _assign_segments(
        valid_profiles, centres, means, valid_profiles.drop("embedding").columns
    )


def _fit_kmeans(
    points: DataFrame, num_segments: int, dim: int, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means and return the centres used for assignment and the resulting segment means."""
    if points.isEmpty():
        return np.zeros((num_segments, dim)), np.zeros((num_segments, dim))
    centres = _init_centres(points, num_segments)
    baseline = np.resize(
        to_unit_matrix(
            _collect_top_points(points, col("profile_id"), num_segments)["embedding"]
        ),
        centres.shape,
    )
    result = _run_iteration(points, centres, baseline)
    if result.improvement < 0:
        # Fall back to the first vectors by id, which have a lower cost than the sampled centres.
        centres, result = baseline, _run_iteration(points, baseline, centres)
    for _ in range(max_iter):
        next_centres = result.means.copy()
        reseeded = _reseed_empty_segment(points, next_centres, result.sizes)
        next_result = _run_iteration(points, next_centres, centres)
        if (
            not reseeded
            and next_result.moved <= CONVERGENCE_THRESHOLD * result.sizes.sum()
        ):
            return centres, result.means
        centres, result = next_centres, next_result
    raise RuntimeError(f"The segments have not settled after {max_iter} passes")


def _init_centres(points: DataFrame, num_segments: int) -> np.ndarray:
    """Sample initial centres with k-means++, weighting all rows by squared distance to the nearest centre."""
    centres = to_unit_matrix(
        _collect_top_points(points, xxhash64("profile_id"), 1)["embedding"]
    )
    for index in range(1, num_segments):
        uniform = (pmod(xxhash64("profile_id", lit(index)), lit(2**40)) + 0.5) / 2**40
        # Weighted sampling: the largest key is the smallest exponential draw with rate = squared distance.
        sampling_key = F.pow("centre_distance", 2) / -ln(uniform)
        sampled = _collect_top_points(
            _assign_segments(points, centres, centres, points.columns),
            sampling_key.desc(),
            1,
        )
        centres = np.vstack([centres, to_unit_matrix(sampled["embedding"])])
    return centres


def _collect_top_points(points: DataFrame, order: Column, count: int) -> pa.Table:
    return points.orderBy(order, "profile_id").limit(count).toArrow()


def _reseed_empty_segment(
    points: DataFrame, centres: np.ndarray, sizes: np.ndarray
) -> bool:
    """Reseed one empty segment in place with the farthest point. Return whether a centre changed."""
    if sizes.all():
        return False
    active_centres = centres[sizes > 0]
    farthest = _collect_top_points(
        _assign_segments(points, active_centres, active_centres, points.columns),
        desc("centre_distance"),
        1,
    )
    if farthest["centre_distance"][0].as_py() < _DISTANCE_TOLERANCE:
        return False
    centres[sizes.argmin()] = to_unit_matrix(farthest["embedding"])[0]
    return True


def _run_iteration(
    points: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> _IterationResult:
    """Run one k-means iteration in a single scan, with each task computing partial sums per segment."""
    shape = (len(centres), 3 + centres.shape[1])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in slice_batches(batches):
            vectors = to_unit_matrix(batch["embedding"])
            sq_dists = squared_distances(vectors, centres)
            prev_sq_dists = squared_distances(vectors, prev_centres)
            nearest = sq_dists.argmin(axis=1)
            reassigned = nearest != prev_sq_dists.argmin(axis=1)
            improvement = prev_sq_dists.min(axis=1) - sq_dists.min(axis=1)
            stats = np.column_stack(
                [np.ones(len(batch)), reassigned, improvement, vectors]
            )
            fixed_point = np.rint(stats * _FIXED_POINT_SCALE).astype(np.int64)
            for segment in np.unique(nearest):
                totals[segment] += fixed_point[nearest == segment].sum(axis=0)
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    partial_sums = points.select("embedding").mapInArrow(
        aggregate_partition, "cell bigint, total bigint"
    )
    merged_sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    totals = np.asarray(merged_sums["total"]).reshape(shape) / _FIXED_POINT_SCALE
    sizes = totals[:, 0]
    reassigned = totals[:, 1]
    improvement = totals[:, 2]
    vector_sums = totals[:, 3:]
    means = np.where(
        sizes[:, None] > 0, vector_sums / np.maximum(sizes, 1)[:, None], centres
    )
    return _IterationResult(sizes, means, reassigned.sum(), improvement.sum())


def _assign_segments(
    df: DataFrame, centres: np.ndarray, means: np.ndarray, output_cols: list[str]
) -> DataFrame:
    """Return ``output_cols`` plus each row's nearest segment and its distance to that segment's mean."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vectors = to_unit_matrix(batch["embedding"])
            nearest = squared_distances(vectors, centres).argmin(axis=1)
            distances = np.linalg.norm(vectors - means[nearest], axis=1)
            assignments = {
                "segment": nearest.astype(np.int32),
                "centre_distance": distances,
            }
            yield pa.record_batch(
                {name: batch[name] for name in output_cols} | assignments
            )

    return df.mapInArrow(
        assign_partition,
        f"{df.select(*output_cols).schema.toDDL()}, segment int, centre_distance double",
    )
