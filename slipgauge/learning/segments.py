"""Cluster projects into segments by risk profile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from slipgauge.risk_model import MODEL_V2
from slipgauge.session import checkpoint

# A project's risk profile: the points of the four MODEL_V2 components, in the model's order.
PROFILE_COLUMNS = ("delay_points", "blocked_points", "stop_points", "issue_points")

_RESTARTS = 30
_MOST_ITERATIONS = 1000


def project_risk_segments(
    metrics: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each project's profile, k-means segment and distance to the segment's centroid.

    Spark counts the projects per profile. Four components of five bands allow at most 625 profiles,
    so only that weighted table is clustered and broadcast, regardless of the number of projects.
    """
    points = (
        part.points().alias(name)
        for name, part in zip(PROFILE_COLUMNS, MODEL_V2.components)
    )
    projects = checkpoint(metrics.select("project_id", *points))
    profiles = (
        projects.groupBy(*PROFILE_COLUMNS)
        .agg(count("*").alias("projects"), F.min("project_id").alias("first_project"))
        .toArrow()
        .sort_by("first_project")
    )
    samples = np.column_stack(
        [profiles[name].to_numpy() for name in PROFILE_COLUMNS]
    ).astype(float)
    labels, distances = _find_best_clustering(
        samples, profiles["projects"].to_numpy(), num_segments, seed
    )
    segment_ids = {
        label: number for number, label in enumerate(dict.fromkeys(labels), start=1)
    }
    assigned = (
        profiles.select(PROFILE_COLUMNS)
        .append_column(
            "segment", pa.array([segment_ids[label] for label in labels], pa.int32())
        )
        .append_column("distance", pa.array(distances, pa.float64()))
    )
    lookup = broadcast(metrics.sparkSession.createDataFrame(assigned))
    return projects.join(lookup, list(PROFILE_COLUMNS)).select(
        "project_id", *assigned.column_names
    )


def _find_best_clustering(
    samples: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster labels and centroid distances of the k-means run with lowest inertia."""
    if len(samples) <= k:
        return np.arange(len(samples)), np.zeros(len(samples))
    rng = np.random.default_rng(seed)
    probs = weights / weights.sum()
    initial_centroids = (
        rng.choice(samples, k, replace=False, p=probs) for _ in range(_RESTARTS)
    )
    runs = (_k_means(samples, weights, centroids) for centroids in initial_centroids)
    return min(runs, key=lambda run: weights @ run[1] ** 2)


def _k_means(
    samples: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm, reseeding empty clusters at the sample farthest from its centroid."""
    for _ in range(_MOST_ITERATIONS):
        distances = np.linalg.norm(samples[:, None] - centroids, axis=2)
        labels = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        updated = np.tile(samples[min_distances.argmax()], (len(centroids), 1))
        for cluster in np.unique(labels):
            updated[cluster] = np.average(
                samples, axis=0, weights=weights * (labels == cluster)
            )
        if np.array_equal(updated, centroids):
            return labels, min_distances
        centroids = updated
    raise ArithmeticError(
        f"The segments did not settle in {_MOST_ITERATIONS} iterations."
    )
