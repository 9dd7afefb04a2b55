"""Models should be accurate on held-out data, with no leakage into training."""

import math
from collections import Counter

import numpy as np
import pytest
from tests.support import (
    assert_rows_equal,
    create_df,
    create_graph,
    collect_sorted_rows,
)
from valence.learning.classifier import LogisticModel
from valence.learning.roles import cluster_roles

SYNTHETIC_DATASETS = ("awkward", "loops", "empty")


def test_single_class_model_predicts_smoothed_base_rate(spark):
    train_df = create_df(
        spark, [(1, True), (2, True), (3, None)], "x long, label boolean"
    )
    model = LogisticModel.fit(train_df, ["x"], "label")
    assert_rows_equal(train_df.select(model.probability()), [(0.75,)] * 3)


def _check_roles(rows, edges):
    degrees = Counter(
        (edge[endpoint], endpoint, bool(edge[2]))
        for edge in edges
        for endpoint in (0, 1)
    )
    ids, roles, distances = zip(*rows)
    feature_keys = [(endpoint, sign) for endpoint in (0, 1) for sign in (True, False)]
    points = np.log1p(
        [[degrees[v, endpoint, sign] for endpoint, sign in feature_keys] for v in ids]
    )
    distinct_points = set(map(tuple, points))
    expected_roles = range(min(6, len(distinct_points)))
    centroids = np.array(
        [points[np.equal(roles, role)].mean(axis=0) for role in expected_roles]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert set(roles) == set(expected_roles)
    assert len(set(zip(map(tuple, points), roles))) == len(distinct_points)
    assert distances == pytest.approx(
        centroid_distances[range(len(ids)), roles], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == roles) >= 0.98
    assert (
        np.square(distances).sum()
        <= 0.45 * np.square(points - points.mean(axis=0)).sum()
    )


def test_seven_distinct_points_leave_no_empty_clusters(spark):
    edges = [(vertex, -1, True) for vertex in range(7) for _ in range(vertex)]
    _check_roles(
        collect_sorted_rows(cluster_roles(create_graph(spark, range(300), edges))),
        edges,
    )
