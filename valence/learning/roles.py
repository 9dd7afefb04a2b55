"""Role discovery using k-means clustering on signed vertex degrees."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.graph import SignedGraph
from valence.operators.degrees import SIGNED_KINDS, vertex_degrees
from valence.scratch import ScratchTable, materialize

Centres = list[tuple[float, ...]]

# Refinement stops when the fraction of vertices that would be reassigned falls below this value.
_CONVERGENCE_TOLERANCE = 0.002


def _distances_to_centres(centres: Centres) -> Column:
    squared_distances = [
        " + ".join(
            f"pow({kind} - {value!r}D, 2)" for kind, value in zip(SIGNED_KINDS, centre)
        )
        for centre in centres
    ]
    return F.expr(f"array({', '.join(f'sqrt({expr})' for expr in squared_distances)})")


def _nearest_centre(centres: Centres) -> Column:
    distances = _distances_to_centres(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_cluster_means(points: DataFrame, centres: Centres) -> Centres:
    """Return the weighted mean of the points nearest to each centre, omitting empty clusters."""
    means = [
        F.sum(F.col(kind) * F.col("count")) / F.sum("count") for kind in SIGNED_KINDS
    ]
    return [
        row[1:]
        for row in sorted(
            points.groupBy(_nearest_centre(centres)).agg(*means).collect()
        )
    ]


def _init_centres(points: ScratchTable, num_roles: int, seed: int) -> Centres:
    if points.count <= num_roles:
        return sorted(map(tuple, points.rows.select(*SIGNED_KINDS).collect()))
    vectors = points.rows.select(
        array_to_vector(F.array(*SIGNED_KINDS)).alias("features"), "count"
    )
    model = KMeans(k=num_roles, weightCol="count", seed=seed, tol=1e-3, maxIter=40).fit(
        vectors
    )
    return sorted(tuple(centre.tolist()) for centre in model.clusterCenters())


def _refine_centres(
    points: ScratchTable, centres: Centres, num_roles: int
) -> tuple[Centres, Centres]:
    """Iterate to convergence, reseeding empty clusters; return the centres and cluster means."""
    while True:
        means = _compute_cluster_means(points.rows, centres)
        if len(means) < min(num_roles, points.count):
            point = F.struct(*SIGNED_KINDS)
            farthest = F.max_by(
                point, F.struct(F.array_min(_distances_to_centres(means)), point)
            )
            centres = [*means, tuple(points.rows.agg(farthest).first()[0])]
            continue
        reassigned = F.when(
            _nearest_centre(centres) != _nearest_centre(means), F.col("count")
        ).otherwise(0)
        if (
            points.rows.agg(F.sum(reassigned) / F.sum("count")).first()[0]
            < _CONVERGENCE_TOLERANCE
        ):
            return centres, means
        centres = means


def cluster_roles(graph: SignedGraph, num_roles: int = 6, seed: int = 1) -> DataFrame:
    """Return each listed vertex's ``id``, ``role`` and ``distance`` to its cluster mean.

    Each vertex is represented by its four log-scaled signed degrees. Most vertices have the same
    features as many others, so clustering runs on the distinct points, weighted by vertex count.
    """
    log_degrees = {kind: F.log1p(kind) for kind in SIGNED_KINDS}
    vertices = materialize(vertex_degrees(graph, SIGNED_KINDS), "degrees").withColumns(
        log_degrees
    )
    points = ScratchTable(vertices.groupBy(*SIGNED_KINDS).count(), "points")
    if not points.count:
        return vertices.selectExpr("id", "0 AS role", "0D AS distance")
    centres, means = _refine_centres(
        points, _init_centres(points, num_roles, seed), num_roles
    )
    return vertices.withColumn("role", _nearest_centre(centres)).select(
        "id", "role", _distances_to_centres(means)[F.col("role")].alias("distance")
    )
