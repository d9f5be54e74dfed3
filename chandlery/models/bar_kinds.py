"""K-means clustering of bars in the volume spread feature space.

Lloyd's algorithm runs to convergence over all points, with one aggregation per iteration. To reduce
the number of iterations, centroids are initialized from the best of several runs on the weighted
means of small grid cells. Those runs cost the same for a trillion points as for a million.
"""

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import alias_columns, sum_of
from chandlery.functions.numbers import clamp
from chandlery.scratch import materialize
from chandlery.sources.snapshots import SnapshotStore

Centroids = list[tuple[float, float, float]]

# Grid cell widths to try, from coarse to fine. None uses the distinct points without quantization.
_CELL_WIDTHS = (1 / 8, 1 / 128, None)
# Accept a grid if its within-cell sum of squares is at most this fraction of the k-means cost.
_MAX_QUANTIZATION_LOSS = 0.02
_CELLS_PER_TASK = 50_000


def fit_centroids(
    points: DataFrame,
    k: int = 6,
    restarts: int = 4,
    seed: int = 0,
    tolerance: float = 1e-3,
) -> Centroids:
    """Fit `k` centroids until none moves by more than `tolerance`, and return them sorted.

    Returns fewer than `k` if there are too few distinct points.
    """
    centroids, max_shift = _init_centroids(points, k, restarts, seed), math.inf
    while centroids and max_shift > tolerance:
        mean = F.struct(*map(F.avg, _feature_columns()))
        means = dict(
            assign_clusters(points, centroids).groupBy("cluster_id").agg(mean).collect()
        )
        updated = [
            tuple(means.get(i, centroid)) for i, centroid in enumerate(centroids)
        ]
        centroids, max_shift = updated, max(map(math.dist, centroids, updated))
    return sorted(centroids)


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add `cluster_id`, the index of the nearest centroid."""
    features = _feature_columns()
    distances = F.array(
        *(
            sum_of(
                (col - value) ** 2
                for col, value in zip(features, centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return points.withColumn("cluster_id", nearest.cast("int"))


def save_centroids(centroids: Centroids, table: SnapshotStore) -> None:
    """Save the centroids so that new bars can be assigned to the same clusters."""
    rows = [(cluster_id, *centroid) for cluster_id, centroid in enumerate(centroids)]
    table.write_rows(
        rows, "cluster_id int, spread_z double, volume_z double, close_loc double"
    )


def load_centroids(table: SnapshotStore) -> Centroids:
    """Load the centroids written by `save_centroids`."""
    return [tuple(row[1:]) for row in sorted(table.read().collect())]


def _feature_columns() -> list[Column]:
    return [F.col("spread_z"), F.col("volume_z"), clamp(F.col("close_loc"), 0.0, 1.0)]


def _init_centroids(points: DataFrame, k: int, restarts: int, seed: int) -> Centroids:
    for width in _CELL_WIDTHS:
        cells = materialize(_aggregate_grid_cells(points, width))
        cell_count, quantization_loss = cells.agg(
            F.count("*"), F.sum("scatter")
        ).first()
        if cell_count <= k:
            centroids = [row.mean for row in cells.take(k)]
            continue
        num_partitions = math.ceil(cell_count / _CELLS_PER_TASK)
        model = _fit_best_kmeans(
            cells.coalesce(num_partitions), k, range(seed, seed + restarts)
        )
        centroids = model.clusterCenters()
        if quantization_loss <= _MAX_QUANTIZATION_LOSS * model.summary.trainingCost:
            break
    return sorted(tuple(map(float, centroid)) for centroid in centroids)


def _aggregate_grid_cells(points: DataFrame, width: float | None) -> DataFrame:
    features, count = _feature_columns(), F.count("*")
    cell_key = {
        f"cell{index}": col if width is None else F.floor(col / width)
        for index, col in enumerate(features)
    }
    return points.groupBy(*alias_columns(cell_key)).agg(
        F.array(*map(F.avg, features)).alias("mean"),
        count.cast("double").alias("weight"),
        (count * sum_of(map(F.var_pop, features))).alias("scatter"),
    )


def _fit_best_kmeans(cells: DataFrame, k: int, seeds: range) -> KMeansModel:
    """Fit one model per seed and select by fewest empty clusters, then lowest training cost."""
    cells = cells.sortWithinPartitions("cell0", "cell1", "cell2")
    cells = cells.select(array_to_vector("mean").alias("features"), "weight")

    @inheritable_thread_target(cells.sparkSession)
    def fit_with_seed(seed: int) -> tuple[tuple, KMeansModel]:
        model = KMeans(k=k, weightCol="weight", seed=seed, maxIter=1_000, tol=1e-3).fit(
            cells
        )
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        return (-non_empty_count, model.summary.trainingCost, seed), model

    with ThreadPoolExecutor(len(seeds)) as pool:
        return min(pool.map(fit_with_seed, seeds))[1]
