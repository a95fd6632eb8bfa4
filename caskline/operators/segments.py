"""Store segmentation with k-means on lifetime revenue and litres.

Spark MLlib's k-means (k-means|| initialisation, fixed seed) gives the
starting centres; Lloyd steps written as DataFrame expressions then run until
the assignment no longer changes, so every centre is the mean of its members
and every store lies nearest its own centre.  Points are unscaled, as the
segmentation chart plots raw revenue against litres.  Labels are renumbered
by ascending centre revenue, which makes them stable across runs.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.operators.materialize import materialize


def _nearest(centers: list[tuple[float, float]]):
    """Index of the nearest centre of the point (x, y); the first index wins on ties."""
    dists = [(F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2 for cx, cy in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def _assign(points: DataFrame, centers: list[tuple[float, float]]) -> DataFrame:
    return points.withColumn("cluster_id", _nearest(centers))


def _means(assigned: DataFrame, k: int) -> dict[int, tuple[float, float]]:
    rows = assigned.groupBy("cluster_id").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy")).collect()
    return {r["cluster_id"]: (r["cx"], r["cy"]) for r in rows}


def kmeans_segments(points: DataFrame, key: str, x: str, y: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Converged k-means labels for points (``x``, ``y``; NULL read as 0)."""
    pts = materialize(points.select(key, F.coalesce(F.col(x), F.lit(0.0)).cast("double").alias("x"),
                                    F.coalesce(F.col(y), F.lit(0.0)).cast("double").alias("y")))
    distinct_points = pts.select("x", "y").distinct().limit(k).count()
    k = max(1, min(k, distinct_points))
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=20, featuresCol="features").fit(features)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    # k-means|| can return fewer centres than asked; add the points farthest from them.
    while len(centers) < k:
        far = _assign(pts, centers)
        dist = None
        for i, (cx, cy) in enumerate(centers):
            d = F.when(F.col("cluster_id") == i, (F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2)
            dist = d if dist is None else F.coalesce(dist, d)
        row = far.orderBy(dist.desc(), F.col(key)).select("x", "y").first()
        centers.append((row["x"], row["y"]))

    while True:
        assigned = _assign(pts, centers)
        means = _means(assigned, k)
        for i in range(k):
            if i not in means:
                # An emptied cluster restarts at the point farthest from its own centre.
                own = None
                for j, (cx, cy) in enumerate(centers):
                    d = F.when(F.col("cluster_id") == j,
                               (F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2)
                    own = d if own is None else F.coalesce(own, d)
                row = assigned.orderBy(own.desc(), F.col(key)).select("x", "y").first()
                means[i] = (row["x"], row["y"])
        new_centers = [means[i] for i in range(k)]
        # Converged when no point changes cluster under the recomputed centres.
        moved = pts.where(_nearest(centers) != _nearest(new_centers)).limit(1).count()
        centers = new_centers
        if moved == 0:
            break
    assigned = materialize(_assign(pts, centers))
    final = _means(assigned, k)
    order = sorted(final, key=lambda i: (final[i][0], final[i][1], i))
    label = {cid: str(rank) for rank, cid in enumerate(order)}
    mapping = F.create_map(*[v for cid in order for v in (F.lit(cid), F.lit(label[cid]))])
    cx = F.create_map(*[v for cid in order for v in (F.lit(cid), F.lit(final[cid][0]))])
    cy = F.create_map(*[v for cid in order for v in (F.lit(cid), F.lit(final[cid][1]))])
    return assigned.select(key, mapping[F.col("cluster_id")].alias("cluster"),
                           cx[F.col("cluster_id")].cast("double").alias("center_revenue"),
                           cy[F.col("cluster_id")].cast("double").alias("center_volume"))


def segment_stores(store_mart: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Three store segments by lifetime revenue and litres."""
    return kmeans_segments(store_mart, "store_id", "total_revenue", "total_volume_liters", k, seed)
