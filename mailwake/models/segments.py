"""Segment contacts by k-means clustering on their send, open and click counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, count, expr, log1p

from mailwake.reports.audience import VOLUME_EVENT_TYPES, contact_volumes
from mailwake.scratch import materialize
from mailwake.session import cached

Centroid = list[float]

# A poor initialization can produce an empty cluster, in which case the fit is retried with a new seed.
_MAX_INIT_ATTEMPTS = 25


def engagement_segments(
    activities: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each contact's event counts and k-means ``segment``, numbered from least to most engaged.

    Counts are log-scaled. Many contacts share the same three counts, so centroids are fitted on the distinct points,
    weighted by contact count. Each contact is then assigned to its nearest centroid without a shuffle.
    """
    volumes = materialize(contact_volumes(activities))
    points = (
        volumes.groupBy(*VOLUME_EVENT_TYPES)
        .agg(count("*").alias("weight"))
        .withColumn("point", _log_volume_features())
    )
    with cached(points):
        centroids = _fit_centroids(points, num_segments, seed)
    centroids.sort(key=lambda centroid: (sum(centroid[1:]), centroid[0]))
    return volumes.withColumn("segment", _nearest_centroid(centroids))


def _fit_centroids(points: DataFrame, num_segments: int, seed: int) -> list[Centroid]:
    sample_rows = points.select("point").head(num_segments + 1)
    if len(sample_rows) <= num_segments:
        return [row.point for row in sample_rows] or [[0.0] * len(VOLUME_EVENT_TYPES)]
    vectors = points.withColumn("features", array_to_vector("point"))
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            weightCol="weight",
            seed=seed + attempt,
            maxIter=50,
            tol=0.005,
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(f"no start of k-means filled all {num_segments} segments")


def _log_volume_features() -> Column:
    return array(*(log1p(name) for name in VOLUME_EVENT_TYPES))


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    squared_distance_exprs = (
        " + ".join(
            f"pow(log1p({name}) - {value!r}d, 2)"
            for name, value in zip(VOLUME_EVENT_TYPES, centroid)
        )
        for centroid in centroids
    )
    distances = array(*map(expr, squared_distance_exprs))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
