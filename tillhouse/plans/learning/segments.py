"""Customer segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.session import materialize

_FEATURE_COLUMNS = ("recency_days", "orders", "spend")


def segment_buyers(profiles: DataFrame, num_segments: int, seed: int = 0) -> DataFrame:
    """Assign each buyer a ``segment``, numbered from 0 in ascending order of spend.

    The features are heavy-tailed and on different scales, so they are log-transformed and
    standardized before clustering.
    """
    profiles = materialize(profiles)
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    stats = profiles.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("segment", lit(0))

    z_scores = (
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(log_features, stats)
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(k=num_segments, maxIter=50, tol=0.01, seed=seed).fit(features_df)

    centroid_spends = [
        centroid[_FEATURE_COLUMNS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = (
        array_position(lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )
