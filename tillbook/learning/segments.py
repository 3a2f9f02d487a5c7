"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.reports.customers import AS_OF, rfm_values
from tillbook.storage.scratch import materialize

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_segments(
    orders: DataFrame, as_of: date = AS_OF, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return ``rfm_values`` with a k-means ``segment``, numbered from 0 in ascending order of spend.

    All three features are long-tailed, so they are log-transformed and scaled to unit variance before clustering.
    """
    customers = materialize(rfm_values(orders, as_of))
    log_features = [
        F.expr(f"ln(1 + greatest(double({column}), 0))") for column in _RFM_COLUMNS
    ]
    feature_stats = customers.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in log_features
        )
    ).first()
    if not any(has_variance for _, _, has_variance in feature_stats):
        # Spark's k-means needs at least two distinct points.
        return customers.withColumn("segment", F.lit(0))

    def standardize(
        feature: Column, mean: float, stddev: float, has_variance: bool
    ) -> Column:
        return (feature - mean) / stddev if has_variance else F.lit(0.0)

    features = F.array(
        *(
            standardize(feature, *stats)
            for feature, stats in zip(log_features, feature_stats)
        )
    )
    training_data = customers.withColumn("features", array_to_vector(features))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02).fit(training_data)

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(training_data).select(
        *customers.columns, segment.alias("segment")
    )
