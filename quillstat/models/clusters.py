"""Style clustering: k-means over a small set of per-book features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from quillstat.sources.scratch import materialize

MAX_ITERATIONS = 500
TOLERANCE = 1e-4
SEED = 1


def with_cluster(df: DataFrame, feature_cols: Sequence[str], k: int) -> DataFrame:
    """Add each row's ``cluster``. Features are standardised so that they are weighted equally."""
    df = materialize(df)
    feature_stats = (
        struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in feature_cols
    )
    scaled_cols = [
        (col(feature) - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            feature_cols, df.agg(*feature_stats).first()
        )
        if has_variance
    ]
    if not scaled_cols:
        return df.withColumn("cluster", lit(0))
    features_df = df.withColumn("features", array_to_vector(array(*scaled_cols)))
    k_means = KMeans(
        k=k, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=SEED, predictionCol="cluster"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def cluster_centres(clustered_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return each cluster's size and its centroid in the original feature units."""
    means = (avg(feature).alias(feature) for feature in feature_cols)
    return clustered_df.groupBy("cluster").agg(count("*").alias("n_books"), *means)
