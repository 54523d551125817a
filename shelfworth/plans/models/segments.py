"""Cluster items by sales behavior."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    log,
    stddev_pop,
)

from shelfworth.period import Period
from shelfworth.plans.core.movements import daily_sales, filter_regular_lines
from shelfworth.sources.scratch import materialize


def build_sales_profiles(movements: DataFrame, period: Period) -> DataFrame:
    """Compute each item's units sold, selling days, branch count and days since its last sale in the period."""
    return (
        daily_sales(filter_regular_lines(movements).filter(period.covers("fecha")))
        .groupBy("codigo")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            count_distinct("fecha").alias("selling_days"),
            count_distinct("sucursal").alias("branches"),
            datediff(lit(period.last), F.max("fecha")).alias("idle_days"),
        )
    )


def segment_items(
    movements: DataFrame, period: Period, num_segments: int = 6, restarts: int = 2
) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``build_sales_profiles``, numbered by descending sales volume.

    Features are standardized after log-transforming the long-tailed ones. K-means can converge to a
    poor local optimum, so the best of several seeded ``restarts`` is kept.
    """
    profiles = materialize(build_sales_profiles(movements, period))
    features = [
        log("units_sold"),
        log("selling_days"),
        col("branches"),
        col("idle_days"),
    ]
    item_count, *feature_stats = profiles.agg(
        count("*"), *[array(avg(x), stddev_pop(x)) for x in features]
    ).first()
    if item_count == 0:
        return profiles.withColumn("segment", lit(0))

    scaled = [
        (x - mean) / stddev if stddev > 0 else lit(0.0)
        for x, (mean, stddev) in zip(features, feature_stats)
    ]
    training_data = profiles.withColumn("features", array_to_vector(array(*scaled)))
    models = [
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(training_data)
        for seed in range(restarts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    volumes = [centroid[0] for centroid in best_model.clusterCenters()]
    clusters_by_volume = sorted(
        range(len(volumes)), key=lambda cluster: -volumes[cluster]
    )
    segment = (array_position(lit(clusters_by_volume), col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(training_data).select(
        *profiles.columns, segment.alias("segment")
    )
