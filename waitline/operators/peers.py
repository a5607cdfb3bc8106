"""K-means clustering of providers into peer groups of similar size and performance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.numbers import clip
from waitline.operators.partitioning import repartition_by_keys
from waitline.operators.rollups import filter_latest_month
from waitline.sources.scratch import materialize

FEATURES = ("z_size", "z_rate", "z_long_waits")

_MAX_ATTEMPTS = 10


def assign_peer_groups(
    monthly: DataFrame, num_groups: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the latest month's providers, returning their features, peer group and distance to its centroid.

    The features are the log of the waiting list size and the two rates, each standardised, with
    missing values imputed as the mean. If there are at most ``num_groups`` distinct points, each
    forms its own group.
    """
    points = _standardise_features(filter_latest_month(monthly)).withColumn(
        "point", F.array(*FEATURES)
    )
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(num_groups + 1)
    )
    if len(distinct_points) <= num_groups:
        points_array = F.lit(distinct_points).cast("array<array<double>>")
        clustered = points.withColumn(
            "peer_group", F.array_position(points_array, F.col("point")).cast("int")
        )
    else:
        clustered = _run_kmeans(points, num_groups, seed)

    centroids = clustered.groupBy("peer_group").agg(
        *(F.avg(z).alias(f"mean_{z}") for z in FEATURES)
    )
    squared_distance = " + ".join(f"pow({z} - mean_{z}, 2)" for z in FEATURES)
    return clustered.join(F.broadcast(centroids), "peer_group").selectExpr(
        "provider_code",
        *FEATURES,
        "peer_group",
        f"sqrt({squared_distance}) AS distance",
    )


def _standardise_features(latest: DataFrame) -> DataFrame:
    feature_cols = (
        F.log("total_waiting"),
        clip("pct_within_18wk", 0.0, 100.0),
        clip("pct_over_52wk", 0.0, 100.0),
    )
    features = latest.select("provider_code", *feature_cols).toDF(
        "provider_code", *FEATURES
    )
    # Initial centroids are sampled by row position, so fix the partitioning and order for reproducible clusters.
    features = materialize(
        repartition_by_keys(features, "provider_code").sortWithinPartitions(
            "provider_code"
        )
    )
    feature_stats = features.agg(
        *(
            F.expr(f"array(avg({z}), if(min({z}) < max({z}), stddev_pop({z}), NULL))")
            for z in FEATURES
        )
    ).first()
    return features.withColumns(
        {
            name: F.zeroifnull((F.col(name) - mean) / stddev) if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, feature_stats)
        }
    )


def _run_kmeans(points: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Run k-means, retrying with different initial centroids in the rare case that a cluster is empty."""
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_groups,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=60,
            tol=0.01,
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_groups:
            return model.transform(vectors).withColumn(
                "peer_group", F.col("prediction") + 1
            )
    raise RuntimeError(
        f"k-means found fewer than {num_groups} groups in {_MAX_ATTEMPTS} attempts."
    )
