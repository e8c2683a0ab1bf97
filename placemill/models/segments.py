"""Cluster places into market segments by rating, popularity and price."""

from math import isfinite

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.operators.joins import skew_join
from placemill.plans.places import read_places
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.scratch import stage
from placemill.sources.store import get_job_store, compute_metrics

_FEATURES = {
    "rating": "rating",
    "log_reviews": "ln(1D + reviews)",
    "log_check": "ln(1D + avg_check)",
}

# Extreme outliers can exhaust the default two init steps and leave a segment without a centroid.
_KMEANS_PARAMS = {"seed": 1, "initSteps": 4, "maxIter": 100, "tol": 0.01}


def place_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    segments: int = 5,
) -> DataFrame:
    """Cluster places that have a rating, reviews and a bill using k-means on standardised features.

    The `centres` output table holds each segment's size and centroid, in both standardised and
    original units.
    """
    places = stage(
        read_places(spark, data_dir, site, "rating", "reviews", "avg_check").selectExpr(
            "place_id",
            "rating IS NOT NULL AND reviews IS NOT NULL AND avg_check IS NOT NULL AS complete",
            *(f"{expr} AS {feature}" for feature, expr in _FEATURES.items()),
        )
    )
    assigned = _assign_segments(places.where("complete"), segments)
    means = ", ".join(f"avg(point[{i}])" for i in range(len(_FEATURES)))
    agg_exprs = [
        "count(*) AS places",
        f"array({means}) AS centre",
        "avg(rating) AS typical_rating",
        "expm1(avg(log_reviews)) AS typical_reviews",
        "expm1(avg(log_check)) AS typical_check",
    ]
    with get_job_store(spark, out_dir, "place_segments").commit() as commit:
        centres = commit.write(
            "centres", assigned.groupBy("segment").agg(*map(F.expr, agg_exprs))
        )
        sq_distance = " + ".join(
            f"pow(point[{i}] - centre[{i}], 2)" for i in range(len(_FEATURES))
        )
        clustered = skew_join(assigned, centres, ["segment"]).selectExpr(
            "place_id", "complete", "segment", f"sqrt({sq_distance}) AS distance"
        )
        incomplete = places.where("NOT complete").select("place_id", "complete")
        return commit.write(
            "places", clustered.unionByName(incomplete, allowMissingColumns=True)
        )


def _assign_segments(places: DataFrame, segments: int) -> DataFrame:
    """Add each place's standardised feature array (`point`) and cluster ID (`segment`)."""
    stats = compute_metrics(
        places, **{c: f"struct(avg({c}), stddev_pop({c}))" for c in _FEATURES}
    )
    z_scores = {
        feature: f"({feature} - {mean!r}D) / {stddev!r}D"
        for feature, (mean, stddev) in stats.items()
        if stddev and isfinite(stddev)
    }
    coordinates = ", ".join(z_scores.get(feature, "0D") for feature in _FEATURES)
    points = places.selectExpr("*", f"array({coordinates}) AS point")

    # Spark's k-means fails unless there are at least two distinct points.
    num_clusters = points.select("point").distinct().limit(segments).count()
    if num_clusters < 2:
        return points.withColumn("segment", F.lit(0))
    points = points.withColumn("features", array_to_vector(F.col("point")))
    return (
        KMeans(predictionCol="segment", k=num_clusters, **_KMEANS_PARAMS)
        .fit(points)
        .transform(points)
    )
