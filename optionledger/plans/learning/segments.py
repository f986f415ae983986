"""K-means segmentation of vehicles by their fitted options."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from optionledger.functions import numbers
from optionledger.operators.costing import has_positive_price
from optionledger.plans.extracts import read_sales
from optionledger.sources.scratch import materialize

_MAX_ITERATIONS = 50
# k-means stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def vehicle_segments(
    spark: SparkSession, data_dir: str, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster vehicles with k-means on option count, paid revenue and share of free options.

    Count and revenue are log-transformed, and all three features are standardized.
    """
    vehicles = materialize(
        read_sales(spark, data_dir, having=("vin",))
        .groupBy("vin")
        .agg(
            count("*").alias("sale_count"),
            numbers.or_zero(
                F.sum(when(has_positive_price(), col("sales_price")))
            ).alias("paid_revenue"),
            (count_if(~has_positive_price()) / count("*")).alias("free_share"),
        )
    )
    if vehicles.isEmpty():
        return vehicles.withColumn("segment", lit(0))

    points = vehicles.withColumn("point", _standardize_features(vehicles))
    # Spark's block solver fails if there are fewer distinct points than segments.
    k_means = KMeans(
        k=segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        solver="row",
    )
    model = k_means.fit(points.select(array_to_vector("point").alias("features")))
    centroids = _fill_empty_segments(
        points, [c.tolist() for c in model.clusterCenters()], segments
    )
    return points.select(
        *vehicles.columns, _nearest_centroid(centroids)["segment"].alias("segment")
    )


def _standardize_features(vehicles: DataFrame) -> Column:
    features = [log1p("sale_count"), log1p("paid_revenue"), col("free_share")]
    feature_stats = vehicles.agg(
        *[struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in features]
    ).first()
    return array(
        [
            (feature - mean) / stddev if has_variance else lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(features, feature_stats)
        ]
    )


def _fill_empty_segments(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Reseed empty clusters at the farthest points. They occur when many points are duplicates."""
    while True:
        farthest_points = (
            points.select("point", _nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")))
            .orderBy("segment")
            .take(num_segments)
        )
        centroids = [centroids[segment] for segment, _ in farthest_points]
        distance, point = max(candidate for _, candidate in farthest_points)
        if len(centroids) == num_segments or distance == 0:
            return centroids
        centroids.append(point)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the `segment` of the centroid nearest to `point`, and the squared `distance` to it."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    return array_min(
        array(
            [
                struct(
                    squared_distance(centroid).alias("distance"),
                    lit(segment).alias("segment"),
                )
                for segment, centroid in enumerate(centroids)
            ]
        )
    )
