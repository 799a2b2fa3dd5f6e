"""Segment shopping trips by spend, basket size and time of day. Receipts have no customer ID to segment on."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize

# Width, in standard deviations, of the grid cells that trips are binned into before fitting.
_CELL_WIDTH = 0.1

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_KMEANS_RUNS = 3

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def trip_segments(
    tickets: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign a k-means segment to each non-return ticket that has a timestamp and a positive amount.

    Trips are scanned three times regardless of the iteration count: to compute scaling statistics, to build
    the bounded-size weighted grid that k-means is fitted on, and to assign each trip to its nearest centroid.
    """
    is_trip = (
        (F.col("is_return") == 0)
        & F.col("receipt_datetime").isNotNull()
        & (F.col("ticket_amount") > 0)
    )
    trips = tickets.filter(is_trip).select(
        "document_id",
        "ticket_amount",
        "line_count",
        F.hour("receipt_datetime").alias("hour_of_day"),
    )
    trips = materialize(trips, "trips")
    features = _standardise_features(
        trips, [F.log("ticket_amount"), F.log("line_count"), F.col("hour_of_day")]
    )
    centroids = _fit_centroids(trips, features, num_segments, seed)
    distances = F.array(
        *(_squared_distance(features, centroid) for centroid in centroids)
    )
    return trips.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _standardise_features(trips: DataFrame, features: list[Column]) -> list[Column]:
    stats = trips.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(
    trips: DataFrame, features: list[Column], num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means and return the centroids by ascending spend, so segment numbers are stable across runs."""
    cell = F.array(*(F.floor(feature / _CELL_WIDTH) for feature in features))
    cell_mean = array_to_vector(F.array(*(F.avg(feature) for feature in features)))
    cells = trips.groupBy(cell.alias("cell")).agg(
        cell_mean.alias("features"), F.count("*").alias("trips")
    )
    # The grid size is bounded. A single sorted partition makes initialisation deterministic on any cluster.
    cells = materialize(cells.repartition(1).sortWithinPartitions("cell"), "trip-grid")
    if cells.isEmpty():
        return [[0.0] * len(features)]

    def fit_model(run: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct cells than segments.
        return KMeans(
            k=num_segments,
            weightCol="trips",
            seed=seed + run,
            maxIter=60,
            tol=5e-3,
            solver="row",
        ).fit(cells)

    best_model = min(
        map_concurrently(trips.sparkSession, fit_model, range(_KMEANS_RUNS)),
        key=lambda m: m.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _squared_distance(features: list[Column], centroid: list[float]) -> Column:
    return sum(
        F.pow(feature - coordinate, 2)
        for feature, coordinate in zip(features, centroid)
    )
