"""Clustering of zones by hourly pickup profile, to distinguish business, residential and nightlife areas."""

from itertools import batched

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tripyard.errors import TripyardError
from tripyard.functions.sql import aliased_columns
from tripyard.session import run_concurrently
from tripyard.workspace import materialize, materialize_with_metrics

MIN_ZONE_TRIPS = 50

# K-means restarts run in batches of this size until one produces no empty clusters.
NUM_STARTS = 4
MAX_STARTS = 100

_HOURS = range(24)


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Build a ``profile`` for each pickup zone with enough trips: its fraction of pickups in each of the 24 hours."""
    hourly_fractions = ", ".join(
        f"sum(if(hour = {hour}, trips, 0)) / sum(trips)" for hour in _HOURS
    )
    return (
        trips.filter("PULocationID IS NOT NULL AND pickup_datetime IS NOT NULL")
        .groupBy("PULocationID", *aliased_columns(hour="hour(pickup_datetime)"))
        .agg(*aliased_columns(trips="count(*)"))
        .groupBy("PULocationID")
        .agg(*aliased_columns(trips="sum(trips)", profile=f"array({hourly_fractions})"))
        .filter(f"trips >= {MIN_ZONE_TRIPS}")
    )


def cluster_zones(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster hourly zone profiles into ``num_clusters`` groups with k-means, or fewer if too few are distinct.

    ``cluster_id`` is the lowest zone ID in the cluster, and ``distance`` is the zone's distance from the centroid.
    """
    zones_df = materialize(build_hourly_profiles(trips))
    profiles_df, metrics = materialize_with_metrics(
        zones_df.groupBy("profile")
        .agg(*aliased_columns(zones="count(*)", first_zone="min(PULocationID)"))
        .orderBy("first_zone"),
        profiles="count(*)",
    )
    if metrics["profiles"] > num_clusters:
        model = _fit_best_kmeans(_with_vector(profiles_df), num_clusters)
        clustered_df = model.transform(_with_vector(zones_df)).withColumnRenamed(
            "prediction", "cluster"
        )
    else:
        clustered_df = zones_df.selectExpr("*", "profile AS cluster")
    centroid_expr = f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    centroids_df = clustered_df.groupBy("cluster").agg(
        *aliased_columns(cluster_id="min(PULocationID)", centre=centroid_expr)
    )
    distance_expr = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x))"
    return clustered_df.join(centroids_df, "cluster").select(
        "PULocationID", "trips", "cluster_id", *aliased_columns(distance=distance_expr)
    )


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(df["profile"]))


def _fit_best_kmeans(profiles_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost model from several converged runs, ignoring runs that end with an empty cluster."""

    def fit(seed: int) -> KMeansModel:
        init_mode = "random" if seed % 2 else "k-means||"
        return KMeans(
            k=num_clusters,
            weightCol="zones",
            initMode=init_mode,
            seed=seed,
            tol=0.0,
            maxIter=1000,
        ).fit(profiles_df)

    for seeds in batched(range(MAX_STARTS), NUM_STARTS):
        models = run_concurrently(profiles_df.sparkSession, fit, seeds)
        if valid_models := [
            model
            for model in models
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        ]:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise TripyardError(
        f"none of {MAX_STARTS} starts gave {num_clusters} clusters that all have zones"
    )
