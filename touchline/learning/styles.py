"""Cluster team seasons into playing styles using k-means on match statistics."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.models.facts import build_team_match_fact
from touchline.schemas import SLICE_COLUMNS
from touchline.scratch import materialize
from touchline.session import run_concurrently

STYLE_STATISTICS = ("shots", "corners", "fouls", "yellows")
MIN_MATCHES = 5
NUM_CLUSTERS = 4

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
RESTARTS = 3
# Convergence tolerance in standard deviations. Smaller centroid shifts rarely change a cluster assignment.
CENTROID_TOLERANCE = 0.005


def build_style_profiles(
    fact_df: DataFrame, min_matches: int = MIN_MATCHES
) -> DataFrame:
    """Compute each team's mean statistics per league season, using only matches with complete statistics."""
    team_matches_df = build_team_match_fact(fact_df, statistics=STYLE_STATISTICS)
    mean_exprs = {f"mean_{name}": f"avg({name})" for name in STYLE_STATISTICS}
    return (
        team_matches_df.filter(
            " AND ".join(f"{name} >= 0" for name in STYLE_STATISTICS)
        )
        .groupBy(*SLICE_COLUMNS, "team_key")
        .agg(*aliased_columns(matches="count(*)", **mean_exprs))
        .filter(f"matches >= {min_matches}")
    )


def cluster_styles(
    profiles_df: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each profile a `cluster`, numbered in ascending order of mean shots.

    Features are standardised so that they carry equal weight.
    """
    feature_array = F.array(*(f"mean_{name}" for name in STYLE_STATISTICS))
    vectors_df = materialize(profiles_df).withColumn(
        "means", array_to_vector(feature_array)
    )
    if vectors_df.isEmpty():
        return vectors_df.selectExpr(*profiles_df.columns, "0 AS cluster")

    scaler = StandardScaler(inputCol="means", outputCol="features", withMean=True)
    scaled_df = scaler.fit(vectors_df).transform(vectors_df)
    estimators = (
        KMeans(
            k=num_clusters, seed=seed, tol=CENTROID_TOLERANCE, maxIter=200, initSteps=4
        )
        for seed in range(RESTARTS)
    )
    models = run_concurrently(
        profiles_df.sparkSession,
        *(partial(kmeans.fit, scaled_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(scaled_df).select(
        *profiles_df.columns, cluster_ids[F.col("prediction")].alias("cluster")
    )
