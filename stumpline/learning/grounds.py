"""Cluster venues into bowler-friendly, balanced and batter-friendly groups."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, lit

from stumpline.analytics.venues import VENUE_KEY, aggregate_scoring_totals
from stumpline.learning.fitting import with_feature_vector
from stumpline.sources.scratch import materialize

NUM_CLUSTERS = 3
NUM_RESTARTS = 3


def venue_groups(innings: DataFrame, min_innings: int = 10) -> DataFrame:
    """Cluster venues with at least ``min_innings`` innings by scoring index and mean wickets, both standardised.

    ``venue_group`` starts at 1 for the lowest-scoring cluster. k-means can converge to a poor local
    optimum, so the best of several restarts is used.
    """
    innings_count = col("innings_count")
    features = {
        "scoring_index": col("index_total") / innings_count,
        "mean_wickets": col("wicket_total") / innings_count,
    }
    profiles = (
        aggregate_scoring_totals(innings)
        .filter(innings_count >= min_innings)
        .withColumns(features)
    )
    output_cols = [*VENUE_KEY, "innings_count", *features]
    venues = materialize(with_feature_vector(profiles, features), "venue-profiles")
    if venues.isEmpty():
        return venues.select(*output_cols, lit(1).alias("venue_group"))

    scaled_df = (
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
        .fit(venues)
        .transform(venues)
    )
    # The block solver fails when there are fewer than k distinct points.
    k_means = KMeans(
        featuresCol="scaled", k=NUM_CLUSTERS, initSteps=3, tol=0.01, solver="row"
    )
    models = (
        k_means.fit(scaled_df, {k_means.seed: seed}) for seed in range(NUM_RESTARTS)
    )
    clustered_df = min(models, key=_clustering_cost).transform(scaled_df)
    cluster_means = (
        clustered_df.groupBy("prediction")
        .agg(avg("scoring_index").alias("index"))
        .collect()
    )
    sorted_clusters = array(
        *(
            lit(cluster)
            for cluster, _ in sorted(cluster_means, key=lambda row: row["index"])
        )
    )
    return clustered_df.select(
        *output_cols,
        array_position(sorted_clusters, col("prediction"))
        .cast("int")
        .alias("venue_group")
    )


def _clustering_cost(model: KMeansModel) -> tuple[int, float]:
    """Return (empty cluster count, within-cluster sum of squares) as a sort key; lower is better."""
    return (
        NUM_CLUSTERS - sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
