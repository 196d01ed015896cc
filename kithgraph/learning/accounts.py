"""Fake account detection and behavioural segmentation based on each account's link features."""

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kithgraph.analytics.ties import clustering
from kithgraph.learning import models
from kithgraph.learning.models import Learned
from kithgraph.operators.graph import ListGraph
from kithgraph.operators.ordering import union_all
from kithgraph.workspace import materialize, measure

FAKE_ACCOUNT_FEATURES = {
    "log_lists": "ln(1 + lists)",
    "log_listed_by": "ln(1 + listed_by)",
    "log_friends": "ln(1 + friend_count)",
    "log_unreturned": "ln(1 + lists - friend_count)",
    "log_triangles": "ln(1 + triangles)",
    "returned_share": "try_divide(friend_count, lists)",
    "clustering": "clustering",
    "lists_nobody": "coalesce(lists, 0) = 0",
    "has_profile": "has_profile",
}
SEGMENT_FEATURES = {
    "log_listed": "ln(1 + lists)",
    "returned_share": "friend_count / lists",
    "clustering": "clustering",
}


def _build_link_features(graph: ListGraph) -> DataFrame:
    clustering_stats = clustering(graph.friends).drop("friend_count")
    return graph.link_counts.join(clustering_stats, "user_id", "left")


def score_fake_accounts(
    links: DataFrame, profiles: DataFrame, reviews: DataFrame, output: str
) -> Learned:
    """Compute ``user_id, held_out, is_fake, risk`` for every user id in any of the three tables.

    Fake accounts link to strangers, so few of their links are reciprocated or close a triangle. A
    logistic regression is trained on the review labels of users outside the holdout set.
    """
    account_sources = [
        links.selectExpr("stack(2, user_id, friend_id) AS user_id"),
        profiles.selectExpr("user_id", "true AS has_profile"),
        reviews.select("user_id", "is_fake"),
    ]
    accounts = (
        union_all(account_sources)
        .where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max("has_profile").alias("has_profile"), F.max("is_fake").alias("is_fake")
        )
        .join(_build_link_features(ListGraph(links)), "user_id", "left")
        .withColumn("held_out", models.is_held_out())
    )
    passthrough_cols = ["user_id", "held_out", "is_fake"]
    features_df = materialize(
        models.with_features(accounts, FAKE_ACCOUNT_FEATURES, *passthrough_cols)
    )
    train_df = features_df.where("NOT held_out AND is_fake IS NOT NULL")
    model = models.fit_classifier(
        train_df.withColumnRenamed("is_fake", "label"), FAKE_ACCOUNT_FEATURES, output
    )

    predictions = features_df.select(
        *passthrough_cols, models.probability(model).alias("risk")
    )
    auc = models.area_under_roc(predictions.where("held_out"), "risk", "is_fake")
    return models.report(predictions, output, held_out_auc=auc)


def segment_users(graph: ListGraph, output: str, segment_count: int = 6) -> DataFrame:
    """Segment users with outgoing links by k-means on out-degree, reciprocity and clustering coefficient.

    The features are standardised first. The saved model contains the scaler and the cluster centres.
    If all users have identical features, they are assigned to a single cluster, segment 0.
    """
    users_with_links = _build_link_features(graph).where("lists > 0")
    features_df, stats = measure(
        models.with_features(users_with_links, SEGMENT_FEATURES, "user_id"),
        varies=" OR ".join(f"min({name}) < max({name})" for name in SEGMENT_FEATURES),
    )
    if stats["varies"] is None:
        return features_df.withColumn("segment", lit(0))
    # KMeans fails on a single distinct point, whereas BisectingKMeans returns one cluster.
    estimator = (
        KMeans(tol=0.02, maxIter=50) if stats["varies"] else BisectingKMeans(maxIter=1)
    )
    stages = [
        StandardScaler(withMean=True, inputCol="features", outputCol="scaled"),
        estimator.setParams(
            featuresCol="scaled", predictionCol="segment", k=segment_count, seed=1
        ),
    ]
    model = models.fit_and_reload(features_df, SEGMENT_FEATURES, stages, output)
    return model.transform(features_df).select(*features_df.columns, "segment")
