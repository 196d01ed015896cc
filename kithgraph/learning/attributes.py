"""Infer profile attributes from friends, who tend to share a user's age and state.

Close friends are more predictive than acquaintances, and hubs carry almost no signal, so a friend's
vote weight increases with the number of mutual friends and decreases with that friend's degree.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, desc, expr, lit, median

from kithgraph.functions.dates import age_on
from kithgraph.learning import models
from kithgraph.learning.models import Learned
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.profiles import profile_ages, profile_states
from kithgraph.workspace import materialize, row_count

AGE_FEATURES = {
    "lower_quartile": "quartiles[0]",
    "median": "quartiles[1]",
    "upper_quartile": "quartiles[2]",
    "has_votes": "quartiles IS NOT NULL",
}


def _compute_vote_weights(graph: FriendGraph) -> DataFrame:
    """Return ``user_id, friend_id, weight``, the vote weight of ``user_id`` when predicting ``friend_id``.

    Weights are integers, so sums and ties are deterministic regardless of row order.
    """
    return graph.ties.selectExpr(
        "stack(2, user_a, user_b, friends_a, user_b, user_a, friends_b)"
        " AS (user_id, friend_id, friend_count)",
        "common_friends",
    ).selectExpr(
        "user_id",
        "friend_id",
        "ceil(1000 * sqrt((1 + common_friends) / friend_count)) AS weight",
    )


def _compute_friend_age_quartiles(graph: FriendGraph, ages: DataFrame) -> DataFrame:
    """Return ``user_id, quartiles``, the weighted quartiles of friends' ages from a per-age histogram."""
    quartiles_expr = """
        transform(array(0.25, 0.5, 0.75), share -> aggregate(
            histogram,
            named_struct('seen', 0L, 'age', int(NULL)),
            (so_far, bar) -> named_struct(
                'seen', so_far.seen + bar.weight,
                'age', if(so_far.seen < share * total, bar.age, so_far.age)),
            so_far -> so_far.age)) AS quartiles
    """
    return (
        graph.hubs.lookup(_compute_vote_weights(graph), ages, "user_id")
        .groupBy("friend_id", "age")
        .agg(expr("sum(weight) AS weight"))
        .groupBy("friend_id")
        .agg(
            expr("sort_array(collect_list(struct(age, weight))) AS histogram"),
            expr("sum(weight) AS total"),
        )
        .selectExpr("friend_id AS user_id", quartiles_expr)
    )


def estimate_ages(
    graph: FriendGraph, profiles: DataFrame, as_of: date, output: str
) -> Learned:
    """Compute ``user_id, held_out, age, predicted_age`` for every profile.

    Fits a Huber regression on the quartiles of friends' ages. Holdout birth dates are excluded from
    both the features and the training set to avoid leakage.
    """
    known_ages = profile_ages(profiles.where(~models.is_held_out()), as_of)
    users = profiles.select(
        "user_id",
        models.is_held_out().alias("held_out"),
        age_on("birth_date", as_of).alias("age"),
    )
    users_with_quartiles = users.join(
        _compute_friend_age_quartiles(graph, known_ages), "user_id", "left"
    )
    features_df = materialize(
        models.with_features(users_with_quartiles, AGE_FEATURES, *users.columns)
    )

    median_age = known_ages.agg(median("age")).first()[0] or 0.0
    train_df = features_df.where("NOT held_out AND age IS NOT NULL").withColumnRenamed(
        "age", "label"
    )
    model = models.fit_and_reload(
        models.with_prior(train_df, AGE_FEATURES, [median_age - 1, median_age + 1]),
        AGE_FEATURES,
        [
            LinearRegression(
                loss="huber", predictionCol="predicted_age", maxIter=50, tol=1e-5
            )
        ],
        output,
    )
    predictions = features_df.select(
        *users.columns, models.linear_score(model).alias("predicted_age")
    )
    errors = predictions.where("held_out").selectExpr(
        "avg(abs(age - predicted_age)) AS held_out_error",
        f"avg(abs(age - {median_age!r}D)) AS median_baseline_error",
    )
    return models.report(predictions, output, **errors.first().asDict())


def infer_states(
    graph: FriendGraph, profiles: DataFrame, output: str, iterations: int = 2
) -> Learned:
    """Compute ``user_id, held_out, state, predicted_state, confidence`` for every profile.

    Uses weighted label propagation. From the second iteration on, friends whose state is unknown or
    held out vote with their inferred state. Users with no votes fall back to the most frequent state.
    """
    labels = materialize(
        profile_states(profiles.where(~models.is_held_out())).withColumn(
            "confidence", lit(1.0)
        )
    )
    vote_weights = materialize(_compute_vote_weights(graph))
    inferred = labels.limit(0)
    for _ in range(iterations):
        current_labels = labels.unionByName(
            inferred.join(labels, "user_id", "left_anti")
        )
        inferred = materialize(
            graph.hubs.lookup(vote_weights, current_labels, "user_id")
            .groupBy("friend_id", "state")
            .agg(expr("sum(ceil(weight * confidence)) AS votes"))
            .groupBy("friend_id")
            .agg(
                expr("min_by(state, struct(-votes, state))"),
                expr("max(votes) / sum(votes)"),
            )
            .toDF(*labels.columns)
        )

    mode_row = labels.groupBy("state").count().orderBy(desc("count"), "state").first()
    default_state, default_confidence = (
        (mode_row[0], mode_row[1] / row_count(labels)) if mode_row else (None, 0.0)
    )
    predictions = profiles.join(
        inferred.toDF("user_id", "voted", "confidence"), "user_id", "left"
    ).select(
        "user_id",
        models.is_held_out().alias("held_out"),
        "state",
        coalesce("voted", lit(default_state)).alias("predicted_state"),
        coalesce("confidence", lit(default_confidence)).alias("confidence"),
    )
    accuracy = predictions.where("held_out AND state IS NOT NULL").select(
        avg((col("state") == col("predicted_state")).cast("int")).alias(
            "held_out_accuracy"
        ),
        avg((col("state") == lit(default_state)).cast("int")).alias(
            "commonest_baseline_accuracy"
        ),
    )
    return models.report(predictions, output, **accuracy.first().asDict())
