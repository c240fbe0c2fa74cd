"""User models: interest clustering, return prediction and lookalike scoring."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat,
    desc,
    lit,
    log1p,
    percentile_approx,
    transform,
    unix_date,
)

from habitline.models.fitting import SEED, by_category, with_probability
from habitline.operators.activity import (
    MIN_DAYS,
    USER_CATEGORY,
    count_by_category,
    build_day_masks,
    count_active_days,
    habitual_users,
)
from habitline.operators.clicks import filter_classified
from habitline.sources.scratch import materialize, materialize_with_metrics

RECENCY_HALF_LIFE_DAYS = 7

# Quantile of the visit days used as the log's end date, so that bad timestamps do not shift it.
LOG_END_QUANTILE = 0.98


def cluster_users_by_interest(
    visits: DataFrame, categories: Sequence[str], num_clusters: int = 8
) -> DataFrame:
    """Return ``(uid, visits, cluster)`` from k-means on each user's share of visits per category."""
    counts = by_category(col("count"), categories)
    shares = transform("counts", lambda count: count / col("visits"))
    profiles, metrics = materialize_with_metrics(
        visits.groupBy(*USER_CATEGORY)
        .count()
        .groupBy("uid")
        .agg(F.sum("count").alias("visits"), counts.alias("counts"))
        .select("uid", "visits", shares.alias("profile")),
        users=F.count("*"),
    )
    if metrics["users"] == 0:
        return profiles.select("uid", "visits", lit(0).alias("cluster"))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_clusters, seed=SEED, tol=1e-3, predictionCol="cluster").fit(
        vectors
    )
    return model.transform(vectors).select("uid", "visits", "cluster")


def predict_return(visits: DataFrame, future_visits: DataFrame) -> DataFrame:
    """Predict the ``probability`` that each visitor of a category returns in the next log delivery.

    ``future_visits`` is used only for the label, ``returned``. The features are the frequency and
    recency of the user's visits to this category and to any category. Use the rows marked
    ``held_out`` to evaluate the model on unseen users.
    """
    visit_days, metrics = materialize_with_metrics(
        visits.select(*USER_CATEGORY, unix_date("day").alias("day_no")).distinct(),
        end=percentile_approx("day_no", LOG_END_QUANTILE),
    )
    age_days = F.abs(col("day_no") - lit(metrics["end"]))
    recency = F.pow(0.5, age_days / RECENCY_HALF_LIFE_DAYS)
    activity = visit_days.groupBy(*USER_CATEGORY).agg(
        F.count("*").alias("days"),
        F.sum(recency).alias("recent"),
        F.max(recency).alias("last"),
    )
    user_window = Window.partitionBy("uid")
    features = [
        *map(col, ("days", "recent", "last")),
        *(
            agg.over(user_window)
            for agg in (F.sum("days"), F.sum("recent"), F.max("last"))
        ),
    ]
    labels = future_visits.select(
        *USER_CATEGORY, lit(True).alias("returned")
    ).distinct()
    examples = (
        activity.join(labels, list(USER_CATEGORY), "left")
        .fillna({"returned": False})
        .select(
            *USER_CATEGORY, "returned", array(*map(log1p, features)).alias("features")
        )
    )
    return with_probability(examples, "returned", "probability")


def score_lookalike_audience(
    clicks: DataFrame, categories: Sequence[str], min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute each user's similarity ``score`` to the members of the largest habitual audience.

    ``clicks`` are dated and have a nullable ``category``. Features use only clicks outside the
    target category, so users who have never visited it can still score highly.
    """
    masks = materialize(build_day_masks(clicks))
    activity = materialize(
        masks.groupBy(*USER_CATEGORY).agg(
            count_active_days(), F.sum("clicks").alias("clicks")
        )
    )
    memberships = habitual_users(filter_classified(activity), min_days)
    target = count_by_category(memberships).orderBy(desc("users"), "category").first()
    if target is None:
        schema = "uid STRING, category STRING, is_member BOOLEAN, held_out BOOLEAN, score DOUBLE"
        return clicks.sparkSession.createDataFrame([], schema)

    is_target = col("category").eqNullSafe(target.category)
    other_categories = [name for name in categories if name != target.category]
    days_online = (
        masks.filter(~is_target)
        .groupBy("uid", "block")
        .agg(bit_or("day_mask").alias("day_mask"))
        .groupBy("uid")
        .agg(count_active_days())
    )
    other_activity = activity.filter(~is_target)
    browsing_stats = other_activity.groupBy("uid").agg(
        F.sum("clicks").alias("clicks"),
        F.count("category").alias("n_categories"),
        by_category(log1p("active_days"), other_categories).alias("interests"),
    )
    volume_features = array(*map(log1p, ("clicks", "n_categories", "active_days")))
    features = concat(volume_features, "interests")
    examples = (
        browsing_stats.join(days_online, "uid")
        .join(memberships.filter(is_target), "uid", "left")
        .select("uid", is_target.alias("is_member"), features.alias("features"))
    )
    return with_probability(examples, "is_member", "score").select(
        "uid", lit(target.category).alias("category"), "is_member", "held_out", "score"
    )
