"""Detect bots and shared user IDs as outliers in browsing behavior.

The baseline is estimated from the log itself using each feature's median and quartiles, which are
robust to outliers. Each feature is scored by its robust z-score against that baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    grouping,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
    try_divide,
    when,
)

from habitline.functions.times import DAY_S, period_index
from habitline.sources.scratch import materialize_with_metrics

SLOT_S = 1800

# Users with few clicks have noisy features, so they are excluded from the baseline and not flagged.
MIN_CLICKS_TO_FIT = 10
MIN_CLICKS_TO_FLAG = 50

EXTREME_THRESHOLD = 5.0
UNUSUAL_THRESHOLD = 3.0

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_DEVIATION = 0.1


def compute_browsing_features(clicks: DataFrame) -> DataFrame:
    """Compute per-user features from clicks with nullable ``host`` and ``epoch_s`` columns.

    ``pace`` is clicks per active half hour, ``presence`` active half hours per active day, and
    ``direct_share`` the share of clicks without a referrer.
    """
    slot_of_day = pmod(period_index(col("epoch_s"), SLOT_S), DAY_S // SLOT_S).cast(
        "int"
    )
    host_and_day_stats = (
        clicks.withColumns(
            {"day_no": period_index(col("epoch_s"), DAY_S), "slot": slot_of_day}
        )
        .groupingSets([["uid", "host"], ["uid", "day_no"]], "uid", "host", "day_no")
        .agg(
            (grouping("host") == 0).alias("is_by_host"),
            count("*").alias("count"),
            count_if(col("referrer") == "").alias("direct"),
            expr("bit_count(bit_or(shiftleft(1L, slot)))").alias("slots"),
        )
    )
    total_clicks = F.sum(when(col("is_by_host"), col("count")))
    dated_clicks = F.sum(when(col("day_no").isNotNull(), col("count")))
    active_slots = F.sum(when(col("day_no").isNotNull(), col("slots")))
    return host_and_day_stats.groupBy("uid").agg(
        total_clicks.alias("clicks"),
        count("host").alias("hosts"),
        try_divide(dated_clicks, active_slots).alias("pace"),
        try_divide(active_slots, count("day_no")).alias("presence"),
        (F.sum(when(col("is_by_host"), col("direct"))) / total_clicks).alias(
            "direct_share"
        ),
    )


def detect_automated_users(
    clicks: DataFrame,
    min_clicks_to_fit: int = MIN_CLICKS_TO_FIT,
    min_clicks_to_flag: int = MIN_CLICKS_TO_FLAG,
) -> DataFrame:
    """Return each user's browsing features with an ``anomaly_score`` and a ``verdict``.

    The baseline is fitted on users with at least ``min_clicks_to_fit`` clicks. The verdicts are:

    * ``too_few_clicks``: fewer than ``min_clicks_to_flag`` clicks, so the features are unreliable.
    * ``shared``: extreme host count and presence, without an unusually high direct share.
    * ``robot``: otherwise, extreme pace, or extreme host count with an unusually high direct share.
    * ``ordinary``: all other users.
    """
    features = {
        "hosts": log1p("hosts"),
        "pace": log("pace"),
        "presence": log("presence"),
        "direct_share": col("direct_share"),
    }
    has_enough_clicks = col("clicks") >= min_clicks_to_fit
    users, quartiles = materialize_with_metrics(
        compute_browsing_features(clicks),
        **{
            name: percentile_approx(when(has_enough_clicks, value), [0.25, 0.5, 0.75])
            for name, value in features.items()
        },
    )
    z_scores = {
        name: _robust_z_score(value, quartiles[name])
        for name, value in features.items()
    }
    many_hosts = z_scores["hosts"] >= EXTREME_THRESHOLD
    high_direct_share = z_scores["direct_share"] >= UNUSUAL_THRESHOLD
    verdict = (
        when(col("clicks") < min_clicks_to_flag, "too_few_clicks")
        .when(
            many_hosts
            & (z_scores["presence"] >= EXTREME_THRESHOLD)
            & ~high_direct_share,
            "shared",
        )
        .when(
            (z_scores["pace"] >= EXTREME_THRESHOLD) | (many_hosts & high_direct_share),
            "robot",
        )
        .otherwise("ordinary")
    )
    # High presence alone does not imply automation: a clock stuck on one date also causes it.
    anomaly_score = greatest(z_scores["hosts"], z_scores["pace"], lit(0.0))
    return users.withColumns({"anomaly_score": anomaly_score, "verdict": verdict})


def _robust_z_score(value: Column, quartiles: list[float] | None) -> Column:
    if quartiles is None:
        return lit(0.0)
    q1, median, q3 = quartiles
    return (value - median) / max((q3 - q1) / _NORMAL_IQR, _MIN_DEVIATION)
