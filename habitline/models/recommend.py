"""Recommend classified hosts that a user has not visited.

This is a mixture model: a category is drawn from the user's preferences, smoothed towards the global
distribution, and a host is drawn by its popularity in that category. The host order within a
category is therefore the same for every user, so the exact top K can be found from the top of the
per-category and global rankings, without scoring every user-host pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from habitline.functions.shares import value_in_row
from habitline.operators.shaping import explode_variants
from habitline.operators.skew import (
    find_hot_keys,
    join_split,
    left_join_spread,
    with_distributed_row_number,
)
from habitline.sources.scratch import materialize

TOP_K = 10

# Weight of the global prior, as a pseudo-count of visited hosts.
SMOOTHING = 2.0

# Sentinel scope (the "shelf" column) for the ranking of all hosts. Category names are never empty.
_GLOBAL_SCOPE = ""
_RANKS_PER_PAGE = 1000


class HostRecommender:
    """Recommends each user's top ``places`` unvisited hosts based on visit history."""

    def __init__(self, visits: DataFrame, places: int = TOP_K):
        self.places = places
        self.visited = materialize(visits.select("uid", "host", "category").distinct())
        self.hosts = materialize(
            self.visited.groupBy("host", "category").agg(count("*").alias("users"))
        )
        by_user_scope = _explode_scopes(self.visited, "uid").groupBy("uid", "shelf")
        self.seen = materialize(by_user_scope.agg(count("*").alias("seen")))
        scoped_hosts = _explode_scopes(self.hosts, "host", "users")
        totals = (
            scoped_hosts.groupBy("shelf")
            .agg(F.sum("users").alias("on_shelf"))
            .withColumn("overall", value_in_row("on_shelf", _is_global_scope()))
        )
        ranked = with_distributed_row_number(
            scoped_hosts, "shelf", [desc("users"), asc("host")], "rank"
        )
        self.shelves = ranked.join(totals, "shelf").selectExpr(
            "shelf",
            "rank",
            "-rank AS demand",
            "host",
            "users / on_shelf AS shelf_share",
            "users / overall AS overall_share",
        )

    def recommend(self) -> DataFrame:
        """Return each user's top K as ``(uid, place, host)``, or fewer if too few hosts remain."""
        return self._best_new(self.seen)

    def most_popular(self, users: DataFrame) -> DataFrame:
        """Return the baseline: the given users' most popular unvisited hosts, ties broken by name."""
        return self._best_new(
            self.seen.filter(_is_global_scope()).join(users, "uid", "left_semi")
        )

    def evaluate(
        self, recommendations: DataFrame, future_visits: DataFrame
    ) -> DataFrame:
        """Return one row counting known users who later visited a known host new to them, and hits."""
        join_keys = ["uid", "host"]
        new_visits = materialize(
            future_visits.select(join_keys)
            .distinct()
            .join(self.visited, join_keys, "anti")
        )
        known_host_visits = join_split(
            new_visits, self.hosts.select("host").distinct(), "host"
        )
        known_users = self.seen.filter(_is_global_scope()).select("uid")
        ground_truth = materialize(
            join_split(
                known_host_visits, known_users, "uid", find_hot_keys(new_visits, "uid")
            )
        )
        baseline = self.most_popular(ground_truth.select("uid").distinct())
        user_hits = (
            ground_truth.join(
                recommendations.selectExpr(*join_keys, "true AS model"),
                join_keys,
                "left",
            )
            .join(
                baseline.selectExpr(*join_keys, "true AS baseline"), join_keys, "left"
            )
            .groupBy("uid")
            .agg(bool_or("model").alias("model"), bool_or("baseline").alias("baseline"))
        )
        return user_hits.agg(
            count("*").alias("testable_users"),
            count_if("model").alias("model_hits"),
            count_if("baseline").alias("baseline_hits"),
        )

    def _best_new(self, seen_counts: DataFrame) -> DataFrame:
        # Only the top (seen + K) hosts of each ranking are needed as candidates. Ranks are
        # generated in pages because a shared ID may have visited nearly every host.
        offset = col("page")
        max_rank = col("seen") + self.places
        page_offsets = sequence(lit(0), max_rank - 1, lit(_RANKS_PER_PAGE))
        candidate_ranks = (
            seen_counts.withColumn("page", explode(page_offsets))
            .repartition("uid", "page")
            .withColumn(
                "rank",
                explode(
                    sequence(offset + 1, least(offset + _RANKS_PER_PAGE, max_rank))
                ),
            )
        )
        category_weight = when(~_is_global_scope(), col("seen")).otherwise(0)
        score = category_weight * col("shelf_share") + SMOOTHING * col("overall_share")
        rank_window = Window.partitionBy("uid").orderBy(desc("score"), "host")
        return (
            left_join_spread(candidate_ranks, self.shelves, ["shelf", "rank"], "demand")
            .filter("host IS NOT NULL")
            .groupBy("uid", "host")
            .agg(F.max(score).alias("score"))
            .join(self.visited, ["uid", "host"], "left_anti")
            .select("uid", row_number().over(rank_window).alias("place"), "host")
            .filter(col("place") <= self.places)
        )


def _is_global_scope() -> Column:
    return col("shelf") == _GLOBAL_SCOPE


def _explode_scopes(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Emit each row twice: once for its category scope and once for the global scope."""
    return explode_variants(
        df, keep_cols, [{"shelf": col("category")}, {"shelf": lit(_GLOBAL_SCOPE)}]
    )
