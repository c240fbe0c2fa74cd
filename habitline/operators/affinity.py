"""Find hosts with overlapping audiences using frequent itemset mining and MinHash LSH."""

import random
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    flatten,
    size,
    sort_array,
    xxhash64,
    zip_with,
)

from habitline.operators.skew import (
    join_salted,
    with_group_size,
    with_distributed_row_number,
)
from habitline.sources.scratch import materialize, materialize_with_metrics

# MinHash LSH parameters: each band samples a few positions of one shared signature. About 97% of
# pairs with a Jaccard index of 0.5 collide in at least one band, and nearly all do at 0.6 or more.
SIGNATURE_LENGTH = 48
BAND_WIDTH = 4
BANDS = 160
MIN_JACCARD = 0.5
MIN_AUDIENCE = 5

# High-frequency user IDs, such as shared ones, put unrelated small hosts into huge buckets. Hosts
# in a bucket larger than this are paired by prefix filtering instead.
MAX_BUCKET_HOSTS = 16

# Candidates with a lower fraction of matching signature positions are pruned before the exact count.
MIN_AGREEMENT = 0.3


def find_frequent_host_sets(
    clicks: DataFrame, min_users: int = 5, min_percent: int = 1, max_size: int = 3
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` hosts, with exact user counts.

    ``clicks`` has a ``host``, null for users who only count towards the total. Infrequent hosts are
    pruned first, so even a bot's basket holds at most ``100 / min_percent`` times the hosts of an
    average user. PrefixSpan then extends only the sets that are still frequent. Unlike FP-growth it
    supports a maximum pattern length, which matters when several bots share a long list of hosts.
    """
    user_hosts = materialize(clicks.select("uid", "host").distinct())
    total_users = user_hosts.agg(count_distinct("uid")).first()[0]
    min_count = max(min_users, ceil(total_users * min_percent / 100))

    audience_sizes = user_hosts.filter("host IS NOT NULL").groupBy("host").count()
    frequent_hosts = materialize(
        audience_sizes.filter(col("count") >= min_count).select("host")
    )
    baskets, metrics = materialize_with_metrics(
        user_hosts.join(frequent_hosts, "host")
        .groupBy("uid")
        .agg(collect_list("host").alias("hosts"))
        .filter(size("hosts") > 1)
        .select(array("hosts").alias("sequence")),
        baskets=count("*"),
    )
    if metrics["baskets"] < min_count:
        return clicks.sparkSession.createDataFrame(
            [], "host_set STRING, n_hosts INT, users BIGINT"
        )

    # Subtract 0.5 so that the support fraction rounds back up to exactly min_count.
    miner = PrefixSpan(
        minSupport=(min_count - 0.5) / metrics["baskets"], maxPatternLength=max_size
    )
    hosts = sort_array(flatten("sequence"))
    return (
        miner.findFrequentSequentialPatterns(baskets)
        .select(
            array_join(hosts, "\t").alias("host_set"),
            size(hosts).alias("n_hosts"),
            col("freq").alias("users"),
        )
        .filter("n_hosts > 1")
    )


def find_similar_hosts(clicks: DataFrame) -> DataFrame:
    """Find host pairs whose audiences have a Jaccard index of at least 0.5, with exact metrics.

    Candidates come from MinHash LSH, so a few pairs may be missed.
    """
    audience = materialize(clicks.select("host", "uid").distinct())
    candidates = materialize(find_candidate_pairs(audience))
    overlaps = (
        join_salted(
            audience.withColumnRenamed("host", "smaller"), candidates, ["smaller"]
        )
        .join(audience.withColumnRenamed("host", "larger"), ["larger", "uid"])
        .groupBy("smaller", "larger", "summed_users")
        .agg(count("*").alias("shared_users"))
    )
    return overlaps.selectExpr(
        "least(smaller, larger) AS host_a",
        "greatest(smaller, larger) AS host_b",
        "shared_users",
        "shared_users / (summed_users - shared_users) AS jaccard",
    ).filter(col("jaccard") >= MIN_JACCARD)


def find_candidate_pairs(audience: DataFrame) -> DataFrame:
    """Return ``(smaller, larger, summed_users)`` candidates from distinct ``(host, uid)`` rows."""
    hosts = compute_host_signatures(audience)
    match_count = size(
        array_remove(zip_with("left", "right", lambda a, b: a == b), False)
    )
    return (
        find_colliding_pairs(hosts, audience)
        .distinct()
        .join(hosts.selectExpr("host AS smaller", "signature AS left"), "smaller")
        .join(hosts.selectExpr("host AS larger", "signature AS right"), "larger")
        .filter(match_count >= SIGNATURE_LENGTH * MIN_AGREEMENT)
        .select("smaller", "larger", "summed_users")
    )


def compute_host_signatures(audience: DataFrame) -> DataFrame:
    """Return ``(host, users, signature)`` for hosts with at least ``MIN_AUDIENCE`` users."""
    minhash_sql = ", ".join(
        f"min_by(user_hash, xxhash64({seed}, user_hash))"
        for seed in range(SIGNATURE_LENGTH)
    )
    # Computing audience sizes co-locates each host's rows, so few partial signatures are shuffled.
    return materialize(
        with_group_size(
            audience.selectExpr("host", "xxhash64(uid) AS user_hash"), "host", "users"
        )
        .filter(col("users") >= MIN_AUDIENCE)
        .groupBy("host", "users")
        .agg(expr(f"array({minhash_sql})").alias("signature"))
    )


def find_colliding_pairs(hosts: DataFrame, audience: DataFrame) -> DataFrame:
    """Return all similar host pairs that share an LSH bucket, with false positives and duplicates."""
    band = [expr(f"signature[places[{i}]]") for i in range(BAND_WIDTH)]
    buckets = hosts.selectExpr("*", f"explode({_band_indices_sql()}) AS places").select(
        xxhash64("places", *band).alias("bucket"), "host", "users"
    )
    bucket_sizes = buckets.groupBy("bucket").count()
    hot_buckets = materialize(bucket_sizes.filter(col("count") > MAX_BUCKET_HOSTS))
    if hot_buckets.isEmpty():
        return _join_with_size_filter(buckets, buckets)
    small_buckets = buckets.join(hot_buckets, "bucket", "left_anti")
    hot_bucket_hosts = (
        buckets.join(hot_buckets, "bucket").select("host", "users").distinct()
    )
    return _join_with_size_filter(small_buckets, small_buckets).union(
        _prefix_filter_pairs(audience.join(hot_bucket_hosts, "host"))
    )


def _prefix_filter_pairs(user_hosts: DataFrame) -> DataFrame:
    """Pair hosts by prefix filtering on their users, rarest first, with no false negatives.

    At a Jaccard index of ``j``, the overlap is at least ``2j / (1 + j)`` of the smaller audience
    and ``j`` of the larger, so the rarest shared user must appear in both prefixes.
    """
    with_host_counts = with_group_size(materialize(user_hosts), "uid", "hosts")
    ranked = with_distributed_row_number(
        with_host_counts, "host", [col("hosts"), col("uid")], "rank"
    )

    def select_prefix(min_overlap: float) -> DataFrame:
        in_prefix = col("users") - col("rank") + 1 >= F.round(
            col("users") * min_overlap, 6
        )
        return ranked.filter(in_prefix).select("uid", "host", "users")

    return _join_with_size_filter(
        select_prefix(2 * MIN_JACCARD / (1 + MIN_JACCARD)), select_prefix(MIN_JACCARD)
    )


def _join_with_size_filter(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Join two ``(key, host, users)`` tables, keeping pairs whose sizes can meet ``MIN_JACCARD``."""
    return (
        smaller.toDF("key", "smaller", "few")
        .join(larger.toDF("key", "larger", "many").hint("merge"), "key")
        .filter("few < many OR (few = many AND smaller < larger)")
        .filter(col("few") >= col("many") * MIN_JACCARD)
        .selectExpr("smaller", "larger", "few + many AS summed_users")
    )


def _band_indices_sql() -> str:
    rng = random.Random(0)
    bands = [rng.sample(range(SIGNATURE_LENGTH), BAND_WIDTH) for _ in range(BANDS)]
    return "array(" + ", ".join(f"array{tuple(band)}" for band in bands) + ")"
