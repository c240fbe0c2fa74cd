"""Host relationship queries based on the referral graph and shared users."""

from pyspark.sql import DataFrame, SparkSession

from habitline.operators import affinity, referrals
from habitline.operators.clicks import with_host
from habitline.plans import inputs
from habitline.plans.terms import with_common_ctes


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each host in the referral graph."""
    return referrals.compute_host_pagerank(inputs.clicks(spark, data_dir))


def host_category_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer categories for unclassified hosts by label propagation over the referral graph."""
    return referrals.propagate_categories(
        inputs.clicks(spark, data_dir), inputs.rules(spark, data_dir)
    )


def host_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of hosts linked by reciprocal referrals."""
    return referrals.find_host_components(inputs.clicks(spark, data_dir))


HOST_LINK_GROUPS_SQL = with_common_ctes("""
    WITH RECURSIVE mutual AS (
        SELECT referrer_host AS a, host AS b FROM clicks WHERE referrer_host <> host
        INTERSECT SELECT host, referrer_host FROM clicks
    ), reached AS (
        SELECT a AS host, a AS origin FROM mutual GROUP BY a HAVING a < min(b)
        UNION
        SELECT b, origin FROM reached JOIN mutual ON a = host WHERE origin < b
    )
    SELECT *, count(*) OVER (PARTITION BY group_host) AS group_size
    FROM (SELECT host, min(origin) AS group_host FROM reached GROUP BY host)
""")


def frequent_host_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three hosts visited by the same users."""
    return affinity.find_frequent_host_sets(with_host(inputs.clicks(spark, data_dir)))


FREQUENT_HOST_SETS_SQL = with_common_ctes("""
    WITH needed AS (SELECT greatest(5, total_users / 100) AS users FROM user_total),
    uses AS (
        SELECT * FROM (SELECT DISTINCT uid, host FROM clicks WHERE host IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY host) >= (SELECT users FROM needed)
    ), pairs AS (
        SELECT a.uid, a.host || chr(9) || b.host AS host_set, b.host AS last_host
        FROM uses a JOIN uses b ON a.uid = b.uid AND a.host < b.host
    )
    SELECT host_set, n_hosts, count(*) AS users FROM (
        SELECT host_set, 2 AS n_hosts FROM pairs
        UNION ALL
        SELECT host_set || chr(9) || host, 3
        FROM pairs p JOIN uses u ON u.uid = p.uid AND last_host < host
    ) GROUP BY host_set, n_hosts HAVING count(*) >= (SELECT users FROM needed)
""")


def approx_similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of hosts with similar user sets, such as mirrors and sister sites."""
    return affinity.find_similar_hosts(inputs.read_clicks_with_host(spark, data_dir))
