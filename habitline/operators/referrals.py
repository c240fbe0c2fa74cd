"""Host referral graph analysis. Input clicks do not need a valid timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, explode

from habitline.operators.classify import RuleBook
from habitline.operators.clicks import with_host
from habitline.operators.graphs import connected_components, propagate_labels
from habitline.operators.page_rank import page_rank
from habitline.operators.skew import with_group_size
from habitline.sources.scratch import materialize

_UNDIRECTED = ("least(source, target) AS source", "greatest(source, target) AS target")


def extract_referrals(clicks: DataFrame) -> DataFrame:
    """Return ``(source, target, uid)`` for every click referred by a different host."""
    referred = with_host(clicks, "referrer", "source").filter("source IS NOT NULL")
    referrals = with_host(referred, "url", "target").filter("source != target")
    return referrals.select("source", "target", "uid")


def compute_host_pagerank(clicks: DataFrame) -> DataFrame:
    """Compute each host's PageRank ``score``, weighting referrals by distinct user count."""
    return page_rank(
        _build_weighted_edges(extract_referrals(clicks))
    ).withColumnRenamed("node", "host")


def propagate_categories(clicks: DataFrame, rules: RuleBook) -> DataFrame:
    """Propagate a ``suggested_category`` to unclassified hosts, with the distance in ``hops``."""
    edges = materialize(
        _build_weighted_edges(extract_referrals(clicks).selectExpr(*_UNDIRECTED, "uid"))
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    hosts = materialize(rules.with_category(nodes, "node", "label"))
    propagated_labels = propagate_labels(edges, hosts.filter("label IS NOT NULL"))
    return (
        hosts.filter("label IS NULL")
        .select("node")
        .join(propagated_labels, "node", "left")
        .selectExpr("node AS host", "label AS suggested_category", "hops")
    )


def find_host_components(clicks: DataFrame) -> DataFrame:
    """Find connected components of mutual referrals, each identified by its smallest host."""
    mutual_edges = (
        extract_referrals(clicks)
        .selectExpr(*_UNDIRECTED, "source < target AS is_forward")
        .groupBy("source", "target")
        .agg((F.min("is_forward") != F.max("is_forward")).alias("is_mutual"))
        .filter("is_mutual")
    )
    components = materialize(
        connected_components(mutual_edges).toDF("host", "group_host")
    )
    return with_group_size(components, "group_host", "group_size")


def _build_weighted_edges(referrals: DataFrame) -> DataFrame:
    return referrals.groupBy("source", "target").agg(
        count_distinct("uid").alias("weight")
    )
