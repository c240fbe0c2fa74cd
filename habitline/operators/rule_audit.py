"""Audit reports that show rule file maintainers how the rules classify real traffic.

All functions take clicks that have a ``host``. A valid timestamp is not required.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    min_by,
    nullif,
    row_number,
    size,
    struct,
)

from habitline.operators.activity import compute_reach
from habitline.operators.classify import RuleBook, rule_precedence
from habitline.operators.clicks import filter_classified
from habitline.operators.rules import parse_rules, with_effective_rule


def rule_usage(clicks: DataFrame, rules: RuleBook) -> DataFrame:
    """Count the hosts, users and clicks classified by each effective rule (0 if unused)."""
    usage = (
        filter_classified(rules.classify(clicks))
        .groupBy("rule_no")
        .agg(
            count_distinct("host").alias("hosts"),
            count_distinct("uid").alias("users"),
            count("*").alias("clicks"),
        )
    )
    return rules.rules.join(usage, "rule_no", "left").fillna(
        0, ["hosts", "users", "clicks"]
    )


def audit_duplicate_rules(clicks: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Return each well-formed rule with its pattern's effective rule and that rule's click count.

    For an overridden rule, these are the clicks it would otherwise have classified.
    """
    classified = filter_classified(RuleBook.from_lines(rule_lines).classify(clicks))
    by_rule = classified.groupBy(col("rule_no").alias("effective_rule_no"))
    rules = with_effective_rule(parse_rules(rule_lines).drop("line"))
    joined = rules.join(
        by_rule.agg(count("*").alias("clicks")), "effective_rule_no", "left"
    )
    return joined.select(*rules.columns, "clicks").fillna({"clicks": 0})


def rule_conflicts(clicks: DataFrame, rules: RuleBook) -> DataFrame:
    """Find hosts that match multiple categories, with the category that takes precedence."""
    hosts = clicks.groupBy("host").agg(count("*").alias("clicks"))
    return (
        rules.matches(hosts)
        .groupBy("host")
        .agg(
            min_by("category", rule_precedence()).alias("category"),
            count("*").cast("int").alias("n_rules"),
            size(collect_set("category")).alias("n_categories"),
            F.max("clicks").alias("clicks"),
        )
        .filter("n_categories > 1")
    )


def find_wildcard_false_positives(clicks: DataFrame, rules: RuleBook) -> DataFrame:
    """Find hosts classified by a wildcard rule that are neither its domain nor a subdomain."""
    in_domain = expr("endswith('.' || host, '.' || pattern)")
    false_positives = rules.classify(clicks).filter(
        (col("match_kind") == "wildcard") & ~in_domain
    )
    return compute_reach(false_positives, "host", "pattern", "category")


def get_top_unclassified_hosts(
    clicks: DataFrame, rules: RuleBook, places: int = 100
) -> DataFrame:
    """Return the top unclassified hosts by user count, each with its most clicked title.

    The clicks are scanned a second time for the titles of the top hosts, which is cheaper than
    shuffling the titles of all hosts.
    """
    rank_order = [desc("users"), desc("clicks"), asc("host")]
    unclassified = rules.with_category(clicks).filter("category IS NULL")
    top_hosts = (
        compute_reach(unclassified, "host")
        .orderBy(*rank_order)
        .limit(places)
        .withColumn("place", row_number().over(Window.orderBy(*rank_order)))
    )
    group_cols = ["place", "host", "users", "clicks"]
    title_counts = (
        clicks.select("host", nullif("title", lit("")).alias("title"))
        .join(broadcast(top_hosts), "host")
        .groupBy(*group_cols, "title")
        .count()
    )
    sort_key = struct(col("title").isNull(), -col("count"), "title")
    return title_counts.groupBy(*group_cols).agg(
        min_by("title", sort_key).alias("common_title")
    )
