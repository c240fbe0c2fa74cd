"""Queries for loading host rules, classifying clicks and auditing the rule file."""

from pyspark.sql import DataFrame, SparkSession

from habitline.operators import audience, rule_audit, rules
from habitline.operators.classify import RuleBook
from habitline.operators.clicks import with_host
from habitline.plans import inputs
from habitline.plans.terms import with_common_ctes
from habitline.sources.tables import read_table


def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the effective exact and wildcard rules."""
    return rules.get_effective_rules(read_table(spark, data_dir, "host_rule_lines"))


LOAD_RULES_SQL = with_common_ctes(
    "SELECT rule_no, pattern, is_wildcard, category FROM rules"
)


def dedupe_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rule takes effect for duplicate patterns and how many clicks it classifies."""
    rule_lines_df = read_table(spark, data_dir, "host_rule_lines")
    return rule_audit.audit_duplicate_rules(
        inputs.read_clicks_with_host(spark, data_dir), rule_lines_df
    )


DEDUPE_RULES_SQL = with_common_ctes("""
    SELECT rule_no, pattern, is_wildcard, category, effective_rule_no,
        (SELECT count(*) FROM clicks c WHERE c.rule_no = effective_rule_no) AS clicks
    FROM ranked_rules WHERE edition = 'current'
""")


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed rule lines and duplicate exact-match rules."""
    return rules.find_invalid_rules(read_table(spark, data_dir, "host_rule_lines"))


RULE_REPORT_SQL = with_common_ctes("""
    SELECT rule_no, line, if(len(pieces) = 2, 'duplicate_exact', 'malformed') AS problem
    FROM rule_lines LEFT JOIN ranked_rules USING (edition, rule_no)
    WHERE edition = 'current'
      AND (len(pieces) <> 2 OR (NOT is_wildcard AND rule_no <> effective_rule_no))
""")


def classify_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with its host, its category and the rule applied."""
    return _get_classification_results(
        inputs.clicks(spark, data_dir), inputs.rules(spark, data_dir)
    )


CLASSIFY_HOSTS_SQL = with_common_ctes("""
    SELECT line_id, host, category,
        CASE is_wildcard WHEN true THEN 'wildcard' WHEN false THEN 'exact' END AS match_kind,
        rule_no
    FROM clicks
""")


def classify_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each click using only exact-match rules."""
    rule_book = inputs.rules(spark, data_dir).exact_only()
    return _get_classification_results(inputs.clicks(spark, data_dir), rule_book).drop(
        "match_kind"
    )


CLASSIFY_EXACT_SQL = with_common_ctes("""
    SELECT line_id, host, r.category, r.rule_no
    FROM clicks c LEFT JOIN rules r ON r.pattern = c.host AND NOT r.is_wildcard
""")


def classify_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each click using only wildcard rules."""
    rule_book = inputs.rules(spark, data_dir).wildcards_only()
    return _get_classification_results(inputs.clicks(spark, data_dir), rule_book).drop(
        "match_kind"
    )


CLASSIFY_WILDCARD_SQL = with_common_ctes("""
    SELECT line_id, host, w.category, w.rule_no FROM clicks LEFT JOIN (
        SELECT host, arg_min(category, precedence) AS category,
            arg_min(rule_no, precedence) AS rule_no
        FROM matches WHERE is_wildcard GROUP BY host
    ) w USING (host)
""")


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts, users and clicks classified by each rule, including unused rules."""
    return rule_audit.rule_usage(
        inputs.read_clicks_with_host(spark, data_dir), inputs.rules(spark, data_dir)
    )


RULE_USAGE_SQL = with_common_ctes("""
    SELECT r.*, count(DISTINCT host) AS hosts, count(DISTINCT uid) AS users, count(uid) AS clicks
    FROM rules r LEFT JOIN clicks c ON c.rule_no = r.rule_no GROUP BY ALL
""")


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visited hosts that match rules from more than one category."""
    return rule_audit.rule_conflicts(
        inputs.read_clicks_with_host(spark, data_dir), inputs.rules(spark, data_dir)
    )


RULE_CONFLICTS_SQL = with_common_ctes("""
    SELECT host, category, n_rules, n_categories, count(*) AS clicks FROM clicks JOIN (
        SELECT host, count(*)::INTEGER AS n_rules, count(DISTINCT category)::INTEGER AS n_categories
        FROM matches GROUP BY host HAVING n_categories > 1
    ) USING (host) GROUP BY ALL
""")


def wildcard_overreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wildcard false positives: hosts that match by substring but are outside the domain."""
    return rule_audit.find_wildcard_false_positives(
        inputs.read_clicks_with_host(spark, data_dir), inputs.rules(spark, data_dir)
    )


WILDCARD_OVERREACH_SQL = with_common_ctes("""
    SELECT host, pattern, category, count(*) AS clicks, count(DISTINCT uid) AS users FROM clicks
    WHERE is_wildcard AND host <> pattern AND NOT ends_with(host, '.' || pattern) GROUP BY ALL
""")


def top_unclassified_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 unclassified hosts by user count, each with its most common title."""
    return rule_audit.get_top_unclassified_hosts(
        inputs.read_clicks_with_host(spark, data_dir), inputs.rules(spark, data_dir)
    )


TOP_UNCLASSIFIED_HOSTS_SQL = with_common_ctes("""
    WITH hosts AS (
        SELECT host, count(DISTINCT uid) AS users, count(*) AS clicks
        FROM clicks WHERE host IS NOT NULL AND category IS NULL GROUP BY host
    ), titles AS (
        SELECT host, first(title ORDER BY n DESC, title) AS common_title
        FROM (SELECT host, title, count(*) AS n FROM clicks WHERE title <> '' GROUP BY ALL)
        GROUP BY host
    )
    SELECT (row_number() OVER (ORDER BY users DESC, clicks DESC, host))::INTEGER AS place, *
    FROM hosts LEFT JOIN titles USING (host) QUALIFY place <= 100
""")


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the habitual users each category would gain and lose under the draft rules."""
    return audience.rule_change_impact(
        inputs.read_dated_clicks(spark, data_dir),
        inputs.rules(spark, data_dir),
        inputs.draft_rules(spark, data_dir),
    )


RULE_CHANGE_IMPACT_SQL = with_common_ctes("""
    WITH draft_members AS (
        SELECT w.category, uid FROM dated JOIN draft_winners w USING (host)
        GROUP BY ALL HAVING count(DISTINCT day) >= 3
    )
    SELECT category, count(b.uid) AS users_before, count(a.uid) AS users_after,
        count(*) FILTER (b.uid IS NULL) AS gained, count(*) FILTER (a.uid IS NULL) AS lost
    FROM members b FULL JOIN draft_members a USING (category, uid) GROUP BY ALL
""")


def _get_classification_results(clicks_df: DataFrame, rule_book: RuleBook) -> DataFrame:
    classified_df = rule_book.classify(with_host(clicks_df))
    return classified_df.select("line_id", "host", "category", "match_kind", "rule_no")
