"""Parse the hand-edited rule file: ``pattern<TAB>category`` lines, with ``*.`` for wildcards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, split, substr, when

WILDCARD_PREFIX = "*."

# Exactly two fields, ignoring trailing tabs. Nothing else is trimmed.
_RULE_LINE_PATTERN = r"^[^\t]*\t[^\t]+\t*\z"


def parse_rules(rule_lines: DataFrame) -> DataFrame:
    """Parse well-formed ``(rule_no, line)`` rows into pattern, wildcard flag and category."""
    fields = split("line", "\t")
    raw_pattern = get(fields, 0)
    is_wildcard = raw_pattern.startswith(WILDCARD_PREFIX)
    stripped_pattern = substr(raw_pattern, lit(len(WILDCARD_PREFIX) + 1))
    return rule_lines.filter(col("line").rlike(_RULE_LINE_PATTERN)).select(
        "rule_no",
        "line",
        when(is_wildcard, stripped_pattern).otherwise(raw_pattern).alias("pattern"),
        is_wildcard.alias("is_wildcard"),
        get(fields, 1).alias("category"),
    )


def with_effective_rule(rules: DataFrame) -> DataFrame:
    """Add ``effective_rule_no``: for each pattern, its first exact rule or its last wildcard."""
    pattern_window = Window.partitionBy("pattern", "is_wildcard")
    first = F.min("rule_no").over(pattern_window)
    last = F.max("rule_no").over(pattern_window)
    effective_rule_no = when(col("is_wildcard"), last).otherwise(first)
    return rules.withColumn("effective_rule_no", effective_rule_no)


def dedupe_rules(rules: DataFrame) -> DataFrame:
    """Keep only the effective rule for each ``(pattern, is_wildcard)``."""
    return (
        with_effective_rule(rules)
        .filter("rule_no = effective_rule_no")
        .select(rules.columns)
    )


def get_effective_rules(rule_lines: DataFrame) -> DataFrame:
    """Return the effective rules as ``(rule_no, pattern, is_wildcard, category)``."""
    return dedupe_rules(parse_rules(rule_lines).drop("line"))


def find_invalid_rules(rule_lines: DataFrame) -> DataFrame:
    """Find rule lines that need fixing, flagged as ``malformed`` or ``duplicate_exact``."""
    malformed = rule_lines.filter(
        col("line").isNull() | ~col("line").rlike(_RULE_LINE_PATTERN)
    )
    duplicates = with_effective_rule(
        parse_rules(rule_lines).filter("NOT is_wildcard")
    ).filter("rule_no != effective_rule_no")
    return malformed.select("rule_no", "line", lit("malformed").alias("problem")).union(
        duplicates.select("rule_no", "line", lit("duplicate_exact"))
    )
