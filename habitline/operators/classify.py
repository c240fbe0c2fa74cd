"""Classify hosts into site categories.

An exact rule matches the host equal to its pattern, and a wildcard matches every host that contains
its pattern as a substring. The exact rule takes precedence, then the longest wildcard, with ties
broken lexicographically. Rows are never duplicated, even when several rules match.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    struct,
    transform,
    when,
)

from habitline.operators.rules import WILDCARD_PREFIX, get_effective_rules
from habitline.operators.skew import left_join_spread
from habitline.sources.scratch import materialize

# A rule file is broadcast only if it is within both limits.
MAX_BROADCAST_RULES = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20

# Up to this many wildcards are scanned linearly. Beyond that, looking up the host's substrings in a
# hash set is faster, and the generated code stays small enough for the JIT compiler.
MAX_SCANNED_WILDCARDS = 64

_MATCH_COLUMNS = ("category", "match_kind", "rule_no", "pattern")


@dataclass(frozen=True)
class RuleBook:
    """The effective rule set used to classify hosts.

    A rule set within the size limits (``is_broadcast``) is applied with broadcast joins, avoiding a
    shuffle. A larger one is joined to the distinct hosts. ``wildcards`` holds the wildcard patterns
    in order of precedence, or is None if they alone exceed the limits.
    """

    rules: DataFrame
    is_broadcast: bool
    wildcards: tuple[str, ...] | None

    @classmethod
    def from_lines(
        cls,
        rule_lines: DataFrame,
        max_rules: int = MAX_BROADCAST_RULES,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "RuleBook":
        """Build a rule set from the ``(rule_no, line)`` rows of a rule file."""

        def collect_if_small(lines: DataFrame) -> pa.Table | None:
            line_count, total_bytes = lines.agg(
                count("line"), F.sum(octet_length("line"))
            ).first()
            if line_count > max_rules or (total_bytes or 0) > max_bytes:
                return None
            return get_effective_rules(lines.coalesce(1)).toArrow()

        table = collect_if_small(rule_lines)
        if table is not None:
            return cls(
                rule_lines.sparkSession.createDataFrame(table),
                True,
                _sorted_wildcard_patterns(table),
            )
        table = collect_if_small(
            rule_lines.filter(col("line").startswith(WILDCARD_PREFIX))
        )
        wildcards = None if table is None else _sorted_wildcard_patterns(table)
        return cls(materialize(get_effective_rules(rule_lines)), False, wildcards)

    def categories(self) -> list[str]:
        """Return the sorted category names."""
        return sorted(
            row[0] for row in self.rules.select("category").distinct().collect()
        )

    def exact_only(self) -> "RuleBook":
        """Return a copy with only the exact rules."""
        return replace(self, rules=self.rules.filter("NOT is_wildcard"), wildcards=())

    def wildcards_only(self) -> "RuleBook":
        """Return a copy with only the wildcard rules."""
        return replace(self, rules=self.rules.filter("is_wildcard"))

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``category``, ``match_kind``, ``rule_no`` and ``pattern`` from the host's best match.

        All four are null for rows whose ``host`` is null or matches no rule.
        """
        return self._attach(df, "host", {name: name for name in _MATCH_COLUMNS})

    def with_category(
        self, df: DataFrame, host_col: str = "host", name: str = "category"
    ) -> DataFrame:
        """Add only the category of ``host_col``, as column ``name``."""
        return self._attach(df, host_col, {"category": name})

    def matches(self, hosts: DataFrame) -> DataFrame:
        """Join distinct hosts to every matching rule, regardless of precedence.

        Each host and its substrings are exploded into join keys, making the lookup an equi-join.
        """
        if self.wildcards is None:
            sizes_df = (
                self.rules.filter("is_wildcard")
                .select(octet_length("pattern"))
                .distinct()
            )
            sizes = [row[0] for row in sizes_df.collect()]
        else:
            sizes = _byte_sizes(self.wildcards)
        join_keys = expr(
            f"array_prepend(array_distinct({_substrings_sql('host', sizes)}), host)"
        )
        candidates = hosts.select(
            "*", posexplode(join_keys).alias("position", "pattern")
        )
        candidates = candidates.withColumn("is_wildcard", col("position") > 0).drop(
            "position"
        )
        return candidates.join(self._hinted(self.rules), ["pattern", "is_wildcard"])

    def _attach(
        self, df: DataFrame, host_col: str, aliases: Mapping[str, str]
    ) -> DataFrame:
        if not self.is_broadcast and not df.isStreaming:
            return self._attach_per_host(df, host_col, aliases)
        if self.wildcards is None:
            raise ValueError(
                "so many wildcards must be applied to a stream batch by batch"
            )
        return self._attach_per_row(df, host_col, aliases)

    def _attach_per_row(
        self, df: DataFrame, host_col: str, aliases: Mapping[str, str]
    ) -> DataFrame:
        def build_lookup(condition: str, prefix: str) -> DataFrame:
            lookup = _with_match_kind(self.rules.filter(condition))
            prefixed_cols = [f"{name} AS {prefix}{name}" for name in _MATCH_COLUMNS]
            return self._hinted(lookup.selectExpr(*prefixed_cols))

        fallback_pattern = when(
            col("_exact_pattern").isNull(), self._winning_wildcard(host_col)
        )
        joined = df.join(
            build_lookup("NOT is_wildcard", "_exact_"),
            col(host_col) == col("_exact_pattern"),
            "left",
        ).join(
            build_lookup("is_wildcard", "_wild_"),
            fallback_pattern == col("_wild_pattern"),
            "left",
        )
        match_cols = [
            coalesce(f"_exact_{column}", f"_wild_{column}").alias(name)
            for column, name in aliases.items()
        ]
        return joined.select(*df.columns, *match_cols)

    def _attach_per_host(
        self, df: DataFrame, host_col: str, aliases: Mapping[str, str]
    ) -> DataFrame:
        host_counts = df.groupBy(col(host_col).alias("host")).agg(
            count("*").alias("_rows")
        )
        hosts = materialize(host_counts.filter("host IS NOT NULL"))
        best_matches = (
            _with_match_kind(self.matches(hosts))
            .groupBy("host")
            .agg(min_by(struct(*aliases), rule_precedence()).alias("winner"))
        )
        host_lookup = hosts.join(best_matches, "host", "left").select(
            col("host").alias(host_col),
            "_rows",
            *[col("winner")[column].alias(name) for column, name in aliases.items()],
        )
        return left_join_spread(df, host_lookup, [host_col], "_rows")

    def _hinted(self, rules: DataFrame) -> DataFrame:
        # Without a hint Spark might broadcast the exploded substrings, whose size it cannot estimate.
        return rules.hint("broadcast" if self.is_broadcast else "merge")

    def _winning_wildcard(self, host_col: str) -> Column:
        """Return the highest-precedence wildcard pattern that matches the host.

        The expression is built as SQL text because thousands of Column literals are slow to create.
        """
        literals = [
            f"string(X'{pattern.encode().hex()}')" for pattern in self.wildcards
        ]
        if not literals:
            return lit(None).cast("string")
        if len(literals) <= MAX_SCANNED_WILDCARDS:
            cases = " ".join(
                f"WHEN contains(`{host_col}`, {literal}) THEN {literal}"
                for literal in literals
            )
            return expr(f"CASE {cases} END")
        substrings = _substrings_sql(host_col, _byte_sizes(self.wildcards))
        matched = expr(
            f"filter({substrings}, fragment -> fragment IN ({', '.join(literals)}))"
        )
        sort_keys = transform(
            matched, lambda pattern: struct(-length(pattern), pattern.alias("pattern"))
        )
        return array_min(sort_keys)["pattern"]


def rule_precedence() -> Column:
    """Return a sort key that orders a host's matching rules from highest to lowest precedence."""
    return struct("is_wildcard", -length("pattern"), "pattern")


def _sorted_wildcard_patterns(rules: pa.Table) -> tuple[str, ...]:
    patterns = rules.filter(rules["is_wildcard"])["pattern"].to_pylist()
    return tuple(sorted(patterns, key=lambda pattern: (-len(pattern), pattern)))


def _with_match_kind(rules: DataFrame) -> DataFrame:
    return rules.withColumn("match_kind", expr("if(is_wildcard, 'wildcard', 'exact')"))


def _byte_sizes(patterns: Iterable[str]) -> list[int]:
    return sorted({len(pattern.encode()) for pattern in patterns})


def _substrings_sql(host_col: str, sizes: list[int]) -> str:
    """Build a SQL expression for all substrings of the host with the given byte lengths.

    Slicing bytes takes the same time at any offset in a long host, and in UTF-8 it matches the same
    patterns as slicing characters.
    """
    return f"""flatten(zip_with(
        CAST(array({", ".join(map(str, sizes))}) AS ARRAY<INT>),
        array_repeat(binary(`{host_col}`), {len(sizes)}),
        (width, bytes) -> transform(
            sequence(1, greatest(length(bytes) - width + 1, 1)),
            start -> string(substring(bytes, start, width)))))"""
