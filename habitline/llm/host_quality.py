"""Apply quality rules to documents and flag hosts with a high failure rate."""

from collections.abc import Mapping
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from habitline.llm.text import WORD, let, text_or_empty, split_words
from habitline.operators.shaping import with_column_evaluated_once
from habitline.operators.skew import join_split
from habitline.sources.scratch import materialize

REPEAT_WINDOW = 8
MAX_FAILURE_RATE = 0.5

# Each rule is a SQL predicate on ``compute_text_signals`` columns; true means the document fails.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
}
RULES = {
    **BASE_RULES,
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}

# Bounds on the prior's pseudo-count, in documents. The minimum matches a uniform prior; the maximum
# keeps it finite when sampling noise explains all the variance between hosts.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, defined by its mean and strength (a pseudo-count)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit to ``failures / documents`` by the method of moments, correcting for sampling noise.

        Hosts are weighted equally so that the largest ones do not dominate the prior.
        """
        rate = col("failures") / col("documents")
        moments = host_stats.agg(avg(rate), var_pop(rate), avg(1 / col("documents")))
        mean, variance, noise = moments.first()
        if mean in (None, 0, 1) or noise == 1:
            return cls(mean or 0.0, MAX_PRIOR_STRENGTH)
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = 1 / max(correlation, 1 / (MAX_PRIOR_STRENGTH + 1)) - 1
        return cls(mean, max(strength, MIN_PRIOR_STRENGTH))

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def evaluate_document_quality(
    documents: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return the signals, ``failed_rules``, ``host_rate``, ``host_ok`` and ``kept`` for each row.

    A document is kept if it passes every rule and its host is accepted. ``host`` may be any
    expression, such as the domain of a URL. If it is null or empty, the host check is skipped:
    ``host_rate`` is null and ``host_ok`` is true. Duplicate rows are counted separately.
    ``doc_id`` is only passed through, so it may be null. Empty text fails ``too_short``.
    Null text is treated as empty, other columns are ignored, and empty input returns no rows.
    """
    violations = [when(expr(condition), lit(name)) for name, condition in rules.items()]
    rule_results = materialize(
        compute_text_signals(documents, host).withColumn(
            "failed_rules", array_compact(array(violations))
        )
    )
    host_quality = evaluate_host_quality(rule_results, max_failure_rate).select(
        "host", "host_rate", "host_ok"
    )
    host_ok = coalesce("host_ok", lit(True))
    return (
        join_split(rule_results, host_quality, "host", how="left")
        .select(*rule_results.columns, "host_rate", host_ok.alias("host_ok"))
        .withColumn("kept", col("host_ok") & (size("failed_rules") == 0))
    )


def evaluate_host_quality(
    rule_results: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE
) -> DataFrame:
    """Aggregate ``failed_rules`` into ``(host, documents, failures, host_rate, host_ok)``.

    Each rate is shrunk towards the mean across hosts, so a small site is not rejected for a few
    bad pages. A host exactly at ``max_failure_rate`` is accepted.
    """
    host_stats = materialize(
        rule_results.filter(col("host") != "")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    rate = BetaPrior.fit(host_stats).shrink(col("failures"), col("documents"))
    return host_stats.withColumns(
        {"host_rate": rate, "host_ok": rate <= max_failure_rate}
    )


def compute_text_signals(
    documents: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``host`` and the counts used by the quality rules, without a shuffle.

    ``n_lines`` counts lines containing a word; ``n_dup_lines`` counts those equal to an earlier one.
    ``n_repeat_words`` counts the words covered by 8-grams that occur more than once in the text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    df = documents.select(
        "doc_id", coalesce(host, lit("")).alias("host"), text_or_empty().alias("text")
    )
    df = with_column_evaluated_once(df, "words", split_words(text))
    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    df = with_column_evaluated_once(df, "lines", lines_with_words)
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
    }
    signals = [count.cast("long").alias(name) for name, count in counts.items()]
    return df.select("doc_id", "host", *signals)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sorts to find duplicates only if a hash repeats."""
    n_ngrams = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), n_ngrams - 1)

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                [get(sorted_ngrams, i + offset)["text"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        word_counts = transform(
            dup_starts,
            lambda start, i: least(get(dup_starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), add)

    hashes = transform(starts, lambda start: xxhash64(*ngram_at(start)))
    ngrams = sort_array(transform(starts, to_ngram_struct))
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(let(let(ngrams, find_duplicate_starts), count_covered_words))
    )
