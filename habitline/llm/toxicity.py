"""Grade document toxicity with an ordinal regression model trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from habitline.llm.joins import wrap_rows
from habitline.llm.ordinal import fit_ordinal, sum_weights
from habitline.llm.text import let, text_or_empty
from habitline.operators.shaping import with_column_evaluated_once
from habitline.sources.scratch import materialize_with_metrics

HASH_BUCKETS = 2**22
STEM_LETTERS = (5, 7)
MAX_EXAMPLES = 50_000

# Below half a grade, because keeping a toxic document does more harm than dropping a clean one.
MAX_SEVERITY = 0.25

# Feature ``k`` below this number indicates that a text has fewer than ``2**k`` distinct words. This
# gives an ambiguous word more weight in a short text than in a long one, where it may be noise.
BREVITY_FEATURES = 16

# A term gets a weight only if it multiplies the odds of a toxic label by this factor and its
# likelihood-ratio statistic is significant at p < 0.001.
MIN_ODDS_RATIO = 2.0
MIN_ASSOCIATION = 10.83

_WEIGHTS_PER_MAP = 2


@dataclass(frozen=True)
class SeverityModel:
    """Sparse feature weights (at most ``HASH_BUCKETS``) and ordered grade thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def with_score(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score``: its total feature weight, or 0 if no term is abusive."""
        term_weight = self._total_weight(
            F.filter("features", lambda x: x >= BREVITY_FEATURES)
        )
        leading_features = F.slice("features", 1, BREVITY_FEATURES)
        brevity_weight = self._total_weight(
            F.filter(leading_features, lambda x: x < BREVITY_FEATURES)
        )
        score = let(
            term_weight,
            lambda weight: when(weight > 0, weight + brevity_weight).otherwise(0.0),
        )
        featurized = with_column_evaluated_once(
            df, "features", extract_text_features(text_or_empty())
        )
        return with_column_evaluated_once(featurized, "score", score).drop(
            "text", "features"
        )

    def expected_severity(self, score: Column) -> Column:
        """Return the expected grade: the sum of the probabilities of exceeding each threshold."""
        return sum(
            1 / (1 + exp(threshold - score)) for threshold in self.thresholds.tolist()
        )

    def is_toxic(self, score: Column, max_severity: float) -> Column:
        """Return whether a text has an abusive term and exceeds ``max_severity``."""
        return (score > 0) & (self.expected_severity(score) > max_severity)

    def median_grade(self, score: Column) -> Column:
        """Return the median grade: the number of thresholds below the score."""
        return sum(
            (score > threshold).cast("int") for threshold in self.thresholds.tolist()
        )

    def _total_weight(self, features: Column) -> Column:
        """Sum the weights of ``features``.

        Spark map lookups are linear scans, so the weights are sharded across many small maps.
        """
        shards = [["-1, 0D"] for _ in range(len(self.features) // _WEIGHTS_PER_MAP + 1)]
        for feature, weight in zip(self.features.tolist(), self.weights.tolist()):
            shards[feature % len(shards)].append(f"{feature}, {weight!r}D")
        literals = ", ".join(f"map({', '.join(shard)})" for shard in shards)
        maps = expr(f"array({literals})")

        def add_weight(total: Column, feature: Column) -> Column:
            return total + coalesce(maps[feature % len(shards)][feature], lit(0.0))

        return aggregate(features, lit(0.0), add_weight)


def extract_text_features(text: Column) -> Column:
    """Return brevity features and hashed words and stems. Stems cover unseen word forms."""

    def hash_terms(words: Column, stem_length: int | None) -> Column:
        def hash_term(word: Column) -> Column:
            term_hash = xxhash64(
                lit(stem_length), word.substr(1, stem_length) if stem_length else word
            )
            bucket = pmod(term_hash, lit(HASH_BUCKETS - BREVITY_FEATURES))
            return (BREVITY_FEATURES + bucket).cast("int")

        return transform(words, hash_term)

    def build_features(words: Column) -> Column:
        brevity = F.filter(
            lit([*range(BREVITY_FEATURES)]), lambda k: size(words) < F.pow(2, k)
        )
        terms = [
            hash_terms(words, stem_length) for stem_length in (None, *STEM_LETTERS)
        ]
        return array_distinct(concat(brevity, *terms))

    all_words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return let(array_distinct(all_words), build_features)


def fit_severity_model(
    documents: DataFrame,
    grades: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    split_top_grade: bool = False,
) -> SeverityModel:
    """Fit a model on ``(doc_id, grade)`` labels, where 0 is non-toxic and higher grades are worse.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Labels with
    a null are ignored, and duplicate ids or texts count once, with their highest grade. Without
    toxic examples, the model classifies everything as non-toxic.

    ``split_top_grade`` derives an ordinal scale from binary labels: after an initial fit, top-grade
    examples with more abusive terms than that grade's median are moved up one grade.
    """
    labels = (
        grades.filter("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(broadcast(labels), "doc_id")
    deduplicated = labelled.groupBy(text_or_empty().alias("text")).agg(
        F.max("grade").alias("grade")
    )
    sample = _select_informative_features(deduplicated).toArrow().sort_by("example")
    feature_lists = sample["features"].combine_chunks()
    targets = sample["grade"].to_numpy()
    features, feature_indices = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    examples = pa.ListArray.from_arrays(feature_lists.offsets, feature_indices)

    weights, thresholds = fit_ordinal(examples, targets, len(features))
    if split_top_grade and targets.any():
        abusive_counts = sum_weights(
            examples, (weights > 0) & (features >= BREVITY_FEATURES)
        )
        is_top_grade = targets == targets.max()
        targets = targets + (
            is_top_grade & (abusive_counts > np.median(abusive_counts[is_top_grade]))
        )
        weights, thresholds = fit_ordinal(examples, targets, len(features))
    return SeverityModel(features[weights > 0], weights[weights > 0], thresholds)


def grade_documents(
    documents: DataFrame, model: SeverityModel, max_severity: float = MAX_SEVERITY
) -> DataFrame:
    """Return ``(doc_id, expected_severity, grade, toxic)`` for every row, without a shuffle.

    A document is toxic if its expected severity is strictly greater than ``max_severity``. A text
    with no abusive term, such as an empty one, is never toxic. Scoring uses only the text, so ids
    may be null or duplicated.
    Null texts are treated as empty, other columns are ignored, and empty input returns no rows.
    """
    score = col("score")
    return model.with_score(documents.select("doc_id", "text")).select(
        "doc_id",
        model.expected_severity(score).alias("expected_severity"),
        model.median_grade(score).alias("grade"),
        model.is_toxic(score, max_severity).alias("toxic"),
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, max_severity: float = MAX_SEVERITY
) -> DataFrame:
    """Filter out the rows that :func:`grade_documents` classifies as toxic."""
    scored = model.with_score(wrap_rows(documents, ["text"]))
    return scored.filter(~model.is_toxic(col("score"), max_severity)).select("row.*")


def _select_informative_features(examples: DataFrame) -> DataFrame:
    """Return ``(example, grade, features)`` per labelled text, dropping uninformative terms."""
    is_toxic = col("grade") > 0
    examples, totals = materialize_with_metrics(
        examples, examples=count("*"), toxic=count_if(is_toxic)
    )
    occurrences = examples.withColumn("example", xxhash64("text")).select(
        "example",
        "grade",
        explode_outer(extract_text_features(col("text"))).alias("feature"),
    )
    toxic_rate = (totals["toxic"] + 0.5) / (totals["examples"] + 1)

    def deviance(observed: Column, rate: float) -> Column:
        return 2 * observed * log(greatest(observed, lit(1)) / (col("seen") * rate))

    n_toxic = col("toxic")
    n_clean = col("seen") - col("toxic")
    g_statistic = deviance(n_toxic, toxic_rate) + deviance(n_clean, 1 - toxic_rate)
    min_odds = MIN_ODDS_RATIO * toxic_rate / (1 - toxic_rate)
    is_abusive = (n_toxic > n_clean * min_odds) & (g_statistic > MIN_ASSOCIATION)
    selected_features = (
        occurrences.groupBy("feature")
        .agg(count("*").alias("seen"), count_if(is_toxic).alias("toxic"))
        .filter(is_abusive | (col("feature") < BREVITY_FEATURES))
        .select("feature", col("feature").alias("telling"))
    )
    return (
        occurrences.join(broadcast(selected_features), "feature", "left")
        .groupBy("example", "grade")
        .agg(sort_array(collect_list("telling")).alias("features"))
    )
