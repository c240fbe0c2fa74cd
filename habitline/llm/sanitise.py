"""Redact personal identifiers (PII) and the terms that disclose them, based on corpus statistics.

The protected entities are the identifiers found in the text. A *clue* is a term or its generalised
form. Its *disclosure* score for an entity is their pointwise mutual information (PMI) divided by
the entity's self-information: 0 for an independent clue, and 1 for a clue that only occurs near
that entity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from habitline.llm.identifiers import KINDS, find_identifiers, find_matches
from habitline.llm.joins import join_findings
from habitline.llm.text import (
    paged_substring,
    let,
    split_into_pages,
    prefix_scan,
    sorted_contains,
    text_or_empty,
)
from habitline.operators.shaping import with_column_evaluated_once
from habitline.operators.skew import join_split
from habitline.sources.scratch import materialize

TERM = r"\p{L}[\p{L}\p{M}]*"
TERM_KIND = "term"
REMOVED = "<removed>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising sensitive terms.

    A clue co-occurs with an entity if it is within ``context_terms`` terms on either side of it. A
    pair is scored if it co-occurs in at least ``min_documents`` documents, and is sensitive if its
    score is at least ``max_disclosure``. A term's generalised form is its first ``general_letters``
    characters followed by an asterisk.
    """

    max_disclosure: float = 0.9
    min_documents: int = 2
    context_terms: int = 10
    general_letters: int = 3

    def general_form(self, term: Column) -> Column:
        """Return the term's prefix plus ``*``, or the term itself if nothing would be masked."""
        masked = concat(term.substr(1, self.general_letters), lit("*"))
        return when(length(term) > self.general_letters, masked).otherwise(term)

    def clues(self, terms: Column) -> Column:
        """Return the distinct lowercased terms in an array and their generalised forms."""
        lowercased = transform(array_distinct(terms), lambda term: lower(term))
        return let(
            lowercased, lambda arr: array_union(arr, transform(arr, self.general_form))
        )


def sanitise(
    documents_df: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``(doc_id, spans, text)`` for every row, with the detected spans and redacted text.

    ``spans`` contains ``(kind, start, end, replacement)`` ordered by start, then kind. Identifiers
    are replaced with their kind. If a sensitive term co-occurs with its entity in a document, every
    occurrence of the term in that document is generalised, or removed if the generalised form is
    also sensitive. Documents without identifiers are unchanged. When spans overlap, their entire
    union is redacted.

    Every row counts as a document, including duplicates. Rows with the same id share one set of
    sensitive terms, and rows with a null id only have their identifiers redacted.
    Null text is treated as empty, other columns are ignored, and empty input returns no rows.
    """
    texts_df = documents_df.select("doc_id", text_or_empty().alias("text"))
    cooccurrences_df = _find_cooccurrences(texts_df, policy)
    sensitive_pairs_df = _score_cooccurrences(
        texts_df, cooccurrences_df, policy
    ).filter(col("disclosure") >= policy.max_disclosure)
    join_key = concat_ws(" ", "entity", "clue").alias("pair")
    sensitive_clues_df = (
        join_split(
            cooccurrences_df.select("doc_id", "clue", join_key),
            materialize(sensitive_pairs_df.select(join_key)),
            "pair",
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("clue")).alias("secrets"))
    )
    text = col("text")
    annotated_df = join_findings(
        texts_df, materialize(sensitive_clues_df), "doc_id", "left"
    )
    annotated_df = with_column_evaluated_once(
        annotated_df, "spans", _find_redaction_spans(text, col("secrets"), policy)
    )
    return annotated_df.select(
        "doc_id", "spans", _apply_redactions(text, col("spans")).alias("text")
    )


def compute_disclosure_scores(
    documents_df: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``(entity, clue, together, disclosure)`` rows for tuning a policy.

    Includes every pair that co-occurs in at least ``policy.min_documents`` documents.
    """
    texts_df = documents_df.select("doc_id", text_or_empty().alias("text"))
    return _score_cooccurrences(texts_df, _find_cooccurrences(texts_df, policy), policy)


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(TERM), 0)


def _find_cooccurrences(texts_df: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``(doc_id, entity, clue)`` co-occurrences, deduplicated within each input row.

    A null clue records an occurrence of the entity itself.
    """

    def extract_context(match: Column) -> Column:
        sides = [
            reverse(_extract_terms(match["before"])),
            _extract_terms(match["after"]),
        ]
        context_terms = concat(
            *[F.slice(side, 1, policy.context_terms) for side in sides]
        )
        clues = array_append(policy.clues(context_terms), lit(None).cast("string"))
        return struct(match["entity"].alias("entity"), clues.alias("clues"))

    mentions_df = materialize(
        texts_df.withColumn("row", monotonically_increasing_id()).select(
            "row",
            "doc_id",
            inline(transform(find_identifiers(col("text")), extract_context)),
        )
    )
    cooccurrences_df = mentions_df.select(
        "row", "doc_id", "entity", explode("clues").alias("clue")
    )
    return materialize(cooccurrences_df.distinct().drop("row"))


def _score_cooccurrences(
    texts_df: DataFrame, cooccurrences_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    def count_frequent_keys(
        df: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        counts_df = df.groupBy(keys).agg(count("*").alias(count_col))
        return materialize(counts_df.filter(col(count_col) >= policy.min_documents))

    clues_df = texts_df.select(
        explode(policy.clues(_extract_terms(col("text")))).alias("clue")
    )
    clue_counts_df = count_frequent_keys(clues_df, ["clue"], "with_clue")
    pair_counts_df = count_frequent_keys(
        cooccurrences_df, ["entity", "clue"], "together"
    )
    entity_counts_df = pair_counts_df.filter("clue IS NULL").selectExpr(
        "entity", "together AS with_entity"
    )
    joined_df = join_split(
        materialize(join_split(pair_counts_df.dropna(), clue_counts_df, "clue")),
        entity_counts_df,
        "entity",
    )

    self_information = log(texts_df.count() / col("with_entity"))
    pmi = self_information + log(col("together") / col("with_clue"))
    # An entity that appears in every document has zero self-information, so its disclosure is 0.
    disclosure = coalesce(try_divide(pmi, self_information), lit(0.0))
    return joined_df.select(
        "entity", "clue", "together", disclosure.alias("disclosure")
    )


def _find_redaction_spans(
    text: Column, sensitive_clues: Column, policy: DisclosurePolicy
) -> Column:
    def build_ranked_span(
        match: Column, rank: Column, kind: Column, replacement: Column
    ) -> Column:
        span = {"kind": kind, "start": match["start"], "end": match["end"]}
        fields = [value.alias(name) for name, value in span.items()]
        return struct(
            match["start"].alias("start"),
            rank.alias("rank"),
            struct(*fields, replacement.alias("replacement")).alias("span"),
        )

    def build_identifier_span(match: Column) -> Column:
        return build_ranked_span(
            match, match["rank"], match["kind"], format_string("<%s>", match["kind"])
        )

    def build_term_span(match: Column) -> Column:
        term = lower(match["value"])
        generalised = policy.general_form(term)
        replacement = when(sorted_contains(sensitive_clues, generalised), REMOVED).when(
            sorted_contains(sensitive_clues, term), generalised
        )
        return build_ranked_span(match, lit(len(KINDS)), lit(TERM_KIND), replacement)

    terms = find_matches(when(sensitive_clues.isNotNull(), text).otherwise(""), TERM)
    spans = concat(
        transform(find_identifiers(text), build_identifier_span),
        F.filter(
            transform(terms, build_term_span),
            lambda x: x["span"]["replacement"].isNotNull(),
        ),
    )
    return sort_array(spans)["span"]


def _apply_redactions(text: Column, spans: Column) -> Column:
    def replace_spans(pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            preceding_text = paged_substring(pages, prev_end, span["start"])
            return when(
                span["start"] >= prev_end, concat(preceding_text, span["replacement"])
            )

        trailing_text = substr(text, array_max(max_ends) + 1)
        return concat_ws("", transform(spans, build_segment), trailing_text)

    running_max_ends = prefix_scan(
        spans["end"], lambda left, right: greatest(left, right)
    )
    redacted = let(
        split_into_pages(text),
        lambda pages: let(running_max_ends, lambda ends: replace_spans(pages, ends)),
    )
    return when(size(spans) == 0, text).otherwise(redacted)
