"""Report queries that run each corpus operator with its production settings.

The data directory contains the ``documents``, ``labels`` and ``pages`` tables. Reports return
digests instead of text so that runs can be compared. The SQL constant following a report is its
DuckDB equivalent.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from habitline.llm import exact_dedup, host_quality, mixing, packing, toxicity, warc
from habitline.llm.identifiers import KINDS
from habitline.llm.line_dedup import dedup_lines
from habitline.llm.sanitise import sanitise
from habitline.llm.simhash import find_near_duplicate_groups
from habitline.llm.substring_dedup import remove_repeated_passages
from habitline.llm.text import split_words
from habitline.llm.tokens import tokenize
from habitline.llm.warc_reader import read_warc
from habitline.sources.scratch import make_temporary_path
from habitline.sources.tables import get_table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
SOURCE_MIX = mixing.MixConfig(
    mixing.round_robin_weights([5, 2, 1]), budget=1.0, max_epochs=3.0
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit a three-grade model (harmless, toxic, severe) from the corpus's binary labels."""
    documents_df = read_corpus_table(spark, data_dir)
    grades_df = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return toxicity.fit_severity_model(documents_df, grades_df, split_top_grade=True)


def compute_packing_layout(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's sequence and offset, with its token ids replaced by their CRC-32."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks_df = packing.split_into_chunks(
        tokenize(documents_df, path, END_OF_DOCUMENT), SEQUENCE_TOKENS
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(checksummed_df, SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the rules."""
    base_rules = lit(list(host_quality.BASE_RULES))
    return host_quality.evaluate_document_quality(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        "host_rate",
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, nullif(source, '') AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([words[i:i + 7] FOR i IN range(1, len(words) - 6)]) AS passage
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) s(step)
    GROUP BY doc_id
), signals AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
), checked AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words
               OR 10 * n_symbols > n_words OR 100 * n_dup_lines > 30 * n_lines AS failed
    FROM signals
), hosts AS (
    SELECT host, count(*) AS n, avg(failed::INT) AS rate
    FROM checked WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(rate) AS mean, avg(1 / n) AS noise,
           CASE WHEN mean IN (0, 1) OR noise = 1 THEN 0
                ELSE (var_pop(rate) / (mean * (1 - mean)) - noise) / (1 - noise) END AS correlation,
           greatest(1 / greatest(correlation, 1 / 1001) - 1, 2) AS strength
    FROM hosts
), verdicts AS (
    SELECT host, (rate * n + mean * strength) / (n + strength) AS host_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND coalesce(host_rate <= 0.5, true) AS kept, host_rate
FROM checked LEFT JOIN verdicts USING (host)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return one row per chunk."""
    return compute_packing_layout(read_corpus_table(spark, data_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 2) and whether it is classified as toxic."""
    documents_df = read_corpus_table(spark, data_dir)
    return toxicity.grade_documents(documents_df, fit_toxicity_model(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the remaining text."""
    return dedup_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS holder FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < holder) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                           FILTER (holder IS NULL OR doc_id = holder), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of personal identifiers and of terms that disclose them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", items)

    return sanitise(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with the same text.

    Historical documents take precedence over new ones, so the upper half of the id range is indexed
    as the history. All documents are then looked up in the index, and unmatched documents are
    deduplicated against each other.
    """
    documents_df = read_corpus_table(spark, data_dir)
    min_id, max_id = documents_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    history_df = documents_df.filter(
        col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2
    )
    return exact_dedup.find_duplicates(
        documents_df, exact_dedup.build_index(history_df), history_df
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and its source's target."""
    copy_counts_df = mixing.compute_copy_counts(
        read_corpus_table(spark, data_dir), SOURCE_MIX
    )
    return copy_counts_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeated passages and a digest of the rest."""
    remaining_words = concat_ws(" ", split_words(col("text")))
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    )
), judged AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, position) > 1
                  AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING)
                  AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files (temporary by default), read them back and list the captures."""
    archive_dir = archive_dir or make_temporary_path(spark)
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.list_captures(read_warc(spark, archive_dir))
