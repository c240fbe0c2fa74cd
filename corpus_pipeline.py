"""Five-stage pipeline from raw documents to a sequence-packing layout for training.

Each stage takes the SparkSession, the previous stage's output and the table directory. All stages
except the last preserve their input columns, regardless of column names. Every stage treats null
text as empty, processes long texts without truncation, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from habitline.llm.line_dedup import drop_repeated_lines
from habitline.llm.mixing import mix_documents
from habitline.llm.queries import (
    SOURCE_MIX,
    compute_packing_layout,
    read_corpus_table,
    fit_toxicity_model,
)
from habitline.llm.simhash import drop_near_duplicates
from habitline.llm.toxicity import drop_toxic
from habitline.sources.scratch import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop the rows it flags.

    Rows are scored on their text only, so ids may be null or duplicated.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines across documents and recompute ``n_chars`` if present.

    Each such line is kept in one document, and no rows are dropped. Duplicate rows count as one
    document, and rows with a null id keep all their lines.
    """
    deduplicated = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHashes connected by a Hamming distance of at most 2.

    Keeps the smallest id, as a single row if it is duplicated. All rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their id.

    A null source is treated as its own source, and ids may be null or duplicated.
    """
    return mix_documents(docs, SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences. Returns one row per chunk.

    Chunks of equal length are ordered by id, which may be null.
    """
    return compute_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
