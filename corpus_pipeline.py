"""Pipeline that converts raw documents into token ids for a training data mixture.

Each stage takes a Spark session, the previous stage's output, and the input directory. Its result
is materialized as Parquet in the shared directory, so executor loss only requires recomputing part
of one stage. All stages except the last preserve their input columns.

Every stage handles empty input, nulls in any column, and texts of any length. The first four stages
pass extra columns through unchanged, even if their names collide with the operators' internal
columns. The last stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.llm.bpe import encode_texts
from emberfit.llm.corpus import read_input
from emberfit.llm.jobs import (
    MIN_QUALITY_SCORE,
    DEFAULT_MIXTURE,
    train_quality_model_from_dir,
)
from emberfit.llm.mixing import mix_sources
from emberfit.llm.near_duplicates import drop_near_duplicates
from emberfit.llm.quality import drop_low_quality
from emberfit.llm.secret_scan import redact_secrets
from emberfit.operators.parallelism import repartition_small_input
from emberfit.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-scoring documents.

    Null text is scored as empty text, and duplicate rows get the same score. If no documents are
    labelled, all rows are kept.
    """
    return drop_low_quality(
        repartition_small_input(docs, "doc_id"),
        train_quality_model_from_dir(docs, sf_dir),
        MIN_QUALITY_SCORE,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per group.

    Documents with no words are kept. Rows with a null id are dropped, and repeated ids are
    deduplicated.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for the affected rows.

    All rows are kept, including duplicates. Rows without secrets are unchanged.
    """
    return redact_secrets(docs, length="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Upsampled copies keep their id, and a null source is treated as its own source. Input rows with
    a null id are dropped, and duplicate ids count once.
    """
    return mix_sources(docs, DEFAULT_MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its document id, source, token ``ids`` and token count.

    ``decodes_to_text`` flags whether the ids round-trip to the original text. Null text produces
    an empty id list.
    """
    encoded = encode_texts(docs, keep=["doc_id", "source", "text"], with_decoded=True)
    return encoded.select(
        "doc_id",
        "source",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("near_deduplication", deduplicate),
    ("secret_redaction", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
