"""Jobs that run the corpus operators on an input directory with production settings.

Jobs with large outputs return digests instead, which can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.llm.additive_model import AdditiveModel
from emberfit.llm.bpe import encode_texts
from emberfit.llm.chat import format_chats, summarize_chats
from emberfit.llm.clustering import ClusterSettings, cluster_embeddings
from emberfit.llm.corpus import read_input
from emberfit.llm.embedding_duplicates import find_embedding_duplicate_groups
from emberfit.llm.minhash import MinHashSettings
from emberfit.llm.mixing import Mixture, plan_mix
from emberfit.llm.near_duplicates import find_near_duplicate_groups
from emberfit.llm.neighbours import find_nearest_neighbours
from emberfit.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    pad_sequences,
    shuffle_sequences,
)
from emberfit.llm.periodic_runs import collapse_periodic_runs, summarize_runs
from emberfit.llm.quality import score_quality, train_quality_model
from emberfit.llm.run_search import RunSettings
from emberfit.llm.secret_scan import RULES, find_secrets
from emberfit.llm.token_files import read_token_files, write_token_files
from emberfit.llm.warc import read_warc, write_warc
from emberfit.operators.parallelism import repartition_small_input
from emberfit.sources.workspace import output_folder

DEFAULT_MIXTURE = Mixture(weights=(3, 1, 2), total_share=1.5, max_repeats=2)
MIN_QUALITY_SCORE = 0.3
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
END_OF_DOCUMENT_ID = 0
END_OF_PACKED_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on two-word shingles."""
    documents = read_input(spark, input_dir, "documents")
    return find_near_duplicate_groups(
        documents, settings=MinHashSettings(shingle_words=2)
    )


def encode_and_decode(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents = repartition_small_input(
        read_input(spark, input_dir, "documents"), "doc_id"
    )
    encoded = encode_texts(
        documents, "text", tokenizer_path, keep=["doc_id"], with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def search_neighbours(
    spark: SparkSession, input_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is a multiple of ``query_every``."""
    embeddings = read_input(spark, input_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % query_every == 0), k
    )


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return the records."""
    archive_dir = output_folder(spark, output_dir, "warc")
    write_warc(read_input(spark, input_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir, with_html=False)


def store_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write token ids to seekable files, then read them back and return a summary per document."""
    token_dir = output_folder(spark, output_dir, "tokens")
    documents = read_input(spark, input_dir, "documents")
    write_token_files(
        documents, token_dir, END_OF_DOCUMENT_ID, tokenizer_path=tokenizer_path
    )
    return read_token_files(spark, token_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def scan_for_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans.

    Also returns counts and a span digest, both limited to the kinds in ``RULES``.
    """

    def spans_sql(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    documents = repartition_small_input(
        read_input(spark, input_dir, "documents"), "doc_id"
    )
    return find_secrets(documents, keep=["doc_id"]).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in RULES
        ),
        f"sha2({spans_sql(f'filter(secrets, s -> s.kind IN {tuple(RULES)})')}, 256) AS base_sha256",
        f"{spans_sql('secrets')} AS spans",
    )


def group_similar_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity threshold of 0.95."""
    return find_embedding_duplicate_groups(read_input(spark, input_dir, "embeddings"))


def plan_source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_input(spark, input_dir, "documents"), DEFAULT_MIXTURE)


def classify_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    documents = read_input(spark, input_dir, "documents")
    model = train_quality_model_from_dir(documents, input_dir)
    return score_quality(
        repartition_small_input(documents, "doc_id"), model, keep=["doc_id"]
    ).select(
        "doc_id",
        F.expr(IS_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def format_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans used to compute the loss."""
    return format_chats(read_input(spark, input_dir, "conversations"))


def digest_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the conversations, then parse them back and summarize their turns and loss text."""
    return summarize_chats(format_conversations(spark, input_dir))


def report_periodic_runs(
    spark: SparkSession, input_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Report each document's periodic run count and strongest run, to detect repetitive text."""
    documents = repartition_small_input(
        read_input(spark, input_dir, "documents"), "doc_id"
    )
    return summarize_runs(documents, settings=settings)


def remove_loops(
    spark: SparkSession, input_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Collapse consecutive repeats of a passage to the first occurrence in each document."""
    documents = repartition_small_input(
        read_input(spark, input_dir, "documents"), "doc_id"
    )
    length_col = "n_chars" if "n_chars" in documents.columns else None
    return collapse_periodic_runs(documents, settings=settings, length=length_col)


def plan_packing(
    spark: SparkSession,
    input_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each document chunk's position in a training sequence and its token id checksum."""
    chunks = _pieces(spark, input_dir, capacity, tokenizer_path)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def pack_sequences(
    spark: SparkSession,
    input_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Pack the documents into shuffled training sequences, each with its token ids and chunks."""
    chunks = _pieces(spark, input_dir, capacity, tokenizer_path)
    packed = pack_pieces(chunks, capacity, seed=seed)
    return assemble_sequences(shuffle_sequences(packed, seed), capacity)


def pack_model_inputs(
    spark: SparkSession,
    input_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    seed: int = 0,
    pad_id: int = END_OF_PACKED_DOCUMENT_ID,
) -> DataFrame:
    """Return training sequences as padded arrays of token ids, positions and attention segments."""
    sequences = pack_sequences(spark, input_dir, capacity, tokenizer_path, seed)
    return pad_sequences(sequences, capacity, pad_id)


def assign_clusters(
    spark: SparkSession, input_dir: str, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Return each embedding's k-means cluster, with inertia metrics and a centroid digest."""
    embeddings = read_input(spark, input_dir, "embeddings")
    assignments, clusters = cluster_embeddings(embeddings, settings=settings)
    digest_expr = (
        "sha2(concat_ws(',', CAST(centroid AS array<string>)), 256) AS centroid_sha256"
    )
    cluster_stats = clusters.selectExpr(
        "cluster", "cluster_inertia", "inertia", digest_expr
    )
    joined = assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(*assignments.columns, *cluster_stats.columns[1:])


def train_quality_model_from_dir(documents: DataFrame, input_dir: str) -> AdditiveModel:
    """Train a quality model on the labels in ``input_dir``, holding out 20% for evaluation."""
    labels = read_input(documents.sparkSession, input_dir, "labels")
    return train_quality_model(documents, labels.where(f"NOT ({IS_HELD_OUT})"))


def _pieces(
    spark: SparkSession, input_dir: str, capacity: int, tokenizer_path: str | None
) -> DataFrame:
    documents = repartition_small_input(
        read_input(spark, input_dir, "documents"), "doc_id"
    )
    return chunk_documents(
        documents, capacity, END_OF_PACKED_DOCUMENT_ID, tokenizer_path=tokenizer_path
    )
