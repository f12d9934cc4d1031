"""Document quality classifier: an additive model that uses only text features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted
from emberfit.llm.additive_model import (
    AdditiveModel,
    AdditiveSettings,
    fit_additive_model,
)
from emberfit.llm.batches import to_list_array, map_slices, with_computed_columns
from emberfit.llm.corpus import select_keyed_texts, join_lookup
from emberfit.llm.text_features import FEATURES, extract_text_features
from emberfit.operators.parallelism import repartition_small_input
from emberfit.sources.workspace import materialize


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_training_rows: int = 50_000,
    settings: AdditiveSettings = AdditiveSettings(),
    seed: int = 0,
) -> AdditiveModel:
    """Fit the model on at most ``max_training_rows`` labelled documents, sampled by ID hash.

    Features are extracted on the executors, and only the sample's features (120 bytes per row) are
    collected to the driver. Labels other than 0 and 1 are ignored, as are documents with
    conflicting labels. Documents are deduplicated by ID, keeping the text that sorts first. With
    no labels, every text scores 0.5.
    """
    texts_df = select_keyed_texts(documents, doc_id, text=text)
    labels_df = labels.select(
        F.col(quoted(doc_id)).cast("bigint").alias("id"),
        F.col(quoted(label)).alias("label"),
    )
    mean_labels_df = (
        labels_df.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    valid_df = mean_labels_df.where("label IN (0, 1)").join(
        texts_df.select("id"), "id", "left_semi"
    )
    sampled_df = valid_df.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(
        max_training_rows
    )

    def featurize(texts):
        return (
            to_list_array(
                extract_text_features(texts).ravel(),
                np.arange(len(texts) + 1) * len(FEATURES),
            ),
        )

    train_df = join_lookup(
        repartition_small_input(texts_df, "id"),
        materialize(sampled_df, "training-labels"),
        "id",
    )
    features_df = with_computed_columns(
        train_df, "text", lambda: featurize, "x array<double>", ["id", "label"]
    )
    table = features_df.toArrow().sort_by("id")
    features = np.asarray(table["x"].combine_chunks().flatten()).reshape(
        -1, len(FEATURES)
    )
    return fit_additive_model(features, table["label"].to_numpy(), settings)


def score_quality(
    df: DataFrame,
    model: AdditiveModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``score``, the probability of label 1.

    Null text is scored as empty, and texts are never truncated. Each input row, including
    duplicates, produces one output row, so empty input produces empty output. Any existing
    ``score`` column is overwritten.
    """

    def score_texts(texts):
        return (model.probabilities(extract_text_features(texts)),)

    return with_computed_columns(df, text, lambda: score_texts, "score double", keep)


def drop_low_quality(
    df: DataFrame, model: AdditiveModel, min_score: float, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged.

    Texts are scored as in ``score_quality``. Empty input produces empty output.
    """

    def filter_batch(batch):
        return batch.filter(
            model.probabilities(extract_text_features(batch[text])) >= min_score
        )

    return map_slices(df, filter_batch)
