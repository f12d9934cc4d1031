"""Streaming jobs for scaling, scoring, monitoring and training on candidates and images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.functions.scores import argmax_class
from emberfit.models.network import Network, load_model, model_table, save_model
from emberfit.models.scoring import score_network
from emberfit.models.training import MiniBatchSettings, TrainingState, learn_once
from emberfit.operators.columns import filter_equals
from emberfit.operators.metrics import accuracy
from emberfit.operators.sampling import bernoulli_split
from emberfit.operators.scaling import scaler_statistics
from emberfit.plans import networks
from emberfit.plans.digit_training import classify_with_saved_model, random_image_shards
from emberfit.plans.pulsars import candidate_scores
from emberfit.sources import candidates, images
from emberfit.sources.schemas import CANDIDATE_FEATURES, CANDIDATES, IMAGES
from emberfit.sources.tables import stream_table
from emberfit.sources.workspace import output_folder
from emberfit.streaming.runner import (
    append_rows,
    for_each_batch,
    upsert_streaming_aggregate,
)

# Training is single-pass, so the shards' models are averaged several times per micro-batch.
STREAM_TRAINING = MiniBatchSettings(epochs=1, learning_rate=0.01, syncs_per_epoch=4)


def stream_candidate_scaler(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running feature means and scales over valid, labeled candidates in ``scaler``."""
    stream = stream_table(spark, input_dir, CANDIDATES, files_per_batch)
    labeled_df = stream.where(f"{candidates.IS_VALID} AND {candidates.IS_LABELED}")
    stats_df = scaler_statistics(labeled_df, CANDIDATE_FEATURES).selectExpr(
        f"array{CANDIDATE_FEATURES}[position] AS feature",
        "value_count AS row_count",
        "mean AS feature_mean",
        "scale AS feature_scale",
    )
    folder = output_folder(spark, output_dir, "streamed-scaler")
    return upsert_streaming_aggregate(stats_df, folder, "scaler", ["feature"])


def stream_score_candidates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming candidates with the stored network and append the results to ``scores``.

    The first call fits the scaler and saves it with the network as ``model``, so later batches
    are scored consistently. Invalid candidates get null scores.
    """
    folder = output_folder(spark, output_dir, "streamed-scores")
    model_store = model_table(spark, f"{folder}/model")
    if not model_store.exists():
        save_model(model_store, networks.stored_pulsar_mlp(spark, input_dir))
    network, _ = load_model(model_store)
    stream = stream_table(spark, input_dir, CANDIDATES, files_per_batch)
    return append_rows(candidate_scores(stream, network), folder, "scores")


def stream_classify_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Classify incoming images with the stored dense network.

    Results are appended to ``images/usable=true``. Malformed images are quarantined in
    ``images/usable=false`` with their pixels and ``status``, in the same commit.
    """
    stream = stream_table(spark, input_dir, IMAGES, files_per_batch).selectExpr(
        "*", f"{images.IS_USABLE} AS usable"
    )
    masked_df = stream.withColumn("sound_pixels", F.expr("if(usable, pixels, NULL)"))
    results_df = (
        score_network(
            masked_df, networks.stored_digit_mlp(spark, input_dir), "sound_pixels"
        )
        .withColumn("predicted_class", argmax_class("logits"))
        .selectExpr(
            "image_id",
            "predicted_class",
            "array_max(logits) AS best_logit",
            f"if(usable, NULL, {images.IMAGE_STATUS}) AS status",
            "if(usable, NULL, pixels) AS pixels",
            "usable",
        )
    )
    folder = output_folder(spark, output_dir, "streamed-images")
    stored_df = append_rows(results_df, folder, "images", "usable")
    return stored_df.where("usable").select("image_id", "predicted_class", "best_logit")


def stream_image_accuracy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the stored dense network's running accuracy and loss per digit in ``accuracy``."""
    labeled_df = _read_labeled_stream(spark, input_dir, files_per_batch)
    scored_df = score_network(
        labeled_df, networks.stored_digit_mlp(spark, input_dir), "pixels"
    )
    folder = output_folder(spark, output_dir, "streamed-accuracy")
    return upsert_streaming_aggregate(
        accuracy(scored_df, by=["label"]), folder, "accuracy", ["label"]
    )


def stream_train_digits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: MiniBatchSettings = STREAM_TRAINING,
) -> DataFrame:
    """Train the dense network in one pass over incoming images, then classify all labeled images.

    About a fifth of the images are held out. Version n + 1 of ``model`` stores the weights and
    optimizer state after batch n, so a replayed batch starts from the same state as its first
    attempt. A long batch, such as a backlog, also saves progress to ``checkpoints`` and resumes
    from there.
    """
    folder = output_folder(spark, output_dir, "streamed-training")
    model_store = model_table(spark, f"{folder}/model")
    if not model_store.exists():
        initial_network = Network.random(
            networks.DIGIT_MLP, networks.PIXEL_RESCALER, settings.seed
        )
        TrainingState.start(initial_network).save(model_store, version=0)
    split_col = bernoulli_split(
        "image_id", networks.DIGIT_MLP_TEST_FRACTION, settings.seed
    )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not model_store.has_version(batch_id + 1):
            state, _ = TrainingState.load(model_store, before=batch_id + 1)
            with random_image_shards(batch_df, batch_df.count(), settings) as shards:
                state = learn_once(
                    shards, state, settings, f"{folder}/checkpoints/{batch_id}"
                )
                state.save(model_store, batch_id + 1, **shards.description)

    stream = _read_labeled_stream(spark, input_dir, files_per_batch).withColumn(
        "split", split_col
    )
    for_each_batch(filter_equals(stream, "split", "train"), folder, train_on_batch)
    labeled_df = images.read_labeled_images(spark, input_dir).withColumn(
        "split", split_col
    )
    return classify_with_saved_model(labeled_df, model_store.path)


def _read_labeled_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None
) -> DataFrame:
    stream = stream_table(spark, input_dir, IMAGES, files_per_batch)
    return stream.where(f"{images.IS_LABELLED} AND {images.IS_USABLE}")
