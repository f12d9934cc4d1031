"""Telling pulsars from noise with a dense network over eight features of a radio signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.functions.scores import argmax_class, softmax_share
from emberfit.functions.sql import evaluate_once
from emberfit.models import training
from emberfit.models.network import (
    Network,
    load_model,
    model_table,
    save_model,
    weights_to_dataframe,
)
from emberfit.models.scoring import score_network
from emberfit.models.sharding import Shards
from emberfit.models.training import MiniBatchSettings, TrainingState
from emberfit.operators.columns import assemble_features, filter_equals
from emberfit.operators.metrics import threshold_curve
from emberfit.operators.parallelism import repartition_small_input
from emberfit.operators.sampling import sample_epoch, split_labeled, train_test_split
from emberfit.operators.scaling import apply_scaler, fit_scaler
from emberfit.plans.loading import read_candidate_files
from emberfit.plans.networks import (
    PULSAR_MLP,
    PULSAR_TEST_FRACTION,
    PULSAR_TRAINING,
    stored_pulsar_mlp,
)
from emberfit.sources.candidates import (
    IS_LABELED,
    read_labeled_candidates,
    read_valid_candidates,
)
from emberfit.sources.schemas import CANDIDATE_FEATURES, CANDIDATE_LABEL
from emberfit.sources.versioned import write_output
from emberfit.sources.workspace import output_folder

ID = "candidate_id"
WIDTH = len(CANDIDATE_FEATURES)


def prepare_candidates(spark: SparkSession, input_dir: str, seed: int = 0) -> DataFrame:
    """Split labeled candidates 70/30 and standardize both splits with training set statistics."""
    df = train_test_split(
        read_labeled_candidates(spark, input_dir), ID, PULSAR_TEST_FRACTION, seed
    )
    scaler = fit_scaler(filter_equals(df, "split", "train"), CANDIDATE_FEATURES)
    scaled = apply_scaler(df, scaler, CANDIDATE_FEATURES)
    return scaled.selectExpr(ID, "split", *CANDIDATE_FEATURES, CANDIDATE_LABEL)


def sample_epoch_batches(
    spark: SparkSession, input_dir: str, batch_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample one epoch of independent random mini-batches from the labeled candidates."""
    return sample_epoch(
        _read_labeled_examples(spark, input_dir), ID, batch_size, seed
    ).selectExpr("batch_no", "slot", ID, "features", f"{CANDIDATE_LABEL} AS label")


def train_pulsar_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: MiniBatchSettings = PULSAR_TRAINING,
) -> DataFrame:
    """Run the tabular pipeline: split, standardize, train, and report accuracy per epoch.

    ``input_dir`` may also be a single CSV file. Writes ``model`` (including its scaler) and
    ``history``. An interrupted job resumes from ``checkpoints`` when rerun with the same
    ``output_dir``.
    """
    folder = output_folder(spark, output_dir, "pulsar-classifier")
    _, history = _train(spark, input_dir, folder, settings)
    return history


def pulsar_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: MiniBatchSettings = PULSAR_TRAINING,
) -> DataFrame:
    """Train the classifier, then classify every valid candidate with the saved model."""
    folder = output_folder(spark, output_dir, "pulsar-classifier")
    candidates, _ = _train(spark, input_dir, folder, settings)
    return _classify(candidates, f"{folder}/model")


def classify_delivered_candidates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Classify the valid rows of delivered candidate files and write them to ``predictions``.

    If ``model_path`` is given, the network and its scaler are loaded from it without any training
    or fitting, and ``input_dir`` only needs to contain the delivered files. Otherwise,
    ``train_pulsar_classifier`` runs first.
    """
    folder = output_folder(spark, output_dir, "delivered-candidates")
    if model_path is None:
        train_pulsar_classifier(spark, input_dir, folder)
    predictions = _classify(
        read_candidate_files(spark, input_dir), model_path or f"{folder}/model"
    )
    return write_output(predictions, f"{folder}/predictions")


def score_candidates(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return both logits and the predicted class for every valid candidate.

    The network is loaded from ``model_path`` if given, otherwise from ``network_weights``.
    """
    network = _load_network(spark, input_dir, model_path)
    return candidate_scores(read_valid_candidates(spark, input_dir), network)


def pulsar_threshold_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write the true and false positive counts at every decision threshold to ``curve``.

    Labeled candidates are ranked by logit margin (pulsar minus noise), using the same network as
    ``score_candidates``. See ``operators.metrics.threshold_curve`` for the output columns.
    """
    network = _load_network(spark, input_dir, model_path)
    scored = score_network(
        _read_labeled_examples(spark, input_dir), network, "features"
    )
    margins = scored.selectExpr(
        CANDIDATE_LABEL, evaluate_once(score="logits[1] - logits[0]")
    )
    renames = {metric: f"pulsar_{metric}" for metric in ("precision", "recall")}
    curve = threshold_curve(margins, "score", CANDIDATE_LABEL).withColumnsRenamed(
        renames
    )
    return write_output(
        curve, f"{output_folder(spark, output_dir, 'pulsar-thresholds')}/curve"
    )


def pulsar_adam_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a first Adam step on all labeled candidates; return the gradients and updated weights."""
    network = stored_pulsar_mlp(spark, input_dir)
    lr = PULSAR_TRAINING.learning_rate
    with _build_labeled_shards(spark, input_dir) as shards:
        state, step_result = training.train_step(
            shards, TrainingState.start(network), lr
        )
    return weights_to_dataframe(
        spark,
        PULSAR_MLP,
        gradient=step_result.gradient,
        new_value=state.network.weights,
    )


def resume_network_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    steps: int = 30,
    stop_after: int = 15,
) -> DataFrame:
    """Train the stored network synchronously in two runs and return the full learning curve.

    The second run restores its state solely from ``checkpoints``. A later call with the same
    ``output_dir`` also resumes where training stopped, or restarts from scratch if the candidates
    or the stored weights have changed.
    """
    checkpoint_dir = (
        f"{output_folder(spark, output_dir, 'pulsar-checkpoints')}/checkpoints"
    )
    network = stored_pulsar_mlp(spark, input_dir)
    lr = PULSAR_TRAINING.learning_rate
    with _build_labeled_shards(spark, input_dir) as shards:
        checkpoints = training.full_batch_checkpoints(
            shards, network, lr, checkpoint_dir
        )
        if not checkpoints.exists():
            training.train_full_batch(
                shards, network, min(stop_after, steps), lr, checkpoints
            )
        _, curve = training.train_full_batch(shards, network, steps, lr, checkpoints)
    return curve


def candidate_scores(candidates: DataFrame, network: Network) -> DataFrame:
    """Return ``(candidate_id, logit_0, logit_1, predicted_class)``; invalid rows score as null."""
    scored = score_network(
        assemble_features(candidates, CANDIDATE_FEATURES), network, "features"
    )
    return scored.withColumn("predicted_class", argmax_class("logits")).selectExpr(
        ID, "logits[0] AS logit_0", "logits[1] AS logit_1", "predicted_class"
    )


def _train(
    spark: SparkSession, input_dir: str, folder: str, settings: MiniBatchSettings
) -> tuple[DataFrame, DataFrame]:
    """Train and save the model. Return the valid candidates (with ``split``) and the history."""
    valid = assemble_features(
        read_valid_candidates(spark, input_dir), CANDIDATE_FEATURES
    )
    candidates, num_labeled = split_labeled(
        valid, ID, IS_LABELED, PULSAR_TEST_FRACTION, settings.seed
    )
    scaler = fit_scaler(filter_equals(candidates, "split", "train"), "features", WIDTH)
    initial_network = Network.random(PULSAR_MLP, scaler, settings.seed)
    examples = candidates.where(IS_LABELED)
    checkpoint_dir = f"{folder}/checkpoints"
    with Shards.at_random(
        examples, "features", CANDIDATE_LABEL, WIDTH, ID, num_labeled, settings.shards
    ) as shards:
        network, history = training.train_mini_batch(
            shards, initial_network, settings, checkpoint_dir
        )
    save_model(model_table(spark, f"{folder}/model"), network, shards.description)
    return candidates, write_output(history.coalesce(1), f"{folder}/history")


def _load_network(
    spark: SparkSession, input_dir: str, model_path: str | None
) -> Network:
    if model_path:
        return load_model(model_table(spark, model_path))[0]
    return stored_pulsar_mlp(spark, input_dir)


def _classify(candidates: DataFrame, model_path: str) -> DataFrame:
    network, _ = load_model(model_table(candidates.sparkSession, model_path))
    return (
        score_network(candidates, network, "features")
        .withColumn("pulsar_probability", softmax_share("logits", 1))
        .withColumn("predicted_class", F.expr("int(pulsar_probability > 0.5)"))
        .drop("features", "logits")
    )


def _read_labeled_examples(spark: SparkSession, input_dir: str) -> DataFrame:
    return assemble_features(
        read_labeled_candidates(spark, input_dir), CANDIDATE_FEATURES
    )


def _build_labeled_shards(spark: SparkSession, input_dir: str) -> Shards:
    examples = repartition_small_input(_read_labeled_examples(spark, input_dir), ID)
    return Shards(examples, "features", CANDIDATE_LABEL, WIDTH)
