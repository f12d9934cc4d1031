import math

import numpy as np
import pyarrow.csv
import pytest

from emberfit.models.network import load_model, model_table
from emberfit.plans import loading_sql, pulsars, pulsars_sql
from emberfit.sources.schemas import CANDIDATE_FEATURES
from emberfit.sources.versioned import read_output
from tests import brute_force
from tests.helpers import assert_same_rows, run_duckdb_query, read_input, write_input


def test_scores_match_sql(spark, odd_dir):
    scores_df = pulsars.score_candidates(spark, odd_dir)
    assert_same_rows(scores_df, run_duckdb_query(odd_dir, pulsars_sql.CANDIDATE_SCORES))


def test_threshold_curve_matches_sql_for_table_and_csv_sources(
    spark, odd_dir, tmp_path
):
    expected = run_duckdb_query(odd_dir, pulsars_sql.THRESHOLD_CURVE)
    assert_same_rows(pulsars.pulsar_threshold_curve(spark, odd_dir), expected)
    path = tmp_path / "pulsar_candidates.csv"
    pyarrow.csv.write_csv(read_input(odd_dir, "pulsar_candidates"), path)
    assert ",nan," in path.read_text() and "inf," in path.read_text()
    write_input(tmp_path, "network_weights", read_input(odd_dir, "network_weights"))
    pulsars.pulsar_threshold_curve(spark, str(tmp_path), f"{tmp_path}/output")
    assert_same_rows(read_output(spark, f"{tmp_path}/output/curve"), expected)


def test_both_splits_are_standardized_with_training_statistics(spark, odd_dir):
    ids, features, labels = brute_force.load_labeled_candidates(odd_dir)
    result = (
        pulsars.prepare_candidates(spark, odd_dir)
        .toPandas()
        .sort_values("candidate_id")
    )
    assert (result.candidate_id.tolist(), result.target_class.tolist()) == (
        list(ids),
        list(labels),
    )
    assert (result.split == "test").sum() == math.ceil(len(ids) * 3 / 10)
    expected = brute_force.standardize(features, features[result.split == "train"])
    np.testing.assert_allclose(result[list(CANDIDATE_FEATURES)], expected, atol=1e-12)


def test_sampled_batches_keep_features_and_labels_aligned(spark, odd_dir):
    ids, features, labels = brute_force.load_labeled_candidates(odd_dir)
    samples = pulsars.sample_epoch_batches(spark, odd_dir).toPandas()
    indices = np.searchsorted(ids, samples.candidate_id)
    assert len(samples) == len(ids) // 50 * 50
    assert np.array_equal(np.stack(samples.features), features[indices])
    assert np.array_equal(samples.label, labels[indices])


def test_adam_step_matches_reference_backpropagation(spark, odd_dir):
    _, features, labels = brute_force.load_labeled_candidates(odd_dir)
    layers = brute_force.load_layers(odd_dir, "pulsar_mlp")
    inputs = brute_force.standardize(features, features)
    gradients = brute_force.dense_gradient(layers, inputs, labels)
    brute_force.adam_curve(layers, inputs, labels, steps=1)

    result = pulsars.pulsar_adam_step(spark, odd_dir).toPandas()
    result = result.sort_values(
        ["layer_no", "tensor", "value_no"], ascending=[True, False, True]
    )
    new_tensors = [tensor for layer in layers for tensor in layer]
    assert result.value_no.tolist() == [
        i for tensor in new_tensors for i in range(tensor.size)
    ]
    np.testing.assert_allclose(
        result.gradient, np.concatenate(gradients, axis=None), atol=1e-13
    )
    np.testing.assert_allclose(
        result.new_value, np.concatenate(new_tensors, axis=None), atol=1e-10
    )


def test_resumed_training_curve_matches_uninterrupted_run(spark, odd_dir):
    _, features, labels = brute_force.load_labeled_candidates(odd_dir)
    layers = brute_force.load_layers(odd_dir, "pulsar_mlp")
    expected = brute_force.adam_curve(
        layers, brute_force.standardize(features, features), labels, 30
    )
    curve = (
        pulsars.resume_network_training(spark, odd_dir)
        .toPandas()
        .sort_values("step_no")
    )
    assert curve.step_no.tolist() == list(range(31))
    np.testing.assert_allclose(curve[["mean_loss", "accuracy"]], expected, atol=1e-9)


def test_trained_classifier_is_accurate_and_saved_with_scaler(
    spark, small_dir, tmp_path
):
    ids, features, _ = brute_force.load_labeled_candidates(small_dir)
    result = pulsars.pulsar_predictions(spark, small_dir, str(tmp_path)).toPandas()
    result = result.set_index("candidate_id")
    test_rows = result[result.split == "test"]
    assert sorted(result.index[result.split != "new"]) == list(ids)
    assert result.predicted_class.tolist() == (result.pulsar_probability > 0.5).tolist()

    history = sorted(read_output(spark, f"{tmp_path}/history").collect())
    num_test = math.ceil(len(ids) * 3 / 10)
    assert [row[:3] for row in history] == [
        (epoch, len(ids) - num_test, num_test) for epoch in range(30)
    ]
    accuracy = (test_rows.predicted_class == test_rows.target_class).mean()
    assert accuracy >= 0.94
    assert history[-1].test_accuracy == pytest.approx(accuracy)

    network, _ = load_model(model_table(spark, f"{tmp_path}/model"))
    train_features = features[result.split[ids] == "train"]
    np.testing.assert_allclose(network.scaler.mean, train_features.mean(axis=0))

    scores = pulsars.score_candidates(spark, small_dir, f"{tmp_path}/model").toPandas()
    scores = scores.set_index("candidate_id").loc[result.index]
    probability = 0.5 + 0.5 * np.tanh((scores.logit_1 - scores.logit_0) / 2)
    np.testing.assert_allclose(probability, result.pulsar_probability, atol=1e-12)


def test_delivered_files_are_classified_using_only_saved_model(
    spark, small_dir, tmp_path
):
    result_df = pulsars.classify_delivered_candidates(
        spark, small_dir, f"{tmp_path}/first"
    )
    expected_lines = run_duckdb_query(
        small_dir, loading_sql.CANDIDATE_LINES
    ).drop_columns("features")
    assert_same_rows(result_df.select(*expected_lines.column_names), expected_lines)
    labeled_predictions = result_df.dropna().toPandas()
    assert (
        labeled_predictions.predicted_class == labeled_predictions.label
    ).mean() >= 0.93
    _, extras = load_model(model_table(spark, f"{tmp_path}/first/model"))
    assert extras["shards"].tolist() == [4]

    csv_lines = read_input(small_dir, "csv_lines").sort_by("line_no").to_pandas()
    for name, file_lines in csv_lines.groupby("file_name"):
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_text("\n".join(file_lines.line_text) + "\n")
    rescored_df = pulsars.classify_delivered_candidates(
        spark, f"{tmp_path}/files", model_path=f"{tmp_path}/first/model"
    )
    assert_same_rows(rescored_df, result_df, tolerance=0)
