"""Brute-force reference implementations of the models that share no code with the library."""

from __future__ import annotations

import numpy as np

from tests.helpers import read_input


def load_layers(input_dir: str, model_name: str) -> list[list[np.ndarray]]:
    rows = read_input(input_dir, "network_weights").to_pylist()
    return [
        [np.reshape(row["kernel"], row["shape"]), np.array(row["bias"])]
        for row in sorted(rows, key=lambda row: row["layer_no"])
        if row["model_name"] == model_name
    ]


def load_valid_images(input_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return IDs, pixels and labels, sorted by ID. Labels that are not digits become -1."""
    rows = sorted(
        (
            row["image_id"],
            row["pixels"],
            row["label"] if row["label"] in range(10) else -1,
        )
        for row in read_input(input_dir, "digit_images").to_pylist()
        if len(row["pixels"] or []) == 784
        and all(p in range(256) for p in row["pixels"])
    )
    return tuple(map(np.array, zip(*rows)))


def load_labeled_candidates(
    input_dir: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return IDs, features and labels, sorted by ID."""
    pdf = (
        read_input(input_dir, "pulsar_candidates")
        .to_pandas()
        .sort_values("candidate_id")
    )
    pdf = pdf[np.isfinite(pdf.iloc[:, 1:9]).all(axis=1) & pdf.target_class.isin([0, 1])]
    labels = pdf.target_class.values.astype(int)
    return pdf.candidate_id.values, pdf.iloc[:, 1:9].values, labels


def standardize(values: np.ndarray, train_values: np.ndarray) -> np.ndarray:
    is_constant = (train_values == train_values[0]).all(axis=0)
    return (values - train_values.mean(axis=0)) / np.where(
        is_constant, 1, train_values.std(axis=0)
    )


def convolve(images: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    batch_size, height, width, _ = images.shape
    kernel_height, kernel_width, _, num_filters = kernel.shape
    padded = np.pad(
        images, [(0, 0), (kernel_height // 2,) * 2, (kernel_width // 2,) * 2, (0, 0)]
    )
    feature_maps = np.zeros((batch_size, height, width, num_filters))
    for row, column in np.ndindex(height, width):
        patch = padded[:, row : row + kernel_height, column : column + kernel_width]
        feature_maps[:, row, column] = np.tensordot(patch, kernel, 3)
    return feature_maps


def cnn_features(layers: list, inputs: np.ndarray) -> np.ndarray:
    x = inputs.reshape(-1, 28, 28, 1)
    for layer_idx, (kernel, bias) in enumerate(layers[:3]):
        x = np.maximum(convolve(x, kernel) + bias, 0)
        if layer_idx < 2:
            batch_size, height, width, channels = x.shape
            x = x.reshape(batch_size, height // 2, 2, width // 2, 2, channels).max(
                axis=(2, 4)
            )
    return x.reshape(len(inputs), -1)


def logits(layers: list, inputs: np.ndarray) -> np.ndarray:
    if layers[0][0].ndim == 4:
        inputs = cnn_features(layers, inputs)
        layers = layers[3:]
    for kernel, bias in layers[:-1]:
        inputs = np.maximum(inputs @ kernel + bias, 0)
    return inputs @ layers[-1][0] + layers[-1][1]


def loss_and_accuracy(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    label_scores = scores[np.arange(len(labels)), labels]
    return np.mean(np.logaddexp.reduce(scores, axis=1) - label_scores), np.mean(
        label_scores == scores.max(axis=1)
    )


def dense_gradient(
    layers: list, inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the kernel and bias gradients of a three-layer network, in layer order."""
    (w1, b1), (w2, b2), (w3, b3) = layers
    h1 = np.maximum(inputs @ w1 + b1, 0)
    h2 = np.maximum(h1 @ w2 + b2, 0)
    scores = h2 @ w3 + b3
    probs = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
    d3 = (probs - np.eye(len(b3))[labels]) / len(labels)
    d2 = (d3 @ w3.T) * (h2 > 0)
    d1 = (d2 @ w2.T) * (h1 > 0)
    return [inputs.T @ d1, d1.sum(0), h1.T @ d2, d2.sum(0), h2.T @ d3, d3.sum(0)]


def adam_curve(
    layers: list, inputs: np.ndarray, labels: np.ndarray, steps: int
) -> np.ndarray:
    """Return loss and accuracy initially and after each full-batch Adam step. Mutates ``layers``."""
    tensors = [tensor for layer in layers for tensor in layer]
    first_moment = [0.0] * len(tensors)
    second_moment = [0.0] * len(tensors)
    curve = [loss_and_accuracy(logits(layers, inputs), labels)]
    for step in range(1, steps + 1):
        for i, gradient in enumerate(dense_gradient(layers, inputs, labels)):
            first_moment[i] = 0.9 * first_moment[i] + 0.1 * gradient
            second_moment[i] = 0.999 * second_moment[i] + 0.001 * gradient**2
            step_size = 0.01 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            tensors[i] -= step_size * first_moment[i] / (second_moment[i] ** 0.5 + 1e-8)
        curve.append(loss_and_accuracy(logits(layers, inputs), labels))
    return np.array(curve)


def fit_predict_boosting(
    features: np.ndarray, labels: np.ndarray, settings
) -> np.ndarray:
    """Fit gradient boosting with exact greedy splits and no leaf limit; return training predictions."""

    def soft_threshold(residuals: np.ndarray) -> float:
        return np.sign(residuals.sum()) * max(abs(residuals.sum()) - settings.l1, 0)

    def score(residuals: np.ndarray) -> float:
        return soft_threshold(residuals) ** 2 / (len(residuals) + settings.l2)

    def fit_tree(x: np.ndarray, residuals: np.ndarray, depth: int) -> np.ndarray:
        best_mask, best_score = None, score(residuals)
        for column in x.T if depth < settings.max_depth else ():
            for threshold in np.unique(column[~np.isnan(column)]):
                for left_mask in (column <= threshold, ~(column > threshold)):
                    split_score = score(residuals[left_mask]) + score(
                        residuals[~left_mask]
                    )
                    min_child_rows = min(left_mask.sum(), (~left_mask).sum())
                    if (
                        min_child_rows >= settings.min_leaf_rows
                        and split_score > best_score
                    ):
                        best_mask, best_score = left_mask, split_score
        leaf_values = np.full(
            len(x), soft_threshold(residuals) / (len(x) + settings.l2)
        )
        for mask in () if best_mask is None else (best_mask, ~best_mask):
            leaf_values[mask] = fit_tree(x[mask], residuals[mask], depth + 1)
        return leaf_values

    predictions = np.full(len(labels), labels.mean())
    for _ in range(settings.rounds):
        predictions += settings.learning_rate * fit_tree(
            features, labels - predictions, 0
        )
    return predictions


def find_leaf(tree: dict[int, dict], row: dict) -> dict:
    """Return the leaf that ``row`` reaches in a tree given as node rows keyed by ``node_no``."""
    node = tree[0]
    while node["feature"] is not None:
        value = row[node["feature"]]
        is_missing = value is None or not np.isfinite(value)
        goes_left = node["missing_left"] if is_missing else value <= node["threshold"]
        node = tree[node["left_child"] if goes_left else node["right_child"]]
    return node


def get_model_trees(nodes: list[dict], model_key: str) -> list[dict[int, dict]]:
    trees: dict[int, dict] = {}
    for node in nodes:
        if node["model_key"] == model_key:
            trees.setdefault(node["tree_no"], {})[node["node_no"]] = node
    return [trees[tree_no] for tree_no in sorted(trees)]
