"""Forward and backward passes of a ReLU classifier on a small batch of rows within a task.

Images are height x width x channels. Every layer adds a bias, and all but the last apply ReLU.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from emberfit.models.spectra import SpectralConvolution

# Maps a layer's output gradient to its kernel gradient and, if needed, its input gradient.
Backward = Callable[[np.ndarray, bool], tuple[np.ndarray, np.ndarray | None]]


@dataclass(frozen=True)
class Layer:
    """A dense layer ``(inputs, outputs)`` or a convolution ``(rows, columns, channels, filters)``.

    Convolutions use an unflipped, odd-sized kernel (cross-correlation) with "same" zero padding.
    If ``pooled`` is set, 2 x 2 max pooling with stride 2 follows.
    """

    shape: tuple[int, ...]
    pooled: bool = False

    @property
    def is_convolution(self) -> bool:
        return len(self.shape) == 4


@dataclass(frozen=True)
class Architecture:
    """The layers of a network. Weights are a flat vector of each layer's kernel, then its bias."""

    input_shape: tuple[int, ...]
    layers: tuple[Layer, ...]

    def __post_init__(self):
        self.output_shape()

    @classmethod
    def dense(cls, *widths: int) -> Architecture:
        return cls(widths[:1], tuple(Layer(shape) for shape in pairwise(widths)))

    @property
    def input_width(self) -> int:
        return math.prod(self.input_shape)

    @property
    def weight_count(self) -> int:
        return sum(math.prod(layer.shape) + layer.shape[-1] for layer in self.layers)

    @property
    def chunk_rows(self) -> int:
        """Number of rows per chunk, smaller for convolutions because their feature maps are large.

        Both sizes are multiples of BLAS tile sizes, so that no row falls into an edge tile that
        rounds differently.
        """
        return 24 if self.layers[0].is_convolution else 384

    def output_shape(self, depth: int | None = None) -> tuple[int, ...]:
        """Return a row's shape after the first ``depth`` layers, raising on a shape mismatch."""
        shape = self.input_shape
        for layer in self.layers[:depth]:
            if layer.is_convolution:
                is_compatible = (
                    shape[2:] == layer.shape[2:3]
                    and layer.shape[0] * layer.shape[1] % 2 == 1
                )
                spatial_dims = tuple(
                    dim // 2 if layer.pooled else dim for dim in shape[:2]
                )
            else:
                is_compatible = (
                    layer.shape[:-1] == (math.prod(shape),) and not layer.pooled
                )
                spatial_dims = ()
            if not is_compatible:
                raise ValueError(f"{layer} does not fit an input of shape {shape}")
            shape = (*spatial_dims, layer.shape[-1])
        return shape

    def tensors(self, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's kernel and bias as views of the weight vector."""
        views, start = [], 0
        for layer in self.layers:
            bias_start = start + math.prod(layer.shape)
            end = bias_start + layer.shape[-1]
            views.append(
                (
                    weights[start:bias_start].reshape(layer.shape),
                    weights[bias_start:end],
                )
            )
            start = end
        return views

    def random_weights(self, seed: int) -> np.ndarray:
        """Initialize kernels with Glorot uniform (Glorot and Bengio, 2010) and biases with zero."""
        weights = np.zeros(self.weight_count)
        rng = np.random.default_rng(seed)
        for kernel, _ in self.tensors(weights):
            limit = math.sqrt(
                6 / (math.prod(kernel.shape[:-2]) * sum(kernel.shape[-2:]))
            )
            kernel[...] = rng.uniform(-limit, limit, kernel.shape)
        return weights


def forward(
    architecture: Architecture,
    weights: np.ndarray,
    features: np.ndarray,
    depth: int | None = None,
    trace: list | None = None,
) -> np.ndarray:
    """Return the output of the first ``depth`` layers, or the logits by default.

    If given, ``trace`` collects each layer's input and, for a convolution, its ``Backward``.
    """
    activations = features.reshape(-1, *architecture.input_shape)
    layer_params = zip(architecture.layers[:depth], architecture.tensors(weights))
    for layer_no, (layer, (kernel, bias)) in enumerate(layer_params, 1):
        if not layer.is_convolution:
            linear = activations.reshape(len(features), -1) @ kernel
            backward = None
        elif layer_no == 1 and layer.pooled and _has_small_patches(layer.shape):
            linear, backward = _pooled_convolution_layer(
                activations, kernel, is_traced=trace is not None
            )
        else:
            linear, backward = _convolution_layer(activations, kernel, layer.pooled)
        if trace is not None:
            trace.append((activations, backward))
        # Max pooling commutes with bias and ReLU, so pooling first cuts their work to a quarter.
        activations = linear + bias
        if layer_no < len(architecture.layers):
            np.maximum(activations, 0, out=activations)
    return activations


def loss_gradient(
    architecture: Architecture,
    weights: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    fast_math: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the batch's summed cross-entropy loss, and the logits.

    With ``fast_math``, convolution gradients use faster algorithms that round differently.
    The forward pass, which determines tie-breaking, is unaffected.
    """
    trace: list = []
    logits = forward(architecture, weights, features, trace=trace)
    output_grad = np.exp(_log_softmax(logits))
    output_grad[np.arange(len(labels)), labels] -= 1
    gradient = np.empty_like(weights)
    params_and_grads = zip(
        architecture.tensors(weights), architecture.tensors(gradient)
    )
    for (kernel, _), (kernel_grad, bias_grad) in reversed(list(params_and_grads)):
        inputs, backward = trace.pop()
        bias_grad[:] = output_grad.reshape(-1, len(bias_grad)).sum(axis=0)
        if backward:
            kernel_grad[:], output_grad = backward(output_grad, fast_math)
        else:
            np.matmul(inputs.reshape(len(features), -1).T, output_grad, out=kernel_grad)
            output_grad = (
                (output_grad @ kernel.T).reshape(inputs.shape) if trace else None
            )
        if trace:
            output_grad *= inputs > 0
    return gradient, logits


def loss_and_hits(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the summed cross-entropy, correct prediction count (including ties) and row count."""
    label_indices = np.arange(len(labels)), labels
    is_correct = (logits[label_indices] >= logits.max(axis=1)) & np.isfinite(
        logits
    ).all(axis=1)
    return np.array(
        [-_log_softmax(logits)[label_indices].sum(), is_correct.sum(), len(labels)],
        np.float64,
    )


def convolve(images: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Convolve images with "same" padding, using one matrix multiplication per image."""
    kernel_h, kernel_w, channels, filters = kernel.shape
    batch_size, height, width, _ = images.shape
    if _has_small_patches(kernel.shape):
        feature_maps = _extract_patches(images, kernel_h, kernel_w) @ kernel.reshape(
            -1, filters
        )
        return feature_maps.reshape(batch_size, height, width, filters)
    # Full patches with many channels are expensive to copy. Multiply single-row patches by every
    # kernel row instead, and accumulate the shifted results while they are still in the CPU cache.
    kernel_rows = np.hstack(kernel.reshape(kernel_h, -1, filters))
    feature_maps = np.zeros(
        (batch_size, height + kernel_h - 1, width, filters), images.dtype
    )
    for windows, image_maps in zip(_sliding_windows(images, 1, kernel_w), feature_maps):
        row_products = windows.reshape(height * width, -1) @ kernel_rows
        row_products = row_products.reshape(height, width, kernel_h, filters)
        for row in range(kernel_h):
            image_maps[row : row + height] += row_products[:, :, kernel_h - 1 - row]
    return feature_maps[:, kernel_h // 2 : kernel_h // 2 + height]


def _convolution_layer(
    images: np.ndarray, kernel: np.ndarray, pooled: bool
) -> tuple[np.ndarray, Backward]:
    """Return a convolution layer's output before bias and ReLU, and its backward function."""
    feature_maps = convolve(images, kernel)

    def backward(
        output_grad: np.ndarray, fast_math: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        output_grad = (
            _max_pool_backward(output_grad, feature_maps) if pooled else output_grad
        )
        if fast_math:
            return SpectralConvolution(images, kernel).slopes(output_grad)
        flipped_kernel = kernel[::-1, ::-1].swapaxes(2, 3)
        return _kernel_gradient(images, output_grad, kernel.shape), convolve(
            output_grad, flipped_kernel
        )

    return _max_pool(feature_maps) if pooled else feature_maps, backward


def _pooled_convolution_layer(
    images: np.ndarray, kernel: np.ndarray, is_traced: bool
) -> tuple[np.ndarray, Backward]:
    """Run fused convolution and max pooling for the first layer, whose feature maps are largest.

    Feature maps are computed one image at a time so that they stay in the CPU cache.
    """
    kernel_h, kernel_w, channels, filters = kernel.shape
    batch_size = len(images)
    height = images.shape[1] // 2
    width = images.shape[2] // 2
    windows = _sliding_windows(images, kernel_h, kernel_w)[:, : 2 * height, : 2 * width]
    blocks = windows.reshape(
        batch_size, height, 2, width, 2, kernel_h, kernel_w, channels
    )
    patches = blocks.transpose(0, 5, 6, 7, 2, 4, 1, 3).reshape(
        batch_size, kernel_h * kernel_w * channels, -1
    )
    feature_maps = np.empty(
        (4 * height * width, filters), np.result_type(images, kernel)
    )
    pool_cells = feature_maps.reshape(4, height, width, filters)
    maxima = np.empty((batch_size, *pool_cells.shape[1:]), feature_maps.dtype)
    argmax_masks = []
    for image_patches, image_maxima in zip(patches, maxima):
        np.matmul(image_patches.T, kernel.reshape(-1, filters), out=feature_maps)
        pool_cells.max(axis=0, out=image_maxima)
        if is_traced:
            argmax_masks.append(_argmax_mask(pool_cells, image_maxima))

    def unpool_gradients(output_grad: np.ndarray) -> Iterator[np.ndarray]:
        for mask, image_grad in zip(argmax_masks, output_grad):
            pool_cells[:] = mask
            yield np.multiply(pool_cells, image_grad, out=pool_cells)

    def backward(output_grad: np.ndarray, fast_math: bool) -> tuple[np.ndarray, None]:
        if fast_math:
            patches_and_grads = zip(patches, unpool_gradients(output_grad))
            kernel_grad = sum(
                image_patches @ cell_grads.reshape(feature_maps.shape)
                for image_patches, cell_grads in patches_and_grads
            )
            return kernel_grad.reshape(kernel.shape), None
        unpooled_grad = np.zeros((*images.shape[:3], filters), feature_maps.dtype)
        for cell_grads, *targets in zip(
            unpool_gradients(output_grad), *_pool_window_views(unpooled_grad)
        ):
            for target, cell_grad in zip(targets, cell_grads):
                target[:] = cell_grad
        return _kernel_gradient(images, unpooled_grad, kernel.shape), None

    return maxima, backward


def _kernel_gradient(
    images: np.ndarray, output_grad: np.ndarray, kernel_shape: Sequence[int]
) -> np.ndarray:
    def contract(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])

    kernel_h, kernel_w, channels, filters = kernel_shape
    if _has_small_patches(kernel_shape):
        return contract(
            _extract_patches(images, kernel_h, kernel_w), output_grad
        ).reshape(kernel_shape)
    correlation = contract(
        _extract_patches(images, 1, kernel_w),
        _extract_patches(output_grad, kernel_h, 1),
    )
    return correlation.reshape(kernel_w, channels, kernel_h, filters).transpose(
        2, 0, 1, 3
    )[::-1]


def _has_small_patches(kernel_shape: Sequence[int]) -> bool:
    _, kernel_w, channels, filters = kernel_shape
    return kernel_w * channels <= filters


def _extract_patches(images: np.ndarray, kernel_h: int, kernel_w: int) -> np.ndarray:
    """Extract each pixel's patch (im2col) as images x pixels x (kernel_h * kernel_w * channels)."""
    batch_size, height, width, _ = images.shape
    return _sliding_windows(images, kernel_h, kernel_w).reshape(
        batch_size, height * width, -1
    )


def _sliding_windows(images: np.ndarray, kernel_h: int, kernel_w: int) -> np.ndarray:
    batch_size, height, width, channels = images.shape
    padded = np.zeros(
        (batch_size, height + kernel_h - 1, width + kernel_w - 1, channels),
        images.dtype,
    )
    padded[
        :, kernel_h // 2 : kernel_h // 2 + height, kernel_w // 2 : kernel_w // 2 + width
    ] = images
    return sliding_window_view(padded, (kernel_h, kernel_w, channels), axis=(1, 2, 3))


def _pool_window_views(feature_maps: np.ndarray) -> list[np.ndarray]:
    """Return a strided view for each of the four cells of a pooling window, in row-major order."""
    height = feature_maps.shape[1] // 2 * 2
    width = feature_maps.shape[2] // 2 * 2
    return [
        feature_maps[:, row:height:2, column:width:2]
        for row in (0, 1)
        for column in (0, 1)
    ]


def _max_pool(feature_maps: np.ndarray) -> np.ndarray:
    first, second, *rest = _pool_window_views(feature_maps)
    maxima = np.maximum(first, second)
    for view in rest:
        np.maximum(maxima, view, out=maxima)
    return maxima


def _max_pool_backward(output_grad: np.ndarray, feature_maps: np.ndarray) -> np.ndarray:
    """Route each window's gradient to its first maximum, one image at a time for cache locality."""
    input_grad = np.zeros(feature_maps.shape, feature_maps.dtype)
    sources = _pool_window_views(feature_maps)
    targets = _pool_window_views(input_grad)
    for image_index, image_grad in enumerate(output_grad):
        pool_cells = np.array([source[image_index] for source in sources])
        pool_cells[:] = _argmax_mask(pool_cells, pool_cells.max(axis=0))
        pool_cells *= image_grad
        for target, cell_grad in zip(targets, pool_cells):
            target[image_index] = cell_grad
    return input_grad


def _argmax_mask(pool_cells: np.ndarray, maxima: np.ndarray) -> np.ndarray:
    """Return a one-hot mask of each pooling window's maximum. Ties go to the first cell."""
    mask = pool_cells == maxima
    max_found = mask[0].copy()
    for cell_mask in mask[1:]:
        cell_mask &= ~max_found
        max_found |= cell_mask
    return mask.view(np.uint8)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
