"""Kernel and input gradients of a convolution in the Fourier domain (Mathieu et al., 2014).

Channels are mixed once per frequency instead of once per pixel and kernel position. Feature maps
are small enough that the DFT is fastest as two real matrix multiplications, one vertical and one
horizontal. Results match direct convolution up to floating-point rounding.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np


class SpectralConvolution:
    """Fourier-domain form of the ``layers.Layer`` convolution for an image batch and a kernel."""

    def __init__(self, images: np.ndarray, kernel: np.ndarray):
        rows, columns, channels, filters = self._shape = kernel.shape
        self._count, height, width, _ = images.shape
        self._waves = _waves(height, width, rows, columns, images.dtype)
        self._images = self._spectra(images, self._waves.across)
        kernel_spectra = self._waves.places @ kernel.reshape(rows * columns, -1)
        self._kernels = kernel_spectra.reshape(-1, 2, channels, filters)

    def slopes(self, output_grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the kernel and input gradients from the output gradient."""
        grad_spectra = self._spectra(output_grad, self._waves.products)
        kernel_grad_spectra = self._images.mT @ grad_spectra
        input_grad_spectra = grad_spectra[:, 0] @ self._kernels[:, 0].mT
        input_grad_spectra += grad_spectra[:, 1] @ self._kernels[:, 1].mT
        kernel_grad = self._waves.places.T @ kernel_grad_spectra.reshape(
            2 * len(kernel_grad_spectra), -1
        )
        return kernel_grad.reshape(self._shape), self._cells(
            input_grad_spectra, self._waves.across
        )

    def _spectra(self, maps: np.ndarray, width_dft: np.ndarray) -> np.ndarray:
        """Return per-frequency matrices with one real row per image, then the imaginary rows."""
        batch_size, height, width, channels = maps.shape
        partial_dft = self._waves.down @ maps.reshape(batch_size, height, -1)
        partial_dft = partial_dft.reshape(batch_size, -1, 2 * width, channels)
        spectra = np.empty(
            (partial_dft.shape[1], len(width_dft), batch_size, channels), maps.dtype
        )
        np.matmul(width_dft, partial_dft, out=spectra.transpose(2, 0, 1, 3))
        return spectra.reshape(
            len(self._waves.places) // 2, -1, 2 * batch_size, channels
        )

    def _cells(self, spectra: np.ndarray, width_dft: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``_spectra`` to map spectra back to the spatial domain."""
        batch_size = self._count
        channels = spectra.shape[-1]
        height_dft = self._waves.down
        partial_dft = width_dft.T @ spectra.reshape(
            -1, len(width_dft), batch_size, channels
        ).transpose(2, 0, 1, 3)
        maps = height_dft.T @ partial_dft.reshape(batch_size, len(height_dft), -1)
        return maps.reshape(*maps.shape[:2], -1, channels)


class _FourierBasis(NamedTuple):
    """DFT matrices with separate rows for the real and imaginary parts of each frequency.

    ``down`` and ``across`` transform the height and width axes. ``products`` is ``across`` arranged
    for the four real products in a complex multiplication. ``places`` transforms a kernel and
    includes the normalization factor of the inverse DFT.
    """

    down: np.ndarray
    across: np.ndarray
    products: np.ndarray
    places: np.ndarray


@cache
def _waves(
    height: int, width: int, rows: int, columns: int, dtype: np.dtype
) -> _FourierBasis:
    def build_dft_matrix(period: int, positions: np.ndarray) -> np.ndarray:
        return np.exp(-2j * np.pi / period * np.outer(np.arange(period), positions))

    def stack_real_imag(values: np.ndarray) -> np.ndarray:
        return np.stack([values.real, values.imag], axis=1)

    # Zero-pad by half a kernel to prevent wraparound. Real inputs need only half the frequencies.
    padded_h = height + rows // 2
    padded_w = width + columns // 2
    freqs = np.arange(padded_h // 2 + 1)
    scale = np.where(2 * freqs % padded_h, 2, 1)[:, None] / (padded_h * padded_w)
    height_dft = build_dft_matrix(padded_h, np.arange(height))[freqs]
    width_dft = build_dft_matrix(padded_w, np.arange(width))
    width_dft = np.hstack([width_dft, 1j * width_dft])
    product_dft = np.stack(
        [width_dft.real, width_dft.imag, width_dft.imag, -width_dft.real], axis=1
    )
    kernel_dft = np.kron(
        scale * build_dft_matrix(padded_h, rows // 2 - np.arange(rows))[freqs],
        build_dft_matrix(padded_w, columns // 2 - np.arange(columns)),
    )
    matrices = (
        stack_real_imag(height_dft),
        stack_real_imag(width_dft),
        product_dft,
        stack_real_imag(kernel_dft),
    )
    return _FourierBasis(
        *(matrix.reshape(-1, matrix.shape[-1]).astype(dtype) for matrix in matrices)
    )
