import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberfit.models import (
    packed_sums,
)
from emberfit.sources.workspace import shared_folder

FEATURES = ["a", "b", "c", "absent"]


def generate_synthetic_rows() -> pa.Table:
    """Generate two large groups with different target functions, a tiny group and invalid rows.

    Features have fewer distinct values than there are bins, so binning is lossless.
    """
    rng, num_rows = np.random.default_rng(0), 1500
    a, b, c = rng.integers(0, 12, (3, num_rows)).astype(float)
    kind = np.array(["hot"] * 1000 + ["it's ${x}"] * 470 + ["tiny"] * 20 + [None] * 10)
    b[rng.random(num_rows) < 0.2] = np.nan
    y = np.where(kind == "hot", a * np.nan_to_num(b, nan=20), (c - 5) ** 2)
    y += rng.normal(size=num_rows)
    y[:3] = np.nan, np.inf, -np.inf
    columns = {"id": np.arange(num_rows), "kind": kind, "a": a, "b": b, "c": c, "y": y}
    return pa.table(columns | {"absent": pa.nulls(num_rows, pa.float64())})


ROWS = generate_synthetic_rows()


def get_training_rows(kind):
    pdf = ROWS.to_pandas()
    return pdf[np.isfinite(pdf.y) & ((pdf.kind == kind) if kind else True)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS)


def test_packed_histograms_are_under_half_size_and_preserve_counts():
    rng = np.random.default_rng(0)
    for rows_per_bin in (0.5, 10, 250):
        counts = rng.poisson(rows_per_bin, (3000, 32))
        sums = rng.normal(0, np.sqrt(counts)) * np.logspace(-9, 9, 3000)[:, None]
        histograms = np.float32([counts, sums])
        packed = packed_sums.pack_histograms(histograms)
        restored = packed_sums.unpack(packed).reshape(histograms.shape)
        assert packed.nbytes < histograms.nbytes / 2 and np.array_equal(
            restored[0], counts
        )
        assert (
            abs(restored[1] - histograms[1]).T <= abs(sums).max(axis=1) * 2.0**-21
        ).all()


@pytest.mark.parametrize("filled", [0, 0.02, 1])
def test_sparse_sums_round_trip_losslessly(filled):
    rng = np.random.default_rng(0)
    sums = np.float32(rng.normal(size=10_001) * (rng.random(10_001) < filled))
    packed = packed_sums.pack_sparse(sums)
    assert np.array_equal(packed_sums.unpack(packed), sums)
    assert packed.nbytes < (filled + 0.02) * sums.nbytes
