"""Helpers for validating embeddings keyed by id and processing them as matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import is_finite, quoted
from emberfit.llm.corpus import deduplicate_by_id

# A vector can be normalized if all its components are finite and at least one is nonzero.
IS_FINITE_NONZERO = (
    f"forall(vector, x -> {is_finite('x')}) AND exists(vector, x -> x != 0)"
)


def select_keyed_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one row per integer ``id``, with ``vector`` null unless it is finite and nonzero."""
    selected_df = df.select(
        F.col(quoted(id_col)).cast("bigint").alias("id"),
        F.col(quoted(vector_col)).alias("vector"),
    )
    # Normalize -0.0 to 0.0 so that equal vectors have equal hashes.
    canonical_vector = "transform(vector, x -> if(x = 0, abs(x), x))"
    validated_df = selected_df.selectExpr(
        "id", f"if({IS_FINITE_NONZERO}, {canonical_vector}, NULL) AS vector"
    )
    return deduplicate_by_id(validated_df, "id", "vector")


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix."""
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow when squaring, preserving cosine similarity."""
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1))[1][:, None])


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = rescale_rows(matrix)
    return matrix / row_norms(matrix)[:, None]


def paired_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Unlike matmul, equal pairs give bit-identical results."""
    left = rescale_rows(left)
    right = rescale_rows(right)
    squared_norm_products = (left * left).sum(axis=1) * (right * right).sum(axis=1)
    return (left * right).sum(axis=1) / np.sqrt(squared_norm_products)
