"""Read and validate pulsar candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberfit.functions.sql import is_finite, quoted
from emberfit.sources.csv_files import number_rows, read_csv_inferred
from emberfit.sources.schemas import CANDIDATE_FEATURES, CANDIDATE_LABEL, CANDIDATES
from emberfit.sources.tables import csv_path, has_parquet, read_table

IS_VALID = "(" + " AND ".join(map(is_finite, CANDIDATE_FEATURES)) + ") IS TRUE"
IS_LABELED = f"{CANDIDATE_LABEL} IN (0, 1)"


def read_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all candidates from their Parquet table or from a CSV file with an inferred schema.

    In a CSV file, the label column is matched by name, regardless of position. The other columns
    are the eight features, mapped in header order unless they have the expected names.
    """
    if has_parquet(spark, input_dir, CANDIDATES):
        return read_table(spark, input_dir, CANDIDATES)
    df = read_csv_inferred(spark, csv_path(spark, input_dir, CANDIDATES))
    columns = [name.lower() for name in df.columns]
    feature_cols = [
        name for name in columns if name not in ("candidate_id", CANDIDATE_LABEL)
    ]
    if len(feature_cols) != len(CANDIDATE_FEATURES) or CANDIDATE_LABEL not in columns:
        raise ValueError(
            f"expected eight features and {CANDIDATE_LABEL}, found {df.columns}"
        )
    if set(feature_cols) == set(CANDIDATE_FEATURES):
        feature_cols = CANDIDATE_FEATURES
    if "candidate_id" not in columns:
        df = number_rows(df, "candidate_id")
    label = f"try_cast({CANDIDATE_LABEL} AS double)"
    return df.selectExpr(
        "bigint(candidate_id) AS candidate_id",
        *(
            f"try_cast({quoted(source_col)} AS double) AS {name}"
            for source_col, name in zip(feature_cols, CANDIDATE_FEATURES)
        ),
        f"if({label} = rint({label}), try_cast({label} AS bigint), NULL) AS {CANDIDATE_LABEL}",
    )


def read_valid_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the candidates whose eight features are all finite."""
    return read_candidates(spark, input_dir).where(IS_VALID)


def read_labeled_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the valid candidates labeled as pulsar (1) or noise (0)."""
    return read_valid_candidates(spark, input_dir).where(IS_LABELED)
