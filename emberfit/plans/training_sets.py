"""Build regression training sets from pair features: assemble, scale, split and persist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.functions.sql import is_finite
from emberfit.operators.columns import assemble_features, filter_equals
from emberfit.operators.sampling import group_holdout_split
from emberfit.operators.scaling import apply_scaler, fit_scaler, scale_by_group
from emberfit.plans.pair_features import (
    FEATURES,
    MOLECULE,
    build_all_features,
    pack_features,
    build_training_features,
)
from emberfit.sources.schemas import TARGET, TRAIN_PAIRS
from emberfit.sources.tables import read_table
from emberfit.sources.versioned import VersionedTable
from emberfit.sources.workspace import default_setting, output_folder

HAS_TARGET = is_finite(TARGET)
IS_TRAINABLE = f"type IS NOT NULL AND {HAS_TARGET}"

HOLDOUT_FRACTION = 0.25

# Let each task write up to MAX_OPEN_FILES type partitions concurrently instead of first sorting
# its rows by type. Each open file buffers one row group in memory.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16
ROW_GROUP_BYTES = 8 << 20


def type_training_matrix(
    spark: SparkSession, input_dir: str, coupling_type: str = "1JHC"
) -> DataFrame:
    """Return ``(id, features, label)`` for the training pairs of one coupling type."""
    records = select_training_records(build_training_features(spark, input_dir))
    type_records = filter_equals(records, "type", coupling_type)
    return assemble_features(type_records, FEATURES).select("id", "features", "label")


def save_training_set(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training set to ``training_set`` and summarize the written data by type."""
    path = f"{output_folder(spark, output_dir, 'training-set')}/training_set"
    write_training_set(
        select_training_records(build_training_features(spark, input_dir)), path
    )
    null_count = " + ".join(f"int({name} IS NULL)" for name in FEATURES)
    abs_sum = " + ".join(f"coalesce(abs({name}), 0D)" for name in FEATURES)
    return (
        read_training_set(spark, path)
        .groupBy("type")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("avg(label) AS label_mean"),
            F.expr(f"sum({null_count}) AS null_features"),
            F.expr(f"sum({abs_sum}) AS feature_abs_sum"),
        )
    )


def scale_pair_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize all pairs' features with a single scaler fitted on the training pairs."""
    features = build_all_features(spark, input_dir)
    scaler = fit_scaler(filter_equals(features, "source", "train"), FEATURES)
    return pack_features(
        apply_scaler(features, scaler, FEATURES), "source", "id", "type"
    )


def scale_features_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize all pairs' features with per-type scalers fitted on the training pairs."""
    features = build_all_features(spark, input_dir)
    train_features = filter_equals(features, "source", "train")
    scaled = scale_by_group(features, train_features, "type", FEATURES, row_id=["id"])
    return pack_features(scaled, "source", "id", "type")


def split_pairs_by_molecule(
    spark: SparkSession, input_dir: str, seed: int = 0
) -> DataFrame:
    """Assign training pairs to 'train' or 'test', holding out 25% of the molecules.

    Pairs with a null molecule name are dropped.
    """
    pairs = read_table(spark, input_dir, TRAIN_PAIRS).where(f"{MOLECULE} IS NOT NULL")
    return pairs.select("id", MOLECULE).withColumn("split", molecule_split(pairs, seed))


def molecule_split(pairs: DataFrame, seed: int = 0) -> Column:
    """Assign splits by molecule to avoid leakage, since a molecule's pairs share features."""
    return group_holdout_split(pairs, MOLECULE, HOLDOUT_FRACTION, seed)


def select_training_records(
    df: DataFrame, feature_cols: Sequence[str] = tuple(FEATURES)
) -> DataFrame:
    """Select ``id``, ``type``, ``feature_cols`` and ``label`` for the trainable pairs."""
    return df.where(IS_TRAINABLE).selectExpr(
        "bigint(id) AS id",
        "type",
        *(f"double({name}) AS {name}" for name in feature_cols),
        f"double({TARGET}) AS label",
    )


def write_training_set(records: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the output of ``select_training_records``, one partition per type.

    The partition key is a hash of the type, since a type may be any string, even an empty one.
    """
    spark = records.sparkSession
    hashed = records.withColumn("type_hash", F.expr("xxhash64(type)"))
    with (
        default_setting(spark, OPEN_FILES_SETTING, MAX_OPEN_FILES),
        default_setting(spark, "parquet.block.size", ROW_GROUP_BYTES),
    ):
        VersionedTable(spark, path).replace(hashed, partition_by=["type_hash"])


def read_training_set(
    spark: SparkSession,
    path: str,
    coupling_type: str | None = None,
    feature_cols: Sequence[str] = tuple(FEATURES),
) -> DataFrame:
    """Read the stored training set, pruning to the partition of ``coupling_type`` if given."""
    features_ddl = ", ".join(f"{name} double" for name in feature_cols)
    schema = f"id bigint, type string, {features_ddl}, label double, type_hash bigint"
    table = VersionedTable(spark, path, schema=schema)
    if not table.exists():
        raise FileNotFoundError(f"no training set in {path}")
    records = table.read()
    if coupling_type is not None:
        type_literal = F.lit(coupling_type)
        partition_filter = F.col("type_hash") == F.xxhash64(type_literal)
        records = records.where(partition_filter & (F.col("type") == type_literal))
    return records.drop("type_hash")
