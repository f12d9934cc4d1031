"""Model evaluation metrics. Classification metrics read the ``logits`` and ``label`` columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.scores import argmax_class, cross_entropy, in_top_k, label_rank
from emberfit.functions.sql import double_literal, is_finite, quoted
from emberfit.models.arrays import from_packed
from emberfit.operators.running import with_running_totals
from emberfit.sources.workspace import materialize


def accuracy(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, row_count, hits, accuracy, mean_loss)`` for a batch or streaming DataFrame.

    A row is a hit if no class scores higher than its label. The loss is softmax cross-entropy.
    """
    return (
        scored_df.withColumns(
            {
                "_hit": in_top_k("logits", "label"),
                "_loss": cross_entropy("logits", "label"),
            }
        )
        .groupBy(*map(quoted, by))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(_hit) AS hits"),
            F.expr("avg(int(_hit)) AS accuracy"),
            F.expr("avg(_loss) AS mean_loss"),
        )
    )


def top_k_curve(scored_df: DataFrame, num_classes: int) -> DataFrame:
    """Return the top-k accuracy for every k as ``(k, row_count, hits, accuracy)``."""
    hit_counts = ", ".join(f"count_if(rank <= {k})" for k in range(1, num_classes + 1))
    return (
        scored_df.select(label_rank("logits", "label").alias("rank"))
        .selectExpr("count(*) AS row_count", f"array({hit_counts}) AS hits_by_k")
        .selectExpr("row_count", "posexplode(hits_by_k) AS (place, hits)")
        .selectExpr(
            "place + 1 AS k",
            "row_count",
            "hits",
            "try_divide(hits, row_count) accuracy",
        )
    )


def confusion_matrix(scored_df: DataFrame, num_classes: int) -> DataFrame:
    """Return ``(label, predicted_class, row_count)`` for every cell, including zero counts."""
    observed_df = scored_df.select(
        F.expr("bigint(label)"), argmax_class("logits"), F.lit(1)
    )
    grid_df = scored_df.sparkSession.range(
        0, num_classes * num_classes, numPartitions=1
    ).selectExpr(
        f"id DIV {num_classes} AS label",
        f"int(id % {num_classes}) AS predicted_class",
        "0 AS rows",
    )
    return (
        grid_df.union(observed_df)
        .groupBy("label", "predicted_class")
        .agg(F.expr("sum(rows) row_count"))
    )


def threshold_curve(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Compute binary classification metrics using each distinct score as a ``threshold``.

    Rows scoring at or above the threshold are predicted positive. Returns the counts ``flagged``,
    ``true_positives`` and ``false_positives``, and the rates ``precision``, ``recall`` and
    ``false_positive_rate``. ``roc_auc``, repeated on every row, is the probability that a positive
    scores higher than a negative, with ties counted as half. Rates with a zero denominator are
    null. Only rows with a finite score and a label of 0 or 1 are included.
    """
    # Adding zero normalizes -0.0 to 0.0.
    scores_df = df.selectExpr(
        f"double({quoted(score_col)}) + 0 AS threshold", f"{quoted(label_col)} AS label"
    )
    counts_df = (
        scores_df.where(f"{is_finite('threshold')} AND label IN (0, 1)")
        .groupBy("threshold")
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
        )
    )
    totals = {"true_positives": "positives", "false_positives": "negatives"}
    curve_df = materialize(
        with_running_totals(counts_df, [F.desc("threshold")], totals), "thresholds"
    )
    # Twice the Mann-Whitney U statistic. Use decimal because pair counts over billions of rows
    # overflow 64 bits.
    twice_u_expr = (
        "sum(CAST(negatives AS decimal(19, 0)) * (2 * true_positives - positives))"
    )
    sums = curve_df.selectExpr("sum(positives)", "sum(negatives)", twice_u_expr).first()
    positives, negatives, twice_u = (int(total or 0) for total in sums)
    roc_auc = twice_u / (2 * positives * negatives) if positives and negatives else None
    return curve_df.selectExpr(
        "threshold",
        "true_positives + false_positives AS flagged",
        *totals,
        "true_positives / flagged AS precision",
        f"try_divide(true_positives, {positives}) AS recall",
        f"try_divide(false_positives, {negatives}) AS false_positive_rate",
        f"{double_literal(roc_auc)} AS roc_auc",
    )


def mean_absolute_error(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, row_count, mae)``, ignoring rows with a null label or prediction."""
    abs_error = f"abs(double({quoted(label_col)}) - {quoted(prediction_col)})"
    return df.groupBy(*map(quoted, by)).agg(
        F.expr(f"count({abs_error}) AS row_count"), F.expr(f"avg({abs_error}) AS mae")
    )


def staged_absolute_errors(
    df: DataFrame, label_col: str, stages_col: str, num_rounds: int, by: Sequence[str]
) -> DataFrame:
    """Return the MAE after each boosting round as ``(*by, round_no, row_count, mae)``.

    ``stages_col`` holds the predictions after 0, 1, 2, ... rounds, as an array or as doubles packed
    into binary. All rows in a group share a model. If it stops early, its last prediction is
    carried forward; if there is no prediction, the error is null. Errors are summed per Arrow batch
    to avoid exploding each input row per round.
    """
    keys = list(by)
    input_df = df.select(*map(quoted, [*keys, label_col, stages_col]))

    def decode_predictions(column: pa.Array) -> np.ndarray:
        is_list = pa.types.is_nested(column.type)
        return (
            column.flatten().to_numpy() if is_list else from_packed(column, np.float64)
        )

    def sum_batch_errors(batches):
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(len(batch))]
            )
            for row_indices in indexed_keys.group_by(keys).aggregate(
                [("_place", "list")]
            )["_place_list"]:
                group = batch.take(row_indices.values)
                predictions = decode_predictions(group[stages_col]).reshape(
                    len(group), -1
                )
                abs_errors = abs(predictions - group[label_col].to_numpy()[:, None])
                sums = abs_errors.sum(axis=0).tolist() or [None]
                round_sums = [
                    sums[min(i, len(sums) - 1)] for i in range(1, num_rounds + 1)
                ]
                errors = pa.array([round_sums], pa.list_(pa.float64()))
                columns = [*group.select(keys)[:1].columns, [len(group)], errors]
                yield pa.record_batch(columns, [*keys, "_rows", "_errors"])

    schema = f"{input_df.drop(label_col, stages_col).schema.toDDL()}, _rows bigint, _errors array<double>"
    return (
        input_df.mapInArrow(sum_batch_errors, schema)
        .selectExpr("*", "posexplode(_errors) AS (_place, _error)")
        .groupBy(*map(quoted, keys), F.expr("_place + 1 AS round_no"))
        .agg(
            F.expr("sum(_rows) AS row_count"), F.expr("sum(_error) / sum(_rows) AS mae")
        )
    )
