"""Column expressions for classifier logits: arrays with one score per class, indexed from 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberfit.functions.sql import is_finite, quoted


def _label_logit(logits: str, label: str) -> str:
    return f"get({quoted(logits)}, try_cast({quoted(label)} AS int))"


def _label_rank(logits: str, label: str) -> str:
    logit = _label_logit(logits, label)
    return f"if({logit} IS NULL, NULL, 1 + size(filter({quoted(logits)}, _z -> _z > {logit})))"


def _shifted_exp_sum(logits: str) -> str:
    """Build SQL for the softmax denominator, subtracting the max logit to avoid overflow."""
    scores = quoted(logits)
    return (
        f"aggregate({scores}, 0D, (_sum, _z) -> _sum + exp(_z - array_max({scores})))"
    )


def argmax_class(logits: str) -> Column:
    """Return the class with the highest logit, breaking ties by lowest class index."""
    return F.expr(
        f"int(array_position({quoted(logits)}, array_max({quoted(logits)})) - 1)"
    )


def label_rank(logits: str, label: str) -> Column:
    """Return 1 + the number of classes scoring above the label, or null for an invalid label."""
    return F.expr(_label_rank(logits, label))


def in_top_k(logits: str, label: str, k: int = 1) -> Column:
    """Return whether the label is among the top ``k`` classes.

    Ties count as correct. Returns false for rows with a non-finite logit or an unknown label.
    """
    all_finite = f"forall({quoted(logits)}, _z -> {is_finite('_z')})"
    return F.expr(f"({all_finite} AND {_label_rank(logits, label)} <= {k}) IS TRUE")


def cross_entropy(logits: str, label: str) -> Column:
    """Return the negative natural log of the label's softmax probability."""
    logit_gap = f"array_max({quoted(logits)}) - {_label_logit(logits, label)}"
    return F.expr(f"({logit_gap}) + ln({_shifted_exp_sum(logits)})")


def softmax_share(logits: str, class_index: int) -> Column:
    """Return the softmax probability of the given class."""
    shifted_logit = f"{quoted(logits)}[{class_index}] - array_max({quoted(logits)})"
    return F.expr(f"exp({shifted_logit}) / {_shifted_exp_sum(logits)}")
