"""Helpers for building SQL expression strings.

Wide projections are written as SQL because parsing a string takes one JVM call, while building the
same expression from Column operators takes dozens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def string_literal(value: str) -> str:
    """Format a name or label as a SQL string literal. Use ``lit`` or a join for data values.

    The dollar sign is escaped because Spark substitutes ``${...}`` even inside quotes.
    """
    return (
        "'"
        + value.translate(str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"}))
        + "'"
    )


def double_literal(value: float | None) -> str:
    """Return an exact SQL double literal, or a typed null for a missing or non-finite value."""
    if value is None or not math.isfinite(value):
        return "double(NULL)"
    return f"({float(value)!r}D)"


def double_array(names: Iterable[str]) -> str:
    """Build SQL that combines the given columns into an array of doubles."""
    return "array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")"


def is_finite(expression: str) -> str:
    """Build a predicate: true for finite values, false for NaN and infinities, null for null.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return f"abs({expression}) < double('Infinity')"


def seeded_hash(salt: str, seed: int, *names: str) -> str:
    """Build SQL for a deterministic 64-bit hash of the salt, the seed and the given columns.

    Unlike ``rand``, it is stable across repartitioning and task retries. Values are hashed as
    strings, so downcasting a column does not affect the hash. ``salt`` keeps samples drawn for
    different purposes independent.
    """
    values = ", ".join(f"string({quoted(name)})" for name in names)
    return f"xxhash64({string_literal(f'{salt}:{seed}')}, {values})"


def evaluate_once(**columns: str) -> str:
    """Project expensive expressions under the given aliases so downstream filters reuse the values.

    Predicate pushdown through a plain projection inlines the projected expressions into the filter,
    once per reference. Spark does not inline generator output, even for a single-row generator.
    """
    fields = ", ".join(
        f"{expression} AS {quoted(name)}" for name, expression in columns.items()
    )
    return f"inline(array(struct({fields})))"


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap an expression in an identity lambda to exclude its projection from whole-stage codegen.

    Whole-stage codegen puts a projection of dozens of columns into a single method. The JVM does
    not JIT-compile methods over 8,000 bytes, and interpreting them is about 20x slower. A
    projection containing a lambda is generated separately and split into many small methods.
    """
    return f"transform(array({expression}), _same -> _same)[0]"
