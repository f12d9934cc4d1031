"""Salted joins for skewed data, where one key holds a large share of the rows.

The rows of a hot key are distributed across several salts, and only that key's right-side rows are
replicated once per salt. All other keys have a single salt and are not replicated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted, seeded_hash

SALT = "_salt"

# A key with fewer rows than this cannot cause a straggler task, regardless of its share.
MIN_HOT_ROWS = 5_000

# Salts hash to arbitrary partitions, so an even distribution needs many salts per partition.
SALTS_PER_PARTITION = 16
MAX_SALTS = 20_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of ``columns``, stored as a mapping from key hash to salt count.

    ``row_id`` names the columns that identify a row within a key. Salts are derived from them
    deterministically, so a retried task sends each row to the same partition.
    """

    columns: Sequence[str] = ()
    row_id: Sequence[str] = ()
    salts: Mapping[int, int] = field(default_factory=dict)

    def salt(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts."""
        count = self._salt_count()
        number = (
            f"if({count} > 1, pmod({seeded_hash('salt', 0, *self.row_id)}, {count}), 0)"
        )
        return self._with_salt(rows, number)

    def replicate(self, partners: DataFrame) -> DataFrame:
        """Replicate each right-side row once per salt of its key."""
        replicated = partners.selectExpr(
            "*", f"explode(sequence(0, {self._salt_count()} - 1)) {SALT}"
        )
        return self._with_salt(replicated, SALT)

    def _with_salt(self, df: DataFrame, number: str) -> DataFrame:
        """Add the salt, XORed with the key hash so a join can sort by integer instead of string."""
        return df.withColumn(SALT, F.expr(f"{_key_hash(self.columns)} ^ {number}"))

    def _salt_count(self) -> str:
        keys_by_count = defaultdict(list)
        for key, count in self.salts.items():
            keys_by_count[count].append(f"{key}L")
        cases = " ".join(
            f"WHEN {_key_hash(self.columns)} IN ({', '.join(keys)}) THEN {count}"
            for count, keys in keys_by_count.items()
        )
        return f"CASE {cases} ELSE 1 END"


NO_HOT_KEYS = HotKeys()


def _key_hash(columns: Sequence[str]) -> str:
    return seeded_hash("key", 0, *columns)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], row_id: Sequence[str] | None = None
) -> HotKeys:
    """Detect hot keys by counting rows per key, in one job that reads only the key columns.

    A key is hot if it holds more than ``1 / num_buckets`` of all rows. Fewer than ``num_buckets``
    keys can do so, so the top ``num_buckets`` counts include the grand total and every hot key.
    Null is treated as a key, since an outer join also sends all null-key rows to one task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(num_partitions * SALTS_PER_PARTITION, MAX_SALTS)
    top_counts = dict(
        df.selectExpr(f"{_key_hash(columns)} AS key")
        .rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(num_buckets)
        .collect()
    )
    rows_per_salt = top_counts.pop(None, 0) / num_buckets
    # Round up to powers of two so a row's salt count takes few set lookups, even with many hot keys.
    salts = {
        key: 2 ** math.ceil(math.log2(row_count / rows_per_salt))
        for key, row_count in top_counts.items()
        if row_count > max(rows_per_salt, MIN_HOT_ROWS)
    }
    return HotKeys(tuple(columns), tuple(row_id or df.columns), salts)


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, splitting the ``hot`` keys of ``rows`` across several tasks.

    The hot columns must be a subset of the join keys. The result has the columns of ``rows`` first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the unmatched copies of a partner")
    if not set(hot.columns) <= set(keys):
        raise ValueError(
            f"hot columns {hot.columns} are not among the join keys {keys}"
        )
    if hot.salts:
        rows, partners, keys = hot.salt(rows), hot.replicate(partners), [SALT, *keys]
    aliases = {key: f"_partner_key_{i}" for i, key in enumerate(keys)}
    eq_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{quoted(key)} {eq_op} {alias}" for key, alias in aliases.items()
    )
    joined = rows.join(partners.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(SALT, *aliases.values())
