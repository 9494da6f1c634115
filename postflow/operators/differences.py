"""What differs between two tables of posts, key by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.schema import BATCH_LAYOUT


def differences(
    older: DataFrame, newer: DataFrame, key: Sequence[str] = ("unique_id",), status: str = "change", columns: str = "changed_columns",
    names: tuple[str, str, str] = ("removed", "added", "changed"),
) -> DataFrame:
    """``key``, ``status`` and ``columns`` for every key on which two tables disagree.

    ``names`` are the statuses of keys that only ``older`` has, that only
    ``newer`` has, and that both have with other values. ``newer`` has one row
    per key; where ``older`` has several, a column differs if none of them holds
    the new value (NULL equals NULL). Rows with a NULL in the key are left out.
    """
    compared = [c for c in BATCH_LAYOUT if c not in key]
    old, new = (t.dropna(subset=list(key)).select(*key, F.struct(*compared).alias(side)) for t, side in ((older, "old"), (newer, "new")))
    same = [F.bool_or(F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))).alias(c) for c in compared]
    has = [F.bool_or(F.col(side).isNotNull()).alias(f"_{side}") for side in ("old", "new")]
    found = old.join(new, list(key), "full").groupBy(*key).agg(*has, *same)
    both = F.col("_old") & F.col("_new")
    changed = F.array_compact(F.array(*[F.when(both & ~F.col(c), F.lit(c)) for c in compared]))
    named = F.when(both, names[2]).when(F.col("_new"), names[1]).otherwise(names[0])
    return found.select(*key, named.alias(status), changed.alias(columns)).filter((F.col(status) != names[2]) | (F.size(columns) > 0))
