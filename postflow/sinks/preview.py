"""A manual check: print the schema and return the first rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def schema_lines(df: DataFrame) -> list[str]:
    """``name: type`` for every column."""
    return [f"{name}: {dtype}" for name, dtype in df.dtypes]


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] = (), show: bool = True) -> DataFrame:
    """Print each column with its type and the first ``n`` rows untruncated; return those rows.

    With ``order_by`` the first rows are a top-n, which Spark computes per
    partition before merging, so it never sorts the whole table.
    """
    if show:
        for line in schema_lines(df):
            print(line)
    head = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    if show:
        head.show(n, truncate=False)
    return head
