"""Relational sinks over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: Mapping[str, str] | None = None) -> None:
    """Insert the rows of ``df`` into ``table``; each task writes its partition over its own connection."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
