"""Each message as an object of its own: a data source that writes one file per row, under the row's name.

``df.write.format("named-objects")`` takes rows of ``number`` and ``body`` and
writes ``<prefix><number>.json`` below the given path. Tasks write on their own
and in parallel. If the job fails, the objects of all its tasks are deleted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import Row, StructType

from postflow.sources.landing import open_store, spread_objects

PREFIX = "api_data/"
SUFFIX = ".json"


def object_name(number: int) -> str:
    return f"{PREFIX}{number}{SUFFIX}"


@dataclass
class Written(WriterCommitMessage):
    """How many objects a task wrote."""

    objects: int


class ObjectWriter(DataSourceWriter):
    """Writes numbers ``first`` to ``end``, which no object of the store has yet."""

    def __init__(self, path: str, first: int, end: int):
        self.path, self.first, self.end = path, first, end

    def write(self, rows: Iterator[Row]) -> Written:
        store, count = open_store(self.path), 0
        store.create_dir(PREFIX, recursive=True)
        for row in rows:
            if not self.first <= row.number < self.end:
                raise ValueError(f"number {row.number} is not reserved for this run")
            with store.open_output_stream(object_name(row.number)) as file:
                file.write(row.body.encode())
            count += 1
        return Written(count)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Delete what any task wrote, lost ones included: all objects with this run's numbers."""
        store = open_store(self.path)
        for number in range(self.first, self.end):
            if store.get_file_info(object_name(number)).type == fs.FileType.File:
                store.delete_file(object_name(number))


class NamedObjects(DataSource):
    """The data source behind ``format("named-objects")``."""

    @classmethod
    def name(cls) -> str:
        return "named-objects"

    def writer(self, schema: StructType, overwrite: bool) -> ObjectWriter:
        if overwrite:
            raise ValueError("objects are only added")
        return ObjectWriter(self.options["path"], int(self.options["first"]), int(self.options["end"]))


def write_objects(numbered: DataFrame, path: str, first: int, count: int) -> None:
    """Write each row's ``body`` as the object with its ``number``; the numbers are ``first`` and the ``count - 1`` after it."""
    spark = numbered.sparkSession
    spark.dataSource.register(NamedObjects)
    rows = spread_objects(numbered.select("number", "body"), "number", count)
    rows.write.format("named-objects").mode("append").option("first", first).option("end", first + count).save(path)
