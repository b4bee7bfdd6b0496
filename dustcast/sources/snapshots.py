"""Stored tables whose content changes at one instant.

A table is a folder with data folders and one small manifest for each version, which names the data
folders that make up that version.  A writer stores its rows first and its manifest last.  A run that
fails before that leaves the table as it was, and a reader never sees half a version.  Of two writers that
start from the same version, the second fails instead of hiding the first one's rows.

Nothing is deleted: earlier versions stay readable, until the storage's own retention rule
removes folders that only old manifests name.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SnapshotTable:
    """The table under ``path``, on any file system that Spark writes to; without a version it is empty."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _hadoop(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions/{name}".rstrip("/"))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _numbers(self) -> list[int]:
        """Numbers of all manifests, unfinished ones included, the latest first."""
        files, folder = self._hadoop("")
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted((int(name[:-5]) for name in names if name[:-5].isdigit() and name.endswith(".json")), reverse=True)

    def _folders(self, number: int) -> list[str] | None:
        """Data folders of a version; None if its manifest was never finished."""
        files, path = self._hadoop(f"{number:012d}.json")
        stream = files.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            return json.loads(text)["folders"]
        except ValueError:
            return None

    def version(self) -> int:
        """The number of the current version, 0 when there is none."""
        return next((number for number in self._numbers() if self._folders(number) is not None), 0)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of the current version, or of an earlier one."""
        number = self.version() if version is None else version
        folders = self._folders(number) if number else []
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _publish(self, rows: DataFrame, keep: bool) -> None:
        taken, current = next(iter(self._numbers()), 0), self.version()
        folder = f"data/{uuid.uuid4().hex}"
        rows.select(*[rows[f.name].cast(f.dataType) for f in self.schema]).write.parquet(f"{self.path}/{folder}")
        folders = [*(self._folders(current) if keep and current else []), folder]
        files, path = self._hadoop(f"{taken + 1:012d}.json")
        stream = files.create(path, False)  # fails if another writer took the number meanwhile
        stream.write(bytearray(json.dumps({"folders": folders}).encode()))
        stream.close()

    def replace(self, rows: DataFrame) -> None:
        """Makes ``rows`` the whole content; they may be read from the table itself."""
        self._publish(rows, keep=False)

    def append(self, rows: DataFrame) -> None:
        """Adds ``rows`` to the current content."""
        self._publish(rows, keep=True)

    def compact(self) -> None:
        """Writes the current content as one folder, with files of the size that Spark plans for."""
        self.replace(self.read())
