"""A partitioned table whose partitions are replaced in one step.

Spark's own overwrite exchanges partitions one after another and leaves a partition that becomes
empty. Where that matters, as in an erasure, new partitions are written beside the old ones and a
snapshot then lists the folders that count. A snapshot is one small file, which appears whole or not at
all, so a reader sees the table before or after a change and a failed run leaves it as it was.

The list of partitions is read by the driver, as with any table; it has one entry per partition.
Replaced folders stay in place; ``replaced_folders`` lists them for the storage's own lifecycle rules.
One writer at a time is expected.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SnapshotTable:
    """The table under ``root``, with columns ``schema``, partitioned by the columns ``keys``."""

    root: str
    schema: str
    keys: Sequence[str]

    def _folder(self) -> Column:
        """A partition's folder name: its values, made safe for a path, and a digest that tells them apart."""
        values = F.concat_ws("_", *[F.coalesce(F.col(k).cast("string"), F.lit("none")) for k in self.keys])
        exact = F.to_json(F.struct(*[F.col(k).cast("string").alias(k) for k in self.keys]))
        return F.concat(F.regexp_replace(values, "[^A-Za-z0-9_.-]", "-"), F.lit("-"), F.substring(F.sha2(exact, 256), 1, 12))

    def _manifest(self) -> str:
        keys = ", ".join(field for field in self.schema.split(", ") if field.split()[0] in self.keys)
        return f"part string, path string, {keys}, number long"

    def _snapshots(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(self._manifest()).parquet(f"{self.root}/snapshots")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self._manifest())

    def _newest(self, spark: SparkSession) -> tuple[int, list[Row]]:
        parts = F.collect_list(F.struct("part", "path", *self.keys)).alias("parts")
        newest = self._snapshots(spark).groupBy("number").agg(parts).orderBy(F.col("number").desc()).first()
        return (newest.number, [row for row in newest.parts if row.path]) if newest else (0, [])

    def partitions(self, spark: SparkSession) -> list[Row]:
        """The partitions that count now, each with its key values, ``part`` and ``path``."""
        return self._newest(spark)[1]

    def read(self, spark: SparkSession, partitions: Iterable[Row] | None = None) -> DataFrame:
        """The whole table, or only some of its ``partitions``. No other folder is opened."""
        chosen = self.partitions(spark) if partitions is None else partitions
        paths = [f"{self.root}/{row.path}" for row in chosen]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def write_beside(self, rows: DataFrame) -> list[Row]:
        """Write ``rows`` into new folders that do not count yet; returns their partitions."""
        spark, path = rows.sparkSession, f"data/{uuid.uuid4().hex}"
        columns = [field.split()[0] for field in self.schema.split(", ")]
        (rows.select(*columns, self._folder().alias("part")).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{self.root}/{path}"))
        written = spark.read.schema(self.schema).parquet(f"{self.root}/{path}").select(*self.keys).distinct()
        return written.select(self._folder().alias("part"), F.concat(F.lit(f"{path}/part="), self._folder()).alias("path"), *self.keys).collect()

    def switch(self, spark: SparkSession, new: Iterable[Row], gone: Iterable[Row] = ()) -> None:
        """Let the ``new`` partitions count from now on, and those of ``gone`` no more."""
        number, current = self._newest(spark)
        replaced = {row.part for row in [*new, *gone]}
        listed = [row for row in current if row.part not in replaced] + list(new)
        mark = (None, None, *[None for _ in self.keys], number + 1)  # an empty table has a snapshot too
        rows = [(row.part, row.path, *[row[key] for key in self.keys], number + 1) for row in listed]
        spark.createDataFrame([*rows, mark], self._manifest()).coalesce(1).write.mode("append").parquet(f"{self.root}/snapshots")

    def replace(self, rows: DataFrame, gone: Iterable[Row] = ()) -> None:
        """Replace the partitions found in ``rows``, and drop the others listed in ``gone``."""
        self.switch(rows.sparkSession, self.write_beside(rows), gone)

    def replaced_folders(self, spark: SparkSession) -> list[str]:
        """Every folder under ``root`` that counted once and does no more."""
        listed = {row.path for row in self._snapshots(spark).where("path is not null").select("path").distinct().collect()}
        return sorted(listed - {row.path for row in self.partitions(spark)})
