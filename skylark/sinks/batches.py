"""Tables that grow by whole batches, for incremental and streaming jobs.

A commit writes its rows into a new, uniquely named run folder, one part per
batch, and then names the batches and the run in an append-only log.  Readers
see logged parts only.  A stop between the two steps leaves a run that no log
row names; it is never read, and the repeated commit writes a new one.  A batch
named in the log is not applied again.  Nothing stored is ever rewritten:
rows of different batches are merged when they are read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchStore:
    """Named outputs of many batches under one folder of shared storage."""

    LOG_SCHEMA = "batch string, run string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def applied(self) -> DataFrame:
        """The committed batches with the run that wrote each."""
        return self._read("_log", self.LOG_SCHEMA)

    def has(self, batch) -> bool:
        return not self.applied().where(F.col("batch") == str(batch)).isEmpty()

    def pending(self, rows: DataFrame, name: Column) -> DataFrame:
        """The rows of batches that are not committed, with their ``batch``.

        Rows whose ``name`` is null or empty form a batch called ``-``.
        """
        named = rows.withColumn("batch", F.coalesce(F.nullif(name.cast("string"), F.lit("")), F.lit("-")))
        return named.join(self.applied().select("batch"), "batch", "left_anti")

    def commit(self, batches: DataFrame, outputs: dict[str, DataFrame]) -> None:
        """Write the rows of all ``outputs`` by their ``batch`` and log ``batches``.

        The log rows of one commit land in one file, so its batches are applied
        together or not at all.
        """
        run = uuid.uuid4().hex
        for name, rows in outputs.items():
            rows.write.partitionBy("batch").parquet(f"{self.root}/{name}/run={run}")
        (batches.select("batch").distinct().withColumn("run", F.lit(run))
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_log"))

    def read(self, name: str, schema: str) -> DataFrame:
        """All committed rows of an output, with their ``batch``."""
        stored = self._read(name, f"{schema}, run string, batch string")
        return stored.join(self.applied(), ["run", "batch"], "left_semi").drop("run")
