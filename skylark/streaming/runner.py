"""Shared pieces of the streaming jobs.

Sources are folders where Parquet files land over time, with a glob pattern for
the files of one feed, or whole tables.  Every job keeps its offsets (and, for
aggregates, its state) in a checkpoint folder, so a restarted job resumes
where it stopped.  Sinks are written from ``foreachBatch`` and logged by
micro-batch id: a batch that is replayed after a failure is recognised as
committed and skipped, so no row is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skylark.sinks.batches import BatchStore


def file_stream(spark: SparkSession, source_dir: str, pattern: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files matching ``pattern`` in ``source_dir``, oldest
    first.

    ``max_files_per_trigger`` bounds a micro-batch; without it, each takes all
    files that have landed.
    """
    return (_reader(spark, schema, max_files_per_trigger)
            .option("pathGlobFilter", pattern).parquet(source_dir))


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table of a table folder, one file or a folder of part files.

    The last letter stands in brackets because Spark streams a single file only
    through a pattern.
    """
    return (_reader(spark, schema, max_files_per_trigger)
            .parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]"))


def _reader(spark: SparkSession, schema: StructType, max_files_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def run_until_caught_up(stream: DataFrame, checkpoint_dir: str,
                        handle_batch: Callable[[DataFrame, int], None],
                        output_mode: str = "append") -> None:
    """Process everything available now, then stop.

    A scheduled job calls this repeatedly; a long-running service would use
    a processing-time trigger instead.
    """
    query = (stream.writeStream
             .outputMode(output_mode)
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(handle_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_running_totals(table_root: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that stores the running values of updated keys.

    In update mode each micro-batch carries the full running values of the
    keys it changed, so a key's row in its latest batch is the current one (see
    :func:`latest_totals`).  A replayed batch is skipped.
    """
    return write_batch_outputs(table_root, lambda batch: {"totals": batch})


def latest_totals(spark: SparkSession, table_root: str, keys: list[str], schema: str) -> DataFrame:
    """The current row of every key that :func:`upsert_running_totals` stored."""
    rows = BatchStore(spark, table_root).read("totals", schema)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = F.max_by(F.struct(*values), F.col("batch").cast("long")).alias("latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def write_batch_outputs(root: str, derive: Callable[[DataFrame], dict[str, DataFrame]]
                        ) -> Callable[[DataFrame, int], None]:
    """A batch handler that writes the outputs ``derive(batch)`` returns.

    A batch with several outputs is persisted so the source is read once.
    Batches are logged by id, so a replayed one is skipped and no row is
    written twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch.sparkSession, root)
        if store.has(batch_id):
            return
        named = batch.sparkSession.createDataFrame([(str(batch_id),)], "batch string")
        outputs = {name: rows.withColumn("batch", F.lit(str(batch_id))) for name, rows in derive(batch).items()}
        if len(outputs) > 1:
            batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.commit(named, outputs)
        finally:
            if len(outputs) > 1:
                batch.unpersist()
    return handle


def read_output(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All committed rows of one output of a stream."""
    return BatchStore(spark, root).read(name, schema).drop("batch")
