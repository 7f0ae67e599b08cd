from pyspark.sql import functions as F

from skylark.sinks.batches import BatchStore
from tests.helpers import rows_of


def numbers(spark, *rows):
    return spark.createDataFrame(rows, "batch string, n long")


def test_runs_that_were_not_logged_are_ignored(spark, scratch):
    store = BatchStore(spark, scratch)
    first = numbers(spark, ("b1", 1), ("b/2", 2))
    store.commit(first, {"x": first})
    # A stop after writing a run but before logging it leaves it behind.
    numbers(spark, ("b1", 99), ("b3", 99)).write.partitionBy("batch").parquet(f"{scratch}/x/run=stopped")
    assert rows_of(store.read("x", "n long").select("batch", "n")) == [("b/2", 2), ("b1", 1)]
    assert store.has("b1") and not store.has("b3")


def test_only_new_batches_are_pending(spark, scratch):
    store = BatchStore(spark, scratch)
    rows = spark.createDataFrame([("d1", 1), ("d2", 2), (None, 3), ("", 4)], "day string, n long")
    assert store.pending(rows, F.col("day")).count() == 4
    store.commit(numbers(spark, ("d1", 0), ("-", 0)), {})
    assert rows_of(store.pending(rows, F.col("day")).select("n")) == [(2,)]


def test_outputs_without_rows(spark, scratch):
    store = BatchStore(spark, scratch)
    assert rows_of(store.read("x", "n long")) == []
    store.commit(numbers(spark, ("b1", 0)), {"x": numbers(spark).limit(0)})
    assert rows_of(store.read("x", "n long")) == [] and store.has("b1")
