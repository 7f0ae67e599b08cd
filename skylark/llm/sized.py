"""Tables kept in shared storage, and joins that broadcast only small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.session import fresh_folder, small_batches

#: Rows up to which a narrow table (a few numbers a row) is broadcast.
BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    The result is computed once, whatever reads it later, and a lost executor
    cannot take parts of it away.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_narrow(big: DataFrame, narrow: DataFrame, keys, how: str = "inner",
                limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a stored narrow table without moving ``big``, if the
    table has at most ``limit`` rows; otherwise Spark shuffles both."""
    if narrow.limit(limit + 1).count() <= limit:
        narrow = F.broadcast(narrow)
    return big.join(narrow, keys, how)


#: Keys of a join that are broadcast because they are frequent.
FREQUENT_KEYS = 100_000


def join_weighted(big: DataFrame, table: DataFrame, key: str, weight: str, total: int) -> DataFrame:
    """Inner join with a table that has one row per key, however uneven the keys.

    ``weight`` tells how many of the ``total`` rows of ``big`` hold the key.  At most
    :data:`FREQUENT_KEYS` keys can have more than that share of all rows; they are
    broadcast.  The others are shuffled, so no task gets many rows of one key.
    ``big`` is read twice.
    """
    often = F.col(weight) * FREQUENT_KEYS > total
    frequent = F.broadcast(table.where(often).drop(weight))
    rest = big.join(F.broadcast(table.where(often).select(key)), key, "left_anti")
    return big.join(frequent, key).unionByName(rest.join(table.where(~often).drop(weight), key))
