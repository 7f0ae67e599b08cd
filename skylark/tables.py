"""Locating the input tables of the jobs.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Query functions take that folder as an
argument, so the same code runs over any copy of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
