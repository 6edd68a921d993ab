"""Reading Parquet tables and the lake.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``.  The lake is a Parquet dataset, optionally partitioned by
``year`` and ``report_date``; it is read on any Hadoop file system URI, with
the connector configured on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulake.schema import LAKE_COLUMNS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the tables folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_lake(spark: SparkSession, uri: str) -> DataFrame:
    """All rows of a lake, with the ten lake columns (partition folders become columns)."""
    return spark.read.parquet(uri).select(*LAKE_COLUMNS)


def lake_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ``lake_rows`` table of a tables folder."""
    return read_table(spark, root, "lake_rows").select(*LAKE_COLUMNS)
