"""File sinks: CSV and Parquet outputs and the date-partitioned lake.

The lake is Parquet partitioned by ``year`` and ``report_date``.  Loads
replace whole ``report_date`` partitions with Spark's dynamic partition
overwrite: new files are staged in a hidden folder and each partition is
swapped in at commit, so a rerun after a stop at any point ends with the
same lake and readers never see a partly written partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.schema import CANONICAL_COLUMNS, LAKE_SCHEMA

LAKE_PARTITIONS = ["year", "report_date"]


def append_csv(df: DataFrame, path: str) -> None:
    """Append rows as CSV with a header (fields with commas or quotes quoted, quotes doubled)."""
    df.write.mode("append").options(header="true", escape='"').csv(path)


def archive_csv_gzip(df: DataFrame, path: str) -> None:
    """Store rows as gzip-compressed CSV with a header, replacing ``path``."""
    df.write.mode("overwrite").options(header="true", escape='"', compression="gzip").csv(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows as Parquet."""
    df.write.mode("append").parquet(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Replace ``path`` with CSV files holding a header line.

    Values are written as they are (no trimming), empty strings as ``""`` and
    fields holding commas or quotes quoted with doubled quotes.
    """
    df.write.mode("overwrite").options(
        header="true",
        escape='"',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("report_date"))


def by_partition(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by partition value before a partitioned write.

    The ``rebalance`` hint lets adaptive execution give each partition value
    about one file, split a value too large for one task and merge small ones,
    instead of every task writing a file into every partition folder.  It
    starts from the session's shuffle partition count, so small loads still
    write in parallel.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("rebalance", n, *cols)


def seed_lake(spark: SparkSession, rows: DataFrame, lake_uri: str) -> bool:
    """Create the lake from already typed rows unless a completed lake is there.

    A completed write leaves ``_SUCCESS``; without it the seed is written
    again from scratch, so an interrupted seed never survives.  Returns
    whether the seed was written.
    """
    if path_exists(spark, f"{lake_uri.rstrip('/')}/_SUCCESS"):
        return False
    seed = by_partition(with_year(rows), "report_date").write.mode("overwrite")
    seed.partitionBy(*LAKE_PARTITIONS).parquet(lake_uri)
    return True


def write_lake(df: DataFrame, lake_uri: str) -> None:
    """Replace the lake's ``report_date`` partitions present in ``df``; others are untouched."""
    (
        by_partition(with_year(df), "report_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LAKE_PARTITIONS)
        .parquet(lake_uri)
    )


def empty_partition(spark: SparkSession, lake_uri: str, day: dt.date) -> None:
    """Replace one ``report_date`` partition with no rows (an empty Parquet file)."""
    folder = f"{lake_uri.rstrip('/')}/year={day.year}/report_date={day.isoformat()}"
    spark.createDataFrame([], LAKE_SCHEMA).select(*CANONICAL_COLUMNS).write.mode("overwrite").parquet(folder)


def write_mart(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace an output table; ``single_file`` writes one file and no ``_SUCCESS`` marker.

    One file means one writing task, so it suits the small outputs only.
    """
    writer = (df.repartition(1) if single_file else df).write.mode("overwrite")
    if single_file:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(path)
