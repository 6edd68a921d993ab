"""Reading daily CSV reports.

Reports are CSV text with a header, plain or gzip (chosen by the file
extension).  Quoted fields may hold commas and doubled quotes.  Every field
is read as a string; typing happens in :mod:`cumulake.operators.conform`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulake.functions.scalars import date_lit, report_date_from_name
from cumulake.operators.joins import join_small
from cumulake.schema import CANONICAL_SCHEMA

# Quoting as the feeds publish it: '"' quotes a field, '""' is a quote inside one.
CSV_OPTIONS = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}


BOM = "﻿"


def without_bom(df: DataFrame) -> DataFrame:
    """Header names with a leading UTF-8 byte-order mark removed."""
    renames = {c: c[len(BOM):] for c in df.columns if c.startswith(BOM)}
    return df.withColumnsRenamed(renames) if renames else df


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """One day's report (or any CSV files) with header names; every column a string."""
    return without_bom(spark.read.options(**CSV_OPTIONS).csv(path))


def read_report_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV file in a folder as one table, gzip or plain.

    The header of each file is checked against the first file's, so files
    whose columns are in another order fail instead of silently swapping.
    """
    return without_bom(spark.read.options(**CSV_OPTIONS, enforceSchema="false").csv(f"{root.rstrip('/')}/*"))


def report_date_of_path(path: Column) -> Column:
    """The report date in the file (or folder) name of a report path."""
    return report_date_from_name(F.regexp_extract(path, r"(\d{2}-\d{2}-\d{4})\.csv(\.gz)?[^/]*/?[^/]*$", 1))


def read_report_range(
    spark: SparkSession, root: str, start: dt.date | str, end: dt.date | str, header_check: bool = True
) -> DataFrame:
    """The reports under ``root`` whose ``MM-DD-YYYY`` name lies in ``[start, end]``.

    One scan; ``report_date`` comes from each file's path, and the date filter
    runs on that column.  With ``header_check`` every file's header must match.
    """
    opts = dict(CSV_OPTIONS, enforceSchema="false" if header_check else "true")
    df = without_bom(spark.read.options(**opts).csv(f"{root.rstrip('/')}/*"))
    dated = df.withColumn("report_date", report_date_of_path(F.col("_metadata.file_path")))
    return dated.where((F.col("report_date") >= date_lit(start)) & (F.col("report_date") <= date_lit(end)))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType = CANONICAL_SCHEMA) -> DataFrame:
    """Conformed CSV bound to ``schema`` by position; a bad field becomes null and the row stays."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def decoded_path() -> Column:
    """The path of the file a row came from, without the escapes that Spark puts in it."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def number_lines(spark: SparkSession, root: str, names: str = "*") -> DataFrame:
    """Every line of the files at ``root/<feed>/<file name>``, with ``n``, a number of its own that rises within a block of a file.

    ``starts`` is true in a file's first block, so its least ``n`` is the file's first line.
    ``names`` is a glob for the file names to read.
    """
    # Row numbers rise within a partition, and a file's first block lies in one partition.
    return _lines_under(spark, root, names, (F.col("_metadata.file_block_start") == 0).alias("starts")).withColumn(
        "n", F.monotonically_increasing_id()
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """One row per file of some numbered lines: ``feed``, ``file_name``, its first line, ``header``, and that line's ``n``."""
    return lines.where("starts").groupBy("feed", "file_name").agg(F.min_by("line", "n").alias("header"), F.min("n").alias("n"))


def _lines_under(spark: SparkSession, root: str, names: str, *more: Column) -> DataFrame:
    """Every line of the files at ``root/<feed>/<file name>``, with ``feed``, ``file_name`` and ``more`` about its file."""
    # Globbing the feed folders (not the files) keeps file listing on the driver.
    text = spark.read.options(lineSep="\n", pathGlobFilter=names).text(f"{root.rstrip('/')}/*")
    parts = F.split(decoded_path(), "/")
    return text.select(
        F.element_at(parts, -2).alias("feed"), F.element_at(parts, -1).alias("file_name"), F.col("value").alias("line"), *more
    )


def _is_header() -> Column:
    """Whether ``line`` equals ``header``; readers drop a byte-order mark at the start of a file."""
    return F.ltrim(F.col("line"), F.lit(BOM)) == F.ltrim(F.col("header"), F.lit(BOM))


def read_landed_reports(spark: SparkSession, root: str, headers: DataFrame, width: int) -> DataFrame:
    """Every data line under ``root/<feed>/<file name>`` as positional fields, blank lines included.

    ``headers`` has the ``feed``, ``file_name`` and ``header`` of each file to
    read, how many of its lines are ``headings``, and what else its rows need.  The
    first line of a file is its header; later lines like it are data.  ``fields`` is
    an array of ``width`` strings, so every file can be mapped by its own header.
    """
    key = ["feed", "file_name"]
    # Parsed before the join: filters on typed values reach the join, and would repeat the parsing there.
    data = join_small(parse_lines(_lines_under(spark, root, "*"), width), headers, key).where(~_is_header())
    # Text readers do not number lines, but lines equal to the header are all alike, so all but one of them are data.
    again = headers.where("headings > 1").withColumn("line", F.ltrim("header", F.lit(BOM)))
    again = again.withColumn("nth", F.explode(F.sequence(F.lit(2), F.col("headings")))).drop("nth")
    return data.unionByName(parse_lines(again, width))


def parse_lines(lines: DataFrame, width: int, line_col: str = "line") -> DataFrame:
    """CSV lines already held in a table, parsed into ``fields`` exactly as the file reader does."""
    ddl = ", ".join(f"_c{i} string" for i in range(max(int(width), 1)))
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    parsed = lines.withColumn("__parsed", F.from_csv(F.col(line_col), ddl, opts))
    fields = F.array(*[F.col(f"__parsed._c{i}") for i in range(max(int(width), 1))])
    return parsed.withColumn("fields", fields).drop("__parsed")
