"""Helpers that the operators share: table reading, words and column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.sinks.workspace import saved
from cumulake.sources.tables import read_table

__all__ = ["WORD", "documents", "packed", "saved", "unpacked", "word_count"]

# A word is a run of characters other than a space, tab, line feed, vertical tab, form feed or carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a tables folder, with the named columns (all when none is named)."""
    table = read_table(spark, root, "documents")
    return table.select(*columns) if columns else table


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns beside one column that holds all others, so new columns cannot clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in columns]
    return docs.select(*columns, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def unpacked(df: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    """The columns of ``docs`` again, from rows that :func:`packed` made with the same ``columns``."""
    return df.select(*[F.col(c if c in columns else f"_others.`{c}`").alias(c) for c in docs.columns])
