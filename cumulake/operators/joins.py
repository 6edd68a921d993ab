"""Joins of data with small per-file or per-key tables.

Spark estimates a side's size from file sizes, and a gzip-compressed scan
can look small enough to broadcast although it holds all the data.  These
helpers count the small side first (it is metadata: one row per file or per
key) and broadcast it only under a row bound; above the bound they ask for a
sort-merge join, so the data side is never broadcast.  Counting runs the small
side's plan, so one that is expensive to compute is saved before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# About 200 bytes per metadata row: 200,000 rows stay near 40 MB per executor.
BROADCAST_MAX_ROWS = 200_000


def checked_small_side(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when it has at most ``max_rows`` rows, else a merge hint."""
    if small.count() <= max_rows:
        return small.hint("broadcast")
    return small.hint("merge")


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a table of bounded size (``how`` as seen from ``big``)."""
    return big.join(checked_small_side(small, max_rows), on, how)
