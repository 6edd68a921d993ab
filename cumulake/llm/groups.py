"""Verifying all pairs inside groups of candidates, however large a group is.

A group is dealt into blocks of bounded size, and every pair of blocks meets in a
task of its own.  Pairs never become rows: each task reports, per member, how many
links it found and the smallest member it reaches by them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulake.llm.common import saved
from cumulake.operators.components import connected_components

BLOCK_ROWS = 256
BLOCK_SIZE = 1_000_000


def dealt(members: DataFrame, block_rows: int = BLOCK_ROWS, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``members`` (``id``, ``group``, ``size`` and any others) with the number of ``blocks`` of its group and its ``block``."""
    blocks = members.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / block_rows, F.sum("size") / block_size)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    return saved(members.join(blocks, "group").withColumn("block", block).drop("size"))


def verified_links(members: DataFrame, linked: Callable[[pa.Table], np.ndarray]) -> tuple[DataFrame, DataFrame]:
    """Links inside each group of ``members``, as :func:`dealt` placed them, with ``copies`` and what ``linked`` reads.

    ``linked`` gets some members and returns the matrix of which pairs are linked.
    The results are ``id`` and ``links`` (copies linked directly), and the ``node``
    and ``component`` of all members with links.
    """

    def verify(table: pa.Table) -> pa.Table:
        ids, once = np.unique(table["id"].to_numpy(), return_index=True)
        table = table.take(once)
        links = linked(table)
        np.fill_diagonal(links, False)
        block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
        if low[0] != high[0]:
            # Pairs within one block are counted where that block meets itself.
            links &= block[:, None] != block
        label = ids.copy()
        while True:
            reached = np.minimum(label, np.where(links, label, np.iinfo(np.int64).max).min(axis=1))
            if (reached == label).all():
                break
            label = reached
        return pa.table({"id": ids, "links": links @ table["copies"].to_numpy(), "reached": label})

    pairs = (
        members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other", "blocks")
    )
    found = saved(pairs.groupBy("group", "low", "high").applyInArrow(verify, "id long, links long, reached long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return links, connected_components(found.where("reached < id").select("id", "reached"))
