"""Near-duplicate texts: a join on the Jaccard similarity of word n-gram sets.

Each text's n-gram set gets a MinHash signature, cut into bands.  The number of
bands and of rows in each is chosen for a target recall at the threshold.
Texts that share a band hash are candidates; groups of candidates are brought
together, and every pair in a group is verified on the full n-gram sets.

Equal sets are one class from the start, so exact copies cost nothing further,
however many there are.  A large group of candidates is dealt into blocks, and
each pair of blocks is verified on its own.  Pairs never become rows: each
block reports, per text, how many links it found and the smallest linked text.

Defined results: words are compared as they are.  A text of fewer than ``n``
words is one n-gram.  A text without words (null, empty, white space) links with
nothing.  Equal texts are linked.  A row that repeats a document id counts as one
more copy; a row without an id links with its copies only.  Empty tables give empty
results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.llm.common import documents, saved
from cumulake.operators.components import connected_components
from cumulake.llm.groups import dealt, verified_links
from cumulake.llm.words import mix, ngram_hashes, text_bytes, word_hashes
from cumulake.operators.joins import join_small

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9995
HASHES = 256
ROWS_OUT = 1000


def banding(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective that find a pair at ``similarity`` with chance ``recall``."""
    fits = [r for r in range(1, hashes + 1) if 1 - (1 - similarity**r) ** (hashes // r) >= recall]
    rows = max(fits, default=1)
    return hashes // rows, rows


def _signatures(n: int, bands: int, rows: int):
    """Arrow function: for each text, two hashes of its n-gram set, the set's size and its band hashes."""
    factor = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
    names = ["doc_id", "set_a", "set_b", "n_grams", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(at, ROWS_OUT)
                words, bounds = word_hashes(*text_bytes(part.column("text")))
                sets, keys = np.zeros((part.num_rows, 3), dtype=np.uint64), []
                for i in np.flatnonzero(np.diff(bounds)):
                    grams = np.unique(ngram_hashes(words[bounds[i] : bounds[i + 1]], n))
                    low = (grams >> np.uint64(32)).astype(np.uint32)
                    least = np.full(len(factor), 0xFFFFFFFF, dtype=np.uint32)
                    for k in range(0, len(low), 2048):
                        rolled = low[k : k + 2048] * factor[:, None]
                        rolled ^= rolled >> np.uint32(15)
                        rolled *= np.uint32(0x2C1B3C6D)
                        least = np.minimum(least, rolled.min(axis=1))
                    wide = mix(least.astype(np.uint64).reshape(bands, rows) + np.arange(rows, dtype=np.uint64) * np.uint64(1 << 32))
                    keys.append(mix(wide.sum(axis=1, dtype=np.uint64) ^ salt).view(np.int64))
                    sets[i] = grams.sum(dtype=np.uint64), mix(grams).sum(dtype=np.uint64), len(grams)
                flat, sets = np.concatenate([np.zeros(0, np.int64), *keys]), sets.view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.where(sets[:, 2] > 0, bands, 0))])
                columns = [pa.array(c) for c in sets.T.copy()]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, lists], names=names)

    return run


def _ngram_sets(n: int):
    """Arrow function: the sorted n-gram hashes of each text, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(at, ROWS_OUT)
                words, bounds = word_hashes(*text_bytes(part.column("text")))
                grams = [
                    np.unique(ngram_hashes(words[a:b], n)).tobytes() for a, b in zip(bounds[:-1], bounds[1:])
                ]
                columns = [part.column(c) for c in part.schema.names if c != "text"]
                names = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(grams, pa.binary())], names=[*names, "grams"])

    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of ``sets``."""
    every, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # An n-gram that one text has adds to no pair.
    column = np.cumsum(times > 1) - 1
    shared = times[place] > 1
    owner, place = owner[shared], column[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for begin in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(place, [begin, begin + 4096])
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[a:b], place[a:b] - begin] = 1
        counts += has @ has.T
    return counts


def _similar(similarity: float):
    """Which pairs of members, given by their n-gram sets, are similar enough."""

    def linked(members: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in members["grams"]]
        sizes = np.array([len(s) for s in sets])
        return common_counts(sets) * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-6

    return linked


def near_duplicates(docs: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): its ``class_id`` and ``n_links``.

    ``class_id`` is the smallest document id that links lead to, itself included.
    ``n_links`` counts the other rows whose n-gram sets are similar enough.
    """
    texts = docs.select("doc_id", "text")
    bands, rows = banding(similarity, recall)
    signature = "doc_id long, set_a long, set_b long, n_grams long, bands array<long>"
    sets = saved(texts.mapInArrow(_signatures(n, bands, rows), signature))
    same = ["set_a", "set_b"]
    classes = saved(
        sets.where("n_grams > 0")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.min("n_grams").alias("size"))
    )

    firsts = classes.select(*same, F.col("first").alias("doc_id"))
    keys = sets.join(firsts, [*same, "doc_id"], "left_semi").select("doc_id", F.explode("bands").alias("key"))
    heads = keys.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    edges = keys.join(heads, "key").where("doc_id > head").select("doc_id", "head")
    groups = connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))

    members = groups.join(classes.select(F.col("first").alias("doc_id"), "copies", "size"), "doc_id")
    placed = dealt(members.withColumnRenamed("doc_id", "id"))
    found = join_small(texts.withColumnRenamed("doc_id", "id"), placed, "id").mapInArrow(
        _ngram_sets(n), "id long, group long, copies long, blocks int, block int, grams binary"
    )
    links, reached = verified_links(found, _similar(similarity))

    outcome = (
        classes.join(links, F.col("first") == F.col("id"), "left")
        .join(reached, F.col("first") == F.col("node"), "left")
        .select(
            *same,
            F.coalesce("component", "first").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    return (
        sets.select("doc_id", F.when(F.col("n_grams") > 0, F.col("set_a")).alias("set_a"), "set_b")
        .join(outcome, same, "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that share an id stay or go together.  Rows without an id stay.
    """
    first = F.bool_or(F.col("doc_id") == F.col("class_id"))
    gone = near_duplicates(docs, **options).groupBy("doc_id").agg(first.alias("first")).where("not first")
    return docs.join(gone, "doc_id", "left_anti")


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document, by the similarity of five-word sets."""
    return near_duplicates(documents(spark, root, "doc_id", "text"))
