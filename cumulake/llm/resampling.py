"""Resampling documents towards a target distribution.

Words fall into buckets by hash.  A bucket's gain is the log ratio of its share in
the target texts to its share in all documents; the gains are one array, and a
document's weight is the sum of its words' gains.  Adding Gumbel noise, drawn from a
hash of the document's id, to the weight and taking the highest scores draws
documents without replacement in proportion to their importance.

The lowest score drawn is found without sorting all documents.  Every partition
names the median of the keys it still holds, and the median of these, weighted by
how many keys each partition holds, has at least a quarter of all remaining keys on
either side.  Counting the keys up to it tells which side can go.  Rounds repeat
until the exact cutoff key is left.  Only the documents drawn are then sorted.

Defined results: null texts, and texts without words, have no features and weight 0.
Rows without an id get no score and are never drawn.  Equal scores go by the smaller
id.  Rows that repeat an id are scored and drawn each on their own.  No target text
makes all words equally likely there.  Empty tables give empty results.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cumulake.llm.common import documents, saved
from cumulake.llm.words import text_bytes
from cumulake.operators.joins import join_small
from cumulake.sources.tables import read_table

BUCKETS = 10_000
RUN_WORDS = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
BLOCK = 1 << 20
KEPT_WORDS = 1 << 20
# Letters become lower case, and every ASCII character that is no letter or digit becomes a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class _Values(dict):
    """A value for each feature, worked out when it is first met."""

    def __init__(self, value: Callable[[int], int], buckets: int):
        super().__init__()
        self.value, self.buckets = value, buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[feature] = self.value(zlib.crc32(feature) % self.buckets)
        return found


def features(text: bytes, longest: int = RUN_WORDS) -> Iterator[tuple[int, list[bytes]]]:
    """Word counts and runs of 1 to ``longest`` words, block by block so that long texts need little memory."""
    at, before = 0, []
    while at < len(text):
        block = text[at : at + BLOCK].translate(WORD_BYTES)
        if at + BLOCK < len(text):
            # End the block where a word ends.
            size, end = BLOCK, block.rfind(b" ") + 1
            while not end and at + size < len(text):
                more = text[at + size : at + size + BLOCK].translate(WORD_BYTES)
                end = size + more.find(b" ") + 1 if b" " in more else 0
                block, size = block + more, size + BLOCK
            block = block[: end or len(block)]
        at += len(block)
        new = block.split()
        words, found = before + new, list(new)
        for run in range(2, longest + 1):
            start = max(0, len(before) - run + 1)
            found += map(b" ".join, zip(*(words[start + k :] for k in range(run))))
        before = words[max(0, len(words) - longest + 1) :] if longest > 1 else []
        yield len(new), found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = RUN_WORDS) -> np.ndarray:
    """How many features of all ``texts`` (``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, counts = _Values(int, buckets), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                for _, found in features(data[start:end].tobytes(), longest):
                    places = np.fromiter(map(bucket.__getitem__, found), np.int64, len(found))
                    counts += np.bincount(places, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``source``, each counted once more."""
    all_source, all_target, buckets = int(source.sum()), int(target.sum()), len(source)
    return [
        math.floor(1000 * math.log(float((t + 1) * (all_source + buckets)) / float((s + 1) * (all_target + buckets))))
        for s, t in zip(source.tolist(), target.tolist())
    ]


def _weights(spark: SparkSession, gains: list[int], longest: int):
    """A function from a text column to its ``n_words``, ``n_features`` and ``weight``."""
    shared = spark.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gain = _Values(shared.value.__getitem__, len(shared.value))
        for texts in batches:
            data, bounds = text_bytes(texts)
            out = np.zeros((3, len(texts)), dtype=np.int64)
            for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                for n_words, found in features(data[start:end].tobytes(), longest):
                    out[:, i] += n_words, len(found), sum(map(gain.__getitem__, found))
            yield pa.StructArray.from_arrays([pa.array(x) for x in out], ["n_words", "n_features", "weight"])

    # The signature tells Spark that one call serves all batches of a task.
    weigh.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(weigh, "n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variate, drawn from a hash of the id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))


KEY = ["behind", "doc_id", "row"]
Key = tuple[int, int, int]


def _before(keys: list[np.ndarray], key: Key) -> int:
    """How many of the sorted ``keys`` come before ``key``."""
    low, high = 0, len(keys[0])
    for column, value in zip(keys, key):
        low, high = (low + int(np.searchsorted(column[low:high], value, side)) for side in ("left", "right"))
    return low


def cutoff_key(keys: DataFrame, wanted: int) -> Key | None:
    """The key in place ``wanted`` (from 1) of ``keys``, whose columns are ``KEY`` and whose partitions are sorted by them."""

    def split(low: Key | None, pivot: Key | None, high: Key | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [[b.column(c).to_numpy() for c in KEY] for b in batches]
            columns = [np.concatenate(c) for c in zip(*held)] or [np.zeros(0, np.int64)] * 3
            # Keys equal to a bound are out; each key is unique, so one place is skipped.
            start = _before(columns, (*low[:2], low[2] + 1)) if low else 0
            end = _before(columns, high) if high else len(columns[0])
            middle = _before(columns, pivot) if pivot else end
            after = _before(columns, (*pivot[:2], pivot[2] + 1)) if pivot else end
            rows = []
            for side, first, last in ((0, start, middle), (1, after, end)):
                if last > first:
                    rows.append((side, last - first, *(int(c[(first + last - 1) // 2]) for c in columns)))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], names=["side", "n", *KEY])

        return run

    low = pivot = high = None
    while True:
        medians = keys.mapInArrow(split(low, pivot, high), "side long, n long, behind long, doc_id long, row long").collect()
        if pivot:
            # The keys up to the pivot, itself included, tell on which side the cutoff is.
            up_to = 1 + sum(r["n"] for r in medians if r["side"] == 0)
            if wanted == up_to:
                return pivot
            side = int(wanted > up_to)
            low, high, wanted = (pivot, high, wanted - up_to) if side else (low, pivot, wanted)
            medians = [r for r in medians if r["side"] == side]
        held, total = 0, sum(r["n"] for r in medians)
        if not 0 < wanted <= total:
            return None
        for row in sorted(medians, key=lambda r: tuple(r[c] for c in KEY)):
            held += row["n"]
            if 2 * held >= total:
                pivot = tuple(row[c] for c in KEY)
                break


def with_rank(drawn: DataFrame) -> DataFrame:
    """``row`` and ``rank`` (from 1) of rows with the columns ``KEY``, in their order: sorted by ranges, then counted across them."""
    place = F.monotonically_increasing_id()
    ordered = saved(drawn.repartitionByRange(*KEY).sortWithinPartitions(*KEY).select("row", place.alias("place")))
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    parts = ordered.groupBy(part.alias("part")).count()
    ahead = F.coalesce(F.sum("count").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    counted = join_small(ordered.withColumn("part", part), parts.select("part", ahead.alias("ahead")), "part")
    return counted.select("row", (F.col("ahead") + within + 1).alias("rank"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    longest: int = RUN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (``doc_id``, ``text``) with at least ``min_words`` words, to resemble ``target`` (``text``).

    Every document comes back with ``n_features``, ``weight``, ``score`` and its
    ``rank`` among those drawn (null: not drawn).
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    weighed = docs.select("doc_id", _weights(docs.sparkSession, gains, longest)("text").alias("of"))
    behind = -(F.col("of.weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = saved(
        weighed.select("doc_id", "of.n_words", "of.n_features", "of.weight", behind.alias("behind"))
        .withColumn("row", F.monotonically_increasing_id())
        .sortWithinPartitions(*KEY)
    )
    keys = scored.where(F.col("behind").isNotNull() & (F.col("n_words") >= min_words)).select(*KEY)
    last = cutoff_key(keys, keys.count() * percent // 100)
    up_to = F.struct(*KEY) <= F.struct(*[F.lit(x).cast("long") for x in last]) if last else F.lit(False)
    ranks = with_rank(keys.where(up_to))
    return scored.join(ranks, "row", "left").select("doc_id", "n_features", "weight", (-F.col("behind")).alias("score"), "rank")


def resample_query(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn to resemble the benchmark's texts, with the scores of all."""
    return resample(documents(spark, root, "doc_id", "text"), read_table(spark, root, "benchmark").select("text"))
