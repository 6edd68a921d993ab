"""Hard negatives for contrastive training, by exact integer scores from lookup tables.

Components become whole numbers (``floor(256 * x)``).  For an anchor, a table per
group of eight dimensions holds the sum of every subset of its eight components.
A candidate keeps one bit plane per binary digit, so eight of its dimensions are
one byte of a plane, and that byte finds the right subset sum at once.  Adding the
sums of all groups, plane by plane with a shift between them, gives the exact
inner product.

Anchors and candidates are dealt into blocks, and each pair of blocks meets in a
task of its own, which reports only the best rows of each anchor.  A common label
is spread over all blocks.  The first pass scores an anchor against rows of its own
label and finds its positives.  The second scores it against all other rows and
keeps those whose score lies in the wanted range below a positive's.

Defined results: rows without an id or label, and rows whose vector is null or
holds a null or non-finite component, take no part.  Missing components of shorter
vectors count as 0.  Scores are exact while they fit in 64 bits.  Equal scores go
by the smaller id.  Each row that repeats an id is a row of its own, as an anchor
too.  Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cumulake.llm.common import saved

SCALE = 256
ANCHOR_ROWS = 4096
CANDIDATE_ROWS = 32768
TOGETHER = 64
CHUNK = 2048
FOUND = "anchor long, place int, row long, id long, score long"


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Bytes by row, plane (lowest first) and group of eight dimensions; the top plane holds the signs."""
    return np.stack([np.packbits((vectors >> k & 1).astype(np.uint8), axis=1, bitorder="little") for k in range(planes)], axis=1)


def from_planes(packed: np.ndarray) -> np.ndarray:
    """The whole numbers that :func:`bit_planes` packed."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    powers = 1 << np.arange(packed.shape[1], dtype=np.int64)
    powers[-1] = -powers[-1]
    return np.einsum("rpd,p->rd", bits, powers)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Table by group of eight dimensions, subset (as a byte) and anchor: the sum of the anchor's components in the subset."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    table = np.zeros((len(groups), 256, len(anchors)), dtype=anchors.dtype)
    for k in range(8):
        table[:, 1 << k : 2 << k] = table[:, : 1 << k] + groups[:, k, None]
    return table


def scores(anchors: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner product of every anchor (whole numbers) with every candidate (its planes)."""
    planes = packed.shape[1]
    largest = np.abs(anchors.astype(np.float64)).sum(axis=1).max(initial=0) * 2.0**planes
    table = subset_sums(anchors.astype(np.int32 if largest < 2**31 else np.int64))
    out = np.empty((len(anchors), len(packed)), dtype=np.int64)
    for at in range(0, len(packed), CHUNK):
        some = packed[at : at + CHUNK]
        total = np.zeros((len(some), len(anchors)), dtype=table.dtype)
        looked_up = np.empty_like(total)
        for plane in range(planes - 1, -1, -1):
            total <<= 1
            for group, sums in enumerate(table):
                np.take(sums, some[:, plane, group], axis=0, out=looked_up, mode="clip")
                total += looked_up
            if plane == planes - 1:
                np.negative(total, out=total)
        out[:, at : at + len(some)] = total.T
    return out


def _best(values: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """Which of the ``allowed`` places hold the highest values; equal ones in order of place."""
    if len(allowed) > most:
        least = np.partition(values[allowed], -most)[-most]
        allowed = allowed[values[allowed] >= least]
    return allowed[np.argsort(-values[allowed], kind="stable")][:most]


def _met(planes: int, same_label: bool, pick: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Arrow function for one block of anchors and one of candidates.

    ``pick`` gets an anchor's place, the anchors, its scores and the candidates they
    belong to, and yields pairs of a place number and the chosen candidates.
    """

    def unpacked(table: pa.Table) -> np.ndarray:
        flat = np.frombuffer(b"".join(table["planes"].to_pylist()), dtype=np.uint8)
        return flat.reshape(len(table), planes, -1)

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(candidates):
            candidates = candidates.sort_by([("id", "ascending"), ("row", "ascending")])
            packed, vectors = unpacked(candidates), from_planes(unpacked(anchors))
            ids, rows, labels = (candidates[c].to_numpy() for c in ("id", "row", "label"))
            anchor_rows, anchor_labels = anchors["row"].to_numpy(), anchors["label"].to_numpy()
            for label in np.unique(anchor_labels).tolist():
                which = np.flatnonzero((labels == label) == same_label)
                of_label = np.flatnonzero(anchor_labels == label)
                for at in range(0, len(of_label) if len(which) else 0, TOGETHER):
                    some = of_label[at : at + TOGETHER]
                    for anchor, found in zip(some.tolist(), scores(vectors[some], packed[which])):
                        for place, best in pick(anchor, anchors, found, rows[which]):
                            chosen = which[best]
                            same = [np.full(len(best), x) for x in (anchor_rows[anchor], place)]
                            out.append([*same, rows[chosen], ids[chosen], found[best]])
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, types)], names=["anchor", "place", "row", "id", "score"])

    return run


def _ranked(found: DataFrame, most: int, *keys: str) -> DataFrame:
    """The first ``most`` of the rows that the blocks reported for each of ``keys``, with their ``rank``."""
    order = W.partitionBy(*keys).orderBy(F.col("score").desc(), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _blocks(rows: DataFrame, count: int, others: int, own: str, other: str) -> DataFrame:
    """``rows`` dealt into ``count`` blocks, each of them once for every one of the ``others`` blocks."""
    dealt = rows.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(count)).cast("int"))
    repeated = dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    # New names for the columns, since both sides of the later grouping come from one table.
    return repeated.toDF(*repeated.columns)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that ``is_anchor`` marks.

    Each anchor's positives are its best other rows of the same label.  A
    negative has another label and scores from ``least_percent`` to ``most_percent``
    of the positive.  Per anchor and positive the best negatives come back, as
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    rows = saved(
        vectors.where("vec_id is not null and label is not null")
        .where(~odd)
        .select(
            F.col("vec_id").alias("id"),
            F.col("label").cast("long").alias("label"),
            vector.alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    size = rows.agg(
        F.count("*").alias("n"),
        F.count_if("is_anchor").alias("anchors"),
        F.max(F.size("vector")).alias("dimensions"),
        F.max(F.array_max(F.transform("vector", lambda x: F.greatest(x, -x - 1)))).alias("largest"),
    ).first()
    planes, groups = int(size["largest"] or 0).bit_length() + 1, max(1, -(-(size["dimensions"] or 0) // 8))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            whole = np.zeros((len(batch), 8 * groups), dtype=np.int64)
            whole[np.arange(8 * groups) < lengths[:, None]] = batch.column("vector").flatten().to_numpy()
            packed = pa.array([x.tobytes() for x in bit_planes(whole, planes)], pa.binary())
            names = ["row", "id", "label", "is_anchor"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), packed], names=[*names, "planes"])

    packed = saved(rows.mapInArrow(pack, "row long, id long, label long, is_anchor boolean, planes binary"))
    # Blocks of bounded size, and enough of them to keep all cores busy.
    anchor_blocks = max(1, -(-size["anchors"] // ANCHOR_ROWS))
    candidate_blocks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-size["n"] // CANDIDATE_ROWS))
    anchors = packed.where("is_anchor").drop("is_anchor")
    candidates = _blocks(packed.drop("is_anchor"), candidate_blocks, anchor_blocks, "candidate_block", "anchor_block")

    def meet(anchors: DataFrame, same_label: bool, pick: Callable) -> DataFrame:
        dealt = _blocks(anchors, anchor_blocks, candidate_blocks, "anchor_block", "candidate_block")
        keys = ["anchor_block", "candidate_block"]
        return dealt.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(_met(planes, same_label, pick), FOUND)

    def best_of_label(anchor: int, anchors: pa.Table, found: np.ndarray, rows: np.ndarray) -> Iterator:
        others = np.flatnonzero(rows != anchors["row"][anchor].as_py())
        yield 0, _best(found, others, positives)

    def best_below(anchor: int, anchors: pa.Table, found: np.ndarray, rows: np.ndarray) -> Iterator:
        for place, score in enumerate(anchors["positive_scores"][anchor].as_py(), 1):
            low, high = -(-score * least_percent // 100), score * most_percent // 100
            yield place, _best(found, np.flatnonzero((found >= low) & (found <= high)), negatives)

    liked = saved(_ranked(meet(anchors, True, best_of_label), positives, "anchor"))
    scored = liked.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).getField("score").alias("positive_scores"))
    with_scores = anchors.join(scored, F.col("anchor") == F.col("row")).drop("anchor")
    hard = _ranked(meet(with_scores, False, best_below), negatives, "anchor", "place")
    anchor_ids = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    of_positive = liked.select(
        "anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return (
        hard.join(of_positive, ["anchor", "place"])
        .join(anchor_ids, "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
