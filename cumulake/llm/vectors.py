"""Near-duplicate embeddings, found by counting collisions in sorted projections.

Each vector gets one sorting key in each of many tables: the signs of a few random
projections, then the value of one more.  In a table sorted by that key, vectors
that share the signs and lie within a window around each other collide.  Pairs that
collide in enough tables are verified by their cosine.  Projections start from the
mean of all vectors, so a direction that all share does not crowd them together.
The number of tables follows from the number of vectors and from how far they
spread around their mean, so that pairs at the threshold collide often enough for
the wanted recall.

Tables are sorted by ranges of the key, so a common vector or a dense group is
spread over tasks.  A window that holds many vectors, as in a hot topic, makes them
one group at once.  Groups are verified whole: all their pairs meet in blocks, so no
link in a crowded place depends on the tables or on how many share it.

Defined results: vectors that are null, zero or hold null or non-finite components
link with nothing, nor do vectors of different lengths.  Equal vectors are one
class from the start.  A row that repeats a ``vec_id`` counts as one more copy.  Empty
tables give empty results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.llm.common import saved
from cumulake.operators.components import connected_components
from cumulake.llm.groups import dealt, verified_links
from cumulake.sources.tables import read_table

COSINE = 0.9
CELL_ROWS = 4
COLLISIONS = 2
RECALL = 0.99
FULL_WINDOW = 16
CROWDED = 1 << 32
BLOCK_VECTORS = 1024
KEYS = "id long, tab int, cell long, place double"
ROWS_OUT = 2000


def plan_tables(
    rows: int, cosine: float = COSINE, recall: float = RECALL, collisions: int = COLLISIONS, spread: float = 1.0
) -> tuple[int, int, float]:
    """Signs per key, number of tables and half the window's width, for ``rows`` vectors.

    At the threshold, a pair then collides in ``collisions`` tables with chance ``recall``.
    ``spread`` is the mean squared distance of the unit vectors from their mean.
    """
    # The cosine of such a pair as seen from the mean.
    seen = max(0.0, 1 - (1 - cosine) / max(spread, 1e-9))
    signs = min(60, max(1, round(math.log2(max(2, rows) / CELL_ROWS))))
    width = 2 * math.sqrt(2 - 2 * cosine)
    chance = (1 - math.acos(seen) / math.pi) ** signs * math.erf(math.sqrt(2))
    tables = collisions
    while sum(math.comb(tables, k) * chance**k * (1 - chance) ** (tables - k) for k in range(collisions)) > 1 - recall:
        tables += max(1, tables // 20)
    return signs, tables, width


def _matrix(vectors: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """Unit vectors, one per row."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def mean_vectors(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """How many ``vector`` rows have each length, and the mean of their unit vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column("vector")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                unit = _matrix(column.take(pa.array(np.flatnonzero(lengths == length))), length)
                sums[length] = sums.get(length, 0) + np.append(unit.sum(axis=0), len(unit))
        yield pa.RecordBatch.from_arrays([pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))], names=["sums"])

    total: dict[int, np.ndarray] = {}
    for row in vectors.select("vector").mapInArrow(add, "sums array<double>").collect():
        total[len(row["sums"]) - 1] = total.get(len(row["sums"]) - 1, 0) + np.array(row["sums"])
    return {length: (int(s[-1]), s[:-1] / s[-1]) for length, s in total.items()}


def _keys(signs: int, tables: int, means: dict[int, tuple[int, np.ndarray]]):
    """Arrow function: the key of each vector in each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(signs, dtype=np.int64)
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                if length not in drawn:
                    drawn[length] = np.random.default_rng(length).standard_normal((tables, length, signs + 1))
                which = np.flatnonzero(lengths == length)
                for at in range(0, len(which), ROWS_OUT):
                    some = batch.take(pa.array(which[at : at + ROWS_OUT]))
                    unit = _matrix(some.column("vector"), length) - means[length][1]
                    for table in range(tables):
                        seen = unit @ drawn[length][table]
                        yield pa.RecordBatch.from_arrays(
                            [
                                some.column("id"),
                                pa.array(np.full(len(unit), table, dtype=np.int32)),
                                pa.array((seen[:, :signs] > 0) @ powers * 4099 + length % 4099),
                                pa.array(seen[:, signs]),
                            ],
                            names=["id", "tab", "cell", "place"],
                        )

    return run


def _collisions(width: float):
    """Arrow function over sorted keys: pairs in each other's window, with how many collisions to count for them.

    Where a window is full, what lies in it is chained into one group by ``CROWDED`` collisions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            now = [batch.column(c).to_numpy() for c in ("id", "tab", "cell", "place")]
            kept = len(before[0]) if before else 0
            ids, tab, cell, place = now = [np.concatenate(x) for x in zip(before, now)] if before else now
            out = []
            for step in range(1, FULL_WINDOW + 1):
                a, b = slice(None, -step), slice(step, None)
                near = (tab[a] == tab[b]) & (cell[a] == cell[b]) & (place[b] - place[a] <= width)
                near[: max(0, kept - step)] = False
                out.append((ids[a][near], ids[b][near], np.flatnonzero(near)))
            # Whoever shares a full window is chained: step by step, and over its far end.
            counts = [np.ones(len(x[0]), dtype=np.int64) for x in out]
            counts[0][np.isin(out[0][2], out[-1][2])] = counts[-1][:] = CROWDED
            first, second = (np.concatenate([x[i] for x in out]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.minimum(first, second), np.maximum(first, second), np.concatenate(counts).astype(np.int64))],
                names=["a", "b", "n"],
            )
            before = [x[-FULL_WINDOW:] for x in now]

    return run


def _cosines(a: pa.Array, b: pa.Array) -> pa.Array:
    lengths = a.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros(len(a))
    for length in np.unique(lengths).tolist():
        which = np.flatnonzero(lengths == length)
        out[which] = (_matrix(a.take(pa.array(which)), length) * _matrix(b.take(pa.array(which)), length)).sum(axis=1)
    return pa.array(out)


def _close(cosine: float):
    def linked(members: pa.Table) -> np.ndarray:
        unit = _matrix(members["vector"], len(members["vector"][0]))
        return unit @ unit.T >= cosine

    return linked


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``): ``n_links`` and ``component_id``.

    ``n_links`` counts the other rows with at least that cosine; ``component_id`` is
    the smallest id that links lead to, itself included.
    """
    vector = F.col("embedding").cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))
    hashes = [F.when(usable, F.xxhash64("embedding", F.lit(k))).alias(f"same_{k}") for k in (0, 1)]
    rows = vectors.select("vec_id", "embedding", *hashes)
    same = ["same_0", "same_1"]
    classes = saved(rows.where("same_0 is not null").groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    firsts = rows.join(classes.withColumnRenamed("first", "vec_id"), [*same, "vec_id"]).select(
        F.col("vec_id").alias("id"), "copies", vector.alias("vector")
    )
    firsts = saved(firsts.dropDuplicates(["id"]))

    means = mean_vectors(firsts)
    n = sum(count for count, _ in means.values())
    spread = sum(count * (1 - mean @ mean) for count, mean in means.values()) / max(1, n)
    signs, tables, width = plan_tables(n, cosine, recall, spread=float(spread))
    key = ["tab", "cell", "place", "id"]
    ordered = saved(firsts.mapInArrow(_keys(signs, tables, means), KEYS)).repartitionByRange(*key).sortWithinPartitions(*key)
    met = ordered.mapInArrow(_collisions(width), "a long, b long, n long")
    pairs = saved(met.groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= COLLISIONS))
    left, right = (firsts.select(F.col("id").alias(c), F.col("vector").alias(f"of_{c}")) for c in ("a", "b"))
    crowded = pairs.where(F.col("n") >= CROWDED).select("a", "b")
    close = pairs.where(F.col("n") < CROWDED).join(left, "a").join(right, "b").where(F.arrow_udf(_cosines, "double")("of_a", "of_b") >= cosine)

    groups = connected_components(close.select("a", "b").unionAll(crowded)).select(F.col("node").alias("id"), F.col("component").alias("group"))
    placed = dealt(groups.join(firsts, "id").withColumn("size", F.size("vector")), BLOCK_VECTORS)
    links, reached = verified_links(placed, _close(cosine))
    outcome = (
        classes.join(links, F.col("first") == F.col("id"), "left")
        .join(reached, F.col("first") == F.col("node"), "left")
        .select(
            *same,
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    return rows.join(outcome, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def near_duplicate_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding; the first of each component is kept."""
    found = near_duplicate_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
