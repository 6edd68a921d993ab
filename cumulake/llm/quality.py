"""Text quality by compression.

Two zstandard dictionaries, one trained on good and one on bad labelled text,
compress every text.  The dictionary of the kind a text belongs to makes it
smaller, so the difference of the two sizes, divided by their sum, tells the
kinds apart.  Text that repeats itself is tiny with either dictionary, so the
share of its bytes that remains counts as well.  A logistic curve turns both
into the chance that the text is good.

A dictionary only helps at the start of what it compresses.  Texts are therefore
compressed in pieces of ``PIECE_BYTES``, all of them counted, so the end of a
long text weighs as much as its start.

The model is fitted on a bounded sample: the texts of at most ``rows_per_label``
labelled rows of each kind, and of these ``PIECES`` pieces spread evenly over
all of their length.  The curve is fitted to texts that the dictionaries it
judges have not seen, and weighs them by how common each label is.

Defined results: null and empty texts have no bytes to tell them apart, so both
measures are 0.  Where only one label has text, every score is the
share of good labels (counting one more of each); with no labels it is 0.5.
Rows that repeat a ``doc_id`` are scored each on their own.  Empty tables give
empty results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.llm.common import documents, saved
from cumulake.llm.words import text_bytes
from cumulake.sources.tables import read_table

ROWS_PER_LABEL = 2000
PIECES = 8000
PIECE_BYTES = 512
DICTIONARY_BYTES = 110 << 10
LEVEL = 3
GOOD_FROM = 0.3


@dataclass
class Quality:
    """Dictionaries of bad and good text (none where a kind has no text), and the curve: an offset and a slope per measure."""

    dictionaries: tuple[bytes, bytes] | None
    curve: tuple[float, float, float]


def train_dictionary(pieces: list[bytes]) -> bytes:
    """A dictionary for texts like ``pieces``; the pieces themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def measures(data: np.ndarray, bounds: np.ndarray, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Two numbers per text ``data[bounds[i]:bounds[i + 1]]``.

    How much smaller it gets with the second dictionary than with the first (-1
    to 1), and the natural logarithm of the share of its bytes that remains (0 at most).
    """
    by_kind = [
        zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
        )
        for d in dictionaries
    ]
    view, out = memoryview(data), np.zeros((len(bounds) - 1, 2))
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        pieces = [view[at : min(at + PIECE_BYTES, end)] for at in range(start, end, PIECE_BYTES)]
        bad, good = (sum(len(kind.compress(piece)) for piece in pieces) for kind in by_kind)
        if end > start:
            out[i] = (bad - good) / (bad + good), min(0.0, math.log((bad + good) / 2 / (end - start)))
    return out


def fit_curve(measured: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Offset and slopes of the logistic curve through the labels, which are drawn in a little so that it stays finite."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    scale = np.maximum(np.abs(measured).max(axis=0), 1e-9)
    x = np.column_stack([np.ones(len(good)), measured / scale])
    weights, ridge, at = weights / weights.sum(), np.diag([1e-9] + [1e-6] * len(scale)), np.zeros(1 + len(scale))

    def loss(at: np.ndarray) -> float:
        z = x @ at
        return float(weights @ (np.logaddexp(0, z) - target * z) + at @ ridge @ at / 2)

    for _ in range(100):
        chance = 1 / (1 + np.exp(-(x @ at)))
        slope = x.T @ (weights * (chance - target)) + ridge @ at
        step = np.linalg.solve((x.T * (weights * chance * (1 - chance))) @ x + ridge, slope)
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at - step
        if np.abs(step).max() <= 1e-9:
            break
    return tuple((at / np.append(1, scale)).tolist())


def _spread_pieces(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """At most as many pieces of each text as ``wanted``, spread evenly over it."""
    data, bounds = text_bytes(texts)
    out = []
    for start, end, most in zip(bounds[:-1].tolist(), bounds[1:].tolist(), wanted.to_pylist()):
        n = -(-(end - start) // PIECE_BYTES)
        chosen = range(n) if n <= most else [k * n // most for k in range(most)]
        out.append([data[start + k * PIECE_BYTES : min(start + (k + 1) * PIECE_BYTES, end)].tobytes() for k in chosen])
    return pa.array(out, pa.list_(pa.binary()))


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> Quality:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``good`` boolean) marks."""
    spark, labels = docs.sparkSession, labels.where("good is not null and doc_id is not null")
    counts = {r["good"]: r["count"] for r in labels.groupBy("good").count().collect()}
    prior = math.log((counts.get(True, 0) + 1) / (counts.get(False, 0) + 1))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    bad, good = (
        labels.where(F.col("good") == kind).select("doc_id", "good").orderBy(*by_hash).limit(rows_per_label) for kind in (False, True)
    )
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")
    # At most 2 * rows_per_label ids are broadcast.
    chosen = F.broadcast(saved(bad.unionAll(good).withColumn("half", half)))
    texts = saved(docs.select("doc_id", "text").join(chosen, "doc_id").where("text <> ''").select("text", "good", "half"))
    rows = {(r["good"], r["half"]): r["count"] for r in texts.groupBy("good", "half").count().collect()}
    if len({good for good, _ in rows}) < 2:
        return Quality(None, (prior, 0.0, 0.0))

    quota = F.lit(0)
    for (good, half), n in rows.items():
        quota = F.when((F.col("good") == good) & (F.col("half") == half), -(-PIECES // (2 * n))).otherwise(quota)
    spread = F.arrow_udf(_spread_pieces, "array<binary>")("text", quota)
    pieces: dict[tuple[bool, int], list[bytes]] = {}
    for row in texts.select("good", "half", F.explode(spread).alias("piece")).orderBy("good", "half", "piece").collect():
        pieces.setdefault((row["good"], row["half"]), []).append(bytes(row["piece"]))

    def dictionaries(*halves: int) -> tuple[bytes, bytes]:
        return tuple(train_dictionary([p for half in halves for p in pieces.get((kind, half), [])]) for kind in (False, True))

    both, seen = dictionaries(0, 1), []
    for half in (0, 1):
        # The other half's dictionaries judge these texts, where that half has both kinds.
        judge = dictionaries(1 - half) if {(False, 1 - half), (True, 1 - half)} <= set(rows) else both
        measured = _measured(spark, judge)("text").alias("m")
        seen += texts.where(F.col("half") == half).select("good", measured).orderBy("good", "m").collect()
    good = np.array([r["good"] for r in seen])
    weights = np.where(good, counts[True] / good.sum(), counts[False] / (~good).sum())
    return Quality(both, fit_curve(np.array([tuple(r["m"]) for r in seen]), good, weights))


def _measured(spark: SparkSession, dictionaries: tuple[bytes, bytes]):
    """A function from a text column to its :func:`measures`."""
    shared = spark.sparkContext.broadcast(dictionaries)

    def run(texts: pa.Array) -> pa.Array:
        found = measures(*text_bytes(texts), shared.value)
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["ahead", "left"])

    return F.arrow_udf(run, "ahead double, left double")


def with_quality(docs: DataFrame, model: Quality) -> DataFrame:
    """``doc_id`` and ``score``, the chance from 0 to 1 that the text is good, of each row of ``docs``."""
    offset, ahead, left = (F.lit(x) for x in model.curve)
    if model.dictionaries is None:
        return docs.select("doc_id", (1 / (1 + F.exp(-offset))).alias("score"))
    found = docs.select("doc_id", _measured(docs.sparkSession, model.dictionaries)("text").alias("m"))
    return found.select("doc_id", (1 / (1 + F.exp(-(offset + ahead * F.col("m.ahead") + left * F.col("m.left"))))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good) of each row of ``docs``, learned from the rows not held out."""
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return with_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def score_quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the table of labels."""
    labels = read_table(spark, root, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return score_quality(documents(spark, root, "doc_id", "text"), labels)
