"""SimHash fingerprints of documents, and the search for similar ones.

Every word of a text votes, with its weight, for each bit of its hash being set
or not; the fingerprint keeps the majority.  Longer words are rarer and weigh
more.  The share of differing bits of two fingerprints estimates the angle
between the texts' word vectors.

To find all fingerprints within a Hamming radius, they are cut into six blocks,
and each block gets a table of its own, keyed by its value.  Two fingerprints within
the radius differ in at most a sixth of its bits in one block at least, so a query
looks up its blocks with all changes of so few bits: one bit for a radius of 11, or
134 keys a query.  Equal fingerprints are one row there, however many documents
share them.

Of copies with a hundredth of their words changed, nine in ten lie within the radius.

Defined results: null and empty texts have the all-zero fingerprint.  Equal texts
have equal fingerprints.  Of rows that repeat a document id, the first by text
counts; rows without an id are left out.  Empty tables give empty results.
"""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cumulake.llm.common import documents, saved
from cumulake.operators.joins import join_small

BITS = 128
HEAVIEST = 16
RADIUS = 11
# Where each block begins in its half of the fingerprint, and how many bits it has.
BLOCKS = [(half, shift, width) for half in ("high", "low") for shift, width in ((0, 22), (22, 21), (43, 21))]
IDS_PER_RANGE = 1024
SPACES = r"[\x20\x09-\x0D]+"


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """Fingerprint of ``text`` for each value of ``keys``: the keys, ``high`` and ``low`` (64 bits each)."""
    term = F.col("term")
    weight = F.least(F.length(term), F.lit(HEAVIEST))
    terms = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), SPACES)).alias("term")).select(
        *keys, (weight * weight).cast("long").alias("weight"), F.xxhash64(term).alias("h0"), F.xxhash64(term, F.lit(1)).alias("h1")
    )
    # Two votes fit in one sum: bit i in its lower half, bit i + 32 in its upper.
    votes = [
        F.sum(F.shiftright(h, i).bitwiseAND(F.lit((1 << 32) + 1)) * F.col("weight")).alias(f"{h}_{i}")
        for h in ("h0", "h1")
        for i in range(32)
    ]
    counted = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)

    def majority(h: str) -> Column:
        bits = []
        for i in range(32):
            both = F.col(f"{h}_{i}")
            for place, count in ((i, both.bitwiseAND(F.lit((1 << 32) - 1))), (i + 32, F.shiftrightunsigned(both, 32))):
                bits.append(F.when(count * 2 > F.col("total"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long")))
        return functools.reduce(Column.bitwiseOR, bits)

    return counted.select(*keys, majority("h0").alias("high"), majority("h1").alias("low"))


def distance(a: str, b: str) -> Column:
    """Number of differing bits of the fingerprints in columns ``{a}high, {a}low`` and ``{b}high, {b}low``."""
    return sum(
        (F.bit_count(F.col(f"{a}{half}").bitwiseXOR(F.col(f"{b}{half}"))) for half in ("high", "low")), start=F.lit(0)
    )


def likeness(a: str, b: str) -> Column:
    """Estimated cosine of two texts' word vectors: 1 for equal fingerprints, 0 for unrelated ones."""
    return F.greatest(F.cos(distance(a, b) * (math.pi / BITS)), F.lit(0.0))


def hex_of(prefix: str = "") -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(f"{prefix}{half}"), 16, "0") for half in ("high", "low")]))


def similar_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint of ``queries``, ``n_near``: how many rows of ``prints`` lie within ``radius`` bits."""
    flips = radius // len(BLOCKS)

    def key(number: int, change: Column | None = None) -> Column:
        """The block's value, changed if asked for, and above it the number of its table."""
        half, shift, width = BLOCKS[number]
        value = F.shiftrightunsigned(half, shift).bitwiseAND(F.lit((1 << width) - 1))
        value = value if change is None else value.bitwiseXOR(change)
        return value.bitwiseXOR(F.lit(number << 32).cast("long"))

    def changed(number: int) -> Column:
        bits = range(BLOCKS[number][2])
        changes = [sum(1 << bit for bit in chosen) for n in range(flips + 1) for chosen in itertools.combinations(bits, n)]
        return F.transform(F.lit(changes).cast("array<long>"), lambda change: key(number, change))

    numbers = range(len(BLOCKS))
    asked = queries.select("high", "low").distinct().select(
        F.col("high").alias("q_high"), F.col("low").alias("q_low"), F.explode(F.concat(*map(changed, numbers))).alias("key")
    )
    found = (
        prints.groupBy("high", "low")
        .agg(F.count("*").alias("copies"))
        .select("high", "low", "copies", F.explode(F.array(*map(key, numbers))).alias("key"))
    )
    # Spark takes a side for as small as it was before its keys were made, and would broadcast it.
    near = asked.hint("merge").join(found, "key").where(distance("q_", "") <= radius)
    # A pair can agree in several blocks.
    once = near.groupBy("q_high", "q_low", "high", "low").agg(F.min("copies").alias("copies"))
    return once.groupBy(F.col("q_high").alias("high"), F.col("q_low").alias("low")).agg(F.sum("copies").alias("n_near"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and those of the next document by id (after the last: the first).

    Ids are dealt into ranges.  The first document of each range is also sent to
    the range before it, so no range needs another.
    """
    ranged = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "range", F.floor(F.col("doc_id") / IDS_PER_RANGE)
    )
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first"))
    # One row per range of ids.
    order = W.orderBy("range")
    last = F.max("range").over(W.partitionBy())
    firsts = saved(firsts.select("first", F.coalesce(F.lag("range").over(order), last).alias("range")))
    follow = join_small(ranged.drop("range"), firsts.withColumnRenamed("first", "doc_id"), "doc_id")
    both = ranged.withColumn("sent", F.lit(0)).unionByName(follow.dropDuplicates(["doc_id"]).withColumn("sent", F.lit(1)))
    by_id = W.partitionBy("range").orderBy("sent", "doc_id", "text")
    before = F.struct(F.lag("sent").over(by_id), F.lag("doc_id").over(by_id))
    return (
        both.withColumn("repeats", before == F.struct("sent", "doc_id"))
        .where("not coalesce(repeats, false)")
        .withColumn("next_text", F.lead("text").over(by_id))
        .withColumn("next_id", F.lead("doc_id").over(by_id))
        .where("sent = 0")
        .drop("range", "sent", "repeats")
    )


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint beside those of an edited text and of the next document.

    The edited text's second half is the beginning of the next document.
    """
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    pairs = with_next_text(docs).select("doc_id", "next_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    texts = pairs.select(
        "doc_id",
        "next_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.inline(
            F.array(
                F.struct(F.lit(False).alias("is_edited"), F.col("text")),
                F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")),
            )
        ),
    )
    keys = ("doc_id", "next_id", "n_chars", "edited_sha256", "is_edited")
    prints = saved(fingerprints(texts, *keys))
    own = prints.where("not is_edited").drop("is_edited")
    other = prints.where("is_edited").select(
        "doc_id", F.col("high").alias("edited_high"), F.col("low").alias("edited_low")
    )
    following = own.groupBy(F.col("doc_id").alias("next_id")).agg(
        F.min("high").alias("next_high"), F.min("low").alias("next_low")
    )
    asked = own.where("doc_id % 50 = 0").select("doc_id", "high", "low")
    near = asked.join(similar_fingerprints(asked, own), ["high", "low"]).select("doc_id", (F.col("n_near") - 1).alias("n_near"))
    return (
        own.join(other, "doc_id")
        .join(following, "next_id")
        .join(near, "doc_id", "left")
        .withColumn("near_edited", likeness("", "edited_"))
        .withColumn("near_next", likeness("", "next_"))
    )


def document_fingerprints_query(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, their likeness to an edited text and to the next document.

    For ids divisible by 50, ``n_near`` counts the other documents with almost the same fingerprint.
    """
    return compare_with_edited(documents(spark, root, "doc_id", "text")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hex_of().alias("fingerprint"),
        hex_of("edited_").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        "n_near",
    )
