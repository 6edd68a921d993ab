"""Mixing sources to target weights.

Every document gets a random key hashed from its id.  Within a source the
documents are ordered by that key, running word totals are summed over ranges
of the key, and the mix takes the documents ahead of the point where the
source's budget is reached.  A budget above the source's own size first takes
every document once or more (whole epochs) and cuts the rest the same way.

Only one small row per source (the cut) travels back to the documents, so
texts are never shuffled and a source that holds most rows is spread over as
many ranges as it needs.

Defined results: a null source is a source of its own, ordered last.  Null and
empty texts have size 0 and are never taken.  The document at the cut is taken
in part, up to the budget's last word.  Rows that repeat a document at the cut
are all cut there.  Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cumulake.llm.common import WORD, documents, packed, saved, unpacked, word_count
from cumulake.operators.joins import join_small

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
RANGE_ROWS = 4096


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``, the words each source gives, to a table of ``source`` and ``source_size``.

    Sources in code point order weigh ``weights``, repeating.  They share the
    total size by weight.  No target exceeds ``max_epochs`` times its source;
    what a capped source leaves goes to the others by weight.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    full = F.col("source_size") * max_epochs
    # Sources reach their cap in order of cap per weight; the level is the words per weight when all before are capped.
    by_cap = W.orderBy(full / F.col("weight"), "place")
    ahead, behind = by_cap.rowsBetween(W.unboundedPreceding, -1), by_cap.rowsBetween(0, W.unboundedFollowing)
    total = F.sum("source_size").over(W.partitionBy())
    level = (total - F.coalesce(F.sum(full).over(ahead), F.lit(0))) / F.sum("weight").over(behind)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= full, F.col("level"))).over(W.partitionBy())
    return (
        sources.withColumn("place", F.row_number().over(order) - 1)
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("open_level", open_level)
        .withColumn("target", F.least(full.cast("double"), F.coalesce(F.col("open_level") * F.col("weight"), full)))
        .drop("place", "weight", "level", "open_level")
    )


def _key() -> Column:
    return F.xxhash64("doc_id")


def source_cuts(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Where each source's budget ends: one row per source that has words.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  The result has
    ``source``, ``source_size``, ``target``, the whole ``epochs``, and the
    document at the cut: its key ``cut_key``, id ``cut_id`` and the
    ``cut_words`` still taken from it.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    plan = source_targets(sources, weights, max_epochs)
    # Both come from the same whole number of words, so the rest is always less than an epoch.
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plan = saved(
        plan.withColumn("epochs", epochs)
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.col("n") / range_rows))
    )
    share = (_key() / F.lit(2.0**64) + 0.5) * F.col("ranges")
    dealt = (
        sized.where("size > 0")
        .join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "rest", _key().alias("key"), F.floor(share).alias("range"))
    )
    sums = dealt.groupBy("source", "range", "rest").agg(F.sum("size").alias("range_size"))
    running = W.partitionBy("source").orderBy("range")
    edges = (
        sums.withColumn("before", F.sum("range_size").over(running) - F.col("range_size"))
        .where("before <= rest and rest < before + range_size")
        .select(F.col("source").alias("of"), F.col("range").alias("edge"), "before")
    )
    inside = dealt.join(edges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("edge")))
    ordered = W.partitionBy("source").orderBy("key", "doc_id").rowsBetween(W.unboundedPreceding, W.currentRow)
    cut = (
        inside.withColumn("start", F.col("before") + F.sum("size").over(ordered) - F.col("size"))
        .where("start <= rest and rest < start + size")
        .select(
            F.col("source").alias("of"),
            F.col("key").alias("cut_key"),
            F.col("doc_id").alias("cut_id"),
            (F.col("rest") - F.col("start")).alias("cut_words"),
        )
    )
    return saved(
        plan.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "epochs", "cut_key", "cut_id", "cut_words"
        )
    )


def with_taken(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words the mix takes of a document, repeats counted)."""
    key, doc_id = _key(), F.col("doc_id")
    ahead = (key < F.col("cut_key")) | ((key == F.col("cut_key")) & (doc_id < F.col("cut_id")))
    at_cut = (key == F.col("cut_key")) & (doc_id == F.col("cut_id"))
    extra = F.when(ahead, F.col("size")).when(at_cut, F.least("cut_words", "size")).otherwise(0)
    taken = F.col("size") * F.col("epochs") + extra
    return (
        join_small(sized, cuts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("taken", taken.cast("long"))
        .drop("of", "epochs", "cut_key", "cut_id", "cut_words")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The words each document of ``docs`` (``doc_id``, ``source``, ``text``) gives to the mix."""
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return with_taken(sized, source_cuts(sized, weights, max_epochs))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as its source repeats it.

    The document at a source's cut also appears once with only its first words,
    joined by spaces.
    """
    sized = packed(docs, "doc_id", "source", "text").withColumn("size", word_count(F.col("text")))
    cuts = source_cuts(saved(sized.select("doc_id", "source", "size")), weights, max_epochs)
    left = F.col("taken") - F.col("copy") * F.col("size")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int")), " ")
    repeated = (
        with_taken(sized, cuts)
        .where("taken > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))
        .withColumn("text", F.when(left < F.col("size"), part).otherwise(F.col("text")))
    )
    return unpacked(repeated, docs, "doc_id", "source", "text")


def mix_sources_query(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document gives to a mix of all sources at their target weights."""
    return mix_sources(documents(spark, root, "doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
