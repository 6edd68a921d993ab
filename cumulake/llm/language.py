"""Language identification by cross-parsing.

A suffix automaton of labelled text stands for each language.  A document is
cut greedily into the longest phrases that occur in that text; in the right
language it needs the fewest, each costing about ``log2(length of the labelled
text)`` bits.

The automata are fitted on a bounded sample (``rows_per_language`` labelled
rows, ``chars_per_row`` characters of each from all over the text), so they fit in
memory at any corpus size.  Predictions read every character of every text.  Many stretches
of text are parsed side by side with numpy.

Defined results: a text that is null or has no letter gets ``und`` with score
0, and so does every text when no labelled row exists.  Languages that need
equally many bits go by name.  Empty tables give empty results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cumulake.llm.common import documents, packed, unpacked

UNKNOWN = "und"
ROWS_PER_LANGUAGE = 100
CHARS_PER_ROW = 400
PARTS = 4
STRETCH = 256
LEAD = 64
BLOCK_BYTES = 4 << 20


@dataclass
class Languages:
    """Names, symbol of each byte, and per language a transition table and the bits that a phrase costs."""

    names: list[str]
    symbols: np.ndarray
    n_symbols: int
    tables: list[np.ndarray]
    bits: list[float]


def _transitions(text: np.ndarray) -> list[dict[int, int]]:
    """The suffix automaton of ``text``: for each state, where each next symbol leads."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if longest[to] != longest[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[to]))
                longest.append(longest[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return moves


def fit_languages(texts: dict[str, list[str]]) -> Languages:
    """Automata of the labelled ``texts`` of each language (lower case)."""
    names = sorted(texts)
    joined = {name: np.frombuffer("\n".join(["", *texts[name], ""]).encode(), dtype=np.uint8) for name in names}
    seen = sorted({int(b) for data in joined.values() for b in np.unique(data) if b >= 128 or 97 <= b <= 122})
    # Symbol 0 pads, 1 is any ASCII byte that is no letter, 2 any byte the labelled texts lack.
    symbols = np.full(256, 2, dtype=np.int32)
    symbols[:128] = 1
    symbols[seen] = np.arange(3, 3 + len(seen))
    n, tables, bits = 3 + len(seen), [], []
    for name in names:
        moves = _transitions(symbols[joined[name]])
        table = np.full((len(moves), n), -1, dtype=np.int64)
        for state, row in enumerate(moves):
            table[state, list(row)] = list(row.values())
        # Where a phrase ends, the next one starts with the same symbol; such moves are stored as complements.
        table *= n
        restart = ~np.maximum(table[0], 0)
        table = np.where(table < 0, restart, table)
        table[:, 0] = 0
        tables.append(table.astype(np.int32).ravel())
        bits.append(float(np.log2(len(joined[name]) + 1)))
    return Languages(names, symbols, n, tables, bits)


def _parse(table: np.ndarray, block: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each column of symbols leads from ``state``, and how many phrases end on the way."""
    phrases = np.zeros(len(state), dtype=np.int32)
    for row in block:
        to = table[state + row]
        ended = to >> 31
        phrases -= ended
        state = to ^ ended
    return state, phrases


def phrase_counts(model: Languages, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Phrases that each text needs in each language; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.

    Long texts are parsed in stretches side by side.  Each starts in the state that
    the last symbols before it lead to.  Where the stretch before turns out to end in
    another state, it is parsed again from there, so the counts are those of one parse.
    """
    sizes = np.diff(bounds)
    stretches = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), stretches)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    begins = bounds[:-1][owner] + within * STRETCH
    lengths = np.minimum(STRETCH, bounds[1:][owner] - begins)

    def symbols(which: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Symbols at ``places`` from the start of each stretch; 0 outside its text."""
        at = begins[which] + places[:, None]
        found = model.symbols[data[np.clip(at, 0, len(data) - 1)]]
        found[(places[:, None] >= lengths[which]) | (at < bounds[:-1][owner[which]])] = 0
        return found

    shape = (len(model.names), len(owner))
    starts, ends, phrases = (np.zeros(shape, dtype=np.int32) for _ in range(3))
    step = max(1, BLOCK_BYTES // STRETCH)
    for at in range(0, len(owner), step):
        which = np.arange(at, min(at + step, len(owner)))
        before, block = symbols(which, np.arange(-LEAD, 0)), symbols(which, np.arange(STRETCH))
        for k, table in enumerate(model.tables):
            starts[k, which], _ = _parse(table, before, np.zeros(len(which), dtype=np.int32))
            ends[k, which], phrases[k, which] = _parse(table, block, starts[k, which])
    for k, table in enumerate(model.tables):
        while len(wrong := np.flatnonzero((starts[k, 1:] != ends[k, :-1]) & (within[1:] > 0)) + 1):
            starts[k, wrong] = ends[k, wrong - 1]
            for at in range(0, len(wrong), step):
                which = wrong[at : at + step]
                ends[k, which], phrases[k, which] = _parse(table, symbols(which, np.arange(STRETCH)), starts[k, which])
    counts = [np.bincount(owner, weights=p, minlength=len(sizes)) for p in phrases]
    # The last phrase of a text ends with it.
    return np.stack(counts, axis=1).astype(np.int64) + (sizes > 0)[:, None]


def labelled_texts(labelled: DataFrame, rows: int = ROWS_PER_LANGUAGE, chars: int = CHARS_PER_ROW) -> dict[str, list[str]]:
    """A bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``): for each language, parts of some texts.

    Texts up to ``chars`` characters are taken whole, and of longer ones ``PARTS``
    parts of together that length, spread evenly from start to end.
    """
    by_hash = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    text, part = F.lower("text"), chars // PARTS
    step = (F.length(text) - part) / (PARTS - 1)
    spread = F.concat_ws("\n", *[F.substring(text, F.floor(step * k).cast("int") + 1, F.lit(part)) for k in range(PARTS)])
    sample = (
        labelled.where("lang is not null and text is not null")
        .where(F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "lang", F.when(F.length(text) <= chars, text).otherwise(spread).alias("text"))
        .withColumn("nth", F.row_number().over(by_hash))
        .where(F.col("nth") <= rows)
    )
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "nth").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return texts


def predict_language(model: Languages, spark: SparkSession, text: Column) -> Column:
    """A struct of ``lang`` and ``score``: how far the best language is ahead, from 0 (a tie) to 1."""
    shared = spark.sparkContext.broadcast(vars(model))

    def guess(texts: pa.Array) -> pa.Array:
        model = Languages(**shared.value)
        texts = texts.cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        cost = phrase_counts(model, data, bounds) * np.array(model.bits)
        best, two = np.argmin(cost, axis=1), np.sort(cost, axis=1)[:, :2]
        ahead = 1 - two[:, 0] / np.maximum(two[:, -1], 1e-9) if two.shape[1] > 1 else np.ones(len(two))
        names = pa.array(model.names, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(ahead, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.names:
        return unknown
    found = F.arrow_udf(guess, "lang string, score double")(F.lower(F.coalesce(text, F.lit(""))))
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from ``labelled`` (``doc_id``, ``text``, ``lang``)."""
    model = fit_languages(labelled_texts(labelled))
    guess = predict_language(model, docs.sparkSession, F.col("text"))
    return docs.withColumn("_guess", guess).select(
        "*", F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score")
    ).drop("_guess")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts in which no language can be told."""
    labelled = docs.where(~held_out(F.col("doc_id")))
    found = identify_languages(packed(docs, "doc_id", "text"), labelled)
    return unpacked(found.where(F.col("lang_pred") != UNKNOWN), docs, "doc_id", "text")


def identify_languages_query(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled rows that are not held out."""
    docs = documents(spark, root, "doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
