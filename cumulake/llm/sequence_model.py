"""Scoring texts with a hidden Markov language model.

Frequent words are symbols of their own; all others share the symbol ``rare``,
and a rare word's own chance comes from its corpus count.  Baum-Welch runs over
all training texts: every partition adds up its expected counts, Spark sums them,
and only the model itself, a table of bounded size, reaches the driver.  Passes go
on until the likelihood settles.  They start from classes of words with similar
neighbours, counted over the same texts, so few passes suffice.  The scaled forward
recursion then gives the exact probability of each whole text.

Word counts cover the whole corpus, too many to broadcast.  They are dealt into
shards by word hash, and the words of each text are looked up there.  The number of
shards follows from that of different words, so texts aren't cut finer as the
corpus grows; instead each shard is copied for several groups of texts.  Words
frequent enough to overload a shard are few, by their share of all tokens, and
are looked up in the task itself.

Defined results: letters A-Z are lower-cased.  A null text counts as empty and has
one token, the end.  Without training texts every word is unknown.  Rows that
repeat a document id, or have none, are scored each on its own.  Empty tables give
empty results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.llm.common import documents, saved
from cumulake.llm.words import text_bytes, word_hashes

STATES = 8
SYMBOLS = 4096
FREQUENT = 50_000
SHARD_WORDS = 1 << 20
# Tokens whose states are held at once.
STRETCH = 1 << 20
NEIGHBOURS = 16
# Passes end when one gains less than this, in log10 a token.
SETTLED = 0.002
ROUNDS = 50
END = np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
COUNTS = "shard int, hashes binary, counts binary"
ROWS_OUT = 2000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_OUT):
            yield batch.slice(at, ROWS_OUT)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-case words and its end, and the bounds of each text in them."""
    data, bounds = text_bytes(texts)
    first = int(bounds[0])
    words, ends = word_hashes(LOWER[data[first : int(bounds[-1])]], bounds - first)
    return np.insert(words, ends[1:], END), ends + np.arange(len(ends))


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % shards


def _merged(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
    return hashes[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _joined(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes and counts of all rows of a table of counts."""
    hashes, counts = (
        np.concatenate([np.frombuffer(x.as_py(), dtype=kind) for x in table[c]])
        for c, kind in (("hashes", np.uint64), ("counts", np.int64))
    )
    return hashes, counts


def word_counts(texts: DataFrame, shards: int) -> DataFrame:
    """Counts of all tokens of ``texts``, one row per shard with sorted word hashes and their counts as bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            of = _shard(hashes, shards)
            rows = [(k, hashes[of == k].tobytes(), counts[of == k].astype(np.int64).tobytes()) for k in np.unique(of)]
            kinds = (pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["shard", "hashes", "counts"]
            )

    def merge(table: pa.Table) -> pa.Table:
        hashes, counts = _merged(*_joined(table))
        return pa.table(
            {"shard": table["shard"].slice(0, 1).cast(pa.int32()), "hashes": [hashes.tobytes()], "counts": [counts.tobytes()]}
        )

    return texts.select("text").mapInArrow(count, COUNTS).groupBy("shard").applyInArrow(merge, COUNTS)


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Hashes and counts of the words with at least ``1/FREQUENT`` of all tokens, and how many tokens and words there are."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [np.frombuffer(x.as_py(), dtype=np.int64) for x in batch.column("counts")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(x.sum()) for x in each], pa.int64()), pa.array([len(x) for x in each], pa.int64())],
                names=["tokens", "words"],
            )

    total = counts.mapInArrow(sizes, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first()
    tokens, words = total[0] or 0, total[1] or 0

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, n in zip(batch.column("hashes"), batch.column("counts")):
                hashes, n = np.frombuffer(hashes.as_py(), dtype=np.int64), np.frombuffer(n.as_py(), dtype=np.int64)
                often = n * FREQUENT >= tokens
                yield pa.RecordBatch.from_arrays([pa.array(hashes[often]), pa.array(n[often])], names=["hash", "n"])

    # At most FREQUENT words can have such a share.
    rows = counts.mapInArrow(frequent, "hash long, n long").collect()
    hashes, n = np.array([r[0] for r in rows], np.int64).view(np.uint64), np.array([r[1] for r in rows], np.int64)
    order = np.argsort(hashes)
    return hashes[order], n[order], tokens, words


def _look_up(hashes: np.ndarray, known: np.ndarray, values: np.ndarray, missing) -> np.ndarray:
    if not len(known):
        return np.full(len(hashes), missing)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, values[at], missing)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    texts = len(bounds) - 1
    return np.bincount(np.repeat(np.arange(texts), np.diff(bounds)), weights=values, minlength=texts)


def _word_sums(tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A hash of each text's words, whatever their order; every text has a token."""
    return pa.array(np.add.reduceat(tokens, bounds[:-1]).view(np.int64) if len(bounds) > 1 else np.zeros(0, np.int64))


def encode(docs: DataFrame, frequent: tuple, symbols: np.ndarray) -> DataFrame:
    """Each text's symbols (16-bit, as bytes) and its sums over frequent words.

    ``symbols`` gives each frequent word its symbol; 0 is ``rare``.  ``logs`` adds
    up log10(count + 1) of all frequent words, ``rare_logs`` of those that are rare
    symbols.  ``unseen`` tokens are left for the shards.
    """
    hashes, counts = frequent[:2]
    shared = docs.sparkSession.sparkContext.broadcast((hashes, counts, symbols))
    schema = "doc_id long, held_out boolean, words long, n_tokens long, n_rare long, known long, logs double, rare_logs double, symbols binary"
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, symbols = shared.value
        for batch in _slices(batches):
            tokens, bounds = _tokens(batch.column("text"))
            count = _look_up(tokens, hashes, counts, 0)
            symbol = _look_up(tokens, hashes, symbols, 0).astype("<u2")
            logs = np.log10(count + 1.0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    _word_sums(tokens, bounds),
                    pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array(_per_text(symbol == 0, bounds).astype(np.int64)),
                    pa.array(_per_text(count > 0, bounds).astype(np.int64)),
                    pa.array(_per_text(logs, bounds)),
                    pa.array(_per_text(np.where(symbol == 0, logs, 0), bounds)),
                    pa.array([symbol[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                ],
                names=names,
            )

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, schema)


def other_words(docs: DataFrame, counts: DataFrame, frequent: tuple, shards: int, groups: int) -> DataFrame:
    """Sums over each text's words that are not frequent: ``other_logs`` of log10(count + 1) and how many are ``other_known``.

    A text is told by its document id (0 for null) and the hash of its words.
    ``shards`` divides the number of shards that ``counts`` has.  Each is copied for
    ``groups`` groups of texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent[0])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            tokens, bounds = _tokens(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            often = shared.value
            same = _word_sums(tokens, bounds).to_numpy()
            left = _look_up(tokens, often, np.ones(len(often), dtype=bool), False) == 0
            tokens, owner = tokens[left], owner[left]
            of = _shard(tokens, shards) * groups + same[owner] % groups
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            order = np.argsort(of, kind="stable")
            tokens, owner, of = tokens[order], owner[order], of[order]
            rows: list[tuple] = []
            for k in np.unique(of):
                a, b = np.searchsorted(of, [k, k + 1])
                texts, n = np.unique(owner[a:b], return_counts=True)
                rows.append((k, ids[texts].tobytes(), same[texts].tobytes(), n.astype(np.int64).tobytes(), tokens[a:b].tobytes()))
            kinds = (pa.int32(), *[pa.binary()] * 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                names=["shard", "ids", "words", "sizes", "tokens"],
            )

    def sums(asked: pa.Table, counted: pa.Table) -> pa.Table:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if counted.num_rows:
            known, counts = _merged(*_joined(counted))
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
        for ids, words, sizes, tokens in zip(*[asked[c] for c in ("ids", "words", "sizes", "tokens")]):
            bounds = np.concatenate([[0], np.cumsum(np.frombuffer(sizes.as_py(), dtype=np.int64))])
            count = _look_up(np.frombuffer(tokens.as_py(), dtype=np.uint64), known, counts, 0)
            logs, seen = _per_text(np.log10(count + 1.0), bounds), _per_text(count > 0, bounds)
            ids, words = (np.frombuffer(x.as_py(), dtype=np.int64) for x in (ids, words))
            out.append((ids, words, logs, seen.astype(np.int64)))
        table = pa.table([np.concatenate(x) for x in zip(*out)], names=["of", "of_words", "logs", "known"])
        # Rows that repeat a document have equal sums.
        once = table.group_by(["of", "of_words"]).aggregate([("logs", "min"), ("known", "min")])
        return once.select(["of", "of_words", "logs_min", "known_min"]).rename_columns(table.column_names)

    asked = docs.select("doc_id", "text").mapInArrow(deal, "shard int, ids binary, words binary, sizes binary, tokens binary")
    copy = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    copied = counts.withColumn("copy", copy).select(
        (F.col("shard") % shards * groups + F.col("copy")).cast("int").alias("shard"), "hashes", "counts"
    )
    parts = asked.groupBy("shard").cogroup(copied.groupBy("shard")).applyInArrow(
        sums, "of long, of_words long, logs double, known long"
    )
    return parts.groupBy("of", "of_words").agg(F.sum("logs").alias("other_logs"), F.sum("known").alias("other_known"))


class Model:
    """Start, transition and emission probabilities of the hidden states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        """The model that expected counts give, with a little added so that nothing is impossible."""
        return cls(*((x + 0.01) / (x + 0.01).sum(axis=-1, keepdims=True) for x in (start, move, emit)))


def _side_by_side(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All symbols, longest sequence first, where each begins, and how many sequences reach each step."""
    sequences = sorted(sequences, key=len, reverse=True)
    lengths = np.array([len(x) for x in sequences])
    return np.concatenate(sequences), np.cumsum(lengths) - lengths, np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")


def expected_counts(model: Model, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch: expected starts, moves and emissions over whole ``sequences``, and log10 of their chance.

    Steps are cut into stretches of about ``STRETCH`` tokens.  The forward pass keeps
    the state before each and all of the last one.  The backward pass works the
    other stretches out again, so many long sequences need little memory.
    """
    states, symbols = model.emit.shape
    start, move, emit, log = np.zeros(states), np.zeros((states, states)), np.zeros((symbols, states)), 0.0
    if not sequences:
        return start, move, emit.T.copy(), log
    flat, begins, active = _side_by_side(sequences)
    # Single precision is enough for chances that every step scales back to 1.
    moves, first_chances, chances = (np.ascontiguousarray(x, dtype=np.float32) for x in (model.move, model.start, model.emit.T))

    def step(t: int, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        n = active[t]
        now = (before[:n] @ moves if t else first_chances) * chances[flat[begins[:n] + t]]
        scale = now.sum(axis=1, keepdims=True)
        return now / scale, scale

    stretch = (np.cumsum(active) - active) // STRETCH
    edges = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(active)]
    kept, now = [], None
    for first, end in pairwise(edges):
        kept.append(now)
        forward, scales = [now], []
        for t in range(first, end):
            now, scale = step(t, now)
            log += float(np.log10(scale).sum(dtype=np.float64))
            if end == len(active):
                forward.append(now)
                scales.append(scale)
    back = np.ones((len(begins), states), dtype=np.float32)
    for before, first, end in reversed(list(zip(kept, edges, edges[1:]))):
        if end < len(active):
            forward, scales = [before], []
            for t in range(first, end):
                now, scale = step(t, forward[-1])
                forward.append(now)
                scales.append(scale)
        seen, weights = [], []
        for t in range(end - 1, first - 1, -1):
            n, at = active[t], t - first
            seen.append(flat[begins[:n] + t])
            weights.append(forward[at + 1] * back[:n])
            if t:
                onward = chances[seen[-1]] * back[:n] / scales[at]
                move += model.move * (forward[at][:n].T @ onward)
                back[:n] = onward @ moves.T
        if first == 0:
            start += weights[-1].sum(axis=0, dtype=np.float64)
        places, weight = np.concatenate(seen), np.concatenate(weights)
        for k in range(states):
            emit[:, k] += np.bincount(places, weights=weight[:, k], minlength=symbols)
    return start, move, emit.T.copy(), log


def log_probabilities(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 of the chance of each sequence, by the scaled forward recursion."""
    if not sequences:
        return np.zeros(0)
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    lengths = np.array([len(sequences[i]) for i in order])
    flat, begins = np.concatenate([sequences[i] for i in order]), np.cumsum(lengths) - lengths
    chances, logs, now = np.ascontiguousarray(model.emit.T), np.zeros(len(order)), None
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    for t, n in enumerate(active):
        now = (now[:n] @ model.move if t else model.start) * chances[flat[begins[:n] + t]]
        scale = now.sum(axis=1)
        logs[:n] += np.log10(scale)
        now /= scale[:, None]
    out = np.zeros(len(order))
    out[order] = logs
    return out


def _summed(encoded: DataFrame, size: int, add: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum of ``add`` over the symbols of all rows of ``encoded``, an array of ``size`` numbers."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += add([np.frombuffer(x, dtype="<u2") for x in batch.column("symbols").to_pylist()])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    total = np.zeros(size)
    for cell, n in encoded.select("symbols").mapInArrow(partial, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        total[cell] = n
    return total


def neighbour_counts(sequences: list[np.ndarray], symbols: int) -> np.ndarray:
    """How often each symbol comes before and after symbols of each of ``NEIGHBOURS`` kinds; the commonest ones have a kind each."""
    out = np.zeros(symbols * 2 * NEIGHBOURS)
    if sequences:
        flat = np.concatenate(sequences).astype(np.int64)
        inner = np.ones(len(flat), dtype=bool)
        inner[np.cumsum([len(x) for x in sequences]) - 1] = False
        one, two = flat[:-1][inner[:-1]], flat[1:][inner[:-1]]
        out += np.bincount(one * 2 * NEIGHBOURS + two % NEIGHBOURS, minlength=len(out))
        out += np.bincount((two * 2 + 1) * NEIGHBOURS + one % NEIGHBOURS, minlength=len(out))
    return out


def word_classes(counts: np.ndarray, classes: int) -> np.ndarray:
    """Symbols with similar neighbours share a class; ``counts`` has a row of neighbour counts per symbol."""
    weight = counts.sum(axis=1)
    points = np.sqrt(counts / np.maximum(weight, 1)[:, None])
    centres = [points[np.argmax(weight)]]
    for _ in range(classes - 1):
        # The next centre is far from the others and common.
        far = np.min([((points - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres.append(points[np.argmax(far * weight)])
    centres = np.array(centres)
    for _ in range(30):
        nearest = np.argmin(((points[:, None] - centres) ** 2).sum(axis=2), axis=1)
        for k in range(classes):
            own = nearest == k
            if weight[own].sum():
                centres[k] = np.average(points[own], axis=0, weights=weight[own])
    return nearest


def fit(encoded: DataFrame, symbols: int, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Train on the whole texts of all rows of ``encoded`` until the likelihood settles."""
    near = _summed(encoded, symbols * 2 * NEIGHBOURS, lambda texts: neighbour_counts(texts, symbols)).reshape(symbols, -1)
    # Each symbol mostly comes from the state of its class.
    share = np.full((states, symbols), 0.2 / states)
    share[word_classes(near, states), np.arange(symbols)] += 0.8
    model = Model.from_counts(np.ones(states), np.ones((states, states)) + states * np.eye(states), share * near.sum(axis=1))
    before, bounds = -np.inf, np.cumsum([states, states * states, states * symbols])
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast((model.start, model.move, model.emit))

        def expected(texts: list[np.ndarray], shared=shared) -> np.ndarray:
            *counts, log = expected_counts(Model(*shared.value), texts)
            return np.concatenate([*(x.ravel() for x in counts), [log, sum(map(len, texts))]])

        start, move, emit, (log, tokens) = np.split(_summed(encoded, int(bounds[-1]) + 2, expected), bounds)
        model = Model.from_counts(start, move.reshape(states, states), emit.reshape(states, symbols))
        if log / max(tokens, 1) - before < SETTLED:
            break
        before = log / max(tokens, 1)
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of ``docs`` (``doc_id``, ``text``, ``held_out``); the model learns from rows that are not held out."""
    training = docs.where(~F.col("held_out"))
    # Powers of two, so that shards can be joined.
    shards = 1 << max(3, (docs.rdd.getNumPartitions() - 1).bit_length())
    counts = saved(word_counts(training, shards))
    hashes, n, tokens, words = frequent = frequent_words(counts)
    symbols = np.zeros(len(n), dtype=np.int64)
    top = np.argsort(-n, kind="stable")[: SYMBOLS - 1]
    symbols[top] = np.arange(1, len(top) + 1)
    encoded = saved(encode(docs, frequent, symbols))
    model = fit(encoded.where(~F.col("held_out")), len(top) + 1)
    shared = docs.sparkSession.sparkContext.broadcast((model.start, model.move, model.emit))

    def forward(texts: pa.Array) -> pa.Array:
        return pa.array(log_probabilities(Model(*shared.value), [np.frombuffer(x, dtype="<u2") for x in texts.to_pylist()]))

    base_each = float(np.log10(tokens + words + 1))
    rare_each = float(np.log10(tokens - int(n[top].sum()) + words - len(top) + 1))
    joined = min(shards, 1 << max(3, (words // SHARD_WORDS).bit_length()))
    others = other_words(docs, counts, frequent, joined, shards // joined)
    logs, known = F.coalesce("other_logs", F.lit(0.0)), F.coalesce("other_known", F.lit(0))
    return (
        encoded.withColumn("path", F.arrow_udf(forward, "double")("symbols"))
        .join(others, (F.coalesce("doc_id", F.lit(0)) == F.col("of")) & (F.col("words") == F.col("of_words")), "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("known") + known).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("logs") + logs - F.col("n_tokens") * base_each).alias("base_score"),
            (F.col("path") + F.col("rare_logs") + logs - F.col("n_rare") * rare_each).alias("score"),
        )
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.crc32(doc_id.cast("string")) % 7 == 2


def score_texts_query(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document under the trained model, beside that of smoothed word counts."""
    docs = documents(spark, root, "doc_id", "text")
    return score_texts(docs.withColumn("held_out", held_out(F.col("doc_id"))))
