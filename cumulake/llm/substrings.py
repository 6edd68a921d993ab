"""Removing passages that an earlier document already has, with sharded FM-indexes.

A passage is a window of consecutive words.  Searching every document in every
shard would square the work, so windows are dealt by content: the n-gram of a window
with the smallest hash is its anchor, equal windows have equal anchors, and only
anchors that several different texts have are worth a search.  Stretches of text
around them go to the anchor's shard.

Each shard builds an FM-index of its distinct stretches: a suffix order as deep as a
window, its Burrows-Wheeler transform in a wavelet matrix with popcount ranks.
Backward search finds the suffix interval of every window, and the interval's
smallest document id says whether an earlier document has it.

Defined results: words are compared as they are.  Null and empty texts have no
words.  Texts shorter than a window stay whole.  Texts with the same words in the same
order, a window or more, lose everything but their first copy.  Windows are judged on the input.  Rows that
repeat a document id are the same document; rows without an id stay whole.  Empty
tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.llm.common import documents, saved
from cumulake.llm.words import ngram_hashes, text_bytes, word_hashes

WINDOW = 13
ANCHOR = 5
ROWS_OUT = 1000
SPACES = r"[\x20\x09-\x0D]+"
# Text per shard, so that an index takes some tens of megabytes.
SHARD_ROWS = 4096
STRETCHES = "shard int, ids binary, starts binary, sizes binary, words binary"


class FMIndex:
    """Backward search in a sequence of symbols, for patterns up to ``depth`` symbols long.

    The sequence ends with symbol 0, which patterns don't have.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.order = self._suffixes(symbols, depth)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        before = symbols[self.order - 1]
        self.bits = max(1, int(symbols.max()).bit_length())
        self.levels, self.begin = [], np.zeros(len(self.first) - 1, dtype=np.int64)
        every = np.arange(len(self.begin))
        for k in range(self.bits - 1, -1, -1):
            bit = (before >> k & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8)]).view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((k, packed, ones, int(len(bit) - bit.sum())))
            self.begin = self._down(self.levels[-1], every, self.begin)
            before = np.concatenate([before[~bit], before[bit]])

    @staticmethod
    def _suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
        """Suffix positions, ordered by their first ``depth`` symbols or more."""
        rank, step = symbols.astype(np.int64), 1
        while step < depth:
            after = np.concatenate([rank[step:], np.zeros(step, dtype=np.int64)])
            rank, step = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)[1], step * 2
        return np.argsort(rank, kind="stable")

    @staticmethod
    def _down(level: tuple, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        k, packed, ones, zeros = level
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        rank = ones[word] + np.bitwise_count(packed[word] & mask)
        return np.where(symbol >> k & 1, zeros + rank, at - rank)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before position ``at`` of the transform."""
        for level in self.levels:
            at = self._down(level, symbol, at)
        return at - self.begin[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix interval of each row of ``patterns``."""
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for k in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, k]
            low, high = (self.first[symbol] + self.rank(symbol, at) for at in (low, high))
        return low, high


def _anchors(words: np.ndarray, bounds: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows' starts, their anchors' places, and the n-gram hashes by place, for texts side by side."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams, wide = ngram_hashes(words, anchor), window - anchor + 1
    places = np.empty(len(words) - window + 1, dtype=np.int64)
    for at in range(0, len(places), 200_000):
        part = np.lib.stride_tricks.sliding_window_view(grams[at : at + 200_000 + wide - 1], wide)[: len(places) - at]
        places[at : at + 200_000] = part.argmin(axis=1)[: 200_000] + np.arange(at, at + min(200_000, len(part)))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(owner[window - 1 :] == owner[: len(places)])
    return starts, places[starts], grams


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_OUT):
            yield batch.slice(at, ROWS_OUT)


def _row(values: dict) -> dict:
    return {k: v if isinstance(v, (int, np.integer)) else np.ascontiguousarray(v).tobytes() for k, v in values.items()}


def shared_anchors(docs: DataFrame, shards: int, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """For each document, ``anchors``: the hashes of its anchors that a text with another ``same_0`` has too."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words, bounds = word_hashes(*text_bytes(part.column("text")))
            _, places, grams = _anchors(words, bounds, window, anchor)
            places = np.unique(places)
            owner = np.searchsorted(bounds, places, side="right") - 1
            texts = part.column("same_0").to_numpy(zero_copy_only=False).astype(np.int64)
            hashes, ids = grams[places], part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            of = (hashes >> np.uint64(40)).astype(np.int64) % shards
            rows = []
            for k in np.unique(of):
                mine = of == k
                docs, sizes = np.unique(owner[mine], return_counts=True)
                # The shard and 32 bits tell anchors apart well enough to choose what to search.
                low = hashes[mine].astype(np.uint32)
                rows.append(_row({"shard": k, "ids": ids[docs], "texts": texts[docs], "sizes": sizes.astype(np.int32), "low": low}))
            schema = pa.schema([("shard", pa.int32()), *[(c, pa.binary()) for c in ("ids", "texts", "sizes", "low")]])
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def choose(table: pa.Table) -> pa.Table:
        kinds = {"ids": np.int64, "texts": np.int64, "sizes": np.int32, "low": np.uint32}
        ids, texts, sizes, low = (np.concatenate([np.frombuffer(x.as_py(), dtype=t) for x in table[c]]) for c, t in kinds.items())
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(low, kind="stable")
        sorted_low, sorted_text = low[order], texts[owner[order]]
        starts = np.flatnonzero(np.concatenate([[True], sorted_low[1:] != sorted_low[:-1]]))
        several = np.minimum.reduceat(sorted_text, starts) < np.maximum.reduceat(sorted_text, starts)
        shared = np.zeros(len(low), dtype=bool)
        shared[order] = np.repeat(several, np.diff(np.append(starts, len(low))))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[shared], minlength=len(ids)))])
        some = np.flatnonzero(np.diff(bounds))
        key = (low[shared].astype(np.uint64) | np.uint64(int(table["shard"][0].as_py()) << 32)).tobytes()
        blobs = [key[8 * a : 8 * b] for a, b in zip(bounds[some], bounds[some + 1])]
        return pa.table({"doc_id": ids[some], "anchors": pa.array(blobs, pa.binary())})

    dealt = docs.select("doc_id", "text", "same_0").mapInArrow(deal, "shard int, ids binary, texts binary, sizes binary, low binary")
    found = dealt.groupBy("shard").applyInArrow(choose, "doc_id long, anchors binary")
    return found.groupBy("doc_id").agg(F.collect_list("anchors").alias("anchors"))


def _stretches(shards: int, window: int, anchor: int):
    """Arrow function: the stretches of text around shared anchors, by the anchor's shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("shard", pa.int32()), *[(c, pa.binary()) for c in ("ids", "starts", "sizes", "words")]])
        for part in _slices(batches):
            words, bounds = word_hashes(*text_bytes(part.column("text")))
            ids, found = part.column("doc_id").to_pylist(), []
            for i, blobs in enumerate(part.column("anchors").to_pylist()):
                own = words[bounds[i] : bounds[i + 1]]
                starts, places, grams = _anchors(own, np.array([0, len(own)]), window, anchor)
                of = (grams >> np.uint64(40)) % np.uint64(shards)
                keys = grams.astype(np.uint32).astype(np.uint64) | of << np.uint64(32)
                keep = np.isin(keys[places], np.frombuffer(b"".join(blobs), dtype=np.uint64))
                starts, places = starts[keep], places[keep]
                if not len(starts):
                    continue
                new = np.concatenate([[True], (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)])
                first = np.flatnonzero(new)
                sizes = np.diff(np.append(first, len(starts))) + window - 1
                begin = starts[first]
                places_in = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                flat = own[np.repeat(begin, sizes) + places_in].astype(np.uint32)
                found.append((np.full(len(begin), ids[i]), begin, sizes, of[places[first]].astype(np.int64), flat))
            if not found:
                continue
            owner, begin, sizes, of, flat = (np.concatenate(x) for x in zip(*found))
            flat_of = np.repeat(of, sizes)
            rows = [
                _row({"shard": k, "ids": owner[m], "starts": begin[m], "sizes": sizes[m].astype(np.uint8), "words": flat[flat_of == k]})
                for k in np.unique(of)
                for m in [of == k]
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def _search(window: int):
    """Arrow function for one shard: for each document, the starts of the windows that an earlier document has."""

    def run(table: pa.Table) -> pa.Table:
        kinds = {"ids": np.int64, "starts": np.int64, "sizes": np.uint8, "words": np.uint32}
        ids, starts, sizes, words = (np.concatenate([np.frombuffer(x.as_py(), dtype=t) for x in table[c]]) for c, t in kinds.items())
        sizes = sizes.astype(np.int64)
        ends = np.cumsum(sizes)
        wide = int(sizes.max())
        known, codes = np.unique(words, return_inverse=True)
        rows = np.zeros((len(ids), wide + 1), dtype=np.int32)
        rows[np.repeat(np.arange(len(ids)), sizes), np.arange(len(words)) - np.repeat(ends - sizes, sizes)] = codes + 1
        # Equal stretches are indexed and searched once, for the earliest document.
        distinct, which = np.unique(rows.view(np.dtype((np.void, rows.itemsize * (wide + 1)))).ravel(), return_inverse=True)
        distinct = distinct.view(np.int32).reshape(-1, wide + 1)
        earliest = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(earliest, which, ids)
        text = distinct.ravel()
        index = FMIndex(text, window)
        doc_of = earliest[index.order // (wide + 1)]
        places = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(text, window)[:, -1] > 0)
        places = places[places % (wide + 1) <= wide + 1 - window]
        patterns = np.lib.stride_tricks.sliding_window_view(text, window)[places]
        least = np.full(len(text), np.iinfo(np.int64).max)
        for at in range(0, len(places), 100_000):
            low, high = index.search(patterns[at : at + 100_000])
            # Intervals of windows are equal or apart.
            begin, back = np.unique(low, return_inverse=True)
            end = np.zeros(len(begin), dtype=np.int64)
            end[back] = high
            cuts = np.stack([begin, end], axis=1).ravel()
            mins = np.minimum.reduceat(np.append(doc_of, np.iinfo(np.int64).max), cuts)[::2]
            least[places[at : at + 100_000]] = mins[back]
        earlier = least.reshape(-1, wide + 1)[which] < ids[:, None]
        row, column = np.nonzero(earlier)
        found, order = ids[row], np.argsort(ids[row], kind="stable")
        docs, first = np.unique(found[order], return_index=True)
        where = (starts[row] + column)[order].astype(np.int32)
        blobs = [x.tobytes() for x in np.split(where, first[1:])] if len(docs) else []
        return pa.table({"doc_id": docs, "windows": pa.array(blobs, pa.binary())})

    return run


def _remove(window: int):
    """Arrow function: what is left of each text."""
    names = ["doc_id", "n_words", "n_removed", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            out = []
            columns = (part.column(c).to_pylist() for c in ("doc_id", "text", "is_copy", "windows"))
            for doc_id, text, is_copy, blobs in zip(*columns):
                words = (text or "").encode().split()
                n = len(words)
                if is_copy and n >= window:
                    words = []
                elif blobs:
                    starts = np.frombuffer(b"".join(blobs), dtype=np.int32)
                    cover = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + window, minlength=n + 1)[: n + 1]
                    words = list(compress(words, np.cumsum(cover)[:n] == 0))
                out.append((doc_id, n, n - len(words), b" ".join(words).decode()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=names)

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``n_words``, ``n_removed`` and the ``kept`` text.

    Removed are the words in any run of ``window`` words that a document with a
    smaller id has.  Kept words are joined by one space.
    """
    texts = docs.select("doc_id", "text")
    searched = texts.where("doc_id is not null")
    # Texts are the same if their words are, in the same order; the white space between them does not matter.
    spaced = F.trim(F.regexp_replace("text", SPACES, " "))
    same = [F.xxhash64(spaced, F.lit(k)).alias(f"same_{k}") for k in (0, 1)]
    hashed = saved(searched.where("text is not null").select("doc_id", *same))
    firsts = hashed.groupBy("same_0", "same_1").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = hashed.join(firsts, ["same_0", "same_1"]).where("doc_id > first").select("doc_id", F.lit(True).alias("is_copy")).distinct()
    copies = saved(copies)

    shards = max(8, -(-hashed.count() // SHARD_ROWS))
    anchors = shared_anchors(searched.withColumn("same_0", same[0]), shards, window, anchor).join(copies, "doc_id", "left_anti")
    stretches = searched.join(anchors, "doc_id").mapInArrow(_stretches(shards, window, anchor), STRETCHES)
    found = stretches.groupBy("shard").applyInArrow(_search(window), "doc_id long, windows binary")
    windows = saved(found.groupBy("doc_id").agg(F.collect_list("windows").alias("windows")))
    marked = texts.join(windows.join(copies, "doc_id", "full"), "doc_id", "left")
    return marked.mapInArrow(_remove(window), "doc_id long, n_words long, n_removed long, kept string")


def remove_repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages of 13 words or more that an earlier document has."""
    kept = remove_repeated_passages(documents(spark, root, "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
