"""Packing tokenized documents into training sequences with a fixed mixture.

Every source is a queue of tokens, and each window (sequence) serves all queues
in turn, each by its share of all tokens.  Whole tokens rarely match a share
exactly, so a queue's deficit is carried to the next window.  Served this way,
queue ``[q0, q1)`` of ``n`` tokens has given ``q1*x//n - q0*x//n`` of them when
``x`` tokens are packed.  That closed form lets any partition place its own
documents without waiting for the windows before, carries deficits across
windows and partitions alike, and fills every window but the last.

Sources too small for two tokens a window share one queue.  Texts are tokenized
once, and each piece carries its token ids; :func:`sequences` puts the pieces of a
window together.

Defined results: a null text counts as empty and gives only the end id.  Rows
that repeat a document id are packed separately.  Empty tables give no pieces.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cumulake.llm.common import documents, saved
from cumulake.operators.joins import join_small

WINDOW = 2048
END_ID = 1
TOKENS = "doc_id long, queue string, part int, start long, length long, ids binary"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
PIECES_WITH_IDS = f"{PIECES}, ids array<int>"
# How the vocabulary splits a text before merging bytes, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# White space, by code point.
SPACES = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
SPACED = [chr(c) + " " for c in SPACES]
SPACED_ASCII = [pair for pair in SPACED if pair.isascii()]
# Runs of white space longer than this are cut out before the pattern, which would try each of their ends.
LONG_SPACE = re.compile(f"[{re.escape(''.join(map(chr, SPACES)))}]{{1000,}}+")
CACHED_WORDS = 300_000
ROWS_OUT = 1000


class WordIds(dict):
    """Token ids (16-bit, as bytes) of words that follow a space; most words come again."""

    def __init__(self, encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = array("H", self.encoding.encode_ordinary(" " + word)).tobytes()
        return ids

    def text(self, text: str) -> bytes:
        # A run of white space is split by what follows it, so such texts are encoded in one go.
        if "<|" in text or any(pair in text for pair in (SPACED_ASCII if text.isascii() else SPACED)):
            return array("H", self._spaced(text)).tobytes()
        first, *words = text.split(" ")
        return array("H", self.encoding.encode_ordinary(first)).tobytes() + b"".join(map(self.__getitem__, words))

    def _spaced(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last character of a run goes with the word after it; what is before it is one piece.
            end = run.end() - (run.end() < len(text) and not text.startswith(tuple(SPECIAL), run.end()))
            ids += self.encoding.encode(text[at : run.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[run.start() : end])
            at = end
        return ids + self.encoding.encode(text[at:], allowed_special="all")


def encoding_of(ranks: bytes):
    """The byte-pair encoding with the given rank file."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL)


def tokenize(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of each text with the end id, and where they start among this partition's tokens of the queue.

    ``docs`` has ``doc_id``, ``queue`` and ``text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, starts = WordIds(encoding_of(shared.value)), TaskContext.get().partitionId(), {}
        end = np.array([END_ID], dtype="<u2").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT):
                rows = batch.slice(at, ROWS_OUT)
                queues = rows.column("queue").to_pylist()
                ids = [words.text(t or "") + end for t in rows.column("text").to_pylist()]
                begins = []
                for queue, x in zip(queues, ids):
                    begins.append(starts.get(queue, 0))
                    starts[queue] = begins[-1] + len(x) // 2
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(queues, pa.string()),
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(begins, pa.int64()),
                        pa.array([len(x) // 2 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "queue", "part", "start", "length", "ids"],
                )

    return docs.select("doc_id", "queue", "text").mapInArrow(run, TOKENS)


def queue_places(tokens: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each partition and queue of ``tokens``: its place in the queue and the queue's range of all tokens.

    The tables here have one row per queue and partition, not per document.
    """
    parts = saved(tokens.groupBy("queue", "part").agg(F.sum("length").alias("part_tokens")))
    queues = parts.groupBy("queue").agg(F.sum("part_tokens").alias("tokens"))
    everything, by_size = W.partitionBy(), W.orderBy("tokens", "queue")
    least = F.col("total") * 2 / window
    queues = (
        queues.withColumn("total", F.sum("tokens").over(everything))
        .withColumn("up_to", F.sum("tokens").over(by_size.rowsBetween(W.unboundedPreceding, 0)))
        .withColumn("begin", F.col("up_to") - F.col("tokens"))
        .withColumn("shared", (F.col("tokens") < least) | (F.col("begin") < least))
        .withColumn("q0", F.when(F.col("shared"), 0).otherwise(F.col("begin")))
        .withColumn(
            "q1", F.when(F.col("shared"), F.max(F.when(F.col("shared"), F.col("up_to"))).over(everything)).otherwise(F.col("up_to"))
        )
    )
    before = F.sum("part_tokens").over(W.partitionBy("queue").orderBy("part")) - F.col("part_tokens")
    return parts.withColumn("before", before).join(queues, "queue").select(
        "queue", "part", "total", "q0", "q1", (F.col("before") + F.col("begin") - F.col("q0")).alias("first")
    )


def pack(tokens: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut tokenized documents into pieces and give each its sequence and offset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in PIECES.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT):
                rows = batch.slice(at, ROWS_OUT).to_pydict()
                out: list[tuple] = []
                packed = np.frombuffer(b"".join(rows["ids"]), dtype="<u2").astype(np.int32)
                for doc_id, ids, first, total, q0, q1 in zip(*[rows[c] for c in ("doc_id", "ids", "first", "total", "q0", "q1")]):
                    data = memoryview(np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes())
                    length = len(data) // 4
                    w = first * total // ((q1 - q0) * window)

                    def given(w: int) -> tuple[int, int]:
                        """Tokens that this queue, and those before it, have given when window ``w`` begins."""
                        x = min(w * window, total)
                        ahead = q0 * x // total
                        return q1 * x // total - ahead, ahead

                    while w and given(w)[0] > first:
                        w -= 1
                    begin, done = given(w), 0
                    while done < length:
                        end = given(w + 1)
                        n = min(length, end[0] - first) - done
                        if n > 0:
                            crc = zlib.crc32(data[4 * done : 4 * (done + n)])
                            out.append((doc_id, done, n, crc, length, w, end[1] - begin[1] + first + done - begin[0]))
                            done += n
                        if done < length:
                            w, begin = w + 1, end
                columns = [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * len(names))]
                # Pieces follow each other as their tokens do.
                cuts = np.cumsum([0, *[piece[2] for piece in out]], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(cuts), pa.array(packed))
                yield pa.RecordBatch.from_arrays([*columns, ids], names=[*names, "ids"])

    placed = join_small(tokens, queue_places(tokens, window), ["queue", "part"])
    placed = placed.select("doc_id", "ids", (F.col("first") + F.col("start")).alias("first"), "total", "q0", "q1")
    return placed.mapInArrow(run, PIECES_WITH_IDS)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``source``, ``text``) with their token ``ids``, in sequences of ``window`` tokens.

    ``tokenizer_dir`` holds the vocabulary's rank file, ``byte_bpe_50k.tiktoken``;
    the default is the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    queue = F.coalesce(F.concat(F.lit("of "), F.col("source")), F.lit("none"))
    return pack(saved(tokenize(docs.select("doc_id", queue.alias("queue"), "text"), ranks)), window)


def sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """The packed sequences: each has ``window`` token ``ids``, the first ``length`` of them from documents.

    ``pieces`` tells which document's tokens lie where.  Only the last sequence can
    be short of tokens; end ids fill it up.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    # Rows go to their sequence as they are: no task holds two pieces of many sequences to combine.
    gathered = pieces.repartition("sequence_id").groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    ids = F.flatten("pieces.ids")
    return gathered.select(
        "sequence_id",
        F.concat(ids, F.array_repeat(F.lit(END_ID), F.lit(window) - F.size(ids))).alias("ids"),
        F.size(ids).alias("length"),
        F.transform("pieces", lambda p: p.dropFields("ids")).alias("pieces"),
    )


def pack_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of full sequences that each hold the sources in their shares."""
    return pack_documents(documents(spark, root, "doc_id", "source", "text")).drop("ids")
