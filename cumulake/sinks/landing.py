"""Writing landed reports as text files, one file per landing.

Spark's file writers name their own part files, but a report archive needs
exact names (``feed/MM-DD-YYYY.csv.gz``).  :func:`write_text_files` therefore
hash-partitions the lines by file, sorts them inside each partition and lets
each task stream its files through ``mapInPandas``.  A file is written to a
hidden temporary name and moved into place when complete, so a retried or
speculative task never leaves a partial file and readers never see one.
"""

from __future__ import annotations

import gzip
import sys
import uuid

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulake.operators.joins import join_small

WRITTEN_SCHEMA = "file_id long, path string, lines long, headings long"
BOM = "\ufeff"

# Python workers run these functions without importing this package, so
# they are shipped with the job by value instead of by module reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _filesystem(root: str):
    import pyarrow.fs as pafs

    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), root[len("file:") :]
    return pafs.LocalFileSystem(), root


class _OpenFile:
    def __init__(self, fs, base: str, file_id: int, rel: str):
        self.fs, self.file_id, self.rel = fs, file_id, rel
        self.final = f"{base}/{rel}"
        folder, name = self.final.rsplit("/", 1)
        fs.create_dir(folder, recursive=True)
        self.tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
        self.raw = fs.open_output_stream(self.tmp)
        self.sink = gzip.GzipFile(fileobj=self.raw, mode="wb", mtime=0) if rel.endswith(".gz") else self.raw
        self.lines, self.headings, self.first = 0, 0, None

    def write(self, texts) -> None:
        if self.first is None:
            self.first = {texts[0].lstrip(BOM), BOM + texts[0].lstrip(BOM)}
        self.headings += sum(text in self.first for text in texts)
        self.lines += len(texts)
        self.sink.write(("\n".join(texts) + "\n").encode("utf-8"))

    def close(self) -> dict:
        if self.sink is not self.raw:
            self.sink.close()
        self.raw.close()
        self.fs.move(self.tmp, self.final)
        return {"file_id": self.file_id, "path": self.final, "lines": self.lines, "headings": self.headings}


def write_text_files(
    df: DataFrame,
    root: str,
    file_col: str = "file_id",
    path_col: str = "rel_path",
    order_col: str = "ord",
    text_col: str = "text",
) -> DataFrame:
    """Write one text file per ``file_col`` value at ``root/<path_col>``.

    Lines go in ``order_col`` order, one per row, each ended by a newline; a
    path ending in ``.gz`` is gzip-compressed.  Rows repeating a file and
    order value are written once.  Returns, lazily, one row per file written:
    ``file_id``, ``path``, ``lines`` (rows written) and ``headings`` (how many of
    them equal the first, a byte-order mark aside).

    Plan: one exchange on the file key; the de-duplication and the sort run
    inside that partitioning, so a file's lines meet in one task once.
    """

    def write(batches):
        fs, base = _filesystem(root)
        done, current = [], None
        for pdf in batches:
            if pdf.empty:
                continue
            ids = pdf[file_col].to_numpy()
            cut = np.flatnonzero(ids[1:] != ids[:-1]) + 1
            starts, ends = np.r_[0, cut], np.r_[cut, len(pdf)]
            texts = pdf[text_col].tolist()
            paths = pdf[path_col].tolist()
            for s, e in zip(starts, ends):
                fid = int(ids[s])
                if current is None or current.file_id != fid:
                    if current is not None:
                        done.append(current.close())
                    current = _OpenFile(fs, base, fid, paths[s])
                current.write(texts[s:e])
        if current is not None:
            done.append(current.close())
        yield pd.DataFrame(done, columns=["file_id", "path", "lines", "headings"])

    rows = df.select(
        F.col(file_col).cast("long").alias(file_col),
        F.col(path_col).alias(path_col),
        F.col(order_col).alias(order_col),
        F.col(text_col).alias(text_col),
    )
    rows = rows.repartition(file_col).dropDuplicates([file_col, order_col])
    rows = rows.sortWithinPartitions(file_col, order_col)
    return rows.mapInPandas(write, WRITTEN_SCHEMA)


def report_file_rows(files: DataFrame, lines: DataFrame, rel_path: Column) -> DataFrame:
    """The header (order 0) and the distinct lines of each landing, with its relative path.

    ``files`` holds one row per landing to write (``file_id``, ``header``
    and the columns ``rel_path`` uses); a line stored twice is removed by
    :func:`write_text_files`.  Lines of landings not in ``files`` are left out.
    """
    targets = files.select("file_id", rel_path.alias("rel_path"))
    heads = files.select("file_id", F.lit(0).alias("ord"), F.col("header").alias("text"))
    body = lines.select("file_id", F.col("line_no").alias("ord"), F.col("line").alias("text"))
    return join_small(heads.unionByName(body), targets, "file_id")
