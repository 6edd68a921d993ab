"""The closest non-decreasing series to a series that sometimes falls.

Least-squares fitting pools neighbours that fall into their mean until nothing
falls any more.  Seen as a curve of running totals over running counts, the fit is
the lower hull of that curve, and each pool is one edge of the hull.

One series may be far too long for a task.  All points are therefore sorted into
ranges of (series, order), whatever the lengths of the series, and each range fits
its own points.  Only pools that cross the border of two ranges remain to be found.
For any slope, the point of the hull where a line of that slope touches is the
lowest of the points that the ranges name for it.  A few slopes per border and round
close in on the two ends of the pool that crosses it.  What travels to the driver is
a handful of numbers per range, never points.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulake.operators.joins import join_small
from cumulake.sinks.workspace import saved

SLOPES = 8
# Points that a task holds in memory, on average.
RANGE_POINTS = 1 << 18

# Python workers run these functions without importing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pools(values: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pools of the fit: where each ends, its total and its count.  Whole numbers keep every comparison exact."""
    if (values[1:] >= values[:-1]).all():
        return np.arange(1, len(values) + 1), values * copies, copies
    ends, totals, counts = [], [], []
    for end, (value, count) in enumerate(zip(values.tolist(), copies.tolist()), 1):
        total = value * count
        while counts and totals[-1] * count > total * counts[-1]:
            total, count = total + totals.pop(), count + counts.pop()
            ends.pop()
        ends.append(end)
        totals.append(total)
        counts.append(count)
    return np.array(ends), np.array(totals), np.array(counts)


def _fitted(values: np.ndarray, copies: np.ndarray) -> np.ndarray:
    ends, totals, counts = pools(values, copies)
    return np.repeat(totals / counts, np.diff(ends, prepend=0))


@dataclass
class _Piece:
    """The part of a series that lies in one range, and the count and total of the series before it."""

    part: int
    run: int
    count: int
    total: int
    low: float
    high: float
    start: int = 0
    before: int = 0


@dataclass
class _Series:
    """A series in several ranges, with the points of its hull found so far.

    ``hull`` has the running total and the lowest and highest slope touching there,
    by running count.  ``crossing`` has the pools known to cross a border.
    """

    pieces: list[_Piece]
    hull: dict[int, list] = field(default_factory=dict)
    crossing: set[tuple[int, int]] = field(default_factory=set)

    def place(self) -> None:
        count = total = 0
        for piece in self.pieces:
            piece.start, piece.before = count, total
            count, total = count + piece.count, total + piece.total
        low, high = min(p.low for p in self.pieces), max(p.high for p in self.pieces)
        self.hull = {0: [0, Fraction(low), Fraction(low)], count: [total, Fraction(high), Fraction(high)]}

    def slope(self, a: int, b: int) -> Fraction:
        return Fraction(self.hull[b][0] - self.hull[a][0], b - a)

    def open_gaps(self) -> Iterator[tuple[int, int, list[_Piece]]]:
        """Neighbours on the hull with a border between them, and the pieces they touch."""
        for a, b in pairwise(sorted(self.hull)):
            if (a, b) not in self.crossing:
                touched = [p for p in self.pieces if p.start < b and p.start + p.count > a]
                if len(touched) > 1:
                    yield a, b, touched

    def slopes(self, a: int, b: int, touched: list[_Piece]) -> list[Fraction]:
        """Slopes to ask for, first the one from ``a`` to ``b``."""
        middle = len(touched) // 2
        border = (Fraction(touched[middle - 1].high) + Fraction(touched[middle].low)) / 2
        low, high = self.hull[a][2], self.hull[b][1]
        return [self.slope(a, b), border, *(low + (high - low) * k / (SLOPES - 1) for k in range(1, SLOPES - 1))]

    def learn(self, a: int, b: int, slope: Fraction, touches: list[tuple[int, int]], direct: bool) -> None:
        """Take in where a line of ``slope`` touches the pieces between ``a`` and ``b``."""
        at, total = min(touches, key=lambda p: (p[1] - slope * p[0], p[0]))
        if direct and total - slope * at >= self.hull[a][0] - slope * a:
            self.crossing.add((a, b))
        elif a <= at <= b:
            known = self.hull.setdefault(at, [total, slope, slope])
            known[1:] = min(known[1], slope), max(known[2], slope)


def _runs(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Bounds of the series in sorted rows."""
    new = np.zeros(max(0, len(table) - 1), dtype=bool)
    for key in keys:
        column = table[key].combine_chunks()
        new |= pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])


def _border_pieces(ordered: DataFrame, keys: Sequence[str], value: str, copies: str) -> list[_Series]:
    """The series that lie in several ranges."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole(batches):
            bounds = _runs(table, keys)
            for run in sorted({0, len(bounds) - 2}):
                rows = table.slice(bounds[run], bounds[run + 1] - bounds[run])
                _, totals, counts = pools(rows[value].to_numpy(), rows[copies].to_numpy())
                own = {"run": run, "count": counts.sum(), "total": totals.sum(), "low": totals[0] / counts[0], "high": totals[-1] / counts[-1]}
                yield rows.select(["part", *keys]).slice(0, 1).combine_chunks().to_batches()[0].append_column(
                    "own", pa.array([own], pa.struct([(k, pa.float64() if k in ("low", "high") else pa.int64()) for k in own]))
                )

    types = ", ".join(f"`{k}` {ordered.schema[k].dataType.simpleString()}" for k in keys)
    own = "own struct<run: long, count: long, total: long, low: double, high: double>"
    series, last = [], None
    for row in sorted(ordered.mapInArrow(ends, f"part int, {types}, {own}").collect(), key=lambda r: (r["part"], r["own"]["run"])):
        piece, of = _Piece(row["part"], **row["own"].asDict()), [row[k] for k in keys]
        if of == last:
            series[-1].pieces.append(piece)
        else:
            series.append(_Series([piece]))
        last = of
    series = [s for s in series if len(s.pieces) > 1]
    for s in series:
        s.place()
    return series


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows of a task as one table, if it has any."""
    if held := [b for b in batches if len(b)]:
        yield pa.Table.from_batches(held)


def _touching(ordered: DataFrame, keys: Sequence[str], value: str, copies: str, asked: dict[tuple[int, int], list[float]]) -> dict:
    """For each range and series in ``asked``, the local count and total where lines of the given slopes touch."""

    def touch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole(batches):
            part, bounds = table["part"][0].as_py(), _runs(table, keys)
            for run in sorted({0, len(bounds) - 2}):
                if (part, run) in asked:
                    rows = table.slice(bounds[run], bounds[run + 1] - bounds[run])
                    _, totals, counts = pools(rows[value].to_numpy(), rows[copies].to_numpy())
                    ahead = np.searchsorted(totals / counts, asked[part, run], "right")
                    at, total = (np.append(0, np.cumsum(x))[ahead] for x in (counts, totals))
                    same = np.full(len(ahead), run)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.astype(np.int64)) for x in (same + part - run, same, np.arange(len(ahead)), at, total)],
                        names=["part", "run", "question", "at", "total"],
                    )

    found = ordered.where(F.col("part").isin(sorted({part for part, _ in asked})))
    rows = found.mapInArrow(touch, "part long, run long, question long, at long, total long").collect()
    return {(r["part"], r["run"], r["question"]): (r["at"], r["total"]) for r in rows}


def _find_crossing_pools(series: list[_Series], ask: Callable[[dict], dict]) -> None:
    """Ask for slopes, all series at once, until every pool that crosses a border is known."""
    while True:
        asked: dict[tuple[int, int], list[float]] = {}
        questions = []
        for s in series:
            for a, b, touched in s.open_gaps():
                for k, slope in enumerate(s.slopes(a, b, touched)):
                    where = []
                    for piece in touched:
                        own = asked.setdefault((piece.part, piece.run), [])
                        where.append((piece, len(own)))
                        own.append(float(slope))
                    questions.append((s, a, b, slope, where, k == 0))
        if not questions:
            return
        answers = ask(asked)
        for s, a, b, slope, where, direct in questions:
            found = [(p, answers[p.part, p.run, n]) for p, n in where]
            s.learn(a, b, slope, [(p.start + at, p.before + total) for p, (at, total) in found], direct)


def closest_nondecreasing(
    points: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str = "Confirmed", copies: str = "copies",
    at_most: int | None = None,
) -> DataFrame:
    """Append ``fitted``, the closest non-decreasing series to ``value``, and ``previous``, the fitted value before it.

    ``keys`` name the series and ``order_by`` the order of its points; together
    they are unique and ``keys`` are never null.  ``value`` is a whole number and
    ``copies`` says how often the point counts.  ``previous`` is 0 at a series' start.
    ``at_most`` is a bound on the number of points, which are counted without it.
    The number of ranges grows with it, so that a range always fits in a task's memory.
    """
    sort = [*keys, *order_by]
    count = points.count() if at_most is None else at_most
    n = -(-count // RANGE_POINTS)
    # Fewer points than that for each core are left to Spark to divide.
    by = (n, *sort) if n > points.sparkSession.sparkContext.defaultParallelism else sort
    whole = {c: F.col(c).cast("long") for c in (value, copies)}
    ranges = points.withColumns({f"_{c}": x for c, x in whole.items()}).repartitionByRange(*by).sortWithinPartitions(*sort)
    ordered = saved(ranges.withColumn("part", F.spark_partition_id()))
    of = (keys, f"_{value}", f"_{copies}")
    series = _border_pieces(ordered, *of)
    _find_crossing_pools(series, lambda asked: _touching(ordered, *of, asked))

    # For each series in a range: where its stretches end, by count, and the mean of those that belong to a crossing pool.
    stretches: dict[tuple[int, int], list[tuple[int, float | None]]] = {}
    follows: dict[int, int] = {}
    for s in series:
        for a, b in pairwise(sorted(s.hull)):
            mean = float(s.slope(a, b)) if (a, b) in s.crossing else None
            for p in s.pieces:
                if p.start < b and p.start + p.count > a:
                    stretches.setdefault((p.part, p.run), []).append((min(b - p.start, p.count), mean))
        follows |= {after.part: before.part for before, after in pairwise(s.pieces)}
    shared = points.sparkSession.sparkContext.broadcast((stretches, follows))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches, follows = shared.value
        for table in _whole(batches):
            part, bounds = table["part"][0].as_py(), _runs(table, keys)
            values, counts = (table[c].to_numpy() for c in of[1:])
            fitted, falls = values.astype(np.float64), np.flatnonzero(values[1:] < values[:-1]) + 1
            uneven = set((np.searchsorted(bounds, np.setdiff1d(falls, bounds), "right") - 1).tolist())
            for run in sorted(uneven | {r for p, r in ((part, 0), (part, len(bounds) - 2)) if (p, r) in stretches}):
                at, end = bounds[run], bounds[run + 1]
                reached = np.cumsum(counts[at:end])
                for upto, mean in stretches.get((part, run), [(int(reached[-1]), None)]):
                    stop = bounds[run] + int(np.searchsorted(reached, upto)) + 1
                    fitted[at:stop] = _fitted(values[at:stop], counts[at:stop]) if mean is None else mean
                    at = stop
            previous = np.append(0, fitted[:-1])
            previous[bounds[:-1]] = 0
            after = np.full(len(table), -1)
            after[0] = follows.get(part, -1)
            columns = {"fitted": pa.array(fitted), "previous": pa.array(previous), "after": pa.array(after)}
            for name, column in columns.items():
                table = table.append_column(name, column)
            yield from table.select([*kept, "part", *columns]).to_batches(max_chunksize=10_000)

    kept = points.columns
    types = ", ".join(f"`{c}` {points.schema[c].dataType.simpleString()}" for c in kept)
    done = saved(ordered.mapInArrow(fit, f"{types}, part int, fitted double, previous double, after long"))
    # Where a series goes on from the range before, that range's last fitted value is the previous one.
    lasts = done.groupBy(F.col("part").alias("after")).agg(F.max_by("fitted", F.struct(*sort)).alias("carried"))
    return join_small(done, lasts, "after", "left").select(*kept, "fitted", F.coalesce("carried", "previous").alias("previous"))
