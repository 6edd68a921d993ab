"""Repaired, continuous and nearby histories, against plain Python and SQL."""

import datetime as dt
import math
import random
import unicodedata
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cumulake.operators import monotone
from cumulake.plans import nearby, places, repair
from cumulake.plans.marts import enrich
from cumulake.sources.tables import lake_rows
from oracle import assert_same

# Repair


def _fit(values):
    """Pool neighbours that fall until nothing falls."""
    held = []
    for value in values:
        total, count = value, 1
        while held and held[-1][0] * count > total * held[-1][1]:
            before = held.pop()
            total, count = total + before[0], count + before[1]
        held.append((total, count))
    return [total / count for total, count in held for _ in range(count)]


@pytest.mark.parametrize("keys", [repair.PLACE_SERIES, ("Coordinates",)])
def test_repair_equals_a_fit_of_each_series(spark, odd, keys):
    series, fitted = defaultdict(list), defaultdict(list)
    for r in enrich(lake_rows(spark, odd)).where("Confirmed is not null").collect():
        series[tuple(r[k] for k in keys)].append((r.Last_Update, r.Confirmed))
    for r in repair.monotone_repair(lake_rows(spark, odd), keys).collect():
        fitted[tuple(r[k] for k in keys)].append((r.Last_Update, r.Confirmed, r.fitted, -r.repaired_diff))
    assert series.keys() == fitted.keys()
    for key, rows in series.items():
        rows, got = sorted(rows), sorted(fitted[key])
        expected = _fit([count for _, count in rows])
        assert [r[:2] for r in got] == rows
        assert [r[2] for r in got] == pytest.approx(expected)
        assert [-r[3] for r in got] == pytest.approx([b - a for a, b in pairwise([0.0, *expected])])


def _shapes(n):
    rng = random.Random(3)
    yield "rising", list(range(n))
    yield "falling", list(range(n, 0, -1))
    yield "flat", [5] * n
    yield "waves", [i % 60 + i // 60 for i in range(n)]
    yield "sinking waves", [i % 60 - i // 20 for i in range(n)]
    yield "drop at the end", [i * i for i in range(n - 1)] + [0]
    yield "peak at the start", [10**9] + [i for i in range(n - 1)]
    yield "noise", [rng.randint(0, 2**31 - 1) for _ in range(n)]
    yield "rising with noise", [1000 * i + rng.randint(0, 50_000) for i in range(n)]


def test_one_series_may_lie_in_many_ranges(spark, monkeypatch):
    ranges = CountedRanges()
    monkeypatch.setattr(monotone, "saved", ranges.saved)
    shapes = dict(_shapes(600))
    rows = [(name, i, value, 1 + i % 3) for name, values in shapes.items() for i, value in enumerate(values)]
    points = spark.createDataFrame(rows, "series string, at int, Confirmed long, copies long")
    conf = {"spark.sql.shuffle.partitions": "25", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        got = monotone.closest_nondecreasing(points, ["series"], ["at"]).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert ranges.most > 20
    for name, values in shapes.items():
        copied = _fit([v for i, v in enumerate(values) for _ in range(1 + i % 3)])
        at = [sum(1 + k % 3 for k in range(i)) for i in range(len(values))]
        found = sorted((r["at"], r.fitted, r.previous) for r in got if r.series == name)
        expected = [copied[i] for i in at]
        assert [f for _, f, _ in found] == pytest.approx(expected), name
        assert [p for *_, p in found] == pytest.approx([0.0, *expected[:-1]]), name


def test_more_points_make_more_ranges_not_longer_ones(spark, monkeypatch):
    ranges = CountedRanges()
    monkeypatch.setattr(monotone, "saved", ranges.saved)
    monkeypatch.setattr(monotone, "RANGE_POINTS", 10)
    points = spark.range(600).selectExpr("'a' AS series", "id AS at", "id AS Confirmed", "1L AS copies")
    assert monotone.closest_nondecreasing(points, ["series"], ["at"]).where("fitted = at").count() == 600
    assert ranges.most > 30


class CountedRanges:
    """Counts the ranges that saved rows lie in."""

    def __init__(self):
        self.most, self.real = 0, monotone.saved

    def saved(self, df):
        out = self.real(df)
        self.most = max(self.most, out.select("part").distinct().count())
        return out


def test_repair_of_no_rows(spark, sf0001):
    assert repair.monotone_repair(lake_rows(spark, sf0001).limit(0)).count() == 0


# Continuous series

ORDER = ["Last_Update", "Confirmed", "Country_Region", "Province_State", "Deaths", "Incident_Rate", "Case_Fatality_Ratio", "report_date"]


def _sort_key(row):
    """Nulls first and NaN above numbers."""
    return [(v is not None, v != v, 0 if v is None or v != v else v) for v in (row[c] for c in ORDER)]


def _normal(label):
    return " ".join(unicodedata.normalize("NFKC", label).casefold().split())


def _continuous(rows):
    by_place = defaultdict(lambda: defaultdict(list))
    for r in rows:
        by_place[_normal(r["Province_State"]), _normal(r["Country_Region"])][r["Coordinates"]].append(r)
    out, moved = [], 0
    for keys in by_place.values():
        spans = [(min(r["report_date"] for r in rs), max(r["report_date"] for r in rs)) for rs in keys.values()]
        apart = any(a[0] <= b[1] and b[0] <= a[1] for i, a in enumerate(spans) for b in spans[:i])
        moved += len(spans) > 1 and not apart
        for series in keys.values() if apart else [[r for rs in keys.values() for r in rs]]:
            before = 0
            for r in sorted(series, key=_sort_key):
                now = r["Confirmed"]
                diff = None if now is None or before is None else now - before
                out.append((r["Province_State"], r["Country_Region"], r["Last_Update"], now, r["Deaths"], r["Coordinates"], diff))
                before = now
    return out, moved


def _compare_continuous(lake):
    expected, moved = _continuous(enrich(lake, "report_date").collect())
    got = places.continuous_history(lake).drop("Incident_Rate", "Case_Fatality_Ratio").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    return moved


def test_continuous_history_equals_plain_python(spark, odd, sf0001):
    _compare_continuous(lake_rows(spark, odd))
    _compare_continuous(lake_rows(spark, sf0001))


def test_a_moved_place_shows_no_jump(spark):
    # Made-up reports: one place moves and changes its spelling, another reports from two positions at once.
    day = [dt.date(2022, 1, d) for d in range(1, 7)]
    rows = [("North  Bay", "Land", i, 100 + i, 1.0 if i < 3 else 2.0) for i in range(3)]
    rows += [("NORTH BAY", "land", i, 100 + i, None if i == 3 else 2.0) for i in range(3, 6)]
    rows += [("South", "Land", i, 50 * (1 + k) + i, float(k)) for i in range(4) for k in (0, 1)]
    lake = spark.createDataFrame(
        [(p, c, dt.datetime(2022, 1, 1 + i, 12), n, None, at, at, None, None, day[i]) for p, c, i, n, at in rows],
        "Province_State string, Country_Region string, Last_Update timestamp,"
        " Confirmed int, Deaths int, Lat double, Long_ double, Incident_Rate double, Case_Fatality_Ratio double, report_date date",
    )
    assert _compare_continuous(lake) == 1
    bay = places.continuous_history(lake).where(F.lower("Province_State").like("north%"))
    assert [r.Diff for r in bay.orderBy("Last_Update").collect()] == [100, 1, 1, 1, 1, 1]


# Cases nearby


def test_cases_nearby_equal_all_pairs(spark, sf001):
    assert_same(nearby.cases_nearby_query(spark, sf001), sf001, nearby.CASES_NEARBY_SQL)


@pytest.mark.parametrize("radius", [1.0, 250.0, 3000.0, 12_000.0, 30_000.0])
def test_nearness_at_the_poles_and_the_180th_meridian(spark, radius):
    rng = random.Random(1)
    points = {(rng.choice([90.0, -90.0, 0.0, 89.0, rng.uniform(-90, 90)]), rng.choice([180.0, -180.0, 179.5, rng.uniform(-180, 180)])) for _ in range(150)}
    rows = [(lat, lon, i) for i, (lat, lon) in enumerate(sorted(points))]

    def unit(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)

    expected = {}
    for lat, lon, _ in rows:
        # Half the chord between two points gives the angle between them.
        near = [c for a, b, c in rows if 2 * 6371 * math.asin(min(1.0, math.dist(unit(lat, lon), unit(a, b)) / 2)) <= radius + 1e-6]
        expected[lat, lon] = (len(near), sum(near))
    off_the_globe = [(91.0, 0.0, 5), (0.0, 200.0, 5)]
    got = nearby.cases_nearby(spark.createDataFrame(rows + off_the_globe, "lat double, lon double, cases long"), radius)
    assert {(r.lat, r.lon): (r.points, r.cases) for r in got.collect()} == expected
