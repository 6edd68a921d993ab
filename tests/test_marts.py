import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulake.plans import marts
from cumulake.schema import LAKE_SCHEMA
from cumulake.sources.tables import lake_rows
from oracle import assert_same


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


# A hand-made series covering first rows, the cutoff boundary, revisions,
# duplicates, null counts, empty and half coordinate keys and a moved location.
GOLDEN = [
    ("North", "Arden", "2020-12-31 05:00:00", 100, 10.5, 20.25),
    ("North", "Arden", "2021-01-01 23:59:59", 110, 10.5, 20.25),
    ("North", "Arden", "2021-01-02 00:00:00", 125, 10.5, 20.25),
    ("North", "Arden", "2021-01-03 05:00:00", 120, 10.5, 20.25),
    ("North", "Arden", None, 999, 10.5, 20.25),
    ("North", "Arden", "2021-01-04 05:00:00", 130, 10.5, 20.25),
    ("North", "Arden", "2021-01-04 05:00:00", 130, 10.5, 20.25),
    ("North", "Arden", "2021-07-05 05:00:00", 134, 10.5, 20.25),
    (None, "Belmont", "2021-03-01 05:00:00", 7, -1.0, 2.0),
    (None, "Belmont", "2021-03-02 05:00:00", None, -1.0, 2.0),
    (None, "Belmont", "2021-03-03 05:00:00", 12, -1.0, 2.0),
    (None, "Belmont", "2021-03-04 05:00:00", 15, -1.0, 2.0),
    ("Ship", "Arden", "2021-04-01 05:00:00", 50, None, None),
    ("Camp", "Belmont", "2021-04-02 05:00:00", 80, None, None),
    ("East", "Arden", "2021-05-01 05:00:00", 6, 3.5, None),
    ("North", "Arden", "2021-07-06 05:00:00", 140, 10.75, 20.25),
]
GOLDEN_DIFFS = [100, 10, 15, -5, 10, 0, 4, 7, None, None, 3, 50, 30, 6, 140]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (p, c, ts(t) if t else None, n, None, lat, lon, None, None, dt.date(2021, 1, 1))
        for p, c, t, n, lat, lon in GOLDEN
    ]
    return spark.createDataFrame(rows, LAKE_SCHEMA)


def test_golden_fulldataset(golden):
    full = marts.fulldataset(golden)
    got = sorted(
        (r.Coordinates, r.Last_Update, r.Confirmed, r.Diff)
        for r in full.collect()
    )
    assert len(got) == 15
    diffs = sorted(
        (("" if lat is None and lon is None else ",".join(str(x) for x in (lat, lon) if x is not None)),
         ts(t), n, d)
        for (p, c, t, n, lat, lon), d in zip([g for g in GOLDEN if g[2]], GOLDEN_DIFFS)
    )
    assert [(a, c, d) for a, _, c, d in got] == [(a, c, d) for a, _, c, d in diffs]


def test_golden_recent_tables(golden):
    full = marts.fulldataset(golden)
    recent = marts.cases_last_3m(full, as_of="2021-07-01")
    assert recent.count() == 9
    grouped = {(r.Coordinates, r.Province_State): r.monthly_cases
               for r in marts.monthly_cases_grouped(full, as_of="2021-07-01").collect()}
    assert grouped == {
        ("10.5,20.25", "North"): 29,
        ("10.75,20.25", "North"): 140,
        ("-1.0,2.0", "Belmont"): 10,
        ("3.5", "East"): 6,
        ("", "Ship"): 50,
        ("", "Camp"): 30,
    }


def test_increments_do_not_depend_on_partitioning(spark, sf001):
    lake = lake_rows(spark, sf001)
    a = marts.fulldataset(lake).groupBy().agg(F.sum("Diff"), F.count("Diff")).collect()
    b = marts.fulldataset(lake.repartition(3)).groupBy().agg(F.sum("Diff"), F.count("Diff")).collect()
    assert a == b


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fulldataset_matches_sql(spark, name):
    from conftest import data_path

    root = data_path(name)
    assert_same(marts.fulldataset_query(spark, root), root, marts.FULLDATASET_SQL)


def test_cases_last_3m_matches_sql(spark, sf001):
    assert_same(marts.cases_last_3m_query(spark, sf001), sf001, marts.CASES_LAST_3M_SQL)


def test_monthly_cases_grouped_matches_sql(spark, sf001):
    assert_same(marts.monthly_cases_grouped_query(spark, sf001), sf001, marts.MONTHLY_CASES_GROUPED_SQL)


def test_fulldataset_by_place_matches_sql(spark, sf001):
    assert_same(marts.fulldataset_by_place_query(spark, sf001), sf001, marts.FULLDATASET_BY_PLACE_SQL)
