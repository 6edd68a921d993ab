"""A lake of versions: whole loads, old versions that stay, loads undone alone."""

import datetime as dt

import pytest

from cumulake.plans import archive, ingest, jobs, marts
from cumulake.schema import LAKE_SCHEMA
from cumulake.sinks.versions import ARCHIVED, VersionedLake
from cumulake.sinks.workspace import new_workspace, saved
from cumulake.sources.tables import lake_rows
from oracle import spark_rows

DAY = [dt.date(2021, 3, d) for d in range(1, 5)]


def _rows(spark, *counts):
    return spark.createDataFrame([(None, "A", None, n, None, None, None, None, None, day) for day, n in counts], LAKE_SCHEMA)


def _held(lake, version=None):
    return sorted((r.report_date, r.Confirmed) for r in lake.read(version).collect())


def test_versions_stay_and_one_load_is_undone(spark):
    lake = VersionedLake(spark, new_workspace(spark, "test-versions"))
    assert lake.versions() == [] and lake.loads() == {}
    assert lake.replace(_rows(spark, (DAY[0], 1), (DAY[1], 2), (DAY[1], 2))) == {DAY[0]: 1, DAY[1]: 2}
    # Replaces one date, empties another and adds a third.
    lake.replace(_rows(spark, (DAY[0], 10), (DAY[2], 30)), DAY[:3])
    lake.replace(_rows(spark, (DAY[2], 31), (DAY[3], 40)))
    lake.replace(_rows(spark), [])
    held = [_held(lake, v) for v in lake.versions()]
    assert held == [
        [(DAY[0], 1), (DAY[1], 2), (DAY[1], 2)],
        [(DAY[0], 10), (DAY[2], 30)],
        [(DAY[0], 10), (DAY[2], 31), (DAY[3], 40)],
        [(DAY[0], 10), (DAY[2], 31), (DAY[3], 40)],
    ]
    assert lake.undo(1) == 4
    # The third date stays: a later load replaced it again.
    assert _held(lake) == [(DAY[0], 1), (DAY[1], 2), (DAY[1], 2), (DAY[2], 31), (DAY[3], 40)]
    assert [_held(lake, v) for v in range(4)] == held
    lake.undo(0)
    assert _held(lake) == [(DAY[2], 31), (DAY[3], 40)]


def test_readers_never_see_part_of_a_load(spark):
    lake = VersionedLake(spark, new_workspace(spark, "test-versions"))
    lake.replace(_rows(spark, (DAY[0], 1)))
    reader = lake.read()
    broken = _rows(spark, (DAY[0], 5), (DAY[1], 6)).selectExpr("* except (Deaths)", "if(Confirmed = 6, raise_error('stopped'), 1) Deaths")
    with pytest.raises(Exception, match="stopped"):
        lake.replace(broken.select(*LAKE_SCHEMA.names))
    assert _held(lake) == [(DAY[0], 1)] and lake.versions() == [0]
    lake.replace(_rows(spark, (DAY[0], 7)))
    assert [r.Confirmed for r in reader.collect()] == [1]


def test_a_daily_load_makes_one_version(spark, sf0001):
    landed = ingest.LandedTables.read(spark, sf0001)
    lake = VersionedLake(spark, new_workspace(spark, "test-versions"))
    lake.replace(lake_rows(spark, sf0001))
    day = dt.date(2023, 2, 27)
    result = jobs.ingest_day(spark, landed, lake, day + dt.timedelta(days=1))
    assert result.replaced == [day] and lake.versions() == [0, 1]
    others = f"report_date <> '{day}'"
    assert spark_rows(lake.read().where(others)) == spark_rows(lake_rows(spark, sf0001).where(others))
    loaded = spark_rows(ingest.conform_reports(spark, landed, day, day).rows)
    assert spark_rows(lake.read().where(f"report_date = '{day}'")) == loaded and len(loaded) == result.rows_loaded


def test_archived_rows_leave_recent_outputs_as_they_are(spark, odd):
    rows = lake_rows(spark, odd)
    # Repeated rows, so that last rows before the cutoff have copies.
    rows = saved(rows.unionAll(rows.where("Confirmed % 2 = 0")))
    lake = VersionedLake(spark, new_workspace(spark, "test-archive"))
    lake.replace(rows)
    for as_of in (dt.date(2022, 9, 1), dt.date(2023, 2, 28)):
        archive.archive_old_reports(lake, as_of)
        daily, old = saved(lake.read()), saved(lake.read(kind=ARCHIVED))
        assert spark_rows(daily.unionAll(old)) == spark_rows(rows)
        assert spark_rows(marts.cases_last_3m(marts.fulldataset(daily), as_of)) == spark_rows(
            marts.cases_last_3m(marts.fulldataset(rows), as_of)
        )
    series = marts.enrich(rows).where("Last_Update < '2022-09-01'").select("Coordinates").distinct().count()
    assert daily.where("Last_Update < '2022-09-01'").count() == series and old.count() > 0
