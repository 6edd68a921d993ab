import datetime as dt
import glob
import time

import pytest
from pyspark import InheritableThread
from pyspark.sql import functions as F

from cumulake.plans import ingest, jobs, marts
from cumulake.sinks.files import seed_lake
from cumulake.sinks.workspace import checkpoint_root, new_workspace, saved
from cumulake.sources.tables import lake_rows, read_lake
from oracle import spark_rows

AS_OF = dt.date(2023, 2, 28)


def fresh_lake(spark, root):
    lake = new_workspace(spark, "test-lake")
    seed_lake(spark, lake_rows(spark, root), lake)
    return lake


def test_backfill_replaces_loaded_dates_and_reruns_identically(spark, sf0001):
    landed = ingest.LandedTables.read(spark, sf0001)
    lake = fresh_lake(spark, sf0001)
    before = spark_rows(read_lake(spark, lake).where("report_date < '2021-01-01' OR report_date > '2021-12-31'"))
    first = jobs.backfill_year(spark, landed, lake, 2021, AS_OF)
    after_once = spark_rows(read_lake(spark, lake))
    jobs.backfill_year(spark, landed, lake, 2021, AS_OF)
    assert spark_rows(read_lake(spark, lake)) == after_once
    in_year = read_lake(spark, lake).where("report_date BETWEEN '2021-01-01' AND '2021-12-31'")
    loaded = ingest.conform_reports(spark, landed, dt.date(2021, 1, 1), dt.date(2021, 12, 31)).rows
    assert spark_rows(in_year) == spark_rows(loaded)
    assert first.rows_loaded == loaded.count()
    outside = read_lake(spark, lake).where("report_date < '2021-01-01' OR report_date > '2021-12-31'")
    assert spark_rows(outside) == before


def test_ingest_day_fails_or_skips_a_missing_day(spark, sf0001):
    landed = ingest.LandedTables.read(spark, sf0001)
    lake = fresh_lake(spark, sf0001)
    missing = ingest.missing_report_dates(landed.files).orderBy("report_date").first()
    as_of = missing.report_date + dt.timedelta(days=1)
    if landed.files.where(f"file_name LIKE '{missing.report_date:%m-%d-%Y}%'").count():
        pytest.skip("another feed has a file that day")
    with pytest.raises(jobs.MissingReportError, match=missing.report_date.isoformat()):
        jobs.ingest_day(spark, landed, lake, as_of)
    before = spark_rows(read_lake(spark, lake))
    result = jobs.ingest_day(spark, landed, lake, as_of, on_missing="skip")
    assert result.skipped == [missing.report_date]
    assert spark_rows(read_lake(spark, lake)) == before


def test_ingest_day_twice_never_doubles(spark, sf0001):
    landed = ingest.LandedTables.read(spark, sf0001)
    lake = fresh_lake(spark, sf0001)
    jobs.ingest_day(spark, landed, lake, AS_OF)
    once = spark_rows(read_lake(spark, lake))
    jobs.ingest_day(spark, landed, lake, AS_OF)
    assert spark_rows(read_lake(spark, lake)) == once


def test_backfill_survives_being_stopped(spark, sf0001):
    landed = ingest.LandedTables.read(spark, sf0001)
    uninterrupted = fresh_lake(spark, sf0001)
    jobs.backfill_year(spark, landed, uninterrupted, 2021, AS_OF)
    want = spark_rows(read_lake(spark, uninterrupted))

    lake = new_workspace(spark, "test-lake")
    sc = spark.sparkContext
    for delay in (0.5, 2.0, 4.0):

        def stopped_run():
            sc.setJobGroup("stopped-load", "a load that is stopped part-way", interruptOnCancel=True)
            try:
                seed_lake(spark, lake_rows(spark, sf0001), lake)
                jobs.resume_backfill(spark, landed, lake, 2021, AS_OF)
            except Exception:
                pass

        worker = InheritableThread(target=stopped_run)
        worker.start()
        time.sleep(delay)
        sc.cancelJobGroup("stopped-load")
        worker.join()
    seed_lake(spark, lake_rows(spark, sf0001), lake)
    jobs.resume_backfill(spark, landed, lake, 2021, AS_OF)
    assert spark_rows(read_lake(spark, lake)) == want


def test_rebuild_marts_replaces_outputs(spark, sf0001):
    out = new_workspace(spark, "test-marts")
    lake = lake_rows(spark, sf0001)
    first = {r.table_name: r.row_count for r in jobs.rebuild_marts(spark, lake, out).collect()}
    second = {r.table_name: r.row_count for r in jobs.rebuild_marts(spark, lake, out).collect()}
    assert first == second
    assert first["fulldataset"] == marts.fulldataset(lake).count()
    assert first["monthly_cases_grouped"] == marts.monthly_cases_grouped(marts.fulldataset(lake)).count()
    assert spark_rows(spark.read.parquet(f"{out}/monthly_cases_grouped")) == spark_rows(
        marts.monthly_cases_grouped(marts.fulldataset(lake))
    )


def test_single_file_output_has_no_marker(spark, sf0001):
    import os

    out = new_workspace(spark, "test-marts")
    jobs.rebuild_marts(spark, lake_rows(spark, sf0001), out, single_file=True)
    names = [n for n in os.listdir(f"{out}/cases_last_3m") if not n.startswith(".")]
    assert len([n for n in names if n.endswith(".parquet")]) == 1
    assert "_SUCCESS" not in names


def test_publish_tables_reruns(spark, sf0001):
    work = new_workspace(spark, "test-publish")
    jobs.rebuild_marts(spark, lake_rows(spark, sf0001), f"{work}/marts")
    first = {r.table_name: r.row_count for r in jobs.publish_tables(spark, f"{work}/marts", "test_db", f"{work}/wh").collect()}
    second = {r.table_name: r.row_count for r in jobs.publish_tables(spark, f"{work}/marts", "test_db", f"{work}/wh").collect()}
    assert first == second
    assert first["fulldataset_partitioned"] == first["external_fulldataset"]
    pruned = spark.table("test_db.fulldataset_partitioned").where("update_date = DATE'2022-06-01'")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "update_date" in plan


def test_export_round_trip(spark, sf001):
    exported = jobs.export_marts_csv_query(spark, sf001)
    grouped = marts.monthly_cases_grouped_query(spark, sf001)
    assert spark_rows(exported) == spark_rows(grouped)
    assert exported.where("Coordinates = ''").count() == grouped.where("Coordinates = ''").count() > 0


def test_load_from_a_folder_equals_load_from_the_tables(spark, sf0001):
    full = jobs.initial_load_from_folder_query(spark, sf0001)
    landed = ingest.LandedTables.read(spark, sf0001)
    rows = ingest.conform_reports(spark, landed, ingest.DEFAULT_START, AS_OF - dt.timedelta(days=1)).rows
    assert spark_rows(full) == spark_rows(marts.fulldataset(saved(rows)))


def test_catching_up_loads_only_missed_dates(spark, sf0001):
    landed, lake = ingest.LandedTables.read(spark, sf0001), new_workspace(spark, "test-lake")
    gap = "report_date BETWEEN '2021-03-01' AND '2021-03-20'"
    kept = lake_rows(spark, sf0001).where(f"NOT {gap}")
    seed_lake(spark, kept, lake)
    result = jobs.catch_up_lake(spark, landed, lake, AS_OF)
    assert dt.date(2021, 3, 5) in result.replaced
    loaded = ingest.conform_reports(spark, landed, dt.date(2021, 3, 1), dt.date(2021, 3, 20)).rows
    assert spark_rows(read_lake(spark, lake).where(gap)) == spark_rows(loaded)
    others = [r.report_date for r in kept.select("report_date").distinct().collect()]
    assert spark_rows(read_lake(spark, lake).where(F.col("report_date").isin(others))) == spark_rows(kept)


def test_a_date_whose_files_hold_no_rows_is_emptied(spark, sf0001):
    landed, lake = ingest.LandedTables.read(spark, sf0001), fresh_lake(spark, sf0001)
    no_lines = ingest.LandedTables(landed.files, landed.lines.where("false"), landed.layouts)
    result = jobs.ingest_day(spark, no_lines, lake, AS_OF)
    assert result.replaced == [AS_OF - dt.timedelta(days=1)] and result.rows_loaded == 0
    assert read_lake(spark, lake).where(F.col("report_date") == result.start).count() == 0


def test_audit_shows_what_later_landings_changed(spark, sf0001):
    audit = jobs.audit_published_totals_query(spark, sf0001)
    landed, as_of = ingest.LandedTables.read(spark, sf0001), dt.date(2023, 1, 4)
    now = ingest.conform_reports(spark, landed, ingest.DEFAULT_START, as_of - dt.timedelta(days=1)).rows
    want = marts.monthly_cases_grouped(marts.fulldataset(saved(now)), as_of)
    assert spark_rows(audit.where("cases_now > 0").drop("cases_then")) == spark_rows(want)
    assert audit.where("cases_then > 0").count() > 0


def test_audit_writes_each_landing_once(spark, sf0001, tmp_path):
    """Made-up reports: the first stays as it was, the second lands again with another count, the third without one."""
    header = "Province_State,Country_Region,Last_Update,Confirmed,Deaths,Lat,Long_,Incident_Rate,Case_Fatality_Ratio"
    early, late = dt.datetime(2023, 1, 3, 12), dt.datetime(2023, 1, 5, 12)
    files = [(1, "a", "01-01-2023.csv", early, header), (2, "a", "01-02-2023.csv", early, header)]
    files += [(3, "b", "01-02-2023.csv", early, header), (4, "a", "01-02-2023.csv", late, header)]
    files.append((5, "b", "01-02-2023.csv", late, header.replace("Confirmed,", "Cases,")))
    counts = {1: ("P", 1, 10), 2: ("P", 2, 15), 3: ("Q", 2, 7), 4: ("P", 2, 18), 5: ("Q", 2, 9)}
    lines = [(i, 1, f"{place},C,2023-01-0{day},{count},0,{ord(place)},1,,") for i, (place, day, count) in counts.items()]
    lines.append((3, 2, f"Q,C,2023-01-01,3,0,{ord('Q')},1,,"))
    schema = "file_id long, feed string, file_name string, landed_at timestamp, header string"
    spark.createDataFrame(files, schema).write.parquet(f"{tmp_path}/report_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{tmp_path}/report_lines.parquet")
    ingest.LandedTables.read(spark, sf0001).layouts.write.parquet(f"{tmp_path}/report_layouts.parquet")

    written = f"{checkpoint_root(spark).removeprefix('file:')}/cumulake/landing-*/*/*.csv"
    before = set(glob.glob(written))
    rows = jobs.audit_published_totals_query(spark, str(tmp_path)).collect()
    assert {r.Province_State: (r.cases_then, r.cases_now) for r in rows} == {"P": (15, 18), "Q": (7, 0)}
    assert len(set(glob.glob(written)) - before) == len(files)


def test_exported_labels_come_back_as_they_were(spark, tmp_path):
    rows = [("", "two\nlines", 1), ("1,2", "\\N", 2), ("3,4", 'a "b", c', 3), ("5,6", "", 4), ("7,8", "x\r\ny\\", 5)]
    grouped = spark.createDataFrame(rows, "Coordinates string, Province_State string, monthly_cases bigint")
    assert sorted(map(tuple, jobs.export_marts_csv(spark, grouped, f"{tmp_path}/out").collect())) == sorted(rows)
