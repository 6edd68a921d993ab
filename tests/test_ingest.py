import datetime as dt
import gzip
import os
from collections import Counter

import pandas as pd
import pytest

from cumulake.plans import ingest
from cumulake.sources.tables import lake_rows
from oracle import assert_same, rows_of, spark_rows
import brute

START, END = dt.date(2020, 1, 22), dt.date(2023, 3, 9)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_conform_matches_plain_python_reading(spark, name):
    from conftest import data_path

    root = data_path(name)
    got = spark_rows(ingest.conform_reports_query(spark, root))
    want = rows_of(brute.conform(root, START, END))
    assert len(got) == len(want)
    assert got == want


def test_conform_file_round_trip_equals_direct_parse(spark, sf001):
    landed = ingest.LandedTables.read(spark, sf001)
    via_files = ingest.conform_reports(spark, landed, dt.date(2020, 5, 1), dt.date(2020, 6, 30)).rows
    direct = ingest.counted_lines(landed, dt.date(2020, 5, 1), dt.date(2020, 6, 30)).select(*via_files.columns)
    assert spark_rows(via_files) == spark_rows(direct)


def test_conform_lists_files_missing_columns(spark, sf001):
    result = ingest.conform_reports(spark, ingest.LandedTables.read(spark, sf001))
    rejected = result.rejected.collect()
    assert rejected and all(r.missing for r in rejected)
    ids = {r.file_id for r in rejected}
    assert not ids & {r.file_id for r in result.resolved.where("status = 'ok'").collect()}


def test_quarantine_matches_plain_python(spark, odd):
    got = spark_rows(ingest.quarantine_bad_fields_query(spark, odd))
    want = rows_of(brute.quarantine(odd, START, END))
    assert got == want


def test_typing_quality_matches_plain_python(spark, sf001):
    bad, lines = Counter(r[0] for r in brute.quarantine(sf001, START, END)), Counter(r[0] for r in brute.counted(sf001, START, END))
    rows = ingest.typing_quality_by_file_query(spark, sf001).collect()
    assert {r.file_id: (r.line_count, r.bad_fields) for r in rows} == {r.file_id: (lines[r.file_id], bad[r.file_id]) for r in rows}
    complete = ingest.counted_files(ingest.LandedTables.read(spark, sf001))
    assert len(rows) == complete.count() and any(r.line_count == 0 for r in rows)


@pytest.fixture
def awkward_landing(spark, sf0001):
    """Made-up landings: blank lines, lines like the header, a feed with a space and a plus, second 60, plain and gzip text.

    One file is dated before the first layout.
    """
    header = "Province_State,Country_Region,Last_Update,Confirmed,Deaths,Lat,Long_,Incident_Rate,Case_Fatality_Ratio"
    at = dt.datetime(2021, 1, 3)
    files = [(1, "feed b+c", "01-02-2021.csv", at, header), (2, "feed b+c", "01-02-2021.csv.gz", at, "\ufeff" + header)]
    files.append((3, "feed b+c", "01-02-2019.csv", at, header))
    lines = [(1, 1, "P,C,2021-01-01 12:30:60,1,,,,,"), (1, 2, ""), (1, 3, "P,C,2021-01-01 12:30:59,2,,,,,"), (2, 1, "Q,C,,3,,,,,")]
    lines += [(2, 2, header), (2, 3, header), (3, 1, "R,C,,4,,,,,")]
    return ingest.LandedTables(
        spark.createDataFrame(files, "file_id long, feed string, file_name string, landed_at timestamp, header string"),
        spark.createDataFrame(lines, "file_id long, line_no int, line string"),
        ingest.LandedTables.read(spark, sf0001).layouts,
    )


def test_awkward_landings_load_every_line(spark, awkward_landing):
    loads = [ingest.conform_reports(spark, awkward_landing, dt.date(2019, 1, 1))]
    loads.append(ingest.ReportFolder(loads[0].landing_root, awkward_landing.layouts).conform(dt.date(2019, 1, 1), dt.date(2021, 2, 1)))
    for load in loads:
        rows = load.rows.collect()
        seen = sorted((r.Confirmed or 0, (r.Last_Update and r.Last_Update.second) or 0, r.Province_State or "") for r in rows)
        like_header = (0, 0, "Province_State")
        assert seen == [(0, 0, ""), like_header, like_header, (1, 0, "P"), (2, 59, "P"), (3, 0, "Q")]
        assert [r.file_name for r in load.rejected.collect()] == ["01-02-2019.csv"]


def test_report_files_of_a_folder_are_opened_once(spark, awkward_landing, tmp_path):
    ingest.land_reports(awkward_landing.files, awkward_landing.lines, str(tmp_path)).collect()
    reports = ingest.ReportFolder(str(tmp_path), awkward_landing.layouts).read(dt.date(2021, 1, 1), dt.date(2021, 2, 1))
    assert reports.dated_files(dt.date(2021, 1, 1), dt.date(2021, 2, 1)).count() == 2
    # Headers and rows come from the lines as first read, so no plan reads the files again.
    for df in (reports.files, reports.lines, reports.conform(dt.date(2021, 1, 1), dt.date(2021, 2, 1)).rows):
        assert "FileScan text" not in df._jdf.queryExecution().executedPlan().toString()


def test_each_landing_has_its_own_archive(spark, awkward_landing, tmp_path):
    out = ingest.archive_raw_reports(spark, awkward_landing.files, awkward_landing.lines, str(tmp_path)).collect()
    assert {r.file_id: r.line_count for r in out} == {1: 3, 2: 3, 3: 1} and len({r.path for r in out}) == 3


@pytest.mark.parametrize(
    "query,sql",
    [
        (ingest.missing_report_dates_query, ingest.MISSING_REPORT_DATES_SQL),
        (ingest.reporting_lag_by_feed_query, ingest.REPORTING_LAG_BY_FEED_SQL),
        (ingest.reconcile_relanded_files_query, ingest.RECONCILE_RELANDED_FILES_SQL),
        (ingest.validate_report_headers_query, ingest.VALIDATE_REPORT_HEADERS_SQL),
    ],
)
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, name, query, sql):
    from conftest import data_path

    root = data_path(name)
    assert_same(query(spark, root), root, sql)


def test_archive_round_trips_byte_for_byte(spark, sf0001):
    out = ingest.archive_raw_reports_query(spark, sf0001).collect()
    files = pd.read_parquet(os.path.join(sf0001, "report_files.parquet")).set_index("file_id")
    lines = pd.read_parquet(os.path.join(sf0001, "report_lines.parquet")).drop_duplicates(["file_id", "line_no"])
    assert len(out) == len(files)
    assert len({r.path for r in out}) == len(out)
    for r in out[:200]:
        body = lines[lines.file_id == r.file_id].sort_values("line_no").line.tolist()
        expected = "\n".join([files.loc[r.file_id, "header"], *body]) + "\n"
        with gzip.open(r.path, "rb") as fh:
            assert fh.read() == expected.encode("utf-8")
        assert r.line_count == len(body)


def test_compare_lake_with_landed_matches_plain_python(spark, odd):
    lake, files = spark_rows(lake_rows(spark, odd)), pd.read_parquet(os.path.join(odd, "report_files.parquet"))
    days = {r[-1] for r in lake} & set(files.file_name.map(brute.report_date))
    landed = rows_of(brute.conform(odd, dt.date(1, 1, 1), dt.date(9999, 1, 1)))
    a, b = (Counter(str(r) for r in side if r[-1] in days) for side in (lake, landed))
    out = ingest.compare_lake_with_landed_query(spark, odd).collect()
    assert {r.report_date for r in out} == days
    got = [sum(r[k] for r in out) for k in ("lake_count", "landed_count", "only_in_lake", "only_in_landed")]
    assert got == [a.total(), b.total(), (a - b).total(), (b - a).total()]
