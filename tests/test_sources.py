"""Reading day files by name: layouts, codecs, header checks and date ranges."""

import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from cumulake.operators import conform
from cumulake.sources import reports
from cumulake.sinks import files as sinks
from cumulake.operators.series import row_count

# Invented report rows for the tests.
V1_HEADER = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
V5_HEADER = "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio"


def write(folder, name, text, gz=False):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    if gz:
        with gzip.open(path, "wt", encoding="utf-8") as fh:
            fh.write(text)
    else:
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="cumulake-reports-")


def test_layout_selects_by_name_and_pads(spark, folder):
    write(folder, "01-22-2020.csv", V1_HEADER + '\n"North, Upper",Arden,1/22/2020 17:00,5,1,0\n')
    df = conform.conform_v1(reports.read_report(spark, os.path.join(folder, "01-22-2020.csv")))
    assert df.columns == conform.CANONICAL_COLUMNS
    r = df.first()
    assert (r.Province_State, r.Country_Region, r.Confirmed, r.Lat, r.Incident_Rate) == ("North, Upper", "Arden", "5", None, None)
    typed = conform.apply_schema(df).first()
    assert typed.Confirmed == 5 and typed.Last_Update is None


def test_missing_required_column_fails(spark, folder):
    write(folder, "01-22-2020.csv", "Province/State,Country/Region,Last Update,Confirmed\nA,B,2020-01-22,1\n")
    with pytest.raises(AnalysisException):
        conform.conform_v1(reports.read_report(spark, folder)).collect()


def test_gzip_plain_and_byte_order_mark_read_alike(spark, folder):
    body = "\n,Arden,2021-01-01 10:00:00,10.5,20.25,7,1,,,x,1.5,NaN\n"
    header = "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio"
    write(os.path.join(folder, "a"), "01-01-2021.csv", header + body.replace("\n,Arden", "\n,,,Arden", 1))
    write(os.path.join(folder, "b"), "01-01-2021.csv.gz", "﻿" + header + body.replace("\n,Arden", "\n,,,Arden", 1), gz=True)
    plain = conform.conform_v5(reports.read_report(spark, os.path.join(folder, "a"))).collect()
    packed = reports.read_report(spark, os.path.join(folder, "b"))
    assert packed.columns[0] == "FIPS"
    assert conform.conform_v5(packed).collect() == plain


def test_reordered_headers_in_one_folder_fail(spark, folder):
    write(folder, "01-01-2021.csv", "A,B\n1,2\n")
    write(folder, "01-02-2021.csv", "B,A\n3,4\n")
    with pytest.raises(Exception):
        reports.read_report_folder(spark, folder).collect()


def test_report_range_uses_the_file_name_date(spark, folder):
    for day in ("01-01-2021", "01-02-2021", "01-03-2021"):
        write(folder, f"{day}.csv", V5_HEADER + "\n,,P,C,2021-01-01,1.0,2.0,3,0,,,k,1.0,1.0\n")
    got = reports.read_report_range(spark, folder, "2021-01-02", "2021-01-03")
    assert sorted(r.report_date for r in got.select("report_date").collect()) == [dt.date(2021, 1, 2), dt.date(2021, 1, 3)]


def test_typed_csv_round_trip_and_row_count(spark, folder):
    rows = [("P", "C", None, "12", "1", "1.5", "2.5", "bad", "NaN")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in conform.CANONICAL_COLUMNS))
    sinks.append_csv(df, os.path.join(folder, "conformed"))
    back = reports.read_typed_csv(spark, os.path.join(folder, "conformed"))
    r = back.first()
    assert (r.Confirmed, r.Lat, r.Incident_Rate) == (12, 1.5, None)
    assert row_count(back).first().row_count == 1


def test_union_keeps_duplicates(spark):
    a = spark.range(3).select(F.col("id").alias("x"))
    assert conform.union_reports(a, a, a).count() == 9
