"""Checks of physical plans: the shapes the jobs rely on at scale."""

import re

from cumulake.plans import ingest, marts


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_increments_use_one_data_exchange_and_no_python(spark, sf001):
    plan = final_plan(marts.fulldataset_query(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("FileScan parquet") == 1
    data_exchanges = [
        line
        for line in plan.split("\n")
        if re.search(r"Exchange hashpartitioning\(Coordinates#\d+, __bucket#\d+L", line) and "ReusedExchange" not in line
    ]
    assert len(data_exchanges) == 1
    assert "ReusedExchange" in plan


def test_recent_filter_stays_above_the_window(spark, sf001):
    df = marts.cases_last_3m_query(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.split("\n")
    window_at = min(i for i, line in enumerate(lines) if "Window" in line)
    date_filter = [i for i, line in enumerate(lines) if "Filter" in line and "2022-09-01" in line]
    assert date_filter and all(i < window_at for i in date_filter)


def test_landed_lines_are_never_broadcast(spark, sf001):
    rows = ingest.conform_reports(spark, ingest.LandedTables.read(spark, sf001)).rows
    plan = final_plan(rows)
    lines = plan.split("\n")
    depth = [len(re.match(r"[\s:+\-|]*", line).group()) for line in lines]
    assert any("FileScan text" in line for line in lines)
    for at, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((k for k in range(at + 1, len(lines)) if depth[k] <= depth[at]), len(lines))
            assert not any("FileScan text" in below for below in lines[at:end])
