"""Property checks of the increment operator against a direct computation."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cumulake.operators.series import cumulative_to_increment, day_bucket, in_buckets, series_neighbours
from cumulake.plans import marts
from oracle import spark_rows

BASE = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)

row = st.tuples(
    st.sampled_from(["", "1.0,2.0", "3.5"]),
    st.integers(min_value=0, max_value=400),
    st.one_of(st.none(), st.integers(min_value=0, max_value=50)),
    st.sampled_from(["A", "B"]),
)


def expected(rows):
    out = []
    series = {}
    for key, minutes, confirmed, country in rows:
        series.setdefault(key, []).append((BASE + dt.timedelta(hours=minutes * 3), confirmed, country))
    for key, items in series.items():
        items.sort(key=lambda r: (r[0], (r[1] is not None, r[1] or 0), r[2]))
        prev = 0
        for ts, confirmed, country in items:
            diff = None if confirmed is None or prev is None else confirmed - prev
            out.append((key, ts.replace(tzinfo=None), confirmed, country, diff))
            prev = confirmed
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.sampled_from([1, 3, 50]), st.sampled_from([1, 2, 5]))
def test_bucketed_increments_equal_one_ordered_pass(spark, rows, hours_per_bucket, range_rows):
    df = spark.createDataFrame(
        [(k, BASE + dt.timedelta(hours=m * 3), c, cc) for k, m, c, cc in rows],
        "Coordinates string, Last_Update timestamp, Confirmed int, Country_Region string",
    )
    bucket = F.expr(f"unix_micros(Last_Update) div {hours_per_bucket * 3_600_000_000}")
    got = cumulative_to_increment(
        df, keys=("Coordinates",), order_by=("Last_Update", "Confirmed", "Country_Region"), bucket=bucket
    )
    assert spark_rows(got.select("Coordinates", "Last_Update", "Confirmed", "Country_Region", "Diff")) == sorted(
        expected(rows), key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
    )
    default = cumulative_to_increment(
        df, keys=("Coordinates",), order_by=("Last_Update", "Confirmed", "Country_Region"), range_rows=range_rows
    )
    assert spark_rows(default) == spark_rows(got.select(*default.columns))


def test_a_crowded_timestamp_is_cut_into_ranges(spark):
    """Rows of one series and one moment, some without a count, spread over ranges of the whole order."""
    counts = [None, None, *range(0, 900, 3), 7, 7]
    rows = [("", BASE, c, "AB"[i % 2]) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "Coordinates string, Last_Update timestamp, Confirmed int, Country_Region string")
    order = ("Last_Update", "Confirmed", "Country_Region")
    data, names = in_buckets(df, ["Coordinates"], order, None, range_rows=20)
    sizes = [r["count"] for r in data.groupBy(*names).count().collect()]
    assert len(sizes) > 5 and max(sizes) < 150 and sum(sizes) == len(rows)
    got = cumulative_to_increment(df, order_by=order, range_rows=20)
    assert spark_rows(got) == sorted(
        expected([("", 0, c, cc) for _, _, c, cc in rows]), key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
    )
    whole, cut = (series_neighbours(df, F.col("Confirmed"), order_by=order, range_rows=n) for n in (1 << 40, 20))
    assert spark_rows(whole) == spark_rows(cut)


def test_grouped_totals_equal_recent_rows_grouped(spark, sf001):
    full = marts.fulldataset_query(spark, sf001)
    recent = marts.cases_last_3m(full).groupBy("Coordinates", "Province_State").agg(
        F.sum(F.col("Cases").cast("bigint")).alias("monthly_cases")
    )
    assert spark_rows(recent) == spark_rows(marts.monthly_cases_grouped(full))


def test_day_bucket_is_the_utc_day(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2021, 1, 2, 0, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert [r[0] for r in df.select(day_bucket("t")).collect()] == [-1, 18629]
