"""Dashboard data and checks computed from the enriched history.

Every query here starts from :func:`cumulake.plans.marts.fulldataset` (or the
raw lake) and uses only built-in aggregates and windows.  Windows never run
over a raw series: they run over per-day tables (one row per place and day),
whose size is bounded by the calendar, or over per-location tables.  Latest
rows are picked with ``max_by`` aggregates, which combine map-side, so a hot
key never lands whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulake.functions.scalars import date_lit, utc_date, week_start
from cumulake.operators.series import (
    SERIES_ORDER,
    cumulative_to_increment,
    positive_increments,
    series_neighbours,
    trailing_days,
)
from cumulake.plans.marts import (
    CASES_LAST_3M_SQL,
    DEFAULT_AS_OF,
    FULLDATASET_SQL,
    MONTHLY_CASES_GROUPED_SQL,
    DEFAULT_DAYS,
    cases_last_3m,
    enrich,
    fulldataset,
    monthly_cases_grouped,
)
from cumulake.schema import LAKE_COLUMNS
from cumulake.sources.tables import lake_rows


def _full(spark: SparkSession, root: str) -> DataFrame:
    return fulldataset(lake_rows(spark, root))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    """The dated history without increments, for queries that do not need them."""
    return enrich(lake_rows(spark, root))


def _series_order_struct() -> Column:
    return F.struct(*[F.col(c) for c in SERIES_ORDER])


def _positive_daily(full: DataFrame, key: str) -> DataFrame:
    """Sum of positive increments per ``key`` and UTC date."""
    return (
        positive_increments(full)
        .groupBy(key, utc_date("Last_Update").alias("Date"))
        .agg(F.sum(F.col("Diff").cast("bigint")).alias("cases"))
    )


def spread_to_next_day(daily: DataFrame, key: str, date_col: str = "Date") -> DataFrame:
    """Each (key, day) row repeated for every date up to the key's next present day.

    Adds ``__origin``, the day the row came from.  One window over the
    per-key-day table (bounded by the calendar) and an explode replace a
    calendar join, so the source is computed once and no join is needed.
    """
    nxt = F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    bounded = daily.withColumn("__upto", F.coalesce(F.date_sub(nxt, 1), F.col(date_col)))
    bounded = bounded.withColumnRenamed(date_col, "__origin")
    spread = bounded.withColumn(date_col, F.explode(F.sequence("__origin", "__upto")))
    return spread.drop("__upto")


def _gap_filled_daily(full: DataFrame, key: str = "Province_State") -> DataFrame:
    """Positive daily cases per ``key`` for every date from its first to its last, gaps 0."""
    spread = spread_to_next_day(_positive_daily(full, key), key)
    cases = F.when(F.col("Date") == F.col("__origin"), F.col("cases")).otherwise(F.lit(0).cast("bigint"))
    return spread.select(key, "Date", cases.alias("cases"))


# Dashboard views.


def daily_cases_by_place(full: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Recent cases per place label and day over the last ``months`` months."""
    recent = cases_last_3m(full, as_of, DEFAULT_DAYS)
    recent = recent.where(F.col("Date") >= F.add_months(date_lit(as_of), -int(months)))
    return recent.groupBy("Province_State", "Date").agg(F.sum(F.col("Cases").cast("bigint")).alias("cases"))


def daily_cases(full: DataFrame, place: str, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Histogram data for one place label: its recent cases per day."""
    per_place = daily_cases_by_place(full, as_of, months).where(F.col("Province_State") == F.lit(place))
    return per_place.select("Date", "cases")


def case_heat_map(full: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent cases per map point parsed from the grouped totals' coordinate key."""
    grouped = monthly_cases_grouped(full, as_of, DEFAULT_DAYS)
    parts = F.split("Coordinates", ",", -1)
    lat = F.get(parts, 0).try_cast("double")
    lon = F.get(parts, 1).try_cast("double")

    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

    points = grouped.where(F.size(parts) == 2).select(lat.alias("lat"), lon.alias("lon"), "monthly_cases")
    points = points.where(finite(F.col("lat")) & finite(F.col("lon")))
    return points.groupBy("lat", "lon").agg(F.sum("monthly_cases").alias("cases"))


def current_status(full: DataFrame, place: str | None = None) -> DataFrame:
    """The last row, in series order, of every coordinate key and place label (or of one place)."""
    if place is not None:
        full = full.where(F.col("Province_State") == F.lit(place))
    payload = F.struct("Country_Region", "Last_Update", "Confirmed", "Incident_Rate", "Diff")
    # Among copies tied for last, the later one carries the zero increment.
    order = F.struct(*[F.col(c) for c in SERIES_ORDER], (F.col("Diff") == 0).alias("repeat"))
    latest = full.groupBy("Coordinates", "Province_State").agg(F.max_by(payload, order).alias("r"))
    return latest.select(
        "Coordinates",
        "Province_State",
        F.col("r.Country_Region").alias("Country_Region"),
        F.col("r.Last_Update").alias("Last_Update"),
        F.col("r.Confirmed").alias("Confirmed"),
        F.col("r.Incident_Rate").alias("Incident_Rate"),
        F.col("r.Diff").alias("Diff"),
    )


def current_incidence(full: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """New cases per 100,000 people over the ``days`` days before ``as_of``, per coordinate key.

    The population follows from the last row that has both a count and an
    incidence rate; locations without such a row are left out.
    """
    day, rate, order = utc_date("Last_Update"), F.col("Incident_Rate"), _series_order_struct()
    rated = (F.col("Confirmed") > 0) & (rate > 0) & (rate < float("inf"))
    recent = (F.col("Diff") > 0) & (day >= F.date_sub(date_lit(as_of), int(days))) & (day < date_lit(as_of))
    per_key = full.where(F.col("Coordinates") != "").groupBy("Coordinates").agg(
        F.max_by(F.struct("Province_State", "Country_Region"), order).alias("place"),
        F.max_by(F.col("Confirmed") * 100000.0 / rate, F.when(rated, order)).alias("population"),
        F.coalesce(F.sum(F.when(recent, F.col("Diff").cast("bigint"))), F.lit(0)).cast("bigint").alias("cases"),
    )
    return per_key.where("population is not null").select(
        "Coordinates", "place.*", "population", "cases", (F.col("cases") * 100000.0 / F.col("population")).alias("incidence")
    )


def incidence_ranking(full: DataFrame) -> DataFrame:
    """Locations of each country ranked by their latest incidence rate (ties share a rank)."""
    status = current_status(full).where(F.col("Incident_Rate").isNotNull() & ~F.isnan("Incident_Rate"))
    w = Window.partitionBy("Country_Region").orderBy(F.col("Incident_Rate").desc())
    return status.select(
        "Country_Region",
        "Province_State",
        "Coordinates",
        "Incident_Rate",
        F.rank().over(w).cast("int").alias("rank"),
    )


def top_places_recent(full: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` place labels with the most recent cases; ties by label in binary order."""
    totals = cases_last_3m(full, as_of, DEFAULT_DAYS).groupBy("Province_State").agg(
        F.sum(F.col("Cases").cast("bigint")).alias("cases")
    )
    # A distributed top-k: every partition keeps k rows before the final merge.
    top = totals.orderBy(F.col("cases").desc(), F.col("Province_State").asc()).limit(int(k))
    w = Window.orderBy(F.col("cases").desc(), F.col("Province_State").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Province_State", "cases")


def case_rollup(full: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Recent positive cases by place, by country and overall, as one grouping-sets result."""
    recent = positive_increments(trailing_days(full, as_of, days))
    rolled = recent.rollup("Country_Region", "Province_State").agg(
        F.sum(F.col("Diff").cast("bigint")).alias("cases"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "place").when(F.col("gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "Country_Region", "Province_State", "cases")


def stale_locations(full: DataFrame, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Coordinate key and label pairs whose latest update is older than ``days`` days."""
    last = full.groupBy("Coordinates", "Province_State").agg(F.max("Last_Update").alias("last_update"))
    day = utc_date("last_update")
    return last.where(day < F.date_sub(date_lit(as_of), int(days))).select(
        "Coordinates", "Province_State", "last_update", F.datediff(date_lit(as_of), day).alias("days_silent")
    )


# Increments by day, week and month.


def daily_new_cases(full: DataFrame) -> DataFrame:
    """Net new cases per coordinate key, label and day, revisions included."""
    return full.groupBy("Coordinates", "Province_State", utc_date("Last_Update").alias("Date")).agg(
        F.sum(F.col("Diff").cast("bigint")).alias("new_cases"),
        F.count(F.when(F.col("Diff").isNull(), 1)).alias("null_diffs"),
        F.count(F.lit(1)).alias("rows"),
    )


def country_daily_cases(full: DataFrame) -> DataFrame:
    """Per country and day: the positive increments' total and the net total."""
    return full.groupBy("Country_Region", utc_date("Last_Update").alias("Date")).agg(
        F.coalesce(F.sum(F.when(F.col("Diff") > 0, F.col("Diff").cast("bigint"))), F.lit(0).cast("bigint")).alias(
            "positive_cases"
        ),
        F.sum(F.col("Diff").cast("bigint")).alias("net_cases"),
    )


def rolling_7day_cases(full: DataFrame) -> DataFrame:
    """Gap-free daily positive cases per label with the trailing seven-day average."""
    daily = _gap_filled_daily(full, "Province_State")
    w = Window.partitionBy("Province_State").orderBy(F.unix_date("Date")).rangeBetween(-6, 0)
    return daily.select("Province_State", "Date", "cases", (F.sum("cases").over(w) / 7.0).alias("avg_7d"))


def weekly_cases_by_country(full: DataFrame) -> DataFrame:
    """Positive new cases per country and Monday-starting week."""
    return (
        positive_increments(full)
        .groupBy("Country_Region", week_start(utc_date("Last_Update")).alias("week_start"))
        .agg(F.sum(F.col("Diff").cast("bigint")).alias("cases"))
    )


def week_over_week_change(full: DataFrame) -> DataFrame:
    """Each country's weekly cases against the week before, with the relative change."""
    weekly = weekly_cases_by_country(full)
    prev = weekly.select(
        "Country_Region", F.date_add("week_start", 7).alias("week_start"), F.col("cases").alias("prev_cases")
    )
    joined = weekly.join(prev, ["Country_Region", "week_start"], "left")
    prev_cases = F.coalesce("prev_cases", F.lit(0).cast("bigint"))
    return joined.select(
        "Country_Region",
        "week_start",
        "cases",
        prev_cases.alias("prev_cases"),
        F.when(prev_cases != 0, (F.col("cases") - prev_cases) / prev_cases).alias("change"),
    )


def calendar_month_cases(full: DataFrame) -> DataFrame:
    """Positive new cases per coordinate key, label and calendar month."""
    return (
        positive_increments(full)
        .groupBy("Coordinates", "Province_State", F.trunc(utc_date("Last_Update"), "month").alias("month"))
        .agg(F.sum(F.col("Diff").cast("bigint")).alias("cases"))
    )


def month_pivot_by_country(full: DataFrame, year: int = 2022) -> DataFrame:
    """One row per country with the positive new cases of each month of ``year``."""
    day = utc_date("Last_Update")
    rows = positive_increments(full).where(F.year(day) == int(year)).select(
        "Country_Region", F.month(day).alias("m"), F.col("Diff").cast("bigint").alias("Diff")
    )
    # The pivot values are given, so no extra pass is needed to find them.
    pivoted = rows.groupBy("Country_Region").pivot("m", list(range(1, 13))).agg(F.sum("Diff"))
    months = [F.coalesce(F.col(str(m)), F.lit(0).cast("bigint")).alias(f"m{m:02d}") for m in range(1, 13)]
    out = pivoted.select("Country_Region", *months)
    return out.withColumn("total", sum((F.col(f"m{m:02d}") for m in range(1, 13)), F.lit(0).cast("bigint")))


def peak_day_by_place(full: DataFrame) -> DataFrame:
    """Per label, the day with the most positive new cases (earliest on ties) and the total."""
    daily = _positive_daily(full, "Province_State")
    rank_key = F.struct(F.col("cases"), (-F.unix_date("Date")).alias("neg_day"))
    return daily.groupBy("Province_State").agg(
        F.max_by("Date", rank_key).alias("peak_date"),
        F.max("cases").alias("peak_cases"),
        F.sum("cases").alias("total_cases"),
    )


# Revisions, restarts and consistency.


def downward_revisions(full: DataFrame) -> DataFrame:
    """Every history row whose cumulative count fell against its series' previous row."""
    return full.where(F.col("Diff") < 0).select(
        "Coordinates",
        "Province_State",
        "Country_Region",
        "Last_Update",
        "Confirmed",
        (F.col("Confirmed") - F.col("Diff")).alias("previous_confirmed"),
        "Diff",
    )


def deaths_increments(lake: DataFrame) -> DataFrame:
    """Per-row increments of cumulative deaths, over the same series and order as cases."""
    inc = cumulative_to_increment(enrich(lake), values=("Deaths",), outputs=("death_diff",))
    return inc.select("Coordinates", "Province_State", "Last_Update", "Deaths", "death_diff")


def increments_consistency(full: DataFrame) -> DataFrame:
    """Per series: do the increments add up to the last cumulative count?"""
    per_series = full.groupBy("Coordinates").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by(F.struct("Confirmed"), _series_order_struct()).alias("last"),
        F.coalesce(F.sum(F.col("Diff").cast("bigint")), F.lit(0).cast("bigint")).alias("diff_sum"),
        F.bool_or(F.col("Confirmed").isNull()).alias("has_null"),
    )
    last = F.col("last.Confirmed")
    return per_series.select(
        "Coordinates",
        "rows",
        last.alias("last_confirmed"),
        "diff_sum",
        "has_null",
        F.when(~F.col("has_null"), F.col("diff_sum") == last.cast("bigint")).alias("consistent"),
    )


def series_restarts(full: DataFrame) -> DataFrame:
    """Places seen under two or more coordinate keys, one row per place and key."""
    per_key = full.groupBy("Province_State", "Country_Region", "Coordinates").agg(
        F.min("Last_Update").alias("first_seen"),
        F.max("Last_Update").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    # One row per place and key, so this window is bounded by a place's keys.
    keys_per_place = F.count(F.lit(1)).over(Window.partitionBy("Province_State", "Country_Region"))
    return per_key.withColumn("n", keys_per_place).where("n >= 2").drop("n")


# Lake-level checks.


def lake_year_counts(lake: DataFrame) -> DataFrame:
    """Rows per year of report date, repeats and nulls included."""
    return lake.groupBy(F.year("report_date").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_lake_rows(lake: DataFrame) -> DataFrame:
    """Rows stored more than once (null equals null, NaN equals NaN), with their copies."""
    groups = lake.groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


def country_snapshot_totals(lake: DataFrame) -> DataFrame:
    """Per report date and country: distinct rows and the totals of their counts."""
    distinct = lake.select(*LAKE_COLUMNS).distinct()
    zero = F.lit(0).cast("bigint")
    return distinct.groupBy("report_date", "Country_Region").agg(
        F.count(F.lit(1)).alias("locations"),
        F.coalesce(F.sum(F.col("Confirmed").cast("bigint")), zero).alias("total_confirmed"),
        F.coalesce(F.sum(F.col("Deaths").cast("bigint")), zero).alias("total_deaths"),
    )


def country_case_fatality(lake: DataFrame) -> DataFrame:
    """Each country's case fatality ratio from the distinct rows of its latest report date."""
    latest = lake.groupBy("Country_Region").agg(F.max("report_date").alias("report_date"))
    rows = lake.join(latest, ["Country_Region", "report_date"], "left_semi").select(*LAKE_COLUMNS).distinct()
    zero = F.lit(0).cast("bigint")
    totals = rows.groupBy("Country_Region", "report_date").agg(
        F.coalesce(F.sum(F.col("Confirmed").cast("bigint")), zero).alias("confirmed"),
        F.coalesce(F.sum(F.col("Deaths").cast("bigint")), zero).alias("deaths"),
    )
    return totals.withColumn(
        "cfr", F.when(F.col("confirmed") != 0, 100.0 * F.col("deaths") / F.col("confirmed"))
    )


def late_rows(lake: DataFrame, days: int = 7) -> DataFrame:
    """Rows whose last update is more than ``days`` days older than their report date."""
    day = utc_date("Last_Update")
    late = lake.where(F.col("Last_Update").isNotNull() & (day < F.date_sub("report_date", int(days))))
    return late.select(
        "Province_State",
        "Country_Region",
        "Last_Update",
        "report_date",
        F.datediff("report_date", day).alias("lag_days"),
    )


def first_case_date_by_country(lake: DataFrame) -> DataFrame:
    """When each country first reported a case, by update date and by report date."""
    return (
        lake.where(F.col("Confirmed") > 0)
        .groupBy("Country_Region")
        .agg(
            F.min(utc_date("Last_Update")).alias("first_update_date"),
            F.min("report_date").alias("first_report_date"),
        )
    )


# Filled and interpolated series.


def daily_series_filled(full: DataFrame) -> DataFrame:
    """A gap-free daily closing count per coordinate series, carried over empty days."""
    closing = full.groupBy("Coordinates", utc_date("Last_Update").alias("Date")).agg(
        F.max_by(F.struct("Confirmed"), _series_order_struct()).alias("close")
    )
    # Each day's closing count covers the dates up to the series' next day with rows.
    spread = spread_to_next_day(closing, "Coordinates")
    return spread.select(
        "Coordinates",
        "Date",
        F.col("close.Confirmed").alias("Confirmed"),
        (F.col("Date") != F.col("__origin")).alias("filled"),
    )


def interpolate_missing_counts(full: DataFrame) -> DataFrame:
    """Each missing cumulative count estimated linearly in time from its series' neighbours."""
    known = F.when(F.col("Confirmed").isNotNull(), F.struct(F.col("Confirmed").alias("c"), F.col("Last_Update").alias("t")))
    near = series_neighbours(full, known, "b", "a")
    rows = near.where(F.col("Confirmed").isNull())
    before, after = F.col("b.c"), F.col("a.c")
    # Exact integer arithmetic: estimated = floor(linear value + 1/2).
    t = F.unix_micros("Last_Update").cast("decimal(38,0)")
    t0 = F.unix_micros("b.t").cast("decimal(38,0)")
    t1 = F.unix_micros("a.t").cast("decimal(38,0)")
    num = F.lit(2).cast("decimal(38,0)") * (after - before).cast("decimal(38,0)") * (t - t0) + (t1 - t0)
    den = F.lit(2).cast("decimal(38,0)") * (t1 - t0)
    linear = before.cast("bigint") + _floor_div(num, den)
    total = before.cast("bigint") + after.cast("bigint") + F.lit(1)
    mean = _floor_div(total, F.lit(2).cast("bigint"))
    estimated = F.when(t1 == t0, mean).otherwise(linear)
    return rows.select(
        "Coordinates",
        "Last_Update",
        before.alias("before"),
        after.alias("after"),
        F.when(before.isNotNull() & after.isNotNull(), estimated.cast("bigint")).alias("estimated"),
    )


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for positive ``b``, exactly: ``a - pmod(a, b)`` is a multiple of ``b``."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def doubling_time(full: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days for each series' count to double at its growth over the last week."""
    d1 = F.date_sub(date_lit(as_of), 1)
    d0 = F.date_sub(date_lit(as_of), 8)
    day = utc_date("Last_Update")
    # The closing count of a date is that of the last row up to it; a series ends on its last day.
    pair = full.groupBy("Coordinates").agg(
        F.max(day).alias("last"),
        F.max_by("Confirmed", F.when(day <= d0, _series_order_struct())).alias("c0"),
        F.max_by("Confirmed", F.when(day <= d1, _series_order_struct())).alias("c1"),
    )
    ok = (F.col("last") >= d1) & (F.col("c0") > 0) & (F.col("c1") > F.col("c0"))
    return pair.where(ok).select(
        "Coordinates",
        "c0",
        "c1",
        (7.0 * math.log(2.0) / F.log(F.col("c1") / F.col("c0"))).alias("doubling_days"),
    )


def growth_rate_fit(full: DataFrame, as_of=DEFAULT_AS_OF, window_days: int = 28) -> DataFrame:
    """Each country's exponential growth: the least-squares slope of ln(1 + cases) over time."""
    n = int(window_days)
    start = F.date_sub(date_lit(as_of), n)
    daily = _positive_daily(full, "Country_Region")
    daily = daily.where((F.col("Date") >= start) & (F.col("Date") < date_lit(as_of)))
    t = F.datediff("Date", start)
    y = F.log1p("cases")
    # Days without cases have y = ln(1) = 0, so sums over the present days suffice.
    sums = daily.groupBy("Country_Region").agg(
        F.sum(y).alias("sy"), F.sum(t * y).alias("sty"), F.max("cases").alias("peak")
    )
    t_mean = (n - 1) / 2.0
    sxx = n * (n * n - 1) / 12.0
    slope = (F.col("sty") - t_mean * F.col("sy")) / sxx
    return sums.where(F.col("peak") > 0).select(
        "Country_Region", slope.alias("growth"), (F.col("sy") / n - slope * t_mean).alias("intercept")
    )


def case_outliers(full: DataFrame, threshold: float = 5.0, lookback: int = 28) -> DataFrame:
    """Days whose cases are extreme against the label's preceding four weeks (median/MAD score)."""
    return outliers_of_daily(_gap_filled_daily(full, "Province_State"), threshold, lookback)


def outliers_of_daily(daily: DataFrame, threshold: float = 5.0, lookback: int = 28) -> DataFrame:
    """Robust outlier scores of a gap-free ``Province_State``, ``Date``, ``cases`` table."""
    w = Window.partitionBy("Province_State").orderBy("Date").rowsBetween(-int(lookback), -1)
    hist = daily.select("*", F.collect_list("cases").over(w).alias("hist"))
    hist = hist.where(F.size("hist") == int(lookback))
    mid = int(lookback) // 2

    def median_of(arr: Column) -> Column:
        s = F.sort_array(arr)
        if int(lookback) % 2:
            return F.get(s, mid).cast("double")
        return (F.get(s, mid - 1) + F.get(s, mid)) / 2.0

    with_m = hist.withColumn("median", median_of(F.col("hist")))
    # The median enters the deviation lambda as an argument array, evaluated
    # once per row; referenced inside the lambda it would be recomputed for
    # every element once the projections are collapsed.
    medians = F.array_repeat(F.col("median"), F.size("hist"))
    deviations = F.zip_with("hist", medians, lambda x, m: F.abs(x.cast("double") - m))
    with_mad = with_m.withColumn("mad", median_of(deviations))
    scored = with_mad.withColumn("z", (F.col("cases") - F.col("median")) / (1.4826 * F.col("mad")))
    return scored.where((F.col("mad") > 0) & (F.abs("z") > float(threshold))).select(
        "Province_State", "Date", "cases", "median", "mad", "z"
    )


def forecast_next_week_cases(full: DataFrame, as_of=DEFAULT_AS_OF, weeks: int = 4) -> DataFrame:
    """Each country's positive cases for the last week, predicted from the weeks before.

    The model is the median of the country's weekly totals over the ``weeks``
    full weeks before the cutoff (weeks without cases count 0), which ignores a
    single unusual week.  It is trained only on rows dated before
    ``as_of - 7``; ``actual`` is the reported total of the held-out week.
    """
    cutoff = F.date_sub(date_lit(as_of), 7)
    day = utc_date("Last_Update")
    positive = positive_increments(full).select(
        "Country_Region", day.alias("Date"), F.col("Diff").cast("bigint").alias("d")
    )
    countries = full.where(day < cutoff).select("Country_Region").distinct()
    back = F.floor(F.datediff(cutoff, "Date") / 7).cast("int")
    recent = positive.where((F.col("Date") < cutoff) & (back < int(weeks))).withColumn("week_back", back)
    weekly = recent.groupBy("Country_Region", "week_back").agg(F.sum("d").alias("w"))
    padded = countries.select(
        "Country_Region", F.explode(F.sequence(F.lit(0), F.lit(int(weeks) - 1))).alias("week_back")
    ).join(weekly, ["Country_Region", "week_back"], "left")
    model = padded.groupBy("Country_Region").agg(
        F.median(F.coalesce(F.col("w"), F.lit(0)).cast("double")).alias("predicted")
    )
    actual = (
        positive.where((F.col("Date") >= cutoff) & (F.col("Date") < date_lit(as_of)))
        .groupBy("Country_Region")
        .agg(F.sum("d").alias("actual"))
    )
    out = model.join(actual, "Country_Region", "left")
    return out.select(
        "Country_Region",
        F.greatest(F.col("predicted"), F.lit(0.0)).alias("predicted"),
        F.coalesce("actual", F.lit(0).cast("bigint")).alias("actual"),
    )


# Approximate aggregates.


def approx_distinct_places_by_date(lake: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct locations per report date (HyperLogLog++, relative error ``rsd``)."""
    place = F.struct("Province_State", "Country_Region", "Lat", "Long_")
    return lake.groupBy("report_date").agg(F.approx_count_distinct(place, rsd).cast("double").alias("approx_places"))


def approx_increment_quantiles(full: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of positive increments per country (rank error 1/accuracy)."""
    q = F.percentile_approx("Diff", [0.5, 0.9, 0.99], accuracy)
    per = positive_increments(full).groupBy("Country_Region").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select(
        "Country_Region",
        "n",
        F.get("q", 0).cast("int").alias("p50"),
        F.get("q", 1).cast("int").alias("p90"),
        F.get("q", 2).cast("int").alias("p99"),
    )


def approx_heavy_places(full: DataFrame, as_of=DEFAULT_AS_OF, min_share: float = 1.0) -> DataFrame:
    """Place labels holding at least ``min_share`` percent of recent cases.

    Totals combine map-side, so the label table is small; the shares are
    exact, which meets any error bound.
    """
    recent = cases_last_3m(full, as_of, DEFAULT_DAYS)
    per_label = recent.groupBy("Province_State").agg(F.sum(F.col("Cases").cast("bigint")).alias("cases"))
    # The sum runs over one row per label.
    share = 100.0 * F.col("cases") / F.sum("cases").over(Window.partitionBy())
    return per_label.select("Province_State", share.alias("share")).where(F.col("share") >= float(min_share))


# Queries over a tables folder.


def daily_cases_by_place_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    return daily_cases_by_place(_full(spark, root), as_of, months)


def daily_cases_query(spark: SparkSession, root: str, place: str = "Unassigned", as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """New cases per day of one place."""
    return daily_cases(fulldataset(lake_rows(spark, root)), place, as_of, months)


def case_heat_map_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return case_heat_map(_full(spark, root), as_of)


def current_status_query(spark: SparkSession, root: str) -> DataFrame:
    return current_status(_full(spark, root))


def current_incidence_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return current_incidence(_full(spark, root), as_of, days)


def incidence_ranking_query(spark: SparkSession, root: str) -> DataFrame:
    return incidence_ranking(_full(spark, root))


def top_places_recent_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return top_places_recent(_full(spark, root), as_of, k)


def case_rollup_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return case_rollup(_full(spark, root), as_of, days)


def stale_locations_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    return stale_locations(_enriched(spark, root), as_of, days)


def daily_new_cases_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_new_cases(_full(spark, root))


def country_daily_cases_query(spark: SparkSession, root: str) -> DataFrame:
    return country_daily_cases(_full(spark, root))


def rolling_7day_cases_query(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_cases(_full(spark, root))


def weekly_cases_by_country_query(spark: SparkSession, root: str) -> DataFrame:
    return weekly_cases_by_country(_full(spark, root))


def week_over_week_change_query(spark: SparkSession, root: str) -> DataFrame:
    return week_over_week_change(_full(spark, root))


def calendar_month_cases_query(spark: SparkSession, root: str) -> DataFrame:
    return calendar_month_cases(_full(spark, root))


def month_pivot_by_country_query(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    return month_pivot_by_country(_full(spark, root), year)


def peak_day_by_place_query(spark: SparkSession, root: str) -> DataFrame:
    return peak_day_by_place(_full(spark, root))


def downward_revisions_query(spark: SparkSession, root: str) -> DataFrame:
    return downward_revisions(_full(spark, root))


def deaths_increments_query(spark: SparkSession, root: str) -> DataFrame:
    return deaths_increments(lake_rows(spark, root))


def increments_consistency_query(spark: SparkSession, root: str) -> DataFrame:
    return increments_consistency(_full(spark, root))


def series_restarts_query(spark: SparkSession, root: str) -> DataFrame:
    return series_restarts(_enriched(spark, root))


def lake_year_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return lake_year_counts(lake_rows(spark, root))


def duplicate_lake_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_lake_rows(lake_rows(spark, root))


def country_snapshot_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return country_snapshot_totals(lake_rows(spark, root))


def country_case_fatality_query(spark: SparkSession, root: str) -> DataFrame:
    return country_case_fatality(lake_rows(spark, root))


def late_rows_query(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return late_rows(lake_rows(spark, root), days)


def first_case_date_by_country_query(spark: SparkSession, root: str) -> DataFrame:
    return first_case_date_by_country(lake_rows(spark, root))


def daily_series_filled_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_series_filled(_enriched(spark, root))


def interpolate_missing_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return interpolate_missing_counts(_enriched(spark, root))


def doubling_time_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return doubling_time(_enriched(spark, root), as_of)


def growth_rate_fit_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return growth_rate_fit(_full(spark, root), as_of)


def case_outliers_query(spark: SparkSession, root: str) -> DataFrame:
    return case_outliers(_full(spark, root))


def forecast_next_week_cases_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return forecast_next_week_cases(_full(spark, root), as_of)


def approx_distinct_places_by_date_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_places_by_date(lake_rows(spark, root))


def approx_increment_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_increment_quantiles(_full(spark, root))


def approx_heavy_places_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx_heavy_places(_full(spark, root), as_of)



# SQL stating what the queries above return (DuckDB dialect, over views named
# after the tables), with the default parameters: as_of 2023-02-28, 180 days
# (cutoff 2022-09-01), three months (2022-11-28), 14 silent days
# (2023-02-14), 7 days of lag and the year 2022.


_UTC_DATE = "CAST(timezone('UTC', Last_Update) AS DATE)"

_FULL_DESC_ORDER = (
    "Last_Update DESC NULLS LAST, Confirmed DESC NULLS LAST, Country_Region DESC NULLS LAST, "
    "Province_State DESC NULLS LAST, Deaths DESC NULLS LAST, Incident_Rate DESC NULLS LAST, "
    "Case_Fatality_Ratio DESC NULLS LAST"
)
_FULL_ASC_ORDER = (
    "Last_Update NULLS FIRST, Confirmed NULLS FIRST, Country_Region NULLS FIRST, "
    "Province_State NULLS FIRST, Deaths NULLS FIRST, Incident_Rate NULLS FIRST, Case_Fatality_Ratio NULLS FIRST"
)

DAILY_CASES_BY_PLACE_SQL = f"""
WITH recent AS ({CASES_LAST_3M_SQL})
SELECT Province_State, Date, CAST(SUM(Cases) AS BIGINT) AS cases
FROM recent WHERE Date >= DATE '2022-11-28' GROUP BY Province_State, Date
"""

CASE_HEAT_MAP_SQL = f"""
WITH grouped AS ({MONTHLY_CASES_GROUPED_SQL}),
points AS (
    SELECT TRY_CAST(split_part(Coordinates, ',', 1) AS DOUBLE) AS lat,
           TRY_CAST(split_part(Coordinates, ',', 2) AS DOUBLE) AS lon, monthly_cases
    FROM grouped WHERE len(string_split(Coordinates, ',')) = 2)
SELECT lat, lon, CAST(SUM(monthly_cases) AS BIGINT) AS cases
FROM points WHERE isfinite(lat) AND isfinite(lon) GROUP BY lat, lon
"""

CURRENT_STATUS_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Coordinates, Province_State
                                 ORDER BY {_FULL_DESC_ORDER}, (Diff = 0) DESC NULLS LAST) AS rn
    FROM full_history)
SELECT Coordinates, Province_State, Country_Region, Last_Update, Confirmed, Incident_Rate, Diff
FROM ranked WHERE rn = 1
"""

INCIDENCE_RANKING_SQL = f"""
WITH status AS ({CURRENT_STATUS_SQL})
SELECT Country_Region, Province_State, Coordinates, Incident_Rate,
       CAST(rank() OVER (PARTITION BY Country_Region ORDER BY Incident_Rate DESC) AS INTEGER) AS rank
FROM status WHERE Incident_Rate IS NOT NULL AND NOT isnan(Incident_Rate)
"""

TOP_PLACES_RECENT_SQL = f"""
WITH recent AS ({CASES_LAST_3M_SQL}),
totals AS (SELECT Province_State, CAST(SUM(Cases) AS BIGINT) AS cases FROM recent GROUP BY Province_State),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY cases DESC, Province_State ASC) AS INTEGER) AS rank,
                  Province_State, cases FROM totals)
SELECT rank, Province_State, cases FROM ranked WHERE rank <= 10
"""

CASE_ROLLUP_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
recent AS (SELECT * FROM full_history WHERE {_UTC_DATE} >= DATE '2022-09-01' AND Diff > 0)
SELECT 'place' AS level, Country_Region, Province_State, CAST(SUM(Diff) AS BIGINT) AS cases
FROM recent GROUP BY Country_Region, Province_State
UNION ALL
SELECT 'country', Country_Region, NULL, CAST(SUM(Diff) AS BIGINT) FROM recent GROUP BY Country_Region
UNION ALL
SELECT 'total', NULL, NULL, CAST(SUM(Diff) AS BIGINT) FROM recent
"""

STALE_LOCATIONS_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
last AS (SELECT Coordinates, Province_State, MAX(Last_Update) AS last_update
         FROM full_history GROUP BY Coordinates, Province_State)
SELECT Coordinates, Province_State, last_update,
       CAST(DATE '2023-02-28' - CAST(timezone('UTC', last_update) AS DATE) AS INTEGER) AS days_silent
FROM last WHERE CAST(timezone('UTC', last_update) AS DATE) < DATE '2023-02-14'
"""

DAILY_NEW_CASES_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL})
SELECT Coordinates, Province_State, {_UTC_DATE} AS Date, CAST(SUM(Diff) AS BIGINT) AS new_cases,
       COUNT(*) FILTER (WHERE Diff IS NULL) AS null_diffs, COUNT(*) AS rows
FROM full_history GROUP BY Coordinates, Province_State, {_UTC_DATE}
"""

COUNTRY_DAILY_CASES_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL})
SELECT Country_Region, {_UTC_DATE} AS Date,
       CAST(COALESCE(SUM(Diff) FILTER (WHERE Diff > 0), 0) AS BIGINT) AS positive_cases,
       CAST(SUM(Diff) AS BIGINT) AS net_cases
FROM full_history GROUP BY Country_Region, {_UTC_DATE}
"""

_GAP_FILLED_DAILY_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
daily AS (SELECT Province_State, {_UTC_DATE} AS Date, SUM(Diff) AS cases
          FROM full_history WHERE Diff > 0 GROUP BY Province_State, {_UTC_DATE}),
span AS (SELECT Province_State, MIN(Date) AS lo, MAX(Date) AS hi FROM daily GROUP BY Province_State),
calendar AS (SELECT Province_State, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date
             FROM span)
SELECT c.Province_State, c.Date, CAST(COALESCE(d.cases, 0) AS BIGINT) AS cases
FROM calendar c LEFT JOIN daily d ON c.Province_State = d.Province_State AND c.Date = d.Date
"""

ROLLING_7DAY_CASES_SQL = f"""
WITH filled AS ({_GAP_FILLED_DAILY_SQL})
SELECT Province_State, Date, cases,
       SUM(cases) OVER (PARTITION BY Province_State ORDER BY Date
                        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM filled
"""

WEEKLY_CASES_BY_COUNTRY_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL})
SELECT Country_Region, CAST(date_trunc('week', {_UTC_DATE}) AS DATE) AS week_start,
       CAST(SUM(Diff) AS BIGINT) AS cases
FROM full_history WHERE Diff > 0 GROUP BY Country_Region, CAST(date_trunc('week', {_UTC_DATE}) AS DATE)
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH weekly AS ({WEEKLY_CASES_BY_COUNTRY_SQL})
SELECT w.Country_Region, w.week_start, w.cases, CAST(COALESCE(p.cases, 0) AS BIGINT) AS prev_cases,
       CASE WHEN COALESCE(p.cases, 0) <> 0 THEN (w.cases - p.cases) / p.cases END AS change
FROM weekly w LEFT JOIN weekly p
  ON w.Country_Region = p.Country_Region AND p.week_start = w.week_start - INTERVAL 7 DAY
"""

CALENDAR_MONTH_CASES_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL})
SELECT Coordinates, Province_State, CAST(date_trunc('month', {_UTC_DATE}) AS DATE) AS month,
       CAST(SUM(Diff) AS BIGINT) AS cases
FROM full_history WHERE Diff > 0
GROUP BY Coordinates, Province_State, CAST(date_trunc('month', {_UTC_DATE}) AS DATE)
"""

MONTH_PIVOT_BY_COUNTRY_SQL = (
    f"""
WITH full_history AS ({FULLDATASET_SQL}),
rows AS (SELECT Country_Region, month({_UTC_DATE}) AS m, Diff FROM full_history
         WHERE Diff > 0 AND year({_UTC_DATE}) = 2022)
SELECT Country_Region, """
    + ", ".join(f"CAST(COALESCE(SUM(Diff) FILTER (WHERE m = {m}), 0) AS BIGINT) AS m{m:02d}" for m in range(1, 13))
    + """, CAST(SUM(Diff) AS BIGINT) AS total
FROM rows GROUP BY Country_Region
"""
)

PEAK_DAY_BY_PLACE_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
daily AS (SELECT Province_State, {_UTC_DATE} AS Date, CAST(SUM(Diff) AS BIGINT) AS cases
          FROM full_history WHERE Diff > 0 GROUP BY Province_State, {_UTC_DATE}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Province_State ORDER BY cases DESC, Date ASC) AS rn,
                  SUM(cases) OVER (PARTITION BY Province_State) AS total_cases FROM daily)
SELECT Province_State, Date AS peak_date, cases AS peak_cases, CAST(total_cases AS BIGINT) AS total_cases
FROM ranked WHERE rn = 1
"""

DOWNWARD_REVISIONS_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL})
SELECT Coordinates, Province_State, Country_Region, Last_Update, Confirmed,
       Confirmed - Diff AS previous_confirmed, Diff
FROM full_history WHERE Diff < 0
"""

DEATHS_INCREMENTS_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL})
SELECT Coordinates, Province_State, Last_Update, Deaths,
       Deaths - LAG(Deaths, 1, 0) OVER (PARTITION BY Coordinates ORDER BY {_FULL_ASC_ORDER}) AS death_diff
FROM full_history
"""

INCREMENTS_CONSISTENCY_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Coordinates ORDER BY {_FULL_DESC_ORDER}) AS rn
           FROM full_history),
per_series AS (
    SELECT Coordinates, COUNT(*) AS rows, MAX(CASE WHEN rn = 1 THEN Confirmed END) AS last_confirmed,
           CAST(COALESCE(SUM(Diff), 0) AS BIGINT) AS diff_sum, bool_or(Confirmed IS NULL) AS has_null
    FROM ranked GROUP BY Coordinates)
SELECT Coordinates, rows, last_confirmed, diff_sum, has_null,
       CASE WHEN NOT has_null THEN diff_sum = last_confirmed END AS consistent
FROM per_series
"""

SERIES_RESTARTS_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
per_key AS (SELECT Province_State, Country_Region, Coordinates, MIN(Last_Update) AS first_seen,
                   MAX(Last_Update) AS last_seen, COUNT(*) AS rows
            FROM full_history GROUP BY Province_State, Country_Region, Coordinates)
SELECT Province_State, Country_Region, Coordinates, first_seen, last_seen, rows FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY Province_State, Country_Region) AS n FROM per_key) WHERE n >= 2
"""

LAKE_YEAR_COUNTS_SQL = """
SELECT CAST(year(report_date) AS INTEGER) AS year, COUNT(*) AS row_count FROM lake_rows GROUP BY 1
"""

DUPLICATE_LAKE_ROWS_SQL = """
SELECT Province_State, Country_Region, Last_Update, Confirmed, Deaths, Lat, Long_, Incident_Rate,
       Case_Fatality_Ratio, report_date, COUNT(*) AS copies
FROM lake_rows GROUP BY ALL HAVING COUNT(*) >= 2
"""

COUNTRY_SNAPSHOT_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM lake_rows)
SELECT report_date, Country_Region, COUNT(*) AS locations,
       CAST(COALESCE(SUM(Confirmed), 0) AS BIGINT) AS total_confirmed,
       CAST(COALESCE(SUM(Deaths), 0) AS BIGINT) AS total_deaths
FROM d GROUP BY report_date, Country_Region
"""

COUNTRY_CASE_FATALITY_SQL = """
WITH latest AS (SELECT Country_Region, MAX(report_date) AS report_date FROM lake_rows GROUP BY 1),
d AS (SELECT DISTINCT l.* FROM lake_rows l JOIN latest USING (Country_Region, report_date)),
t AS (SELECT Country_Region, report_date, CAST(COALESCE(SUM(Confirmed), 0) AS BIGINT) AS confirmed,
             CAST(COALESCE(SUM(Deaths), 0) AS BIGINT) AS deaths FROM d GROUP BY 1, 2)
SELECT Country_Region, report_date, confirmed, deaths,
       CASE WHEN confirmed <> 0 THEN 100.0 * deaths / confirmed END AS cfr FROM t
"""

LATE_ROWS_SQL = f"""
SELECT Province_State, Country_Region, Last_Update, report_date,
       CAST(report_date - {_UTC_DATE} AS INTEGER) AS lag_days
FROM lake_rows WHERE Last_Update IS NOT NULL AND {_UTC_DATE} < report_date - INTERVAL 7 DAY
"""

FIRST_CASE_DATE_BY_COUNTRY_SQL = f"""
SELECT Country_Region, MIN({_UTC_DATE}) AS first_update_date, MIN(report_date) AS first_report_date
FROM lake_rows WHERE Confirmed > 0 GROUP BY Country_Region
"""

DAILY_SERIES_FILLED_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
ranked AS (SELECT Coordinates, {_UTC_DATE} AS Date, Confirmed,
                  row_number() OVER (PARTITION BY Coordinates, {_UTC_DATE} ORDER BY {_FULL_DESC_ORDER}) AS rn
           FROM full_history),
closing AS (SELECT Coordinates, Date, Confirmed FROM ranked WHERE rn = 1),
span AS (SELECT Coordinates, MIN(Date) AS lo, MAX(Date) AS hi FROM closing GROUP BY Coordinates),
calendar AS (SELECT Coordinates, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date FROM span),
marked AS (SELECT c.Coordinates, c.Date, k.Date AS seen,
                  MAX(k.Date) OVER (PARTITION BY c.Coordinates ORDER BY c.Date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS src
           FROM calendar c LEFT JOIN closing k ON c.Coordinates = k.Coordinates AND c.Date = k.Date)
SELECT m.Coordinates, m.Date, k.Confirmed, m.seen IS NULL AS filled
FROM marked m JOIN closing k ON m.Coordinates = k.Coordinates AND m.src = k.Date
"""

INTERPOLATE_MISSING_COUNTS_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
near AS (
    SELECT Coordinates, Last_Update, Confirmed,
           last_value(Confirmed IGNORE NULLS) OVER w_before AS b,
           last_value(CASE WHEN Confirmed IS NOT NULL THEN Last_Update END IGNORE NULLS) OVER w_before AS t0,
           first_value(Confirmed IGNORE NULLS) OVER w_after AS a,
           first_value(CASE WHEN Confirmed IS NOT NULL THEN Last_Update END IGNORE NULLS) OVER w_after AS t1
    FROM full_history
    WINDOW w_before AS (PARTITION BY Coordinates ORDER BY {_FULL_ASC_ORDER}
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           w_after AS (PARTITION BY Coordinates ORDER BY {_FULL_ASC_ORDER}
                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
parts AS (
    SELECT *, CAST(2 AS HUGEINT) * (a - b) * (epoch_us(Last_Update) - epoch_us(t0))
                  + (epoch_us(t1) - epoch_us(t0)) AS num,
              CAST(2 AS HUGEINT) * (epoch_us(t1) - epoch_us(t0)) AS den
    FROM near WHERE Confirmed IS NULL)
SELECT Coordinates, Last_Update, b AS before, a AS after,
       CASE WHEN b IS NULL OR a IS NULL THEN NULL
            WHEN t1 = t0 THEN CAST((CAST(b AS BIGINT) + a + 1 - (((CAST(b AS BIGINT) + a + 1) % 2) + 2) % 2) // 2 AS BIGINT)
            ELSE CAST(b + (num - ((num % den) + den) % den) // den AS BIGINT) END AS estimated
FROM parts
"""

DOUBLING_TIME_SQL = f"""
WITH filled AS ({DAILY_SERIES_FILLED_SQL}),
pair AS (SELECT Coordinates,
                MAX(CASE WHEN Date = DATE '2023-02-20' THEN 1 END) AS has0,
                MAX(CASE WHEN Date = DATE '2023-02-27' THEN 1 END) AS has1,
                MAX(CASE WHEN Date = DATE '2023-02-20' THEN Confirmed END) AS c0,
                MAX(CASE WHEN Date = DATE '2023-02-27' THEN Confirmed END) AS c1
         FROM filled GROUP BY Coordinates)
SELECT Coordinates, c0, c1, 7 * ln(2) / ln(CAST(c1 AS DOUBLE) / c0) AS doubling_days
FROM pair WHERE has0 = 1 AND has1 = 1 AND c0 > 0 AND c1 > c0
"""

GROWTH_RATE_FIT_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
daily AS (SELECT Country_Region, {_UTC_DATE} AS Date, SUM(Diff) AS cases
          FROM full_history WHERE Diff > 0 GROUP BY Country_Region, {_UTC_DATE}),
countries AS (SELECT DISTINCT Country_Region FROM daily
              WHERE Date >= DATE '2023-01-31' AND Date < DATE '2023-02-28'),
grid AS (SELECT Country_Region, t FROM countries, range(28) r(t)),
points AS (SELECT g.Country_Region, g.t, ln(1 + COALESCE(d.cases, 0)) AS y
           FROM grid g LEFT JOIN daily d
             ON g.Country_Region = d.Country_Region AND d.Date = DATE '2023-01-31' + CAST(g.t AS INTEGER))
SELECT Country_Region, regr_slope(y, t) AS growth, regr_intercept(y, t) AS intercept
FROM points GROUP BY Country_Region
"""

CASE_OUTLIERS_SQL = f"""
WITH filled AS ({_GAP_FILLED_DAILY_SQL}),
hist AS (SELECT *, list(cases) OVER (PARTITION BY Province_State ORDER BY Date
                                    ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS h
         FROM filled),
med AS (SELECT *, list_aggregate(h, 'median') AS m FROM hist WHERE len(h) = 28),
mad AS (SELECT *, list_aggregate(list_transform(h, lambda x: abs(x - m)), 'median') AS d FROM med)
SELECT Province_State, Date, cases, CAST(m AS DOUBLE) AS median, CAST(d AS DOUBLE) AS mad,
       (cases - m) / (1.4826 * d) AS z
FROM mad WHERE d > 0 AND abs((cases - m) / (1.4826 * d)) > 5
"""

CURRENT_INCIDENCE_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL}),
placed AS (SELECT *, row_number() OVER (
               PARTITION BY Coordinates
               ORDER BY Last_Update NULLS FIRST, Confirmed NULLS FIRST, Country_Region NULLS FIRST,
                        Province_State NULLS FIRST, Deaths NULLS FIRST, Incident_Rate NULLS FIRST,
                        Case_Fatality_Ratio NULLS FIRST) AS place_in_series
           FROM full_history WHERE Coordinates <> ''),
per_key AS (SELECT Coordinates,
                   arg_max({{'p': Province_State, 'c': Country_Region}}, place_in_series) AS label,
                   arg_max(Confirmed * 100000.0 / Incident_Rate, place_in_series)
                     FILTER (WHERE Confirmed > 0 AND Incident_Rate > 0 AND isfinite(Incident_Rate)) AS population,
                   COALESCE(SUM(Diff) FILTER (WHERE Diff > 0 AND {_UTC_DATE} >= DATE '2023-02-21'
                                              AND {_UTC_DATE} < DATE '2023-02-28'), 0) AS cases
            FROM placed GROUP BY Coordinates)
SELECT Coordinates, label.p AS Province_State, label.c AS Country_Region, population, CAST(cases AS BIGINT) AS cases,
       cases * 100000.0 / population AS incidence
FROM per_key WHERE population IS NOT NULL
"""
