import pytest
from pyspark.sql import functions as F

from cumulake.plans import history as h
from oracle import assert_same

PAIRS = {
    "daily_cases_by_place": (h.daily_cases_by_place_query, h.DAILY_CASES_BY_PLACE_SQL),
    "case_heat_map": (h.case_heat_map_query, h.CASE_HEAT_MAP_SQL),
    "current_status": (h.current_status_query, h.CURRENT_STATUS_SQL),
    "current_incidence": (h.current_incidence_query, h.CURRENT_INCIDENCE_SQL),
    "incidence_ranking": (h.incidence_ranking_query, h.INCIDENCE_RANKING_SQL),
    "top_places_recent": (h.top_places_recent_query, h.TOP_PLACES_RECENT_SQL),
    "case_rollup": (h.case_rollup_query, h.CASE_ROLLUP_SQL),
    "stale_locations": (h.stale_locations_query, h.STALE_LOCATIONS_SQL),
    "daily_new_cases": (h.daily_new_cases_query, h.DAILY_NEW_CASES_SQL),
    "country_daily_cases": (h.country_daily_cases_query, h.COUNTRY_DAILY_CASES_SQL),
    "rolling_7day_cases": (h.rolling_7day_cases_query, h.ROLLING_7DAY_CASES_SQL),
    "weekly_cases_by_country": (h.weekly_cases_by_country_query, h.WEEKLY_CASES_BY_COUNTRY_SQL),
    "week_over_week_change": (h.week_over_week_change_query, h.WEEK_OVER_WEEK_CHANGE_SQL),
    "calendar_month_cases": (h.calendar_month_cases_query, h.CALENDAR_MONTH_CASES_SQL),
    "month_pivot_by_country": (h.month_pivot_by_country_query, h.MONTH_PIVOT_BY_COUNTRY_SQL),
    "peak_day_by_place": (h.peak_day_by_place_query, h.PEAK_DAY_BY_PLACE_SQL),
    "downward_revisions": (h.downward_revisions_query, h.DOWNWARD_REVISIONS_SQL),
    "deaths_increments": (h.deaths_increments_query, h.DEATHS_INCREMENTS_SQL),
    "increments_consistency": (h.increments_consistency_query, h.INCREMENTS_CONSISTENCY_SQL),
    "series_restarts": (h.series_restarts_query, h.SERIES_RESTARTS_SQL),
    "lake_year_counts": (h.lake_year_counts_query, h.LAKE_YEAR_COUNTS_SQL),
    "duplicate_lake_rows": (h.duplicate_lake_rows_query, h.DUPLICATE_LAKE_ROWS_SQL),
    "country_snapshot_totals": (h.country_snapshot_totals_query, h.COUNTRY_SNAPSHOT_TOTALS_SQL),
    "country_case_fatality": (h.country_case_fatality_query, h.COUNTRY_CASE_FATALITY_SQL),
    "late_rows": (h.late_rows_query, h.LATE_ROWS_SQL),
    "first_case_date_by_country": (h.first_case_date_by_country_query, h.FIRST_CASE_DATE_BY_COUNTRY_SQL),
    "daily_series_filled": (h.daily_series_filled_query, h.DAILY_SERIES_FILLED_SQL),
    "interpolate_missing_counts": (h.interpolate_missing_counts_query, h.INTERPOLATE_MISSING_COUNTS_SQL),
    "doubling_time": (h.doubling_time_query, h.DOUBLING_TIME_SQL),
    "growth_rate_fit": (h.growth_rate_fit_query, h.GROWTH_RATE_FIT_SQL),
    "case_outliers": (h.case_outliers_query, h.CASE_OUTLIERS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, sf001, name):
    query, sql = PAIRS[name]
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    query, sql = PAIRS[name]
    assert_same(query(spark, odd), odd, sql)


def test_one_place_equals_its_rows_among_all(spark, sf001):
    places = h.daily_cases_by_place_query(spark, sf001)
    place = places.groupBy("Province_State").count().orderBy(F.desc("count")).first()[0]
    want = sorted((r.Date, r.cases) for r in places.where(F.col("Province_State") == place).collect())
    assert want and sorted(map(tuple, h.daily_cases_query(spark, sf001, place).collect())) == want
