"""The three output tables: full history, recent increments and their totals.

``fulldataset`` enriches every dated lake row with a place label, a
coordinate key and the increment of its cumulative count; the other two are
filters and a grouped sum over it.  The increments are computed over the
whole history *before* any date filter, so the first row inside the recent
period is measured against its real predecessor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.functions.scalars import coordinates_key, place_label, utc_date
from cumulake.operators.series import (
    SERIES_ORDER,
    cumulative_to_increment,
    drop_undated,
    positive_increments,
    sum_by,
    trailing_days,
)
from cumulake.sources.tables import lake_rows

DEFAULT_AS_OF = dt.date(2023, 2, 28)
DEFAULT_DAYS = 180

FULLDATASET_COLUMNS = [
    "Province_State",
    "Country_Region",
    "Last_Update",
    "Confirmed",
    "Deaths",
    "Coordinates",
    "Incident_Rate",
    "Case_Fatality_Ratio",
    "Diff",
]


def enrich(lake: DataFrame, *others: str) -> DataFrame:
    """Dated rows with the place label and coordinate key, before increments, and any ``others`` of the lake's columns."""
    return drop_undated(lake).select(
        place_label().alias("Province_State"),
        "Country_Region",
        "Last_Update",
        "Confirmed",
        "Deaths",
        coordinates_key().alias("Coordinates"),
        "Incident_Rate",
        "Case_Fatality_Ratio",
        *others,
    )


def fulldataset(lake: DataFrame, keys: tuple[str, ...] = ("Coordinates",)) -> DataFrame:
    """The enriched history with ``Diff``, the increment of ``Confirmed`` per series.

    A series is all rows with equal ``keys`` (by default the coordinate key
    alone, whatever the labels); repeats are kept, each with its own increment.
    """
    return cumulative_to_increment(enrich(lake), keys=keys).select(*FULLDATASET_COLUMNS)


def cases_last_3m(full: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Recent positive increments, one row per qualifying history row."""
    recent = positive_increments(trailing_days(full, as_of, days))
    return recent.select(
        "Coordinates",
        "Province_State",
        utc_date("Last_Update").alias("Date"),
        F.col("Diff").alias("Cases"),
        "Incident_Rate",
    )


def monthly_cases_grouped(full: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Total of recent positive increments per coordinate key and place label."""
    return sum_by(cases_last_3m(full, as_of, days), ["Coordinates", "Province_State"], "Cases", "monthly_cases")


# Queries over a tables folder.


def fulldataset_query(spark: SparkSession, root: str) -> DataFrame:
    """``fulldataset`` over the folder's ``lake_rows``."""
    return fulldataset(lake_rows(spark, root))


def cases_last_3m_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """``cases_last_3m`` over the folder's ``lake_rows``."""
    return cases_last_3m(fulldataset(lake_rows(spark, root)), as_of, days)


def monthly_cases_grouped_query(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """``monthly_cases_grouped`` over the folder's ``lake_rows``."""
    return monthly_cases_grouped(fulldataset(lake_rows(spark, root)), as_of, days)


def fulldataset_by_place_query(spark: SparkSession, root: str) -> DataFrame:
    """The history with one series per coordinate key *and* place, so moved or
    shared coordinates never mix two places' counts."""
    return fulldataset(lake_rows(spark, root), keys=("Coordinates", "Province_State", "Country_Region"))


__all__ = [
    "SERIES_ORDER",
    "enrich",
    "fulldataset",
    "cases_last_3m",
    "monthly_cases_grouped",
]


# SQL stating what the three outputs hold (DuckDB dialect, over a view named
# lake_rows), with the default as_of 2023-02-28 and 180 days: cutoff 2022-09-01.

FULLDATASET_SQL = """
WITH base AS (
    SELECT COALESCE(Province_State, Country_Region) AS Province_State, Country_Region, Last_Update,
           Confirmed, Deaths, CONCAT_WS(',', CAST(Lat AS VARCHAR), CAST(Long_ AS VARCHAR)) AS Coordinates,
           Incident_Rate, Case_Fatality_Ratio
    FROM lake_rows
    WHERE Last_Update IS NOT NULL
)
SELECT Province_State, Country_Region, Last_Update, Confirmed, Deaths, Coordinates,
       Incident_Rate, Case_Fatality_Ratio,
       Confirmed - LAG(Confirmed, 1, 0) OVER (
           PARTITION BY Coordinates
           ORDER BY Last_Update NULLS FIRST, Confirmed NULLS FIRST, Country_Region NULLS FIRST,
                    Province_State NULLS FIRST, Deaths NULLS FIRST, Incident_Rate NULLS FIRST,
                    Case_Fatality_Ratio NULLS FIRST) AS Diff
FROM base
"""

CASES_LAST_3M_SQL = f"""
WITH full_history AS ({FULLDATASET_SQL})
SELECT Coordinates, Province_State, CAST(timezone('UTC', Last_Update) AS DATE) AS Date,
       Diff AS Cases, Incident_Rate
FROM full_history
WHERE CAST(timezone('UTC', Last_Update) AS DATE) >= DATE '2022-09-01' AND Diff > 0
"""

MONTHLY_CASES_GROUPED_SQL = f"""
WITH recent AS ({CASES_LAST_3M_SQL})
SELECT Coordinates, Province_State, CAST(SUM(Cases) AS BIGINT) AS monthly_cases
FROM recent
GROUP BY Coordinates, Province_State
"""

FULLDATASET_BY_PLACE_SQL = FULLDATASET_SQL.replace(
    "PARTITION BY Coordinates", "PARTITION BY Coordinates, Province_State, Country_Region"
)
