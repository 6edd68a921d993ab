"""Canonical schema of a typed report row and the historical header layouts.

A layout says which header name of a raw report feeds which canonical column,
and for which report dates (the date in the file name) it holds.  The layouts
are data: the built-in table below can be replaced by any DataFrame with the
same five columns (see :func:`layouts_frame`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine canonical columns, in output order.
CANONICAL_COLUMNS = [
    "Province_State",
    "Country_Region",
    "Last_Update",
    "Confirmed",
    "Deaths",
    "Lat",
    "Long_",
    "Incident_Rate",
    "Case_Fatality_Ratio",
]

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("Province_State", T.StringType()),
        T.StructField("Country_Region", T.StringType()),
        T.StructField("Last_Update", T.TimestampType()),
        T.StructField("Confirmed", T.IntegerType()),
        T.StructField("Deaths", T.IntegerType()),
        T.StructField("Lat", T.DoubleType()),
        T.StructField("Long_", T.DoubleType()),
        T.StructField("Incident_Rate", T.DoubleType()),
        T.StructField("Case_Fatality_Ratio", T.DoubleType()),
    ]
)

# A typed lake row: the canonical columns plus the report date of its file.
LAKE_SCHEMA = T.StructType(CANONICAL_SCHEMA.fields + [T.StructField("report_date", T.DateType())])
LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]

# Canonical column -> Spark type name, used when typing raw text.
CANONICAL_TYPES = {f.name: f.dataType.simpleString() for f in CANONICAL_SCHEMA.fields}

# The columns a layout needs in a file's header; a file lacking one loads no rows.
LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("layout", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("canonical_column", T.StringType()),
    ]
)

# The five published header layouts: (layout, first report date, last report
# date or None when open-ended, {source header name: canonical column}).
BUILTIN_LAYOUTS = [
    (
        "v1",
        dt.date(2020, 1, 22),
        dt.date(2020, 2, 29),
        {
            "Province/State": "Province_State",
            "Country/Region": "Country_Region",
            "Last Update": "Last_Update",
            "Confirmed": "Confirmed",
            "Deaths": "Deaths",
        },
    ),
    (
        "v2",
        dt.date(2020, 3, 1),
        dt.date(2020, 3, 21),
        {
            "Province/State": "Province_State",
            "Country/Region": "Country_Region",
            "Last Update": "Last_Update",
            "Confirmed": "Confirmed",
            "Deaths": "Deaths",
            "Latitude": "Lat",
            "Longitude": "Long_",
        },
    ),
    (
        "v3",
        dt.date(2020, 3, 22),
        dt.date(2020, 5, 28),
        {
            "Province_State": "Province_State",
            "Country_Region": "Country_Region",
            "Last_Update": "Last_Update",
            "Confirmed": "Confirmed",
            "Deaths": "Deaths",
            "Lat": "Lat",
            "Long_": "Long_",
        },
    ),
    (
        "v4",
        dt.date(2020, 5, 29),
        dt.date(2020, 11, 8),
        {
            "Province_State": "Province_State",
            "Country_Region": "Country_Region",
            "Last_Update": "Last_Update",
            "Confirmed": "Confirmed",
            "Deaths": "Deaths",
            "Lat": "Lat",
            "Long_": "Long_",
            "Incidence_Rate": "Incident_Rate",
            "Case-Fatality_Ratio": "Case_Fatality_Ratio",
        },
    ),
    (
        "v5",
        dt.date(2020, 11, 9),
        None,
        {
            "Province_State": "Province_State",
            "Country_Region": "Country_Region",
            "Last_Update": "Last_Update",
            "Confirmed": "Confirmed",
            "Deaths": "Deaths",
            "Lat": "Lat",
            "Long_": "Long_",
            "Incident_Rate": "Incident_Rate",
            "Case_Fatality_Ratio": "Case_Fatality_Ratio",
        },
    ),
]


def layouts_frame(spark: SparkSession) -> DataFrame:
    """The built-in layouts as a DataFrame with :data:`LAYOUT_SCHEMA`."""
    rows = [
        (name, first, last, source, canonical)
        for name, first, last, mapping in BUILTIN_LAYOUTS
        for source, canonical in mapping.items()
    ]
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)
