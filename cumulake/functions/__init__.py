"""Column expressions shared by the operators, all built from ``pyspark.sql.functions``."""

from cumulake.functions.scalars import (
    coordinates_key,
    cutoff_date,
    date_lit,
    place_label,
    report_date_from_name,
    report_labels,
    update_date,
    utc_date,
    week_start,
)
from cumulake.functions.typing import (
    parse_count,
    parse_double,
    parse_timestamp,
    strip_field,
    type_field,
)

__all__ = [
    "coordinates_key",
    "cutoff_date",
    "date_lit",
    "place_label",
    "report_date_from_name",
    "report_labels",
    "update_date",
    "utc_date",
    "week_start",
    "parse_count",
    "parse_double",
    "parse_timestamp",
    "strip_field",
    "type_field",
]
