"""Repaired histories: cumulative counts that never fall.

Counts are revised downwards now and then, which a chart of new cases shows as a
negative day.  The repair replaces each series by the closest one that never
falls, so increments are never negative and a series keeps its sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.operators.monotone import closest_nondecreasing
from cumulake.plans.marts import enrich
from cumulake.sources.tables import lake_rows

PLACE_SERIES = ("Coordinates", "Province_State", "Country_Region")


def monotone_repair(lake: DataFrame, keys: Sequence[str] = PLACE_SERIES) -> DataFrame:
    """Each dated count with its ``fitted`` value and ``repaired_diff``, the increment of the fitted series.

    A series is all rows with equal ``keys``, ordered by update time and count.
    Rows of a series that are equal in both always get one fitted value, so they are
    fitted as one point that counts as often as it occurs.
    """
    point = [*keys, "Last_Update", "Confirmed"]
    counted = enrich(lake).where("Confirmed is not null")
    points = counted.groupBy(*point).agg(F.count("*").alias("copies"))
    fitted = closest_nondecreasing(points, keys, ["Last_Update", "Confirmed"], at_most=counted.count())
    copy = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    first = F.when(F.col("copy") == 1, F.col("fitted") - F.col("previous")).otherwise(0.0)
    return fitted.select(*point, "fitted", "previous", copy).select(*point, "fitted", first.alias("repaired_diff"))


def monotone_repair_query(spark: SparkSession, root: str) -> DataFrame:
    """Repaired counts of each coordinate key, whatever the labels."""
    fitted = monotone_repair(lake_rows(spark, root), ("Coordinates",))
    return fitted.select("Coordinates", "Last_Update", "Confirmed", "fitted", "repaired_diff")


def monotone_repair_by_place_query(spark: SparkSession, root: str) -> DataFrame:
    """Repaired counts of each place at each coordinate key."""
    return monotone_repair(lake_rows(spark, root))
