"""Recent cases around each map point.

Points are placed in cells of a cubic grid around the globe.  A cell is as wide as
the straight line between two points at the wanted distance, so everything within
that distance of a point lies in its own cell or one that touches it.  The poles and
the 180th meridian need no special care there.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.plans.history import CASE_HEAT_MAP_SQL, case_heat_map
from cumulake.plans.marts import DEFAULT_AS_OF, fulldataset
from cumulake.sinks.workspace import saved
from cumulake.sources.tables import lake_rows

EARTH_KM = 6371.0
RADIUS_KM = 250.0


def _distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance by the haversine formula, the same in both directions."""
    across, along = F.sin(F.radians(lat - other_lat) / 2), F.sin(F.radians(lon - other_lon) / 2)
    part = across * across + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * (along * along)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def cases_nearby(points: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """For each row of ``points`` (``lat``, ``lon``, ``cases``), how many points lie within ``radius_km`` and their cases.

    A point counts itself.  Points off the globe are left out.
    """
    # A little wider than the distance, so that rounding never moves a neighbour two cells away.
    width = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2) + 1e-6
    lat, lon = F.radians("lat"), F.radians("lon")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cells = {axis: F.floor(at / width) for axis, at in place.items()}
    placed = saved(points.where("abs(lat) <= 90 and abs(lon) <= 180").withColumns(cells))

    around = placed.select("lat", "lon", *cells)
    for axis in cells:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    others = placed.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "cases", *cells)
    near = _distance_km(*(F.col(c) for c in ("lat", "lon", "other_lat", "other_lon"))) <= radius_km
    return around.join(others, [*cells]).where(near).groupBy("lat", "lon").agg(F.count("*").alias("points"), F.sum("cases").alias("cases"))


def cases_nearby_query(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Recent cases within ``radius_km`` of each point of the heat map."""
    return cases_nearby(case_heat_map(fulldataset(lake_rows(spark, root)), as_of), radius_km)


CASES_NEARBY_SQL = f"""
WITH points AS (SELECT * FROM ({CASE_HEAT_MAP_SQL}) WHERE abs(lat) <= 90 AND abs(lon) <= 180)
SELECT a.lat, a.lon, COUNT(*) AS points, CAST(SUM(b.cases) AS BIGINT) AS cases
FROM points a JOIN points b
  ON 2 * {EARTH_KM} * asin(sqrt(least(1.0,
       pow(sin(radians(a.lat - b.lat) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) <= {RADIUS_KM}
GROUP BY a.lat, a.lon
"""
