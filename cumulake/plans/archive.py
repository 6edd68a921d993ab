"""Moving old reports out of the daily lake.

Recent outputs need the rows since a cutoff and, for each coordinate series, the one
row before it that the first recent count is compared with.  A daily lake of just
these rows gives the same recent outputs as the whole history, for this day and any
later one, so a rebuild sorts months instead of years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.functions.scalars import coordinates_key, cutoff_date, place_label, utc_date
from cumulake.operators.joins import join_small
from cumulake.operators.series import SERIES_ORDER
from cumulake.plans.marts import DEFAULT_AS_OF, DEFAULT_DAYS
from cumulake.schema import LAKE_COLUMNS
from cumulake.sinks.versions import VersionedLake
from cumulake.sinks.workspace import new_workspace, saved
from cumulake.sources.tables import lake_rows


def needed_and_old(lake: DataFrame, as_of: dt.date | str, days: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``lake`` that recent outputs need, and all others; together they are exactly its rows.

    Needed are the rows updated since ``as_of - days`` and each coordinate series' last row before.
    Of rows tied for last, the one of the latest report stays; of equal rows, one copy.
    """
    recent = F.coalesce(utc_date("Last_Update") >= cutoff_date(as_of, days), F.lit(False))
    row = F.struct(*LAKE_COLUMNS)
    order = [place_label() if c == "Province_State" else F.col(c) for c in SERIES_ORDER]
    place = F.struct(*[c.alias(f"_{i}") for i, c in enumerate([*order, F.col("report_date"), row])])
    before = lake.where(~recent)
    # A partial aggregate: a series' rows never meet in one task.
    last = before.where("Last_Update is not null").groupBy(coordinates_key().alias("series")).agg(F.max(place).alias("last"))
    last = saved(last.select("series", F.col("last")[f"_{len(order) + 1}"].alias("last")))

    marked = join_small(before.select(row.alias("row"), coordinates_key().alias("series")), last, "series", "left")
    is_last = F.col("row").eqNullSafe(F.col("last"))
    copies = marked.where(is_last).groupBy("series").agg(F.first("last").alias("row"), F.count("*").alias("n")).where("n > 1")
    spare = copies.select(F.explode(F.array_repeat("row", F.col("n").cast("int") - 1)).alias("row"))
    old = marked.where(~is_last).select("row").unionAll(spare).select("row.*")
    return lake.where(recent).select(*LAKE_COLUMNS).unionAll(last.select("last.*")), old


def archive_old_reports(lake: VersionedLake, as_of: dt.date | str, days: int = DEFAULT_DAYS) -> None:
    """Move the daily rows that recent outputs no longer need to the lake's archive, in one new version."""
    lake.archive(*needed_and_old(lake.read(), as_of, days))


def archive_old_reports_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """The daily rows that stay after old reports of the folder's ``lake_rows`` moved to the archive."""
    lake = VersionedLake(spark, new_workspace(spark, "archive"))
    lake.replace(lake_rows(spark, root))
    archive_old_reports(lake, as_of, days)
    return lake.read()
