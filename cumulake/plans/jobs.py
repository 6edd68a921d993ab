"""End-to-end jobs: yearly backfill, daily ingest, rebuild, publish and export.

Every job takes its dates as parameters (never the wall clock) and its
folders as arguments.  Loads replace whole ``report_date`` partitions, so
running a job twice, or again after it was stopped at any point, leaves the
same lake.  The registered queries run each job on a fresh lake seeded from a
tables folder's ``lake_rows`` and return the rows or counts the job produced.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.functions.scalars import date_lit
from cumulake.operators.conform import latest_landings, with_report_date
from cumulake.operators.joins import join_small
from cumulake.plans.catalog import (
    ensure_database,
    register_external_table,
    replace_partitioned_table,
    table_counts,
)
from cumulake.plans.ingest import DEFAULT_START, LandedTables, ReportFolder, conform_reports, land_reports
from cumulake.plans.history import lake_year_counts
from cumulake.plans.marts import DEFAULT_AS_OF, DEFAULT_DAYS, cases_last_3m, fulldataset, monthly_cases_grouped
from cumulake.schema import LAKE_COLUMNS
from cumulake.sinks.files import empty_partition, seed_lake, write_csv_export, write_lake, write_mart
from cumulake.sinks.versions import VersionedLake
from cumulake.sinks.workspace import new_workspace, saved, stored
from cumulake.sources.tables import lake_rows, read_lake

log = logging.getLogger(__name__)

MART_NAMES = ["fulldataset", "cases_last_3m", "monthly_cases_grouped"]
DEFAULT_DATABASE = "case_reports"


class MissingReportError(ValueError):
    """A report date in a load's range has no landed file."""

    def __init__(self, dates: list[dt.date]):
        self.dates = dates
        shown = ", ".join(d.isoformat() for d in dates[:10])
        more = f" and {len(dates) - 10} more" if len(dates) > 10 else ""
        super().__init__(f"no report file for {shown}{more}")


@dataclass
class LoadResult:
    """What a load did: its range, the dates replaced or skipped and the rows loaded."""

    start: dt.date
    end: dt.date
    replaced: list[dt.date]
    skipped: list[dt.date]
    rows_loaded: int
    rejected: DataFrame


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def load_dates(
    spark: SparkSession,
    landed: LandedTables | ReportFolder,
    lake: str | VersionedLake,
    start,
    end,
    on_missing: str = "error",
) -> LoadResult:
    """Conform the landed reports of ``[start, end]`` and replace their dates in the lake.

    A lake given by its folder gets its partitions replaced one by one.  A
    :class:`VersionedLake` gets a new version, also by a load without files, so
    readers see all dates of a load at once.

    A date with at least one file gets its partition replaced whole, even by
    no rows; a date without files fails the load under ``on_missing='error'``
    (naming it) and keeps its partition under ``'skip'``.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    start, end = _as_date(start), _as_date(end)
    if end < start:
        return LoadResult(start, end, [], [], 0, spark.createDataFrame([], "file_id long"))
    if isinstance(landed, ReportFolder):
        landed = landed.read(start, end)
    # At most one row per calendar day of the range reaches the driver.
    with_files = {r[0] for r in landed.dated_files(start, end).select("report_date").distinct().collect()}
    calendar = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    missing = [d for d in calendar if d not in with_files]
    if missing and on_missing == "error":
        raise MissingReportError(missing)

    result = landed.conform(start, end)
    replaced = sorted(with_files)
    if isinstance(lake, VersionedLake):
        loaded = sum(lake.replace(result.rows, replaced).values())
    elif replaced:
        # The files are parsed once; the lake's partitions and their dates come from the stored rows.
        rows = stored(result.rows, "load")
        write_lake(rows, lake)
        with_rows = {r[0] for r in rows.select("report_date").distinct().collect()}
        # Only dates that still hold rows need emptying; a load without any rows may find no lake to read.
        held = set(replaced)
        if with_rows:
            dates = _lake_between(spark, lake, start, end).select("report_date").distinct()
            held = {r[0] for r in dates.collect()}
        for day in replaced:
            if day in held and day not in with_rows:
                empty_partition(spark, lake, day)
        # Counted from the replaced partitions' Parquet footers once all are in place.
        loaded = _lake_between(spark, lake, start, end).join(
            spark.createDataFrame([(d,) for d in replaced], "report_date date"), "report_date", "left_semi"
        ).count()
    else:
        loaded = 0
    log.info("loaded %d rows for %d report dates (%s to %s)", loaded, len(replaced), start, end)
    return LoadResult(start, end, replaced, missing, loaded, result.rejected)


def backfill_range(year: int, as_of) -> tuple[dt.date, dt.date]:
    """1 January (22 January in 2020) to the earlier of 31 December and ``as_of`` minus 2 days."""
    first = dt.date(2020, 1, 22) if year == 2020 else dt.date(year, 1, 1)
    return first, min(dt.date(year, 12, 31), _as_date(as_of) - dt.timedelta(days=2))


def backfill_year(
    spark: SparkSession, landed: LandedTables | ReportFolder, lake: str | VersionedLake, year: int, as_of, on_missing: str = "error"
) -> LoadResult:
    """Load one year of landed reports into the lake, replacing the loaded dates."""
    start, end = backfill_range(int(year), as_of)
    return load_dates(spark, landed, lake, start, end, on_missing)


def resume_backfill(
    spark: SparkSession, landed: LandedTables, lake: str | VersionedLake, year: int, as_of, on_missing: str = "skip"
) -> LoadResult:
    """Restart a stopped backfill: the load is idempotent, so rerunning it finishes the job.

    Partitions swap in whole at commit and the seed is redone unless it
    completed, so whatever a stopped run left, the rerun ends with the lake
    of one uninterrupted run.
    """
    return backfill_year(spark, landed, lake, year, as_of, on_missing)


def ingest_day(
    spark: SparkSession, landed: LandedTables | ReportFolder, lake: str | VersionedLake, as_of, on_missing: str = "error"
) -> LoadResult:
    """Load the reports of the day before ``as_of`` and replace that day's partition."""
    day = _as_date(as_of) - dt.timedelta(days=1)
    return load_dates(spark, landed, lake, day, day, on_missing)


def catch_up_lake(spark: SparkSession, landed: LandedTables, lake_uri: str, as_of) -> LoadResult:
    """Load every landed report date before ``as_of`` that the lake has no row of; other dates stay as they are."""
    present = read_lake(spark, lake_uri).select("report_date").distinct()
    missed = with_report_date(landed.files).join(present, "report_date", "left_anti").drop("report_date")
    end = _as_date(as_of) - dt.timedelta(days=1)
    return load_dates(spark, replace(landed, files=saved(missed)), lake_uri, DEFAULT_START, end, "skip")


def rebuild_marts(
    spark: SparkSession, lake: DataFrame, out_root: str, as_of=DEFAULT_AS_OF, single_file: bool = False
) -> DataFrame:
    """Recompute and replace the three outputs from the whole lake for one ``as_of``.

    The full history is written first and the other two outputs are computed
    from the written files, so the increments are computed once and each
    later step starts from a short lineage.
    """
    out = out_root.rstrip("/")
    write_mart(fulldataset(lake), f"{out}/fulldataset", single_file)
    recent = cases_last_3m(spark.read.parquet(f"{out}/fulldataset"), as_of, DEFAULT_DAYS)
    write_mart(recent, f"{out}/cases_last_3m", single_file)
    grouped = spark.read.parquet(f"{out}/cases_last_3m").groupBy("Coordinates", "Province_State").agg(
        F.sum(F.col("Cases").cast("bigint")).alias("monthly_cases")
    )
    write_mart(grouped, f"{out}/monthly_cases_grouped", single_file)
    rows = [(name, spark.read.parquet(f"{out}/{name}").count()) for name in MART_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_tables(
    spark: SparkSession, out_root: str, database: str = DEFAULT_DATABASE, location: str | None = None
) -> DataFrame:
    """Register the three outputs as external tables and rebuild the partitioned full history."""
    out = out_root.rstrip("/")
    ensure_database(spark, database, location)
    names = []
    for name in MART_NAMES:
        table = f"`{database}`.external_{name}"
        register_external_table(spark, table, f"{out}/{name}")
        names.append((f"external_{name}", table))
    partitioned = f"`{database}`.fulldataset_partitioned"
    replace_partitioned_table(spark.table(f"`{database}`.external_fulldataset"), partitioned)
    names.append(("fulldataset_partitioned", partitioned))
    return table_counts(spark, names)


def export_marts_csv(spark: SparkSession, grouped: DataFrame, path: str) -> DataFrame:
    """Write the grouped totals as CSV with a header, replacing the export; return it read back."""
    write_csv_export(grouped.select("Coordinates", "Province_State", "monthly_cases"), path)
    schema = "Coordinates string, Province_State string, monthly_cases bigint"
    # Labels are stripped of control characters, so this null marker equals none of them, nor the empty string.
    options = {"header": "true", "escape": '"', "nullValue": "\0", "multiLine": "true"}
    return spark.read.schema(schema).options(**options).csv(path)


# Queries over a tables folder: each job on a fresh lake seeded from lake_rows.


def _database_of(work: str) -> str:
    """A database of its own for each run, so no run replaces tables that another result still reads."""
    return f"{DEFAULT_DATABASE}_{work.rsplit('-', 1)[-1]}"


def _seeded_lake(spark: SparkSession, root: str) -> str:
    lake = new_workspace(spark, "lake")
    seed_lake(spark, lake_rows(spark, root), lake)
    return lake


def _versioned_lake(spark: SparkSession, root: str) -> VersionedLake:
    lake = VersionedLake(spark, new_workspace(spark, "versions"))
    lake.replace(lake_rows(spark, root))
    return lake


def _lake_between(spark: SparkSession, lake: str, start, end) -> DataFrame:
    rows = read_lake(spark, lake)
    return rows.where((F.col("report_date") >= date_lit(start)) & (F.col("report_date") <= date_lit(end)))


def backfill_year_query(
    spark: SparkSession, root: str, year: int = 2021, as_of=DEFAULT_AS_OF, on_missing: str = "error"
) -> DataFrame:
    lake = _seeded_lake(spark, root)
    result = backfill_year(spark, LandedTables.read(spark, root), lake, year, as_of, on_missing)
    return _lake_between(spark, lake, result.start, result.end)


def ingest_day_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, on_missing: str = "error") -> DataFrame:
    lake = _seeded_lake(spark, root)
    result = ingest_day(spark, LandedTables.read(spark, root), lake, as_of, on_missing)
    return _lake_between(spark, lake, result.start, result.end)


def resume_backfill_query(
    spark: SparkSession, root: str, year: int = 2021, as_of=DEFAULT_AS_OF, on_missing: str = "skip"
) -> DataFrame:
    """The year's rows after a backfill that may be stopped and started again; readers see none of it until it is whole."""
    lake = _versioned_lake(spark, root)
    result = resume_backfill(spark, LandedTables.read(spark, root), lake, year, as_of, on_missing)
    return lake.read().where(F.col("report_date").between(date_lit(result.start), date_lit(result.end)))


def undo_bad_load_query(
    spark: SparkSession, root: str, first=dt.date(2023, 2, 21), last=dt.date(2023, 3, 10), bad=dt.date(2023, 2, 25)
) -> DataFrame:
    """Daily loads from ``first`` to ``last``, then the load of ``bad`` undone: what each version holds of those dates."""
    first, last, bad = _as_date(first), _as_date(last), _as_date(bad)
    day = dt.timedelta(days=1)
    lake, landed = _versioned_lake(spark, root), LandedTables.read(spark, root).between(first - day, last - day)
    for n in range((last - first).days + 1):
        ingest_day(spark, landed, lake, first + n * day, on_missing="skip")
    lake.undo((bad - first).days + 1)
    rows = lake.read_versions(lake.versions()).where(F.col("report_date").between(date_lit(first - day), date_lit(last - day)))
    return rows.groupBy("version", "report_date").agg(
        F.count("*").alias("row_count"), F.coalesce(F.sum(F.col("Confirmed").cast("bigint")), F.lit(0)).alias("confirmed")
    )


def rebuild_marts_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rebuild_marts(spark, lake_rows(spark, root), new_workspace(spark, "marts"), as_of)


def publish_tables_query(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, database: str | None = None
) -> DataFrame:
    work = new_workspace(spark, "publish")
    rebuild_marts(spark, lake_rows(spark, root), f"{work}/marts", as_of)
    return publish_tables(spark, f"{work}/marts", database or _database_of(work), f"{work}/warehouse")


def fulldataset_partitioned_query(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    work = new_workspace(spark, "partitioned")
    database = database or _database_of(work)
    ensure_database(spark, database, f"{work}/warehouse")
    return replace_partitioned_table(fulldataset(lake_rows(spark, root)), f"`{database}`.fulldataset_partitioned")


def daily_refresh_query(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, database: str | None = None
) -> DataFrame:
    """Ingest the day before ``as_of`` (skipping a missing day), rebuild, publish; return the grouped totals."""
    work = new_workspace(spark, "refresh")
    lake = f"{work}/lake"
    seed_lake(spark, lake_rows(spark, root), lake)
    ingest_day(spark, LandedTables.read(spark, root), lake, as_of, on_missing="skip")
    rebuild_marts(spark, read_lake(spark, lake), f"{work}/marts", as_of)
    publish_tables(spark, f"{work}/marts", database or _database_of(work), f"{work}/warehouse")
    return spark.read.parquet(f"{work}/marts/monthly_cases_grouped")


def catch_up_lake_query(spark: SparkSession, root: str, as_of=dt.date(2023, 3, 10)) -> DataFrame:
    """Load the landed dates that the lake lacks, rebuild the outputs once and return the rows of those dates."""
    work = new_workspace(spark, "catch-up")
    lake = f"{work}/lake"
    seed_lake(spark, lake_rows(spark, root), lake)
    result = catch_up_lake(spark, LandedTables.read(spark, root), lake, as_of)
    rebuild_marts(spark, read_lake(spark, lake), f"{work}/marts", as_of)
    return read_lake(spark, lake).where(F.col("report_date").isin(result.replaced))


def initial_load_from_folder_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load a folder of report files into an empty lake, rebuild and publish the outputs; return the full history.

    The folder is first written from the landed tables: the latest landing of each feed's file name.
    """
    work, landed = new_workspace(spark, "first-load"), LandedTables.read(spark, root)
    land_reports(latest_landings(landed.files), landed.lines, f"{work}/reports").write.parquet(f"{work}/written")
    lake, end = f"{work}/lake", _as_date(as_of) - dt.timedelta(days=1)
    load_dates(spark, ReportFolder(f"{work}/reports", landed.layouts), lake, DEFAULT_START, end, "skip")
    rows = read_lake(spark, lake)
    for row in lake_year_counts(rows).orderBy("year").collect():
        log.info("loaded %d rows for %d", row["row_count"], row["year"])
    rebuild_marts(spark, rows, f"{work}/marts", as_of)
    publish_tables(spark, f"{work}/marts", _database_of(work), f"{work}/warehouse")
    return spark.read.parquet(f"{work}/marts/fulldataset")


def audit_published_totals_query(
    spark: SparkSession, root: str, known_at=dt.datetime(2023, 1, 4, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Recent totals per place as the landings known at ``known_at`` gave them, beside what all landings give."""
    landed, as_of = LandedTables.read(spark, root), known_at.date()
    was_known = F.col("landed_at") <= F.lit(known_at)

    def typed(files: DataFrame) -> DataFrame:
        result = conform_reports(spark, replace(landed, files=files), DEFAULT_START, as_of - dt.timedelta(days=1))
        return saved(result.rows_by_file)

    def totals(rows: DataFrame, name: str) -> DataFrame:
        history = fulldataset(rows.select(*LAKE_COLUMNS))
        return monthly_cases_grouped(history, as_of, DEFAULT_DAYS).withColumnRenamed("monthly_cases", name)

    # Files that did not land again count on both sides, so they are written, read and typed once.
    known, later = typed(landed.files.where(was_known)), latest_landings(landed.files).where(~was_known)
    ids = landed.files.groupBy("feed", "file_name").agg(
        F.max_by("file_id", F.when(was_known, F.col("landed_at"))).alias("file_id"), F.max("landed_at").alias("landed_at")
    )
    replaced = ids.where(~was_known & F.col("file_id").isNotNull()).select("file_id")
    now = join_small(known, saved(replaced), "file_id", "left_anti").unionByName(typed(later))
    both = totals(known, "cases_then").unionByName(totals(now, "cases_now"), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("cases_then", "cases_now")]
    return both.groupBy("Coordinates", "Province_State").agg(*sums)


def export_marts_csv_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    grouped = monthly_cases_grouped(fulldataset(lake_rows(spark, root)), as_of, DEFAULT_DAYS)
    return export_marts_csv(spark, grouped, f"{new_workspace(spark, 'export')}/monthly_cases_grouped_csv")


__all__ = [
    "MissingReportError",
    "LoadResult",
    "load_dates",
    "backfill_year",
    "resume_backfill",
    "ingest_day",
    "rebuild_marts",
    "publish_tables",
    "export_marts_csv",
]
