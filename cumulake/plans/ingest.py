"""Loading landed reports: conformance through files, header checks and audits.

The landed tables hold one row per report file (``report_files``: feed, file
name, landing time, header) and one per data line (``report_lines``).
:func:`conform_reports` writes each landing as the CSV file it was
(``feed/file_name``, gzip when the name ends in ``.gz``), reads the files back
in one positional scan and maps every file by its own header.  Report files
that already lie in a folder (:class:`ReportFolder`) are read the same way.  The
audits below work on the same header resolution, so they agree with the load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulake.functions.scalars import MICROS_PER_DAY, date_lit
from cumulake.operators.conform import (
    apply_schema,
    landing_rank,
    latest_landings,
    position_columns,
    positional_fields,
    resolve_headers,
    typed_with_raw,
    with_report_date,
)
from cumulake.operators.joins import join_small
from cumulake.schema import CANONICAL_COLUMNS, CANONICAL_TYPES, LAKE_COLUMNS, LAKE_SCHEMA
from cumulake.sinks.landing import report_file_rows, write_text_files
from cumulake.sinks.workspace import new_workspace, saved, stored
from cumulake.sources.reports import decoded_path, first_lines, number_lines, parse_lines, read_landed_reports
from cumulake.sources.tables import read_table

DEFAULT_START = dt.date(2020, 1, 22)
DEFAULT_END = dt.date(2023, 3, 9)
# Files that a load reads: their date has a layout, and they have its columns.
LOADABLE = "status = 'ok' and layout is not null"


@dataclass
class LandedTables:
    """The landed report tables of one tables folder."""

    files: DataFrame
    lines: DataFrame
    layouts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> LandedTables:
        return cls(
            read_table(spark, root, "report_files"),
            read_table(spark, root, "report_lines"),
            read_table(spark, root, "report_layouts"),
        )

    def dated_files(self, start, end) -> DataFrame:
        """The landings whose file-name date lies in ``[start, end]``, with ``report_date``."""
        return files_in_range(self.files, start, end)

    def between(self, start, end) -> LandedTables:
        """The landings dated ``[start, end]`` alone, read once for several loads of that range."""
        files = saved(self.dated_files(start, end).drop("report_date"))
        return LandedTables(files, saved(join_small(self.lines, files.select("file_id"), "file_id", "left_semi")), self.layouts)

    def conform(self, start, end) -> ConformResult:
        return conform_reports(self.files.sparkSession, self, start, end)


@dataclass
class ReportFolder:
    """Report files at ``root/<feed>/<file name>``, plain or gzip, and the layouts to read them by."""

    root: str
    layouts: DataFrame

    def read(self, start, end) -> ReadReports:
        """The files named for ``[start, end]``, each opened once; what follows reads the stored lines."""
        lines = stored(number_lines(self.layouts.sparkSession, self.root, _names_between(start, end)), "report-lines")
        return ReadReports(self.root, saved(first_lines(lines)), lines, self.layouts)

    def conform(self, start, end) -> ConformResult:
        """As :func:`conform_reports`, for the files as they lie in the folder."""
        return self.read(start, end).conform(start, end)


@dataclass
class ReadReports:
    """Report files of a folder as tables: ``files`` with their headers, and their numbered ``lines``."""

    root: str
    files: DataFrame
    lines: DataFrame
    layouts: DataFrame

    def dated_files(self, start, end) -> DataFrame:
        """The files whose name's date lies in ``[start, end]``, with ``report_date`` and ``header``."""
        return files_in_range(self.files, start, end)

    def conform(self, start, end) -> ConformResult:
        """As :func:`conform_reports`, for these files."""
        files = self.dated_files(start, end).drop("report_date").withColumn("file_id", F.lit(None).cast("long"))

        def data_lines(keys: DataFrame, width: int) -> DataFrame:
            keys = keys.withColumnRenamed("n", "first").drop("header")
            return join_small(parse_lines(self.lines, width), keys, ["feed", "file_name"]).where("n <> first")

        return _conformed(resolve_headers(files, self.layouts), self.root, data_lines, "n")


@dataclass
class ConformResult:
    """Typed rows of a load (also with the ``file_id`` they come from), the landings it rejected and where the files went."""

    rows: DataFrame
    rows_by_file: DataFrame
    rejected: DataFrame
    resolved: DataFrame
    landing_root: str


def _names_between(start, end) -> str:
    """A glob for the names of report files dated ``[start, end]``."""
    first, last = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in (start, end))
    days = (first + dt.timedelta(days=i) for i in range((last - first).days + 1))
    return "*{" + ",".join(f"{d:%m-%d-%Y}" for d in days) + "}*"


def files_in_range(files: DataFrame, start, end) -> DataFrame:
    """Landings whose file-name date lies in ``[start, end]``, with ``report_date``."""
    dated = with_report_date(files)
    return dated.where((F.col("report_date") >= date_lit(start)) & (F.col("report_date") <= date_lit(end)))


def land_reports(files: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Write each landing in ``files`` as ``root/<feed>/<file_name>`` (lazily; one row per file)."""
    rel = F.concat_ws("/", "feed", "file_name")
    return write_text_files(report_file_rows(files, lines, rel), root)


def _empty_lake(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LAKE_SCHEMA)


def conform_reports(
    spark: SparkSession,
    landed: LandedTables,
    start=DEFAULT_START,
    end=DEFAULT_END,
    landing_root: str | None = None,
) -> ConformResult:
    """Typed canonical rows of every landed report whose file-name date is in ``[start, end]``.

    Only the latest landing of a feed's file name counts.  Files are written
    to ``landing_root`` (a new folder under the checkpoint folder by default)
    and read back with their headers; a file lacking a column its layout
    needs, or dated before the first layout, is listed in ``rejected`` and loads no rows.
    """
    chosen = latest_landings(files_in_range(landed.files, start, end))
    resolved = resolve_headers(chosen.drop("report_date"), landed.layouts)
    root = landing_root or new_workspace(spark, "landing")
    written = land_reports(chosen, landed.lines, root)
    summary_path = f"{root}-written"
    written.write.mode("overwrite").parquet(summary_path)
    headings = spark.read.parquet(summary_path).select("file_id", "headings")

    def data_lines(keys: DataFrame, width: int) -> DataFrame:
        return read_landed_reports(spark, root, keys, width)

    return _conformed(join_small(resolved, headings, "file_id", "left"), root, data_lines, "headings")


def _conformed(
    resolved: DataFrame, root: str, data_lines: Callable[[DataFrame, int], DataFrame], *keep: str
) -> ConformResult:
    """Typed rows of the files under ``root`` that ``resolved`` lists, each mapped by its own header.

    ``data_lines`` gives the ``fields`` of all data lines, joined with the files' keys, which have the columns ``keep`` too.
    """
    complete = resolved.where(LOADABLE)
    width = complete.agg(F.max(F.greatest(*[F.coalesce(F.col(p), F.lit(0)) for p in position_columns()]))).first()[0]
    if not width:
        rows = _empty_lake(resolved.sparkSession).withColumn("file_id", F.lit(None).cast("long"))
    else:
        keys = complete.select("feed", "file_name", "file_id", "header", "report_date", *keep, *position_columns())
        mapped = data_lines(keys, int(width))
        rows = apply_schema(mapped.select(*positional_fields(F.col("fields")), "report_date", "file_id"), keep=["report_date", "file_id"])
    rejected = resolved.where(f"not ({LOADABLE})").select(
        "file_id", "feed", "file_name", "report_date", "layout", "missing"
    )
    return ConformResult(rows.select(*LAKE_COLUMNS), rows, rejected, resolved, root)


def counted_lines(landed: LandedTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The lines a load counts, typed in place, keeping ``file_id`` and ``line_no``.

    Lines of the latest landings in range whose header is complete, a row
    stored twice taken once; ``raw_<c>`` holds each canonical field's
    stripped text and ``<c>`` its typed value.
    """
    complete = counted_files(landed, start, end)
    keys = complete.select("file_id", "feed", "report_date", *position_columns())
    width = complete.agg(F.max(F.greatest(*[F.coalesce(F.col(p), F.lit(0)) for p in position_columns()]))).first()[0]
    lines = join_small(landed.lines.dropDuplicates(["file_id", "line_no"]), keys, "file_id")
    parsed = parse_lines(lines, int(width or 1))
    picked = parsed.select("file_id", "feed", "report_date", "line_no", *positional_fields(F.col("fields")))
    return typed_with_raw(picked)


def quarantine_bad_fields(counted: DataFrame) -> DataFrame:
    """Every present field that typing turned into null (strings never qualify)."""
    typed_columns = [c for c in CANONICAL_COLUMNS if CANONICAL_TYPES[c] != "string"]
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"raw_{c}").alias("raw_value"),
                (F.col(f"raw_{c}").isNotNull() & F.col(c).isNull()).alias("bad"),
            )
            for c in typed_columns
        ]
    )
    exploded = counted.select("file_id", "line_no", F.inline(cells))
    return exploded.where("bad").select("file_id", "line_no", "column", "raw_value")


def counted_files(landed: LandedTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The files a load counts: the latest landings in range whose header is complete."""
    chosen = latest_landings(files_in_range(landed.files, start, end))
    return resolve_headers(chosen.drop("report_date"), landed.layouts).where(LOADABLE)


def typing_quality_by_file(files: DataFrame, counted: DataFrame) -> DataFrame:
    """Per counted file: lines loaded, and how many lost a timestamp, count or other field (0 for a file without lines)."""
    typed_columns = [c for c in CANONICAL_COLUMNS if CANONICAL_TYPES[c] != "string"]
    bad = sum(
        (F.when(F.col(f"raw_{c}").isNotNull() & F.col(c).isNull(), 1).otherwise(0) for c in typed_columns),
        F.lit(0),
    )
    per_file = counted.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("Last_Update").isNull(), 1)).alias("null_last_update"),
        F.count(F.when(F.col("Confirmed").isNull(), 1)).alias("null_confirmed"),
        F.count(F.when(F.col("Deaths").isNull(), 1)).alias("null_deaths"),
        F.sum(bad).cast("bigint").alias("bad_fields"),
    )
    return files.select("file_id", "feed", "report_date").join(per_file, "file_id", "left").na.fill(0)


def validate_report_headers(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every landing's header checked against the layout of its report date."""
    return resolve_headers(files, layouts).select(
        "file_id", "feed", "file_name", "report_date", "layout", "has_bom", "missing", "extra", "status"
    )


def missing_report_dates(files: DataFrame) -> DataFrame:
    """Report dates each feed skipped between its first and last landed file."""
    dated = with_report_date(files).where(F.col("report_date").isNotNull())
    present = dated.select("feed", "report_date").distinct()
    span = present.groupBy("feed").agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    calendar = span.select("feed", F.explode(F.sequence("lo", "hi")).alias("report_date"))
    return calendar.join(present, ["feed", "report_date"], "left_anti")


def reporting_lag_by_feed(files: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """How many hours after the reported day ends each feed's first landings arrive."""
    dated = with_report_date(files)
    first = dated.groupBy("feed", "file_name").agg(
        F.min("landed_at").alias("landed_at"), F.first("report_date").alias("report_date")
    )
    day_end = (F.unix_date("report_date") + 1).cast("bigint") * F.lit(MICROS_PER_DAY)
    lag = (F.unix_micros("landed_at") - day_end) / F.lit(3_600_000_000.0)
    return first.withColumn("lag", lag).groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("lag").alias("min_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
        F.avg("lag").alias("avg_lag_hours"),
        F.count(F.when(F.col("lag") > float(late_hours), 1)).alias("late_files"),
    )


def reconcile_relanded_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """First against latest landing of every file that arrived more than once: line multisets compared."""
    per_file = files.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min_by("file_id", "landed_at").alias("first_file_id"),
        F.max_by("file_id", "landed_at").alias("last_file_id"),
    )
    pairs = per_file.where(F.col("landings") >= 2).drop("landings")
    both = F.array(
        F.struct(F.col("first_file_id").alias("file_id"), F.lit(1).alias("side")),
        F.struct(F.col("last_file_id").alias("file_id"), F.lit(2).alias("side")),
    )
    sides = pairs.select("feed", "file_name", F.inline(both))
    distinct_lines = lines.dropDuplicates(["file_id", "line_no"])
    per_text = join_small(distinct_lines, sides, "file_id").groupBy("feed", "file_name", "line").agg(
        F.count(F.when(F.col("side") == 1, 1)).alias("n1"), F.count(F.when(F.col("side") == 2, 1)).alias("n2")
    )
    diff = per_text.groupBy("feed", "file_name").agg(
        F.sum("n1").alias("first_lines"),
        F.sum("n2").alias("last_lines"),
        F.sum(F.greatest(F.col("n1") - F.col("n2"), F.lit(0))).alias("only_in_first"),
        F.sum(F.greatest(F.col("n2") - F.col("n1"), F.lit(0))).alias("only_in_last"),
    )
    out = pairs.join(diff, ["feed", "file_name"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "feed",
        "file_name",
        "first_file_id",
        "last_file_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("first_lines", "last_lines", "only_in_first", "only_in_last")],
    )


def compare_lake_with_landed(lake: DataFrame, landed_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per report date in both the lake and the landed files: multiset differences of rows.

    Both sides are tagged and grouped by all ten columns (null equals null,
    NaN equals NaN under grouping), so no row-by-row join is needed.
    """
    lake_dates = lake.select("report_date").distinct()
    landed_dates = with_report_date(files).select("report_date").distinct()
    dates = lake_dates.join(landed_dates, "report_date")
    tagged = lake.select(*LAKE_COLUMNS, F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        landed_rows.select(*LAKE_COLUMNS, F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    tagged = tagged.join(dates, "report_date", "left_semi")
    per_row = tagged.groupBy(*LAKE_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    per_date = per_row.groupBy("report_date").agg(
        F.sum("a").alias("lake_count"),
        F.sum("b").alias("landed_count"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("only_in_lake"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("only_in_landed"),
    )
    out = dates.join(per_date, "report_date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "report_date",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("lake_count", "landed_count", "only_in_lake", "only_in_landed")],
    )


def archive_raw_reports(spark: SparkSession, files: DataFrame, lines: DataFrame, archive_root: str) -> DataFrame:
    """Store every landing as ``feed/<year>/MM-DD-YYYY.csv.gz`` and read the archive back.

    A repeated landing of a file name gets the suffix ``.<n>`` (n = 2, 3, ...)
    before ``.csv.gz``.  Returns one row per landing: ``file_id``, the path
    written and ``line_count``, the data lines read back from the file.
    """
    ranked = landing_rank(with_report_date(files))
    stem = F.date_format("report_date", "MM-dd-yyyy")
    name = F.when(F.col("landing") == 1, F.concat(stem, F.lit(".csv.gz"))).otherwise(
        F.concat(stem, F.lit("."), F.col("landing").cast("string"), F.lit(".csv.gz"))
    )
    rel = F.concat_ws("/", "feed", F.coalesce(F.year("report_date").cast("string"), F.lit("undated")), name)
    written = write_text_files(report_file_rows(ranked, lines, rel), archive_root)
    summary_path = f"{archive_root.rstrip('/')}-written"
    written.write.mode("overwrite").parquet(summary_path)
    summary = spark.read.parquet(summary_path)
    back = spark.read.option("lineSep", "\n").text(f"{archive_root.rstrip('/')}/*/*").select(decoded_path().alias("p"))
    tail = F.concat_ws("/", *[F.element_at(F.split("p", "/"), i) for i in (-3, -2, -1)])
    counts = back.groupBy(tail.alias("rel")).agg((F.count(F.lit(1)) - 1).alias("line_count"))
    keyed = summary.withColumn(
        "rel", F.concat_ws("/", *[F.element_at(F.split("path", "/"), i) for i in (-3, -2, -1)])
    )
    return keyed.join(counts, "rel", "left").select(
        "file_id", "path", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")
    )


# Queries over a tables folder.


def conform_reports_query(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return conform_reports(spark, LandedTables.read(spark, root), start, end).rows


def quarantine_bad_fields_query(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The quarantined fields, written as a table of their own; the typed rows keep nulls in their place."""
    table = f"{new_workspace(spark, 'quarantine')}/bad_fields"
    quarantine_bad_fields(counted_lines(LandedTables.read(spark, root), start, end)).write.parquet(table)
    return spark.read.parquet(table)


def typing_quality_by_file_query(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    landed = LandedTables.read(spark, root)
    return typing_quality_by_file(counted_files(landed, start, end), counted_lines(landed, start, end))


def validate_report_headers_query(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables.read(spark, root)
    return validate_report_headers(t.files, t.layouts)


def missing_report_dates_query(spark: SparkSession, root: str) -> DataFrame:
    return missing_report_dates(read_table(spark, root, "report_files"))


def reporting_lag_by_feed_query(spark: SparkSession, root: str) -> DataFrame:
    return reporting_lag_by_feed(read_table(spark, root, "report_files"))


def reconcile_relanded_files_query(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables.read(spark, root)
    return reconcile_relanded_files(t.files, t.lines)


def compare_lake_with_landed_query(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables.read(spark, root)
    first, last = with_report_date(t.files).agg(F.min("report_date"), F.max("report_date")).first()
    landed_rows = conform_reports(spark, t, first or DEFAULT_START, last or DEFAULT_END).rows
    return compare_lake_with_landed(read_table(spark, root, "lake_rows"), landed_rows, t.files)


def archive_raw_reports_query(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables.read(spark, root)
    return archive_raw_reports(spark, t.files, t.lines, new_workspace(spark, "archive"))



# SQL stating what the audits return (DuckDB dialect, over views named after
# the tables).

_REPORT_DATE_SQL = r"CAST(try_strptime(regexp_extract(file_name, '(\d{2}-\d{2}-\d{4})', 1), '%m-%d-%Y') AS DATE)"

MISSING_REPORT_DATES_SQL = f"""
WITH present AS (SELECT DISTINCT feed, {_REPORT_DATE_SQL} AS report_date FROM report_files),
span AS (SELECT feed, MIN(report_date) AS lo, MAX(report_date) AS hi FROM present GROUP BY feed),
calendar AS (SELECT feed, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS report_date FROM span)
SELECT feed, report_date FROM calendar
EXCEPT
SELECT feed, report_date FROM present
"""

REPORTING_LAG_BY_FEED_SQL = f"""
WITH first_landing AS (SELECT feed, file_name, MIN(landed_at) AS landed_at, {_REPORT_DATE_SQL} AS report_date
                       FROM report_files GROUP BY feed, file_name),
lags AS (SELECT feed, (epoch_us(landed_at) - epoch_us(CAST(report_date AS TIMESTAMP) + INTERVAL 1 DAY)) / 3600000000.0 AS lag
         FROM first_landing)
SELECT feed, COUNT(*) AS files, MIN(lag) AS min_lag_hours, MAX(lag) AS max_lag_hours, AVG(lag) AS avg_lag_hours,
       COUNT(*) FILTER (WHERE lag > 48) AS late_files
FROM lags GROUP BY feed
"""

RECONCILE_RELANDED_FILES_SQL = """
WITH pairs AS (SELECT feed, file_name, arg_min(file_id, landed_at) AS first_file_id,
                      arg_max(file_id, landed_at) AS last_file_id
               FROM report_files GROUP BY feed, file_name HAVING COUNT(*) >= 2),
lines AS (SELECT DISTINCT file_id, line_no, line FROM report_lines),
first_side AS (SELECT p.feed, p.file_name, l.line, COUNT(*) AS n FROM pairs p JOIN lines l ON l.file_id = p.first_file_id
               GROUP BY p.feed, p.file_name, l.line),
last_side AS (SELECT p.feed, p.file_name, l.line, COUNT(*) AS n FROM pairs p JOIN lines l ON l.file_id = p.last_file_id
              GROUP BY p.feed, p.file_name, l.line),
both_sides AS (SELECT COALESCE(a.feed, b.feed) AS feed, COALESCE(a.file_name, b.file_name) AS file_name,
                      COALESCE(a.n, 0) AS n1, COALESCE(b.n, 0) AS n2
               FROM first_side a FULL OUTER JOIN last_side b
                 ON a.feed = b.feed AND a.file_name = b.file_name AND a.line = b.line)
SELECT p.feed, p.file_name, p.first_file_id, p.last_file_id,
       CAST(COALESCE(SUM(n1), 0) AS BIGINT) AS first_lines, CAST(COALESCE(SUM(n2), 0) AS BIGINT) AS last_lines,
       CAST(COALESCE(SUM(greatest(n1 - n2, 0)), 0) AS BIGINT) AS only_in_first,
       CAST(COALESCE(SUM(greatest(n2 - n1, 0)), 0) AS BIGINT) AS only_in_last
FROM pairs p LEFT JOIN both_sides s ON p.feed = s.feed AND p.file_name = s.file_name
GROUP BY p.feed, p.file_name, p.first_file_id, p.last_file_id
"""

_SOURCE_OF = ", ".join(
    f"MAX(source_column) FILTER (WHERE canonical_column = '{c}') AS s_{c}" for c in CANONICAL_COLUMNS
)

VALIDATE_REPORT_HEADERS_SQL = f"""
WITH layouts AS (SELECT layout, MIN(first_date) AS first_date, MAX(last_date) AS last_date,
                        list(source_column) AS sources, {_SOURCE_OF}
                 FROM report_layouts GROUP BY layout),
files AS (SELECT file_id, feed, file_name, {_REPORT_DATE_SQL} AS report_date,
                 starts_with(header, chr(65279)) AS has_bom,
                 string_split(regexp_replace(header, '^' || chr(65279), ''), ',') AS names
          FROM report_files),
checked AS (
    SELECT f.file_id, f.feed, f.file_name, f.report_date, l.layout, f.has_bom,
           COALESCE(list_filter(list_value({", ".join(f"l.s_{c}" for c in CANONICAL_COLUMNS)}),
                                lambda s: s IS NOT NULL AND NOT list_contains(f.names, s)), []) AS missing,
           COALESCE(list_filter(f.names, lambda n: NOT list_contains(l.sources, n)), []) AS extra
    FROM files f LEFT JOIN layouts l
      ON f.report_date >= l.first_date AND (l.last_date IS NULL OR f.report_date <= l.last_date))
SELECT file_id, feed, file_name, report_date, layout, has_bom, missing, extra,
       CASE WHEN len(missing) = 0 THEN 'ok' ELSE 'missing_columns' END AS status
FROM checked
"""
