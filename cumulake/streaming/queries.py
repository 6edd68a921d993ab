"""Structured Streaming jobs over arriving reports and lake rows.

Each job is a streaming ``DataFrame`` (the logic) and a ``run_*`` function
that starts it with a checkpoint, processes what is available and returns
the result read back from its sink.  Restarting a ``run_*`` with the same
checkpoint resumes where the last run stopped: offsets and operator state
live in the checkpoint, and every sink write is either Spark's exactly-once
file sink or keyed by the micro-batch id, so a replayed batch replaces its
own output instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulake.functions.scalars import coordinates_key, date_lit, place_label
from cumulake.operators.conform import (
    latest_landings,
    position_columns,
    positional_fields,
    resolve_headers,
    typed_with_raw,
)
from cumulake.operators.joins import join_small
from cumulake.plans.ingest import DEFAULT_END, DEFAULT_START, LOADABLE
from cumulake.schema import CANONICAL_COLUMNS, LAKE_COLUMNS, LAKE_SCHEMA
from cumulake.sinks.workspace import new_workspace
from cumulake.sources.tables import read_table, table_path
from cumulake.sources.reports import parse_lines

LOCATION = ["Coordinates", "Province_State", "Country_Region"]


def read_table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of a tables folder as a stream, whether it is one file or a folder of files."""
    # A stream takes a plain path for a folder, but a pattern for either.
    return read_stream(spark, f"{table_path(root, name)[:-1]}[t]", schema)


def read_stream(
    spark: SparkSession, folder: str, schema: T.StructType, name_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``name_glob``)."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def _run(spark: SparkSession, query_writer, checkpoint: str) -> None:
    """Process what is available, then stop.

    A new query's state is split into one partition per core of the cluster
    (its default parallelism) rather than the batch shuffle setting; the
    count is recorded in the checkpoint, so restarts keep it.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    try:
        q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    q.awaitTermination()


def _overwrite_each_batch(path: str):
    """A foreachBatch sink that replaces ``path`` with each batch (for complete-mode results)."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


# Latest counts per location and live country totals.


def latest_by_location(rows: DataFrame) -> DataFrame:
    """Per location (coordinates, label, country), its greatest row by update time, count, deaths."""
    located = rows.where(F.col("Last_Update").isNotNull()).select(
        coordinates_key().alias("Coordinates"),
        place_label().alias("Province_State"),
        "Country_Region",
        "Last_Update",
        "Confirmed",
        "Deaths",
    )
    # Struct order compares Last_Update, then Confirmed, then Deaths, nulls lowest.
    latest = located.groupBy(*LOCATION).agg(F.max(F.struct("Last_Update", "Confirmed", "Deaths")).alias("m"))
    return latest.select(*LOCATION, "m.Last_Update", "m.Confirmed", "m.Deaths")


def country_totals(latest: DataFrame) -> DataFrame:
    """Sum of each location's latest counts per country."""
    zero = F.lit(0).cast("bigint")
    return latest.groupBy("Country_Region").agg(
        F.count(F.lit(1)).alias("locations"),
        F.coalesce(F.sum(F.col("Confirmed").cast("bigint")), zero).alias("confirmed"),
        F.coalesce(F.sum(F.col("Deaths").cast("bigint")), zero).alias("deaths"),
    )


def run_latest_by_location(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep the latest counts of every location as the stream advances; return them."""
    writer = latest_by_location(stream).writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out))
    _run(spark, writer, checkpoint)
    return spark.read.parquet(out)


def run_country_totals(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep live country totals of the latest location counts; return them.

    The location state is the streaming aggregate; each micro-batch turns its
    complete, per-location result into country totals, so one stateful
    operator serves both tables.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        country_totals(batch).write.mode("overwrite").parquet(out)

    _run(spark, latest_by_location(stream).writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.parquet(out)


# Distinct rows.


def canonical_doubles(df: DataFrame) -> DataFrame:
    """Replace every NaN by one NaN value and -0.0 by 0.0, so equal numbers compare equal as state keys."""
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f.name)
            out = out.withColumn(
                f.name, F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
            )
    return out


def dedupe_rows(rows: DataFrame, columns: list[str] = LAKE_COLUMNS) -> DataFrame:
    """Each distinct row once (null equals null, NaN equals NaN), remembered across micro-batches."""
    return canonical_doubles(rows.select(*columns)).dropDuplicates(columns)


def run_dedupe(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Write each distinct lake row once to ``out`` (an exactly-once Parquet file sink)."""
    writer = dedupe_rows(stream).writeStream.outputMode("append").format("parquet").option("path", out)
    _run(spark, writer, checkpoint)
    return spark.read.schema(LAKE_SCHEMA).parquet(out)


# Landing counts per hour.


def landing_events(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed files and data lines as one stream; a line may arrive before, with or after its file."""
    return landings.unionByName(lines.select("file_id", "line_no", "line"), allowMissingColumns=True)


def landing_sizes(events: DataFrame) -> DataFrame:
    """When each file landed, how many rows list it and how many lines it has."""
    return events.groupBy("file_id").agg(
        F.min("landed_at").alias("landed_at"), F.count("feed").alias("files"), F.count("line_no").alias("lines")
    )


def landing_counts_hourly(sizes: DataFrame) -> DataFrame:
    """Files and lines landed per UTC hour, by the landing time of the file."""
    counted = sizes.where("landed_at is not null").groupBy(F.window("landed_at", "1 hour")).agg(
        F.sum("files").alias("files"), F.sum("lines").alias("lines")
    )
    return counted.select(F.col("window.start").alias("hour_start"), "files", "lines")


def run_landing_counts_hourly(
    spark: SparkSession, landings: DataFrame, lines: DataFrame, out: str, checkpoint: str
) -> DataFrame:
    """Hourly landing counts; the state is one row per file, so nothing is ever too late to count."""

    def write(sizes: DataFrame, _batch_id: int) -> None:
        landing_counts_hourly(sizes).write.mode("overwrite").parquet(out)

    sizes = landing_sizes(landing_events(landings, lines))
    _run(spark, sizes.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.parquet(out)


# Late rows by update-time window.


def late_row_counts(rows: DataFrame, lateness: str, window: str) -> DataFrame:
    """Rows per ``Last_Update`` window; rows older than the watermark when they arrive are dropped."""
    dated = rows.where(F.col("Last_Update").isNotNull()).withWatermark("Last_Update", lateness)
    counted = dated.groupBy(F.window("Last_Update", window)).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "rows"
    )


def run_late_row_counts(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, lateness: str = "2 days", window: str = "1 day"
) -> DataFrame:
    """Finalised window counts (append mode): a window is written once the watermark passes it."""
    writer = late_row_counts(stream, lateness, window).writeStream.outputMode("append").format("parquet")
    _run(spark, writer.option("path", out), checkpoint)
    return spark.read.schema("window_start timestamp, window_end timestamp, rows bigint").parquet(out)


# Continuous ingest of landed reports.


@dataclass
class IngestFolders:
    """Where a continuous ingest keeps its typed rows, its landing index and lines whose file is yet to come."""

    rows: str
    index: str
    waiting: str


def type_landings(landings: DataFrame, lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Typed canonical rows of some landings, each read by its own header (no rows when incomplete)."""
    resolved = resolve_headers(landings, layouts).where(LOADABLE)
    keys = resolved.select("file_id", "feed", "file_name", "report_date", *position_columns())
    widest = F.greatest(*[F.coalesce(F.col(p), F.lit(0)) for p in position_columns()])
    width = keys.agg(F.max(widest)).first()[0] or len(CANONICAL_COLUMNS)
    joined = join_small(lines.dropDuplicates(["file_id", "line_no"]), keys, "file_id")
    parsed = parse_lines(joined, width)
    picked = parsed.select("file_id", "line_no", "feed", "file_name", "report_date", *positional_fields(F.col("fields")))
    typed = typed_with_raw(picked)
    return typed.select("file_id", "line_no", "feed", "file_name", *LAKE_COLUMNS)


def run_ingest_reports(
    spark: SparkSession,
    landings: DataFrame,
    lines: DataFrame,
    layouts: DataFrame,
    folders: IngestFolders,
    checkpoint: str,
) -> DataFrame:
    """Type landings as they arrive; a later landing of a feed's file replaces the earlier one.

    Every micro-batch records its files in a landing index and writes the typed
    rows of its lines under its batch id.  Lines that arrive before their file
    wait, and are typed with the batch that brings it.  The current copy of a
    file is its latest landing in the index.  A replayed batch overwrites its
    own folders, so a restart neither loses nor doubles rows.
    """

    def up_to(folder: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(folder).where(F.col("batch") <= batch_id)

    def write(batch: DataFrame, batch_id: int) -> None:
        files = batch.where("feed is not null").select(*REPORT_FILES_SCHEMA.names)
        files.write.mode("overwrite").parquet(f"{folders.index}/batch={batch_id}")
        known = up_to(folders.index, batch_id)
        arrived = batch.where("line_no is not null").select(*REPORT_LINES_SCHEMA.names)
        early = join_small(arrived, known.select("file_id"), "file_id", "left_anti")
        early.write.mode("overwrite").parquet(f"{folders.waiting}/batch={batch_id}")
        waited = up_to(folders.waiting, batch_id - 1) if batch_id else arrived.limit(0)
        new = known.where(F.col("batch") == batch_id).select("file_id")
        due = join_small(waited.select(*arrived.columns), new, "file_id", "left_semi")
        typed = type_landings(latest_landings(known.drop("batch")), arrived.unionByName(due), layouts)
        typed.write.mode("overwrite").parquet(f"{folders.rows}/batch={batch_id}")

    _run(spark, landing_events(landings, lines).writeStream.foreachBatch(write), checkpoint)
    return current_ingested_rows(spark, folders)


def current_ingested_rows(spark: SparkSession, folders: IngestFolders) -> DataFrame:
    """The rows of each feed file's latest recorded landing, a line that arrived twice taken once."""
    index = spark.read.parquet(folders.index)
    current = latest_landings(index.drop("batch")).select("file_id")
    rows = join_small(spark.read.parquet(folders.rows), current, "file_id", "left_semi")
    return rows.dropDuplicates(["file_id", "line_no"]).select("feed", "file_name", *LAKE_COLUMNS)



# Queries over a tables folder: each streams its table from the folder into a
# new workspace and returns the final result.

REPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
    ]
)


REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def _lake_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_table_stream(spark, root, "lake_rows", LAKE_SCHEMA)


def stream_latest_by_location_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_workspace(spark, "stream-latest")
    return run_latest_by_location(spark, _lake_stream(spark, root), f"{work}/out", f"{work}/checkpoint")


def stream_country_totals_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_workspace(spark, "stream-totals")
    return run_country_totals(spark, _lake_stream(spark, root), f"{work}/out", f"{work}/checkpoint")


def stream_dedupe_lake_rows_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_workspace(spark, "stream-dedupe")
    return run_dedupe(spark, _lake_stream(spark, root), f"{work}/out", f"{work}/checkpoint")


def stream_late_row_counts_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_workspace(spark, "stream-late")
    return run_late_row_counts(spark, _lake_stream(spark, root), f"{work}/out", f"{work}/checkpoint")


def stream_landing_counts_hourly_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_workspace(spark, "stream-landings")
    landings = read_table_stream(spark, root, "report_files", REPORT_FILES_SCHEMA)
    lines = read_table_stream(spark, root, "report_lines", REPORT_LINES_SCHEMA)
    return run_landing_counts_hourly(spark, landings, lines, f"{work}/out", f"{work}/checkpoint")


def stream_ingest_reports_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_workspace(spark, "stream-ingest")
    landings = read_table_stream(spark, root, "report_files", REPORT_FILES_SCHEMA)
    lines = read_table_stream(spark, root, "report_lines", REPORT_LINES_SCHEMA)
    folders = IngestFolders(f"{work}/rows", f"{work}/index", f"{work}/waiting")
    rows = run_ingest_reports(
        spark, landings, lines, read_table(spark, root, "report_layouts"), folders, f"{work}/checkpoint"
    )
    return rows.where(F.col("report_date").between(date_lit(DEFAULT_START), date_lit(DEFAULT_END)))


# SQL stating the final results (DuckDB dialect, over views named after the tables).

STREAM_LATEST_BY_LOCATION_SQL = """
WITH located AS (
    SELECT CONCAT_WS(',', CAST(Lat AS VARCHAR), CAST(Long_ AS VARCHAR)) AS Coordinates,
           COALESCE(Province_State, Country_Region) AS Province_State, Country_Region,
           Last_Update, Confirmed, Deaths
    FROM lake_rows WHERE Last_Update IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Coordinates, Province_State, Country_Region
                                 ORDER BY Last_Update DESC NULLS LAST, Confirmed DESC NULLS LAST,
                                          Deaths DESC NULLS LAST) AS rn
    FROM located)
SELECT Coordinates, Province_State, Country_Region, Last_Update, Confirmed, Deaths FROM ranked WHERE rn = 1
"""

STREAM_COUNTRY_TOTALS_SQL = f"""
WITH latest AS ({STREAM_LATEST_BY_LOCATION_SQL})
SELECT Country_Region, COUNT(*) AS locations, CAST(COALESCE(SUM(Confirmed), 0) AS BIGINT) AS confirmed,
       CAST(COALESCE(SUM(Deaths), 0) AS BIGINT) AS deaths
FROM latest GROUP BY Country_Region
"""

STREAM_DEDUPE_LAKE_ROWS_SQL = "SELECT DISTINCT * FROM lake_rows"

STREAM_LANDING_COUNTS_HOURLY_SQL = """
WITH per_file AS (SELECT file_id, COUNT(*) AS n FROM report_lines GROUP BY file_id)
SELECT date_trunc('hour', f.landed_at) AS hour_start, COUNT(*) AS files,
       CAST(SUM(COALESCE(p.n, 0)) AS BIGINT) AS lines
FROM report_files f LEFT JOIN per_file p ON f.file_id = p.file_id
GROUP BY date_trunc('hour', f.landed_at)
"""
