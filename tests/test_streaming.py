import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cumulake.plans import ingest
from cumulake.streaming import queries as sq
from oracle import assert_same, spark_rows
from cumulake.schema import LAKE_SCHEMA


def split_table(root, table, parts, order_seed=7, sort_by=None):
    """Cut a table into ``parts`` pieces (shuffled, or in ``sort_by`` order), types kept."""
    data = pq.read_table(os.path.join(root, f"{table}.parquet"))
    if sort_by:
        order = pc.sort_indices(data, sort_keys=[(sort_by, "ascending")])
        data = data.take(order)
        bounds = [i * data.num_rows // parts for i in range(parts + 1)]
        chunks = [data.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    else:
        idx = np.random.default_rng(order_seed).permutation(data.num_rows)
        chunks = [data.take(pa.array(idx[i::parts])) for i in range(parts)]
    return tempfile.mkdtemp(prefix="cumulake-stream-in-"), chunks


def land(folder, chunks, upto, table):
    for i, chunk in enumerate(chunks[:upto]):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(chunk, path)


def work():
    return tempfile.mkdtemp(prefix="cumulake-stream-work-")


@pytest.mark.parametrize("run,sql", [
    (sq.run_latest_by_location, sq.STREAM_LATEST_BY_LOCATION_SQL),
    (sq.run_country_totals, sq.STREAM_COUNTRY_TOTALS_SQL),
    (sq.run_dedupe, sq.STREAM_DEDUPE_LAKE_ROWS_SQL),
])
def test_lake_streams_resume_and_ignore_arrival_order(spark, odd, run, sql):
    folder, chunks = split_table(odd, "lake_rows", 6)
    w = work()
    land(folder, chunks, 3, "lake_rows")
    run(spark, sq.read_stream(spark, folder, LAKE_SCHEMA, max_files=1), f"{w}/out", f"{w}/ck")
    land(folder, chunks, 6, "lake_rows")
    result = run(spark, sq.read_stream(spark, folder, LAKE_SCHEMA, max_files=1), f"{w}/out", f"{w}/ck")
    assert_same(result, odd, sql)


@pytest.fixture(scope="module")
def many_files(spark, odd):
    """The odd rows with each table in several files, as Spark writes it."""
    root = tempfile.mkdtemp(prefix="cumulake-tables-")
    for name in ("lake_rows", "report_files", "report_lines", "report_layouts"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_country_totals_of_a_table_in_several_files(spark, odd, many_files):
    assert_same(sq.stream_country_totals_query(spark, many_files), odd, sq.STREAM_COUNTRY_TOTALS_SQL)
    assert sq.stream_dedupe_lake_rows_query(spark, many_files).count() > 0


def test_latest_counts_of_a_table_in_several_files(spark, odd, many_files):
    assert_same(sq.stream_latest_by_location_query(spark, many_files), odd, sq.STREAM_LATEST_BY_LOCATION_SQL)


def test_landing_counts_hourly_of_tables_in_several_files(spark, odd, many_files):
    assert_same(sq.stream_landing_counts_hourly_query(spark, many_files), odd, sq.STREAM_LANDING_COUNTS_HOURLY_SQL)


def test_ingest_of_tables_in_several_files(spark, odd, many_files):
    rows = sq.stream_ingest_reports_query(spark, many_files)
    assert rows.count() == sq.stream_ingest_reports_query(spark, odd).count() > 0


def test_landing_counts_hourly_matches_sql(spark, sf001):
    assert_same(sq.stream_landing_counts_hourly_query(spark, sf001), sf001, sq.STREAM_LANDING_COUNTS_HOURLY_SQL)


def test_ingest_stream_equals_batch_load_after_restart(spark, sf0001):
    folder, files = split_table(sf0001, "report_files", 4, sort_by="landed_at")
    # Lines in any order: many arrive before their file, many after it.
    _, lines = split_table(sf0001, "report_lines", 4)
    layouts, w = ingest.LandedTables.read(spark, sf0001).layouts, work()
    folders = sq.IngestFolders(f"{w}/rows", f"{w}/index", f"{w}/waiting")
    for upto in (2, 4):
        land(folder, files, upto, "report_files")
        land(folder, lines, upto, "report_lines")
        streams = [
            sq.read_stream(spark, folder, schema, f"{name}*", max_files=2)
            for name, schema in (("report_files", sq.REPORT_FILES_SCHEMA), ("report_lines", sq.REPORT_LINES_SCHEMA))
        ]
        result = sq.run_ingest_reports(spark, *streams, layouts, folders, f"{w}/ck")
        counts = sq.run_landing_counts_hourly(spark, *streams, f"{w}/hourly", f"{w}/ck-hourly")
    batch = ingest.conform_reports_query(spark, sf0001)
    assert spark_rows(result.drop("feed", "file_name")) == spark_rows(batch)
    assert_same(counts, sf0001, sq.STREAM_LANDING_COUNTS_HOURLY_SQL)


def test_late_rows_are_dropped_behind_the_watermark(spark, odd):
    schema = pq.read_schema(os.path.join(odd, "lake_rows.parquet"))
    folder, w = tempfile.mkdtemp(prefix="cumulake-stream-in-"), work()
    # The row of 5 January arrives when those up to 18 January are final.
    for days in ([10, 20], [5, 19, 30], [31]):
        rows = [{"Country_Region": "X", "Last_Update": dt.datetime(2021, 1, d, 12)} for d in days]
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, f"{days[0]:02d}.parquet"))
        stream = sq.read_stream(spark, folder, LAKE_SCHEMA, max_files=1)
        counted = sq.run_late_row_counts(spark, stream, f"{w}/out", f"{w}/ck", lateness="2 days", window="1 day")
    assert {r.window_start.day: r.rows for r in counted.collect()} == {10: 1, 19: 1, 20: 1}
