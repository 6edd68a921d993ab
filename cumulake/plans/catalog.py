"""Publishing outputs to the Spark catalog.

External tables read the output folders with the schema found in the files;
the partitioned copy of the full history is a managed table partitioned by
the UTC day of ``Last_Update``, so dashboard reads filtered on
``update_date`` touch only matching folders.  Every step drops the old
definition first, so publishing can be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulake.functions.scalars import utc_date
from cumulake.sinks.files import by_partition


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name``."""
    df.createOrReplaceTempView(name)
    return df


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent, at ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def register_external_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """(Re)declare ``name`` as an external Parquet table over ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def replace_partitioned_table(df: DataFrame, name: str, ts_col: str = "Last_Update") -> DataFrame:
    """Create or replace ``name``: ``df`` plus ``update_date`` (UTC day of ``ts_col``), partitioned by it."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    dated = by_partition(df.withColumn("update_date", utc_date(ts_col)), "update_date")
    dated.write.mode("overwrite").partitionBy("update_date").saveAsTable(name)
    return spark.table(name)


def table_counts(spark: SparkSession, names: list[tuple[str, str]]) -> DataFrame:
    """One row per ``(label, catalog name)``: the label and the row count read through the catalog."""
    rows = [(label, spark.table(name).count()) for label, name in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")

