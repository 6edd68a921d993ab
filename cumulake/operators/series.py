"""Operators on series of cumulative counters.

The central one is :func:`cumulative_to_increment`: a counter minus the
previous row's value within a series.  A plain window partitioned by the
series key sends each series to one task, and one series can be huge (all
rows without coordinates share the key ``''``).  The operator therefore
partitions the window by series *and* time bucket (a UTC day by default), and
stitches the buckets together with a small table holding each bucket's last
value.  A crowded series-day, whose rows may all share one timestamp, is cut into
ranges of the full row order first (:func:`in_buckets`).  So a task holds one
range of one series-day, and the result equals the single-window answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulake.functions.scalars import MICROS_PER_DAY, cutoff_date, utc_date
from cumulake.operators.joins import join_small
from cumulake.sinks.workspace import saved

# Rows of a series-day between two cuts, on average.
RANGE_ROWS = 1 << 22
BUCKET, RANGE = "__bucket", "__range"

# The order of rows within a series: ascending, nulls first, NaN above numbers.
SERIES_ORDER = [
    "Last_Update",
    "Confirmed",
    "Country_Region",
    "Province_State",
    "Deaths",
    "Incident_Rate",
    "Case_Fatality_Ratio",
]


def drop_undated(df: DataFrame, ts_col: str = "Last_Update") -> DataFrame:
    """Rows with a timestamp; applied before any increment is computed."""
    return df.where(F.col(ts_col).isNotNull())


def trailing_days(df: DataFrame, as_of: dt.date | str, days: int = 180, ts_col: str = "Last_Update") -> DataFrame:
    """Rows whose UTC date is on or after ``as_of - days``; there is no upper bound."""
    return df.where(utc_date(ts_col) >= cutoff_date(as_of, days))


def positive_increments(df: DataFrame, col: str = "Diff") -> DataFrame:
    """Rows with a positive increment; zero, negative and null increments go."""
    return df.where(F.col(col) > 0)


def day_bucket(ts_col: str = "Last_Update") -> Column:
    """Whole UTC days since the epoch: the default time bucket of a series window.

    Exact integer floor division, so the bucket is also the UTC date as days
    since the epoch (:func:`cumulake.functions.scalars.utc_date`).
    """
    micros = f"unix_micros(`{ts_col}`)"
    return F.expr(f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}")


def in_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket: Column | None, range_rows: int
) -> tuple[DataFrame, list[str]]:
    """``df`` with the columns that tell which bucket of its series a row is in, and their names.

    About one row in ``range_rows`` is a cut, chosen by a hash of its series and
    order; a bucket's rows lie in the range after the last cut that is not above
    them.  Only crowded buckets get cuts, and where there are none at all the time
    bucket stands alone.  Rows equal in the whole order stay together.
    """
    bucket = day_bucket(order_by[0]) if bucket is None else bucket
    # The explicit not-null filter equals the one that joins on the bucket infer,
    # so branches of a plan share one scan and one exchange.
    data = df.withColumn(BUCKET, bucket).where(F.col(BUCKET).isNotNull())
    place = F.struct(*order_by)
    chosen = data.where(F.pmod(F.xxhash64(*keys, *order_by), F.lit(range_rows)) == 0)
    cuts = saved(chosen.groupBy(*keys, BUCKET).agg(F.sort_array(F.collect_set(place)).alias("__cuts")))
    if cuts.isEmpty():
        return data, [BUCKET]
    # Binary search: steps of halving size over the sorted cuts.
    steps = F.array(*[F.lit(1 << k) for k in range(24, -1, -1)])
    below = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(F.col("__cuts"), at + step - 1) <= place, at + step).otherwise(at),
    )
    cut = join_small(data, cuts, [*keys, BUCKET], "left").withColumn(RANGE, F.when(F.col("__cuts").isNull(), 0).otherwise(below))
    return cut.drop("__cuts"), [BUCKET, RANGE]


def cumulative_to_increment(
    df: DataFrame,
    values: Sequence[str] = ("Confirmed",),
    outputs: Sequence[str] = ("Diff",),
    keys: Sequence[str] = ("Coordinates",),
    order_by: Sequence[str] = SERIES_ORDER,
    bucket: Column | None = None,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Append ``value - previous value`` per series for every counter in ``values``.

    ``keys`` name the series (they must be non-null), ``order_by`` the row
    order inside it.  A series' first row is compared with 0; a null value
    nulls its own increment and the next one.  ``bucket`` must never decrease
    along ``order_by``; it defaults to the UTC day of ``order_by[0]``.  Buckets
    are cut into ranges of about ``range_rows`` rows.

    Plan: one exchange on ``(keys, bucket)`` feeds a window that yields each
    row's predecessor inside its bucket and each bucket's last value.  The
    bucket lasts (one row per series-bucket) are shifted by one bucket along
    the series and joined back on ``(keys, bucket)``, which reuses the same
    partitioning, so only the small bucket table moves again.
    """
    keys = list(keys)
    data, b = in_buckets(df, keys, order_by, bucket, range_rows)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    within = Window.partitionBy(*keys, *b).orderBy(*order)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    data = data.withColumn("__first", F.row_number().over(within) == 1)
    for v in values:
        data = data.withColumn(f"__prev_{v}", F.lag(v).over(within))
        data = data.withColumn(f"__last_{v}", F.last(v).over(whole))

    across = Window.partitionBy(*keys).orderBy(*b)
    carried = data.where("__first").select(
        *keys,
        *b,
        F.lag(F.lit(True), 1, False).over(across).alias("__has_prev"),
        *[F.lag(f"__last_{v}").over(across).alias(f"__carry_{v}") for v in values],
    )

    joined = data.join(carried, on=[*keys, *b], how="inner")
    for v, out in zip(values, outputs):
        previous = F.when(
            F.col("__first"),
            F.when(F.col("__has_prev"), F.col(f"__carry_{v}")).otherwise(F.lit(0)),
        ).otherwise(F.col(f"__prev_{v}"))
        joined = joined.withColumn(out, F.try_subtract(F.col(v), previous.cast(df.schema[v].dataType)))
    return joined.select(*df.columns, *outputs)


def series_neighbours(
    df: DataFrame,
    value: Column,
    before: str = "__before",
    after: str = "__after",
    keys: Sequence[str] = ("Coordinates",),
    order_by: Sequence[str] = SERIES_ORDER,
    bucket: Column | None = None,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Append the nearest earlier and nearest later non-null ``value`` of each row's series.

    The current row is excluded from both.  Like :func:`cumulative_to_increment`,
    the window runs per series-bucket and a small table of per-bucket first
    and last non-null values carries neighbours across buckets.
    """
    keys = list(keys)
    data, b = in_buckets(df, keys, order_by, bucket, range_rows)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    within = Window.partitionBy(*keys, *b).orderBy(*order)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Both neighbours use growing frames (linear); "after" runs in reverse order.
    reverse = Window.partitionBy(*keys, *b).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])

    data = (
        data.withColumn("__v", value)
        .withColumn("__first", F.row_number().over(within) == 1)
        .withColumn("__in_before", F.last("__v", True).over(within.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("__in_after", F.last("__v", True).over(reverse.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("__b_first", F.first("__v", True).over(whole))
        .withColumn("__b_last", F.last("__v", True).over(whole))
    )
    across = Window.partitionBy(*keys).orderBy(*b)
    carried = data.where("__first").select(
        *keys,
        *b,
        F.last("__b_last", True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("__c_before"),
        F.last("__b_first", True)
        .over(Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in b]).rowsBetween(Window.unboundedPreceding, -1))
        .alias("__c_after"),
    )
    joined = data.join(carried, on=[*keys, *b], how="inner")
    return joined.select(
        *df.columns,
        F.coalesce("__in_before", "__c_before").alias(before),
        F.coalesce("__in_after", "__c_after").alias(after),
    )


def row_count(df: DataFrame) -> DataFrame:
    """All rows, repeats and nulls included, as one ``row_count`` value."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Sum of ``col`` per key as a 64-bit integer (partial, then final aggregate)."""
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast("bigint")).alias(alias))
