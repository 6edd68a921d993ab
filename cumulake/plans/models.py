"""Analytical models over the history: waves, location clusters, anomalies, revision risk.

Each model reduces the history to a bounded table before any window or
iterative step: per-country days, distinct positions or per-location
statistics.  Fitting uses Spark MLlib (distributed k-means and logistic
regression); per-location medians use ``percentile_approx`` sketches, which
combine map-side with bounded memory per key.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulake.functions.scalars import date_lit, utc_date
from cumulake.operators.joins import join_small
from cumulake.sinks.workspace import saved, stored
from cumulake.operators.series import positive_increments, series_neighbours
from cumulake.plans.history import current_status, daily_new_cases, spread_to_next_day
from cumulake.plans.marts import DEFAULT_AS_OF, fulldataset
from cumulake.sources.tables import lake_rows


def country_daily_positive(full: DataFrame) -> DataFrame:
    """Positive cases per country and day, every day from the country's first to last, gaps 0."""
    daily = (
        positive_increments(full)
        .groupBy("Country_Region", utc_date("Last_Update").alias("Date"))
        .agg(F.sum(F.col("Diff").cast("bigint")).alias("cases"))
    )
    spread = spread_to_next_day(daily, "Country_Region")
    cases = F.when(F.col("Date") == F.col("__origin"), F.col("cases")).otherwise(F.lit(0).cast("bigint"))
    return spread.select("Country_Region", "Date", cases.alias("cases"))


def wave_segmentation(full: DataFrame, share_of_peak: float = 0.1, min_days: int = 7) -> DataFrame:
    """Each country's epidemic waves: runs of days whose 7-day average is at least a share of its peak.

    A wave starts on the first day the trailing 7-day average reaches
    ``share_of_peak`` times the country's highest average and ends on the
    last day before it falls below; runs shorter than ``min_days`` are left
    out.  ``peak_date`` is the wave's day with the highest average (earliest
    on ties).
    """
    daily = country_daily_positive(full)
    by_day = Window.partitionBy("Country_Region").orderBy("Date")
    smooth = daily.withColumn("avg_7d", F.avg("cases").over(by_day.rowsBetween(-6, 0)))
    smooth = smooth.withColumn("peak", F.max("avg_7d").over(Window.partitionBy("Country_Region")))
    active = (F.col("avg_7d") > 0) & (F.col("avg_7d") >= F.lit(float(share_of_peak)) * F.col("peak"))
    flagged = smooth.withColumn("active", active)
    starts = flagged.withColumn(
        "start", F.col("active") & ~F.coalesce(F.lag("active").over(by_day), F.lit(False))
    )
    numbered = starts.withColumn("wave", F.sum(F.col("start").cast("int")).over(by_day))
    waves = numbered.where("active").groupBy("Country_Region", "wave").agg(
        F.min("Date").alias("start_date"),
        F.max_by("Date", F.struct(F.col("avg_7d"), (-F.unix_date("Date")).alias("earlier"))).alias("peak_date"),
        F.max("Date").alias("end_date"),
        F.max("avg_7d").alias("peak_avg_7d"),
        F.sum("cases").alias("cases"),
        F.count(F.lit(1)).alias("days"),
    )
    waves = waves.where(F.col("days") >= int(min_days))
    renumber = Window.partitionBy("Country_Region").orderBy("start_date")
    return waves.select(
        "Country_Region",
        F.row_number().over(renumber).cast("int").alias("wave"),
        "start_date",
        "peak_date",
        "end_date",
        "peak_avg_7d",
        "cases",
    )


def location_clusters(lake: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Reporting positions grouped into ``k`` regions by k-means on the unit sphere.

    Positions are the distinct finite (``Lat``, ``Long_``) pairs; clustering
    points on the sphere keeps neighbours across the date line together.
    Each row carries its cluster, the cluster centre and the cluster's size.
    """
    spark = lake.sparkSession
    finite = F.col("Lat").isNotNull() & F.col("Long_").isNotNull() & ~F.isnan("Lat") & ~F.isnan("Long_")
    inside = (F.abs("Lat") <= 90) & (F.abs("Long_") <= 180)
    points = lake.where(finite & inside).select("Lat", "Long_").distinct()
    lat, lon = F.radians("Lat"), F.radians("Long_")
    xyz = points.select(
        "Lat",
        "Long_",
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )
    n = xyz.count()
    if n == 0:
        return spark.createDataFrame(
            [], "Lat double, Long_ double, Coordinates string, cluster int, center_lat double, center_lon double, locations bigint"
        )
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=max(1, min(int(k), n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("locations"))
    centers = [(i, *c.tolist()) for i, c in enumerate(model.clusterCenters())]
    center_rows = spark.createDataFrame(centers, "cluster int, cx double, cy double, cz double").select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("center_lon"),
    )
    out = join_small(assigned, saved(center_rows.join(sizes, "cluster")), "cluster")
    return out.select(
        "Lat",
        "Long_",
        F.concat_ws(",", F.col("Lat").cast("string"), F.col("Long_").cast("string")).alias("Coordinates"),
        F.col("cluster").cast("int").alias("cluster"),
        "center_lat",
        "center_lon",
        "locations",
    )


def report_anomaly_model(full: DataFrame, threshold: float = 6.0, accuracy: int = 10_000) -> DataFrame:
    """Days whose net new cases are far from their location's usual daily reports.

    The model per location (coordinate key and label) is the median of its
    daily net new cases and the median absolute deviation from it, both from
    ``percentile_approx`` sketches.  ``score`` is the deviation in robust
    standard units (MAD times 1.4826, at least 1); days with ``|score|``
    above ``threshold`` are returned for review, downward revisions included.
    """
    daily = saved(daily_new_cases(full).where(F.col("new_cases").isNotNull()))
    key = ["Coordinates", "Province_State"]
    medians = daily.groupBy(*key).agg(F.percentile_approx("new_cases", 0.5, accuracy).alias("median"))
    with_m = join_small(daily, saved(medians), key)
    mads = with_m.groupBy(*key).agg(
        F.percentile_approx(F.abs(F.col("new_cases") - F.col("median")), 0.5, accuracy).alias("mad")
    )
    scored = join_small(with_m, saved(mads), key)
    scale = F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(1.0))
    scored = scored.withColumn("score", (F.col("new_cases") - F.col("median")) / scale)
    return scored.where(F.abs("score") > float(threshold)).select(
        *key,
        "Date",
        "new_cases",
        F.col("median").cast("double").alias("median"),
        F.col("mad").cast("double").alias("mad"),
        "score",
    )


REVISION_FEATURES = ["log_confirmed", "log_change", "was_revision", "revision_rate", "log_rows"]


def revision_training_rows(full: DataFrame) -> DataFrame:
    """Rows with a known next count and the model's features; ``revised`` is the label."""
    known = F.when(F.col("Confirmed").isNotNull(), F.struct(F.col("Confirmed").alias("c")))
    near = series_neighbours(full, known, "b", "a").where(F.col("Confirmed").isNotNull())
    key = ["Coordinates", "Province_State"]
    per_place = full.groupBy(*key).agg(
        F.avg((F.col("Diff") < 0).cast("double")).alias("revision_rate"),
        F.count(F.lit(1)).alias("rows"),
    )
    rows = join_small(near, saved(per_place), key)
    return rows.select(
        *key,
        "Last_Update",
        "Confirmed",
        F.log1p(F.greatest(F.col("Confirmed"), F.lit(0)).cast("double")).alias("log_confirmed"),
        F.log1p(F.abs(F.coalesce(F.col("Diff"), F.lit(0))).cast("double")).alias("log_change"),
        (F.coalesce(F.col("Diff"), F.lit(0)) < 0).cast("double").alias("was_revision"),
        F.coalesce(F.col("revision_rate"), F.lit(0.0)).alias("revision_rate"),
        F.log1p(F.col("rows").cast("double")).alias("log_rows"),
        F.when(F.col("a.c").isNotNull(), (F.col("a.c") < F.col("Confirmed")).cast("double")).alias("revised"),
    )


def revision_risk_model(full: DataFrame, as_of=DEFAULT_AS_OF, holdout_days: int = 28) -> DataFrame:
    """The chance that each location's latest report is revised downward by the next one.

    A logistic regression is fitted on rows dated before ``as_of -
    holdout_days`` whose next count is known (label: the next count is
    lower).  Every location's latest row (as in ``current_status``) is then
    scored.  The history is read several times, so it is stored first.
    """
    full = stored(full, "revision-history")
    rows = stored(revision_training_rows(full), "revision-rows")
    assembler = VectorAssembler(inputCols=REVISION_FEATURES, outputCol="features")
    train = rows.where(F.col("revised").isNotNull() & (utc_date("Last_Update") < F.date_sub(date_lit(as_of), int(holdout_days))))
    model = LogisticRegression(featuresCol="features", labelCol="revised", maxIter=50, regParam=0.01).fit(
        assembler.transform(train)
    )
    latest = saved(current_status(full).select("Coordinates", "Province_State", "Last_Update"))
    candidates = join_small(rows, latest, ["Coordinates", "Province_State", "Last_Update"], "left_semi")
    scored = model.transform(assembler.transform(candidates))
    risk = vector_to_array("probability")[1]
    best = Window.partitionBy("Coordinates", "Province_State").orderBy(F.col("Confirmed").desc_nulls_last())
    out = scored.select("Coordinates", "Province_State", "Last_Update", "Confirmed", risk.alias("risk"))
    return out.withColumn("n", F.row_number().over(best)).where("n = 1").drop("n")


# Queries over a tables folder.


def wave_segmentation_query(spark: SparkSession, root: str) -> DataFrame:
    return wave_segmentation(fulldataset(lake_rows(spark, root)))


def location_clusters_query(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return location_clusters(lake_rows(spark, root), k)


def report_anomaly_model_query(spark: SparkSession, root: str) -> DataFrame:
    return report_anomaly_model(fulldataset(lake_rows(spark, root)))


def revision_risk_model_query(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revision_risk_model(fulldataset(lake_rows(spark, root)), as_of)

