"""Place labels: spelling variants and places linked through shared coordinates.

Both queries reduce the lake to its distinct labels first (a map-side
combined aggregate), so the per-label work never grows with the rows:

* :func:`place_name_variants` normalises each distinct label with a vectorised
  pandas UDF (NFKC, full case folding, collapsed white space) and reports the
  normal forms written more than one way;
* :func:`place_identity_resolution` finds the connected components of the
  graph that links coordinate keys reported under one label, over edges that
  are saved once;
* :func:`continuous_history` decides per place and coordinate key which rows form
  one series, and brings that decision back to the rows with a size-checked join.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulake.operators.components import connected_components
from cumulake.operators.joins import join_small
from cumulake.operators.series import SERIES_ORDER, cumulative_to_increment
from cumulake.plans.marts import FULLDATASET_COLUMNS, enrich
from cumulake.sinks.workspace import saved
from cumulake.sources.tables import lake_rows

LABEL = ["Province_State", "Country_Region"]

# Python workers run these functions without importing this package, so
# they are shipped with the job by value instead of by module reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normal_form(text: str) -> str:
    folded = unicodedata.normalize("NFKC", text).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def normal_form(labels: pd.Series) -> pd.Series:
    """NFKC normalisation, full case folding, white-space runs as one space, trimmed."""
    return labels.map(lambda s: None if s is None else _normal_form(s))


def place_name_variants(lake: DataFrame) -> DataFrame:
    """Labels that differ only by case, white space or Unicode form, with their row counts."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in LABEL])
    per_label = (
        lake.select(F.inline(cells))
        .where(F.col("label").isNotNull())
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    normed = per_label.withColumn("normal_form", normal_form("label"))
    variants = normed.groupBy("column", "normal_form").agg(F.count(F.lit(1)).alias("spellings"))
    variants = variants.where(F.col("spellings") >= 2).drop("spellings")
    return normed.join(variants, ["column", "normal_form"]).select("column", "normal_form", "label", "rows")


def place_identity_resolution(placed: DataFrame) -> DataFrame:
    """Labels grouped into places linked by shared coordinate keys.

    ``placed`` has the label columns and ``Coordinates``.  ``component`` is the
    least (binary order) coordinate key reachable from a label, null when it has
    none; ``labels`` counts the labels of that component.  Coordinate keys that
    share a label are linked, so the graph holds keys only, one edge per label
    and key.
    """
    pairs = saved(placed.select(*LABEL, "Coordinates").distinct())
    located = pairs.where(F.col("Coordinates") != "")
    heads = located.groupBy(*LABEL).agg(F.min("Coordinates").alias("head"))
    edges = located.select("Coordinates", F.min("Coordinates").over(Window.partitionBy(*LABEL)).alias("head"))
    linked = connected_components(edges)
    comp = heads.join(linked, F.col("head") == F.col("node"), "left").select(
        *LABEL, F.coalesce("component", "head").alias("component")
    )
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("labels"))
    # A label without coordinates is a place of its own.
    alone = pairs.groupBy(*LABEL).agg(F.max(F.col("Coordinates") != "").alias("located")).where("not coalesce(located, false)")
    nowhere = alone.select(*LABEL, F.lit(None).cast("string").alias("component"), F.lit(1).cast("bigint").alias("labels"))
    return comp.join(sizes, "component").select(*LABEL, "component", F.col("labels").cast("bigint")).unionByName(nowhere)


def continuous_series(dated: DataFrame) -> DataFrame:
    """Which series the rows of each label and coordinate key belong to: ``place``, ``country`` and ``track``.

    ``dated`` has the label columns, ``Coordinates`` and ``report_date``.  Labels with
    the same normal forms are one place.  When a place's coordinate keys follow each
    other, with no report date inside the spans of two, the place moved and is one
    series.  Otherwise they are different locations, and each key is a series.
    """
    key = [*LABEL, "Coordinates"]
    spans = dated.groupBy(*key).agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    named = saved(spans.withColumns({"place": normal_form("Province_State"), "country": normal_form("Country_Region")}))
    per_key = named.groupBy("place", "country", "Coordinates").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("place", "country").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    places = per_key.withColumn("shared", F.coalesce(reached >= F.col("first"), F.lit(False)))
    apart = places.groupBy("place", "country").agg(F.max("shared").alias("apart"))
    track = F.when(F.col("apart"), F.col("Coordinates")).otherwise("")
    return saved(named.join(apart, ["place", "country"]).select(*key, "place", "country", track.alias("track")))


def continuous_history(lake: DataFrame) -> DataFrame:
    """The enriched history with ``Diff`` per place, so a corrected position or spelling starts no new series."""
    dated = enrich(lake, "report_date")
    series = continuous_series(dated)
    keyed = join_small(dated, series, [*LABEL, "Coordinates"])
    order = [*SERIES_ORDER, "report_date"]
    return cumulative_to_increment(keyed, keys=("place", "country", "track"), order_by=order).select(*FULLDATASET_COLUMNS)


def place_name_variants_query(spark: SparkSession, root: str) -> DataFrame:
    return place_name_variants(lake_rows(spark, root))


def place_identity_resolution_query(spark: SparkSession, root: str) -> DataFrame:
    return place_identity_resolution(enrich(lake_rows(spark, root)))


def continuous_history_query(spark: SparkSession, root: str) -> DataFrame:
    return continuous_history(lake_rows(spark, root))
