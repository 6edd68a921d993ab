"""Conforming raw report layouts to the canonical schema, and typing them.

Two ways in:

* a report read with its header names (one layout, one header order) goes
  through :func:`conform_layout` - one ``select`` per layout;
* landed files with differing headers are read *by position* and mapped per
  file: :func:`resolve_headers` turns each landing's header into the 1-based
  position of every canonical column's source field, and
  :func:`positional_fields` picks those fields.  A file's header decides its
  mapping, so reordered columns can never swap values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulake.functions.scalars import report_date_from_name
from cumulake.functions.typing import strip_field, type_field
from cumulake.schema import BUILTIN_LAYOUTS, CANONICAL_COLUMNS, CANONICAL_TYPES

BOM = "﻿"
LAYOUT_MAPPINGS = {name: mapping for name, _first, _last, mapping in BUILTIN_LAYOUTS}


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The named columns in order; a missing name is an analysis error."""
    return df.select(*[_q(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns ``old -> new``."""
    return df.withColumnsRenamed(dict(mapping))


def pad_missing_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add every absent column of ``names`` as a null string."""
    for n in names:
        if n not in df.columns:
            df = df.withColumn(n, F.lit(None).cast("string"))
    return df


def conform_layout(df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ("report_date",)) -> DataFrame:
    """One ``select`` from a layout's source names to the nine canonical columns.

    ``mapping`` is ``{source header name: canonical column}``; canonical
    columns the layout lacks become null strings, other input columns are
    dropped, and a missing source column fails the analysis.
    """
    by_canonical = {canonical: source for source, canonical in mapping.items()}
    cols = [
        _q(by_canonical[c]).alias(c) if c in by_canonical else F.lit(None).cast("string").alias(c)
        for c in CANONICAL_COLUMNS
    ]
    return df.select(*cols, *[_q(k) for k in keep if k in df.columns])


def conform_v1(df: DataFrame) -> DataFrame:
    """Layout v1: five columns, three renamed; position and rates padded."""
    return conform_layout(df, LAYOUT_MAPPINGS["v1"])


def conform_v2(df: DataFrame) -> DataFrame:
    """Layout v2: seven columns, five renamed; rates padded."""
    return conform_layout(df, LAYOUT_MAPPINGS["v2"])


def conform_v3(df: DataFrame) -> DataFrame:
    """Layout v3: seven canonical columns; rates padded."""
    return conform_layout(df, LAYOUT_MAPPINGS["v3"])


def conform_v4(df: DataFrame) -> DataFrame:
    """Layout v4: nine columns, both rates renamed."""
    return conform_layout(df, LAYOUT_MAPPINGS["v4"])


def conform_v5(df: DataFrame) -> DataFrame:
    """Layout v5: the nine canonical columns unchanged."""
    return conform_layout(df, LAYOUT_MAPPINGS["v5"])


def apply_schema(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Type the nine canonical text columns; bad values become null, rows stay."""
    keep = [c for c in df.columns if c not in CANONICAL_COLUMNS] if keep is None else list(keep)
    typed = [
        type_field(strip_field(_q(c).cast("string")), CANONICAL_TYPES[c]).alias(c) for c in CANONICAL_COLUMNS
    ]
    return df.select(*typed, *[_q(k) for k in keep])


def union_reports(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; duplicates stay."""
    return reduce(DataFrame.unionByName, dfs)


# Landed files: one row per landing in ``report_files``.


def with_report_date(files: DataFrame) -> DataFrame:
    """Landings with the report date taken from the ``MM-DD-YYYY`` file name."""
    return files.withColumn("report_date", report_date_from_name("file_name"))


def latest_landings(files: DataFrame) -> DataFrame:
    """The latest landing of every feed and file name; earlier landings are superseded."""
    payload = F.struct(*[c for c in files.columns if c not in ("feed", "file_name")])
    latest = files.groupBy("feed", "file_name").agg(F.max_by(payload, F.col("landed_at")).alias("l"))
    return latest.select("feed", "file_name", "l.*").select(*files.columns)


def landing_rank(files: DataFrame) -> DataFrame:
    """Landings with a ``report_date``, numbered 1, 2, ... by ``landed_at`` within each feed and date."""
    w = Window.partitionBy("feed", "report_date").orderBy("landed_at", "file_id")
    return files.withColumn("landing", F.row_number().over(w))


def layout_ranges(layouts: DataFrame) -> DataFrame:
    """One row per layout: its report-date range and ``{canonical: source}`` map."""
    return layouts.groupBy("layout").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.map_from_entries(F.collect_list(F.struct("canonical_column", "source_column"))).alias("mapping"),
    )


def resolve_headers(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per landing: report date, layout, header checks and source positions.

    Adds ``report_date``, ``layout``, ``has_bom``, ``names`` (the header split
    on commas, byte-order mark removed), ``missing`` (layout source columns
    absent from the header, in canonical order), ``extra`` (header names the
    layout does not use, in header order), ``status`` (``ok`` or
    ``missing_columns``) and ``pos_<canonical>``: the 1-based field position
    of each canonical column's source (0 when the header lacks it, null when
    the layout has no such column).
    """
    # The layouts table is a fixed handful of rows, so it is broadcast.
    ranges = F.broadcast(layout_ranges(layouts))
    dated = with_report_date(files)
    in_range = (dated["report_date"] >= ranges["first_date"]) & (
        ranges["last_date"].isNull() | (dated["report_date"] <= ranges["last_date"])
    )
    joined = dated.join(ranges, in_range, "left").drop("first_date", "last_date")

    header = F.col("header")
    has_bom = header.startswith(BOM)
    names = F.split(F.regexp_replace(header, f"^{BOM}", ""), ",", -1)
    mapping = F.col("mapping")
    sources = F.array_compact(F.array(*[mapping[c] for c in CANONICAL_COLUMNS]))
    empty = F.array().cast("array<string>")
    missing = F.coalesce(F.filter(sources, lambda s: ~F.array_contains(F.col("names"), s)), empty)
    extra = F.coalesce(F.filter(F.col("names"), lambda n: ~F.array_contains(F.map_values(mapping), n)), empty)
    out = joined.withColumn("has_bom", has_bom).withColumn("names", names)
    out = out.withColumn("missing", missing).withColumn("extra", extra)
    out = out.withColumn("status", F.when(F.size("missing") == 0, "ok").otherwise("missing_columns"))
    for c in CANONICAL_COLUMNS:
        out = out.withColumn(f"pos_{c}", F.when(mapping[c].isNotNull(), F.array_position("names", mapping[c]).cast("int")))
    return out.drop("mapping")


def position_columns() -> list[str]:
    return [f"pos_{c}" for c in CANONICAL_COLUMNS]


def positional_fields(fields: Column) -> list[Column]:
    """The nine canonical raw fields picked from ``fields`` by the row's ``pos_*`` columns."""
    return [
        F.when(F.col(f"pos_{c}") > 0, F.try_element_at(fields, F.col(f"pos_{c}"))).alias(c)
        for c in CANONICAL_COLUMNS
    ]


def typed_with_raw(df: DataFrame) -> DataFrame:
    """Add ``raw_<c>`` (stripped text) and ``<c>`` (typed value) for each canonical column."""
    out = df
    for c in CANONICAL_COLUMNS:
        out = out.withColumn(f"raw_{c}", strip_field(F.col(c)))
    for c in CANONICAL_COLUMNS:
        out = out.withColumn(c, type_field(F.col(f"raw_{c}"), CANONICAL_TYPES[c]))
    return out
