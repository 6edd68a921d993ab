"""A lake that keeps every load as a version, switched in one step.

Each load writes its rows, ordered by report date, into a folder of its own, which
never changes again.  A version is a small list that names, for every report date, the load that
holds its rows.  It is written aside and then renamed into place, so readers see the
lake before a load or after it, never half of it, and a stopped load leaves no trace
in what they read.  Older versions stay readable, and one load can be undone alone.

Rows that daily work no longer needs can move to an archive.  One version takes them
out of the daily rows and into the archive, so no stop loses or doubles any.

Loads take turns: two writers at once would each build on the same version, and the
second fails when it finds its number taken.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.operators.joins import join_small
from cumulake.schema import LAKE_COLUMNS, LAKE_SCHEMA
from cumulake.sinks.files import by_partition

DAILY, ARCHIVED = "daily", "archived"
# The names of the loads that hold each report date's rows; a name begins with the kind of rows.
Loads = dict[dt.date, list[str]]


class VersionedLake:
    """The lake under ``uri``, with one version per load; version 0 is the first."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark, self.uri = spark, uri.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.uri}/versions/{name}".rstrip("/"))

    def versions(self) -> list[int]:
        """The numbers of all versions, in order; none for a lake without loads."""
        if not self._files.exists(self._path("")):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(self._path(""))]
        return sorted(int(name.removesuffix(".json")) for name in names if name[0] not in "._")

    def loads(self, version: int | None = None) -> Loads:
        """The loads that hold each report date's rows in a version (the newest by default)."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            return {}
        stream = self._files.open(self._path(f"{version}.json"))
        text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return {dt.date.fromisoformat(day): names for day, names in json.loads(text).items()}

    def _publish(self, loads: Loads) -> int:
        version = max(self.versions(), default=-1) + 1
        aside, final = self._path(f"_{uuid.uuid4().hex}"), self._path(f"{version}.json")
        out = self._files.create(aside, False)
        out.write(bytearray(json.dumps({day.isoformat(): names for day, names in sorted(loads.items())}), "utf-8"))
        out.close()
        if self._files.exists(final) or not self._files.rename(aside, final):
            self._files.delete(aside, False)
            raise RuntimeError(f"version {version} of {self.uri} was written by another load")
        return version

    def _rows(self, loads: Iterable[str]) -> DataFrame:
        """All rows that the named loads wrote, with ``load``."""
        paths = [f"{self.uri}/loads/load={load}" for load in sorted(set(loads))]
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in LAKE_SCHEMA)}, load string"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.uri}/loads").parquet(*paths)

    def _write(self, rows: DataFrame, kind: str) -> tuple[str, dict[dt.date, int]]:
        """Write a load; returns its name and the number of rows of each date that has any."""
        load = f"{kind}-{uuid.uuid4().hex}"
        # Ordered rows let readers skip the row groups of other dates.
        ordered = by_partition(rows.select(*LAKE_COLUMNS), "report_date").sortWithinPartitions("report_date")
        ordered.write.parquet(f"{self.uri}/loads/load={load}")
        # One row per calendar day of the load.
        return load, {r["report_date"]: r["count"] for r in self._rows([load]).groupBy("report_date").count().collect()}

    def replace(self, rows: DataFrame, dates: Iterable[dt.date] | None = None) -> dict[dt.date, int]:
        """Publish a version in which ``dates`` hold just ``rows``; other dates keep theirs.

        ``dates`` are by default those of the rows.  Archived rows of these dates are replaced too.
        Returns the number of rows written for each date that has any.
        """
        dates = None if dates is None else list(dates)
        load, counts = ("", {}) if dates == [] else self._write(rows, DAILY)
        gone = counts if dates is None else dates
        self._publish({day: names for day, names in self.loads().items() if day not in gone} | {day: [load] for day in counts})
        return counts

    def archive(self, daily: DataFrame, archived: DataFrame) -> None:
        """Publish a version with just ``daily`` as daily rows, and ``archived`` added to the archive."""
        held = {day: [name for name in names if name.startswith(ARCHIVED)] for day, names in self.loads().items()}
        for load, counts in (self._write(daily, DAILY), self._write(archived, ARCHIVED)):
            for day in counts:
                held.setdefault(day, []).append(load)
        self._publish({day: names for day, names in held.items() if names})

    def undo(self, version: int) -> int:
        """Publish a version without the load that made ``version``; returns the new version's number.

        The dates that this load replaced get back what they held before it, unless a later load replaced them again.
        """
        before, after, now = self.loads(version - 1) if version else {}, self.loads(version), self.loads()
        for day in before.keys() | after.keys():
            if before.get(day) != after.get(day) == now.get(day):
                now.pop(day, None)
                if day in before:
                    now[day] = before[day]
        return self._publish(now)

    def read(self, version: int | None = None, kind: str = DAILY) -> DataFrame:
        """The daily or archived rows of a version (the newest by default)."""
        return self.read_versions([max(self.versions()) if version is None else version], kind).drop("version")

    def read_versions(self, versions: Iterable[int], kind: str = DAILY) -> DataFrame:
        """The daily or archived rows of several versions, with ``version``; what versions share is read once."""
        held = [(v, day, load) for v in versions for day, names in self.loads(v).items() for load in names if load.startswith(kind)]
        of = self.spark.createDataFrame(held, "version int, report_date date, load string")
        of = of.groupBy("load", "report_date").agg(F.sort_array(F.collect_list("version")).alias("versions"))
        rows = join_small(self._rows(load for _, _, load in held), of, ["load", "report_date"])
        return rows.select(*LAKE_COLUMNS, F.explode("versions").alias("version"))
