"""Finding personal data by bootstrapped contextual extraction.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are
the seeds.  The two words before a seed are a lexical pattern.  Patterns and the
identifiers seen after them form a graph, which is scored in rounds: a pattern is
trusted for a kind when enough different known identifiers of that kind follow it
and hardly any of another kind, or numbers that cannot be of that kind.  Unknown
identifiers that could be do not speak against it.  An identifier that follows
trusted patterns becomes known itself and counts in the next round.  Identifiers
discovered this way, such as phone numbers written without a country code or
addresses written with ``[at]``, are reported as ``likely_phone`` and so on.  They may
span several words.

Texts are read once, whole.  The graph has one row per pattern and identifier,
wherever and however often they occur.

Defined results: a null text counts as empty.  Spans give code points, with an
exclusive end.  Rows that repeat a document id each keep their own spans.  Empty
tables give empty results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.llm.common import documents, saved

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Groups of digits, also over several words, or else a word with a digit; identifiers have several digits.
NUMBERED = re.compile(
    r"(?<![^\x20\x09-\x0D])(?:"
    r"[.,;:!?\[{<\"']*+(?P<groups>[+(]{0,2}[0-9](?:[\x20()./-]{0,3}[0-9])*)(?=[.,;:!?()\[\]{}<>\"']*+(?:[\x20\x09-\x0D]|\Z))"
    r"|[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*)"
)
# An address with its sign spelt out, as in "name [at] example.org" or "name(at)example(dot)org".
SPELT = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(](?i:at)[\])]\x20?"
    r"[A-Za-z0-9-]+(?:(?:\.|\x20?[\[(](?i:dot)[\])]\x20?)[A-Za-z0-9-]+)+"
)
QUOTES = ".,;:!?()[]{}<>\"'"
MENTION = "struct<start:int,end:int,kind:string,identifier:string,pattern:string>"

ROUNDS = 3
MIN_KNOWN = 5
MIN_SHARE = 0.8
ROWS_OUT = 1000


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def well_formed(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the well-formed personal data in ``text``, each kind on its own, in text order."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        begin = at - len(text[done:at]) + len(text[done:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            found.append((begin, domain.end(), "email"))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def mentions(text: str) -> list[dict]:
    """Well-formed personal data and other identifiers in ``text`` (those have no kind), with the words before."""
    spans = well_formed(text)
    others = [m.span() for m in SPELT.finditer(text)] if "at]" in (lower := text.lower()) or "at)" in lower else []
    for m in NUMBERED.finditer(text):
        begin, end = m.span("groups")
        if begin < 0:
            begin = m.start() + len(m[0]) - len(m[0].lstrip(QUOTES))
            end = m.end() - len(m[0]) + len(m[0].rstrip(QUOTES))
        elif text[begin] == "(" and ")" not in m["groups"]:
            begin += 1
        if end - begin >= 6 and len(_digits(text[begin:end])) >= 4:
            others.append((begin, end))
    found, k, covered = list(spans), 0, -1
    for begin, end in sorted(others):
        while k < len(spans) and spans[k][0] < end:
            covered, k = max(covered, spans[k][1]), k + 1
        if begin >= covered:
            found.append((begin, end, None))
            covered = end
    return [
        {
            "start": begin,
            "end": end,
            "kind": kind,
            "identifier": text[begin:end],
            "pattern": " ".join(text[max(0, begin - 64) : begin].lower().split()[-2:]),
        }
        for begin, end, kind in found
    ]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32()), *[(c, pa.string()) for c in ("kind", "identifier", "pattern")]])
    )
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_OUT):
            part = batch.slice(at, ROWS_OUT)
            found = [mentions(t or "") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], names=["doc_id", "mentions"])


def _could_be(kind: str) -> Column:
    """Whether an ``identifier`` that is not well-formed could still be of that kind."""
    digits = F.regexp_count("identifier", F.lit("[0-9]"))
    return {
        "email": F.col("identifier").rlike(r"(?i)[\[(]at[\])]"),
        "ip": F.regexp_count("identifier", F.lit("[.:]")) >= 3,
        "card": digits.between(12, 19),
        "phone": digits.between(7, 15),
    }[kind]


def discover(
    graph: DataFrame, rounds: int = ROUNDS, min_known: int = MIN_KNOWN, min_share: float = MIN_SHARE
) -> DataFrame:
    """Identifiers that trusted patterns reveal: ``identifier`` and the ``kind`` it is likely to be.

    ``graph`` has distinct rows of ``pattern``, ``identifier`` and ``kind`` (null where unknown).
    """
    open_ones = graph.where("kind is null").select("pattern", "identifier")
    known, found = graph, None
    for _ in range(rounds):
        votes = [
            F.struct(
                F.lit(k).alias("kind"),
                F.count_if(F.col("kind") == k).alias("known"),
                F.count_if(F.coalesce(F.col("kind") != k, ~_could_be(k))).alias("against"),
            )
            for k in KINDS
        ]
        trusted = (
            known.where("pattern <> ''")
            .groupBy("pattern")
            .agg(F.array(*votes).alias("votes"))
            .select("pattern", F.inline("votes"))
            .withColumn("share", F.col("known") / (F.col("known") + F.col("against")))
            .where((F.col("known") >= min_known) & (F.col("share") >= min_share))
        )
        fits = F.coalesce(*[F.when(F.col("kind") == k, _could_be(k)) for k in KINDS])
        now = saved(
            open_ones.join(trusted, "pattern")
            .where(fits)
            .groupBy("identifier")
            .agg(F.max_by("kind", F.struct("share", "known", "kind")).alias("kind"))
        )
        count = now.count()
        if found is not None and count == found[1]:
            break
        found = now, count
        if not count:
            break
        known = graph.where("kind is not null").unionByName(open_ones.join(now, "identifier", "left"))
    return found[0]


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``base``, the well-formed spans, and ``likely``, those discovered."""
    row = F.monotonically_increasing_id().alias("row")
    read = saved(docs.select("doc_id", "text").mapInArrow(_read, f"doc_id long, mentions array<{MENTION}>").select(row, "*"))
    each = read.select("row", F.inline("mentions"))
    graph = saved(each.select("pattern", "identifier", "kind").distinct())
    likely = (
        each.where("kind is null")
        .drop("kind")
        .join(discover(graph, **options), "identifier")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end", F.concat(F.lit("likely_"), "kind").alias("kind"))).alias("likely"))
    )
    base = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(m["start"], m["end"], m["kind"]))
    return read.select("row", "doc_id", base.alias("base")).join(likely, "row", "left").drop("row")


def _text_of(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the well-formed kinds, and all spans."""
    found = find_personal_data(documents(spark, root, "doc_id", "text"))
    order = F.array(*[F.lit(k) for k in KINDS])

    def placed(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"),
                F.when(F.array_contains(order, s["kind"]), F.array_position(order, s["kind"])).otherwise(99).alias("place"),
                s["kind"].alias("kind"),
                s["end"].alias("end"),
            ),
        )

    every = F.when(F.col("likely").isNull(), placed(F.col("base"))).otherwise(
        F.sort_array(F.concat(placed(F.col("base")), placed(F.col("likely"))))
    )
    kinds = F.col("base.kind")
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_text_of(F.col("base")), 256).alias("base_sha256"), _text_of(every).alias("spans")
    )
