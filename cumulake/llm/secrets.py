"""Finding secrets in text with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams:
alternatives, each a set of trigrams that every match must contain.  The index
holds, for the trigrams the rules ask for, which documents contain them.
Intersecting its postings leaves the candidate documents of each rule, and only
those are searched with the expression itself.  A rule without mandatory
trigrams is searched in every document.

All work on texts is done with built-in functions.  The index is written once
to the shared checkpoint folder and holds no text.

Defined results: a null text counts as empty and has no spans.  Spans give code
points, with an exclusive end.  Rows that repeat a document id each keep their
own row; rows without an id are searched for every rule.  Empty tables give
empty results.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulake.llm.common import documents, packed, saved, unpacked
from cumulake.operators.joins import join_small

STRETCH = 128
BLOCK_CHARS = 1000
SPAN = "array<struct<start:int,place:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``min_chars`` characters."""

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# What stands between the lines of a key: white space, also escaped, and quotes or other marks of the text around it.
_GAP = r"(?:\\[nrt]|[^A-Za-z0-9-])*+"
# A private key ends with its END line.  Where that is missing, the key is the base64 text after the header, which
# may be cut off in any line.  Repeats are possessive, so that long texts need no deep recursion.
_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):\x20*+[^\s\\]++)*+"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/=]{{20,}}+)++(?:(?<!=){_GAP}[A-Za-z0-9+/=]++)?+|{_GAP}[A-Za-z0-9+/=]++(?![\s\S]))?+)?+"
)
# Forms that key tools and code hosts publish.
MORE_RULES = (
    Rule("private_key", _KEY),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams; every match of ``pattern`` holds all trigrams of one of them.

    A single empty alternative means that the pattern has no mandatory trigram.
    """
    parser = re._parser

    def literals(tokens) -> list[list[str]]:
        """For each way through ``tokens``, the literal runs it must contain."""
        ways = [[""]]
        for op, value in tokens:
            name = str(op)
            if name == "LITERAL":
                parts, glued = [[chr(value).lower()]], True
            elif name == "SUBPATTERN":
                parts, glued = literals(value[-1]), True
            elif name == "BRANCH":
                parts, glued = [way for branch in value[1] for way in literals(branch)], True
            elif name == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
                parts, glued = [[""], *literals(value[2])], True
            elif name == "MAX_REPEAT" and value[0] >= 1:
                parts, glued = [[*way, ""] if len(way) > 1 or way[0] else ["", ""] for way in literals(value[2])], False
            else:
                parts, glued = [["", ""]], False
            if glued:
                ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in ways for b in parts]
            else:
                ways = [[*a, *b] for a in ways for b in parts]
        return ways

    found = {
        frozenset(run[i : i + 3] for run in way for i in range(len(run) - 2)) for way in literals(parser.parse(pattern))
    }
    return [frozenset()] if frozenset() in found else sorted(found, key=sorted)


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings: one row (``trigram``, ``doc_id``) for each of ``trigrams`` that a document's lower-case text has."""
    wanted = F.array(*[F.when(F.contains(F.col("low"), F.lit(t)), F.lit(t)) for t in trigrams])
    low = docs.select("doc_id", F.lower("text").alias("low"))
    return low.select("doc_id", F.explode(F.array_compact(wanted)).alias("trigram")).distinct()


def candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per document that may match an indexed rule: ``doc_id`` and the ``kinds`` to search."""
    asked = [(r.kind, i, t) for r in rules for i, way in enumerate(trigram_query(r.pattern)) for t in way]
    needed = {(r.kind, i): len(way) for r in rules for i, way in enumerate(trigram_query(r.pattern)) if way}
    # A few trigrams per rule, so the query is part of the plan.
    by_trigram = F.create_map(
        *[
            x
            for t in sorted({t for *_, t in asked})
            for x in (F.lit(t), F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(i).alias("way")) for k, i, u in asked if u == t]))
        ]
    )
    counts = F.create_map(*[x for (k, i), n in needed.items() for x in (F.lit(f"{k}/{i}"), F.lit(n))])
    hits = postings.select("doc_id", F.inline(by_trigram[F.col("trigram")])).groupBy("doc_id", "kind", "way").count()
    full = hits.where(F.col("count") == counts[F.concat_ws("/", "kind", "way")])
    return full.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def before_each(values: Column, op: Callable[[Column, Column], Column]) -> Column:
    """For each of the whole numbers in ``values``, ``op`` folded over 0 and those before it.

    Arrays grow by copying, so the results are built in stretches and then joined.
    """

    def fold(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda done, x: F.concat(done, F.array(op(F.element_at(done, -1), x))))

    def of_stretches(stretches: Column) -> Column:
        totals = F.transform(stretches, lambda part: F.aggregate(part, F.lit(0), op))
        return _let(
            fold(totals, F.lit(0)),
            lambda starts: F.flatten(F.transform(stretches, lambda part, i: F.slice(fold(part, F.get(starts, i)), 1, F.size(part)))),
        )

    def stretches(of: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(of), F.lit(1)), F.lit(STRETCH))
        return F.transform(firsts, lambda first: F.slice(of, first, F.lit(STRETCH)))

    return _let(values, lambda of: _let(stretches(of), of_stretches))


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """Leftmost non-overlapping matches of ``rule`` in ``text``, without those too short, as an array of spans."""
    gaps = F.split(text, rule.pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sizes = F.transform(
        F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value")),
        lambda part: F.struct(
            F.length(part["gap"]).alias("gap"), F.coalesce(F.length(part["hit"]), F.lit(0)).alias("hit"), F.length(part["value"]).alias("value")
        ),
    )

    def spans(sizes: Column) -> Column:
        ends = before_each(F.transform(sizes, lambda part: part["gap"] + part["hit"]), lambda a, b: a + b)
        placed = F.filter(F.arrays_zip(sizes.alias("size"), ends.alias("at")), lambda part: part["size"]["value"] >= rule.min_chars)

        def span(part: Column) -> Column:
            begin = part["at"] + part["size"]["gap"]
            end = begin + part["size"]["hit"]
            return F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))

        return F.transform(placed, span)

    return _let(sizes, spans)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with ``spans``, the secrets of each text in text order."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for ways in queries.values() for way in ways for t in way})
    out = docs
    if trigrams:
        indexed = [r for r in rules if all(queries[r.kind])]
        found = saved(candidates(trigram_index(docs, trigrams), indexed))
        found = found.select(F.col("doc_id").alias("_of"), F.col("kinds").alias("_kinds"))
        out = join_small(docs, found, F.col("doc_id") == F.col("_of"), "left")
    text, spans = F.coalesce("text", F.lit("")), []
    for place, rule in enumerate(rules):
        indexed = all(queries[rule.kind])
        may = F.col("doc_id").isNull() | F.array_contains("_kinds", rule.kind) if indexed else F.lit(True)
        spans.append(
            F.when(may & text.rlike(rule.pattern), rule_spans(text, rule, place)).otherwise(F.array().cast(SPAN))
        )
    return out.withColumn("spans", F.sort_array(F.concat(*spans))).drop("_of", "_kinds")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other texts stay as they are."""
    # Pieces are cut from short blocks, since finding a place in a long text means reading all before it.
    blocks = F.regexp_extract_all("text", F.lit(f"[\\s\\S]{{1,{BLOCK_CHARS}}}"), F.lit(0))

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(x / BLOCK_CHARS).cast("int") for x in (start, end))
        held = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.when(end > start, F.substring(held, start % BLOCK_CHARS + 1, end - start)).otherwise("")

    def shown(blocks: Column, spans: Column) -> Column:
        """What stands before each span, with the mask, unless an earlier span covers its start."""
        reached = before_each(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        parts = F.transform(
            F.arrays_zip(spans.alias("span"), reached.alias("at")),
            lambda p: F.when(p["span"]["start"] >= p["at"], F.concat(cut(blocks, p["at"], p["span"]["start"]), F.lit(mask))).otherwise(""),
        )
        rest = cut(blocks, F.array_max(F.transform(spans, lambda s: s["end"])), F.length("text"))
        return F.concat(F.array_join(parts, ""), rest)

    hidden = _let(blocks, lambda blocks: shown(blocks, F.col("spans")))
    masked = F.when(F.size("spans") > 0, hidden).otherwise(F.col("text"))
    found = find_secrets(packed(docs, "doc_id", "text"), rules)
    return unpacked(found.withColumn("text", masked), docs, "doc_id", "text")


def find_secrets_query(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base kinds, and all spans."""
    found = find_secrets(documents(spark, root, "doc_id", "text"))
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    kinds = F.col("spans.kind")
    counts = [F.size(F.filter(kinds, F.lit(r.kind).__eq__)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select(
        "doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
