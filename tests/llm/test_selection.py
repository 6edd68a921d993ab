"""Quality scores, hard negatives and resampling, against held-out labels and plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulake.llm import negatives, quality, resampling
from made_up import docs, no_docs, odd_rows, texts

__all__ = ["docs", "no_docs", "odd_rows", "texts"]


# Quality


def test_quality_tells_held_out_texts_apart(spark, sf001):
    got = quality.score_quality_query(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = got.join(labels, "doc_id").where("held_out and quality is not null").collect()
    good, bad = ([r.score for r in rows if r.quality == k] for k in (1, 0))
    assert np.mean([x > y for x in good for y in bad]) >= 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.93
    assert all(r.predicted == (r.score >= 0.3) for r in rows)


def test_quality_of_odd_rows_and_missing_labels(spark, docs, no_docs):
    marked = "doc_id long, good boolean"
    both = spark.createDataFrame([(1, True), (4, False), (37, True), (40, False), (19, None), (None, True)], marked)
    for labels, score in ((both, None), (both.where("good"), 0.75), (both.limit(0), 0.5)):
        model = quality.fit_quality(docs, labels)
        rows = quality.with_quality(docs, model).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert score is None or all(r.score == pytest.approx(score) for r in rows)
    assert quality.score_quality(no_docs, both).count() == 0


def test_every_piece_of_a_long_text_counts():
    kinds = [b"".join(f"{word}{i} ".encode() for i in range(4000)) for word in ("plain", "odd$$")]
    dictionaries = tuple(quality.train_dictionary([k[i : i + 512] for i in range(0, len(k), 512)]) for k in kinds)
    start, end = kinds[0], kinds[0] + 3 * kinds[1]
    data = np.frombuffer(start + end, dtype=np.uint8)
    ahead = quality.measures(data, np.array([0, len(start), len(data)]), dictionaries)[:, 0]
    assert ahead[0] < 0 < ahead[1]


# Hard negatives


def _whole(vector, length):
    return [math.floor(256 * float(x)) for x in vector] + [0] * (length - len(vector))


def _hard_negatives(rows, is_anchor, least=80):
    """Rows of (id, vector, label) scored one by one."""
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    length = max((len(v) for _, v, _ in usable), default=0)
    usable = [(i, _whole(v, length), label) for i, v, label in usable]
    out = []
    for k, (anchor, vector, label) in enumerate(usable):
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for n, (i, v, other) in enumerate(usable) if n != k)
            for score, positive, _ in [s for s in scored if s[2]][:5]:
                hard = [s for s in scored if not s[2] and -least * score <= -100 * s[0] <= -100 * score][:5]
                out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_equal_scoring_one_by_one(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(12)
    rows = [(i, (centre + rng.normal(0, 0.4, 12)).tolist(), int(i % 10 == 3) + 2 * int(i % 50 == 7)) for i in range(300)]
    rows += [rows[0], rows[20], rows[3], (1001, rows[9][1], 1), (1002, rows[9][1], 0), (1003, rows[9][1][:5], 1), (1004, [900.0] * 12, 0)]
    rows += [(1005, None, 0), (1006, [float("nan")] * 12, 0), (1007, [None] * 12, 1), (1010, rows[1][1], None), (None, rows[1][1], 1), (1020, [], 1)]
    schema = "vec_id long, embedding array<double>, label int, row string, score int, planes int"
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], schema).repartition(3)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(negatives, "TOGETHER", 3)
    expected = _hard_negatives(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect())) == expected
    for none in (df.limit(0), df.where("label is null"), df.where("vec_id % 10 <> 0")):
        assert negatives.mine_hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size", [3, 300, 2**26])
def test_table_scores_are_inner_products(size):
    rng = np.random.default_rng(size)
    anchors, rows = (rng.integers(-size, size + 1, (n, 16)) for n in (9, 50))
    packed = negatives.bit_planes(rows, size.bit_length() + 1)
    assert (negatives.from_planes(packed) == rows).all()
    assert (negatives.scores(anchors, packed) == anchors @ rows.T).all()


# Resampling

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def _buckets(text, longest, buckets):
    words = _WORD.findall((text or "").translate(_LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def _resampled(rows, target, percent, least, buckets, longest):
    found = [(i, *_buckets(text, longest, buckets)) for i, text in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in _buckets(text, longest, buckets)[1])
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    out = []
    for i, n_words, f in found:
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out.append((i, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    order = sorted((-r[4], r[0]) for r in out if r[1] >= least)
    ranks = {}
    for rank, (_, i) in enumerate(order[: len(order) * percent // 100], 1):
        ranks.setdefault(i, []).append(rank)
    return sorted((i, f, w, s, ranks[i].pop(0) if ranks.get(i) else 0) for i, _, f, w, s in out)


@pytest.mark.parametrize("percent, longest", [(10, 1), (40, 2), (100, 3), (0, 1)])
def test_resampling_equals_plain_python(spark, docs, odd_rows, monkeypatch, percent, longest):
    monkeypatch.setattr(resampling, "BLOCK", 1000)
    target = [odd_rows[4][1], "One two, three", None]
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, 1, 50, longest).collect()
    expected = _resampled([r[:2] for r in odd_rows], target, percent, 1, 50, longest)
    assert sorted((*r[:4], r[4] or 0) for r in got) == expected


def test_resampling_without_documents_ids_or_targets(spark, docs, no_docs):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(no_docs, none).count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert {(r.score, r["rank"]) for r in resampling.resample(nameless, none, 100, 0).collect()} == {(None, None)}


def test_the_cutoff_is_found_in_uneven_partitions(spark):
    rng = np.random.default_rng(2)
    rows = [(int(x), i % 7, i) for i, x in enumerate(rng.integers(0, 40, 500))]
    keys = spark.createDataFrame(rows, "behind long, doc_id long, row long").repartitionByRange(5, "behind").sortWithinPartitions(*resampling.KEY).cache()
    for wanted in (1, 2, 250, 499, 500):
        assert resampling.cutoff_key(keys, wanted) == sorted(rows)[wanted - 1]
    assert resampling.cutoff_key(keys, 0) is None and resampling.cutoff_key(keys, 501) is None
