"""Near-duplicate texts and vectors, components and repeated passages, against brute force."""

import itertools

import numpy as np
import pytest

from cumulake.llm import jaccard, substrings, vectors
from cumulake.sources.tables import read_table
from made_up import docs, no_docs, odd_rows, texts

__all__ = ["docs", "no_docs", "odd_rows", "texts"]


def _words(text):
    return (text or "").encode().split()


def _components(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def _grams(text, n=5):
    w = _words(text)
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def _check_jaccard(df):
    rows = [tuple(r) for r in df.select("doc_id", "text").collect()]
    grams = [(i, _grams(t)) for i, t in rows]
    links = [
        (a, b)
        for (a, (i, x)), (b, (j, y)) in itertools.combinations(enumerate(grams), 2)
        if x and len(x & y) >= 0.8 * len(x | y) - 1e-9
    ]
    counts = np.bincount(np.array(links, dtype=int).ravel(), minlength=len(rows))
    classes = _components([i for i, _ in rows], [(rows[a][0], rows[b][0]) for a, b in links])
    got = jaccard.near_duplicates(df).collect()
    assert sorted(map(tuple, got)) == sorted((i, classes[i], int(n)) for (i, _), n in zip(rows, counts))


def test_jaccard_join_equals_all_pairs(spark, docs, no_docs, sf0001):
    _check_jaccard(docs)
    _check_jaccard(read_table(spark, sf0001, "documents"))
    assert jaccard.near_duplicates(no_docs).count() == 0


def test_a_group_larger_than_a_block_keeps_its_links(spark, monkeypatch):
    base = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + [f"own{i}"] + base[i + 1 :])) for i in range(40)]
    many = jaccard.dealt
    monkeypatch.setattr(jaccard, "dealt", lambda members: many(members, block_rows=7))
    _check_jaccard(spark.createDataFrame(rows, "doc_id long, text string"))


def test_banding_meets_its_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = jaccard.banding(similarity, 0.99)
        assert 1 - (1 - similarity**rows) ** bands >= 0.99 and bands * rows <= jaccard.HASHES


def test_one_of_each_group_stays_with_its_columns(docs, texts):
    kept = jaccard.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {1}.isdisjoint({4, 7, 10} & {r.doc_id for r in kept.collect()})
    assert {r.doc_id for r in kept.collect()} == set(texts) - {4, 7, 10, 31}


def _without_repeats(rows, window):
    first, out = {}, {}
    for i, text in sorted(rows.items()):
        w = _words(text)
        covered = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first.setdefault(tuple(w[k : k + window]), i) < i:
                covered[k : k + window] = [True] * window
        out[i] = (len(w), sum(covered), b" ".join(x for x, c in zip(w, covered) if not c).decode())
    return out


def test_repeated_passages_equal_a_window_table(spark, docs, texts, no_docs, odd):
    real = read_table(spark, odd, "documents")
    for df, rows in ((docs, texts), (real, {r.doc_id: r.text for r in real.collect()})):
        got = substrings.remove_repeated_passages(df).collect()
        assert len(got) == df.count()
        assert {r[0]: tuple(r)[1:] for r in got} == _without_repeats(rows, 13)
    assert substrings.remove_repeated_passages(no_docs).count() == 0


def test_copies_with_other_spaces_or_order_lose_their_passages(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(20)) for c in "abcd")
    rows = {1: f"{one} {two}", 2: f"{one}  {two}\n", 5: f"{three}\n{four}", 7: f"{four}\n{three}"}
    got = substrings.remove_repeated_passages(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == _without_repeats(rows, 13)
    assert {r.doc_id: r.n_removed for r in got} == {1: 0, 2: 40, 5: 0, 7: 40}


def test_fm_index_finds_every_pattern():
    text = np.append(np.random.default_rng(1).integers(0, 5, 500), 0).astype(np.int32)
    index = substrings.FMIndex(text, 6)
    windows = np.lib.stride_tricks.sliding_window_view(text, 6)
    patterns = windows[(windows > 0).all(axis=1)]
    for pattern, low, high in zip(patterns, *index.search(patterns)):
        assert np.flatnonzero((windows == pattern).all(axis=1)).tolist() == sorted(index.order[low:high])


def _check_vectors(spark, vectors_):
    """Links found, of all there are; components must follow from them."""
    unit = vectors_ / np.linalg.norm(vectors_, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors_)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(df).collect()}
    found, true = np.array([got[i].n_links for i in range(len(unit))]), linked.sum(axis=1)
    assert (found <= true).all()
    classes = _components(range(len(unit)), np.argwhere(linked).tolist())
    complete = [i for i in classes if found[i] == true[i]]
    assert np.mean([got[i].component_id == classes[i] for i in complete]) >= 0.95
    return found.sum() / true.sum()


@pytest.mark.parametrize("shared, part", [(0.0, 1.0), (0.5, 1.0), (0.7, 1.0), (0.7, 0.33)])
def test_links_are_found_where_vectors_share_a_direction(spark, shared, part):
    rng = np.random.default_rng(8)

    def unit(*shape):
        x = rng.standard_normal(shape)
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    rows = np.sqrt(1 - shared) * unit(3000, 64)
    rows[: int(3000 * part)] += np.sqrt(shared) * unit(64)
    rows[int(3000 * part) :] /= np.sqrt(1 - shared)
    # Every tenth vector gets a near copy at cosine 0.93.
    rows[1::10] = 0.93 * rows[::10] + np.sqrt(1 - 0.93**2) * unit(300, 64)
    assert _check_vectors(spark, rows) >= 0.95


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] * (1 + i % 3) + rng.normal(0, 0.15, 16)).tolist()) for i in range(600)]
    rows += [(700 + i, rows[0][1]) for i in range(5)] + [(900 + i, (centres[0] + rng.normal(0, 0.1, 16)).tolist()) for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] * 16, [1.0, 2.0]]
    table = rows + [(2000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(i, v, "x") for i, v in table], "vec_id long, embedding array<double>, n_links string")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(df).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    ids = [i for i, _ in rows]
    found = sum(got[i].n_links for i in ids)
    assert all(got[i].n_links <= n for i, n in zip(ids, linked.sum(axis=1)))
    assert found >= 0.95 * linked.sum()
    assert all(got[2000 + i].n_links == 0 and got[2000 + i].component_id == 2000 + i for i in range(len(odd)))
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0
