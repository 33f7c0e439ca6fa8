"""Near-duplicate documents and vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fxlake.llm.components import connected_components
from fxlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, shared_counts, similarity_sketches
from fxlake.llm.near_vectors import near_vector_groups, window_collisions
from fxlake.llm.words import shingle_sets


def _smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _near_copies(seed=3):
    """Made-up texts: families of copies with words changed here and there."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice((4, 30, 120)))]
        for changes in [0, 0] + [rng.randrange(1, 9) for _ in range(12)]:
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts + [None, "", " \t", "one", "ONE", "two words", "É é", "x" * 200_000]


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, words, percent):
    texts = _near_copies()
    sets = []
    for text in texts:
        own = [w.translate({c: c + 32 for c in range(65, 91)}) for w in (text or "").split()]
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = _smallest_reachable(range(len(sets)), links)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, bucket string")
    rows = near_duplicate_groups(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in want
    }
    assert sorted(r.doc_id for r in drop_near_duplicates(docs, words, percent).collect()) == sorted(set(want.values()))


def test_null_and_repeated_ids_and_an_empty_table(spark):
    schema = "doc_id bigint, text string"
    docs = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (1, None)], schema)
    rows = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicate_groups(docs).collect())
    assert rows == [("1", "1", True), ("2", "2", True), ("2", "2", True), ("None", "None", True)]
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(docs).collect()) == ["1", "2", "None"]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0


def test_sketches_fill_and_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    sets = [np.unique(pool[:2000]), np.unique(pool[500:2500]), pool[:1]]
    sketches = similarity_sketches(sets, 4000)
    assert not (sketches == np.uint64(2**64 - 1)).any()
    assert abs((sketches[0] == sketches[1]).mean() - 0.6) < 0.03


def test_shared_counts_and_short_texts():
    import pyarrow as pa

    sets = list(shingle_sets(pa.array(["a b c d", "a b c d e", "b c", None]), 3))
    assert [len(s) for s in sets] == [2, 3, 1, 0]
    assert shared_counts(sets, sets).tolist() == [[2, 2, 0, 0], [2, 3, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0]]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in got} == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 140)}}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 32))
    near = np.repeat(centres, 6, axis=0) + rng.standard_normal((120, 32)) * 0.12
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([near, near[:10], rng.standard_normal((200, 32))]))]
    n = len(rows)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] * 32, [1.0, 2.0]]
    rows += [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 10, rows[0][1], None)]
    units = np.array([r[1] for r in rows[:n]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    alike = units @ units.T >= 0.98
    links = [(a, b) for a in range(n) for b in range(a) if alike[a, b] and rows[a][2] == rows[b][2]]
    want = _smallest_reachable([r[0] for r in rows], links)
    count = {r[0]: sum(r[0] in pair for pair in links) for r in rows}
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert links and {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (count[i], want[i], want[i] == i) for i in want}


def test_collisions_are_counted_on_every_projection():
    rng = np.random.default_rng(5)
    for others in (0, 1, 255, 256, 700):
        a, b = rng.normal(size=(40, 6)), rng.normal(size=(others, 6))
        want = (np.abs(a[:, None] - b[None]) <= 0.7).sum(axis=2)
        assert (window_collisions(a, b, 0.7) == want).all()
