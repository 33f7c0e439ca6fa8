"""Hard negatives against the comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxlake.llm import hard_negatives as module
from fxlake.llm.hard_negatives import SortedLists, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, rank string"


def _all_pairs(rows, is_anchor, positives=5, negatives=3):
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows]
    for a, va, la in whole:
        if not is_anchor(a):
            continue
        scored = [(-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in whole if len(v) == len(va)]
        for p, i, _ in sorted(s for s in scored if s[2] == la and s[1] != a)[:positives]:
            inside = sorted(s for s in scored if s[2] != la and 50 * -p <= 100 * -s[0] <= 95 * -p)[:negatives]
            yield from ((a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(inside, 1))


@pytest.mark.parametrize("block_rows", [40, 5000])
def test_negatives_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(module, "ANCHOR_ROWS", 20)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(300):
        near = rng.choice(centres)
        rows.append((i, [round(x + rng.gauss(0, 0.5), 1) for x in near], rng.choice([0, 0, 0, 1, 2]), "x", None))
    rows += [(900, None, 1, "", ""), (903, [0.0] * 6, 0, "", ""), (906, [0.0, 1.0, float("nan"), 0.0, 0.0, 0.0], 1, "", "")]
    rows += [(909, [1.0] * 6, None, "", ""), (912, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0, "", ""), (915, [], 0, "", ""), (918, [3e6] * 6, 1, "", "")]
    rows += [(None, [1.0] * 6, 1, "", ""), (921, [1.0, 2.0], 1, "", ""), (922, [2.0, 1.0], 1, "", ""), (923, [1.0, 1.5], 2, "", "")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), anchors=F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(_all_pairs(rows, lambda i: i % 3 == 0))


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), anchors=F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1, "", "")], SCHEMA)
    assert hard_negatives(one, anchors=F.lit(False)).collect() == hard_negatives(one, anchors=F.lit(True)).collect() == []


def test_reading_stops_before_the_end_of_the_lists():
    vectors = np.random.default_rng(1).integers(-5, 5, (5000, 3)).astype(float)
    vectors[4321] = (400, 400, -400)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                Counted.read += len(key)
            return super().__getitem__(key)

    lists = SortedLists(vectors)
    lists.vectors = vectors.view(Counted)
    everything = np.array([-np.inf]), np.array([np.inf])
    [(rows, scores)] = lists.best(np.array([1.0, 1.0, -1.0]), *everything, 1, np.zeros(5000, bool))
    assert (rows.tolist(), scores.tolist()) == ([4321], [1200.0])
    assert Counted.read < 2500
