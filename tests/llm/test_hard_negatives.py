"""Hard negatives against a search over all pairs in plain Python."""

import math
import random

import numpy as np
import pytest

from cinepulse.llm import hard_negatives as hn


def all_pairs(rows, is_anchor):
    """The same result from exact scores of all pairs."""
    good = [(i, c, [math.floor(256 * x) for x in v]) for i, c, v in rows
            if None not in (i, c, v) and all(x is not None and math.isfinite(x) for x in v)]
    found, seen = [], set()
    for anchor, label, vector in sorted(good):
        if not is_anchor(anchor) or anchor in seen:
            continue
        seen.add(anchor)
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, c) for i, c, v in good if i != anchor)
        for s, positive, _ in [r for r in scored if r[2] == label][:5]:
            hard = [(i, t) for t, i, c in scored if c != label and -50 * s <= -100 * t <= -95 * s][:3]
            found += [(anchor, positive, k + 1, i, -s, -t) for k, (i, t) in enumerate(hard)]
    return sorted(found)


def made_up(seed, n, dims, spread):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.1) for _ in range(dims)] for _ in range(4)]
    return [(k, draw.randrange(4), [float(np.float32(x + draw.gauss(0, spread))) for x in draw.choice(centres)]) for k in range(n)]


@pytest.mark.parametrize(("dims", "n", "spread"), [(64, 700, 0.05), (13, 400, 0.3), (8, 300, 0.0)])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, dims, n, spread):
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(hn, "CANDIDATE_ROWS", 100)
    rows = made_up(dims, n, dims, spread)
    rows += [(n, None, rows[0][2]), (None, 1, rows[0][2]), (n + 1, 1, None), (n + 2, 1, [None] * dims), (n + 3, 1, [math.nan] * dims),
             (n + 4, 1, [math.inf] * dims), (n + 5, 2, rows[0][2][:5]), (n + 6, 2, []), (n + 7, 3, [90.5] * dims), *rows[:30]]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<float>, rank int")
    mined = hn.mine_hard_negatives(frame, hn.F.col("vec_id") % 10 == 0).collect()
    expected = all_pairs(rows, lambda i: i % 10 == 0)
    assert len(expected) > 50 * (spread > 0)
    assert sorted(map(tuple, mined)) == expected


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hn.mine_hard_negatives(empty, hn.F.col("vec_id") % 10 == 0).collect() == []
