"""Hard negatives against a plain search over all rows; all vectors are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplane.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor long, pack string, score int"


def _plain(rows, anchors) -> Counter:
    """``rows`` of id, label and vector; ``anchors`` says which ids are searched for."""
    usable = []
    for vec_id, label, vector in dict.fromkeys((i, y, None if v is None else tuple(v)) for i, y, v in rows):
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((vec_id, label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = Counter()
    for n, (anchor_id, label, vector) in enumerate(usable):
        if not anchors(anchor_id):
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, v, strict=False)), i, y) for m, (i, y, v) in enumerate(usable) if m != n
        )
        for minus, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            window = [(i, -s) for s, i, y in scored if y != label and 50 * -minus <= 100 * -s <= 95 * -minus][:3]
            out.update((anchor_id, positive_id, rank, i, -minus, s) for rank, (i, s) in enumerate(window, 1))
    return out


def test_curve_visits_neighbours():
    """Every cell comes once, and the next one is a step away along one axis."""
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        keys = hard_negatives.hilbert_keys(cells, bits)
        assert np.array_equal(np.sort(keys), np.arange(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_score():
    draw = np.random.default_rng(1)
    block, anchors = draw.integers(-200, 200, (50, 8)), draw.integers(-200, 200, (20, 8))
    scores = hard_negatives.products(anchors, block)
    worst, best = hard_negatives.score_bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    assert (worst <= scores).all() and (scores <= best).all()
    large = np.array([[2**30, 3], [5, 7]])
    assert hard_negatives.products(large, large).tolist() == [[2**60 + 9, 5 * 2**30 + 21], [5 * 2**30 + 21, 74]]


@pytest.mark.parametrize("spread, block, pages", [(0.05, 16, 4), (1.0, 50, 4096)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, spread, block, pages):
    """Clusters (in which bounds rule out blocks) and scattered vectors, with ties, repeated rows and odd values."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "PAGE_BLOCKS", pages)
    draw = random.Random(4)
    centres = [[draw.gauss(0, 0.4) for _ in range(12)] for _ in range(9)]
    rows = []
    for vec_id in range(700):
        centre = draw.choice(centres)
        rows.append((vec_id, draw.randrange(4), [round(x + draw.gauss(0, 0.4) * spread, 3) for x in centre]))
    rows += [(800 + i, i % 3, rows[50][2]) for i in range(30)] + rows[:20]
    rows += [(900, None, rows[0][2]), (910, 1, None), (920, 1, [None] * 12), (930, 1, [float("nan")] * 12), (None, 1, rows[0][2])]
    rows += [(940, 1, [float("inf")] * 12), (950, 2, []), (960, 2, [0.5, 0.5]), (970, 99, rows[3][2]), (980, 1, [3000.0] * 12)]
    table = spark.createDataFrame([(*row, 0, "p", 1) for row in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert Counter(map(tuple, found.collect())) == _plain(rows, lambda i: i % 10 == 0)
    if pages > 4:
        assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
        assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
