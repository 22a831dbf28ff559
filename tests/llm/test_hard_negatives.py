"""Hard negatives against a search through all rows, and the curve and bounds that they rest on."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctlens.llm import hard_negatives


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    place = hard_negatives.hilbert(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_score():
    g = np.random.default_rng(2)
    for most in (200, 1 << 22, 1 << 27):        # one for each type of number
        block, anchors = (g.integers(-most, most, (n, 9)) for n in (40, 30))
        scores = hard_negatives.products(anchors, block)
        assert scores.astype(object).tolist() == (anchors.astype(object) @ block.T.astype(object)).tolist()
        least, greatest = hard_negatives.reach(anchors, block.min(0)[None], block.max(0)[None])
        assert (least <= scores).all() and (scores <= greatest).all()


def plain(rows, every, k, take, share):
    def sound(v, label, i):
        return None not in (v, label, i) and len(v) and all(x is not None and math.isfinite(x) for x in v)
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows if sound(v, label, i)]
    for i, v, label in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows if len(w) == len(v) and j != i)
        for ps, p, _ in [s for s in scored if s[2] == label][:k]:
            hard = [s for s in scored if s[2] != label and share[0] * -ps <= 100 * -s[0] <= share[1] * -ps][:take]
            yield from ((i, p, rank, j, -ps, -ns) for rank, (ns, j, _) in enumerate(hard, 1))


def test_results_are_those_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 32)
    monkeypatch.setattr(hard_negatives, "TILE", 3)
    monkeypatch.setattr(hard_negatives, "SHELF", 4)
    monkeypatch.setattr(hard_negatives, "ROWS", 3)
    g = np.random.default_rng(7)
    centres = g.normal(size=(9, 6))
    rows = [(i, (centres[i % 9] + g.normal(size=6) * 0.4).tolist(), min(i % 7, 3)) for i in range(400)]
    rows += [(400 + i, rows[5][1], i % 3) for i in range(40)]                   # ties
    rows += [(500 + i, g.normal(size=2).tolist(), i % 2) for i in range(20)]    # another length
    rows += [(550, None, 1), (600, [1.0, None] * 3, 1), (650, [math.nan] * 6, 1), (700, [math.inf] * 6, 1), (750, [], 1),
             (800, [0.1] * 6, None), (None, [0.1] * 6, 1), (850, [1.0], 4), (900, [1000.0] * 6, 2), (901, [990.0] * 6, 2),
             (902, [900.0] * 6, 1), rows[10], rows[10], rows[11]]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, label int, "
                                  "block int, position int").repartition(6)
    for k, take, share in ((5, 3, (50, 95)), (2, 4, (10, 100))):
        got = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0, k, take, share).collect()
        wanted = list(plain(rows, 10, k, take, share))
        assert len(wanted) > 100 and Counter(map(tuple, got)) == Counter(wanted)
    assert hard_negatives.mine(frame.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine(frame, F.lit(None).cast("boolean")).count() == 0
