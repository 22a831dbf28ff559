"""Vector links and components against plain comparisons."""

import random

import numpy as np

from acctlens.llm import near_vectors
from acctlens.llm.components import components


def _least(n, edges):
    root = list(range(n))
    for a, b in edges:
        low, high = sorted((root[a], root[b]))
        root = [low if x == high else x for x in root]
    return root


def test_components(spark):
    r = random.Random(1)
    edges = [(r.randrange(80), r.randrange(80)) for _ in range(50)] + [(i, i + 1) for i in range(80, 119)]
    got = {x.node: x.component for x in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(got.get(i, i) == c for i, c in enumerate(_least(120, edges)))
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 64)
    g = np.random.default_rng(4)
    centre = g.normal(size=(12, 8))
    rows = [(centre[i % 12] + g.normal(size=8) * 0.12).astype(np.float32).tolist() for i in range(300)]
    rows += [rows[0]] * 5 + [[x * 1e30 for x in rows[1]]]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [float("inf")] * 8, [1.0, 2.0], []]
    frame = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in near_vectors.link_vectors(frame).collect()}
    unit = np.array(rows, dtype=np.float32).astype(float)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    least = _least(len(rows), zip(*np.nonzero(linked)))
    for i in range(len(rows) + len(odd)):
        n, c = (linked[i].sum(), least[i]) if i < len(rows) else (0, i)
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (n, c, c == i)
    assert near_vectors.link_vectors(frame.where("false")).count() == 0


def test_each_length_is_linked(spark):
    rows = [[1.0, 0.0, 0.0]] * 2 + [[1.0, 0.01, 0.0], [0.0, 1.0, 0.0], [1.0, 0.0], [1.0, 0.01], [0.0, 1.0], [2.0], [3.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.link_vectors(frame).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (1, 7), 8: (1, 7)}


def test_halving_loses_no_link(monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF", 8)
    g = np.random.default_rng(6)
    unit = np.repeat(g.normal(size=(30, 24)), 10, axis=0) + g.normal(size=(300, 24)) * 0.2
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    unit = unit[np.argsort(unit @ near_vectors.principal(unit, 1)[:, 0])]
    copies, linked = g.integers(1, 4, size=300), unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    got = near_vectors._Comparison(unit, near_vectors.principal(unit), copies, 0.95, 0.1 ** 0.5)
    for a, b in ((slice(0, 130), slice(0, 130)), (slice(0, 130), slice(130, 300)), (slice(130, 300), slice(130, 300))):
        got.compare(a, b)
    assert linked.any() and (got.links == linked @ copies).all()
    assert got.root.tolist() == _least(300, zip(*np.nonzero(linked)))
