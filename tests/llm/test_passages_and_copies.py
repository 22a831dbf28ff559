"""Repeated passages and near copies against comparisons of everything with everything."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from acctlens.llm import near_copies, repeated_passages, suffix_repeats, words
from tests.llm.conftest import words_of


def covered(rows, k):
    """Which words of each row lie in a window met more than once."""
    met = Counter(tuple(w[i:i + k]) for w in rows for i in range(len(w) - k + 1))
    for w in rows:
        change = np.zeros(len(w) + 1, int)
        for i in range(len(w) - k + 1):
            if met[tuple(w[i:i + k])] > 1:
                change[i] += 1
                change[i + k] -= 1
        yield np.cumsum(change)[:-1] > 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab \n", max_size=30), max_size=6), st.integers(1, 6))
def test_windows_and_anchors(texts, k):
    found = words.split(pa.array(texts, pa.string()))
    flat = [w for t in texts for w in words_of(t)]
    owner = words.owner(found.first)
    assert np.diff(found.first).tolist() == [len(words_of(t)) for t in texts]
    hashed = words.windows(words.hashes(found), k)
    same = {}
    for i, h in enumerate(hashed):
        assert same.setdefault(tuple(flat[i:i + k]), h) == h
    assert len(set(same.values())) == len(same)
    inside = [i for i in range(len(flat) - k + 1) if owner[i] == owner[i + k - 1]]
    assert np.flatnonzero(words.within(found.first, k)).tolist() == inside
    runs = words.runs(found.first, words.hashes(found), k, 1)
    assert [s + i for s, n in zip(runs.start, runs.count) for i in range(n)] == inside
    assert all(s + n - 1 <= a < s + k for s, n, a in zip(runs.start, runs.count, runs.anchor))


def test_repeated_passages_are_removed(odd_docs, odd_rows, no_docs):
    rows = [words_of(t) for _, t, _ in odd_rows]
    wanted = Counter((d, len(w), b" ".join(x for x, c in zip(w, cover) if not c).decode())
                     for (d, _, _), w, cover in zip(odd_rows, rows, covered(rows, 35)))
    got = repeated_passages.remove_repeats(odd_docs).collect()
    assert Counter((r.doc_id, r.n_words, r.kept) for r in got) == wanted
    assert all(r.n_words - r.n_removed == len(words_of(r.kept)) for r in got)
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_suffixes_find_the_same_passages_as_all_windows(odd_docs, odd_rows, no_docs):
    rows = [words_of(t) for _, t, _ in odd_rows]
    wanted = Counter((d, tuple(np.flatnonzero(c))) for (d, _, _), c in zip(odd_rows, covered(rows, 50)) if c.any())
    got = suffix_repeats.repeated_passages(odd_docs).collect()
    assert Counter((r.doc_id, tuple(i for s in r.spans for i in range(s.first, s.end))) for r in got) == wanted
    assert suffix_repeats.repeated_passages(no_docs).count() == 0
    # anchors dealt to several tasks give the same
    divided = suffix_repeats.repeated_passages(odd_docs, crowd=1).collect()
    assert Counter(map(str, divided)) == Counter(map(str, got))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=9, max_size=9), st.sampled_from("xy")), min_size=1, max_size=12), st.booleans())
def test_matches_extend_to_both_sides(texts, divided):
    # made-up texts of nine words: four, the anchor, four
    reach, spread = 4, [(t[:4][::-1], t[5:], x) for t, x in texts]
    packed = lambda side: np.frombuffer(side.encode(), np.uint8).astype(np.uint32).tobytes()
    order = sorted(range(len(texts)), key=lambda i: (spread[i][2], packed(spread[i][1])))
    table = pa.table({
        "row": order, "at": pa.array([4] * len(order), pa.int32()), "back": pa.array([4] * len(order), pa.int32()),
        "n": pa.array([5] * len(order), pa.int32()), "anchor": [ord(spread[i][2]) for i in order],
        "part": pa.array([int(divided)] * len(order), pa.int32()),
        "before": [packed(spread[i][0]) for i in order], "after": [packed(spread[i][1]) for i in order]})
    window = {(i, s): (x, s, t[s:4] + t[5:5 + s]) for i, (t, x) in enumerate(texts) for s in range(5)}
    met = Counter(window.values())
    got = suffix_repeats._matches(table, reach).to_pylist()
    repeated = {(r["row"], r["start"]): r["first"] for r in got if r["window"] is None}
    assert set(repeated) == {place for place, w in window.items() if met[w] > 1}
    least = {w: min(p for p, v in window.items() if v == w) for w in met}
    assert all(first == (not divided and least[window[place]] == place) for place, first in repeated.items())
    named = {(r["row"], r["start"]): r["met"] for r in got if r["window"] is not None}
    assert named == ({p: met[w] > 1 for w, p in least.items()} if divided else {})


def test_one_occurrence_of_each_passage_stays(spark, odd_docs, odd_rows):
    def windows(texts):
        return Counter(tuple(w[i:i + 50]) for w in map(words_of, texts) for i in range(len(w) - 49))
    before = windows(t for _, t, _ in odd_rows)
    left = suffix_repeats.keep_one_of_each(odd_docs).collect()
    after = windows(r.text for r in left)
    assert Counter(r.doc_id for r in left) == Counter(d for d, _, _ in odd_rows)
    assert all(after[w] >= 1 for w, n in before.items() if n > 1)
    # made-up texts: a passage in three places, one of them in a row stored twice
    a, b, c, p = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcp")
    docs = spark.createDataFrame([(1, f"{a}\n{p}"), (1, f"{a}\n{p}"), (None, f"{p}  {b}"), (3, c)], "doc_id long, text string")
    texts = [r.text for r in suffix_repeats.keep_one_of_each(docs).collect()]
    assert len(texts) == 4 and c in texts
    assert [sum(x in t for t in texts) for x in (a, b, p)] == [1, 1, 1]
    removed = suffix_repeats.repeated_passages(docs).collect()
    assert sum(s.end - s.first for r in removed for s in r.removed) == 420 - sum(len(words_of(t)) for t in texts)


def test_classes_of_near_copies(odd_docs, odd_rows, no_docs):
    rows = [(d, words_of(t)) for d, t, _ in odd_rows if d is not None]
    sets = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter() for _, w in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = (a | b).total()
            if both and (a & b).total() >= 0.8 * both:
                root = [root[j] if x == root[i] else x for x in root]
    least = {r: min(d for (d, _), x in zip(rows, root) if x == r) for r in root}
    got = near_copies.group_near_copies(odd_docs).where("doc_id is not null").collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter(
        (d, least[x]) for (d, _), x in zip(rows, root))
    assert max(Counter(root).values()) > 4
    kept = near_copies.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.where("doc_id is not null").collect()) == Counter(
        r.doc_id for r in got if r.kept)
    assert near_copies.drop_near_copies(no_docs).count() == 0


def test_one_row_of_each_class_stays(spark):
    # made-up texts: a row stored twice, copies without ids, a near copy without an id, and blanks
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(7, one), (7, one), (9, one), (None, two), (None, two), (None, two + " more"),
            (None, three), (4, three), (4, three), (5, None), (5, None), (None, " "), (None, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = near_copies.group_near_copies(docs).collect()
    assert Counter((r.component_id, r.kept) for r in got) == {
        (7, True): 1, (7, False): 2, (None, True): 3, (None, False): 2, (4, True): 1, (4, False): 2, (5, True): 2}
    kept = Counter((r.doc_id, (r.text or "")[:1]) for r in near_copies.drop_near_copies(docs).collect())
    assert kept == {(7, "a"): 1, (None, "b"): 1, (4, "c"): 1, (5, ""): 2, (None, " "): 2}


def test_signatures_agree_as_often_as_texts_are_similar():
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base), " ".join(base[:300] + [f"v{i}" for i in range(100)])]
    found = words.split(pa.array(texts * 1))
    owner, unit = near_copies.shingles(found)
    a, b = (set(unit[owner == i].tolist()) for i in (0, 1))
    signature = near_copies.signatures(owner, unit, 2)
    assert abs((signature[0] == signature[1]).mean() - len(a & b) / len(a | b)) < 0.12


def test_similar_pairs_share_a_band():
    pairs, g = 4000, np.random.default_rng(8)
    both, own = g.integers(0, 1 << 63, (pairs, 40), np.uint64), g.integers(0, 1 << 63, (pairs, 2, 5), np.uint64)
    unit = np.concatenate([np.repeat(both[:, None], 2, axis=1), own], axis=2)   # 40 of 50 units are shared
    signature = near_copies.signatures(np.repeat(np.arange(2 * pairs), 45), unit.ravel(), 2 * pairs)
    bands = signature.reshape(pairs, 2, near_copies.BANDS, near_copies.ROWS)
    assert (bands[:, 0] == bands[:, 1]).all(axis=2).any(axis=1).all()
