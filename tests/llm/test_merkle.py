"""Manifest and proofs against a plain tree."""

import hashlib
from itertools import groupby

from acctlens.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, fields):
    return h(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in fields])


def climb(nodes):
    """The top of a tree, and each node's siblings on every level as (before, after)."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for path, i in zip(paths, place):
            run = runs[i // 16]
            path.append(("".join(run[:i % 16]), "".join(run[i % 16 + 1:])))
        nodes, place = [h(*run) for run in runs], [i // 16 for i in place]
    return nodes[0], paths


def plain(rows, fields=merkle.FIELDS):
    order = sorted(rows, key=lambda r: (r["source"] is not None, (r["source"] or "").encode(), r["doc_id"] is not None,
                                        r["doc_id"] or 0, plain_leaf(r, fields)))
    trees = [[plain_leaf(r, fields) for r in one] for _, one in groupby(order, key=lambda r: r["source"])]
    tops = [climb(t) for t in trees]
    root, above = climb([top for top, _ in tops])
    paths = [(leaf, top, path + up) for t, (top, own), up in zip(trees, tops, above) for leaf, path in zip(t, own)]
    return root, {(r["doc_id"], leaf): (top, path) for r, (leaf, top, path) in zip(order, paths)}


def fold(leaf, path):
    for left, right in path:
        leaf = h(left, leaf, right)
    return leaf


def check(spark, rows, changed):
    schema = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int, _leaf int"
    docs, sent = (spark.createDataFrame([(*[r[f] for f in merkle.FIELDS], "t", 1, 2) for r in one], schema).repartition(3)
                  for one in (rows, changed))
    root, wanted = plain(rows)
    got = merkle.verify(docs, sent).collect()
    assert len(got) == len(rows)
    by_id = {}
    for r in changed:
        by_id.setdefault(r["doc_id"], []).append(plain_leaf(r, merkle.FIELDS))
    for r in got:
        top, path = wanted[r.doc_id, r.leaf]
        given = by_id.get(r.doc_id, [])
        folded = fold(r.leaf if r.leaf in given else min(given), path) if given else None
        assert (r.root, r.subroot, r.proof_sha256) == (root, top, h(*[x + y for x, y in path]))
        assert (r.folded_root, r.verified) == (folded, folded == root)
    return got


def row(i, source, text="x", lang="en"):
    return {"doc_id": i, "source": source, "lang": lang, "n_chars": None if text is None else len(text), "text": text}


def test_proofs_of_trees_of_many_sizes(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 257, "z": 2, **{f"s{i}": 1 for i in range(14)}}
    rows = [row(1000 * k + i * 7, s, f"Text {i} é") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    changed = [{**r, "text": r["text"].lower()} if r["doc_id"] % 5 == 0 else r for r in rows if r["doc_id"] % 11]
    got = check(spark, rows, changed)
    assert {r.verified for r in got if r.doc_id % 5 == 0 or r.doc_id % 11 == 0} == {False}
    assert all(r.verified for r in got if r.doc_id % 5 and r.doc_id % 11)


def test_nulls_repeated_rows_and_tables_of_one_and_none(spark, no_docs):
    odd = [row(None, None, None, None), row(None, "a", "L" * 300_000), row(1, "a", ""), row(1, "a", ""), row(1, "a", "b")]
    assert all(r.verified for r in check(spark, odd, odd))
    assert [r.verified for r in check(spark, odd[:1], odd[:1])] == [True]
    none = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.verify(none, none).count() == 0
