"""Common lines against a plain count, and runs that are merged and resumed."""

import random
from collections import Counter

from pyspark.sql import functions as F

from acctlens.llm import common_lines

CASE = {ord(a): a.lower() for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(CASE)


def plain(texts, enough):
    lines = [(t or "").split("\n") for t in texts]
    found = Counter(k for one in lines for k in {key(x) for x in one})
    for one in lines:
        kept = [x for x in one if not key(x) or found[key(x)] < enough]
        yield len(one), len(one) - len(kept), "\n".join(kept)


def odd_texts():
    r = random.Random(3)
    shared = ["Menu", "  menu\t", "MENU", "ÉTÉ", "été", "Éte", " \x0b ", "", "日本 A", "日本 a", "x "]
    texts = [None, "", "\n", "\n\n", "Menu\n", "a\n" * 9 + "a", "only once\r\nMenu\r\n"]
    texts += ["\n".join(r.choice([*shared, f"line {r.randrange(60)}"]) for _ in range(r.randint(1, 9))) for _ in range(90)]
    return texts + [texts[20]] * 12 + ["\n".join(f"n{i}\nMenu" for i in range(20_000))]


def test_lines_of_enough_documents_go(spark, no_docs):
    texts = odd_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, 1, "x", 2) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n long, line string, same int").repartition(5)
    for enough in (1, 4, 10):
        got = common_lines.drop_common_lines(docs, enough).collect()
        wanted = [(i if i % 9 else None, *p) for i, p in enumerate(plain(texts, enough))]
        assert Counter(map(tuple, got)) == Counter(wanted)
    assert common_lines.drop_common_lines(no_docs).count() == 0


def test_runs_are_merged_and_resumed(spark, tmp_path):
    r = random.Random(8)
    batches = [[r.randrange(40) for _ in range(60)] for _ in range(2 * common_lines.FAN + 3)]
    runs = common_lines.LineRuns(spark, str(tmp_path), 20)
    for batch in batches:
        rows = spark.createDataFrame([(str(x),) for x in batch], "x string")
        runs.add(rows.select(common_lines.fingerprint(F.col("x")).alias("line")))
        assert all(len(level) < common_lines.FAN for level in runs.levels)
        runs = common_lines.LineRuns(spark, str(tmp_path), 20, runs.levels)
    assert [len(level) for level in runs.levels] == [3, 2]
    wanted = [(str(x),) for x, n in Counter(x for b in batches for x in b).items() if n >= 20]
    known = spark.createDataFrame(wanted, "x string").select(common_lines.fingerprint(F.col("x")).alias("line"))
    assert Counter(runs.common().collect()) == Counter(known.collect())
