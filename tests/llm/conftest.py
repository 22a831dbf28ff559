"""Small corpora that the tests build; all texts and credentials in them are made up."""

import random

import pytest

LONG = " ".join(f"w{i % 97}x{i // 3}" for i in range(30_000))


def words_of(text):
    return (text or "").encode().split()


@pytest.fixture(scope="session")
def odd_rows():
    """Ids, texts and sources with nulls, blanks, repeated rows, near copies, shared passages and a long text."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abdeilnorstu") for _ in range(r.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(300).split(), prose(70)
    texts = [None, "", " \n\t", "one", "one two three", "é 日本 🍷\x0b x", LONG, "same words " * 80, prose(200).upper()]
    texts += [prose(r.randint(30, 260)) for _ in range(20)]
    for edits in (0, 0, 2, 3, 5, 9, 14, 30):    # copies of one text with some words replaced
        copy = list(base)
        for _ in range(edits):
            copy[r.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [f"{prose(40)} {passage}\n{prose(r.randint(0, 50))}" for _ in range(5)]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    return [*rows, rows[12], rows[12], rows[30], (None, texts[14], "s1"), (None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows as documents, with extra columns named like columns that operators use inside."""
    columns = "doc_id long, text string, source string, _doc long, node string, row long, _hash string, n int"
    return spark.createDataFrame([(*r, 1, "x", 2, "y", 3) for r in odd_rows], columns).repartition(4)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
