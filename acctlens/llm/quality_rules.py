"""Judge documents by several imperfect quality rules at once, without labels.

Each rule votes that a text is good or bad, or abstains.  Expectation-maximisation over the
counts of vote patterns estimates how often each rule is right, and a document is kept if
the posterior probability that it is good is high enough; no single rule can reject it.
There are at most ``3 ** rules`` patterns, so their counts are small however many documents
there are.  Features, votes and probabilities are Spark expressions over whole texts.

A word is a run of characters other than space and tab to carriage return.  A null or empty
text has no words and fails the base rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Rule: (condition to vote bad, condition to vote good); with neither it abstains.  Most rules
#: know one kind of damage and so have nothing to say for a text without it.
RULES = {
    "symbols_per_word": ("n_symbols > 0.10 * n_words", "n_symbols < 0.01 * n_words"),
    "symbol_share": ("n_symbols > 0.03 * word_chars", "false"),
    "repeated_words": ("n_repeat_words > 0.30 * n_words", "n_repeat_words < 0.10 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.40 * n_lines", "false"),
    "exclamations": ("n_exclaims > 0.20 * n_words", "false"),
    "capitals": ("n_capitals > 0.40 * word_chars", "false"),
    "word_length": ("word_chars < 2.5 * n_words or word_chars > 14 * n_words",
                    "word_chars between 3.5 * n_words and 10 * n_words"),
    "length": ("false", "n_words >= 200"),
}
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_exclaims", "n_capitals")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, n: Column) -> Column:
    """Words within 3-word windows that occur at least twice in the text."""
    def count(windows: Column) -> Column:
        def covered(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda w, i: (
                (w.h == F.get(ordered, i - 1).h) | (w.h == F.get(ordered, i + 1).h)))
            starts = F.sort_array(F.transform(twice, lambda w: w.i))
            return _let(starts, lambda s: F.aggregate(
                s, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                lambda acc, i: F.struct(i.alias("last"), (acc.n + F.least(i - acc["last"], F.lit(3))).alias("n")),
                lambda acc: acc.n))
        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(F.sort_array(pairs), covered))

    hashed = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(n < 3, 0).otherwise(_let(hashed, count))


def features(text: Column) -> Column:
    """A struct of counts over a whole text; see ``FEATURES``."""
    text = F.coalesce(text, F.lit(""))
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        def of_chars(chars: Column) -> Column:
            length = F.length(chars)
            return F.struct(
                F.size(w).cast("long").alias("n_words"), length.cast("long").alias("word_chars"),
                (length - F.length(F.translate(chars, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                (length - F.length(F.replace(chars, F.lit("!"), F.lit("")))).cast("long").alias("n_exclaims"),
                (length - F.length(F.regexp_replace(chars, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
                _repeated_words(w, F.size(w)).cast("long").alias("n_repeat_words"))
        return _let(F.array_join(w, ""), of_chars)

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    return _let(F.struct(_let(words, of_words).alias("w"), _let(lines, of_lines).alias("l")),
                lambda s: F.struct(*[(s.l if c in ("n_lines", "n_dup_lines") else s.w)[c].alias(c)
                                     for c in FEATURES]))


def votes() -> Column:
    """The vote pattern as a number in base 3: per rule 0 for bad, 1 for no vote, 2 for good."""
    code = F.lit(0)
    for bad, good in RULES.values():
        code = code * 3 + F.expr(f"case when {bad} then 0 when {good} then 2 else 1 end")
    return code.cast("int")


def _digits(code: int) -> list[int]:
    return [code // 3 ** k % 3 for k in reversed(range(len(RULES)))]


def estimate(patterns: dict[int, int], rounds: int = 200, prior: float = 0.1) -> dict[int, float]:
    """Posterior probability of a good text for each vote pattern, by expectation-maximisation.

    At first a vote for bad is rare on good texts and common on bad ones, and other votes say
    little.  That belief keeps the weight of a share ``prior`` of the documents in each class,
    so the classes cannot swap and rules that never fire keep sensible values.
    """
    start = {True: (0.02, 0.30, 0.68), False: (0.30, 0.30, 0.40)}
    first_share = 0.8
    weight = max(1.0, prior * sum(patterns.values()))
    digits = {code: _digits(code) for code in patterns}
    chance = {kind: [start[kind]] * len(RULES) for kind in start}
    share = first_share
    posterior: dict[int, float] = {}
    for _ in range(rounds):
        before, posterior = posterior, {}
        for code, cast in digits.items():
            odds = math.log(share / (1 - share)) + sum(
                math.log(chance[True][r][v] / chance[False][r][v]) for r, v in enumerate(cast))
            posterior[code] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        if before and max(abs(before[c] - posterior[c]) for c in patterns) < 1e-6:
            break
        good = sum(n * posterior[code] for code, n in patterns.items())
        share = (good + first_share * weight) / (sum(patterns.values()) + weight)
        for kind in (True, False):
            for r in range(len(RULES)):
                seen = [weight * p for p in start[kind]]
                for code, n in patterns.items():
                    seen[digits[code][r]] += n * (posterior[code] if kind else 1 - posterior[code])
                chance[kind][r] = tuple(x / sum(seen) for x in seen)
    return posterior


def _probability(posterior: dict[int, float]) -> Column:
    """Each row's probability from its vote pattern ``_votes``."""
    table = F.create_map(*[F.lit(x) for pair in sorted(posterior.items()) for x in pair]) if posterior else None
    return F.lit(0.0) if table is None else F.coalesce(F.element_at(table, F.col("_votes")), F.lit(0.0))


BASE_FAILED = f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > 50 * n_words"


def judge(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Per document its counts, ``base_failed``, ``probability`` and whether it is ``kept``.

    Texts under ``LEAST_WORDS`` words and texts that mostly repeat themselves fail the base
    rule and are not kept whatever the votes say.
    """
    rows = (docs.select("doc_id", features(F.col("text")).alias("f")).select("doc_id", "f.*")
            .withColumn("_votes", votes()).checkpoint())
    posterior = estimate(dict(rows.groupBy("_votes").count().collect()))
    failed = F.expr(BASE_FAILED)
    probability = _probability(posterior)
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (probability >= least_probability)).alias("kept"),
        probability.alias("probability"))


def keep_good(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """The documents that ``judge`` keeps, unchanged; columns with clashing names are no concern.

    Counts are found once to estimate the rules and again to filter, so no text is shuffled.
    """
    def patterned(df: DataFrame) -> DataFrame:
        return df.select(F.struct("*").alias("_doc"),
                         features(F.col("text")).alias("_f")).select("_doc", "_f.*").withColumn("_votes", votes())

    posterior = estimate(dict(patterned(docs).groupBy("_votes").count().collect()))
    kept = patterned(docs).where(~F.expr(BASE_FAILED) & (_probability(posterior) >= least_probability))
    return kept.select("_doc.*")
