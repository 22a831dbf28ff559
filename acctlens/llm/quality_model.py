"""A quality classifier that stays readable: one lookup table per feature and per feature pair.

The model is a generalised additive model with pairwise interactions.  Boosting visits the
features in turn and fits a shallow tree on one feature (later on one pair) to what the
model still gets wrong; the trees of a feature add up to one table over its bins.  A score
is the sum of the tables' entries, so scoring is an array lookup per feature.

Features describe whole texts and use neither labels nor other columns.  The model is
fitted on the Spark driver from at most ``TRAINING_ROWS`` labelled documents, a documented
bound that a table of this size is well served by; every document is scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm import words

TRAINING_ROWS = 50_000
_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:",
            "exclaims": b"!?", "symbols": b"#*$%&|<>@^~=+_\\/{}[]", "lines": b"\n",
            "wide": bytes(range(128, 256))}
FEATURES = ("log_words", "mean_word", "long_words", "distinct_words", "repeated_triples", *_CLASSES)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares are per word or byte, and 0 for texts without words."""
    found = words.split(texts)
    n = np.diff(found.first)
    safe = np.maximum(n, 1)
    of = words.owner(found.first)
    length = found.ends - found.starts
    hashed = words.hashes(found)

    def per_text(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, weights=values, minlength=len(n))

    def distinct(h: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Distinct values of each text: owners are ascending, so one sort of (text, value) serves all."""
        order = np.lexsort((h, owners))
        h, owners = h[order], owners[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (owners[1:] != owners[:-1])
        return per_text(new, owners)

    triples = words.windows(hashed, 3)
    inside = words.within(found.first, 3)
    owners = of[:len(triples)][inside]
    n_triples = np.maximum(per_text(np.ones(len(owners)), owners), 1)
    columns = [np.log1p(n), per_text(length, of) / safe, per_text(length > 15, of) / safe,
               distinct(hashed, of) / safe, 1 - distinct(triples[inside], owners) / n_triples]
    # Bytes of a class are counted at word ends, so that each belongs to the text of its word.
    edges = np.concatenate([[0], found.ends])
    for chars in _CLASSES.values():
        member = np.zeros(256, dtype=bool)
        member[list(chars)] = True
        at = np.flatnonzero(member[found.data])
        between = np.diff(np.searchsorted(at, edges))
        columns.append(per_text(between, of) / safe)
    out = np.stack(columns, axis=1)
    out[n == 0] = 0
    return out.astype(np.float32)


class AdditiveModel:
    """Lookup tables over binned features and pairs of them."""

    def __init__(self, bins: int = 32, pair_bins: int = 8, pairs: int = 6, rounds: int = 150, rate: float = 0.1):
        self.bins, self.pair_bins, self.n_pairs, self.rounds, self.rate = bins, pair_bins, pairs, rounds, rate
        self.edges: list[np.ndarray] = []
        self.coarse: list[np.ndarray] = []
        self.tables: list[np.ndarray] = []
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        self.base = 0.0

    @staticmethod
    def _cut(column: np.ndarray, bins: int) -> np.ndarray:
        return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))

    @staticmethod
    def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """A tree of two levels over ordered bins: the best value of each of up to four runs."""
        def best_cut(low: int, high: int) -> int:
            g, h = np.cumsum(gradient[low:high])[:-1], np.cumsum(weight[low:high])[:-1]
            if not len(g):
                return low
            all_g, all_h = gradient[low:high].sum(), weight[low:high].sum()
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)
            return low + 1 + int(np.argmax(gain))
        middle = best_cut(0, len(gradient))
        cuts = sorted({0, best_cut(0, middle), middle, best_cut(middle, len(gradient)), len(gradient)})
        out = np.zeros(len(gradient))
        for low, high in zip(cuts, cuts[1:]):
            out[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + 1)
        return out

    def _pair_step(self, gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The same over a grid: cut one feature, then the other within each side."""
        def split(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
            best, out = -1.0, np.zeros_like(g)
            for cut in range(1, g.shape[0]):
                trial = np.zeros_like(g)
                for side in (slice(0, cut), slice(cut, None)):
                    trial[side] = self._step(g[side].sum(axis=0), h[side].sum(axis=0))
                gain = float((trial * g).sum())
                if gain > best:
                    best, out = gain, trial
            return best, out
        first, second = split(gradient, weight), split(gradient.T, weight.T)
        return first[1] if first[0] >= second[0] else second[1].T

    def _grid(self, a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
        k = self.pair_bins
        return np.bincount(a * k + b, weights=values, minlength=k * k).reshape(k, k)

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        self.edges = [self._cut(c, self.bins) for c in x.T] if len(x) else [np.zeros(0)] * x.shape[1]
        self.coarse = [self._cut(c, self.pair_bins) for c in x.T] if len(x) else self.edges
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        if not len(x) or y.min() == y.max():
            return self
        fine = [np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T)]
        wide = [np.searchsorted(e, c, side="right") for e, c in zip(self.coarse, x.T)]
        score = np.full(len(y), self.base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-score))
            return y - p, p * (1 - p)

        for _ in range(self.rounds):
            for table, at in zip(self.tables, fine):
                g, h = slopes()
                change = self.rate * self._step(np.bincount(at, g, len(table)), np.bincount(at, h, len(table)))
                table += change
                score += change[at]
        g, h = slopes()
        gains = {}
        for a, b in combinations(range(x.shape[1]), 2):
            sums = self._grid(wide[a], wide[b], g)
            gains[a, b] = float((self._pair_step(sums, self._grid(wide[a], wide[b], h)) * sums).sum())
        self.pairs = sorted(gains, key=gains.get, reverse=True)[:self.n_pairs]
        self.pair_tables = [np.zeros((self.pair_bins, self.pair_bins)) for _ in self.pairs]
        for _ in range(self.rounds // 5):
            for (a, b), table in zip(self.pairs, self.pair_tables):
                g, h = slopes()
                change = self.rate * self._pair_step(self._grid(wide[a], wide[b], g), self._grid(wide[a], wide[b], h))
                table += change
                score += change[wide[a], wide[b]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.base)
        for edges, table, column in zip(self.edges, self.tables, x.T):
            total += table[np.searchsorted(edges, column, side="right")]
        if self.pairs:
            wide = [np.searchsorted(e, c, side="right") for e, c in zip(self.coarse, x.T)]
            for (a, b), table in zip(self.pairs, self.pair_tables):
                total += table[wide[a], wide[b]]
        return 1 / (1 + np.exp(-total))


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``features`` of each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in words.small_batches(batch.column("text")):
                part = batch.slice(start, end - start)
                rows = text_features(part.column("text"))
                flat = pa.array(rows.ravel())
                at = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(at, flat)], ["doc_id", "features"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, features array<float>")


def least_hashed(rows: DataFrame, most: int, *columns: str) -> DataFrame:
    """The ``most`` rows with the smallest hash of some columns.

    A sorted limit alone would send that many rows of every task to the driver.  A bound on the
    hash, from the number of rows, first leaves only slightly more than are wanted in all.
    """
    spread = most + 10 * math.sqrt(most) + 10       # fewer than ``most`` would be ten deviations off
    share = min(spread / max(rows.count(), 1), 1.0)
    bound = min(int(share * 2.0 ** 64) - 2 ** 63, 2 ** 63 - 1)
    place = F.xxhash64(*columns)
    return rows.where(place <= bound).orderBy(place, *columns).limit(most)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per document ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    A fifth of the ids, by a hash, is held out of training.  Labels other than 0 and 1 are
    ignored; without any label, or with labels of one kind, every score is their smoothed
    share.  A null text is an empty one and is scored too.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    rows = describe(docs).withColumn("held_out", held_out).checkpoint()
    labelled = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("_id"), "quality")
    known = rows.where("not held_out").join(labelled, F.col("doc_id") == F.col("_id")).select(
        "doc_id", "features", "quality")
    sample = least_hashed(known, training_rows, "doc_id").toPandas()
    x = np.stack(sample["features"]) if len(sample) else np.zeros((0, len(FEATURES)))
    model = AdditiveModel().fit(x, sample["quality"].to_numpy(dtype=float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            score = model.score(values.reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score),
                 pa.array((score >= threshold).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "held_out", "features").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, score double, predicted int")
