"""Scoring document quality from preference pairs.

Method: the Bradley-Terry model. Every good document is preferred to every bad one; the
chance that one wins is the logistic function of the difference of their scores, and a score
is a weighted sum of text features. The weights are learned from pairs by logistic loss on
feature differences. A quantile of the scores of the labelled rows then parts good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pseudolabel.llm.storage import Scratch
from pseudolabel.llm.text_arrays import LOWER, buffer_of, word_bounds, word_hashes

SLICE_BYTES = 4 << 20
# Bytes counted apart, by what they say about a text; every other ASCII mark counts as a symbol.
_CLASSES = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (32, 9, 11, 12, 13), "line": (10,),
    "stop": (44, 46), "shout": (33, 63), "quote": (34, 39, 40, 41, 45, 58, 59), "link": (47, 64, 95), "bar": (124,),
}
_KIND = np.full(256, len(_CLASSES) + 1, dtype=np.uint8)  # beyond ASCII
_KIND[:128] = len(_CLASSES)
for _number, _bytes in enumerate(_CLASSES.values()):
    _KIND[list(_bytes)] = _number
FEATURES = len(_CLASSES) + 2 + 8


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text, all zero for a text that is empty or null.

    Shares of each kind of byte, size, mean word length, share of distinct words, share of
    words that follow the same word as before, share of capitals at word starts, words per
    line and per stop.
    """
    data, offsets = buffer_of(texts)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), sizes)
    kinds = _KIND[data]
    width = len(_CLASSES) + 2
    counts = np.bincount(owner * width + kinds, minlength=len(texts) * width).reshape(len(texts), width)
    starts, ends, firsts = word_bounds(data, offsets)
    words = word_hashes(LOWER[data], starts, ends)
    n = np.diff(firsts)
    word_owner = np.repeat(np.arange(len(texts)), n)

    def distinct(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, owners))
        k, o = keys[order], owners[order]
        new = np.ones(len(k), dtype=bool)
        new[1:] = (k[1:] != k[:-1]) | (o[1:] != o[:-1])
        return np.bincount(o[new], minlength=len(texts))

    pairs = words[1:] * np.uint64(3) + words[:-1]
    inside = word_owner[1:] == word_owner[:-1] if len(words) else np.zeros(0, bool)
    pair_owner = word_owner[1:][inside]
    capitals = np.bincount(word_owner[kinds[starts] == 1], minlength=len(texts)) if len(starts) else np.zeros(len(texts))
    some = lambda x: np.maximum(x, 1)
    return np.column_stack([
        counts / some(sizes)[:, None],
        np.log1p(sizes) / 10,
        np.minimum(np.bincount(word_owner, ends - starts, minlength=len(texts)) / some(n), 50) / 10,
        distinct(words, word_owner) / some(n),
        distinct(pairs[inside], pair_owner) / some(n - 1),
        capitals / some(n),
        np.log1p(n / (counts[:, 4] + 1)) / 5,
        np.log1p(n / (counts[:, 5] + 1)) / 5,
        np.log1p(n) / 10,
    ])


def featured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text by its ``features``; all other columns stay."""
    others = [c for c in docs.columns if c != text_column]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(others))
            _, offsets = buffer_of(texts)
            at = 0
            while at < len(texts):
                to = min(max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES))), len(texts))
                values = text_features(texts.slice(at, to - at))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(to - at + 1) * FEATURES, pa.int32()), pa.array(values.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, to - at).columns[: len(others)], lists], [*others, "features"])
                at = to

    kept = docs.select(*[F.col(f"`{c}`") for c in others], F.col(text_column).cast("string").alias(text_column))
    schema = kept.drop(text_column).schema.add("features", ArrayType(DoubleType()))
    return kept.mapInArrow(describe, schema)


def weighted(features: Column, weights: tuple[float, ...]) -> Column:
    """Sum of the features times their weights."""
    return F.aggregate(F.zip_with(features, F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)


@dataclass(frozen=True)
class Ranking:
    """Weights of the features and the score that parts good documents from bad ones."""

    weights: tuple[float, ...]
    cut: float
    scale: float

    def score(self, features: Column) -> Column:
        """Between 0 and 1; at least 0.5 for documents that rank above the cut."""
        total = weighted(features, self.weights)
        return 1 / (1 + F.exp(F.greatest(F.least((F.lit(self.cut) - total) / self.scale, F.lit(500.0)), F.lit(-500.0))))


def preference_pairs(known: DataFrame, partners: int, seed: int) -> DataFrame:
    """Pair each bad row with ``partners`` good ones: the difference of their features and who wins.

    Every other pair is told the other way round. ``known`` has ``label``, ``features`` and a hash
    named ``order``, and holds a bounded sample.
    """
    numbered = Window.partitionBy("label").orderBy("order", "features")
    good = known.where("label = 1").select((F.row_number().over(numbered) - 1).alias("number"), F.col("features").alias("good"))
    size = good.agg(F.count("*")).first()[0]
    bad = known.where("label = 0").select("order", F.col("features").alias("bad"), F.explode(F.sequence(F.lit(1), F.lit(partners))).alias("partner"))
    bad = bad.withColumn("number", F.pmod(F.xxhash64("order", "partner", F.lit(seed)), F.lit(size)).cast("int"))
    wins = F.col("partner") % 2
    sign = 2 * wins - 1
    return bad.join(good, "number").select(wins.cast("double").alias("wins"), F.zip_with("good", "bad", lambda g, b: (g - b) * sign).alias("difference"))


def learn_ranking(labelled: DataFrame, most_rows: int = 20_000, partners: int = 8, regularisation: float = 1e-4, seed: int = 0) -> Ranking:
    """Learn from rows with ``features`` and ``label`` (1 good, 0 bad; others are ignored).

    At most about ``most_rows`` rows of each label are used for the weights, chosen by a hash of
    their features. Each bad document is paired with ``partners`` good ones. The cut is the quantile
    of all labelled scores that leaves as many below it as there are bad rows. Without rows of both
    labels nothing can be learned, and every document scores as the label seen (1 if none).
    """
    with Scratch(labelled.sparkSession) as scratch:
        known = labelled.where("label in (0, 1)").select("label", "features", F.xxhash64(F.lit(seed), "features").alias("order"))
        known = scratch.stored(known)
        counts = dict(known.groupBy("label").count().collect())
        if not (counts.get(0) and counts.get(1)):
            return Ranking((0.0,) * FEATURES, 1.0 if counts.get(0) else -1.0, 1.0)
        chance = F.when(F.col("label") == 0, most_rows / counts[0]).otherwise(most_rows / counts[1])
        sample = known.where(F.pmod("order", F.lit(1_000_000)) < chance * 1_000_000)
        pairs = scratch.stored(preference_pairs(sample, partners, seed).select("wins", array_to_vector("difference").alias("x")))
        model = LogisticRegression(featuresCol="x", labelCol="wins", fitIntercept=False, standardization=True, regParam=regularisation, maxIter=200).fit(pairs)
        weights = tuple(map(float, model.coefficients))
        scores = scratch.stored(known.select(weighted(F.col("features"), weights).alias("score")))
        below = counts[0] / (counts[0] + counts[1])
        low, spread = scores.agg(F.percentile_approx("score", below, 1_000_000), F.stddev_pop("score")).first()
        high = scores.where(F.col("score") > low).agg(F.min("score")).first()[0]
        return Ranking(weights, (low + (low if high is None else high)) / 2, max(spread, 1e-9) / 4)
