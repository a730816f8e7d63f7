"""Toxicity scores from a counterfactual-regularised linear classifier.

A text is described by the words in it and by their first four to six letters,
so that inflected insults are known by their stem. Labelled texts that mention
a group of people are also seen with another group of the same kind in its
place, and the training loss penalises any change of score between the two.
Naming a group thus cannot make a text toxic, however often abusive texts do.

The classifier is fitted with numpy on a bounded, documented sample of labelled
rows; scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arremate.llm.common import apart, table

#: Interchangeable names of groups, by kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "mexican", "chinese", "indian"),
    ("disabled", "deaf", "blind"), ("immigrants", "natives", "refugees"), ("old", "young"),
)
SWAP = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
#: At most so many labelled rows of each label are used for training.
TRAINING_ROWS = 4000
MAX_FEATURES = 4000
FAIRNESS = 5.0
TOXIC_FROM = 0.3


def words_of(text: str | None) -> set[str]:
    return set(LETTERS.findall((text or "").lower()))


def features_of(word: str) -> tuple[str, ...]:
    """The word itself (ending marked) and its stems."""
    return (word + "$", *(word[:n] for n in STEMS if len(word) >= n))


def _hashed(words: set[str]) -> bytes:
    ids = {zlib.crc32(f.encode()) for w in words for f in features_of(w)}
    return np.fromiter(ids, np.uint32, len(ids)).tobytes()


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        bags = [words_of(t) for t in rows["text"]]
        swapped = [_hashed({SWAP.get(w, w) for w in b}) if not SWAP.keys().isdisjoint(b) else b"" for b in bags]
        yield pd.DataFrame({"doc_id": rows["doc_id"], "toxic": rows["toxic"], "own": [_hashed(b) for b in bags], "other": swapped})


@dataclass
class ToxicityModel:
    """Weights by the crc32 of a feature, and a bias."""

    weights: dict[int, float]
    bias: float

    def forget(self) -> None:
        self.__dict__.pop("_hits", None)

    def scores(self, texts) -> np.ndarray:
        known, hits = self.weights, self.__dict__.setdefault("_hits", {})
        if len(hits) > 400_000:
            hits.clear()
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            words = words_of(text)
            found = set()
            for w in words.difference(hits):
                hits[w] = tuple(k for k in (zlib.crc32(f.encode()) for f in features_of(w)) if k in known)
            for ids in filter(None, map(hits.__getitem__, words)):
                found.update(ids)
            out[i] = self.bias + sum(known[k] for k in sorted(found))
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(toxic: np.ndarray, own: list[bytes], other: list[bytes], class_weight: tuple[float, float] = (1.0, 1.0),
        fairness: float = FAIRNESS, steps: int = 400) -> ToxicityModel:
    """Fit on hashed features; ``other`` holds the features after the swap, or nothing.

    Loss: weighted log loss + small L2 + ``fairness`` times the mean squared
    change of score between a text and its swapped form.
    """
    toxic = np.asarray(toxic, bool)
    n = len(toxic)
    if n == 0 or toxic.all() or not toxic.any():  # nothing to tell apart
        return ToxicityModel({}, 4.0 if n and toxic.all() else -4.0)
    bags = [np.frombuffer(b, np.uint32) for b in own]
    met = [np.unique(np.concatenate([bags[i] for i in np.flatnonzero(toxic == label)]), return_counts=True)
           for label in (True, False)]
    ids = np.union1d(met[0][0], met[1][0])
    pos, neg = np.zeros(len(ids)), np.zeros(len(ids))
    for held, (some, count) in zip((pos, neg), met, strict=True):
        held[np.searchsorted(ids, some)] = count
    # How many standard errors the log odds of a feature lie from nothing.
    odds = np.log((pos + .5) / (toxic.sum() - pos + .5)) - np.log((neg + .5) / (n - toxic.sum() - neg + .5))
    sure = np.abs(odds) / np.sqrt(1 / (pos + .5) + 1 / (neg + .5))
    order = np.argsort(-sure, kind="stable")[:MAX_FEATURES]
    kept = np.sort(ids[order[(sure[order] > 2) & ((pos + neg)[order] >= min(3, n / 4))]])

    pairs = [i for i, b in enumerate(other) if b]
    rows, cols = [], []
    for r, b in enumerate([*bags, *(np.frombuffer(other[i], np.uint32) for i in pairs)]):
        k = np.searchsorted(kept, b)
        k = k[(k < len(kept)) & (kept[np.minimum(k, len(kept) - 1)] == b)] if len(kept) else k[:0]
        rows.append(np.full(len(k), r))
        cols.append(k)
    rows, cols = np.concatenate(rows), np.concatenate(cols)
    total = n + len(pairs)
    cost = np.where(toxic, class_weight[1], class_weight[0])
    cost = cost / cost.sum()
    w, m, v = (np.zeros(len(kept) + 1) for _ in range(3))  # the last weight is the bias
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[cols], total) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        slope = np.zeros(total)
        slope[:n] = cost * (p[:n] - toxic)
        if pairs:
            change = 2 * fairness * (p[pairs] - p[n:]) / len(pairs)
            slope[pairs] += change * p[pairs] * (1 - p[pairs])
            slope[n:] -= change * p[n:] * (1 - p[n:])
        g = np.append(np.bincount(cols, slope[rows], len(kept)), slope.sum()) + 1e-4 * np.append(w[:-1], 0)
        m, v = .9 * m + .1 * g, .999 * v + .001 * g * g
        w -= .1 * (m / (1 - .9 ** step)) / (np.sqrt(v / (1 - .999 ** step)) + 1e-8)
    return ToxicityModel(dict(zip(kept.tolist(), w[:-1].tolist(), strict=True)), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on labelled documents (``doc_id``, ``toxic`` 0/1), at most ``rows`` of each label.

    The sample is drawn by hashing ids, so reruns agree. Rows with a null id,
    label or text teach nothing. Class weights restore the labels' true shares.
    """
    marked = labels.where("toxic is not null and doc_id is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, rows / max(rows, counts.get(1, 0))).otherwise(rows / max(rows, counts.get(0, 0)))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    # The draw is bounded by ``rows``, so it is sent to the texts.
    sample = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
              .mapInPandas(_described, "doc_id long, toxic int, own binary, other binary").toPandas()
              .sort_values(["doc_id", "toxic"], ignore_index=True))
    toxic = sample["toxic"].to_numpy() == 1
    weight = tuple(counts.get(k, 0) / max(1, int((toxic == bool(k)).sum())) for k in (0, 1))
    return fit(toxic, [bytes(b) for b in sample["own"]], [bytes(b) for b in sample["other"]], weight)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1; a null text scores as an empty one.

    An existing column of that name is replaced. Rows keep their order and number,
    repeated ones score alike, and an empty table stays empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # at most MAX_FEATURES weights

    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(sent.value.scores(batch))
        sent.value.forget()  # an idle worker keeps nothing

    return docs.withColumn("toxicity", F.pandas_udf(judged, "double")("text"))


def without_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` that score below ``toxic_from``, with their own columns."""
    return apart(docs, ["text"], lambda d: score(d, model).where(F.col("toxicity") < toxic_from).drop("toxicity"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from three of four labelled ones only."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs, labels.where(~held_out))
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")))
