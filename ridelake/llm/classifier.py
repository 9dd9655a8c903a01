"""Quality classifier: logistic regression on hashed word n-grams.

Each word is read twice, as written and as its shape (which kinds of characters it
has, and whether it repeats the word before), so that text made of words never seen
is judged as well. A document is the share of each n-gram bucket among all of its
n-grams, which makes its score a sparse dot product with the weights.

The weights follow the regularised leader: each document moves the sums behind the
weights of its own buckets, and the penalties are applied when a weight is read, so
rare n-grams stay at exactly zero. Documents are learned in shards side by side; all
shards begin an epoch with the mean of what they found in the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.packed import pack, unpack
from ridelake.llm.scratch import Scratch
from ridelake.llm.text_hash import Texts, batches, mix

_FEATURE = [np.uint32, np.float32]
_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_PLAIN_MARKS = b".,;:?'\"()-"
_KINDS = [np.isin(np.arange(256), list(kind)) for kind in (_LETTERS, _LETTERS.upper(), b"0123456789", _PLAIN_MARKS)]
#: Characters of a word: lower case, upper case, digits, usual marks, other ASCII.
_KINDS.append(~np.logical_or.reduce([*_KINDS, np.arange(256) > 127]))


@dataclass(frozen=True)
class Learner:
    """``sample`` bounds how many labelled documents are learned from, picked in
    the order of a hash; ``shard`` is about how many of them one task learns."""

    order: int = 2
    buckets: int = 1 << 16
    sample: int = 20_000
    shard: int = 2_500
    epochs: int = 4
    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.1
    l2: float = 0.001

    def weights(self, sums: np.ndarray) -> np.ndarray:
        """The weights that follow from the sums of gradients and of their squares."""
        z, squares = sums
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.smoothing + np.sqrt(squares)) / self.rate + self.l2))


def _ngrams(texts: Texts, how: Learner) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram and the text it lies in."""
    starts, ends = texts.words
    words = texts.hashes(starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.word_bounds))
    shapes = np.zeros(len(words), np.uint64)
    shapes[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    for i, kind in enumerate(_KINDS, 1):
        count = np.concatenate([[0], np.cumsum(kind[texts.data])])
        shapes |= (count[ends] > count[starts]).astype(np.uint64) << np.uint64(i)
    buckets, places = [], []
    for symbols in (words, mix(shapes + np.uint64(1))):
        grams = symbols
        for n in range(1, how.order + 1):
            if n > 1:
                grams = mix(grams[:-1] * np.uint64(3) + symbols[n - 1 :])
            whole = text[: len(grams)] == text[len(text) - len(grams) :]
            buckets.append((grams[whole] % np.uint64(how.buckets)).astype(np.int64))
            places.append(text[: len(grams)][whole])
    return np.concatenate(buckets), np.concatenate(places)


def _features(how: Learner):
    """Each labelled document as its distinct buckets and their shares, packed."""

    def features(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for texts in batches(table["text"]):
                bucket, text = _ngrams(texts, how)
                keys, counts = np.unique(text * how.buckets + bucket, return_counts=True)
                share = counts / np.bincount(text, minlength=len(texts))[keys // how.buckets]
                cuts = np.searchsorted(keys, np.arange(1, len(texts)) * how.buckets)
                packed = [pack(list(x), _FEATURE) for x in zip(np.split(keys % how.buckets, cuts), np.split(share, cuts), strict=True)]
                own = table.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([own["id"], own["label"], pa.array(packed, pa.binary())], ["id", "label", "features"])

    return features


def _learn(how: Learner, start: np.ndarray):
    """One pass over a shard: what it adds to the sums, the last place for the bias."""

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("id", "ascending")])
        sums = start.copy()
        for label, features in zip(table["label"].to_pylist(), table["features"], strict=True):
            bucket, share = unpack([features], _FEATURE)
            at, x = np.append(bucket.astype(np.int64), how.buckets), np.append(share, 1.0)
            z, squares = sums[:, at]
            weights = how.weights(sums[:, at])
            gradient = (_chance(weights @ x) - label) * x
            steps = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / how.rate
            sums[:, at] = z + gradient - steps * weights, squares + gradient**2
        moved = np.flatnonzero((sums != start).any(0))
        return pa.table({"bucket": moved, "z": (sums - start)[0, moved], "squares": (sums - start)[1, moved]})

    return learn


def _chance(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit(docs: DataFrame, labels: DataFrame, how: Learner = Learner(), doc_id: str = "doc_id", text: str = "text", label: str = "label") -> np.ndarray:
    """The weight of each bucket, followed by the bias.

    ``labels`` has the ids of labelled documents with 1 (good) or 0; rows with a
    NULL are left out, and a document with both labels counts as 0. Without any
    labelled document all weights are 0.
    """
    known = labels.select(F.col(doc_id).cast("long").alias("id"), F.col(label).cast("double").alias("label")).dropna()
    known = known.groupBy("id").agg(F.min("label").alias("label")).withColumn("place", F.xxhash64("id"))
    known = known.orderBy("place", "id").limit(how.sample)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    rows = rows.join(F.broadcast(known.select("id", "label")), "id")  # at most ``sample`` rows
    found = rows.mapInArrow(_features(how), "id long, label double, features binary")
    found = Scratch(docs.sparkSession, "classifier").save(found.withColumn("place", F.xxhash64("id")), "features")

    shards = found.count() // how.shard + 1
    dealt = found.withColumn("shard", F.pmod("place", F.lit(shards)))
    sums = np.zeros((2, how.buckets + 1))
    for _ in range(how.epochs):
        moved = dealt.groupBy("shard").applyInArrow(_learn(how, sums), "bucket long, z double, squares double")
        mean = moved.groupBy("bucket").agg(F.sum("z").alias("z"), F.sum("squares").alias("squares")).toArrow()
        sums[:, mean["bucket"].to_numpy()] += np.stack([mean["z"].to_numpy(), mean["squares"].to_numpy()]) / shards
    return how.weights(sums)


def classify_quality(docs: DataFrame, labels: DataFrame, how: Learner = Learner(), threshold: float = 0.7, doc_id: str = "doc_id", text: str = "text", label: str = "label") -> DataFrame:
    """How likely each document is a good one, by what the labelled ones are like.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``
    on, else 0). Only texts are scored: no other column plays a part. A NULL, empty
    or blank text gets the score of the bias alone. Repeated rows are scored alike
    and each returned. Without labelled documents every score is 0.5.
    """
    weights = fit(docs, labels, how, doc_id, text, label)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def score(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for texts in batches(table["text"]):
                bucket, of = _ngrams(texts, how)
                margin = np.bincount(of, weights[bucket], len(texts)) / np.maximum(np.bincount(of, minlength=len(texts)), 1)
                own = table["doc_id"].slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([own, pa.array(_chance(margin + weights[-1]))], ["doc_id", "score"])

    scored = rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
