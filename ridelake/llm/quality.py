"""Quality rules: a log-likelihood ratio between trusted and raw text.

Every text is read as hashed byte n-grams. Two multinomials over the hash
buckets are counted from the corpus itself, one from all documents and one from
a trusted sample; a document's score is its mean log-ratio per n-gram, so long
and short texts compare. Documents whose score lies under a fixed threshold are
rejected, as are those that fail two base rules: too few words, or too many
words in repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text_hash import Texts, batches, mix

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rules:
    """Parameters of the filter.

    ``trusted_sample`` bounds how many trusted documents the target model is
    fitted on; the raw model always counts all documents.
    """

    order: int = 4
    buckets: int = 1 << 16
    threshold: float = -0.5
    min_words: int = 10
    max_repeat_percent: int = 20
    trusted_sample: int = 20_000


def _ngrams(texts: Texts, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram and the text it lies in."""
    sizes = np.maximum(np.diff(texts.bounds) - rules.order + 1, 0)
    text = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    starts = np.arange(len(text)) + (texts.bounds[:-1] - first)[text]
    buckets = texts.hashes(starts, starts + rules.order) % np.uint64(rules.buckets)
    return buckets.astype(np.int64), text


def fit(docs: DataFrame, trusted: DataFrame, rules: Rules = Rules(), doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """The log-ratio of each bucket.

    One n-gram is added to each bucket of the raw counts and its share to the
    trusted ones, so a bucket seen equally often in both has a ratio of 0.
    ``trusted`` has the ids of trusted documents in its column ``doc_id``; a
    hash order picks the sample. With no trusted document every ratio is 0.
    """
    sample = trusted.select(F.col(doc_id).cast("long").alias("id")).where("id is not null").distinct()
    sample = sample.orderBy(F.xxhash64("id"), "id").limit(rules.trusted_sample)
    ids = np.array([r.id for r in sample.collect()], np.int64)

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(rules.buckets, np.int64), np.zeros(rules.buckets, np.int64)
        for table in tables:
            chosen = np.isin(table["id"].fill_null(-(2**63)).to_numpy(zero_copy_only=False), ids)
            for texts in batches(table["text"]):
                bucket, of = _ngrams(texts, rules)
                raw += np.bincount(bucket, minlength=rules.buckets)
                marked = chosen[texts.first : texts.first + len(texts)][of]
                target += np.bincount(bucket[marked], minlength=rules.buckets)
        some = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"bucket": some, "raw": raw[some], "target": target[some]})

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    counts = rows.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    found = np.array([tuple(r) for r in counts.collect()], np.int64).reshape(-1, 3)
    if not found[:, 2].any():
        return np.zeros(rules.buckets)
    raw = np.ones(rules.buckets)
    target = raw * found[:, 2].sum() / found[:, 1].sum()
    raw[found[:, 0]] += found[:, 1]
    target[found[:, 0]] += found[:, 2]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _repeated_words(texts: Texts) -> np.ndarray:
    """Per text, the words in windows of five words that it holds twice or more."""
    words, bounds = texts.hashes(*texts.words), texts.word_bounds
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    n = len(words) - _REPEAT_WINDOW + 1
    if n < 1:
        return np.zeros(len(texts), np.int64)
    window = mix(text[:n].astype(np.uint64))
    for i in range(_REPEAT_WINDOW):
        window = mix(window * np.uint64(3) + words[i : i + n])
    whole = np.flatnonzero(text[:n] == text[_REPEAT_WINDOW - 1 :])
    order = whole[np.argsort(window[whole], kind="stable")]
    same = window[order][1:] == window[order][:-1]
    repeated = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + _REPEAT_WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return np.diff(covered[bounds])


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    starts, ends, text = texts.lines
    worded = np.searchsorted(texts.words[0], ends) > np.searchsorted(texts.words[0], starts)
    starts, ends, text = starts[worded], ends[worded], text[worded]
    keys = np.stack([text.astype(np.uint64), texts.hashes(starts, ends)])
    distinct = np.unique(keys, axis=1)[0].astype(np.int64) if len(text) else text
    return np.bincount(text, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    word_byte = np.zeros(len(texts.data) + 1, np.int8)
    np.add.at(word_byte, texts.words[0], 1)
    np.add.at(word_byte, texts.words[1], -1)
    inside = np.cumsum(word_byte[:-1], dtype=np.int8).astype(bool)
    return {
        "n_words": np.diff(texts.word_bounds),
        "word_chars": texts.count(inside & (texts.data & 0xC0 != 0x80)),
        "n_symbols": texts.count(_SYMBOLS[texts.data]),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": _repeated_words(texts),
    }


def _judge(column: pa.Array, ratios: np.ndarray, rules: Rules) -> dict[str, np.ndarray]:
    """All measures, the score and the verdict of each text of an Arrow column."""
    parts = []
    for texts in batches(column):
        found = _measure(texts)
        bucket, of = _ngrams(texts, rules)
        total = np.bincount(of, ratios[bucket], minlength=len(texts))
        found["score"] = total / np.maximum(np.bincount(of, minlength=len(texts)), 1)
        few, many = found["n_words"] < rules.min_words, 100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"]
        found["base_failed"] = few | many
        found["kept"] = ~found["base_failed"] & (found["score"] >= rules.threshold)
        parts.append(found)
    names = [*MEASURES, "score", "base_failed", "kept"]
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in names}


def measure_quality(docs: DataFrame, trusted: DataFrame, rules: Rules = Rules(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its measures, score and verdict.

    Columns: ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``score``,
    ``base_failed`` and ``kept``. A NULL or empty text has no words, so it fails
    the base rules. Repeated rows are judged alike and each returned; other
    columns of ``docs`` play no part.
    """
    ratios = fit(docs, trusted, rules, doc_id, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def judge(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            if table.num_rows:
                yield pa.RecordBatch.from_pydict({"doc_id": table["doc_id"]} | _judge(table["text"], ratios, rules))

    longs = ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(judge, f"doc_id {kind}, {longs}, score double, base_failed boolean, kept boolean")


def keep_good_documents(docs: DataFrame, trusted: DataFrame, rules: Rules = Rules(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that pass, whole rows with the columns of ``docs``."""
    ratios = fit(docs, trusted, rules, doc_id, text)

    def keep(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            if table.num_rows:
                yield table.filter(pa.array(_judge(table[text], ratios, rules)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
