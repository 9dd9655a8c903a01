"""Removal of repeated byte strings by prefix-free parsing.

Every byte of a text that lies in a string of ``length`` bytes which also starts
earlier in the corpus is removed. Sorting the suffixes at all positions of a
large corpus costs many times its size, so the texts are parsed first: a rolling
hash picks trigger strings, the lowest in each stretch of ``length`` bytes, and
a phrase is the text around one trigger that its stretches cover. Equal
stretches have equal triggers, so the corpus order of suffixes breaks down into
the order of phrases and, within the phrases that share a trigger, the order of
their own suffixes:

1. Phrases go to the bucket of their trigger. Of equal phrases the first
   stands; the later ones are removed whole.
2. Only distinct phrases with one trigger can still share a part. Their
   suffixes, cut at ``length`` bytes, are sorted; of equal ones the first stands.
3. Each text drops the bytes found in either step.

Strings are compared by pairs of hashes: phrases by those of trigger and phrase,
suffixes by two independent ones of 64 and 32 bits. What moves between tasks are
packed arrays, and a stretch repeated within a task is settled there, so a
passage found in very many documents reaches a bucket once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.packed import deal, unpack
from ridelake.llm.text_hash import Texts, batches, runs

_TRIGGER = 32
#: Phrase: hashes of trigger and phrase, document, first stretch and number of stretches.
_PHRASE = [np.uint64, np.uint64, np.int64, np.int32, np.uint8]
#: Stretches of one document from a position on, and how many.
_RANGE = [np.int64, np.int32, np.uint8]
#: Suffix: two independent hashes, document and start.
_SUFFIX = [np.uint64, np.uint32, np.int64, np.int32]


def _later(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by keys, document and start, and which entries in that order
    repeat the keys of an entry that starts earlier."""
    order = np.lexsort((start, doc, *reversed(keys)))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
    return order, (doc[order] != doc[first]) | (start[order] != start[first])


def _phrases(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Trigger hash, phrase hash, text, first stretch and number of stretches."""
    size = len(texts.data)
    counts = np.maximum(np.diff(texts.bounds) - length + 1, 0)
    if not counts.any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    place = np.arange(size - _TRIGGER + 1)
    hashes = texts.hashes(place, place + _TRIGGER)
    lowest, width, span = (hashes & np.uint64(0xFFFFFFFF << 32)) | place.astype(np.uint64), 1, length - _TRIGGER + 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    if span > width:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    text = np.repeat(np.arange(len(texts)), counts)
    starts = runs(counts) + texts.bounds[:-1][text]
    trigger = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.append(True, trigger[1:] != trigger[:-1]))
    first, n = starts[cuts], np.diff(np.append(cuts, len(starts)))
    return hashes[trigger[cuts]], texts.hashes(first, first + n + length - 1), text[cuts], first - texts.bounds[text[cuts]], n


def _parse(length: int, buckets: int) -> Callable:
    """Texts to phrases dealt by trigger, and repeats already plain in the batch."""

    def parse(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            ids, found = table["id"].to_numpy(zero_copy_only=False), []
            for texts in batches(table["text"]):
                trigger, phrase, text, start, n = _phrases(texts, length)
                found.append((trigger, phrase, ids[texts.first + text], start, n))
            if not found:
                continue
            trigger, phrase, doc, start, n = (np.concatenate(x) for x in zip(*found, strict=True))
            order, later = _later([trigger.astype(np.uint64), phrase.astype(np.uint64)], doc, start)
            own, repeats = np.sort(order[~later]), order[later]
            phrases = deal(trigger[own].astype(np.uint64), buckets, [x[own] for x in (trigger, phrase, doc, start, n)], _PHRASE)
            settled = deal(doc[repeats], buckets, [x[repeats] for x in (doc, start, n)], _RANGE)
            keys = sorted({*phrases, *settled})
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(keys, pa.int32()), "phrases": pa.array([phrases.get(b) for b in keys], pa.binary()), "settled": pa.array([settled.get(b) for b in keys], pa.binary())})

    return parse


def _next_prime(n: int) -> int:
    """For dealing by remainder: evenly spaced ids then spread as well."""
    while any(n % k == 0 for k in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def _match_phrases(shards: int) -> Callable:
    """For each shard of documents: stretches to remove and phrases to compare further."""

    def match(table: pa.Table) -> pa.Table:
        trigger, phrase, doc, start, n = unpack(table["phrases"], _PHRASE)
        order, later = _later([trigger, phrase], doc, start)
        repeats, first = order[later], order[~later]
        same_trigger = trigger[first][1:] == trigger[first][:-1]
        other_phrase = same_trigger & (phrase[first][1:] != phrase[first][:-1])
        groups = np.cumsum(np.append(True, ~same_trigger)) if len(first) else first
        several = np.isin(groups, groups[1:][other_phrase]) if len(first) else np.zeros(0, bool)
        open_ = first[several]
        settled = [np.concatenate([a, b[repeats]]) for a, b in zip(unpack(table["settled"], _RANGE), (doc, start, n), strict=True)]
        gone, left = deal(settled[0], shards, settled, _RANGE), deal(doc[open_], shards, [x[open_] for x in (doc, start, n)], _RANGE)
        keys = sorted({*gone, *left})
        return pa.table({"shard": pa.array(keys, pa.int32()), "gone": pa.array([gone.get(b) for b in keys], pa.binary()), "open": pa.array([left.get(b) for b in keys], pa.binary())})

    return match


def _places(table: pa.Table, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a shard sorted by document, its entries in ``doc`` (sorted)."""
    ids = table["id"].to_numpy()
    return np.searchsorted(doc, ids, "left"), np.searchsorted(doc, ids, "right")


def _suffixes(length: int, buckets: int) -> Callable:
    """The suffixes of the open phrases of a shard, dealt by hash."""

    def expand(texts_: pa.Table, ranges: pa.Table) -> pa.Table:
        doc, start, n = unpack(ranges["open"], _RANGE)
        order = np.argsort(doc, kind="stable")
        doc, start, n = doc[order], start[order], n[order].astype(np.int64)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        if len(doc) and texts_.num_rows:
            low, high = _places(texts_, doc)
            ids = texts_["id"].to_numpy()
            for texts in batches(texts_["text"]):
                rows = slice(texts.first, texts.first + len(texts))
                counts = high[rows] - low[rows]
                if not counts.any():
                    continue
                text = np.repeat(np.arange(len(texts)), counts)
                entry = runs(counts) + low[rows][text]
                text, at = np.repeat(text, n[entry]), np.repeat(start[entry], n[entry]) + runs(n[entry])
                begin = texts.bounds[text] + at
                found.append((texts.hashes(begin, begin + length), texts.hashes(begin, begin + length, other=True) >> np.uint64(32), ids[rows][text], at))
        suffix, other, doc, at = (np.concatenate(x) for x in zip(*found, strict=True))
        packed = deal(suffix, buckets, [suffix, other, doc, at], _SUFFIX)
        return pa.table({"bucket": pa.array([*packed], pa.int32()), "suffixes": pa.array([*packed.values()], pa.binary())})

    return expand


def _match_suffixes(shards: int) -> Callable:
    def match(table: pa.Table) -> pa.Table:
        suffix, other, doc, start = unpack(table["suffixes"], _SUFFIX)
        order, later = _later([suffix, other], doc, start)
        repeats = order[later]
        gone = deal(doc[repeats], shards, [doc[repeats], start[repeats], np.ones(len(repeats))], _RANGE)
        return pa.table({"shard": pa.array([*gone], pa.int32()), "gone": pa.array([*gone.values()], pa.binary())})

    return match


def _cut(length: int) -> Callable:
    """The texts of a shard without the bytes of the given stretches."""

    def cut(texts_: pa.Table, ranges: pa.Table) -> pa.Table:
        doc, start, n = unpack(ranges["gone"], _RANGE)
        order = np.argsort(doc, kind="stable")
        doc, start, n = doc[order], start[order], n[order]
        low, high = _places(texts_, doc)
        out: dict[str, list] = {"doc_id": texts_["id"].to_pylist(), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for texts in batches(texts_["text"]):
            rows = slice(texts.first, texts.first + len(texts))
            counts = high[rows] - low[rows]
            text = np.repeat(np.arange(len(texts)), counts)
            entry = runs(counts) + low[rows][text]
            begin = texts.bounds[text] + start[entry]
            change = np.zeros(len(texts.data) + 1, np.int32)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + n[entry] + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = texts.bounds[:-1][np.diff(texts.bounds) > 0]
            begins[edges] = gone[edges]
            out["n_bytes"] += np.diff(texts.bounds).tolist()
            removed = texts.count(gone)
            out["n_removed"] += removed.tolist()
            out["n_spans"] += texts.count(begins).tolist()
            kept = texts.data[~gone].tobytes()
            bounds = np.append(0, np.cumsum(np.diff(texts.bounds) - removed))
            out["kept"] += [kept[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table(out, pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}))

    return cut


def remove_repeated_strings(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes of strings that start earlier elsewhere.

    A string of ``length`` bytes counts as repeated if it also starts in a
    document with a smaller id, or earlier in the same one; strings never reach
    across documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes: a cut
    may fall inside a character. NULL and short texts stay as they are (NULL as
    empty). Rows that share an id are copies of one document and stay together;
    rows without an id are left out. Other columns play no part.
    """
    if length < 2 * _TRIGGER or length > 255 + _TRIGGER - 1:
        raise ValueError(f"length must be between {2 * _TRIGGER} and {254 + _TRIGGER}")
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).where("id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (32 << 20) + 1)

    shards = _next_prime(buckets)
    texts = rows.withColumn("shard", F.pmod("id", F.lit(shards)).cast("int")).groupBy("shard")

    phrases = rows.mapInArrow(_parse(length, buckets), "bucket int, phrases binary, settled binary")
    ranges = phrases.groupBy("bucket").applyInArrow(_match_phrases(shards), "shard int, gone binary, open binary")
    suffixes = texts.cogroup(ranges.groupBy("shard")).applyInArrow(_suffixes(length, buckets), "bucket int, suffixes binary")
    more = suffixes.groupBy("bucket").applyInArrow(_match_suffixes(shards), "shard int, gone binary")
    gone = ranges.select("shard", "gone").unionByName(more)
    return texts.cogroup(gone.groupBy("shard")).applyInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
