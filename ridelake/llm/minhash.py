"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. A table key joins many minhashes, so
that only similar sets meet, and many tables are needed so that they do meet.
Here the keys are made from two small collections of minhash groups: every pair
of a group from the first and one from the second is a table, so ``groups``
squared tables cost only 2 * ``groups`` * ``rows`` minhashes. Keys are dealt to tasks
by their first half, so two documents meet in ``groups`` tasks at most.

Documents that share a key form clusters of candidates. Within a cluster, equal
sets are linked at once, and the distinct ones are compared in full, block by
block; a cluster of any size is thus spread over many tasks, and only links that
join something are passed on, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components, spanning_forest, spanning_links
from ridelake.llm.packed import deal, unpack
from ridelake.llm.scratch import Scratch
from ridelake.llm.text_hash import Texts, batches, mix

_KEY, _LINK, _SET = [np.uint64, np.int64], [np.int64, np.int64], [np.int64, np.int64, np.int64, np.int64]


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when 100 * intersection >= ``percent`` * union.

    With the defaults a pair at a similarity of 0.8 shares a key with a
    probability of 99.7 %, one at 0.85 with 99.98 %.
    """

    words: int = 5
    percent: int = 80
    rows: int = 5
    groups: int = 16
    block: int = 512


def shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the text of each.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, bounds = texts.hashes(*texts.words), texts.word_bounds
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(texts)), counts)
    n = max(len(hashes) - words + 1, 0)
    found = np.full(n, words, np.uint64)
    for i in range(words):
        found = mix(found * np.uint64(3) + hashes[i : i + n])
    whole = text[:n] == text[words - 1 :] if n else np.zeros(0, bool)
    found, text_of = found[whole], text[:n][whole]
    for size in range(1, words):
        short = np.flatnonzero(counts == size)
        one = np.full(len(short), size, np.uint64)
        for i in range(size):
            one = mix(one * np.uint64(3) + hashes[bounds[short] + i])
        found, text_of = np.append(found, one), np.append(text_of, short)
    order = np.lexsort((found, text_of))
    found, text_of = found[order], text_of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text_of[1:] != text_of[:-1])
    return found[new], text_of[new]


def _table_keys(found: np.ndarray, starts: np.ndarray, how: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each set in all tables, one row for each set, and their first halves."""
    factors = np.random.default_rng(97).integers(1, 2**63, (2, how.groups, how.rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sides = np.zeros((2, how.groups, len(starts)), np.uint64)
    for side in range(2):
        for group in range(how.groups):
            for factor in factors[side, group]:
                sides[side, group] = mix(sides[side, group] * np.uint64(3) + np.minimum.reduceat(found * factor, starts))
            sides[side, group] += np.uint64(group)
    keys = mix(sides[0][:, None] * np.uint64(3) + sides[1][None]).reshape(-1, len(starts)).T
    return keys, np.repeat(sides[0], how.groups, axis=0).T


def _heads(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry for each key, and links that join all documents with a common key."""
    order = np.lexsort((doc, key))
    new = np.ones(len(order), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
    return order[new], *spanning_forest(doc[order[~new]], doc[head[~new]])


def _first_of_group(doc: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each document, or what it is linked to by the links from ``a`` (sorted) to ``b``."""
    if not len(a):
        return doc
    place = np.minimum(np.searchsorted(a, doc), len(a) - 1)
    return np.where(a[place] == doc, b[place], doc)


def _sketch(how: Similarity, buckets: int):
    """Keys of each batch dealt by key, with the links and set sizes it settles."""

    def sketch(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            ids = table["id"].to_numpy(zero_copy_only=False)
            for texts in batches(table["text"], lower=True):
                found, text = shingles(texts, how.words)
                own = ids[texts.first : texts.first + len(texts)]
                counts = np.bincount(text, minlength=len(texts))
                some = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[some]
                sums = np.zeros((2, len(texts)), np.uint64)
                key, half, doc = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
                if len(some):
                    sums[0, some], sums[1, some] = np.add.reduceat(found, starts), np.add.reduceat(mix(found), starts)
                    keys, halves = _table_keys(found, starts, how)
                    key, half, doc = keys.reshape(-1), halves.reshape(-1), np.repeat(own[some], keys.shape[1])
                heads, a, b = _heads(key, doc)
                heads = np.sort(heads)
                stands = _first_of_group(doc[heads], a, b)
                parts = [
                    deal(half[heads], buckets, [key[heads], stands], _KEY),
                    deal(a, buckets, [a, b], _LINK),
                    deal(own, buckets, [own, counts, sums[0].view(np.int64), sums[1].view(np.int64)], _SET),
                ]
                at = sorted(set().union(*parts))
                yield pa.RecordBatch.from_pydict({"bucket": pa.array(at, pa.int32())} | {n: pa.array([p.get(i) for i in at], pa.binary()) for n, p in zip(("keys", "links", "sets"), parts, strict=True)})

    return sketch


def _match(table: pa.Table) -> pa.Table:
    _, a, b = _heads(*unpack(table["keys"], _KEY))
    old = unpack(table["links"], _LINK)
    links = spanning_forest(np.append(old[0], a), np.append(old[1], b))
    sets = unpack(table["sets"], _SET)
    none = [pa.nulls(len(links[0]), pa.int64())] * 3
    columns = [pa.concat_arrays([pa.array(x), pa.array(y)]) for x, y in zip(sets, [links[0], *none], strict=True)]
    return pa.table([*columns, pa.concat_arrays([pa.nulls(len(sets[0]), pa.int64()), pa.array(links[1])])], ["id", "n", "sum_a", "sum_b", "other"])


def _compare(how: Similarity):
    """Links among the sets of each tile, given as rows of (tile, id, text)."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile").combine_chunks()
        tile, ids = table["tile"].to_numpy(), table["id"].to_numpy()
        cuts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])) if len(tile) else np.zeros(0, int)
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for begin, end in zip(cuts, np.append(cuts[1:], len(tile)), strict=True):
            parts = [(found, text + texts.first) for texts in batches(table["text"].slice(begin, end - begin), lower=True) for found, text in [shingles(texts, how.words)]]
            found, text = (np.concatenate(x) for x in zip(*parts, strict=True))
            sizes = np.bincount(text, minlength=end - begin)
            _, place, times = np.unique(found, return_inverse=True, return_counts=True)
            shared = times[place] > 1
            place, text = np.unique(place[shared], return_inverse=True)[1], text[shared]
            order = np.argsort(place, kind="stable")
            place, text = place[order], text[order]
            both = np.zeros((end - begin, end - begin), np.float32)
            for low in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
                some = slice(*np.searchsorted(place, [low, low + 4096]))
                member = np.zeros((end - begin, 4096), np.float32)
                member[text[some], place[some] - low] = 1
                both += member @ member.T
            both = both.astype(np.int64)
            out.append(spanning_links(100 * both >= how.percent * (sizes[:, None] + sizes - both), ids[begin:end]))
        a, b = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"a": a, "b": b})

    return compare


def near_duplicates(docs: DataFrame, how: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near-duplicates of each document.

    Words are runs of characters other than white space (0x09-0x0D, 0x20), with
    A-Z read as a-z. Returns ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable by links, its own included) and
    ``kept`` (whether that is its own). NULL and wordless texts have an empty
    set, which is linked with nothing. Rows that share an id are copies of one
    document and give one row; rows without an id are left out; other columns
    play no part.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).where("id is not null")
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // 20_000 + 1)

    keys = rows.mapInArrow(_sketch(how, buckets), "bucket int, keys binary, links binary, sets binary")
    found = scratch.save(keys.groupBy("bucket").applyInArrow(_match, "id long, n long, sum_a long, sum_b long, other long"), "sketches")
    sets = found.where("other is null").drop("other").dropDuplicates(["id"])
    clusters = connected_components(found.where("other is not null"), "id", "other", scratch, "clusters")

    heads = clusters.select(F.col("component_id").alias("id")).distinct().withColumn("component_id", F.col("id"))
    members = sets.join(clusters.unionByName(heads), "id").withColumnRenamed("component_id", "cluster")
    same = ["cluster", "n", "sum_a", "sum_b"]
    first = members.groupBy(*same).agg(F.min("id").alias("first"))
    copies = members.join(first, same).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    sizes = first.groupBy("cluster").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / how.block)
    dealt = first.join(sizes, "cluster").select("cluster", F.col("first").alias("id"), blocks.alias("blocks"), F.pmod(F.xxhash64("first"), blocks).alias("own"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = tiles.select("id", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    texts = tiles.join(rows, "id")
    links = texts.groupBy(F.pmod("tile", F.lit(4 * buckets)).alias("deal")).applyInArrow(_compare(how), "a long, b long")

    groups = connected_components(links.unionByName(copies), "a", "b", scratch, "groups").withColumnRenamed("component_id", "group")
    result = sets.join(groups, "id", "left").select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("group", "id").alias("component_id"))
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))
