"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut in halves and each half gets a codebook of its own; the pairs of
codewords form a grid of cells, far finer than one codebook of the same cost.
A vector visits the cells in order of their distance from it (the sum over both
halves) as far as needed to find a neighbour at the threshold with the target
recall, and is compared there with the vectors of its label.

The cells are found by multi-sequence traversal: the codewords of both halves are
sorted by distance, and the next cell is always the nearest pair that borders on
those already visited, so the grid as a whole is never ranked.

How far that is follows from a trial when the index is built: sampled vectors
are turned by exactly the threshold's angle in random directions, and the place
of the turned vector's cell in the order is noted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components, spanning_links
from ridelake.llm.scratch import Scratch


#: The codewords of the first and of the second half.
Books = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Index:
    """``sample`` bounds the vectors that codebooks and depth are fitted on;
    all vectors are indexed and compared."""

    cosine: float = 0.93
    recall: float = 0.995
    codewords: int = 64
    sample: int = 20_000
    block: int = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ codebook.T + (codebook**2).sum(1)


def _codebook(points: np.ndarray, size: int) -> np.ndarray:
    """k-means centres, from distinct points spread over the sample."""
    points = np.unique(points, axis=0)
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(12):
        nearest = _distances(points, centres).argmin(1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(0)
    return centres


def _halves(vectors: np.ndarray, books: Books) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each vector's halves to the codewords of their codebooks."""
    half = vectors.shape[1] // 2
    return _distances(vectors[:, :half], books[0]), _distances(vectors[:, half:], books[1])


def traverse(first: np.ndarray, second: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``depth`` nearest cells of each vector, nearest first.

    Each codeword of the first half points to the nearest one of the second half
    that it was not paired with yet; the nearest of these pairs comes next. The
    traversals of a batch advance together.
    """
    rows, columns = first.argsort(1), second.argsort(1)
    first = np.take_along_axis(first, rows, 1)
    second = np.append(np.take_along_axis(second, columns, 1), np.full((len(second), 1), np.inf), axis=1)
    depth = min(depth, rows.shape[1] * columns.shape[1])
    upcoming, front = np.zeros(first.shape, np.int64), first + second[:, :1]
    every = np.arange(len(first))
    found = np.zeros((2, depth, len(first)), np.int64)
    for step in range(depth):
        row = front.argmin(1)
        column = upcoming[every, row]
        found[:, step] = rows[every, row], columns[every, column]
        upcoming[every, row] = column + 1
        front[every, row] = first[every, row] + second[every, column + 1]
    return found[0].T, found[1].T


def fit(sample: np.ndarray, how: Index) -> tuple[Books, int]:
    """Codebooks of both halves, and how many cells a vector has to visit."""
    sample = _unit(sample.astype(np.float64))
    half = sample.shape[1] // 2
    books = _codebook(sample[:, :half], how.codewords), _codebook(sample[:, half:], how.codewords)
    rng = np.random.default_rng(11)
    probe = sample[rng.permutation(len(sample))[:2000]]
    aside = rng.normal(size=probe.shape)
    aside -= (aside * probe).sum(1, keepdims=True) * probe
    aside[np.linalg.norm(aside, axis=1) == 0] = 1
    turned = how.cosine * probe + np.sqrt(1 - how.cosine**2) * _unit(aside)
    first, second = _halves(probe, books)
    row, column = (d.argmin(1)[:, None] for d in _halves(turned, books))
    reached = np.take_along_axis(first, row, 1) + np.take_along_axis(second, column, 1)
    place = sum((first[:, [i]] + second < reached).sum(1) for i in range(first.shape[1]))
    return books, int(np.quantile(place, how.recall)) + 1


def _visits(indexes: dict[int, tuple[Books, int]], width: int):
    """For each vector and each row of the grid it visits: which cells there,
    and which of them is its own (-1 if it lies in another row).

    ``indexes`` holds codebooks and depth for each length of vectors. Vectors of
    a length so rare that the sample lacks it all share one cell.
    """

    def visit(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for part in _of_one_length(table, 500):
                vectors = _unit(_matrix(part["vector"]))
                length = vectors.shape[1]
                books, depth = indexes.get(length) or ((np.zeros((1, length // 2)), np.zeros((1, length - length // 2))), 1)
                rows, columns = traverse(*_halves(vectors, books), depth)
                seen = np.zeros((len(vectors), len(books[0]), width), bool)
                seen[np.arange(len(vectors))[:, None], rows, columns] = True
                vector, row = np.nonzero(seen.any(2))
                own = np.where(rows[vector, 0] == row, columns[vector, 0], -1)
                masks = np.packbits(seen[vector, row], axis=1)
                moved = part.select(["id", "label", "weight", "vector"]).take(pa.array(vector))
                sizes = np.full(len(vector), length)
                yield pa.RecordBatch.from_arrays([*moved.columns, pa.array(sizes, pa.int32()), pa.array(row, pa.int32()), pa.array(own, pa.int32()), pa.array([m.tobytes() for m in masks], pa.binary())], ["id", "label", "weight", "vector", "length", "row", "own", "seen"])

    return visit


def _of_one_length(table: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """The rows in parts of up to ``most``, each with vectors of one length."""
    lengths = pc.list_value_length(table["vector"]).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for i in range(0, len(rows), most):
            yield table.take(pa.array(rows[i : i + most]))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _compare(cosine: float, width: int):
    """Per tile: how many vectors each one links with, and links that span them."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile").combine_chunks()
        tile, ids, weight, own = (table[c].to_numpy() for c in ("tile", "id", "weight", "own"))
        visitor = table["visitor"].to_numpy(zero_copy_only=False)
        seen = np.unpackbits(np.frombuffer(b"".join(table["seen"].to_pylist()), np.uint8).reshape(len(ids), -1), axis=1, count=width).astype(bool)
        cuts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for begin, end in zip(cuts, np.append(cuts[1:], len(tile)), strict=True):
            vectors = _unit(_matrix(table["vector"].slice(begin, end - begin)))
            a, b = np.flatnonzero(visitor[begin:end]), np.flatnonzero(~visitor[begin:end])
            near = vectors[a] @ vectors[b].T >= cosine
            a, b = begin + a, begin + b
            linked = near & seen[a][:, own[b]] & (ids[a][:, None] > ids[b])
            if not linked.any():
                continue
            a, b, linked = a[linked.any(1)], b[linked.any(0)], linked[linked.any(1)][:, linked.any(0)]
            found.append((ids[a], ids[a], linked @ weight[b]))
            found.append((ids[b], ids[b], weight[a] @ linked))
            names, place = np.unique(np.append(ids[a], ids[b]), return_inverse=True)
            joined = np.zeros((len(names), len(names)), bool)
            joined[np.ix_(place[: len(a)], place[len(a) :])] |= linked
            ends = spanning_links(joined | joined.T, names)
            found.append((*ends, np.zeros(len(ends[0]), np.int64)))
        a, b, n = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"id": a, "other": b, "n": n.astype(np.int64)})

    return compare


def near_vectors(vectors: DataFrame, how: Index = Index(), vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """The links and the group of each vector.

    Two vectors are linked when their labels are equal and their cosine, in
    double precision, reaches the threshold. Returns ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest id reachable,
    its own included) and ``kept`` (whether that is its own). A vector links
    with nothing if it or its label is NULL, or if it is zero or holds NULL or
    non-finite components. Only vectors of one length are compared. Equal vectors are compared once and counted each. Rows without an id are
    left out; other columns play no part.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "near-vectors")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("vector")).where("id is not null")
    sound = F.expr("label is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    distinct = rows.where(F.coalesce(sound, F.lit(False))).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    distinct = scratch.save(distinct, "distinct")

    sample = [r.vector for r in distinct.orderBy(F.xxhash64("id"), "id").select("vector").limit(how.sample).collect()]
    if not sample:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    indexes = {n: fit(np.array([v for v in sample if len(v) == n]), how) for n in {len(v) for v in sample}}

    kind = distinct.schema["label"].dataType.simpleString()
    visits = distinct.mapInArrow(_visits(indexes, how.codewords), f"id long, label {kind}, weight long, vector array<double>, length int, row int, own int, seen binary")
    visits = scratch.save(visits, "visits")
    counts = visits.groupBy("label", "length", "row").agg(F.ceil(F.count("*") / how.block).alias("visiting"), F.ceil(F.count_if(F.col("own") >= 0) / how.block).alias("living")).where("living > 0")
    visits = visits.join(counts, ["label", "length", "row"])
    block = F.xxhash64("id")
    visitors = visits.select("*", F.lit(True).alias("visitor"), F.pmod(block, "visiting").alias("a"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("living") - 1)).alias("b"))
    living = visits.where("own >= 0").select("*", F.lit(False).alias("visitor"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("visiting") - 1)).alias("a"), F.pmod(block, "living").alias("b"))
    tiles = visitors.unionByName(living).select("id", "weight", "vector", "own", "seen", "visitor", F.xxhash64("label", "length", "row", "a", "b").alias("tile"))
    deals = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = tiles.groupBy(F.pmod("tile", F.lit(deals)).alias("deal")).applyInArrow(_compare(how.cosine, how.codewords), "id long, other long, n long")
    found = scratch.save(found, "links")

    groups = connected_components(found, "id", "other", scratch).select(F.col("id").alias("first"), F.col("component_id").alias("group"))
    linked = found.groupBy(F.col("id").alias("first")).agg(F.sum("n").alias("others"))
    firsts = distinct.withColumnRenamed("id", "first").join(linked, "first", "left").join(groups, "first", "left")
    result = rows.join(firsts, ["label", "vector"], "left").select(
        F.col("id").alias("vec_id"),
        (F.coalesce("weight", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("group", "first", "id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
