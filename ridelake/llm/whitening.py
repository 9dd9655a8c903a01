"""Whitening of embeddings by their leading principal components.

The components are the leading eigenvectors of the covariance of the distinct
vectors, which is never formed: a pass over the centred rows X gives its product
with a block Q as the sum of X'(XQ), and only that small block reaches the driver.

A Chebyshev polynomial of the covariance, one pass for each degree, damps what the
block holds of the unwanted end of the spectrum and enlarges the rest. The block is
made orthonormal again (QR) and turned so that it holds approximate eigenvectors
(Rayleigh-Ritz). This goes on until the product of each wanted vector with the
covariance is that vector times its eigenvalue, to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.scratch import Scratch

_ROWS = 2048


@dataclass(frozen=True)
class Spectrum:
    """``block`` vectors are iterated to find the wanted ``components``. They count
    as found when they are off by at most ``tolerance`` of the largest eigenvalue,
    or after ``rounds`` polynomials of the given ``degree``."""

    components: int = 4
    block: int = 32
    degree: int = 10
    tolerance: float = 1e-12
    rounds: int = 40
    scale: int = 256


@dataclass
class Components:
    """Unit vectors in the columns of ``vectors`` with their eigenvalues, for ``n``
    distinct vectors that add up to ``sums``."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float
    residual: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _matrices(tables: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for table in tables:
        for part in (table.slice(i, _ROWS) for i in range(0, table.num_rows, _ROWS)):
            yield part, part["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _packed(length: int):
    """Vectors as blocks of the smallest kind of integer that holds them, which are
    far cheaper to read again and again."""

    def pack(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _matrices(tables, length):
            kind = np.result_type(*(np.min_scalar_type(v) for v in (min(x.min(), -1), x.max())))
            kind = kind if kind.kind == "i" else np.dtype(np.int64)
            yield pa.RecordBatch.from_pydict({"kind": [kind.str], "block": [x.astype(kind).tobytes()]})

    return pack


def _blocks(tables: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for table in tables:
        for kind, block in zip(table["kind"], table["block"], strict=True):
            yield np.frombuffer(block.as_buffer(), kind.as_py()).reshape(-1, length)


def _product(blocks: DataFrame, n: int, mean: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance times ``block``, and the trace of the covariance."""
    width = block.shape[1] + 1

    def multiply(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), width))
        for x in _blocks(tables, len(mean)):
            centred = x - mean
            total[:, :-1] += centred.T @ (centred @ block)
            total[:, -1] += (centred**2).sum(0)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "part": total.ravel()})

    cells = blocks.mapInArrow(multiply, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("sum")).toArrow().sort_by("cell")
    total = cells["sum"].to_numpy().reshape(-1, width) / n
    return total[:, :-1], float(total[:, -1].sum())


def _filtered(product, block: np.ndarray, image: np.ndarray, upper: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``, at most 1 for the
    eigenvalues from 0 to ``upper`` and growing fast beyond; ``image`` is the first
    product. Each column is kept at length 1, as only its direction counts."""
    half = upper / 2
    before, now = block, image / half - block
    for _ in range(degree - 1):
        size = np.linalg.norm(now, axis=0)
        before, now = before / size, now / size
        before, now = now, 2 * (product(now)[0] / half - now) - before
    return now


def fit_components(rows: DataFrame, length: int, scratch: Scratch, how: Spectrum = Spectrum()) -> Components | None:
    """The leading components of the distinct vectors of integers in column ``x``,
    all of one length; None if they don't vary."""
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("sum")).orderBy("pos").collect()
    n, sums = sums[0]["n"], [int(r["sum"]) for r in sums]
    mean = np.array([s / n for s in sums])
    blocks = scratch.save(rows.select("x").mapInArrow(_packed(length), "kind string, block binary"), f"blocks-{length}")

    def product(block: np.ndarray) -> tuple[np.ndarray, float]:
        return _product(blocks, n, mean, block)

    block = np.linalg.qr(np.random.default_rng(5).normal(size=(length, min(how.block, length))))[0]
    for step in range(how.rounds + 1):
        image, trace = product(block)
        if not trace:
            return None
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = min(how.components, int((values > 1e-12 * values[0]).sum()))
        residual = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max() / values[0]
        if residual <= how.tolerance or step == how.rounds:
            break
        upper = max(min(values[-1], 0.9 * values[wanted - 1]), 1e-9 * values[0])
        block = np.linalg.qr(_filtered(product, block, image, upper, how.degree))[0]

    vectors, values = block[:, :wanted], values[:wanted]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(wanted)])
    whitened = vectors / np.sqrt(values)
    error = np.abs(whitened.T @ product(whitened)[0] - np.eye(wanted)).max()
    return Components(n, sums, vectors, values, values / trace, float(error), float(residual))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """The exact sum of (n * x - sum)^2 over the dimensions; NULL beyond 64 bits."""
    largest = n * int(np.abs(x.astype(np.float64)).max(initial=0)) + max(map(abs, sums))
    if len(sums) * largest**2 < 2**63:
        return pa.array(((n * x - np.array(sums)) ** 2).sum(1))
    exact = [sum((n * v - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x.tolist()]
    return pa.array([v if v < 2**63 else None for v in exact], pa.int64())


def whiten_vectors(vectors: DataFrame, how: Spectrum = Spectrum(), vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Each vector along the leading components, scaled to a variance of 1.

    A component c of an embedding counts as the integer floor(``scale`` * c). Mean
    and covariance are those of the distinct vectors, each taken once. Returns a row
    for each vector and component (from 1, by falling eigenvalue): ``vec_id``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (squared distance from the
    mean times n squared, exact, NULL beyond 64 bits), ``whitened``, ``explained``
    (share of the variance), ``identity_error`` (how far the covariance of what is
    returned is from the identity) and ``residual`` (how far the components are from
    eigenvectors, as a share of the largest eigenvalue).

    Vectors that are NULL, empty or hold NULL or non-finite entries are left out.
    Vectors of different lengths are whitened apart. There are fewer components, or
    none, where the vectors vary in fewer directions. Repeated rows are each
    returned; other columns play no part.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    rows = rows.where("size(vector) > 0 and forall(vector, c -> c is not null and abs(c) < double('infinity'))")
    rows = rows.select("vec_id", F.transform("vector", lambda c: F.floor(c * how.scale).cast("long")).alias("x"))
    scratch = Scratch(spark, "whitening")
    distinct = scratch.save(rows.select("x").distinct(), "distinct")

    kind = rows.schema["vec_id"].dataType.simpleString()
    columns = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double, residual double"
    result = spark.createDataFrame([], columns)
    for length in sorted(r[0] for r in distinct.select(F.size("x")).distinct().collect()):
        found = fit_components(distinct.where(F.size("x") == length), length, scratch, how)
        if found:
            result = result.unionByName(rows.where(F.size("x") == length).mapInArrow(_whiten(found), columns))
    return result


def _whiten(found: Components):
    def whiten(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(found.values)
        for part, x in _matrices(tables, len(found.sums)):
            whitened = (x - found.mean) @ found.vectors / np.sqrt(found.values)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = {
                "vec_id": part["vec_id"].take(each),
                "component": pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                "n": pa.array(np.full(k * len(x), found.n)),
                "deviation": _deviations(x, found.n, found.sums).take(each),
                "whitened": pa.array(whitened.ravel()),
                "explained": pa.array(np.tile(found.explained, len(x))),
                "identity_error": pa.array(np.full(k * len(x), found.identity_error)),
                "residual": pa.array(np.full(k * len(x), found.residual)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return whiten
