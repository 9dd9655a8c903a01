"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.scratch import Scratch


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One pass of the two star operations; ``links`` has from_id > to_id.

    First every link is led on to the smallest neighbour of its lower end, then
    the lower ends of each vertex are linked with the smallest of them, so each
    vertex gets closer to the smallest id of its component. Smallest neighbours
    are sought among the lower ends alone: operators pass on one link a vertex and
    task, so these are few even where a vertex has very many links from above.
    """
    lowest = links.groupBy(F.col("from_id").alias("end")).agg(F.min("to_id").alias("lowest"))
    led = links.join(lowest, F.col("to_id") == F.col("end"), "left").select("from_id", F.coalesce("lowest", "to_id").alias("to_id"))
    led = led.withColumn("lowest", F.min("to_id").over(Window.partitionBy("from_id")))
    ends = led.select(F.explode(F.array("from_id", "to_id")).alias("from_id"), F.col("lowest").alias("to_id"))
    return ends.where("from_id > to_id").distinct()


def connected_components(links: DataFrame, a: str, b: str, scratch: Scratch, name: str = "components") -> DataFrame:
    """The component of every linked vertex.

    Returns ``id`` and ``component_id`` (the smallest id reachable) for each
    vertex that is not itself the smallest of its component; all others are
    their own component. Links in either direction, repeated links and links
    of a vertex to itself are allowed; NULL ends are ignored.
    """
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("from_id"), F.least(a, b).alias("to_id"))
    now = scratch.save(now.distinct(), f"{name}-0")
    state = None
    step = 0
    while True:
        sums = now.agg(F.count("*"), F.bit_xor(F.xxhash64("from_id", "to_id")), F.bit_xor(F.xxhash64("to_id", "from_id"))).first()
        if tuple(sums) == state or sums[0] == 0:
            return now.select(F.col("from_id").alias("id"), F.col("to_id").alias("component_id"))
        state = tuple(sums)
        step += 1
        now = scratch.save(_toward_smallest(now), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")


def spanning_links(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the symmetric matrix ``linked`` joins, one per vertex at most."""
    label = np.arange(len(ids))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(ids)).min(axis=1, initial=len(ids)))
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as those of the links from ``a`` to ``b``, with one
    link for each vertex, to the smallest of its component, which has none."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends.reshape(2, -1)
    label = np.arange(len(ids))
    while (label[x] != label[y]).any():
        lower = np.minimum(label[x], label[y])
        np.minimum.at(label, np.maximum(label[x], label[y]), lower)
        while (label[label] != label).any():
            label = label[label]
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]
