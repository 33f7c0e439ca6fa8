"""Connected components of a stored link table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.storage import stored


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the smallest row it reaches over the links ``a[i], b[i]``."""
    root = list(range(size))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = find(x), find(y)
        root[max(x, y)] = min(x, y)
    return np.array([find(i) for i in range(size)], dtype=np.int64)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: each linked node with the smallest node it can reach.

    ``links`` has two columns, the ends of each link, in any order and with repeats;
    links with a null end or equal ends count for nothing.  A component's smallest
    node has no row of its own, so an empty table gives an empty result.

    Every pass points a node's larger neighbours at the smallest one it knows (large
    star), then does the same for its smaller neighbours (small star).  The number of
    passes grows with the logarithm of the longest chain, and a node with very many
    links is only ever reduced to a minimum, never gathered.
    """
    a, b = (F.col(c) for c in links.columns)
    pointers = stored(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "components",
    )
    before = _fingerprint(pointers)
    while before[0]:
        both = pointers.unionAll(pointers.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = (
            both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        nearest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(nearest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        pointers = stored(small.unionAll(nearest.toDF("node", "root")).distinct(), "components")
        after = _fingerprint(pointers)
        if after == before:
            break
        before = after
    return pointers
