"""Near-duplicate embeddings, found by counting collisions on one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from fxlake.llm.components import connected_components, local_roots
from fxlake.llm.storage import stored

# Projections on which a pair's collisions are counted, and the half-width of the window
# around a query in standard deviations of a linked pair's distance.
PROJECTIONS = 24
WINDOW_DEVIATIONS = 2.0
# Chance that a pair at the similarity limit is missed by the count, and by the cells.
MISS_CHANCE = 1e-4
# Width of the intervals that coarse projections are cut into, to form cells.
INTERVAL = 1.2
# Vectors that a cell should hold, and most that one task compares with as many others.
CELL_ROWS = 400
BLOCK_ROWS = 2_000


def _near(value: float) -> float:
    """Share of a standard normal within ``value`` of zero."""
    return math.erf(value / math.sqrt(2))


def least_collisions() -> int:
    """The count that a linked pair reaches but for ``MISS_CHANCE``."""
    p, below = _near(WINDOW_DEVIATIONS), 0.0
    for k in range(PROJECTIONS + 1):
        below += math.comb(PROJECTIONS, k) * p**k * (1 - p) ** (PROJECTIONS - k)
        if below > MISS_CHANCE:
            return k
    return PROJECTIONS


def cell_plan(rows: int, distance: float) -> tuple[int, int]:
    """Coarse projections per table and number of tables, for ``rows`` vectors of one
    label and linked pairs up to ``distance`` apart.

    More rows take more projections, which keeps cells small, and more tables, which keeps
    the chance that a linked pair shares a cell in one of them.
    """
    unrelated = INTERVAL / (2 * math.sqrt(math.pi))
    depth = max(1, math.ceil(math.log(max(rows, 1) / CELL_ROWS) / -math.log(unrelated))) if rows > CELL_ROWS else 1
    together = (1 - distance * math.sqrt(2 / math.pi) / INTERVAL) ** depth
    return depth, max(1, math.ceil(math.log(MISS_CHANCE) / math.log1p(-together)))


def window_collisions(queries: np.ndarray, others: np.ndarray, width: float) -> np.ndarray:
    """On how many projections each of ``others`` lies within ``width`` of each query.
    Each projection is sorted once, and a query's collisions are one run of that order."""
    counts = np.zeros((len(queries), len(others)), np.uint8)
    place = np.min_scalar_type(len(others))
    for p in range(queries.shape[1]):
        order = np.argsort(others[:, p])
        rank = np.empty(len(others), place)
        rank[order] = np.arange(len(others), dtype=place)
        low, high = (np.searchsorted(others[order, p], queries[:, p] + d).astype(place)[:, None] for d in (-width, width))
        # Ranks below the run wrap around and lie beyond its length.
        counts += (rank - low) < (high - low)
    return counts


def _links_of(rows: pd.DataFrame, projections: np.ndarray, limit: float, width: float) -> pd.DataFrame:
    """Link counts and spanning links of one block of a cell, or of two blocks."""
    rows = rows.reset_index(drop=True)
    first = rows.index[rows.block == rows.low].to_numpy()
    second = rows.index[rows.block == rows.high].to_numpy()
    unit = np.stack(rows.vector.to_numpy()).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    spots = unit @ projections
    collided = window_collisions(spots[first], spots[second], width) >= least_collisions()
    a, b = np.nonzero(collided)
    a, b = first[a], second[b]
    if len(rows) and rows.low[0] == rows.high[0]:
        a, b = a[a < b], b[a < b]
    linked = np.concatenate([np.einsum("ij,ij->i", unit[a[i : i + 50_000]], unit[b[i : i + 50_000]]) >= limit for i in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
    a, b = a[linked], b[linked]
    cells, table = np.stack(rows.cells.to_numpy()), int(rows.table[0])
    fresh = ~(cells[a, :table] == cells[b, :table]).any(axis=1)
    a, b = a[fresh], b[fresh]
    ids, copies = rows.id.to_numpy(), rows.copies.to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    seen = np.flatnonzero(links)
    # The smallest row that each one reaches keeps the components without every pair.
    return pd.DataFrame({"id": ids[seen], "other": ids[local_roots(len(rows), a, b)[seen]], "links": links[seen].astype(np.int64)})


def near_vector_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    seed: int = 7,
) -> DataFrame:
    """``<id_col>, n_links, component_id, kept`` for each row of ``vectors``.

    Vectors of one label are linked when their cosine, in double precision, is
    ``min_cosine`` or more; ``n_links`` counts a vector's direct links, ``component_id`` is
    the smallest id reachable over links and ``kept`` marks the vector that has it.

    * Equal vectors of a label are compared as one, and count as many.
    * Cells gather vectors that fall in the same intervals on a few coarse projections, in
      several tables.  Cells of more than ``BLOCK_ROWS`` are compared block by block.
    * In a cell, each vector's window on every projection is looked up in sorted order.
      Pairs that meet in enough windows are verified by their cosine, and each pair counts
      in the first table where it shares a cell.

    A vector that is null, empty, zero, or has null or non-finite parts is linked with
    nothing, and so is one with a null label or id.  Vectors of different lengths are never
    linked.  Repeated rows are links of each other.  Other columns are ignored.
    """
    kind = vectors.select(id_col).dtypes[0][1]
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    sound = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0)
    )
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False))).withColumn("digest", F.sha2(F.to_json(F.struct("vector")), 256))
    classes = stored(
        rows.where("sound")
        .groupBy("label", "digest")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("size", F.size("vector")),
        "vectors",
    )
    distance = math.sqrt(2 - 2 * min_cosine)
    found = []
    for size, label_rows in (
        classes.groupBy("size", "label").count().groupBy("size").agg(F.max("count")).orderBy("size").toLocalIterator()
    ):
        found.append(_cell_links(classes.where(F.col("size") == size), size, label_rows, distance, min_cosine, kind, seed))
    if not found:
        return rows.select(
            F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    links = stored(reduce(DataFrame.unionAll, found), "vector-links")
    groups = connected_components(links.select("id", "other")).withColumnRenamed("node", "id")
    judged = stored(
        classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups, "id", "left")
        .select(
            "label",
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        ),
        "judged",
    )
    return (
        rows.withColumn("digest", F.when(F.col("sound"), F.col("digest")))
        .select("id", "label", "digest")
        .join(judged, ["label", "digest"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
        )
    )


def _cell_links(
    classes: DataFrame, size: int, label_rows: int, distance: float, min_cosine: float, kind: str, seed: int
) -> DataFrame:
    """``id, other, links`` of vectors of one length: link counts by cell and, as
    ``other``, the smallest vector of the cell that each one reaches there."""
    depth, tables = cell_plan(label_rows, distance)
    random = np.random.default_rng([seed, size])
    projections = random.standard_normal((size, PROJECTIONS))
    coarse = random.standard_normal((size, tables * depth))
    shift = random.uniform(0, INTERVAL, tables * depth)
    mixers = random.integers(1, 2**62, depth) * 2 + 1

    @pandas_udf("array<bigint>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            unit = np.stack(batch.to_numpy())
            unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
            steps = np.floor((unit @ coarse + shift) / INTERVAL).astype(np.int64).reshape(len(batch), tables, depth)
            yield pd.Series(list((steps * mixers).sum(axis=2)))

    placed = stored(
        classes.withColumn("cells", cells("vector")).select("id", "label", "copies", "vector", "cells"), "cells"
    )
    spots = placed.select("id", "label", F.posexplode("cells").alias("table", "cell"))
    counts = stored(spots.groupBy("label", "table", "cell").agg(F.count("*").alias("rows")).where("rows > 1"), "cell-sizes")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    pairs = (
        placed.select("*", F.posexplode("cells").alias("table", "cell"))
        .join(counts, ["label", "table", "cell"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "partner"))
        .withColumn("high", F.greatest("block", "partner"))
        .drop("partner", "rows")
    )
    width = WINDOW_DEVIATIONS * distance
    return pairs.groupBy("label", "table", "cell", "low", "high").applyInPandas(
        lambda rows: _links_of(rows, projections, min_cosine, width), f"id {kind}, other {kind}, links bigint"
    )
