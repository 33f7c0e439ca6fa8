"""Hard negatives of embeddings, found by the threshold algorithm on sorted dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.storage import stored
from fxlake.sources.tables import spread_small_input

# Rows that one task holds in sorted lists, and anchors that it looks up there.
BLOCK_ROWS = 16_384
ANCHOR_ROWS = 1_000
# Components below this have products that double precision adds up exactly.
EXACT_BELOW = 1 << 22
LONGEST_EXACT = 1 << 8
LONG = np.iinfo(np.int64)


class SortedLists:
    """Vectors of integers with one list of rows per dimension, sorted by its component.

    Rows must come in order of id, so that the first of equal scores is the smaller id.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def best(
        self, anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray, count: int, left_out: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``lows`` to ``highs`` the ``count`` rows with the highest
        inner product with ``anchor`` in that window, best first, as rows and scores.

        All lists are read from the end that the sign of the anchor's component favours.
        A row met for the first time is scored on its whole vector.  No row that is still
        unread scores above the threshold, the product of the anchor with the next
        components of all lists; reading stops when that is strictly below what every
        window needs.  ``left_out`` marks rows that never count.
        """
        rows = len(self.vectors)
        up, down = np.flatnonzero(anchor >= 0), np.flatnonzero(anchor < 0)
        done, seen = left_out.copy(), left_out.copy()
        found, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        depth, step = 0, max(32, rows // 32)
        while depth < rows:
            read = min(rows, depth + step)
            seen[self.order[rows - read : rows - depth, up]] = True
            seen[self.order[depth:read, down]] = True
            new = np.flatnonzero(seen & ~done)
            done |= seen
            fresh = self.vectors[new] @ anchor
            useful = (fresh >= lows.min()) & (fresh <= highs.max())
            found, scores = np.concatenate([found, new[useful]]), np.concatenate([scores, fresh[useful]])
            depth, step = read, 2 * step
            if depth < rows:
                threshold = anchor[up] @ self.sorted[rows - 1 - depth, up] + anchor[down] @ self.sorted[depth, down]
                needed = []
                for low, high in zip(lows, highs):
                    inside = scores[(scores >= low) & (scores <= high)]
                    needed.append(np.partition(inside, len(inside) - count)[len(inside) - count] if len(inside) >= count else low)
                if threshold < min(needed):
                    break
        order = np.lexsort((found, -scores))
        found, scores = found[order], scores[order]
        inside = [np.flatnonzero((scores >= low) & (scores <= high))[:count] for low, high in zip(lows, highs)]
        return [(found[i], scores[i]) for i in inside]


def _vectors(column: pd.Series) -> np.ndarray:
    """Integer vectors as doubles where their products stay exact, else as Python numbers."""
    values = np.stack(column.to_numpy())
    exact = values.shape[1] <= LONGEST_EXACT and np.abs(values).max(initial=0) < EXACT_BELOW
    return values.astype(np.float64 if exact else object)


def _longs(scores: list) -> list[int]:
    return [min(max(int(s), LONG.min), LONG.max) for s in scores]


def _positives_in(anchors: pd.DataFrame, rows: pd.DataFrame, count: int) -> Iterator[tuple]:
    for (_, label), own in anchors.groupby([anchors.vector.map(len), "label"]):
        same = rows[(rows.label == label) & (rows.vector.map(len) == len(own.vector.iloc[0]))].sort_values("id")
        if len(same):
            both = _vectors(pd.concat([same.vector, own.vector]))
            lists, ids = SortedLists(both[: len(same)]), same.id.to_numpy()
            everything = np.array([-np.inf]), np.array([np.inf])
            for anchor, vector in zip(own.id, both[len(same) :]):
                [(found, scores)] = lists.best(vector, *everything, count, ids == anchor)
                yield from ((anchor, i, s) for i, s in zip(ids[found], _longs(scores)))


def _negatives_in(anchors: pd.DataFrame, rows: pd.DataFrame, count: int, least: int, most: int) -> Iterator[tuple]:
    for size, own in anchors.groupby(anchors.vector.map(len)):
        others = rows[rows.vector.map(len) == size].sort_values("id")
        if len(others):
            both = _vectors(pd.concat([others.vector, own.vector]))
            lists, ids, labels = SortedLists(both[: len(others)]), others.id.to_numpy(), others.label.to_numpy()
            for row, vector in zip(own.itertuples(), both[len(others) :]):
                # A positive score of zero or less leaves at most the score zero.
                scores = np.array([int(s) for s in row.positive_scores], object)
                lows, highs = -(-least * scores // 100), most * scores // 100
                wanted = np.flatnonzero(lows <= highs)
                if len(wanted):
                    windows = lows[wanted].astype(vector.dtype), highs[wanted].astype(vector.dtype)
                    for w, (found, got) in zip(wanted, lists.best(vector, *windows, count, labels == row.label)):
                        positive = (row.id, row.positive_ids[w], row.positive_scores[w])
                        yield from ((*positive, i, s) for i, s in zip(ids[found], _longs(got)))


def _in_tiles(anchors: DataFrame, rows: DataFrame, search, schema: str) -> DataFrame:
    """``search`` over every block of ``rows`` for every group of ``anchors``.  Both are
    dealt out by a hash of the id, so the size of a task depends on no label."""
    blocks, groups = (max(1, -(-df.count() // size)) for df, size in ((rows, BLOCK_ROWS), (anchors, ANCHOR_ROWS)))

    def numbered(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int").alias(own)
        dealt = df.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))
        return dealt.toDF(*dealt.columns)

    left = numbered(anchors, "of_anchors", groups, "of_rows", blocks).groupBy("of_anchors", "of_rows")
    right = numbered(rows, "of_rows", blocks, "of_anchors", groups).groupBy("of_anchors", "of_rows")
    names = [part.split()[0] for part in schema.split(", ")]
    return left.cogroup(right).applyInPandas(lambda a, b: pd.DataFrame(list(search(a, b)), columns=names), schema)


def _first(rows: DataFrame, by: list[str], score: str, id_: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), F.asc(id_)))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component ``x`` counts as ``floor(scale * x)``, and the score of two rows is the inner
    product of these integers.  Of the rows that meet the condition ``anchors``, each has as
    positives the ``positives`` other rows of its label that score highest.  For each of
    these, the ``negatives`` best rows of other labels are returned whose score is
    ``least_percent`` to ``most_percent`` of the positive's.  The smaller id comes first
    where scores are equal.

    Every anchor is compared with all rows, block by block.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part.  Vectors of different lengths are never compared.  Repeated rows each count.
    Anchors without a positive or a negative have no rows; nor has an empty table.  Scores
    beyond a bigint become the nearest one.  Other columns are ignored.
    """
    kind = vectors.select(id_col).dtypes[0][1]
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(F.lit(float(scale)) * x))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite & (F.size(vector_col) > 0)
    rows = stored(
        spread_small_input(vectors.where(sound)).select(
            F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")
        ),
        "vectors",
    )
    chosen, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    near = _in_tiles(chosen, rows, lambda a, b: _positives_in(a, b, positives), f"anchor_id {kind}, positive_id {kind}, positive_score bigint")
    best = F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score")))
    near = stored(
        _first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id")).agg(best.alias("best")),
        "positives",
    )
    paired = chosen.join(near, "id").select(
        "id", "label", "vector", F.col("best.positive_id").alias("positive_ids"), F.col("best.positive_score").alias("positive_scores")
    )
    found = _in_tiles(
        paired,
        rows,
        lambda a, b: _negatives_in(a, b, negatives, least_percent, most_percent),
        f"anchor_id {kind}, positive_id {kind}, positive_score bigint, negative_id {kind}, negative_score bigint",
    )
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
