"""Near-duplicate documents: similarity sketches, banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.batches import in_small_parts, text_rows
from fxlake.llm.components import connected_components, local_roots
from fxlake.llm.storage import stored
from fxlake.llm.words import mix, shingle_sets

# Sketch coordinates that must agree for two documents to share a bucket.
BAND_ROWS = 8
# Chance that a pair exactly at the similarity limit shares no bucket.
MISS_CHANCE = 1e-5
# Passes that compare each document with one bucket centre, before documents of
# groups still apart are compared with each other.
CENTRE_PASSES = 2
# Documents that one task compares with as many others, and shingles it looks at together.
BLOCK_ROWS = 1_000
BLOCK_SHINGLES = 4_096
_UNSET = np.uint64(2**64 - 1)


def band_count(min_percent: int, rows: int = BAND_ROWS, miss: float = MISS_CHANCE) -> int:
    """Bands needed for a pair at the similarity limit to be missed with chance ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-((min_percent / 100) ** rows)))


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Sketches of ``size`` coordinates; two sets agree in each one with a chance equal
    to their Jaccard similarity.

    In each of the first ``size`` rounds every element falls in one hashed bin, and a
    bin still empty takes the least value that fell in it.  A set that has bins left
    then goes through ``size`` more rounds, each filling one given bin, so no
    coordinate stays empty.  A large set is done after a few rounds.  Sets must not
    be empty.
    """
    out = np.full((len(sets), size), _UNSET)
    live = np.arange(len(sets))
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(live, [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(live):
            break
        drawn = mix(values, turn + 1)
        bins = (drawn >> np.uint64(20)) % np.uint64(size) if turn < size else np.uint64(turn - size)
        least = np.full(len(live) * size, _UNSET)
        np.minimum.at(least, owner * size + np.asarray(bins, dtype=np.int64), drawn)
        rows = out[live]
        rows = np.where(rows == _UNSET, least.reshape(rows.shape), rows)
        out[live] = rows
        unfilled = (rows == _UNSET).any(axis=1)
        if not unfilled.all():
            kept = unfilled[owner]
            values, owner = values[kept], (np.cumsum(unfilled) - 1)[owner[kept]]
            live = live[unfilled]
    return out


def _groups_of(sets: Iterator[np.ndarray], elements: int = 400_000, count: int = 2_000) -> Iterator[list[np.ndarray]]:
    group, total = [], 0
    for one in sets:
        group.append(one)
        total += len(one)
        if total >= elements or len(group) >= count:
            yield group
            group, total = [], 0
    if group:
        yield group


def _sketch_rows(k: int, bands: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            row = 0
            for sets in _groups_of(shingle_sets(batch.column(1), k)):
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                buckets = np.zeros((len(full), bands), np.uint64)
                sketch = similarity_sketches([sets[i] for i in full], bands * BAND_ROWS)
                for r in range(BAND_ROWS):
                    buckets = mix(buckets + sketch[:, r::BAND_ROWS], r)
                buckets = mix(buckets + np.arange(bands, dtype=np.uint64), BAND_ROWS)
                ends = np.zeros(len(sets) + 1, np.int32)
                ends[1:] = np.cumsum((sizes > 0) * bands)
                low, high = (np.array([mix(s, i).sum(dtype=np.uint64) for s in sets], np.uint64) for i in (1, 2))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sets)),
                        pa.array(sizes),
                        pa.array(low.view(np.int64)),
                        pa.array(high.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.reshape(-1).view(np.int64))),
                    ],
                    ["id", "n_shingles", "set_low", "set_high", "buckets"],
                )
                row += len(sets)

    return run


def _set_rows(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            row = 0
            for sets in _groups_of(shingle_sets(batch.column(1), k)):
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), shingles], ["id", "shingles"])
                row += len(sets)

    return run


def _similar_rows(min_percent: int) -> Callable:
    def sets_of(column: pa.ListArray) -> list[np.ndarray]:
        ends = column.offsets.to_numpy()
        values = column.values.to_numpy().view(np.uint64)
        return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            passed = []
            for x, y in zip(sets_of(batch.column("left_set")), sets_of(batch.column("right_set"))):
                small, large = (x, y) if len(x) < len(y) else (y, x)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int((large[at] == small).sum())
                passed.append(100 * shared >= min_percent * (len(x) + len(y) - shared))
            yield batch.select(["left_id", "right_id"]).filter(pa.array(passed, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``left_id, right_id`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("left_id"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("id").alias("right_id"), F.col("shingles").alias("right_set"))
    kind = dict(sets.dtypes)["id"]
    return (
        pairs.join(left, "left_id").join(right, "right_id")
        .mapInArrow(_similar_rows(min_percent), f"left_id {kind}, right_id {kind}")
    )


def _centre_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """One pair for each document that shares a bucket with another group: the bucket
    centre it meets most often, which is the one likeliest to be similar."""
    rank = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
    centres = (
        placed.groupBy("bucket")
        .agg(
            F.min_by(F.struct("id", "root"), rank).alias("centre"),
            F.min("root").alias("first"),
            F.max("root").alias("last"),
        )
        .where("first < last")
        .select("bucket", "centre")
    )
    return (
        placed.join(centres, "bucket")
        .where("root != centre.root")
        .groupBy("id", F.col("centre.id").alias("right_id"))
        .count()
        .groupBy(F.col("id").alias("left_id"))
        .agg(F.max_by("right_id", F.struct("count", "right_id")).alias("right_id"))
    )


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each left set with each right one, as products of
    membership matrices over ``BLOCK_SHINGLES`` shingles at a time."""
    sides = []
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for sets in (left, right):
        values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
        there = known[column] == values if len(known) else np.zeros(len(values), bool)
        order = np.argsort(column[there], kind="stable")
        sides.append((row[there][order], column[there][order], len(sets)))
    counts = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(known), BLOCK_SHINGLES):
        members = []
        for row, column, size in sides:
            low, high = np.searchsorted(column, (first, first + BLOCK_SHINGLES))
            matrix = np.zeros((size, min(BLOCK_SHINGLES, len(known) - first)), np.float32)
            matrix[row[low:high], column[low:high] - first] = 1
            members.append(matrix)
        counts += members[0] @ members[1].T
    return counts


def _block_links(min_percent: int) -> Callable:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        a, b = (np.flatnonzero(rows.block == rows[side]) for side in ("low", "high"))
        sets, sizes = rows.shingles.tolist(), rows.shingles.map(len).to_numpy()
        shared = shared_counts([sets[i] for i in a], [sets[i] for i in b])
        linked = 100 * shared >= min_percent * (sizes[a][:, None] + sizes[b][None, :] - shared)
        x, y = np.nonzero(linked & (rows.root.to_numpy()[a][:, None] != rows.root.to_numpy()[b][None, :]))
        root = local_roots(len(rows), a[x], b[y])
        joined = np.flatnonzero(root != np.arange(len(rows)))
        return pd.DataFrame({"left_id": rows.id[joined].to_numpy(), "right_id": rows.id[root[joined]].to_numpy()})

    return run


def _remaining_links(placed: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links between documents that share a bucket but not a group yet.

    Copies edited in different places are alike without being linked, and there can be very
    many.  Shingles that only one open document has bound what it can share with any other,
    so most such copies drop out.  The others are gathered by the buckets that connect them
    and compared block by block, which gives the links without a row for every pair.
    """
    kind = dict(placed.dtypes)["id"]
    open_buckets = stored(
        placed.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("bucket"),
        "open-buckets",
    )
    open_rows = placed.join(open_buckets, "bucket")
    shingles = sets.join(open_rows.select("id").distinct(), "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    lone = (
        shingles.groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .where("id = last")
        .groupBy("id")
        .agg(F.count("*").alias("lone"))
    )
    able = stored(
        open_rows.join(lone, "id", "left")
        .where(100 * (F.col("n_shingles") - F.coalesce("lone", F.lit(0))) >= min_percent * F.col("n_shingles"))
        .select("bucket", "id", "root"),
        "open-documents",
    )
    first = able.groupBy("bucket").agg(F.min("id").alias("first"))
    meeting = connected_components(able.join(first, "bucket").select("id", "first")).toDF("id", "meeting")
    members = stored(
        able.select("id", "root").distinct().join(meeting, "id", "left").withColumn("meeting", F.coalesce("meeting", "id")), "meetings"
    )
    sizes = stored(members.groupBy("meeting").agg(F.count("*").alias("rows")).where("rows > 1"), "meeting-sizes")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    dealt = (
        members.join(sizes, "meeting")
        .join(sets, "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "partner"))
        .withColumn("high", F.greatest("block", "partner"))
        .select("meeting", "low", "high", "block", "id", "root", "shingles")
    )
    return dealt.groupBy("meeting", "low", "high").applyInPandas(_block_links(min_percent), f"left_id {kind}, right_id {kind}")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``<id_col>, n_shingles, component_id, kept`` for each row of ``docs``.

    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles have ``100 * intersection >= min_percent * union``; ``component_id`` is
    the smallest id reachable over links and ``kept`` marks the document that has it.

    * Documents with equal sets are one class, named by its smallest id, so copies
      are never compared with each other, however many there are.
    * Sketches put classes into buckets.  A link at the limit is missed with a chance
      of ``MISS_CHANCE``; more similar ones with less.
    * In each bucket documents are first compared with one centre, which joins large
      groups in linear work.  Then the documents of groups still apart are compared with
      each other, but for those that cannot share enough with any, so a link is only
      skipped where both ends are joined already.
    * Every link is confirmed on the full shingle sets.

    A text without words (null, empty, blank) has no shingles and is linked with
    nothing.  A row with a null id has a null ``component_id`` and is kept.  Repeated
    rows get equal results; rows that share an id but not their text count as
    versions of one document.  Other columns of ``docs`` are ignored.
    """
    kind = docs.select(id_col).dtypes[0][1]
    texts = text_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")))
    sketched = stored(
        texts.mapInArrow(
            _sketch_rows(shingle_words, band_count(min_percent)),
            f"id {kind}, n_shingles bigint, set_low bigint, set_high bigint, buckets array<bigint>",
        ),
        "sketches",
    )
    usable = sketched.where("id is not null and n_shingles > 0")
    same_set = ["n_shingles", "set_low", "set_high"]
    copies = stored(
        usable.groupBy(*same_set).agg(F.min("id").alias("class"), F.count("*").alias("rows")).where("rows > 1").drop("rows"),
        "copies",
    )
    classed = sketched.join(copies, same_set, "left").withColumn("class", F.coalesce("class", "id"))

    buckets = (
        classed.where("id = class and n_shingles > 0")
        .select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    )
    shared = stored(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "shared")
    crowded = stored(buckets.join(shared, "bucket", "left_semi").distinct(), "crowded")
    sets = stored(
        texts.join(crowded.select("id").distinct(), "id", "left_semi").select("id", "text").mapInArrow(
            _set_rows(shingle_words), f"id {kind}, shingles array<bigint>"
        ),
        "shingles",
    )

    links = groups = None
    for turn in range(CENTRE_PASSES + 1):
        placed = crowded.withColumn("root", F.col("id"))
        if groups is not None:
            placed = crowded.join(groups.withColumnRenamed("node", "id"), "id", "left")
            placed = placed.withColumn("root", F.coalesce("root", "id"))
        if turn < CENTRE_PASSES:
            found = _confirmed(_centre_pairs(placed, turn), sets, min_percent)
        else:
            found = _remaining_links(placed, sets, min_percent)
        found = stored(found, "links")
        links = found if links is None else links.unionAll(found)
        groups = connected_components(links)

    return (
        classed.join(groups.select(F.col("node").alias("class"), "root"), "class", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("root", "class")).alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("root", "class"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest ``doc_id``; repeated rows of that document are reduced to one.  Rows with
    a null ``doc_id`` all stay."""
    groups = near_duplicate_groups(docs, shingle_words, min_percent)
    kept = groups.where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionAll(docs.where("doc_id is null"))
