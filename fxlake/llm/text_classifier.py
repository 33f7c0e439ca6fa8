"""Fitting a text classifier on a bounded sample and scoring every document with it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.batches import in_small_parts, text_rows
from fxlake.llm.pu_learning import LinearModel, SparseRows

Features = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class SampleBounds:
    """Most documents that a fit reads.  Both samples are the first ones by a hash of
    the id, so reruns agree and more data does not change their make-up."""

    positives: int = 2_500
    unlabelled: int = 5_000


def _first_by_hash(ids: DataFrame, bound: int) -> DataFrame:
    return ids.distinct().orderBy(F.xxhash64("id"), "id").limit(bound)


def training_rows(
    docs: DataFrame, positive_ids: DataFrame, usable: Column, features: Features, bounds: SampleBounds
) -> tuple[SparseRows, SparseRows]:
    """Features of sampled positives and of sampled documents of any kind.

    ``docs`` has ``id, text``; ``positive_ids`` has ``id``; ``usable`` is a condition
    on ``id`` that both samples keep.  The sampled ids are few by construction and are
    broadcast, so no text is shuffled.
    """
    positive = _first_by_hash(positive_ids.where(usable & F.col("id").isNotNull()), bounds.positives)
    anything = _first_by_hash(docs.select("id").where(usable & F.col("id").isNotNull()), bounds.unlabelled)
    chosen = positive.withColumn("positive", F.lit(True)).unionAll(anything.withColumn("positive", F.lit(False)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            rows = features(batch.column("text"))
            start = pa.array(rows.start.astype(np.int32))
            index, value = (pa.ListArray.from_arrays(start, pa.array(x)) for x in (rows.index, rows.value))
            yield pa.RecordBatch.from_arrays([batch.column("positive"), index, value], ["positive", "index", "value"])

    table = (
        text_rows(docs).join(F.broadcast(chosen), "id")
        .select("positive", "text")
        .mapInArrow(extract, "positive boolean, index array<int>, value array<float>")
        .toArrow()
    )
    return tuple(_as_rows(table.filter(pa.compute.equal(table["positive"], wanted))) for wanted in (True, False))


def _as_rows(table: pa.Table) -> SparseRows:
    lengths = pa.compute.list_value_length(table["index"]).to_numpy()
    index, value = (pa.compute.list_flatten(table[c]).to_numpy() for c in ("index", "value"))
    return SparseRows(index, value, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))


def scored(docs: DataFrame, model: LinearModel, features: Features) -> DataFrame:
    """``id, score`` for each row of ``docs`` (``id, text``)."""
    kind = dict(docs.dtypes)["id"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            scores = shared.value.score(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return text_rows(docs).mapInArrow(run, f"id {kind}, score double")


def rows_by_score(docs: DataFrame, model: LinearModel, features: Features, below: float) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores less than ``below``, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            scores = shared.value.score(features(batch.column("text").cast(pa.string())))
            yield batch.filter(pa.array(scores < below))

    return text_rows(docs).mapInArrow(run, docs.schema)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
