"""Toxicity scores, learned from confirmed toxic documents and unlabelled text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.pu_learning import LinearModel, SparseRows, fit_positive_unlabelled
from fxlake.llm.text_classifier import SampleBounds, id_and_text, rows_by_score, scored, training_rows
from fxlake.llm.words import NOT_ALPHANUMERIC, span_hashes, text_blocks, word_spans

FEATURES = 1 << 18
# Word beginnings, in bytes, that count as features beside the whole word.
BEGINNINGS = (4, 6)
# A feature is used if toxic examples have it at least so many times as often as
# unlabelled documents, and by so many standard deviations.
LEAST_LIFT = 2.0
LEAST_DEVIATIONS = 1.5
# Documents with at least this score are rejected.
LIMIT = 0.3


def word_rates(texts: pa.Array | pa.ChunkedArray) -> SparseRows:
    """Each text's words and word beginnings with their rate: 1 for one in twenty words
    or more, in proportion below."""
    indexes, values = [], []
    for _, data, offsets in text_blocks(texts):
        first, last, bounds = word_spans(data, offsets, NOT_ALPHANUMERIC)
        hashes = span_hashes(data, first, last, *(np.minimum(last, first + n) for n in BEGINNINGS))
        numbers = [((h ^ np.uint64(i)) % np.uint64(FEATURES)).astype(np.int64) for i, h in enumerate(hashes)]
        for low, high in zip(bounds[:-1], bounds[1:]):
            index, count = np.unique(np.concatenate([n[low:high] for n in numbers]), return_counts=True)
            indexes.append(index)
            values.append(np.minimum(20 * count / max(high - low, 1), 1))
    return SparseRows.from_lists(indexes, values)


def telling_features(positive: SparseRows, unlabelled: SparseRows) -> np.ndarray:
    """Marks the features that toxic examples have clearly more often than other text."""
    seen, there = (np.bincount(rows.index, minlength=FEATURES) for rows in (positive, unlabelled))
    expected = (there + 0.5) * len(positive) / max(len(unlabelled), 1)
    return (seen > LEAST_LIFT * expected) & (seen - expected > LEAST_DEVIATIONS * np.sqrt(expected + 1))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column, bounds: SampleBounds = SampleBounds()
) -> LinearModel:
    """A model fitted on ``docs`` (``id, text``) and ``labels`` (``id, toxic``).

    Only rows whose ``id`` meets ``usable`` are read.  Labels serve to find toxic
    examples and their share among labelled rows, which is the class prior (one in ten
    without labels); clean labels are otherwise not used.
    """
    known = labels.where(usable & F.col("toxic").isNotNull())
    share = known.agg(F.avg("toxic")).first()[0]
    prior = min(max(0.1 if share is None else float(share), 0.001), 0.9)
    positive, unlabelled = training_rows(docs, known.where("toxic = 1").select("id"), usable, word_rates, bounds)
    telling = telling_features(positive, unlabelled)
    return fit_positive_unlabelled(positive.only(telling), unlabelled.only(telling), FEATURES, prior, steps=100, rate=0.1)


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    bounds: SampleBounds = SampleBounds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``<id_col>, score`` for each row of ``docs``: the chance that its text is toxic.

    ``labels`` has ``<id_col>`` and ``toxic`` (1 for confirmed toxic documents);
    ``usable`` is a condition on the column ``id`` that training rows must meet, such
    as the folds of a split.  The score depends on the text alone, so repeated texts
    score alike; a null or empty text has no words and gets the model's base rate.
    Null ids and labels are never trained on.  With no toxic examples every text gets
    the class prior.  Other columns are ignored.
    """
    usable = F.lit(True) if usable is None else usable
    texts = id_and_text(docs, id_col, text_col)
    model = fit_toxicity(texts, labels.select(F.col(id_col).alias("id"), "toxic"), usable, bounds)
    return scored(texts, model, word_rates).withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, labels: DataFrame, usable: Column | None = None, limit: float = LIMIT) -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more; all columns stay
    and rows with a null ``doc_id`` or text are judged like any other."""
    texts = id_and_text(docs, "doc_id", "text")
    usable = F.lit(True) if usable is None else usable
    model = fit_toxicity(texts, labels.select(F.col("doc_id").alias("id"), "toxic"), usable)
    return rows_by_score(docs, model, word_rates, below=limit)
