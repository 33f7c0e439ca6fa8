"""Quality scores, learned from trusted documents and unlabelled web text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.pu_learning import LinearModel, SparseRows, estimate_prior, fit_positive_unlabelled
from fxlake.llm.style import FEATURES, style_features
from fxlake.llm.text_classifier import SampleBounds, id_and_text, scored, training_rows

STEPS, RATE = 300, 0.1


def _halves(rows: SparseRows) -> tuple[SparseRows, SparseRows]:
    """Every other row: one part to fit on, one to look at."""
    parts = []
    for first in (0, 1):
        chosen = range(first, len(rows), 2)
        cut = [slice(rows.start[i], rows.start[i + 1]) for i in chosen]
        parts.append(SparseRows.from_lists([rows.index[c] for c in cut], [rows.value[c] for c in cut]))
    return parts[0], parts[1]


def fit_quality(
    docs: DataFrame, labels: DataFrame, usable: Column, bounds: SampleBounds = SampleBounds()
) -> LinearModel:
    """A model fitted on ``docs`` (``id, text``) and ``labels`` (``id, quality``).

    Labels serve to find trusted documents only.  How many good documents the
    unlabelled text holds is estimated: a first model is fitted on half the sample with
    a prior of one half, and its scores of the other half bound the true share.
    """
    trusted = labels.where("quality = 1").select("id")
    positive, unlabelled = training_rows(docs, trusted, usable, style_features, bounds)
    prior = 0.5
    if len(positive) > 1 and len(unlabelled) > 1:
        (fit_pos, see_pos), (fit_unl, see_unl) = _halves(positive), _halves(unlabelled)
        first = fit_positive_unlabelled(fit_pos, fit_unl, FEATURES, prior, STEPS, RATE)
        prior = estimate_prior(first.score(see_pos), first.score(see_unl))
    return fit_positive_unlabelled(positive, unlabelled, FEATURES, prior, STEPS, RATE)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    bounds: SampleBounds = SampleBounds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``<id_col>, score`` for each row of ``docs``: the chance that its text is good.

    ``labels`` has ``<id_col>`` and ``quality`` (1 for trusted documents); ``usable`` is
    a condition on the column ``id`` that training rows must meet.  The score depends on
    the text's style alone: its mix of characters, repetition and lengths.  A null text
    counts as empty and is scored by its length; repeated texts score alike; null ids
    and labels are never trained on.  With no trusted documents every text gets one
    half.  Other columns are ignored.
    """
    usable = F.lit(True) if usable is None else usable
    texts = id_and_text(docs, id_col, text_col)
    model = fit_quality(texts, labels.select(F.col(id_col).alias("id"), "quality"), usable, bounds)
    return scored(texts, model, style_features).withColumnRenamed("id", id_col)
