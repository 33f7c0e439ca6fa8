"""Positive-unlabelled classifiers, by accuracy on rows they have not seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fxlake.llm.pu_learning import SparseRows, estimate_prior, fit_positive_unlabelled
from fxlake.llm.quality import quality_scores
from fxlake.llm.toxicity import drop_toxic, toxicity_scores


def _corpus(spark, spoil, column, share, positive_is_spoilt):
    """Made-up texts, some of them spoilt, with labels for half of them."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices(["ta", "ri", "no", "ke", "lu", "so"], k=rng.randint(1, 4)))
    docs, labels = [], []
    for i in range(1500):
        spoilt = rng.random() < share
        words = [word() for _ in range(rng.randint(20, 120))]
        docs.append((i, " ".join(spoil(rng, words) if spoilt else words), "clash"))
        if i % 2:
            labels.append((i, int(spoilt == positive_is_spoilt)))
    docs += [(9000, None, "clash"), (9001, "", "clash"), (None, "ta ri", "clash")]
    labels += [(None, 1), (3, None)]
    return (
        spark.createDataFrame(docs, "doc_id bigint, text string, score string"),
        spark.createDataFrame(labels, f"doc_id bigint, {column} int"),
    )


def _accuracy(scores, labels, column):
    held = scores.join(labels, "doc_id").where(F.col("doc_id") % 5 == 0)
    return held.agg(F.avg(((F.col("score") >= 0.3) == (F.col(column) == 1)).cast("double"))).first()[0]


def _insulted(rng, words):
    for _ in range(max(2, len(words) // 15)):
        words[rng.randrange(len(words))] = rng.choice(["fool", "wretch", "numbskull"])
    return words


def test_toxicity_on_unseen_documents(spark):
    docs, labels = _corpus(spark, _insulted, "toxic", 0.15, True)
    scores = toxicity_scores(docs, labels, usable=F.col("id") % 5 != 0)
    assert scores.count() == docs.count() and scores.where("score is null or score < 0 or score > 1").count() == 0
    assert _accuracy(scores, labels, "toxic") > 0.95
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("text like '%numbskull%wretch%'").count() == 0
    assert docs.count() * 0.75 < kept.count() < docs.count()


def test_quality_on_unseen_documents(spark):
    docs, labels = _corpus(spark, lambda rng, words: [f"{w.upper()}!!" for w in words], "quality", 0.25, False)
    scores = quality_scores(docs, labels, usable=F.col("id") % 5 != 0)
    assert scores.count() == docs.count() and _accuracy(scores, labels, "quality") > 0.95


def test_without_examples_or_rows(spark):
    docs, labels = _corpus(spark, _insulted, "toxic", 0.15, True)
    none = toxicity_scores(docs, labels.where("toxic = 0"))
    assert none.select("score").distinct().count() == 1
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_prior_is_found_from_scores():
    rng = np.random.default_rng(2)
    positive = rng.normal(2, 1, 4000)
    mixed = np.concatenate([rng.normal(2, 1, 6000), rng.normal(-3, 1, 4000)])
    assert abs(estimate_prior(positive, mixed) - 0.6) < 0.05


def test_risk_does_not_fit_single_unlabelled_rows():
    one = lambda index: SparseRows.from_lists([np.array([i]) for i in index], [np.ones(1)] * len(index))
    model = fit_positive_unlabelled(one([0] * 50), one([0] * 30 + [1] * 70), 2, prior=0.3)
    good, bad = model.score(one([0, 1]))
    assert good > 0.8 and bad < 0.15
