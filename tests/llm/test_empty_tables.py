"""Every operator on a table without rows, and with columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fxlake.llm import chat, fingerprints, jobs, licenses, near_vectors, packing, quality, secrets

CLASH = "id string, kind string, spans int, slot int, item string, source string, block int, size int, sentences int, start int, ids string"
TEXTS = f"doc_id bigint, text string, {CLASH}"
LABELS = "doc_id bigint, quality int, toxic int"
OPERATORS = {
    "packing": lambda docs: packing.pack_documents(docs, jobs.tokenizer_file(), jobs.END_ID),
    "fingerprints": fingerprints.add_fingerprint,
    "licences": licenses.license_scan,
    "secrets": secrets.secret_spans,
    "masking": secrets.mask_secrets,
    "quality": lambda docs: quality.quality_scores(docs, docs.sparkSession.createDataFrame([], LABELS), usable=F.lit(True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_documents(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], TEXTS)).collect() == []
    one = spark.createDataFrame([(1, "a text", *["x" if "string" in c else 5 for c in CLASH.split(", ")])], TEXTS)
    # Packing may cut a text, and then has a row for each piece.
    assert {r.doc_id for r in OPERATORS[name](one).collect()} == {1}


def test_conversations_and_vectors(spark):
    turns = "conv_id bigint, turn bigint, role string, text string, parts string, turns int"
    assert chat.format_conversations(spark.createDataFrame([], turns)).collect() == []
    assert [r.conv_id for r in chat.format_conversations(spark.createDataFrame([(1, 0, "user", "made up", "x", 5)], turns)).collect()] == [1]
    vectors = "vec_id bigint, embedding array<float>, label int, id string, cells int, block int"
    assert near_vectors.near_vector_groups(spark.createDataFrame([], vectors)).collect() == []
    assert [r.n_links for r in near_vectors.near_vector_groups(spark.createDataFrame([(1, [1.0], 1, "x", 5, 5)], vectors)).collect()] == [0]
