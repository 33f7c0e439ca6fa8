"""Corpus preparation jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents`` (``doc_id, text, source``), ``labels`` (``doc_id, quality,
toxic``) and ``embeddings`` (``vec_id, embedding, label``), one Parquet dataset each.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.licenses import license_scan
from fxlake.llm.mixing import document_copies
from fxlake.llm.near_duplicates import near_duplicate_groups
from fxlake.llm.near_vectors import near_vector_groups
from fxlake.llm.packing import pack_documents
from fxlake.llm.pieces import encode_pieces
from fxlake.llm.quality import quality_scores
from fxlake.llm.secrets import secret_spans
from fxlake.llm.toxicity import toxicity_scores
from fxlake.sources.tables import read_table

TOKENIZER_NAME = "word_bpe_49k.json"
PIECE_MODEL_NAME = "piece_bpe_32k.model"
END_ID = 2
# Documents with at least this score are predicted to have the label.
SCORE_LIMIT = 0.3


def fold(id_column: Column, folds: int) -> Column:
    """A document's fold, by the checksum of its id written as text."""
    return F.crc32(id_column.cast("string")) % folds


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER_NAME) -> str:
    """The vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are 85% alike, and which one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85)


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= SCORE_LIMIT).cast("int").alias("predicted"),
    )


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = toxicity_scores(docs, labels, usable=fold(F.col("id"), 4) != 2)
    return _predictions(scores, fold(F.col("doc_id"), 4) == 2)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = quality_scores(docs, labels, usable=fold(F.col("id"), 5) != 0)
    return _predictions(scores, fold(F.col("doc_id"), 5) == 0)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of
    its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir), END_ID)
    return pieces.select(
        "doc_id",
        "start",
        F.size("ids").cast("bigint").alias("length"),
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences recognised in every document."""
    return license_scan(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document, repeats counted."""
    copies = document_copies(read_table(spark, data_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts and a digest of the known forms, and all
    spans as ``kind:start:end``."""
    found = secret_spans(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(_written(known), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text that
    they decode to."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir, PIECE_MODEL_NAME))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
