"""Prepares a corpus for training: documents in, packed sequences out.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before it kept.
``run`` writes every stage's result as Parquet below ``spark.checkpoint.dir`` and reads it
again for the next, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.jobs import END_ID, fold, tokenizer_file
from fxlake.llm.mixing import mix_documents
from fxlake.llm.near_duplicates import drop_near_duplicates
from fxlake.llm.packing import pack_documents
from fxlake.llm.secrets import mask_secrets
from fxlake.llm.storage import stored
from fxlake.llm.toxicity import drop_toxic
from fxlake.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that score as toxic. A quarter of the ids stays out of training."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"), usable=fold(F.col("id"), 4) != 2)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose 5-word shingles are 80% alike."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks secrets in the texts; every document stays."""
    return mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their target weights."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file(), END_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
