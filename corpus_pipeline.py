"""From raw documents to tokens: the stages that prepare a training corpus.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  ``run`` writes each
result to the shared folder and reads it back for the next stage, so a failure costs one
stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastmart.llm.mixing import mixed_documents
from roastmart.llm.pieces import encode_documents
from roastmart.llm.quality import good_documents
from roastmart.llm.secrets import without_secrets
from roastmart.llm.similar import distinct_documents
from roastmart.llm.store import stored
from roastmart.sources.feeds import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return distinct_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the secrets in their texts."""
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
