"""From raw documents to token ids: filter, remove near copies, redact, mix sources, encode.

Each stage takes all documents that the stage before it kept and returns a
DataFrame, which is written as Parquet and read back for the next one. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.llm import fingerprints, mixing, pieces, privacy, quality
from tapeline.llm.graphs import stored
from tapeline.llm.tokens import tokenizer_path
from tapeline.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return fingerprints.drop_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with private spans replaced by their kind."""
    return privacy.redact(docs, privacy.fit(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources up to twice."""
    return mixing.mix(docs, mixing.Goal(repeats=2.0))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", good_documents),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_sources),
    ("token_ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is stored for the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
