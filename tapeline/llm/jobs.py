"""Corpus jobs over stored tables: each takes (spark, data_dir) and returns its result.

``data_dir`` holds ``documents``, ``labels``, ``embeddings``, ``benchmark`` and
``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import (
    fingerprints, lexical, mixing, pieces, privacy, quality, shards, shingles, tokens, toxicity, vectors, whitening,
)
from tapeline.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the measures behind the quality rules, and whether it is kept."""
    judged = quality.judge(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratios = ["mean_word_length", "symbols_per_word", "stop_word_share", "repeated_line_share"]
    return judged.select("doc_id", *[f"measures.{c}" for c in counts], "base_failed", "kept",
                         *[f"measures.{c}" for c in ratios])


def token_counts(spark: SparkSession, data_dir: str, limit: int = 512, tokenizer: str | None = None) -> DataFrame:
    """Per document its bytes and tokens, and whether it exceeds ``limit`` tokens."""
    path = tokenizer or tokens.tokenizer_path("byte_bpe_50k.json")
    return tokens.token_counts(_table(spark, data_dir, "documents"), path, limit)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint (16 hex digits) and the group of near copies it belongs to."""
    grouped = fingerprints.near_copies(_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many addresses, cards and phones it holds, and where all private spans are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = privacy.private_spans(docs, privacy.fit(docs))
    certain = privacy.KINDS[:4]
    return found.select(
        "doc.doc_id",
        *[F.size(f"spans.{k}").cast("bigint").alias(f"n_{k}") for k in certain],
        F.sha2(privacy.span_text(certain), 256).alias("base_sha256"),
        privacy.span_text().alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str, repeats: float = 2.0, entropy: float | None = None) -> DataFrame:
    """Per document how often it is taken when sources are mixed by temperature, and its place in the permutation."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    taken = mixing.doses(docs, mixing.Goal(entropy, repeats))
    return taken.select("doc.doc_id", "doc.source", "weight", "passes", "block", "place")


def piece_ids(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Per document its SentencePiece ids, their number, and whether they decode to the same text."""
    path = model or tokens.tokenizer_path("piece_bpe_32k.model")
    return pieces.encode(_table(spark, data_dir, "documents"), path)


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Per document the probability that it is toxic, learnt from the labels of three quarters of all ids."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, data_dir: str, count: int = 32) -> DataFrame:
    """All documents with the shard they belong to."""
    return shards.place(_table(spark, data_dir, "documents"), [f"shard-{i:03d}" for i in range(count)])


def _steps(vector: str, size: int) -> Column:
    """Each component in whole steps of 1/size, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * size))


def _finite(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector the five others with the highest inner product, in steps of 1/256."""
    rows = _table(spark, data_dir, "embeddings").where(_finite("embedding"))
    return vectors.top_products(rows.select("vec_id", _steps("embedding", 256).alias("vector")), F.col("vec_id") % 50 == 0)


def ranked_documents(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """For each benchmark item the k documents that share most of its telling terms."""
    return lexical.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the group of documents it shares nearly all five-word shingles with."""
    return shingles.near_duplicates(_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Per vector its whitened values along the k leading components, fitted on all vectors in steps of 1/1024."""
    rows = _table(spark, data_dir, "embeddings").where(_finite("embedding"))
    steps = F.transform(_steps("embedding", 1024), lambda x: x + 100_000)
    white = whitening.whiten(rows.select("vec_id", steps.alias("vector")), k=k)
    return white.withColumn("deviation", F.col("deviation").cast("bigint"))
