"""Corpus jobs over a folder of tables, each a function of ``(spark, folder)``.

They apply the operators of this package to whole tables with their usual
parameters and add digests by which runs and engines can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    contamination,
    divergence,
    near_duplicates,
    packing,
    quality,
    repeats,
    secrets,
    sharding,
    token_counts,
    vectors,
    whitening,
)
from fleetlens.llm.scratch import Scratch
from fleetlens.llm.tokens import tokenizer_file
from fleetlens.sources.tables import table_path

SHARDS = 24


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return sharding.shard_documents(_read(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _span_list(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents."""
    found = secrets.find_secrets(_read(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secrets")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_span_list(of(*secrets.BASE_KINDS)), 256).alias("base_sha256"), _span_list(spans).alias("spans")
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    pieces = packing.token_pieces(_read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_documents(digests, Scratch(spark, "packing"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, _read(spark, folder, "benchmark"))
    passages = F.col("passages")
    return found.select(
        "doc_id",
        passages["n_words"].alias("n_words"),
        contamination.covered_words(passages).alias("n_hit"),
        F.size(passages["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(passages["items"], ","), 256).alias("items_sha256"),
        contamination.is_contaminated(passages).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the corpus at every context limit."""
    lengths = token_counts.length_histogram(
        _read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")
    )
    # The sums read the histogram twice; the texts are encoded once.
    return token_counts.counts_by_limit(Scratch(spark, "token-counts").keep(lengths, "lengths"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their two-word shingles."""
    groups = near_duplicates.near_duplicate_groups(_read(spark, folder, "documents"), size=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of cosine 0.9 or more."""
    groups = vectors.near_duplicate_vectors(_read(spark, folder, "embeddings"), least=0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur again."""
    return repeats.remove_repeats(_read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def fit_for_training(labels: DataFrame) -> DataFrame:
    """Documents labelled good and not toxic are fit for training."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is fit for training, from its text and its site."""
    return quality.score_documents(_read(spark, folder, "documents"), fit_for_training(_read(spark, folder, "labels")))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and by which terms."""
    return divergence.source_divergence(_read(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 16 main components, each of variance one."""
    return whitening.whiten(_read(spark, folder, "embeddings"))
