"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import contamination, near_duplicates, packing, quality, secrets
from fleetlens.llm.jobs import fit_for_training
from fleetlens.llm.scratch import Scratch
from fleetlens.llm.tokens import tokenizer_file
from fleetlens.sources.tables import table_path


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or with underscores behind it if ``docs`` has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Its verdict rests on text, source and language alone, so a digest of these names the
    rejected rows, whether or not they have a ``doc_id``.
    """
    labels = fit_for_training(spark.read.parquet(table_path(folder, "labels")))
    key = _unused(docs, "digest")
    judged = F.to_json(F.struct(F.sha2("text", 256).alias("text"), F.col("source").cast("string"), F.col("lang").cast("string")))
    rows = docs.withColumn(key, F.sha2(judged, 256))
    rejected = quality.score_documents(rows.select("doc_id", "text", "source", "lang", F.col(key).alias("digest")), labels, key="digest")
    names = rejected.where("not accepted").select(F.col("digest").alias(key)).distinct()
    return rows.join(names, key, "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest ``doc_id``, of each group that shares 80 percent of its five-word shingles."""
    row_no = _unused(docs, "row_no")
    # A doc_id can be missing or occur again. The rows are written, so that their numbers stay.
    rows = Scratch(spark, "numbered").keep(docs.withColumn(row_no, F.monotonically_increasing_id()), "documents")
    numbers = rows.select(F.col(row_no).alias("row_no"), "doc_id")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col(row_no).alias("doc_id"), "text"), size=5, percent=80)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no")
    first = numbers.join(groups.withColumnRenamed("doc_id", "row_no"), "row_no").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.row_no").alias(row_no)), row_no, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    own = _unused(docs, "passages")
    found = contamination.find_passages(docs.withColumnRenamed("passages", own), benchmark)
    clean = found.where(~contamination.is_contaminated(F.col("passages"))).drop("passages")
    return clean.withColumnRenamed(own, "passages").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by their kind, and bring the texts' lengths up to date."""
    own = _unused(docs, "secrets")
    clean = secrets.redact_secrets(secrets.find_secrets(docs.withColumnRenamed("secrets", own))).withColumnRenamed(own, "secrets")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 4096 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack_documents(pieces, Scratch(spark, "packing"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", blank_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; each one's result is written before the next."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
