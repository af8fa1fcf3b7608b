"""Exact token counts for every context limit from one histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tokens import rank_encoding, token_count

#: Neighbouring lengths whose suffix sums one task takes.
BLOCK = 1024


def encoded_length(path: str):
    """A column function: how many tokens a text has by the rank file at ``path``; null has none."""

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = rank_encoding(path)
        for texts in parts:
            yield pd.Series([token_count(encoding, x) if x else 0 for x in texts], dtype="int64")

    return count


def length_histogram(docs: DataFrame, path: str) -> DataFrame:
    """``length`` and ``n_docs``: how many texts have each encoded length.

    Null and empty texts have length 0. Repeated rows count each time.
    """
    lengths = docs.select(encoded_length(path)(F.col("text")).alias("length"))
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_docs"))


def counts_by_limit(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length keeps and cuts.

    Per ``length`` L of the histogram: ``n_docs`` of exactly L tokens;
    ``docs_over`` and ``tokens_over``, the documents longer than L and all their
    tokens; ``tokens_kept``, the total if every document is cut at L tokens;
    ``docs_upto`` and ``share_upto``, the documents of at most L tokens, which
    give any quantile: the first L with ``share_upto`` >= q. A limit between two
    lengths keeps the next lower length's total plus ``docs_over`` of that row
    for each token more. An empty histogram gives no rows.
    """
    cells = histogram.select(
        "length", "n_docs", (F.col("length") * F.col("n_docs")).alias("tokens"), F.floor(F.col("length") / BLOCK).alias("block")
    )
    # Sums over later blocks come from one row per block, so no task holds all lengths.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        cells.groupBy("block")
        .agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("block_tokens"))
        .select(
            "block",
            F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("docs_later"),
            F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("tokens_later"),
            F.sum("docs").over(everything).alias("all_docs"),
            F.sum("block_tokens").over(everything).alias("all_tokens"),
        )
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    over = (
        cells.join(blocks, "block")
        .withColumn("docs_over", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_later"))
        .withColumn("tokens_over", F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_later"))
    )
    return over.select(
        "length",
        "n_docs",
        "docs_over",
        "tokens_over",
        (F.col("all_tokens") - F.col("tokens_over") + F.col("length") * F.col("docs_over")).alias("tokens_kept"),
        (F.col("all_docs") - F.col("docs_over")).alias("docs_upto"),
        ((F.col("all_docs") - F.col("docs_over")) / F.col("all_docs")).alias("share_upto"),
    )
