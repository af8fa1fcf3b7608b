"""Range sharding by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie side by side.
A sample in which a record's chance grows with its size gives splitters that
cut the order into many ranges of similar size; a range that comes out overfull
is cut again. Exact totals of the ranges then place every record in the whole
order, and a shard is an equal stretch of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch

RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 32
OVERFULL = 2.0
#: Equal texts stay in one shard if together they are at most this share of a shard.
WHOLE_GROUP_SHARE = 0.02


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Up to ``ranges - 1`` keys that cut ``rows`` into stretches of similar size."""
    if ranges < 2:
        return []
    step = max(1.0, total / (ranges * SAMPLES_PER_RANGE))
    chance = F.pmod(F.xxhash64("tie", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # A record longer than the step is always drawn and stands for itself.
    sample = rows.where(chance < F.col("size") / F.lit(step)).select(
        "key", "tie", F.greatest("size", F.lit(step)).alias("weight")
    )
    so_far = F.sum("weight").over(Window.orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, 0))
    cell = F.floor(F.col("so_far") * F.lit(ranges / total))
    cuts = (
        sample.withColumn("so_far", so_far)
        .groupBy(cell.alias("cell"))
        .agg(F.min(F.struct("key", "tie")).alias("cut"))
        .where("cell > 0")
        .select("cut.*")
    )
    return [(r.key, r.tie) for r in cuts.collect()]


def _whole_keys(cuts: list[tuple[int, int]]) -> list[tuple[int, int | None]]:
    """Sorted cuts in which a key is only cut inside (by ``tie``) if several cuts fell on it."""
    result: list[tuple[int, int | None]] = []
    for key, tie in sorted(set(cuts)):
        result.append((key, tie) if result and result[-1][0] == key else (key, None))
    return result


def _range_of(cuts: list[tuple[int, int | None]], first: int = 0) -> Column:
    """Number of cuts at or below a record's (key, tie), as a balanced tree of comparisons."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    key, tie = cuts[middle]
    below = F.col("key") < F.lit(key)
    if tie is not None:
        below = below | ((F.col("key") == F.lit(key)) & (F.col("tie") < F.lit(tie)))
    return F.when(below, _range_of(cuts[:middle], first)).otherwise(
        _range_of(cuts[middle + 1 :], first + middle + 1)
    )


def shard_by_size(records: DataFrame, shards: int, scratch: Scratch) -> DataFrame:
    """Deal ``records`` into ``shards`` shards of nearly equal size.

    ``records`` has the long columns ``key`` (equal for records that belong
    together), ``tie`` (tells records of one key apart) and ``size`` (over 0);
    other columns pass through. Adds ``shard`` (int, from 0) and ``slot`` (long,
    gapless from 0 in each shard). Shards differ by at most the largest record
    and a small group. Records of one key share a shard unless they exceed
    ``WHOLE_GROUP_SHARE`` of it; larger groups may run over several shards. An
    empty table gives an empty result; rows that are equal throughout are dealt
    like any others.
    """
    rows = scratch.keep(records, "records")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    cuts = _splitters(rows, total, ranges)
    full = [
        r.range
        for r in rows.groupBy(_range_of(_whole_keys(cuts)).alias("range")).agg(F.sum("size").alias("size")).collect()
        if r.size > OVERFULL * total / ranges
    ]
    if full:
        crowded = rows.where(_range_of(_whole_keys(cuts)).isin(full))
        inside = crowded.agg(F.sum("size")).first()[0]
        cuts += _splitters(crowded, inside, 2 * round(inside * ranges / total))
    ranged = rows.withColumn("range", _range_of(_whole_keys(cuts)))

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    offsets = totals.select(
        "range",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
    )
    in_range = Window.partitionBy("range").orderBy("key", "tie")
    group = Window.partitionBy("range", "key")
    before = F.coalesce(F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (
        ranged.withColumn("begin", before)
        .withColumn("row", F.row_number().over(in_range) - 1)
        .withColumn("group_begin", F.min("begin").over(group))
        .withColumn("group_size", F.sum("size").over(group))
        .join(F.broadcast(offsets), "range")
    )
    small = F.col("group_size") <= F.lit(WHOLE_GROUP_SHARE * total / shards)
    point = F.col("size_before") + F.when(small, F.col("group_begin")).otherwise(F.col("begin"))
    placed = scratch.keep(
        placed.withColumn("shard", F.least(F.floor(point * F.lit(shards) / F.lit(total)), F.lit(shards - 1)).cast("int"))
        .withColumn("row", F.col("row") + F.col("rows_before"))
        .select(*records.columns, "shard", "row"),
        "placed",
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *records.columns, "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shards of nearly equal bytes for ``docs`` (``doc_id``, ``text``).

    A document counts as the UTF-8 bytes of its text plus 8; a null text has no
    bytes. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``,
    one row per input row. Nulls, repeated rows and further columns are allowed.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.xxhash64("doc_id").alias("tie"),
    )
    return shard_by_size(records, shards, Scratch(docs.sparkSession, "shards")).drop("key", "tie")
