"""Parsing delivered CSV files from the landing log.

The landing log holds one row per text line of every delivered file
(``drop_id`` is one delivery of one ``file_name``). Lines are parsed with
column expressions only, so parsing runs in whole-stage code on the
executors: split on commas outside double quotes, bind fields by position
to the declared schema (the header is skipped and its names ignored),
empty fields become NULL and numbers must be plain numbers of their type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from fleetlens.functions.csvfields import (
    csv_fields,
    field_at,
    plain_double,
    plain_int,
    plain_long,
    strip_carriage_return,
)
from fleetlens.functions.timeparse import parse_time
from fleetlens.schemas import INPUT_SCHEMAS

DELIVERY_ORDER = ("received_at", "drop_id")


def latest_deliveries(drops: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file (greatest received_at, then drop_id)."""
    deliveries = drops.select("file_name", "drop_id", "received_at").distinct()
    latest = deliveries.groupBy("file_name").agg(
        F.max_by("drop_id", F.struct(*DELIVERY_ORDER)).alias("drop_id")
    )
    return drops.join(latest, ["file_name", "drop_id"], "left_semi")


def data_lines(drops: DataFrame) -> DataFrame:
    """Lines after the header with one trailing CR removed; empty lines dropped."""
    text = strip_carriage_return(F.col("line"))
    return (
        drops.where(F.col("line_no") > 1)
        .withColumn("text", text)
        .where(F.col("text") != "")
    )


def _typed(text: Column, dtype) -> Column:
    if isinstance(dtype, LongType):
        return plain_long(text)
    if isinstance(dtype, IntegerType):
        return plain_int(text)
    if isinstance(dtype, DoubleType):
        return plain_double(text)
    return text


def bind_fields(lines: DataFrame, schema: StructType, keep=("file_name", "line_no")) -> DataFrame:
    """Typed columns bound by position from the ``text`` of each line."""
    fields = csv_fields(F.col("text"))
    with_fields = lines.withColumn("_fields", fields)
    typed = [
        _typed(field_at(F.col("_fields"), i), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return with_fields.select(*keep, *typed)


def ingest(drops: DataFrame, dataset: str, keep=("file_name", "line_no")) -> DataFrame:
    """Typed rows of the latest delivery of every file of one dataset."""
    of_dataset = drops.where(F.col("dataset") == dataset)
    return bind_fields(data_lines(latest_deliveries(of_dataset)), INPUT_SCHEMAS[dataset], keep)


def _declared_names() -> Column:
    names = None
    for dataset, schema in INPUT_SCHEMAS.items():
        literal = F.array(*[F.lit(f.name) for f in schema.fields])
        names = (F.when if names is None else names.when)(F.col("dataset") == dataset, literal)
    return names


def _declared_count() -> Column:
    count = None
    for dataset, schema in INPUT_SCHEMAS.items():
        n = F.lit(len(schema.fields))
        count = (F.when if count is None else count.when)(F.col("dataset") == dataset, n)
    return count


def header_check(drops: DataFrame) -> DataFrame:
    """Per delivery: does the header list the declared columns in declared order?

    ``ok`` exact; ``case`` equal ignoring letter case; ``reordered`` the
    same names in another order; else ``mismatch``. Positional binding
    misloads every status but ``ok`` and ``case``.
    """
    text = strip_carriage_return(F.col("line"))
    per_drop = drops.groupBy("drop_id", "file_name", "dataset").agg(
        F.max(F.when(F.col("line_no") == 1, text)).alias("_header"),
        F.count_if((F.col("line_no") > 1) & (text != "")).alias("data_lines"),
    )
    header = F.regexp_replace(F.col("_header"), "^﻿", "")
    names = F.transform(F.split(header, ",", -1), lambda n: F.trim(n))
    declared = _declared_names()
    lower = F.transform(names, lambda n: F.lower(n))
    lower_declared = F.transform(declared, lambda n: F.lower(n))
    status = (
        F.when(names == declared, "ok")
        .when(lower == lower_declared, "case")
        .when(F.array_sort(lower) == F.array_sort(lower_declared), "reordered")
        .otherwise("mismatch")
    )
    return per_drop.select(
        "drop_id",
        "file_name",
        "dataset",
        F.coalesce(status, F.lit("mismatch")).alias("status"),
        "data_lines",
    )


def malformed_lines(drops: DataFrame) -> DataFrame:
    """Data lines of every delivery that do not fit their dataset's schema.

    ``field_count`` when the number of fields differs from the declared
    column count, else ``bad_number`` when a non-empty numeric field is not
    a plain number of its column's type.
    """
    lines = data_lines(drops).withColumn("_fields", csv_fields(F.col("text")))
    size = F.size("_fields")
    bad_number = None
    for dataset, schema in INPUT_SCHEMAS.items():
        checks = [
            field_at(F.col("_fields"), i).isNotNull()
            & _typed(field_at(F.col("_fields"), i), f.dataType).isNull()
            for i, f in enumerate(schema.fields)
            if isinstance(f.dataType, (LongType, IntegerType, DoubleType))
        ]
        any_bad = checks[0]
        for check in checks[1:]:
            any_bad = any_bad | check
        bad_number = (F.when if bad_number is None else bad_number.when)(
            F.col("dataset") == dataset, any_bad
        )
    reason = F.when(size != _declared_count(), "field_count").when(bad_number, "bad_number")
    return lines.select(
        "drop_id",
        "file_name",
        "line_no",
        "dataset",
        reason.alias("reason"),
        size.cast("int").alias("fields"),
    ).where(F.col("reason").isNotNull())


def newest_by_key(delivered: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``columns`` of the latest delivered row (then the last line) of each non-NULL key."""
    return (
        delivered.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max_by(
                F.struct(*[F.col(c) for c in columns]),
                F.struct("received_at", "drop_id", "line_no"),
            ).alias("_row")
        )
        .select("_row.*")
    )


def upsert_by_key(base: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Merge delivered rows into ``base``: the newest delivery wins per key.

    ``delivered`` carries ``received_at``, ``drop_id`` and ``line_no``; per
    non-NULL key the row of the latest delivery (then the last line) wins
    and replaces every base row with that key. Base rows with a NULL or
    undelivered key stay as they are, repeats included. Re-applying the
    same deliveries gives the same table.
    """
    columns = base.columns
    winners = newest_by_key(delivered, columns, key)
    kept = base.join(winners.select(key), key, "left_anti")
    return kept.select(*columns).unionByName(winners.select(*columns))


def lateness_profile(delivered: DataFrame) -> DataFrame:
    """Rows per (arrival date, lateness band) of delivered rentals vs their start."""
    start = parse_time("rental_start_time")
    micros = F.unix_micros("received_at") - F.unix_micros(start)
    days = F.floor(micros / F.lit(86_400_000_000))
    band = (
        F.when(start.isNull(), "unknown")
        .when(days < 0, "future")
        .when(days < 1, "<1d")
        .when(days < 3, "1-3d")
        .when(days < 7, "3-7d")
        .when(days < 30, "7-30d")
        .otherwise("30d+")
    )
    return delivered.groupBy(
        F.to_date("received_at").alias("arrival_date"), band.alias("band")
    ).agg(F.count(F.lit(1)).alias("rows"))
