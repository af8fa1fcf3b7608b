"""Values carried forward along the history of a key, without sorting a whole key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_before(rows: DataFrame, keys: list[str], block: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows with the same keys, null if there is none.

    ``block`` numbers stretches of the order, such as days; rows are sorted within
    one block of one key, and only a value per block is carried on to later ones. Rows
    with a null key are dropped.
    """
    placed = rows.withColumn("_block", block).withColumn("_value", value)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*keys, "_block").agg(F.max("_value").alias("_last"))
    carried = blocks.select(*keys, "_block", F.max("_last").over(earlier).alias("_carried"))
    inside = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("_within", F.max("_value").over(inside))
    found = within.join(carried, [*keys, "_block"]).withColumn(name, F.greatest("_within", "_carried"))
    return found.select(*rows.columns, name)
