"""Judging web captures by the URL lists in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch

_HOST = r"^\s*(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]*)"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without port, credentials or final dots; null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into intervals of validity.

    ``entries`` has ``domain``, ``listed_at`` and ``action``. An entry holds from its
    time to before the next one for its domain; of several at one time the last by
    name holds. Entries without domain or time are void.
    """
    dated = (
        entries.where(F.col("domain").isNotNull() & F.col("listed_at").isNotNull())
        .groupBy(F.rtrim(F.lower(F.trim("domain")), F.lit(".")).alias("domain"), "listed_at")
        .agg(F.max("action").alias("action"))
    )
    order = Window.partitionBy("domain").orderBy("listed_at")
    changed = dated.withColumn("was", F.lag("action").over(order)).where(~F.col("action").eqNullSafe(F.col("was")))
    return changed.select(
        "domain", "action", F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(order).alias("valid_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the list entry that applied to each capture when it was fetched.

    ``captures`` has ``capture_id`` (unique), ``url`` and ``fetched_at``. An entry
    applies to its domain and all hosts below it; the most specific active one
    decides. Returns ``capture_id``, ``host``, ``domain``, ``action`` and ``valid_from``,
    null where no entry was active, the URL has no host, or the time is null. Each
    host name is looked up under its own few suffixes; captures are joined on
    those, and the time decides among the intervals of one domain.
    """
    scratch = Scratch(captures.sparkSession, "url-lists")
    valid = scratch.keep(intervals(entries), "intervals")
    hosts = captures.select("capture_id", host_of(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(F.slice(labels, at, F.size(labels)), ".")
    )
    looked_up = hosts.where("host is not null and fetched_at is not null").select(
        "capture_id", "fetched_at", F.explode(suffixes).alias("domain")
    )
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    best = (
        looked_up.join(valid, "domain")
        .where(active)
        .groupBy("capture_id")
        .agg(F.max(F.struct(F.length("domain").alias("depth"), "domain", "action", "valid_from")).alias("entry"))
    )
    return hosts.join(best, "capture_id", "left").select(
        "capture_id", "host", "entry.domain", "entry.action", "entry.valid_from"
    )
