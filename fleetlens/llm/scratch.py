"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage like a checkpoint, is compressed, and survives the
loss of the executor that wrote it.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import scratch_dir


def _configured(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


class Scratch:
    """One run's folder of intermediate tables.

    On a cluster ``spark.checkpoint.dir`` must be set. A local session without
    it, as in tests, gets a temporary folder of its own.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        if not _configured(spark) and spark.sparkContext.master.startswith("local["):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-ckpt-"))
        self.spark = spark
        self.root = scratch_dir(spark, purpose)
        self._count = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return a reader of the written rows."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
