"""Checking that every required input exists and can be read, before any write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from fleetlens.schemas import INPUT_SCHEMAS

AUDIT_SCHEMA = StructType(
    [
        StructField("dataset", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("readable", BooleanType(), False),
        StructField("row_count", LongType(), True),
        StructField("error", StringType(), True),
        StructField("valid", BooleanType(), False),
    ]
)


def _exists(spark: SparkSession, path: str) -> tuple[bool, str | None]:
    """Whether the path exists; a permission failure means it exists but is unreadable."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    try:
        fs = hadoop_path.getFileSystem(conf)
        return bool(fs.exists(hadoop_path)), None
    except Exception as exc:
        text = str(exc)
        if "AccessControlException" in text or "Permission denied" in text or "AccessDenied" in text:
            return True, f"access denied: {text.splitlines()[0][:200]}"
        return False, f"cannot check: {text.splitlines()[0][:200]}"


def audit_inputs(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per required dataset: present, readable, row count and error; all reported.

    ``valid`` is the same on every row: true only when all datasets are readable.
    Counting uses Spark's own scan (Parquet footers answer it without
    reading data pages).
    """
    results = []
    for dataset in INPUT_SCHEMAS:
        path = paths.get(dataset)
        if path is None:
            results.append((dataset, False, False, None, "no location given"))
            continue
        present, error = _exists(spark, path)
        if not present:
            results.append((dataset, False, False, None, error or f"not found: {path}"))
            continue
        if error:
            results.append((dataset, True, False, None, error))
            continue
        try:
            reader = spark.read.schema(INPUT_SCHEMAS[dataset])
            df = reader.parquet(path) if fmt == "parquet" else reader.option("header", True).csv(path)
            results.append((dataset, True, True, df.count(), None))
        except Exception as exc:
            first = str(exc).splitlines()[0][:200] if str(exc) else type(exc).__name__
            results.append((dataset, True, False, None, f"unreadable: {first}"))
    valid = all(r[2] for r in results)
    return spark.createDataFrame([(*r, valid) for r in results], AUDIT_SCHEMA)
