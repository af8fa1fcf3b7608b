"""Reading the four input tables with their declared schemas.

CSV input binds columns by position (the header names are ignored), bad
fields become NULL and the row stays. Parquet input is read by column name
and cast to the declared types, so both formats give the same DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.schemas import INPUT_SCHEMAS, RAW_DROPS
from fleetlens.session import input_format


def read_csv(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """Headered CSV with a fixed schema; extra reader options pass through."""
    reader = spark.read.schema(schema).option("header", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, in declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """``<data_dir>/<name>.parquet`` or, for CSV, the folder ``<data_dir>/<name>``."""
    return f"{data_dir.rstrip('/')}/{name}" if fmt == "csv" else table_path(data_dir, name)


def path_version(spark: SparkSession, location: str) -> str:
    """A name for the files at ``location`` as they are now: it changes when they are replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = (fs.makeQualified(path).toString(), fs.getContentSummary(path).getLength(), fs.getFileStatus(path).getModificationTime())
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A name for an input table as it is now."""
    return path_version(spark, input_path(data_dir, name, input_format(spark)))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the four inputs: ``<data_dir>/<name>.parquet``, or the CSV folder
    ``<data_dir>/<name>/`` when ``fleetlens.input.format`` is ``csv``."""
    if input_format(spark) == "csv":
        return read_csv(spark, input_path(data_dir, name, "csv"), INPUT_SCHEMAS[name])
    return read_parquet(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])


def read_input_at(spark: SparkSession, path: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """One input table at ``path``: Parquet by name, or headered CSV by position."""
    schema = INPUT_SCHEMAS[name]
    if fmt == "csv":
        return read_csv(spark, path, schema, **options)
    return read_parquet(spark, path, schema)


def read_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "rental_transactions")


def read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "vehicles")


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "locations")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "users")


def read_raw_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing log: one row per text line of every delivered CSV file."""
    return read_parquet(spark, table_path(data_dir, "raw_drops"), RAW_DROPS)
