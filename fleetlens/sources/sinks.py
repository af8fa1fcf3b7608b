"""Publishing results: Parquet tables, catalog registration, CSV reports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join path segments with single slashes (works for URIs too)."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write a new version of the table ``name`` as its own folder below ``<root>/<name>``.

    Returns the version's path. Earlier versions stay as they are, so whoever
    reads one is not disturbed, and jobs may publish at the same time.
    """
    path = join_path(root, name, uuid.uuid4().hex[:12])
    df.write.parquet(path)
    return path


@contextmanager
def staged(df: DataFrame, root: str, name: str) -> Iterator[DataFrame]:
    """The rows of ``df``, worked out once into a folder of this run that is deleted at the end."""
    spark = df.sparkSession
    ready = write_table(df, root, f"_{name}")
    try:
        yield spark.read.schema(df.schema).parquet(ready)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ready)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Write the table at the fixed path ``<root>/<name>`` in place of its earlier content.

    Everything is computed into a folder of this run first, so a job that fails
    leaves the earlier table as it was. Returns the path.
    """
    path = join_path(root, name)
    with staged(df, root, name) as ready:
        ready.write.mode("overwrite").parquet(path)
    return path


def publish_table(df: DataFrame, root: str, name: str, database: str = "rental") -> DataFrame:
    """Write a new version of a large table and let ``database.name`` point to it.

    Returns the version's rows, which stay readable after later runs.
    """
    path = write_table(df, root, name)
    register_table(df.sparkSession, name, path, database)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_table(
    spark: SparkSession, name: str, path: str, database: str = "rental", properties: dict[str, str] | None = None
) -> str:
    """Make a Parquet folder queryable as ``database.name``, schema from the files.

    An existing entry is replaced, so a read by name right after publishing sees
    the new version. If another job registers the name meanwhile, the later wins.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    notes = ", ".join(f"'{key}' = '{value}'" for key, value in (properties or {"fleetlens.table": name}).items())
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    for attempts_left in reversed(range(10)):
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        try:
            spark.sql(f"CREATE TABLE {qualified} USING parquet TBLPROPERTIES ({notes}) LOCATION '{location}'")
            spark.catalog.refreshTable(f"{database}.{name}")
            break
        except AnalysisException as error:
            if not attempts_left or not ("ALREADY_EXISTS" in str(error) or "TABLE_OR_VIEW_NOT_FOUND" in str(error)):
                raise
    return f"{database}.{name}"


def query(spark: SparkSession, sql: str, database: str = "rental") -> DataFrame:
    """Run SQL where published tables resolve by bare or ``database.table`` name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def held(df: DataFrame) -> DataFrame:
    """A summary or report of a few rows, kept as it is now whatever happens to the files it came from."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def export_csv(df: DataFrame, root: str, name: str) -> str:
    """Store a report as one headered CSV file under ``<root>/<name>``, replacing it.

    Reports are small by construction (top-n or one row per day), so they
    are written as a single file business users can open.
    """
    path = join_path(root, name)
    writer = df.coalesce(1).write.mode("overwrite").option("header", True)
    # Text values keep their spaces at both ends.
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path
