"""fleetlens: vehicle-hire analytics on Apache Spark.

Turns rental, vehicle, station and user tables into KPI tables and reports
with the DataFrame API, so the same code runs on a laptop and on a cluster.

Layout:
  functions/  column expressions (time parsing, CSV field splitting, geo)
  sources/    readers and writers (typed CSV, Parquet, landing log, catalog)
  operators/  DataFrame -> DataFrame transformations (metrics, reports, ...)
  plans/      end-to-end batch jobs that read, compute and publish
  streaming/  Structured Streaming versions of the landing-log jobs
  entrypoints one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
