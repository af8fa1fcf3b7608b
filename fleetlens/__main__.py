"""Command line: run one named job over a folder of input tables.

    python -m fleetlens <job> <data_dir> [--show N] [--out PATH] [--format csv] [--sql QUERY]

``data_dir`` holds the inputs as ``<name>.parquet``. Published tables go
under ``--out`` (default: the session's ``fleetlens.output.dir`` or its
warehouse folder). A failing read or write ends the run with exit status 1.
"""

from __future__ import annotations

import argparse
import logging
import sys

from fleetlens import entrypoints


def _jobs() -> list[str]:
    return sorted(
        name
        for name in dir(entrypoints)
        if not name.startswith("_") and callable(getattr(entrypoints, name))
        and getattr(getattr(entrypoints, name), "__module__", "") == entrypoints.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_jobs())
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", default=None, help="root folder for published tables")
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "csv"),
        help="input tables as <name>.parquet or as folders <name>/ of headered CSV",
    )
    parser.add_argument("--sql", help="for adhoc_sql_reports: the question to ask of the published tables")
    args = parser.parse_args(argv)
    if args.sql and args.job != "adhoc_sql_reports":
        parser.error("--sql goes with adhoc_sql_reports")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fleetlens-{args.job}").getOrCreate()
    try:
        if args.out:
            spark.conf.set("fleetlens.output.dir", args.out)
        spark.conf.set("fleetlens.input.format", args.format)
        result = getattr(entrypoints, args.job)(spark, args.data_dir, **({"sql": args.sql} if args.sql else {}))
        if args.show:
            result.show(args.show, truncate=False)
        else:
            result.count()
        return 0
    except Exception:
        logging.getLogger("fleetlens").exception("job %s failed", args.job)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
