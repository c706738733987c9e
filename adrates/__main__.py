"""Command line: run the view-rate report job on raw text files.

    python -m adrates report LOG_PATH PLACEMENT_PATH OUTPUT_DIR [--master URL] [--overwrite]

``LOG_PATH`` is a text log (a file, folder or glob) of ``key=value`` lines and
``PLACEMENT_PATH`` the ``placement,category`` file.  The report is written to
``OUTPUT_DIR/report`` as headerless tab-separated text; unparseable log lines
go to ``OUTPUT_DIR/log_rejects`` and unreadable placement lines to
``OUTPUT_DIR/placement_rejects``.  Existing outputs are never replaced unless
``--overwrite`` is given.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from adrates.plans.report import run_view_rate_report
from adrates.sources.tables import read_log_text, read_placement_text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adrates", description="Ad-serving log analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="views, impressions and view rate per agent label and category")
    report.add_argument("log_path")
    report.add_argument("placement_path")
    report.add_argument("output_dir")
    report.add_argument("--master", help="Spark master URL; by default the one spark-submit or the environment sets")
    report.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("adrates-report")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    out = args.output_dir.rstrip("/")
    run_view_rate_report(
        spark,
        read_log_text(spark, args.log_path),
        read_placement_text(spark, args.placement_path),
        f"{out}/report",
        f"{out}/log_rejects",
        f"{out}/placement_rejects",
        mode="overwrite" if args.overwrite else "errorifexists",
    )
    spark.stop()


if __name__ == "__main__":
    main()
