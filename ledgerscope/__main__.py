"""Command line: run reports over a tables folder.

    python -m ledgerscope all-reports TABLES OUT [--run-folder NAME]
    python -m ledgerscope report NAME TABLES OUT

``all-reports`` publishes the fourteen standard reports as JSON files in a run
folder under OUT (resuming an unfinished run).  ``report`` writes one report
as Parquet to OUT.  The session comes from the environment (``spark-submit``
settings, or a local master when run directly); the checkpoint folder is read
from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from ledgerscope import queries
from ledgerscope.plans import jobs
from ledgerscope.session import build_session


def report_names() -> list[str]:
    return sorted(n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
                  and getattr(getattr(queries, n), "__module__", "") == queries.__name__)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerscope", description="Ledger reports on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    run_all = sub.add_parser("all-reports", help="publish the standard reports as JSON files")
    run_all.add_argument("tables")
    run_all.add_argument("out")
    run_all.add_argument("--run-folder", default=None)
    one = sub.add_parser("report", help="write one report as Parquet")
    one.add_argument("name", choices=report_names())
    one.add_argument("tables")
    one.add_argument("out")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session()
    if args.command == "all-reports":
        jobs.all_reports_run(spark, args.tables, args.out, run_folder=args.run_folder).show(truncate=False)
    else:
        getattr(queries, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
