"""Command line: run a named job or report against a folder of stored tables.

    python -m ledgerloom etl --root /data/ledger --work-dir /shared/ledger-run
    python -m ledgerloom report clean_daily_totals --root /data/ledger --out /shared/totals
    spark-submit --py-files ledgerloom.zip ledgerloom/__main__.py daily-run --root ... --work-dir ...

The ETL and daily run exit with status 1 when a check or the quality gate fails, after
logging the full report; nothing is loaded then.
"""

from __future__ import annotations

import argparse
import logging
import sys

from ledgerloom.operators.quality import QualityGateError
from ledgerloom.plans import jobs, reports, streams
from ledgerloom.session import build_session, size_shuffle_partitions


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerloom")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("etl", "daily-run", "ingest", "stream-totals"):
        s = sub.add_parser(name)
        s.add_argument("--root", required=True, help="folder holding the stored tables")
        s.add_argument("--work-dir", help="folder for this job's output (default: under spark.checkpoint.dir)")
        s.add_argument("--master", help="Spark master, when not set by spark-submit")
    r = sub.add_parser("report")
    r.add_argument("name", help="a function of ledgerloom.plans.reports, e.g. clean_daily_totals")
    r.add_argument("--root", required=True)
    r.add_argument("--work-dir", help="read the tables as the jobs that wrote to this folder left them")
    r.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    r.add_argument("--master", help="Spark master, when not set by spark-submit")
    return p


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    args = _parser().parse_args(argv)
    spark = build_session("ledgerloom-" + args.command, master=args.master)
    size_shuffle_partitions(spark, f"{args.root.rstrip('/')}/transactions.parquet")
    try:
        if args.command == "etl":
            result = jobs.etl_run(spark, args.root, args.work_dir, transactions_dir=args.work_dir)
        elif args.command == "daily-run":
            result = jobs.daily_run(spark, args.root, args.work_dir)
        elif args.command == "ingest":
            result = jobs.ingest_feed(spark, args.root, args.work_dir)
        elif args.command == "stream-totals":
            result = streams.streaming_feed_daily_totals(spark, args.root, args.work_dir)
        else:
            query = getattr(reports, args.name, None)
            if query is None or args.name.startswith("_"):
                print(f"unknown report {args.name!r}", file=sys.stderr)
                return 2
            result = query(spark, args.root, **({"work_dir": args.work_dir} if args.work_dir else {}))
            if args.out:
                result.write.mode("errorifexists").parquet(args.out)
                return 0
        result.show(20, truncate=False)
        return 0
    except QualityGateError as failure:
        logging.getLogger("ledgerloom").error("%s; report: %s", failure, failure.report)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
