"""Command line for the weekly job: ``python -m talentscan <command> ...`` or via spark-submit.

Commands:
  report   write the report for a run date as a headered CSV folder
  refresh  replace the run date's partition of a date-partitioned report store
  publish  replace a destination table with the report for a run date
"""

from __future__ import annotations

import argparse
import datetime as dt

from talentscan.plans import publishing, scouting
from talentscan.session import build_session
from talentscan.sources import sinks
from talentscan.sources.tables import staged_csv


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="talentscan", description="Weekly scouting report on Spark.")
    parser.add_argument("command", choices=["report", "refresh", "publish"])
    parser.add_argument("--tables", required=True, help="folder holding the scraped tables")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="how the tables are stored")
    parser.add_argument("--output", required=True, help="CSV folder, report store or destination table")
    parser.add_argument("--view", help="catalog view that shows the published or refreshed report to other Spark readers")
    parser.add_argument("--as-of", default=dt.date.today().isoformat(), help="run date, yyyy-MM-dd (default today)")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    return parser.parse_args(argv)


def main(argv=None) -> int:
    args = parse_args(argv)
    as_of = dt.date.fromisoformat(args.as_of)
    spark = build_session(args.master)
    tables_dir = staged_csv(spark, args.tables) if args.format == "csv" else args.tables
    if args.command == "report":
        publishing.scouting_report(spark, tables_dir, as_of, output=args.output)
    elif args.command == "refresh":
        sinks.refresh_partition(scouting.report(spark, tables_dir, as_of), args.output, as_of, view=args.view)
    else:
        sinks.publish(scouting.report(spark, tables_dir, as_of), args.output, view=args.view)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
