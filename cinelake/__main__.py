"""Command line: ``python -m cinelake <command> ...`` (or the same through spark-submit).

  full-refresh RAW LAKE [--database DB]         raw folders -> silver and gold tables
  incremental-refresh RAW LAKE [--database DB]  load only newly arrived raw files into gold
  register DATABASE LAKE         make the gold tables queryable by name
  run JOB DATA_DIR [OUT]         run a job of cinelake.runs over landing tables, or a
                                 report over a lake, and show it, or write it as Parquet to OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cinelake import runs
from cinelake.plans import publish, refresh
from cinelake.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinelake")
    commands = parser.add_subparsers(dest="command", required=True)
    full = commands.add_parser("full-refresh")
    full.add_argument("raw")
    full.add_argument("lake")
    full.add_argument("--database", help="register or refresh the gold tables in this database")
    inc = commands.add_parser("incremental-refresh")
    inc.add_argument("raw")
    inc.add_argument("lake")
    inc.add_argument("--database", help="register or refresh the gold tables in this database")
    reg = commands.add_parser("register")
    reg.add_argument("database")
    reg.add_argument("lake")
    run = commands.add_parser("run")
    run.add_argument("job", help="a function name of cinelake.runs, such as most_reviewed")
    run.add_argument("data_dir")
    run.add_argument("out", nargs="?")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"cinelake-{args.command}").getOrCreate())
    if args.command == "full-refresh":
        rows = refresh.full_refresh(spark, args.raw, args.lake, args.database).count()
        print(f"gold ratings: {rows} rows")
    elif args.command == "incremental-refresh":
        rows = refresh.incremental_refresh(spark, args.raw, args.lake, args.database).count()
        print(f"gold ratings: {rows} rows")
    elif args.command == "register":
        publish.register_gold_tables(spark, args.database, args.lake)
        print(f"registered {', '.join(publish.GOLD_TABLES)} in {args.database}")
    else:
        job = getattr(runs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job}")
        result = job(spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
