"""Run one job over a folder of stored tables and write its report.

    python -m wattsight list
    python -m wattsight <job> <tables_dir> <output_dir> [--format parquet|csv]

The output folder must not exist yet; nothing stored is replaced.

The session is taken from the environment (``spark-submit`` settings or a
local session); ``spark.checkpoint.dir`` should name a folder every executor
can reach.
"""

from __future__ import annotations

import argparse
import sys

from wattsight.plans.catalog import jobs
from wattsight.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wattsight", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.job == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog or not args.tables_dir or not args.output_dir:
        parser.error("give a known job, a tables folder and an output folder")
    spark = build_session(f"wattsight-{args.job}")
    report = catalog[args.job](spark, args.tables_dir)
    writer = report.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output_dir)
    else:
        writer.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
