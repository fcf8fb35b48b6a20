"""Command line: run one job over an export folder and write its result.

    python -m touchline kpi_scorecard --tables /data/exports --out /data/reports/scorecard \
        --param as_of=2024-11-28
    python -m touchline --list
"""

from __future__ import annotations

import argparse
import sys

from touchline.jobs import JOBS, run
from touchline.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m touchline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet exports")
    parser.add_argument("--out", help="folder to write the result to as parquet")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE",
                        help="job option, for example as_of=2024-11-28 or tag=a")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    run(spark, args.job, args.tables, **params).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
