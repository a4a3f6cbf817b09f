"""Run one job from the command line.

    python -m shopstream daily_visit_report /data/shop --show 20
    python -m shopstream area_daily_sales /data/shop --output /data/out/sales
    python -m shopstream --list
"""

from __future__ import annotations

import argparse
import sys

from shopstream.jobs import JOBS
from shopstream.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopstream", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in JOBS.items():
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = build_session(args.master, app_name=f"shopstream-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
