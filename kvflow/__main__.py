"""Run one of the built-in jobs: ``python -m kvflow JOB DATA_DIR [--output PATH]``."""

from __future__ import annotations

import argparse
import inspect
import logging

from kvflow.plans import find_jobs
from kvflow.session import build_session
from kvflow.sources import filesystem
from kvflow.sources.tables import resolve_format, write_table


def main(argv: list[str] | None = None) -> None:
    jobs = find_jobs()
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="kvflow",
        description="Run a ready-made job and show or export its result.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs below")
    parser.add_argument(
        "data_dir", help="the folder that holds the <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", help="a new path for the result; its extension is the format"
    )
    args = parser.parse_args(argv)
    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; --help lists them")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("kvflow").setLevel(logging.INFO)
    spark = build_session()
    if args.output:
        try:
            resolve_format(args.output)
            filesystem.require_absent(filesystem.qualify(spark, args.output))
        except (ValueError, FileExistsError) as error:
            parser.error(str(error))

    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        print(write_table(result, args.output))
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
