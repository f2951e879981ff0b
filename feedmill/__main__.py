"""Command-line interface for listing jobs or running one on a directory of input tables."""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence

from feedmill.jobs.catalog import Job, discover_jobs
from feedmill.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(prog="feedmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it gives")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "data_dir", help="the folder that holds the input tables as NAME.parquet"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:28} {job.__doc__.splitlines()[0]}")
        return
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result_df = jobs[args.job](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
