"""Run a built-in corpus job on a data folder and write the result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from scoreflow.llm import queries
from scoreflow.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {
        name: job
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if job.__module__ == queries.__name__
        and "data_dir" in inspect.signature(job).parameters
    }
    parser = ArgumentParser(prog="python -m scoreflow.llm", description=__doc__)
    parser.add_argument("job", choices=jobs, metavar="JOB", help="one of %(choices)s")
    parser.add_argument("data", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    spark = start_session(
        args.job, args.master, dict(entry.split("=", 1) for entry in args.conf)
    )
    jobs[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
