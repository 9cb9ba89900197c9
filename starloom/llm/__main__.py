"""Run one of the text jobs: ``python -m starloom.llm JOB SOURCE OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from inspect import signature

from starloom.jobs import purpose
from starloom.llm.queries import JOBS
from starloom.session import build_session

OPTIONS = {
    "tokenizer": "a byte-level BPE file, for the jobs that encode",
    "reviewed": "a Parquet table of labelled findings, for secret_findings",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its result as Parquet."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m starloom.llm",
        epilog="\n".join(f"{name:20}{purpose(job)}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of those listed below"
    )
    parser.add_argument("source", help="a folder of NAME.parquet tables")
    parser.add_argument("output", help="a new Parquet folder for the result")
    for name, help_text in OPTIONS.items():
        parser.add_argument(f"--{name}", metavar="PATH", help=help_text)
    args = parser.parse_args(argv)
    options = {name: value for name in OPTIONS if (value := getattr(args, name))}
    if unsupported := options.keys() - signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take --{min(unsupported)}")
    jobs[args.job](build_session(), args.source, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
