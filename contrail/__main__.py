"""Run one named job and write its result as Parquet.

    python -m contrail JOB RAW_DIR OUT_PATH [--master local[8]]

JOB is a function name in :mod:`contrail.jobs` (for example
``build_analysis_table``); RAW_DIR holds the raw tables; the result is written
to OUT_PATH, which must not exist yet.
"""

from __future__ import annotations

import argparse

from contrail import jobs
from contrail.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contrail", description="Run a named punctuality job.")
    parser.add_argument("job")
    parser.add_argument("raw_dir")
    parser.add_argument("out_path")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    fn = getattr(jobs, args.job, None)
    if fn is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    spark = build_session(args.master)
    fn(spark, args.raw_dir).write.mode("errorifexists").parquet(args.out_path)


if __name__ == "__main__":
    main()
