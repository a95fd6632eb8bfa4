"""Run one named job and store its result as Parquet.

    python -m caskline JOB SOURCE_DIR OUTPUT_PATH [--master local[8]]

SOURCE_DIR holds the raw tables as <name>.parquet.  The session must name a
shared checkpoint folder (``--conf spark.checkpoint.dir=...`` under
spark-submit, or ``--checkpoint-dir`` here) for jobs that keep working tables.
"""

from __future__ import annotations

import argparse

from caskline import jobs
from caskline.operators.materialize import temporary_copies
from caskline.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="caskline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. vendor_mart")
    parser.add_argument("source_dir")
    parser.add_argument("output_path")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job: {args.job}")
    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    with temporary_copies(spark):
        job(spark, args.source_dir).write.mode("overwrite").parquet(args.output_path)
    spark.stop()


if __name__ == "__main__":
    main()
