"""Run one job and write its result.

    spark-submit --py-files marquee.zip marquee/__main__.py JOB INPUT_FOLDER OUTPUT_FOLDER
        [--format parquet|csv|json]
    python -m marquee --list

INPUT_FOLDER holds film_catalog.parquet, genre_listing.parquet and
review_pages.parquet.  The result replaces OUTPUT_FOLDER.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("input", nargs="?", help="folder with the raw Parquet tables")
    parser.add_argument("output", nargs="?", help="folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.input and args.output):
        parser.error("JOB, INPUT_FOLDER and OUTPUT_FOLDER are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.input)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
