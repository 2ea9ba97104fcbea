"""Run one corpus job: ``python -m riskframe.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskframe.llm import jobs
from riskframe.runtime.session import build_session
from riskframe.sources.export import export_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected job."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="riskframe.llm", description="Prepare a text corpus on Apache Spark."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet or pages.parquet",
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    print(
        f"Result written to {export_table(jobs_by_name[args.job](spark, args.data), args.output, 'parquet')}"
    )


if __name__ == "__main__":
    main()
