"""Command-line interface to list jobs, run a single job, or run the full study on CSV files."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.catalog import discover_jobs, get_job_description
from riskframe.credit.study import run_study
from riskframe.runtime.files import join_path
from riskframe.runtime.session import build_session
from riskframe.sources.export import FILE_FORMATS, export_table, read_export


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{get_job_description(job)}")
        return
    if args.command == "run" and args.job not in discover_jobs():
        parser.error(f"there is no job named {args.job}; 'list' shows them all")
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = (
        run_study(spark, args.input, args.output)
        if args.command == "study"
        else _run_job(spark, args)
    )
    result.show(args.rows, truncate=False)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    options = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, args.data, **options)
    if not args.output:
        return result
    output_path = join_path(args.output, f"result_{args.format}")
    print(f"Result written to {export_table(result, output_path, args.format)}")
    return read_export(spark, output_path, args.format, result.schema)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-card default analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job on a folder of tables"
    )
    run_parser.add_argument("job", help="a name from 'list'")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the <table>.parquet inputs"
    )
    run_parser.add_argument(
        "--output", help="folder for the whole result and whatever else the job stores"
    )
    run_parser.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="file format of the result",
    )

    study_parser = subparsers.add_parser(
        "study", parents=[common_parser], help="run or resume the whole study"
    )
    study_parser.add_argument(
        "--input",
        required=True,
        help="CSV file, folder or glob, or a .parquet table of lines",
    )
    study_parser.add_argument(
        "--output",
        required=True,
        help="folder for the tables, reports, model and evaluation",
    )
    return parser
