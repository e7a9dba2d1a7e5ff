"""Command-line interface. Run `python -m tallygrid`, or pass `__main__.py` to spark-submit."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from tallygrid.errors import ReportError, SchemaError
from tallygrid.operators.report import status_report
from tallygrid.plans.registry import JOBS
from tallygrid.session import open_session
from tallygrid.sources.report_csv import export_report
from tallygrid.sources.tables import Tables
from tallygrid.sources.tx_lines import read_lines
from tallygrid.upkeep.file_load import load_lines, read_quarantine


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On a report or schema error, print a one-line message and return 1."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (ReportError, SchemaError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallygrid", description="Monthly status history."
    )
    subparsers = parser.add_subparsers(required=True)
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="rows to print if none are written"
    )

    report_parser = subparsers.add_parser(
        "report", parents=[common_parser], help="build the status report"
    )
    report_parser.add_argument(
        "--start", type=date.fromisoformat, help="first day, as 2024-01-31"
    )
    report_parser.add_argument("--end", type=date.fromisoformat, help="last day")
    report_parser.add_argument("--blocks", help="block names, separated by |")
    report_parser.add_argument("--procs", help="procedure names, separated by |")
    report_parser.add_argument(
        "--ignore-case", action="store_true", help="also ignores trailing spaces"
    )
    report_parser.add_argument(
        "--csv", help="export under this folder, and print where the files are"
    )
    report_parser.set_defaults(command=_cmd_report)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a ready-made job"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those that `jobs` lists"
    )
    run_parser.add_argument(
        "--store", help="where a job with stored tables keeps them between runs"
    )
    run_parser.add_argument("--parquet", help="write the result to this new folder")
    run_parser.set_defaults(command=_cmd_run)

    load_parser = subparsers.add_parser(
        "load", help="load a folder of the offices' text files"
    )
    load_parser.add_argument("folder")
    load_parser.add_argument(
        "--store", required=True, help="where the table and its quarantine are kept"
    )
    load_parser.set_defaults(command=_cmd_load)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_cmd_jobs
    )
    return parser


def _cmd_report(args: argparse.Namespace) -> None:
    tables = Tables.in_folder(open_session(), args.data)
    report_df = status_report(
        tables,
        args.start,
        args.end,
        args.blocks,
        args.procs,
        ignore_case=args.ignore_case,
    )
    if args.csv:
        print(export_report(report_df, args.csv))
    else:
        report_df.show(args.show, truncate=40)


def _cmd_run(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    if args.store and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} stores no tables, so it takes no --store")
    result_df = job(
        open_session(), args.data, **({"out_dir": args.store} if args.store else {})
    )
    if args.parquet:
        result_df.write.parquet(args.parquet)
    else:
        result_df.show(args.show, truncate=40)


def _cmd_load(args: argparse.Namespace) -> None:
    spark = open_session()
    load_lines(read_lines(spark, args.folder), args.store)
    read_quarantine(spark, args.store).groupBy("reason").count().show()


def _cmd_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<35}{inspect.getdoc(job)}")
