"""CLI entry point: `recommend` runs the main job, `features` and `convert` process exports, `run` runs other `jobs`."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelwise import plans, streaming
from parcelwise.plans.exports import prepare_features
from parcelwise.plans.recommend.jobs import recommend
from parcelwise.plans.recommend.renumbering import ID_ORDERS
from parcelwise.plans.recommend.settings import (
    SIMILARITY_METRICS,
    SORT_ORDERS,
    VETO_MODES,
    Settings,
)
from parcelwise.plans.upkeep.source_files import standardise_export
from parcelwise.session import build_session
from parcelwise.sources.errors import InputError
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import SCHEMAS
from parcelwise.sources.tables import Tables


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `plans` and `streaming` that take `(spark, data_dir)` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
                if (
                    has_job_params
                    and signature.return_annotation == "DataFrame"
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> int:
    jobs = discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs.items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        if args.command == "recommend":
            settings = _build_settings(parser, args)
            tables = Tables(
                build_session(args.master),
                _resolve_input_location(args),
                undeclared=args.undeclared_features,
            )
            recommend(
                tables,
                args.output,
                settings,
                id_order=args.id_order,
                single_file=args.single_file,
            )
            print(f"Published the suggestions in {args.output}")
        elif args.command == "convert":
            standardise_export(
                build_session(args.master), args.export, args.table, args.destination
            )
            print(f"Published {args.destination}")
        elif args.command == "features":
            prepare_features(
                build_session(args.master), _resolve_input_location(args), args.output
            )
            print(f"Wrote the four feature tables in {args.output}")
        else:
            _run_job(
                build_session(args.master), jobs[args.job], args.input, args.output
            )
    except InputError as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: str, output_dir: str
) -> None:
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, data_dir, output_dir=output_dir)
        if accepts_output_dir
        else job(spark, data_dir)
    )
    Outputs(spark, output_dir).write_table(f"results/{job.__name__}", result_df)
    print(f"Wrote {output_dir}/results/{job.__name__}")


def _resolve_input_location(args: argparse.Namespace) -> str | dict[str, str]:
    return args.input or dict(entry.partition("=")[::2] for entry in args.table)


def _build_settings(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> Settings:
    try:
        return Settings(
            **{
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(Settings)
            }
        )
    except ValueError as error:
        parser.error(str(error))


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", required=True, help="folder to publish the results in"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    input_help = "folder with the tables, each <name>.parquet or <name>.csv"
    input_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    input_group = input_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--input", help=input_help)
    input_group.add_argument(
        "--table",
        action="append",
        metavar="NAME=PATH",
        help="where one table is; give one for each",
    )

    parser = argparse.ArgumentParser(
        prog="parcelwise", description="Suggest commercial properties to investors."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list all jobs")
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job and store its result as Parquet"
    )
    run_parser.add_argument(
        "job",
        choices=job_names,
        metavar="JOB",
        help="a name that the jobs command lists",
    )
    run_parser.add_argument("--input", required=True, help=input_help)
    subparsers.add_parser(
        "features",
        parents=[input_parser],
        help="write the four feature tables of exports as they come",
    )

    convert_parser = subparsers.add_parser(
        "convert", help="rewrite another tool's export as one standard CSV file"
    )
    convert_parser.add_argument(
        "table",
        choices=list(SCHEMAS),
        metavar="TABLE",
        help="which table the export holds",
    )
    convert_parser.add_argument("export", help="the file, or folder of files, to read")
    convert_parser.add_argument("destination", help="the file to write")
    convert_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    recommend_parser = subparsers.add_parser(
        "recommend",
        parents=[input_parser],
        help="write suggestions for the targets as CSV",
    )
    for flag, arg_type, help_text in (
        ("--neighbours", int, "similar accounts consulted for each target"),
        ("--threshold", float, "accounts less similar than this are unlike each other"),
        ("--list-length", int, "suggestions for a target with candidates"),
        (
            "--fallback-length",
            int,
            "popular properties for a target without candidates",
        ),
        (
            "--base-weight",
            int,
            "what a held property weighs before its purchases are added",
        ),
        ("--weight-per-holding", int, "what each purchase adds"),
        (
            "--similar-per-suggestion",
            int,
            "similar properties added for each suggestion",
        ),
    ):
        recommend_parser.add_argument(
            flag, type=arg_type, metavar="N", help=f"{help_text} (default: %(default)s)"
        )
    recommend_parser.add_argument(
        "--veto",
        choices=VETO_MODES,
        help="whom unlike accounts veto for (default: %(default)s)",
    )
    recommend_parser.add_argument(
        "--order",
        choices=SORT_ORDERS,
        help="which candidates come first (default: %(default)s)",
    )
    recommend_parser.add_argument(
        "--inherit",
        action=argparse.BooleanOptionalAction,
        help="pass candidates between targets",
    )
    recommend_parser.add_argument(
        "--similar-by",
        choices=SIMILARITY_METRICS,
        help="what makes them similar (default: %(default)s)",
    )
    recommend_parser.add_argument(
        "--undeclared-features",
        action="store_true",
        help="make further flags and numbers features",
    )
    recommend_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write suggestions.csv rather than a folder",
    )
    recommend_parser.add_argument(
        "--id-order",
        choices=ID_ORDERS,
        default=ID_ORDERS[0],
        help="what makes one account or property come before another; text and file accept ids of any kind",
    )
    recommend_parser.set_defaults(**dataclasses.asdict(Settings()))
    return parser
