"""CLI entry point: ``python -m refreshops JOB --data-dir FOLDER [job options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import get_args

from pyspark.sql import SparkSession

from refreshops.functions.times import as_utc
from refreshops.jobs import all_jobs
from refreshops.session import build_session
from refreshops.sources import TableStore
from refreshops.sources.publishing import publish

log = logging.getLogger("refreshops")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    publish_table = options.pop("publish")
    if publish_table and not options["out_dir"]:
        parser.error("--publish needs --out-dir")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    parameters = inspect.signature(job).parameters
    for name, value in options.items():
        if isinstance(value, datetime) and value is parameters[name].default:
            log.warning(
                "%s is not given, so the fixed default %s applies",
                _to_cli_flag(name),
                value,
            )

    spark = SparkSession.getActiveSession() or build_session(
        f"refreshops {job.__name__}"
    )
    out_dir = options.pop("out_dir")
    writes_tables = "out_dir" in parameters
    result_df = job(spark, **options, **({"out_dir": out_dir} if writes_tables else {}))
    # If the job writes no tables itself, save its result under the job name.
    if publish_table or out_dir and not writes_tables:
        store = TableStore(spark, out_dir)
        name = job.__name__ + "_result" * writes_tables
        result_df = store.replace(name, result_df)
        if publish_table:
            publish(store, name, publish_table)
    result_df.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job keyword argument."""
    parser = argparse.ArgumentParser(
        prog="refreshops", description="Run a refresh operations job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir",
            nargs="+",
            required=True,
            help="folders with the input tables; the first that has a table wins",
        )
        writes_tables = "out_dir" in inspect.signature(job).parameters
        subparser.add_argument(
            "--out-dir",
            required=writes_tables,
            help="folder for the tables that the job writes",
        )
        subparser.add_argument(
            "--publish",
            metavar="TABLE",
            help="save the result and give it this name for SQL users",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "out_dir"):
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = _to_cli_flag(parameter.name)
    arg_type: Callable = next(
        iter(get_args(parameter.annotation)), parameter.annotation
    )
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif arg_type is datetime:
        help_text = (
            "ISO time, UTC unless it has an offset, or 'now' (default: %(default)s)"
        )
        parser.add_argument(flag, type=_time, default=parameter.default, help=help_text)
    else:
        help_text = "default: %(default)s"
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _time(text: str) -> datetime:
    return as_utc(
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )


if __name__ == "__main__":
    main()
