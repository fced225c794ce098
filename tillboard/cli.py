"""Command-line interface: ``python -m tillboard COMMAND --source FOLDER [options]``.

Each named query, job and live table is a subcommand, with options derived from its signature.
"""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tillboard import analytics, audits, drilldown, jobs, models, plans, streaming
from tillboard.jobs.headers import current_headers, header_table
from tillboard.rules import DEFAULT_RULES, Rules, utc_now
from tillboard.session import build_session
from tillboard.sources.warehouse import DEFAULT_FEEDS, Warehouse

QUERIES: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (plans, jobs, audits, analytics, models, drilldown)
    for name in package.__all__
}

LIVE_TABLES: dict[str, type[streaming.LiveTable]] = {
    re.sub(r"\B(?=[A-Z])", "_", table.__name__).lower(): table
    for table in streaming.LiveTable.__subclasses__()
}

# argparse settings, keyed by the first type in a parameter's annotation.
OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "Mapping[str, str]": {"type": json.loads},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
    "Sequence[datetime]": {"type": datetime.fromisoformat, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    command = {**QUERIES, **LIVE_TABLES}[options.command]
    kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_command_parameters(command)
    }
    spark_conf = dict(setting.partition("=")[::2] for setting in options.conf)
    spark = SparkSession.getActiveSession() or build_session(options.master, spark_conf)
    result = command(spark, _create_warehouse(spark, options), **kwargs)

    if options.command in LIVE_TABLES:
        stream_source = Warehouse.from_landing(
            spark, options.landing, options.feeds, options.files
        )
        result.start(
            stream_source, options.every, options.partitions
        ).awaitTermination()
        result = result.read()
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.database:
        warehouse = Warehouse.from_catalog(
            spark, options.database, options.feeds, options.rules
        )
    else:
        warehouse = Warehouse.from_parquet(
            spark, options.source, options.feeds, options.rules
        )
    if options.headers:
        table = header_table(spark, options.headers)
        if table.next_batch() == 0:
            raise SystemExit(f"no order headers have been loaded at {options.headers}")
        headers = current_headers(table)
        return warehouse.replacing(
            order_header=headers.filter(headers.feed.isin(*options.feeds))
        )
    return warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillboard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in {**QUERIES, **LIVE_TABLES}.items():
        help_text = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        _add_common_options(subparser)
        for parameter in _get_command_parameters(command):
            _add_parameter(subparser, parameter)
        if name in LIVE_TABLES:
            subparser.add_argument(
                "--landing", required=True, help="folder where new files arrive"
            )
            subparser.add_argument(
                "--files", type=int, help="most files per table and batch"
            )
            subparser.add_argument(
                "--partitions", type=int, help="parts to keep the state in"
            )
            subparser.add_argument(
                "--every", help="keep running at an interval such as '1 minute'"
            )
    return parser


def _add_common_options(options: argparse.ArgumentParser) -> None:
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder that holds the source tables as Parquet"
    )
    source_group.add_argument(
        "--database", help="catalog database that holds the source tables"
    )
    options.add_argument(
        "--feeds", nargs="+", default=DEFAULT_FEEDS, help="the feeds' suffixes"
    )
    options.add_argument(
        "--rules",
        type=Rules.from_json,
        default=DEFAULT_RULES,
        help="JSON file of codes and hours",
    )
    options.add_argument(
        "--headers", help="read order headers from an order_history_load target"
    )
    options.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options.add_argument(
        "--conf", nargs="+", default=[], help="Spark settings as KEY=VALUE"
    )
    options.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    options.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: 20)"
    )


def _add_parameter(
    options: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs = dict(OPTION_TYPES[parameter.annotation.split(" | ")[0]])
    if parameter.default is inspect.Parameter.empty or parameter.name == "target":
        kwargs.update(required=True)
    elif parameter.name == "run_time":
        kwargs.update(
            default=utc_now(), help="UTC unless it has an offset (default: now)"
        )
    else:
        kwargs.update(default=parameter.default, help="(default: %(default)s)")
    options.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, skipping the leading session and source."""
    return list(inspect.signature(command).parameters.values())[2:]
