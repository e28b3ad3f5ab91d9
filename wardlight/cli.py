"""Command-line interface: ``python -m wardlight <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, datetime
from importlib import import_module
from typing import Any, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wardlight.dashboard import refresh
from wardlight.dashboard.extracts import read_extract_files
from wardlight.dashboard.filters import FILTER_COLUMNS, Selection
from wardlight.dashboard.queries import dashboard_dataset
from wardlight.functions.parsing import NULL_TOKENS
from wardlight.ingest import load
from wardlight.ingest.cleaning import TextRules
from wardlight.ingest.deliveries import read_delivery
from wardlight.plans import end_to_end, extract_dashboard
from wardlight.quality.integrity import all_passed, verify_tables
from wardlight.session import build_session
from wardlight.sources.jdbc import SETTINGS_PREFIX, Database
from wardlight.sources.scratch import materialize
from wardlight.sources.store import MissingTable, Store
from wardlight.sources.tables import open_tables
from wardlight.streaming.intake import ingest_csv_files
from wardlight.streaming.runner import Sink
from wardlight.warehouse import exchange, star

OK, CHECK_FAILED, BAD_INPUT = 0, 1, 2

_PACKAGES = (
    "ingest",
    "quality",
    "warehouse",
    "reports",
    "dashboard",
    "streaming",
    "networks",
    "models",
)
_MAX_DISPLAY_ROWS = 50

# Converters for option strings, keyed by the type annotation of the query parameter.
_CONVERTERS = {
    int: int,
    bool: lambda text: text.lower() in ("true", "yes", "1"),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    str | None: str,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"wardlight.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _show_results(*results: DataFrame) -> int:
    """Print the first rows of each result, failed checks first. Return ``CHECK_FAILED`` if any failed, else ``OK``."""
    exit_code = OK
    for result_df in results:
        if "passed" in result_df.columns:
            result_df = materialize(result_df).orderBy("passed", *result_df.columns)
            exit_code = exit_code if all_passed(result_df) else CHECK_FAILED
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
    return exit_code


def _get_option_converters(
    query: Callable[..., DataFrame],
) -> dict[str, Callable[[str], Any]]:
    """Return a converter for each query parameter that can be set with ``run --option``."""
    type_hints = get_type_hints(query)
    return {
        name: _CONVERTERS[hint]
        for name, hint in type_hints.items()
        if hint in _CONVERTERS and name != "target"
    }


def _parse_options(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, Any]:
    converters = _get_option_converters(query)
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in converters:
            raise ValueError(
                f"{query.__name__} has no option {name}; it takes {', '.join(converters) or 'none'}"
            )
        options[name] = converters[name](raw_value)
    return options


def _list(args: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        options = (
            f" Options: {', '.join(_get_option_converters(query))}."
            if _get_option_converters(query)
            else ""
        )
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}{options}")
    return OK


def _run(args: argparse.Namespace) -> int:
    query = discover_queries()[args.query]
    options = _parse_options(query, args.option)
    spark = build_session()
    if "target" in inspect.signature(query).parameters:
        return _show_results(query(spark, args.location, args.target, **options))
    result_df = query(spark, args.location, **options)
    return _show_results(
        Store(spark, args.target).publish({args.query: result_df})[args.query]
        if args.target
        else result_df
    )


def _sql(args: argparse.Namespace) -> int:
    spark = build_session()
    for location in args.location:
        tables = open_tables(spark, location)
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        if star.has_star(tables):
            star.open_star(tables)
    try:
        result_df = spark.sql(args.statement)
    except AnalysisException as error:
        raise ValueError(str(error)) from error
    return _show_results(
        Store(spark, args.target).publish({args.name: result_df})[args.name]
        if args.target
        else result_df
    )


def _build_parsing_rules(args: argparse.Namespace) -> TextRules:
    return TextRules((*NULL_TOKENS, *args.missing_word), tuple(args.date_format))


def _load(args: argparse.Namespace) -> int:
    store = Store(build_session(), args.target)
    options = {"strict": args.strict, "rules": _build_parsing_rules(args)}
    if args.append:
        report = load.append_delivery(
            read_delivery(store.spark, args.csv), store, **options
        )
    else:
        report = load.load_csv(args.csv, store, **options)
    print(json.dumps(asdict(report), indent=2))
    return OK


def _watch(args: argparse.Namespace) -> int:
    sink = Sink(Store(build_session(), args.target), args.interval)
    ingest_csv_files(args.inbox, sink, _build_parsing_rules(args)).awaitTermination()
    return OK


def _import_database(args: argparse.Namespace) -> int:
    spark = build_session()
    database = Database.from_settings(spark)
    if not database:
        raise ValueError(
            f"Set {SETTINGS_PREFIX}url to the database that holds the tables"
        )
    return _show_results(
        verify_tables(
            spark, Store(spark, args.target).publish(exchange.read_tables(database))
        )
    )


def _star(args: argparse.Namespace) -> int:
    spark = build_session()
    return _show_results(
        star.publish_star(
            open_tables(spark, args.location), Store(spark, args.target), args.views
        )[star.FACT]
    )


def _csv_to_dashboard(args: argparse.Namespace) -> int:
    tables = end_to_end.csv_to_dashboard(
        args.csv, Store(build_session(), args.target), _build_parsing_rules(args)
    )
    return _show_results(
        tables[end_to_end.LOAD_CHECKS],
        tables[end_to_end.KEY_TESTS],
        tables[end_to_end.SUMMARY],
    )


def _build_filter(args: argparse.Namespace) -> Selection:
    return Selection(
        **{field.name: getattr(args, field.name) for field in fields(Selection)}
    )


def _get_dashboard_inputs(
    args: argparse.Namespace,
) -> tuple[DataFrame, Selection, Store]:
    spark = build_session()
    return (
        dashboard_dataset(spark, args.location),
        _build_filter(args),
        Store(spark, args.target),
    )


def _extracts(args: argparse.Namespace) -> int:
    spark = build_session()
    insurers_df = (
        open_tables(spark, args.impute_from)["insurance_provider"]
        if args.impute_from
        else None
    )
    tables = extract_dashboard.publish_dashboard_from_extracts(
        read_extract_files(spark, args.csv),
        Store(spark, args.target),
        _build_filter(args),
        insurers_to_impute=insurers_df,
    )
    return _show_results(tables["headline_figures"], tables["undated_files"])


def _dashboard(args: argparse.Namespace) -> int:
    return _show_results(
        refresh.refresh(*_get_dashboard_inputs(args))["headline_figures"]
    )


def _export(args: argparse.Namespace) -> int:
    print(*refresh.export_csv(*_get_dashboard_inputs(args)).paths(refresh.EXPORT))
    return OK


def _unused(args: argparse.Namespace) -> int:
    store = Store(build_session(), args.store)
    for path in store.unused_folders(
        max(store.latest_version() - args.earlier_versions, 0)
    ):
        print(path)
    return OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlight", description="Hospital admissions analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    argument_specs = {
        "query": {
            "choices": discover_queries(),
            "metavar": "query",
            "help": "a name from the list command",
        },
        "csv": {"help": "a CSV file, folder or pattern"},
        "inbox": {"help": "the folder into which CSV files are dropped"},
        "statement": {"help": "a Spark SQL query"},
        "location": {"help": "a store, or a folder of <table>.parquet"},
        "store": {"help": "a store that jobs have published to"},
        "target": {"help": "the store to publish to"},
    }

    def add_command(
        name: str, handler: Callable, help_text: str, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **argument_specs[argument])
        return subparser

    add_command("list", _list, "List the queries and jobs that run takes.")
    run_parser = add_command(
        "run",
        _run,
        "Run a query or job. A failed check gives status 1.",
        "query",
        "location",
    )
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="see the list command",
    )
    sql_parser = add_command(
        "sql",
        _sql,
        "Run Spark SQL over the tables of one or more locations.",
        "statement",
    )
    sql_parser.add_argument("location", nargs="+", **argument_specs["location"])
    sql_parser.add_argument(
        "--name", default="query_result", help="the result's table name in the target"
    )
    for subparser in (run_parser, sql_parser):
        subparser.add_argument("--target", **argument_specs["target"])

    load_parser = add_command(
        "load",
        _load,
        "Load admission CSV files into the eight tables.",
        "csv",
        "target",
    )
    load_parser.add_argument(
        "--append",
        action="store_true",
        help="add to the tables instead of replacing them",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="write nothing if a record is rejected"
    )
    pipeline_parser = add_command(
        "csv-to-dashboard",
        _csv_to_dashboard,
        "Run or resume all stages on a CSV.",
        "csv",
        "target",
    )
    watch_parser = add_command(
        "watch",
        _watch,
        "Load each CSV file that arrives in a folder, once.",
        "inbox",
        "target",
    )
    watch_parser.add_argument(
        "--interval",
        help="keep looking this often, such as '5 minutes'; else stop when caught up",
    )
    for subparser in (load_parser, pipeline_parser, watch_parser):
        subparser.add_argument(
            "--missing-word",
            action="append",
            default=[],
            help="a further word for no value",
        )
        subparser.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="a further pattern, as MM/dd/yyyy",
        )

    add_command(
        "import-database",
        _import_database,
        "Copy the eight tables from a database and check them.",
        "target",
    )

    unused_parser = add_command(
        "unused",
        _unused,
        "List the folders of a store that a retention job may remove.",
        "store",
    )
    unused_parser.add_argument(
        "--earlier-versions", type=int, default=0, help="how many are to stay readable"
    )

    star_parser = add_command(
        "star", _star, "Build the star schema.", "location", "target"
    )
    star_parser.add_argument(
        "--views",
        nargs="*",
        default=list(star.STAGING_MODELS),
        metavar="MODEL",
        help="models not to store as tables",
    )

    extracts_parser = add_command(
        "extracts",
        _extracts,
        "Publish the dashboard and export over CSV extracts.",
        "csv",
        "target",
    )
    extracts_parser.add_argument(
        "--impute-from",
        metavar="LOCATION",
        help="fill and flag absent insurers and conditions",
    )
    for subparser in (
        extracts_parser,
        add_command(
            "dashboard",
            _dashboard,
            "Publish all dashboard data of a selection.",
            "location",
            "target",
        ),
        add_command(
            "export",
            _export,
            "Export a selection as CSV and print its folder.",
            "location",
            "target",
        ),
    ):
        subparser.add_argument("--start-date", type=date.fromisoformat)
        subparser.add_argument("--end-date", type=date.fromisoformat)
        for filter_name in FILTER_COLUMNS:
            subparser.add_argument(
                f"--{filter_name.replace('_', '-')}",
                nargs="*",
                default=(),
                metavar="LABEL",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    try:
        return args.handler(args)
    except (FileNotFoundError, MissingTable, ValueError) as error:
        print(f"wardlight: {error}", file=sys.stderr)
        return BAD_INPUT
