"""Command-line interface: one subcommand per job, plus ``query NAME`` for queries over a data directory.

Each command's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from caseflow.catalog import QUERIES
from caseflow.plans.daily import jobs as daily
from caseflow.plans.features import jobs as features
from caseflow.plans.ingest import catch_up, landing, year_folders
from caseflow.plans.ingest import jobs as ingest
from caseflow.plans.maps import jobs as maps
from caseflow.plans.quality import jobs as quality
from caseflow.plans.reports import jobs as reports
from caseflow.plans.training import jobs as training
from caseflow.plans.training import scoring
from caseflow.schema import DOWNLOAD_HEADINGS
from caseflow.session import start_session
from caseflow.sources.tables import Table, save
from caseflow.streaming import jobs as streams

JOBS = {
    "daily": daily.run,
    "land": landing.land,
    "land-responses": landing.land_responses,
    "ingest": ingest.ingest,
    "push": ingest.push_changes,
    "extract": ingest.extract,
    "export": ingest.export_store,
    "compare": ingest.compare_stores,
    "upsert": ingest.upsert_batch,
    "audit-upsert": ingest.audit_batch,
    "backfill": catch_up.backfill,
    "store-by-year": year_folders.write_table,
    "merge-by-year": year_folders.merge,
    "validate": quality.validate,
    "repair": quality.repair,
    "find-labels": quality.find_labels,
    "relabel": quality.relabel,
    "prepare": reports.prepare,
    "aggregate": reports.aggregate,
    "refresh-report": catch_up.refresh_category_report,
    "sql": reports.ask,
    "map": maps.extract_day,
    "map-markers": maps.export_markers,
    "map-layers": maps.backfill_layers,
    "features": features.build,
    "refresh-features": features.refresh,
    "profile": features.profile,
    "train": training.train,
    "predict": training.predict_held_out,
    "tune": training.tune,
    "classify": training.classify_bands,
    "score": scoring.score,
    "forecast-closings": training.forecast_closings,
    "stream-ingest": streams.ingest,
    "stream-versions": streams.distinct_versions,
    "stream-changes": streams.status_changes,
    "stream-report": streams.neighborhood_report,
    "stream-activity": streams.hourly_activity,
    "stream-scores": streams.scores,
    "stream-outcomes": streams.prediction_outcomes,
}

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
}

# Extracts one function argument from the parsed CLI arguments.
_ArgGetter = Callable[[argparse.Namespace], Any]


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command and print its result."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("caseflow").setLevel(logging.INFO)
    spark = start_session(f"caseflow {args.command}", dict(args.conf))
    result = args.function(
        spark, **{name: getter(args) for name, getter in args.getters.items()}
    )
    if getattr(args, "save", None):
        result = save(result, args.save)
    _print_result(result, args.show, args.schema)


def build_parser(
    jobs: Mapping[str, Callable] = JOBS,
    queries: Mapping[str, Callable] = QUERIES,
    program: str = "caseflow",
    purpose: str = "Spark jobs over a city's service requests.",
) -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and queries."""
    parser = argparse.ArgumentParser(prog=program, description=purpose)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in jobs.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a query over a folder with the standard tables."
    )
    query_subparsers = query_parser.add_subparsers(metavar="NAME", required=True)
    for name, query in queries.items():
        _add_command(query_subparsers, name, query).add_argument(
            "--save", metavar="PATH", help="write the result as Parquet"
        )
    return parser


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    doc = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=doc.splitlines()[0],
        description=doc,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    _, *parameters = inspect.signature(function).parameters.values()
    getters = {
        param.name: _add_options(parser, param.name, param.annotation, param.default)
        for param in parameters
    }
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--schema", action="store_true", help="print the result's schema"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    parser.set_defaults(function=function, getters=getters)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> _ArgGetter:
    """Add the CLI options for one parameter and return its getter. Unsupported types keep their default value."""
    flag = f"--{name.replace('_', '-')}"
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is Table:
        return _add_table_options(parser, name, flag, required=default is not None)
    if dataclasses.is_dataclass(param_type):
        fields = dataclasses.fields(param_type)
        getters = {
            field.name: _add_options(
                parser, field.name, field.type, getattr(default, field.name)
            )
            for field in fields
        }
        return lambda args: param_type(
            **{field_name: getter(args) for field_name, getter in getters.items()}
        )
    if get_origin(param_type) is Mapping:
        _add_key_value_option(parser, flag, "an entry that differs from the default")
        return lambda args: {**default, **dict(getattr(args, name))}
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type not in _TYPE_PARSERS:
        return lambda _: default
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=_TYPE_PARSERS[param_type], required=True)
    else:
        parser.add_argument(
            flag,
            type=_TYPE_PARSERS[param_type],
            default=default,
            help=f"default: {default}",
        )
    return lambda args: getattr(args, name)


def _add_table_options(
    parser: argparse.ArgumentParser, name: str, flag: str, required: bool
) -> _ArgGetter:
    parser.add_argument(
        flag, metavar="PATH", help="may be left out if the options locate the table"
    )
    parser.add_argument(
        f"{flag}-format", default="parquet", metavar="FORMAT", help="default: parquet"
    )
    _add_key_value_option(parser, f"{flag}-option", "an option of the format")
    parser.add_argument(
        f"{flag}-headings",
        action="store_true",
        help="columns are named as in the bulk download",
    )

    def get_table(args: argparse.Namespace) -> Table | None:
        path = getattr(args, name)
        options = dict(getattr(args, f"{name}_option"))
        if not (path or options):
            if required:
                parser.error(f"{flag} is required")
            return None
        headings = DOWNLOAD_HEADINGS if getattr(args, f"{name}_headings") else {}
        return Table(path, getattr(args, f"{name}_format"), options, headings)

    return get_table


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, description: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    help_text = f"{description}; repeatable"
    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _print_result(result: DataFrame | Mapping, n_rows: int, print_schema: bool) -> None:
    if isinstance(result, DataFrame):
        if print_schema:
            result.printSchema()
        if n_rows:
            sorted_df = (
                result.orderBy("sort_order")
                if "sort_order" in result.columns
                else result
            )
            sorted_df.show(n_rows, truncate=60)
    elif all(isinstance(value, DataFrame) for value in result.values()):
        for name, df in result.items():
            print(name)
            _print_result(df, n_rows, print_schema)
    else:
        print(json.dumps(result, indent=2))
