"""Classify, map, audit and explore a catalogue of mobile apps."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from motivemap.errors import ConfigurationError, MotivemapError
from motivemap.operators import facets
from motivemap.plans import dashboard
from motivemap.plans.build import BuildSettings, CatalogBuild
from motivemap.plans.dataset import HAS_POSITION, read_published_apps
from motivemap.session import start_session
from motivemap.sources.csv_export import CSV_DIALECT
from motivemap.sources.imports import to_listings, import_sqlite, require_unique_seq
from motivemap.sources.model_server import EmbeddingClient, JudgeClient
from motivemap.sources.sinks import replace_table_if_valid
from motivemap.sources.storage import exists
from motivemap.sources.tables import Inputs, table_path


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("motivemap").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or start_session(), options)
    except MotivemapError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn listings from another store into a new input table apps."""
    target = table_path(options.data_dir, "apps")
    if exists(spark, target):
        raise ConfigurationError(
            f"{target} exists already, and inputs are never overwritten."
        )
    if options.format == "sqlite":
        import_sqlite(spark, options.source, target, options.table)
    else:
        read_options = (
            {**CSV_DIALECT, "multiLine": True} if options.format == "csv" else {}
        )
        raw_df = spark.read.load(options.source, options.format, **read_options)
        replace_table_if_valid(
            to_listings(raw_df, options.order), target, require_unique_seq
        )


def _run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify, map and audit the catalogue, and publish its tables and CSV exports."""
    settings = BuildSettings(
        **{field.name: getattr(options, field.name) for field in fields(BuildSettings)}
    )
    embedder = options.embedder and EmbeddingClient(*options.embedder)
    judge = options.judge and JudgeClient(*options.judge)
    dirs = options.data_dir, options.output_dir
    report = CatalogBuild(
        spark, *dirs, settings, embedder, judge, options.retry_failed
    ).run()
    print(json.dumps(asdict(report)))


def _run_stats(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the statistics of a finished build as JSON."""
    print(
        dashboard.build_json_payload(
            dashboard.compute_statistics(read_published_apps(spark, options.output_dir))
        ).first()[0]
    )


def _run_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the mapped apps of a finished build to a new folder of JSON lines."""
    dashboard.build_map_feed(_load_filtered_apps(spark, options)).write.json(
        options.target, ignoreNullFields=False
    )


def _run_search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the detail card of the first mapped app whose title contains a text."""
    card = dashboard.build_detail_cards(
        facets.find_first_match(_load_filtered_apps(spark, options), options.text)
    ).first()
    print(json.dumps(card and card.asDict()))


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job or report, such as popularity.top_five_per_driver."""
    input_args = options.vector_width, options.builtin_rules, options.build_dir
    result = _find_job(options.job)(
        spark, Inputs(options.data_dir, dict(options.table), *input_args)
    )
    if options.target is None:
        result.show(truncate=False)
    else:
        result.write.parquet(options.target)


def _load_filtered_apps(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    mapped_apps = read_published_apps(spark, options.output_dir).filter(HAS_POSITION)
    return facets.filter_by_facets(
        mapped_apps, options.class_facet, options.driver_facet
    )


def _find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    for module in (
        f"motivemap.plans.{module_name}",
        f"motivemap.streaming.{module_name}",
    ):
        if find_spec(module) and hasattr(import_module(module), function_name):
            return getattr(import_module(module), function_name)
    raise ConfigurationError(f"There is no job called {name}. The README lists them.")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="motivemap", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    import_parser = add_command("import", _run_import)
    import_parser.add_argument("source", nargs="+")
    import_parser.add_argument("data_dir")
    import_parser.add_argument(
        "--format", default="sqlite", help="sqlite or a Spark format"
    )
    import_parser.add_argument(
        "--table", default="APPS", help="the table of a SQLite file"
    )
    import_parser.add_argument(
        "--order", default="seq", help="the row number column of other formats"
    )

    build_parser = add_command("build", _run_build, "data_dir", "output_dir")
    for field in fields(BuildSettings):
        kwargs = (
            {"action": "store_true"} if field.type is bool else {"type": field.type}
        )
        flag = f"--{field.name.replace('_', '-')}"
        build_parser.add_argument(
            flag, default=field.default, help="default: %(default)s", **kwargs
        )
    for service in ("--embedder", "--judge"):
        build_parser.add_argument(
            service, nargs=2, metavar=("URL", "MODEL"), help="call this model"
        )
    build_parser.add_argument(
        "--retry-failed", action="store_true", help="send failed calls again"
    )

    add_command("stats", _run_stats, "output_dir")
    for explorer_parser in (
        add_command("feed", _run_feed, "output_dir", "target"),
        add_command("search", _run_search, "output_dir", "text"),
    ):
        explorer_parser.add_argument("--class-facet", default=facets.ALL)
        explorer_parser.add_argument("--driver-facet", default=facets.ALL)

    run_parser = add_command("run", _run_job, "job", "data_dir")
    run_parser.add_argument("--target", help="a new Parquet folder")
    run_parser.add_argument(
        "--build-dir", help="use the catalogue and map that this build published"
    )
    run_parser.add_argument("--vector-width", type=int, default=Inputs.vector_width)
    run_parser.add_argument("--builtin-rules", action="store_true")
    run_parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="an input",
    )
    return parser
