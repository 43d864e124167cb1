"""CLI for listing queries, running a query, and generating a customer's recommendations from a completed run."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from cartrank.catalog import all_queries, get_query_summary
from cartrank.plans.artifacts import OutputValidationError
from cartrank.plans.serving import DEFAULT_LIST_LENGTH, RecommendationService
from cartrank.session import build_session
from cartrank.settings import MAX_CANDIDATES, DEFAULTS, Settings
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.tables import SourceSchemaError


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartrank", description="Top-k product recommendations on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list all queries and jobs")

    run = commands.add_parser("run", help="run one query or job")
    run.add_argument(
        "query",
        choices=all_queries(),
        metavar="QUERY",
        help="a name from 'cartrank list'",
    )
    run.add_argument(
        "--data",
        required=True,
        help="folder with the raw tables, or a run folder with purchases",
    )
    run.add_argument(
        "--output", help="run folder for tables, artifacts, models and results"
    )
    run.add_argument("--config", type=Path, help="TOML file that overrides settings")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as forest.trees=100",
    )
    run.add_argument("--seed", type=int, help="overrides the configured seed")
    run.add_argument(
        "--no-tuning",
        dest="tuning",
        action="store_false",
        help="retrain with the default forest",
    )
    run.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="how many result rows to print",
    )

    recommend = commands.add_parser(
        "recommend", help="recommend for one customer with a run's saved forest"
    )
    recommend.add_argument("customer_id")
    recommend.add_argument(
        "--output",
        required=True,
        help="run folder that holds the purchases and the forest",
    )
    recommend.add_argument("--top-k", type=int, default=DEFAULT_LIST_LENGTH)
    return parser


def _load_settings(arguments: argparse.Namespace) -> Settings:
    settings = (
        Settings.from_toml(arguments.config.read_text())
        if arguments.config
        else DEFAULTS
    )
    settings = settings.overridden("\n".join(arguments.set))
    return (
        settings if arguments.seed is None else replace(settings, seed=arguments.seed)
    )


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the arguments, rejecting invalid settings before a Spark session starts."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "run":
        try:
            arguments.settings = _load_settings(arguments)
        except (OSError, ValueError) as error:
            parser.error(f"cannot use these settings: {error}")
    return arguments


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    query = all_queries()[arguments.query]
    run = RunFolder.at(spark, arguments.output)
    all_options = {
        "output_dir": run.root,
        "settings": arguments.settings,
        "tuning": arguments.tuning,
    }
    options = {
        name: value
        for name, value in all_options.items()
        if name in inspect.signature(query).parameters
    }
    result_df = query(spark, arguments.data, **options)
    if arguments.output and "output_dir" not in options:
        result_df = run.write_table(arguments.query, result_df)
    result_df.show(arguments.show, truncate=60)
    return int(run.has_failed(arguments.query))


def _run_recommend(spark: SparkSession, arguments: argparse.Namespace) -> int:
    service = RecommendationService.load(RunFolder.at(spark, arguments.output))
    for title, table in (
        service.report(arguments.customer_id, arguments.top_k)._asdict().items()
    ):
        print(title.replace("_", " ").capitalize())
        table.show(MAX_CANDIDATES, truncate=60)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if input is missing or invalid, or if a job check failed."""
    arguments = _parse_args(argv)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{get_query_summary(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartrank").setLevel(logging.INFO)
    try:
        return {"run": _run, "recommend": _run_recommend}[arguments.command](
            build_session(), arguments
        )
    except (FileNotFoundError, SourceSchemaError, OutputValidationError) as error:
        print(f"cartrank: {error}", file=sys.stderr)
        return 1
