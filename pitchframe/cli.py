"""Command-line interface. See ``python -m pitchframe --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.plans.catalogue import discover_jobs
from pitchframe.plans.odds import answer_requests
from pitchframe.plans.refresh import STAGES, run_stages
from pitchframe.sources.tables import store_table
from pitchframe.workspace import create_scratch_dir

log = logging.getLogger(__name__)

# Converters for the job parameter types that are exposed as CLI options.
_CONVERTERS = {
    int: int,
    int | None: int,
    float: float,
    str: str,
    str | None: str,
    datetime: datetime.fromisoformat,
}


def _job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.annotation in _CONVERTERS
        and parameter.name not in ("data_dir", "output_dir")
    ]


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[arguments.job]
    options = {
        option.name: getattr(arguments, option.name) for option in _job_options(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = arguments.output
    result_df = job(spark, arguments.input, **options)
    return (
        store_table(result_df, f"{arguments.output}/result")
        if arguments.output
        else result_df
    )


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return run_stages(spark, arguments.input, arguments.output, arguments.stages)


def _run_odds(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    team_cols = {
        "home_team": F.lit(arguments.home_team),
        "away_team": F.lit(arguments.away_team),
    }
    request_df = spark.range(1).toDF("fixture_id").withColumns(team_cols)
    scratch_dir = create_scratch_dir(spark, "odds")
    odds_df = answer_requests(request_df, arguments.input, scratch_dir)
    if unknown := [
        row.name for row in spark.read.parquet(f"{scratch_dir}/unknown_names").collect()
    ]:
        suggestions_df = spark.read.parquet(f"{scratch_dir}/suggestions").orderBy(
            "suggestion"
        )
        suggestions = (
            ", ".join(row.suggestion for row in suggestions_df.take(arguments.show))
            or "none"
        )
        log.warning(
            "unknown teams: %s; names that start alike: %s",
            sorted(unknown),
            suggestions,
        )
    return odds_df.drop("fixture_id")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="folder with one NAME.parquet per table"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )

    def add_command(
        subparsers, name: str, summary: str, action: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[common_parser]
        )
        subparser.set_defaults(action=action)
        return subparser

    parser = argparse.ArgumentParser(
        prog="pitchframe", description="Football analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    refresh_parser = add_command(
        commands, "refresh", "Ingest, clean players and build features.", _run_refresh
    )
    refresh_parser.add_argument(
        "--output", required=True, help="folder to write to, or to resume in"
    )
    refresh_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)

    odds_parser = add_command(
        commands, "odds", "Give the odds of one match.", _run_odds
    )
    odds_parser.add_argument("home_team")
    odds_parser.add_argument("away_team")

    run_parser = commands.add_parser(
        "run", help="Run one job; see 'run --help' for the list."
    )
    job_commands = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_parser = add_command(
            job_commands, name, inspect.getdoc(job).splitlines()[0], _run_job
        )
        job_parser.add_argument(
            "--output", help="folder for the job's tables and its 'result'"
        )
        for option in _job_options(job):
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_CONVERTERS[option.annotation],
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the current Spark session, or in a new one, and print its first rows."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pitchframe").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("pitchframe").config(
        "spark.ui.enabled", "false"
    )
    arguments.action(builder.getOrCreate(), arguments).show(arguments.show, truncate=40)
