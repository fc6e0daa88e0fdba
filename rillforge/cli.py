"""CLI: ``rillforge <area> <job> ...`` and ``rillforge <area> query <name> <folder>``.

Each job's arguments and help text are derived from its function's signature and docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from rillforge.errors import JobError
from rillforge.plans.devices import catalog as device_catalog
from rillforge.plans.devices import ingest as device_ingest
from rillforge.plans.devices import queries as device_queries
from rillforge.plans.devices import segments as device_segments
from rillforge.plans.devices import serving as device_serving
from rillforge.plans.devices import training as device_training
from rillforge.plans.health import flow as health_flow
from rillforge.plans.health import jobs as health_jobs
from rillforge.plans.health import queries as health_queries
from rillforge.plans.monitoring import files as monitoring_files
from rillforge.plans.monitoring import queries as monitoring_queries
from rillforge.plans.ratings import jobs as rating_jobs
from rillforge.plans.ratings import queries as rating_queries
from rillforge.plans.traffic import conditions as traffic_conditions
from rillforge.plans.traffic import ingest as traffic_ingest
from rillforge.plans.traffic import quality as traffic_quality
from rillforge.plans.traffic import queries as traffic_queries
from rillforge.plans.traffic import serving as traffic_serving
from rillforge.plans.traffic import training as traffic_training
from rillforge.session import build_session
from rillforge.sources import storage

Job = Callable[..., DataFrame | None]

JOBS: dict[str, dict[str, Job]] = {
    "ratings": {
        "export-favourites": rating_jobs.export_favourites,
        "load": rating_jobs.load_ratings,
        "track-favourites": rating_jobs.track_favourites,
    },
    "devices": {
        "publish": device_ingest.publish,
        "consume": device_ingest.consume,
        "read-batches": device_ingest.read_aligned,
        "train": device_training.train_cumulative,
        "retrain-from-stream": device_training.retrain_from_stream,
        "train-segments": device_catalog.train_segments,
        "list-segments": device_catalog.read_catalog,
        "report-segments": device_segments.report_segments,
        "answer": device_serving.answer,
        "answer-stream": device_serving.answer_stream,
        "run-flow": device_serving.run_flow,
    },
    "traffic": {
        "publish": traffic_ingest.publish,
        "consume": traffic_ingest.consume,
        "backfill": traffic_ingest.backfill,
        "profile": traffic_quality.profile_source,
        "check": traffic_quality.check_source,
        "validate-stream": traffic_quality.validate_stream,
        "track-conditions": traffic_conditions.track_conditions,
        "train": traffic_training.train_forests,
        "answer": traffic_serving.answer,
        "watch-density": traffic_serving.watch_density,
        "run-flow": traffic_serving.run_flow,
    },
    "health": {
        "publish": health_jobs.publish,
        "land-bronze": health_jobs.land_bronze,
        "run-lakehouse": health_jobs.run_lakehouse,
        "rebuild-warehouse": health_jobs.rebuild_warehouse,
        "sql": health_jobs.answer_sql,
        "train": health_jobs.train_mortality,
        "answer": health_jobs.answer,
        "run-flow": health_flow.run_flow,
    },
    "monitoring": {
        "profile-csv": monitoring_files.profile_csv,
        "explore-csv": monitoring_files.explore_csv,
    },
}

QUERY_MODULES = {
    "ratings": rating_queries,
    "devices": device_queries,
    "traffic": traffic_queries,
    "health": health_queries,
    "monitoring": monitoring_queries,
}


def get_module_queries(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a query module, keyed by command name."""
    return {
        name.replace("_", "-"): function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI argument for each job parameter after the Spark session."""
    hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        hint = hints[parameter.name]
        flag = "--" + parameter.name.replace("_", "-")
        value_type = next(iter(typing.get_args(hint)), hint)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=value_type)
        elif value_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(flag, type=value_type, default=parameter.default)
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser.set_defaults(job=job)


def add_commands(
    subparsers: argparse._SubParsersAction, jobs: Mapping[str, Job]
) -> None:
    """Add a subcommand for each job, using its docstring as the help text."""
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=doc), job
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for every area's jobs and queries."""
    parser = argparse.ArgumentParser(prog="rillforge")
    areas = parser.add_subparsers(required=True, metavar="area")
    for area, module in QUERY_MODULES.items():
        area_parser = areas.add_parser(
            area, help=sys.modules[module.__package__].__doc__
        )
        jobs = area_parser.add_subparsers(required=True, metavar="job")
        query_parser = jobs.add_parser(
            "query", help="Run a query on the tables of a data folder."
        )
        queries = query_parser.add_subparsers(required=True, metavar="name")
        add_commands(jobs, JOBS[area])
        add_commands(queries, get_module_queries(module))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, save its result or show the first rows, and return the exit code."""
    return run_command(build_parser().parse_args(argv))


def run_command(args: argparse.Namespace) -> int:
    """Run a job from parsed command-line arguments. See :func:`main`."""
    job_kwargs = vars(args)
    job = job_kwargs.pop("job")
    output_path = job_kwargs.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rillforge").setLevel(logging.INFO)
    spark = build_session()
    try:
        if output_path:
            storage.require_path_absent(spark, output_path)
        result = job(spark, **job_kwargs)
    except JobError as error:
        print(f"rillforge: {error}", file=sys.stderr)
        return 1
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(50, truncate=60)
    return 0
