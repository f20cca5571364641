"""Run the warehouse's jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.times import to_utc
from gaugehouse.operators.batches import EXIT_CODES
from gaugehouse.plans import health, mirror, serving, upkeep
from gaugehouse.plans.load import LoadFailed
from gaugehouse.plans.scheduled import run_scheduled_load
from gaugehouse.policy import Policy
from gaugehouse.queries import (
    dashboard,
    feeds,
    learning,
    loading,
    maintenance,
    quality,
    records,
    streams,
    weather,
)
from gaugehouse.session import build_session
from gaugehouse.sources.database import Database
from gaugehouse.sources.store import Folder, Store

DATABASE_URL_ENV_VAR = "GAUGEHOUSE_DATABASE_URL"


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs of ``gaugehouse.queries`` by name."""
    modules = (
        feeds,
        records,
        loading,
        maintenance,
        dashboard,
        quality,
        weather,
        learning,
        streams,
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _init(args: argparse.Namespace) -> None:
    """Set up a warehouse's missing tables and reseed its parameter catalog."""
    store = Store(build_session(), args.warehouse)
    if args.adopt:
        store = upkeep.adopt(store, Folder(store.spark, args.adopt))
    upkeep.initialize(store)


def _load(args: argparse.Namespace) -> int:
    """Load new batches. Exits with 1 if there is none or one is aborted, 2 if one is refused."""
    policy = Policy(
        args.zone, seal_summaries=args.seal, monotonic_snapshot=args.monotonic
    )
    outcome = run_scheduled_load(
        build_session(),
        args.landing,
        args.warehouse,
        args.feeds,
        args.as_of,
        args.dry_run,
        policy,
    )
    if args.dry_run:
        outcome.preview.orderBy("batch_id", "preview_row").show(truncate=False)
    return outcome.exit_code


def _health(args: argparse.Namespace) -> None:
    """Show a warehouse's freshness and the size of each table."""
    store = Store(build_session(), args.warehouse)
    health.health(store).show(truncate=False)
    health.capacity(store).show(truncate=False)


def _publish(args: argparse.Namespace) -> None:
    """Publish a warehouse to the JDBC address in the variable GAUGEHOUSE_DATABASE_URL."""
    database = Database(os.environ.get(DATABASE_URL_ENV_VAR, ""))
    store = Store(build_session(), args.warehouse)
    if args.refill:
        serving.publish_star(store, database).show(truncate=False)
    else:
        mirror.publish_changes(store, database, datetime.now(UTC)).show(truncate=False)


def _unused(args: argparse.Namespace) -> None:
    """List the folders that only a warehouse's older versions need."""
    for folder in Store(build_session(), args.warehouse).unused_folders(
        args.keep_versions
    ):
        print(folder)


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in get_builtin_jobs().items():
        print(f"{name:28} {job.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of tables and show or save its result."""
    job = get_builtin_jobs()[args.job]
    options = {
        name: vars(args)[name] for name in ("as_of", "output") if vars(args)[name]
    }
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no {' and no '.join(sorted(unknown))}")
    result = job(build_session(), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _moment(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugehouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, *positionals: str) -> Callable:
        added = commands.add_parser(action.__name__[1:], help=action.__doc__)
        added.set_defaults(action=action)
        for name in positionals:
            added.add_argument(name)
        return added.add_argument

    option = command(_init, "warehouse")
    option(
        "--adopt",
        metavar="FOLDER",
        help="start from the <table>.parquet files in this folder",
    )
    option = command(_load, "landing", "warehouse")
    option(
        "--feeds",
        default="",
        help="comma-separated feeds; by default the seven standard ones",
    )
    option(
        "--as-of", type=_moment, help="the run's clock, with its zone; by default now"
    )
    option("--dry-run", action="store_true", help="clean and count, but touch no table")
    option("--zone", default=Policy.zone, help="zone of the stations' clocks")
    option(
        "--seal",
        action="store_true",
        help="keep summaries whose readings began to expire",
    )
    option(
        "--monotonic", action="store_true", help="never move the snapshot back in time"
    )
    command(_health, "warehouse")
    option = command(_publish, "warehouse")
    option(
        "--refill",
        action="store_true",
        help="send all rows to plain tables, for any database",
    )
    option = command(_unused, "warehouse")
    option(
        "--keep-versions",
        type=int,
        default=upkeep.RETAINED_VERSIONS,
        help="how many versions stay readable",
    )
    command(_jobs)
    option = command(_run)
    option("job", choices=get_builtin_jobs(), metavar="job")
    option("data")
    option("--as-of", type=_moment, help="the job's clock, with its zone")
    option(
        "--output",
        metavar="FOLDER",
        help="where the job keeps its own tables and checkpoint",
    )
    option(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugehouse").setLevel(logging.INFO)
    try:
        return args.action(args) or 0
    except LoadFailed as failure:
        logging.exception(failure)
        return EXIT_CODES["load"]
