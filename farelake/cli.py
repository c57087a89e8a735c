"""The command line: one command per job. It exits with 1 if the job or one of its checks fails."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple, get_args

from pyspark.sql import DataFrame

from farelake import catalog, schemas
from farelake.errors import LakeError
from farelake.functions.instants import utc_now
from farelake.monitoring.runs import batch_status_board
from farelake.operators.attempts import STALE_MINUTES, stale_attempts
from farelake.operators.audit import audit_for_batch
from farelake.operators.metrics import top_zone_days
from farelake.plans import gold, ingest, ledger, maintenance, runs
from farelake.session import build_session
from farelake.sources.bronze import BronzeFolder, read_lines
from farelake.sources.lake import Lake
from farelake.sources.landing import land_bronze
from farelake.sources.quarantine import Layout
from farelake.streaming.ingest import start_ingest
from farelake.streaming.triggers import StreamOptions, run_until_terminated

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 100

# 2 is taken: it reports a command line that cannot be parsed.
EXIT_CODES = {
    runs.Outcome.PROCESSED: 0,
    runs.Outcome.FAILED: 1,
    runs.Outcome.NOTHING_PENDING: 3,
    runs.Outcome.NO_BATCHES: 4,
}


class _Ending(NamedTuple):
    """What a command shows, and the code it exits with."""

    result: DataFrame | None
    exit_code: int = 0


Command = Callable[[Arguments], _Ending | DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command that `argv` names, and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    try:
        ending = arguments.command(arguments)
    except LakeError as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    result, exit_code = ending if isinstance(ending, _Ending) else _Ending(ending)
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return exit_code


def _land(arguments: Arguments) -> DataFrame:
    """Store a Parquet table of trip events in Bronze, one JSON Lines batch per batch ID."""
    lake = _open_lake(arguments)
    events = lake.spark.read.schema(schemas.TRIP).parquet(arguments.events)
    return land_bronze(events, lake.bronze.prefix)


def _run(arguments: Arguments) -> _Ending:
    """Take the newest pending batch through to verified Gold, and record the attempt.

    Exits with 3 if no batch is pending, and with 4 if Bronze holds no batch at all.
    """
    lake = _open_lake(arguments)
    if arguments.bronze_path is not None:
        run = runs.build_named_batch_run(lake, arguments.bronze_path)
    else:
        run = (
            runs.build_backlog_run(lake)
            if arguments.all
            else runs.build_next_batch_run(lake)
        )
    outcome = run.execute_on_schedule()
    log.info("Outcome: %s", outcome)
    return _Ending(run.ingested, EXIT_CODES[outcome])


def _load(arguments: Arguments) -> None:
    """Build or rebuild a lake from all of its Bronze, oldest batch first."""
    lake = _open_lake(arguments)
    runs.load_to_gold(lake, lake.bronze.prefix, utc_now())


def _ingest(arguments: Arguments) -> DataFrame:
    """Ingest one batch, or a folder of them, into Silver, the quarantine and the audit ledger."""
    return ingest.bronze_to_silver(_open_lake(arguments), arguments.path, utc_now())


def _gold(arguments: Arguments) -> DataFrame:
    """Rebuild and publish the daily zone metrics, and show the busiest recent zones."""
    lake = _open_lake(arguments)
    if arguments.since:
        gold.upsert_gold_groups(lake, arguments.since)
    else:
        gold.silver_to_gold(lake)
    return top_zone_days(lake.published.read())


def _reconcile(arguments: Arguments) -> None:
    """Compare the published metrics with Silver. Any mismatch, or an empty Silver, fails."""
    gold.verify_published(_open_lake(arguments))


def _repair(arguments: Arguments) -> DataFrame:
    """Change the published groups that disagree with Silver, and reconcile again."""
    changes, reconciled = gold.repair_published(_open_lake(arguments))
    reconciled.require_passed()
    return changes


def _compact(arguments: Arguments) -> None:
    """Remove repeated events from Silver, and merge its small files."""
    maintenance.compact_silver(_open_lake(arguments))


def _correct(arguments: Arguments) -> None:
    """Merge one batch, or a folder of them, into Silver and Gold, the newest version winning."""
    lake = _open_lake(arguments)
    maintenance.backfill_corrections(
        lake, read_lines(lake.spark, [arguments.path]), utc_now()
    )
    gold.verify_published(lake)


def _status(arguments: Arguments) -> DataFrame:
    """Show the state of every batch, newest first."""
    lake = _open_lake(arguments)
    known = (lake.bronze.listing(), lake.attempts.read(), lake.audit.read())
    board = batch_status_board(*known, lake.bronze.prefix, utc_now())
    return board.orderBy("batch_id", ascending=False)


def _audit(arguments: Arguments) -> DataFrame:
    """Show the newest audit row of one batch."""
    return audit_for_batch(_open_lake(arguments).audit.read(), arguments.batch_id)


def _stale(arguments: Arguments) -> DataFrame:
    """Show the attempts that have been RUNNING for too long. Nothing is started or written."""
    return stale_attempts(
        _open_lake(arguments).attempts.read(), utc_now(), arguments.minutes
    )


def _expire(arguments: Arguments) -> DataFrame:
    """Close the stale attempts as FAILED, so that automatic runs take their batches again."""
    return ledger.expire_stale_attempts(
        _open_lake(arguments), utc_now(), arguments.minutes
    )


def _record(arguments: Arguments) -> DataFrame | None:
    """Enter runs made elsewhere in the attempt ledger, and show the outcomes that it refuses."""
    lake = _open_lake(arguments)
    if arguments.starts:
        starts = lake.spark.read.schema(schemas.ATTEMPT_START).parquet(arguments.starts)
        ledger.open_attempts(lake, starts)
    if arguments.outcomes:
        outcomes = lake.spark.read.schema(schemas.ATTEMPT_OUTCOME).parquet(
            arguments.outcomes
        )
        return ledger.finalize_attempts(lake, outcomes)
    return None


def _stream(arguments: Arguments) -> None:
    """Ingest batches as they land in Bronze."""
    lake = _open_lake(arguments)
    options = StreamOptions(f"{lake.root}/checkpoints/ingest", arguments.interval)
    run_until_terminated(lake.spark, lambda: start_ingest(lake, options))


def _query(arguments: Arguments) -> DataFrame:
    """Run a report on a snapshot, or rehearse a job on it in a sandbox."""
    return catalog.queries()[arguments.name](build_session(), arguments.snapshot)


def _queries(_: Arguments) -> None:
    """List what `query` can run."""
    for name, query in sorted(catalog.queries().items()):
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _open_lake(arguments: Arguments) -> Lake:
    spark = build_session()
    bronze = BronzeFolder(spark, arguments.bronze) if arguments.bronze else None
    return Lake.at(
        spark, arguments.lake, arguments.database, bronze, arguments.quarantine_layout
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Command) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        purpose = function.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        options.set_defaults(command=function)
        return options

    def job(function: Command) -> argparse.ArgumentParser:
        options = command(function)
        options.add_argument("--lake", required=True, help="the lake's root folder")
        options.add_argument(
            "--bronze", help="where batches land, if not in LAKE/bronze/trips"
        )
        options.add_argument(
            "--database", help="the catalog database for the lake's SQL tables"
        )
        options.add_argument(
            "--quarantine-layout", choices=get_args(Layout), help="for a new lake"
        )
        return options

    job(_land).add_argument("events")
    which = job(_run).add_mutually_exclusive_group()
    which.add_argument(
        "--bronze-path", help="take this batch instead, processed before or not"
    )
    which.add_argument("--all", action="store_true", help="take every pending batch")
    job(_load)
    job(_ingest).add_argument("path")
    job(_gold).add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="redo only groups with trips loaded since then",
    )
    job(_reconcile)
    job(_repair)
    job(_compact)
    job(_correct).add_argument("path")
    job(_status)
    job(_audit).add_argument("batch_id")
    for options in (job(_stale), job(_expire)):
        options.add_argument(
            "--minutes", type=int, default=STALE_MINUTES, help="the age limit"
        )
    record = job(_record)
    record.add_argument("--starts", help="a Parquet table of runs that began")
    record.add_argument("--outcomes", help="a Parquet table of how runs ended")
    job(_stream).add_argument("--interval", help="keep running, e.g. every '1 minute'")
    query = command(_query)
    query.add_argument("name", choices=sorted(catalog.queries()), metavar="name")
    query.add_argument("snapshot")
    command(_queries)
    return parser
