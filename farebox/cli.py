"""The command line. ``python -m farebox --help`` lists the commands."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox import jobs, schemas
from farebox.domain import (
    COMMIT_INTERVAL_SECONDS,
    MAX_OUT_OF_ORDER_SECONDS,
    NUM_LOG_PARTITIONS,
    REFRESH_INTERVAL_SECONDS,
    STALL_THRESHOLD_SECONDS,
)
from farebox.operators import dashboard, erasure, lookups, maintenance, messages, upkeep
from farebox.operators.day_totals import (
    DayTotals,
    get_day_totals_spec,
    get_month_totals_spec,
)
from farebox.operators.lag import compute_current_lag
from farebox.plans import get_all_plans
from farebox.session import build_session
from farebox.sources.catalog import (
    RIDES_TABLE,
    SESSION_CATALOG,
    Database,
    attach_catalog,
    describe_table,
)
from farebox.sources.claims import TableBusy
from farebox.sources.dataset import stream_files
from farebox.sources.live_table import LiveTable, open_rides_table
from farebox.sources.log import FolderLog, KafkaLog, MessageLog, PublishError
from farebox.sources.table import PARQUET, Table, TableError
from farebox.streaming import alerts, dedupe, totals, windows
from farebox.streaming import redrive as redriving
from farebox.streaming.cards import LiveCards
from farebox.streaming.freshness import REFRESHED_CARDS, FreshnessMonitor
from farebox.streaming.ingest import (
    MalformedMessage,
    add_message_fields,
    get_quarantine_spec,
    get_repairs_spec,
    start_ingest,
)
from farebox.streaming.paced import OPEN_MINUTES, PACED_MINUTES, PacedMinutes
from farebox.streaming.runner import CheckpointMismatch, Run, await_termination

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Failures that the user can act on without a stack trace.
_EXPECTED_ERRORS = (
    AnalysisException,
    CheckpointMismatch,
    MalformedMessage,
    PublishError,
    TableError,
)

# The job of each live result but the cards, and the tables that it keeps.
_STREAMING_AGGREGATIONS = {
    "minutes": (windows.close_minutes, windows.CLOSED_MINUTES),
    "demand": (windows.map_demand, windows.CELL_DEMAND),
    "shifts": (windows.end_shifts, windows.SHIFTS),
    "rollup": (totals.upsert_daily_rollup, totals.DAILY_ROLLUP),
    "drivers": (totals.upsert_driver_state, totals.DRIVER_STATE),
    "first-arrivals": (dedupe.store_first_arrivals, dedupe.FIRST_ARRIVALS),
    "double-bookings": (
        alerts.alert_double_bookings,
        alerts.BOOKING_ALERTS,
        alerts.RIDE_STARTS,
    ),
}


def _get_database(spark: SparkSession, args: Arguments) -> Database:
    if args.catalog_class:
        attach_catalog(
            spark,
            args.catalog,
            args.catalog_class,
            args.warehouse,
            dict(args.catalog_option),
        )
    return Database(
        spark,
        args.database,
        f"{args.warehouse}/{args.database}",
        args.catalog,
        args.format,
    )


def _open_existing_table(spark: SparkSession, args: Arguments) -> Table | LiveTable:
    return open_rides_table(_get_database(spark, args), args.table)


def _require_live_table(rides: Table | LiveTable) -> LiveTable:
    if not isinstance(rides, LiveTable):
        raise TableError(f"This needs a live table, which {rides.name} isn't.")
    return rides


def _open_for_batch_writes(
    spark: SparkSession, args: Arguments
) -> AbstractContextManager[Table]:
    """The rides as a table that takes batch writes: a live table's settled part, with all commits so far in it."""
    live = LiveTable(_get_database(spark, args), args.table)
    job = args.handler.__name__
    return (
        upkeep.maintaining(live, job)
        if live.exists()
        else nullcontext(live.database.rides(args.table))
    )


def _compact_past_days(live: LiveTable) -> None:
    """Another job on the table is no reason to stop the ingest beside which this runs."""
    try:
        upkeep.compact(live, before=datetime.now(UTC).date())
    except TableBusy as busy:
        logger.warning("The upkeep is left for next time. %s", busy)


def _open_existing_tables(database: Database, rides: str) -> list[Table | LiveTable]:
    """Whichever of the tables that the commands write are there."""
    specs = [
        RIDES_TABLE.named(rides),
        get_quarantine_spec(rides),
        get_repairs_spec(rides),
    ]
    specs += [get_day_totals_spec(rides), get_month_totals_spec(rides)]
    specs += [
        erasure.RETAINED_LOG,
        REFRESHED_CARDS,
        maintenance.EVENTS_WITHOUT_ID,
        PACED_MINUTES,
        OPEN_MINUTES,
    ]
    specs += [spec for _, *kept in _STREAMING_AGGREGATIONS.values() for spec in kept]
    tables = [database.open(spec) for spec in specs if database.has(spec)]
    if (live := LiveTable(database, rides)).exists():
        tables.append(live.create())
    if database.has((live_cards := LiveCards(database)).spec):
        tables.append(live_cards.create().figures)
    if not tables:
        raise TableError(f"There is no table under {database.folder}.")
    return tables


def _log(spark: SparkSession, args: Arguments) -> MessageLog:
    if args.kafka:
        return KafkaLog(spark, args.kafka, args.log, partitions=args.partitions)
    return FolderLog(spark, args.log, args.partitions, args.max_bytes_per_batch)


def _get_day_totals(
    rides: Table | LiveTable, database: Database, args: Arguments
) -> DayTotals | None:
    """Changed days are found by their Parquet files."""
    return (
        DayTotals.beside(rides, database, args.table)
        if database.format == PARQUET
        else None
    )


def _run(args: Arguments) -> Run:
    return Run(args.every if args.live else None, args.checkpoint)


def _read_events(
    spark: SparkSession, args: Arguments, stream: bool = False
) -> DataFrame:
    """Ride events: from Parquet files of them, or decoded from a message log."""
    if args.log:
        log = _log(spark, args)
        return messages.extract_well_formed_events(
            messages.decode(log.stream() if stream else log.read()), args.partitions
        )
    if stream:
        return stream_files(spark, args.events, schemas.RIDE_EVENT)
    return spark.read.schema(schemas.RIDE_EVENT).parquet(args.events)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Price raw trips and append them to a message log; with a checkpoint, only those that are new."""
    if args.checkpoint:
        await_termination(
            jobs.publish_trip_stream(
                stream_files(spark, args.trips, schemas.RAW_TRIP),
                _log(spark, args),
                _run(args),
            )
        )
    elif args.live:
        raise SystemExit("farebox: publish --live needs a --checkpoint.")
    else:
        jobs.publish_trips(
            spark.read.schema(schemas.RAW_TRIP).parquet(args.trips), _log(spark, args)
        )


def peek(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the oldest raw messages of a log."""
    oldest = messages.get_oldest_messages(_log(spark, args).read(), args.count)
    return oldest.withColumns(
        {name: oldest[name].cast("string") for name in ("msg_key", "msg_value")}
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream a message log into the rides table, exactly once."""
    log = _log(spark, args)
    database = _get_database(spark, args)
    with start_ingest(
        log.stream(), database, args.table, _run(args), args.strict
    ) as running:
        rides, chores = running.rides, []
        if args.upkeep:
            chores.append(
                (args.upkeep, partial(_compact_past_days, _require_live_table(rides)))
            )
        if args.dashboard:
            # No other process can tell an in-memory catalog of its maintenance.
            if (
                isinstance(rides, LiveTable)
                and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
            ):
                chores.append((args.dashboard, rides.catch_up))
            shown = database.table(REFRESHED_CARDS)
            day_totals = _get_day_totals(rides, database, args)
            chores.append(
                (
                    args.dashboard,
                    FreshnessMonitor(
                        log, running, rides, shown, totals=day_totals
                    ).refresh,
                )
            )
        running.attend(chores)
        running.wait()


def lag(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show how far the ingest is behind in each partition of its log, and whether one is stalled."""
    return compute_current_lag(
        _log(spark, args),
        _require_live_table(_open_existing_table(spark, args)).offsets(),
        args.limit,
    ).orderBy("log_partition")


def redrive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Mend quarantined messages with quoted numbers or ISO times, for the rides table."""
    database = _get_database(spark, args)
    rides = _open_existing_table(spark, args)
    if isinstance(rides, LiveTable):
        upkeep.redrive(rides)
    else:
        await_termination(redriving.redrive(database, args.table))
    return (
        redriving.get_redrive_outcomes(database, args.table).groupBy("outcome").count()
    )


def widen(spark: SparkSession, args: Arguments) -> None:
    """Add columns for new message fields to the rides table, while its ingest is stopped."""
    add_message_fields(
        _open_existing_table(spark, args), StructType.fromDDL(args.columns)
    )


def retain(spark: SparkSession, args: Arguments) -> None:
    """Copy the messages that are new in a log to the retained log, a table from which they can be erased."""
    erasure.append_to_retained_log(
        _log(spark, args).read(), _get_database(spark, args).table(erasure.RETAINED_LOG)
    )


def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase passengers from a rides table and the retained log, and list the folders that must then be removed."""
    database = _get_database(spark, args)
    rides = _open_existing_table(spark, args)
    erase_from = upkeep.erase if isinstance(rides, LiveTable) else erasure.erase_rides
    stale = erase_from(rides, args.passenger_ids).stale_folders
    if database.has(erasure.RETAINED_LOG):
        stale += erasure.erase_messages(
            database.open(erasure.RETAINED_LOG), args.passenger_ids
        ).stale_folders
    for folder in stale:
        print(folder)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL against the database's tables; without any, show the status summary."""
    database = _get_database(spark, args)
    if not args.text:
        _open_existing_table(spark, args)
        return jobs.status_summary(database, args.table)
    _open_existing_tables(database, args.table)
    return database.sql(args.text)


def describe(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the columns of the rides table."""
    return describe_table(spark, _open_existing_table(spark, args).name)


def cards(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the six dashboard cards from the rides table."""
    rides = _open_existing_table(spark, args)
    if day_totals := args.changed_days and _get_day_totals(
        rides, _get_database(spark, args), args
    ):
        day_totals.refresh()
        return day_totals.cards().orderBy("card", "label")
    return dashboard.refresh(spark, rides.name).orderBy("card", "label")


def find(spark: SparkSession, args: Arguments) -> DataFrame:
    """Look rides up by their id, by their passenger or by the time of their start."""
    rides = _open_existing_table(spark, args)
    if args.between:
        return lookups.find_by_start_time(rides, *args.between).rides
    return (
        lookups.find_by_ride_ids(rides, args.ride)
        if args.ride
        else lookups.find_by_passenger_ids(rides, args.passenger)
    ).rides


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Append ride events to a rides table in one batch."""
    with _open_for_batch_writes(spark, args) as table:
        maintenance.backfill(table, _read_events(spark, args))


def reload(spark: SparkSession, args: Arguments) -> None:
    """Replace a range of days with ride events, or with the same days of another rides table."""
    database = _get_database(spark, args)
    rides = (
        open_rides_table(database, args.source_table).read()
        if args.source_table
        else _read_events(spark, args)
    )
    with _open_for_batch_writes(spark, args) as table:
        maintenance.reload_days(table, rides, args.first, args.last)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Insert the ride events whose ids a rides table lacks."""
    _open_existing_table(spark, args)
    unmatched = _get_database(spark, args).table(maintenance.EVENTS_WITHOUT_ID)
    with _open_for_batch_writes(spark, args) as table:
        maintenance.merge_new_rides(table, _read_events(spark, args), unmatched)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the days of a rides table that have many small files."""
    rides = _open_existing_table(spark, args)
    (upkeep.compact if isinstance(rides, LiveTable) else maintenance.compact)(
        rides.create(), args.before
    )


def unused(spark: SparkSession, args: Arguments) -> None:
    """List the folders that rewrites have left behind, for a retention job to remove."""
    for table in _open_existing_tables(_get_database(spark, args), args.table):
        with table.claim("unused") if isinstance(table, LiveTable) else nullcontext():
            for folder in table.unused_folders(args.grace):
                print(folder)


def maintain(spark: SparkSession, args: Arguments) -> None:
    """Keep a result current from a stream of ride events, in a table of its own."""
    database = _get_database(spark, args)
    events = _read_events(spark, args, stream=True)
    start, *specs = _STREAMING_AGGREGATIONS.get(
        args.result, [LiveCards(database).publish]
    )
    await_termination(start(events, *map(database.table, specs), _run(args)))


def pace(spark: SparkSession, args: Arguments) -> DataFrame:
    """Close the minutes of a log at the pace of its slowest partition, and show where each partition stands."""
    database = _get_database(spark, args)
    rides = messages.decode(_log(spark, args).stream())
    minutes = PacedMinutes(
        database.table(PACED_MINUTES),
        database.table(OPEN_MINUTES),
        args.disorder,
        args.checkpoint,
    )
    minutes.advance(rides)
    while args.live:
        time.sleep(args.every)
        minutes.advance(rides)
    return minutes.partitions().orderBy("log_partition")


def plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made plan over a dataset folder."""
    return get_all_plans()[args.name](spark, args.data_dir)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _table_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--warehouse", required=True, help="the folder that holds the database")
    add("--database", default="taxi")
    add("--table", default=RIDES_TABLE.name)
    add("--catalog", default=SESSION_CATALOG)
    add("--catalog-class", help="register --catalog with this plug-in")
    add(
        "--catalog-option", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )
    add(
        "--format", default=PARQUET, help="the table format, if the catalog has its own"
    )


def _log_options(parser: argparse.ArgumentParser, **instead: str) -> None:
    """The options of a log. ``instead`` names other sources, of which exactly one must then be given."""
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--log", help="the log's folder, or its topic with --kafka")
    for name, purpose in instead.items():
        source.add_argument(f"--{name.replace('_', '-')}", help=purpose)
    parser.add_argument("--kafka", metavar="SERVERS")
    parser.add_argument(
        "--partitions",
        type=int,
        default=NUM_LOG_PARTITIONS,
        help="how many the log has",
    )
    parser.add_argument(
        "--max-bytes-per-batch",
        type=int,
        help="work through a folder's backlog in such batches",
    )


def _event_options(parser: argparse.ArgumentParser, **instead: str) -> None:
    _log_options(parser, events="Parquet files of decoded ride events", **instead)


def _stream_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--live",
        action="store_true",
        help="keep running instead of draining the backlog",
    )
    add(
        "--every",
        type=float,
        default=COMMIT_INTERVAL_SECONDS,
        metavar="SECONDS",
        help="the commit interval when live",
    )
    add(
        "--checkpoint",
        help="where the stream records its progress; by default inside its table",
    )


def _lookup_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add("--ride", nargs="+", metavar="RIDE_ID")
    add("--passenger", nargs="+", metavar="PASSENGER_ID")
    add(
        "--between",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("START", "END"),
        help="in UTC, without the end",
    )


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--rows", type=int, default=40, help="how many rows to show")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farebox", description="Taxi-ride data jobs on Spark."
    )
    parser.add_argument("--master", help="by default whatever spark-submit was given")
    parser.add_argument(
        "--conf", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable, *options: Callable[[argparse.ArgumentParser], None]
    ) -> Callable:
        """Add a command with its shared options, and return the function that adds its own."""
        added = commands.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        for add_options in options:
            add_options(added)
        return added.add_argument

    add = command(publish, _log_options, _stream_options)
    add("--trips", required=True, help="Parquet files of raw trips")

    add = command(peek, _log_options, _result_options)
    add("--count", type=int, default=5)

    add = command(ingest, _log_options, _table_options, _stream_options)
    add(
        "--strict",
        action="store_true",
        help="fail at a malformed message instead of quarantining it",
    )
    add(
        "--dashboard",
        type=float,
        nargs="?",
        const=REFRESH_INTERVAL_SECONDS,
        metavar="SECONDS",
        help="also refresh the cards",
    )
    add(
        "--upkeep",
        type=float,
        metavar="SECONDS",
        help="also settle the commits and compact past days, this often",
    )

    add = command(lag, _log_options, _table_options, _result_options)
    add(
        "--limit",
        type=float,
        default=STALL_THRESHOLD_SECONDS,
        metavar="SECONDS",
        help="after which a partition is stalled",
    )

    command(redrive, _table_options, _result_options)
    command(retain, _log_options, _table_options)

    add = command(widen, _table_options)
    add("columns", help='names and types, such as "app_version string, tip_usd double"')

    add = command(erase, _table_options)
    add("passenger_ids", nargs="+", metavar="PASSENGER_ID")

    add = command(sql, _table_options, _result_options)
    add("text", nargs="?")

    command(describe, _table_options, _result_options)
    command(backfill, _table_options, _event_options)
    command(merge, _table_options, _event_options)

    add = command(cards, _table_options, _result_options)
    add(
        "--changed-days",
        action="store_true",
        help="keep totals for each day, and read only the days that changed",
    )

    command(find, _table_options, _lookup_options, _result_options)

    add = command(compact, _table_options)
    add(
        "--before",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="leave this and later days as they are",
    )

    add = command(
        reload,
        _table_options,
        partial(_event_options, source_table="another rides table in the database"),
    )
    for bound in ("--first", "--last"):
        add(bound, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD")

    add = command(unused, _table_options)
    add(
        "--grace",
        type=int,
        default=10,
        help="spare whatever this many of the latest rewrites replaced",
    )

    add = command(maintain, _table_options, _event_options, _stream_options)
    add("result", choices=["cards", *_STREAMING_AGGREGATIONS])

    add = command(pace, _log_options, _table_options, _stream_options, _result_options)
    add(
        "--disorder",
        type=float,
        default=MAX_OUT_OF_ORDER_SECONDS,
        metavar="SECONDS",
        help="allowed within a partition",
    )

    add = command(plan, _result_options)
    add("name", choices=get_all_plans(), metavar="NAME", help="one of %(choices)s")
    add("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farebox").setLevel(logging.INFO)
    options = (
        {"spark.sql.warehouse.dir": args.warehouse}
        if getattr(args, "format", None) == PARQUET
        else {}
    )
    try:
        result = args.handler(
            build_session(args.master, {**options, **dict(args.conf)}), args
        )
    except _EXPECTED_ERRORS as error:
        raise SystemExit(
            f"farebox: {error} {error.__cause__ or ''}".rstrip()
        ) from error
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
