"""The command line: one subcommand per job, for a scheduler or an operator to call."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumeline.functions.clock import time_literal
from plumeline.functions.values import EMISSION_TYPE
from plumeline.operators.polls import assemble_batch
from plumeline.operators.rows import conform_to_schema, days_between, filter_by_days
from plumeline.plans import (
    daily_report,
    exports,
    maintenance,
    reloading,
    spelling_repair,
)
from plumeline.plans.alarm_register import refresh_alarm_register
from plumeline.plans.ingest import IngestOptions, run_ingest
from plumeline.plans.run_log import utc_now
from plumeline.queries.catalog import named_queries
from plumeline.schemas import READINGS, TAG_MASTER, WASTE
from plumeline.session import build_session
from plumeline.sources.csv_files import LOSSLESS_CSV
from plumeline.sources.database import Database
from plumeline.sources.inputs import InputFolder
from plumeline.sources.store import Store
from plumeline.sources.table import PARQUET
from plumeline.streaming.alarm_events import start_alarm_events
from plumeline.streaming.daily_report import start_daily_report
from plumeline.streaming.feed_volume import start_feed_volume
from plumeline.streaming.ingest import start_ingest
from plumeline.streaming.latest_values import start_latest_values
from plumeline.streaming.live_alarms import start_live_alarms
from plumeline.streaming.plant_windows import start_plant_windows
from plumeline.streaming.silence_alerts import start_silence_alerts

EXPORT_FORMATS = {"parquet": PARQUET, "csv": LOSSLESS_CSV}

READING_STREAMS = {
    "daily-report": start_daily_report,
    "latest-values": start_latest_values,
    "alarm-events": start_alarm_events,
    "silence-alerts": start_silence_alerts,
    "plant-windows": start_plant_windows,
    "feed-volume": start_feed_volume,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a store with existing readings, waste, tag master and list of plants."""
    source = InputFolder(spark, args.data)
    names = ("readings", "waste", "tag_master", "plants")
    history = [source.read(name) if source.has(name) else None for name in names]
    maintenance.load_history(_store(spark, args), *history)


def load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a store from tables or parenthesized queries of the database, matching columns by position."""
    database = Database.from_settings(spark)

    def fetched(
        table: str | None, schema: StructType, slice_column: str
    ) -> DataFrame | None:
        return (
            conform_to_schema(database.read(table, slice_column, args.slices), schema)
            if table
            else None
        )

    maintenance.load_history(
        _store(spark, args),
        fetched(args.readings, READINGS, args.time_column),
        fetched(args.waste, WASTE, args.month_column),
        fetched(args.master, TAG_MASTER, args.tag_column),
    )


def load_config(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read hand-kept CSV files of tag settings, and merge the valid lines into the master."""
    store = _store(spark, args)
    maintenance.load_configuration(store, args.files)
    edits = store.configuration.read().select(
        time_literal(utc_now()).alias("run_ts"), *TAG_MASTER.names
    )
    maintenance.upsert_master(store, edits)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the landed runs that the store hasn't seen."""
    options = IngestOptions(args.store_once, args.single_table, args.record_revisions)
    run_ingest(InputFolder(spark, args.landing), _store(spark, args), options)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the health and alarm reports of yesterday, of given days, or of the days that changed."""
    store = _store(spark, args)
    if args.new_batches:
        daily_report.report_new_batches(store)
    else:
        daily_report.run_daily_report(store, args.run_time, _days(args))


def refresh_late(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair both reports for days whose readings came after their morning run."""
    store = _store(spark, args)
    readings = store.readings.read_existing(_days(args))
    master = store.tag_master.read_existing()
    for state in ("status", "alarm"):
        daily_report.refresh_late_days(
            readings, master, store, state, _days(args)
        ).groupBy("change").count().show()


def sync_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace days, or all, of both reports in the database that the spark.plumeline.jdbc.* settings name."""
    store = _store(spark, args)
    database = Database.from_settings(spark)
    requested = database.between("day", *(args.days or (date.min, date.max)))
    for name, table in {
        "tag_health": store.tag_health,
        "tag_alarm": store.tag_alarm,
    }.items():
        database.append(table.read_existing(_days(args)), name, clearing=requested)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a continuous job on the landing folder."""
    landing = InputFolder(spark, args.landing)
    store = _store(spark, args)
    if args.job == "ingest":
        running = start_ingest(landing, store, args.drain)
    elif args.job == "live-alarms":
        running = start_live_alarms(
            _landed_readings(landing), landing.stream("tag_config"), store, args.drain
        )
    else:
        running = READING_STREAMS[args.job](
            _landed_readings(landing), store, args.drain
        )
    running.awaitTermination()


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export stored readings and waste to one folder per run day."""
    store = _store(spark, args)
    exports.export_days(
        store, store.readings.read_existing(), store.waste.read(), _days(args)
    )


def delete_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete one day's readings of one type ahead of a reload."""
    maintenance.delete_day(_store(spark, args), args.day, args.type)


def reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge landed readings into the store by sensor and time, even from runs that were applied before."""
    readings = assemble_batch(InputFolder(spark, args.landing).read("landed")).readings
    maintenance.upsert_readings(
        _store(spark, args),
        filter_by_days(readings, _days(args)) if args.days else readings,
    )


def reload_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one day's readings of one type by the landed ones, and rebuild that day's reports."""
    reloading.reload_day(
        args.day, InputFolder(spark, args.landing), _store(spark, args), args.type
    )


def refresh_register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored register of exceedances up to date with the ingested readings."""
    refresh_alarm_register(_store(spark, args), args.everything).groupBy(
        "change"
    ).count().show()


def repair_spellings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give plants, types, tags and statuses one spelling across the stored tables."""
    spelling_repair.repair_spellings(_store(spark, args)).groupBy(
        "table_name", "column_name"
    ).sum("row_count").show()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop resent copies from the stored readings and merge small files."""
    summary = maintenance.compact_readings(_store(spark, args), _days(args))
    summary.groupBy().sum("rows_before", "rows_after").show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables, or on what a store holds."""
    function = named_queries()[args.name]
    if args.store and "store" not in inspect.signature(function).parameters:
        raise SystemExit(f"{args.name} has nothing to keep in a store")
    result = (
        function(spark, args.data, store=Store(spark, args.store))
        if args.store
        else function(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plumeline", description="Environmental telemetry jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, **settings) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(
            name, help=purpose, description=purpose, **settings
        )
        options.set_defaults(command=command)
        return options

    def add_job(command, from_landing: bool = False) -> argparse.ArgumentParser:
        options = add(command)
        options.add_argument(
            "--store", required=True, help="folder of the stored tables"
        )
        options.add_argument(
            "--outbox",
            help="folder for exports and CSV copies (default: inside the store)",
        )
        options.add_argument(
            "--export-format", choices=EXPORT_FORMATS, default="parquet"
        )
        if from_landing:
            options.add_argument(
                "--landing", required=True, help="folder in which polls land"
            )
        return options

    def add_days(options) -> None:
        options.add_argument(
            "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
        )

    add_job(load).add_argument("--data", required=True, help="folder of input tables")
    add_job(load_config).add_argument(
        "--files", required=True, help="folder of CSV files"
    )

    options = add_job(load_database)
    for table in ("readings", "waste", "master"):
        options.add_argument(f"--{table}", metavar="TABLE")
    options.add_argument(
        "--time-column",
        default="ts",
        help="column of the readings by which their read is sliced",
    )
    options.add_argument(
        "--month-column", default="month_end", help="the same for the waste"
    )
    options.add_argument(
        "--tag-column",
        default="tag",
        help="the same for the master; empty for one connection",
    )
    options.add_argument("--slices", type=int, default=8, help="parallel connections")

    options = add_job(ingest, from_landing=True)
    options.add_argument(
        "--store-once",
        action="store_true",
        help="keep only the first row per sensor and time",
    )
    waste_mode = options.add_mutually_exclusive_group()
    waste_mode.add_argument(
        "--single-table",
        action="store_true",
        help="keep waste figures among the readings",
    )
    waste_mode.add_argument(
        "--record-revisions",
        action="store_true",
        help="store what each waste poll changed",
    )

    which_days = add_job(report).add_mutually_exclusive_group()
    which_days.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="report the day before (default: now)",
    )
    which_days.add_argument(
        "--new-batches", action="store_true", help="report the days that changed"
    )
    add_days(which_days)

    options = add_job(stream, from_landing=True)
    options.add_argument("job", choices=["ingest", "live-alarms", *READING_STREAMS])
    options.add_argument(
        "--drain", action="store_true", help="process what has landed, then stop"
    )

    for command in (refresh_late, sync_reports, export, compact):
        add_days(add_job(command))
    add_days(add_job(reload, from_landing=True))

    for options in (add_job(delete_day), add_job(reload_day, from_landing=True)):
        options.add_argument("day", type=date.fromisoformat)
        options.add_argument("--type", default=EMISSION_TYPE)

    add_job(refresh_register).add_argument(
        "--everything", action="store_true", help="not only sensors with new rows"
    )
    add_job(repair_spellings)

    queries = named_queries()
    listing = "\n".join(
        f"  {name}\n      {inspect.getdoc(function)}"
        for name, function in queries.items()
    )
    options = add(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    options.add_argument("name", choices=queries, metavar="NAME")
    options.add_argument(
        "--data", required=True, help="folder of input tables, or of a store"
    )
    options.add_argument(
        "--store", help="where to keep the tables that the query stores"
    )
    options.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show some rows)",
    )
    return parser


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, args.outbox, EXPORT_FORMATS[args.export_format])


def _landed_readings(landing: InputFolder) -> DataFrame:
    return assemble_batch(landing.stream("landed")).readings


def _days(args: argparse.Namespace) -> list[date] | None:
    return days_between(*args.days) if args.days else None
