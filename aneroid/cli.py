"""Command-line interface: ``python -m aneroid <command>`` or ``spark-submit aneroid/__main__.py``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from aneroid.jobs import (
    compaction,
    exports,
    ingest,
    learning,
    repair,
    spool,
    summaries,
    uploads,
)
from aneroid.jobs.sql import run_sql
from aneroid.models.store import ModelStore
from aneroid.operators.downsample import downsample
from aneroid.operators.ingest import is_late
from aneroid.operators.rollups import GRAINS, rollup, time_range
from aneroid.plans.index import QUERIES
from aneroid.sensors import SIGNED_SENSORS, STANDARD_SENSORS, RetryPolicy
from aneroid.session import build_session
from aneroid.sources import catalog
from aneroid.sources.exports import STATION_PATH_PATTERN
from aneroid.sources.feed import Feed
from aneroid.sources.inputs import scan, scan_export
from aneroid.sources.readings import LOOKUP_COLUMNS
from aneroid.sources.warehouse import Warehouse
from aneroid.streaming.alerts import DeviationAlerts, FailureAlerts
from aneroid.streaming.collector import Collector
from aneroid.streaming.ingest import Ingest, IngestToHourly
from aneroid.streaming.quality import LoggedIngest
from aneroid.streaming.revisions import CycleRevisions
from aneroid.streaming.rollups import FleetRollup, HourlyRollup, LocalDailyRollup
from aneroid.streaming.stations import CurrentConditions, SlotReadings, StationSessions
from aneroid.streaming.uploads import UploadAcks


def _cleaning_options(args: Namespace) -> dict:
    policy = RetryPolicy(
        **{field.name: getattr(args, field.name) for field in fields(RetryPolicy)}
    )
    return {
        "sensors": SIGNED_SENSORS if args.signed else STANDARD_SENSORS,
        "policy": policy,
    }


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Clean raw sensor read attempts and append the resulting readings."""
    job = summaries.attempts_to_daily if args.summarise else ingest.ingest_attempts
    attempts_df = scan(spark, args.attempts, "attempts", args.format)
    job(Warehouse(spark, args.warehouse), attempts_df, **_cleaning_options(args))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Reprocess cycles with late-arriving attempts."""
    attempts_df = scan(spark, args.attempts, "attempts", args.format)
    late_df = time_range(
        attempts_df.filter(is_late()), args.received_after, time="received_at"
    )
    repair.reprocess_late_dates(
        Warehouse(spark, args.warehouse),
        attempts_df,
        late_df,
        **_cleaning_options(args),
    )


def _import_history(spark: SparkSession, args: Namespace) -> None:
    """Import historical readings that already have IDs."""
    if args.csv_of_station is None:
        history_df = scan(spark, args.readings, "readings")
    else:
        history_df = scan_export(spark, args.readings, args.csv_of_station)
    ingest.import_history(Warehouse(spark, args.warehouse), history_df)


def _import_exports(spark: SparkSession, args: Namespace) -> None:
    """Append readings from a directory of station database exports."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        f"{exports.import_exports(warehouse, args.folder, args.station_in_path)} new readings"
    )


def _append_uploads(spark: SparkSession, args: Namespace) -> None:
    """Append posted uploads to the readings table."""
    uploads_df = scan(spark, args.uploads, "uploads")
    uploads.append_uploads(Warehouse(spark, args.warehouse), uploads_df, args.load_time)


def _list_resends(spark: SparkSession, args: Namespace) -> None:
    """List the cycles that were neither acknowledged nor stored."""
    warehouse = Warehouse(spark, args.warehouse)
    uploads_df = scan(spark, args.uploads, "uploads")
    responses_df = scan(spark, args.responses, "responses")
    uploads.refresh_resend_list(
        warehouse, uploads_df, responses_df, warehouse.readings.read()
    )


def _merge_spool(spark: SparkSession, args: Namespace) -> None:
    """Store attempts and merge spooled lines into them."""
    warehouse = Warehouse(spark, args.warehouse)
    spool.store_attempts(warehouse, scan(spark, args.attempts, "attempts"))
    spool.merge_spool(warehouse, scan(spark, args.spool_lines, "spool_lines"))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Store and clean attempts, then backfill every table from spooled lines."""
    input_dfs = [
        scan(spark, getattr(args, table), table)
        for table in ("attempts", "spool_lines")
    ]
    _write_or_show(
        spool.backfill(
            Warehouse(spark, args.warehouse), *input_dfs, **_cleaning_options(args)
        ),
        args,
    )


def _scan_spool(spark: SparkSession, args: Namespace) -> None:
    """Parse a directory of JSON Lines files, quarantining invalid lines."""
    _write_or_show(
        spool.scan_spool(Warehouse(spark, args.warehouse), args.folder), args
    )


def _merge_hourly(spark: SparkSession, args: Namespace) -> None:
    """Merge a named batch of readings into the hourly summary."""
    readings_df = scan(spark, args.readings, "readings")
    summaries.merge_hourly(
        Warehouse(spark, args.warehouse), readings_df, args.load_name
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact and deduplicate the readings table."""
    compaction.compact_readings(Warehouse(spark, args.warehouse), args.dates)


def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Aggregate stored readings by calendar period."""
    readings_df = Warehouse(spark, args.warehouse).readings_between(
        args.start, args.end
    )
    _write_or_show(rollup(readings_df, args.grain, args.by, args.zone), args)


def _downsample(spark: SparkSession, args: Namespace) -> None:
    """Downsample stored readings for charting."""
    readings_df = Warehouse(spark, args.warehouse).readings_between(
        args.start, args.end
    )
    _write_or_show(
        downsample(readings_df, args.quantiles, by=args.by, clamp=args.clamp), args
    )


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Look up stored readings by station, reading or upload ID."""
    readings_table = Warehouse(spark, args.warehouse).readings
    matched_df = readings_table.lookup(args.column, args.values, args.start, args.end)
    _write_or_show(matched_df.orderBy("station_id", "created_at", "id"), args)


def _create_views(spark: SparkSession, args: Namespace) -> None:
    """Create persistent SQL objects over live warehouse data in a catalog namespace."""
    catalog.create_views(
        Warehouse(spark, args.warehouse).readings, args.namespace, args.zone
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over weather, weather_daily, weather_hourly and weather_quantiles()."""
    catalog.create_temp_views(
        Warehouse(spark, args.warehouse).readings.read_dated(), args.zone
    )
    _write_or_show(spark.sql(args.statement), args)


def _insert(spark: SparkSession, args: Namespace) -> None:
    """Set up a namespace, run INSERT INTO weather in it and assign IDs to the new rows."""
    _create_views(spark, args)
    run_sql(spark.newSession(), args.namespace, args.statement)


def _commit_inserts(spark: SparkSession, args: Namespace) -> None:
    """Assign IDs to rows inserted by other SQL clients and write them to their date partitions."""
    Warehouse(spark, args.warehouse).readings.file_inserts()


def _apply_model(spark: SparkSession, args: Namespace) -> None:
    """Apply a model from the model store, training it first if it is missing."""
    input_dfs = [scan(spark, getattr(args, table), table) for table in args.tables]
    cutoff_args = [args.cutoff] if "cutoff" in args else []
    _write_or_show(
        args.job(ModelStore(spark, args.store), *input_dfs, *cutoff_args), args
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    _write_or_show(QUERIES[args.name].run(spark, args.data_dir), args)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over directories of incoming files."""
    job = args.job(spark, args.output, every=args.every, **args.options(spark, args))
    job.catch_up(
        *[
            Feed(source_dir, args.files_per_batch, args.format)
            for source_dir in args.feeds
        ]
    )
    if getattr(args, "finish", False):
        job.finish()
    job.result().show(truncate=False)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _add_cleaning_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--signed", action="store_true", help="decode temperatures below zero"
    )
    for field in fields(RetryPolicy):
        option = f"--{field.name.replace('_', '-')}"
        help_text = f"of the retry policy; {field.default} by default"
        parser.add_argument(
            option, type=field.type, default=field.default, help=help_text
        )


def _add_stream_jobs(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, job: type, *sources: str, options: Callable = lambda *_: {}
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        for table in sources:
            command.add_argument(
                "feeds", action="append", metavar=table, help="a folder to follow"
            )
        command.add_argument(
            "output", help="the folder for the job's tables and progress"
        )
        command.add_argument(
            "--every", help='such as "10 minutes"; without it, catch up and end'
        )
        command.add_argument("--files-per-batch", type=int)
        command.add_argument("--format", choices=["parquet", "json"], default="parquet")
        command.set_defaults(job=job, options=options)
        return command

    def collector_options(spark: SparkSession, args: Namespace) -> dict:
        return {
            "warehouse": Warehouse(spark, args.warehouse),
            **_cleaning_options(args),
        }

    def daily_options(spark: SparkSession, args: Namespace) -> dict:
        return {"stations": scan(spark, args.stations, "stations")}

    def fleet_options(_: SparkSession, args: Namespace) -> dict:
        return {"grain": args.grain, "watermark": args.watermark}

    def revision_options(_: SparkSession, args: Namespace) -> dict:
        return {
            "watermark": args.watermark,
            "disorder": args.disorder,
            **_cleaning_options(args),
        }

    ingest_jobs = {
        "ingest": Ingest,
        "ingest-to-hourly": IngestToHourly,
        "quality-log": LoggedIngest,
    }
    for name, job in ingest_jobs.items():
        _add_cleaning_options(
            add_job(
                name, job, "attempts", options=lambda _, args: _cleaning_options(args)
            )
        )
    command = add_job("revisions", CycleRevisions, "attempts", options=revision_options)
    command.add_argument(
        "--watermark", type=_parse_minutes, default="20", help="minutes of quiet"
    )
    command.add_argument(
        "--disorder", type=_parse_minutes, default="0", help="of files, in minutes"
    )
    command.add_argument(
        "--finish", action="store_true", help="close all open cycles at the end"
    )
    _add_cleaning_options(command)
    command = add_job(
        "collector", Collector, "uploads", "attempts", options=collector_options
    )
    command.add_argument("--warehouse", required=True, help="where the readings go")
    _add_cleaning_options(command)
    command = add_job("daily", LocalDailyRollup, "readings", options=daily_options)
    command.add_argument("--stations", required=True, help="the station register")
    command = add_job("fleet", FleetRollup, "readings", options=fleet_options)
    command.add_argument("--grain", choices=["hour", "day"], default="hour")
    command.add_argument("--watermark", help="drop readings that are later than this")
    add_job("hourly", HourlyRollup, "readings")
    add_job("slots", SlotReadings, "readings")
    add_job("conditions", CurrentConditions, "readings")
    add_job("sessions", StationSessions, "readings")
    add_job("deviation-alerts", DeviationAlerts, "readings")
    add_job("failure-alerts", FailureAlerts, "attempts")
    add_job("upload-acks", UploadAcks, "uploads", "responses")


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new Parquet folder; without it, show the first rows"
    )


def _add_model_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="model")

    def add_model(
        name: str, job: Callable, *tables: str, requires_cutoff: bool = False
    ) -> None:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        for arg_name in (*tables, "store"):
            command.add_argument(arg_name)
        if requires_cutoff:
            command.add_argument("--cutoff", type=datetime.fromisoformat, required=True)
        _add_output_option(command)
        command.set_defaults(job=job, tables=tables)

    add_model("impute", learning.impute, "readings", requires_cutoff=True)
    add_model(
        "forecast",
        learning.predict_temperature,
        "readings",
        "stations",
        requires_cutoff=True,
    )
    add_model(
        "failure-risk", learning.predict_failures, "attempts", requires_cutoff=True
    )
    add_model("clusters", learning.cluster_stations, "readings", "stations")
    add_model("anomalies", learning.score_anomalies, "readings")
    add_model("fusion", learning.fuse, "readings")


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="aneroid", description="Weather station readings on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_names: str, has_output: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            command.add_argument(arg_name)
        if has_output:
            _add_output_option(command)
        command.set_defaults(run=handler)
        return command

    ingest_parser = add_command("ingest", _ingest, "attempts", "warehouse")
    ingest_parser.add_argument(
        "--summarise", action="store_true", help="log incidents, sum up days"
    )
    repair_parser = add_command("repair", _repair, "attempts", "warehouse")
    repair_parser.add_argument("--received-after", type=datetime.fromisoformat)
    for command in (ingest_parser, repair_parser):
        command.add_argument("--format", choices=["parquet", "json"], default="parquet")
        _add_cleaning_options(command)

    command = add_command("import-history", _import_history, "readings", "warehouse")
    command.add_argument(
        "--csv-of-station", type=int, help="read this station's CSV export"
    )
    command = add_command("import-exports", _import_exports, "folder", "warehouse")
    command.add_argument(
        "--station-in-path", default=STATION_PATH_PATTERN, help="a regular expression"
    )
    command = add_command("append-uploads", _append_uploads, "uploads", "warehouse")
    command.add_argument(
        "--load-time", type=datetime.fromisoformat, help="for unstamped uploads"
    )
    command = add_command(
        "backfill", _backfill, "attempts", "spool_lines", "warehouse", has_output=True
    )
    _add_cleaning_options(command)
    add_command("list-resends", _list_resends, "uploads", "responses", "warehouse")
    add_command("scan-spool", _scan_spool, "folder", "warehouse", has_output=True)
    add_command("merge-spool", _merge_spool, "attempts", "spool_lines", "warehouse")
    add_command("merge-hourly", _merge_hourly, "readings", "warehouse", "load_name")
    compact_parser = add_command("compact", _compact, "warehouse")
    compact_parser.add_argument("--dates", nargs="+", type=date.fromisoformat)

    rollup_parser = add_command("rollup", _rollup, "warehouse", has_output=True)
    rollup_parser.add_argument("grain", choices=GRAINS)
    rollup_parser.add_argument("--zone", default="UTC")
    downsample_parser = add_command(
        "downsample", _downsample, "warehouse", has_output=True
    )
    downsample_parser.add_argument("quantiles", type=int)
    downsample_parser.add_argument(
        "--clamp", action="store_true", help="accept series with too few readings"
    )
    lookup_parser = add_command("lookup", _lookup, "warehouse", has_output=True)
    lookup_parser.add_argument("column", choices=LOOKUP_COLUMNS)
    lookup_parser.add_argument("values", nargs="+", type=int)
    for command in (rollup_parser, downsample_parser, lookup_parser):
        command.add_argument("--start", type=datetime.fromisoformat, help="excluded")
        command.add_argument("--end", type=datetime.fromisoformat, help="included")
    for command in (rollup_parser, downsample_parser):
        command.add_argument(
            "--per-station",
            dest="by",
            action="store_const",
            const=["station_id"],
            default=[],
        )

    command = add_command("query", _run_query, has_output=True)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    command.add_argument("data_dir")
    views_parser = add_command("create-views", _create_views, "warehouse", "namespace")
    insert_parser = add_command(
        "insert", _insert, "warehouse", "namespace", "statement"
    )
    add_command("file-inserts", _commit_inserts, "warehouse")
    for command in (
        views_parser,
        insert_parser,
        add_command("sql", _sql, "warehouse", "statement", has_output=True),
    ):
        command.add_argument(
            "--zone", default="UTC", help="where the views' days begin"
        )
    _add_model_commands(add_command("model", _apply_model))
    _add_stream_jobs(add_command("stream", _run_stream))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aneroid").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
