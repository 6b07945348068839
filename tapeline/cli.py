"""Command-line interface with subcommands for batch jobs, streaming queries and reports."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapeline.catalog import REPORTS, get_report_summary, accepts_date
from tapeline.jobs.analytics import backfill, restate, run_analytics
from tapeline.jobs.daily import run_daily
from tapeline.jobs.end_of_day import run_import, run_reload
from tapeline.jobs.ingestion import archive_feeds, quarantine_lines, run_ingestion
from tapeline.jobs.maintenance import compact, merge_staged
from tapeline.jobs.nightly import (
    DAILY_REPORTS,
    SHEET_REPORTS,
    MarketDay,
    publish_reports,
)
from tapeline.jobs.status import replay_changes, build_run_history
from tapeline.jobs.tracker import (
    ANALYTICS,
    FAILED,
    INGESTION,
    MAINTENANCE,
    SUCCESS,
    JobRefusedError,
    JobTracker,
)
from tapeline.jobs.validation import validate
from tapeline.operators.versions import (
    is_publishable,
    select_staged_events,
    select_staged_by_kind,
)
from tapeline.schema import COMMON_EVENT, QUOTE, TRADE
from tapeline.session import build_session
from tapeline.sources.feeds import parse_archive, read_feeds
from tapeline.sources.warehouse import Warehouse
from tapeline.streaming.board import start_board
from tapeline.streaming.loading import start_upserts, start_staging
from tapeline.streaming.quotes import ENRICHED_QUOTES, move_alerts
from tapeline.streaming.trades import MOVING_AVERAGES, TRADE_BARS, TRADING_BURSTS

EXIT_REFUSED = 3

_TRADE_VIEWS = {
    "bars": TRADE_BARS,
    "averages": MOVING_AVERAGES,
    "bursts": TRADING_BURSTS,
}


def _shared_option(*flags: str, **kwargs) -> argparse.ArgumentParser:
    """Build a parent parser for an option shared by several subcommands."""
    parent = argparse.ArgumentParser(add_help=False)
    parent.add_argument(*flags, **kwargs)
    return parent


def _build_parser() -> argparse.ArgumentParser:
    root = _shared_option(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    landing = _shared_option(
        "--landing", required=True, help="the folder with csv/*/* and json/*/*"
    )
    output = _shared_option(
        "--output", help="a new folder for the result, instead of printing it"
    )
    every = _shared_option(
        "--every", help='such as "1 minute"; by default catch up and stop'
    )
    merge = _shared_option(
        "--merge", action="store_true", help="keep stored events that the files lack"
    )
    job_opts = (
        root,
        _shared_option(
            "--table",
            nargs=2,
            action="append",
            metavar=("NAME", "PATH"),
            help="a table that is kept outside the warehouse folder",
        ),
        _shared_option(
            "--prefix", default="", help="the deployment's prefix in job ids"
        ),
        _shared_option(
            "--today", type=date.fromisoformat, help="the run date in job ids"
        ),
    )
    parser = argparse.ArgumentParser(
        prog="tapeline", description="Equity trades and quotes."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=summary, description=summary, parents=options
        )

    add_command(
        "daily",
        "ingest, then refresh the analytics that this affects",
        *job_opts,
        landing,
        merge,
    )
    add_command(
        "ingest",
        "stage the feed files, and publish trades and quotes",
        *job_opts,
        landing,
        merge,
    )
    add_command(
        "normalize", "parse the feed files without loading them", landing, output
    )
    add_command("reload", "repeat the end-of-day load from staging", *job_opts)
    analytics_parser = add_command(
        "analytics", "publish the analytical quotes of one date", *job_opts
    )
    analytics_parser.add_argument("--date", help="the trade date; by default yesterday")
    backfill_parser = add_command(
        "backfill", "publish the analytical quotes of all dates", *job_opts
    )
    backfill_parser.add_argument(
        "--name", default="backfill", help="an unfinished name is resumed"
    )
    add_command(
        "restate",
        "reload, refresh the analytics and list what changed",
        *job_opts,
        output,
    )
    nightly_parser = add_command(
        "nightly", "publish the reports and the market sheet of one date", *job_opts
    )
    nightly_parser.add_argument("--date", help="the trade date; by default yesterday")
    nightly_parser.add_argument(
        "--reports", nargs="+", choices=DAILY_REPORTS, default=SHEET_REPORTS
    )

    import_parser = add_command(
        "import", "take over existing trades and quotes", *job_opts
    )
    import_parser.add_argument(
        "--trades", required=True, help="a Parquet file or table of trades"
    )
    import_parser.add_argument(
        "--quotes", required=True, help="a Parquet file or table of quotes"
    )
    add_command("merge", "upsert the staged events into the stored tables", *job_opts)
    add_command(
        "compact", "remove repeats and old versions from the stored tables", *job_opts
    )
    add_command(
        "validate",
        "sort the stored rows into clean and rejected ones",
        *job_opts,
        output,
    )
    add_command(
        "archive",
        "add new feed files to the archive of numbered lines",
        *job_opts,
        landing,
    )
    add_command(
        "quarantine", "set the rejected lines of the feed archive aside", *job_opts
    )

    add_command("runs", "list the runs that the tracker has logged", *job_opts, output)
    add_command(
        "status",
        "merge the tracker's log into its table, and list that",
        *job_opts,
        output,
    )
    add_command("load-status", "load the table job_status into the tracker", *job_opts)
    add_command(
        "replay-status",
        "put the table job_status_changes through the gate",
        *job_opts,
        output,
    )
    mark_parser = add_command(
        "mark", "set a job's status, such as after it was killed", *job_opts
    )
    mark_parser.add_argument("job", choices=[INGESTION, ANALYTICS, MAINTENANCE])
    mark_parser.add_argument("status", choices=[SUCCESS, FAILED])

    add_command(
        "stage", "stage feed files continuously as they land", *job_opts, landing, every
    )
    follow_parser = add_command(
        "follow", "keep a live table current from the staged events", *job_opts, every
    )
    follow_parser.add_argument(
        "view", choices=["events", "board", "quotes", "alerts", *_TRADE_VIEWS]
    )

    add_command("list", "list the reports, dry runs and replays")
    report_parser = add_command(
        "report", "compute a report, dry run or replay", root, output
    )
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="as listed by list"
    )
    report_parser.add_argument(
        "--date", type=date.fromisoformat, help="the trade date or split date"
    )
    return parser


def _start_stream(
    warehouse: Warehouse, view: str, interval: str | None
) -> StreamingQuery:
    warehouse.staged.create()
    staged = warehouse.staged.read_stream()
    publishable = staged.filter(is_publishable())
    match view:
        case "events":
            return start_upserts(warehouse, staged, interval)
        case "board":
            return start_board(warehouse, staged, interval)
        case "quotes":
            return ENRICHED_QUOTES.follow(
                select_staged_events(publishable), warehouse, interval
            )
        case "alerts":
            warehouse.events(TRADE).create()
            alerts = move_alerts(warehouse.events(TRADE))
            return alerts.follow(
                select_staged_by_kind(publishable, QUOTE), warehouse, interval
            )
        case _:
            return _TRADE_VIEWS[view].follow(
                select_staged_by_kind(publishable, TRADE), warehouse, interval
            )


def _run_maintenance(
    warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame | None:
    match args.command:
        case "backfill":
            backfill(warehouse, args.name)
        case "restate":
            return restate(warehouse)
        case "merge":
            merge_staged(warehouse, warehouse.staged.read())
        case "compact":
            compact(warehouse)
    return None


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    warehouse = Warehouse(spark, args.warehouse, dict(args.table or []))
    tracker = JobTracker(warehouse, args.prefix, args.today)
    match args.command:
        case "daily":
            run_daily(warehouse, tracker, args.landing, args.merge)
        case "ingest":
            run_ingestion(warehouse, tracker, args.landing, args.merge)
        case "reload":
            run_reload(warehouse, tracker)
        case "analytics":
            run_analytics(warehouse, tracker, args.date)
        case "nightly":
            publish_reports(warehouse, args.date or tracker.yesterday, args.reports)
        case "backfill" | "restate" | "merge" | "compact":
            with tracker.running(MAINTENANCE):
                return _run_maintenance(warehouse, args)
        case "import":
            table_paths = {TRADE.table: args.trades, QUOTE.table: args.quotes}
            run_import(
                warehouse, tracker, Warehouse(spark, args.warehouse, table_paths)
            )
        case "validate":
            return validate(warehouse)
        case "archive":
            archive_feeds(warehouse, args.landing)
        case "quarantine":
            quarantine_lines(warehouse, parse_archive(spark, args.warehouse))
        case "runs":
            return build_run_history(tracker.changes())
        case "status":
            tracker.merge(tracker.changes())
            return tracker.table.read()
        case "load-status":
            tracker.load(warehouse.table("job_status").read())
        case "replay-status":
            tracker.merge(tracker.changes())
            return replay_changes(tracker, warehouse.table("job_status_changes").read())
        case "mark":
            tracker.record(args.job, args.status)
        case "stage":
            start_staging(warehouse, args.landing, args.every).awaitTermination()
        case "follow":
            _start_stream(warehouse, args.view, args.every).awaitTermination()
    return None


def _execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    match args.command:
        case "normalize":
            return read_feeds(spark, args.landing).select(*COMMON_EVENT.names)
        case "report" if args.date and args.name in DAILY_REPORTS:
            market_day = MarketDay(
                Warehouse(spark, args.warehouse), args.date.isoformat()
            )
            return DAILY_REPORTS[args.name](market_day)
        case "report":
            return REPORTS[args.name](
                spark, args.warehouse, *([args.date] if args.date else [])
            )
        case _:
            return _run_job(spark, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return 0, or ``EXIT_REFUSED`` if the job is not allowed to start."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(REPORTS):
            print(f"{name:28}{get_report_summary(name)}")
        return 0
    if args.command == "report" and args.date and not accepts_date(args.name):
        parser.error(f"{args.name} covers the whole history, and takes no --date")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("tapeline")
    logger.setLevel(logging.INFO)
    try:
        result = _execute(build_session(f"tapeline-{args.command}"), args)
    except JobRefusedError as exc:
        logger.error("Not started: %s", exc)
        return EXIT_REFUSED
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=40)
    return 0
