"""The command line. Rows are printed as JSON lines; job reports go to the log."""

import argparse
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from dealmart.errors import DealmartError
from dealmart.plans import adhoc, export, extract, landing, refresh, snapshot, views
from dealmart.queries import catalog
from dealmart.session import build_session
from dealmart.sources import exports
from dealmart.sources.feeds import Feeds
from dealmart.sources.store import Store
from dealmart.streaming.bookings import BookingsStream
from dealmart.streaming.ingest import IngestStream
from dealmart.streaming.snapshot_totals import SnapshotTotalsStream
from dealmart.streaming.stage_changes import StageChangeStream

log = logging.getLogger(__name__)

STREAMS = ("ingest", "bookings", "stage-changes", "snapshot-totals")


def _create_feeds(store: Store, args: Namespace) -> Feeds:
    return Feeds(store.spark, args.feeds or store.folder)


def _extract(store: Store, args: Namespace) -> None:
    """Merge the landed pulls into the store."""
    extract.extract(
        store, _create_feeds(store, args), args.modules, args.full, args.through_run
    )


def _merge_newest(store: Store, args: Namespace) -> None:
    """Merge the landed changes so that an older version never replaces a newer one."""
    extract.merge_newest_versions(store, _create_feeds(store, args).changes)


def _tombstones(store: Store, args: Namespace) -> DataFrame:
    """Apply only the recycle-bin polls, and count what the listed ids did."""
    return (
        extract.apply_tombstones(store, _create_feeds(store, args).deletions)
        .groupBy("outcome")
        .count()
    )


def _land(store: Store, args: Namespace) -> DataFrame:
    """Unpack raw API responses into a new folder, and count the records per module."""
    feeds = _create_feeds(store, args)
    if args.merge:
        landed = landing.extract_pages(store, feeds, args.target)
    else:
        landed = landing.land_pages(feeds.responses, args.target)
    return landed.records.groupBy("module").count()


def _views(store: Store, _args: Namespace) -> DataFrame:
    """Build all views and list them with their sizes."""
    return views.build_views(store).orderBy("view_name")


def _materialize(store: Store, args: Namespace) -> None:
    """Store record views as Parquet. From then on, `views` and `refresh` keep them current."""
    for name, outcome in views.materialize(store, args.views).items():
        log.info("%s: %s", name, outcome)


def _snapshot(store: Store, args: Namespace) -> None:
    """Freeze the open deals under a date."""
    snapshot.take_snapshot(store, args.date)


def _refresh(store: Store, args: Namespace) -> None:
    """Extract, build the views and take the snapshot: the job to schedule daily."""
    refresh.daily_refresh(store, _create_feeds(store, args), args.date)


def _republish(store: Store, args: Namespace) -> None:
    """Refresh, then export all CSV and JSON data sets again at their fixed addresses."""
    targets = (
        exports.ExportFolder(store.spark, folder) for folder in (args.csv, args.json)
    )
    refresh.refresh_and_publish(store, _create_feeds(store, args), *targets, args.date)


def _backlog(store: Store, args: Namespace) -> None:
    """Merge a backlog of runs, leaving a snapshot for each day with a complete run."""
    dates = refresh.process_backlog(store, _create_feeds(store, args))
    log.info("Took snapshots for %s.", ", ".join(dates) or "no day")


def _export_csv(store: Store, args: Namespace) -> DataFrame:
    """Export views as CSV."""
    target = exports.ExportFolder(store.spark, args.target)
    return export.summarize_csv_export(
        target, export.export_csv(store, target, args.views)
    ).drop("header")


def _export_json(store: Store, args: Namespace) -> DataFrame:
    """Export the JSON bundle for a static dashboard."""
    target = exports.ExportFolder(store.spark, args.target)
    return export.summarize_json_export(
        target, export.export_json_bundle(store, target)
    )


def _rows(store: Store, args: Namespace) -> DataFrame:
    """Print the rows of a view."""
    return views.view_rows(store, args.view, args.limit)


def _sql(store: Store, args: Namespace) -> DataFrame:
    """Run one read-only SELECT over the views and the stored tables."""
    return adhoc.run_select(store, args.statement)


def _query(store: Store, args: Namespace) -> DataFrame:
    """Run a named report, audit, analysis or trial run. It changes nothing in the store."""
    return catalog.run(store.spark, store.folder, args.name, args.settings)


def _stream(store: Store, args: Namespace) -> DataFrame | None:
    """Start or resume a streaming job. Its tables and progress lie in <store>/streams."""
    feed = partial(_create_feeds(store, args).stream, files_per_batch=args.files)
    folder = f"{store.folder}/streams/{args.job}"
    records = store.records.read()
    if args.job == "ingest":
        job = IngestStream(store, feed("change_feed"), feed("deleted_feed"), folder)
    elif args.job == "bookings":
        job = BookingsStream(records, feed("change_feed"), feed("deleted_feed"), folder)
    elif args.job == "stage-changes":
        job = StageChangeStream(records, feed("change_feed"), folder)
    else:
        job = SnapshotTotalsStream(store, folder, args.files)
    job.start(args.every).awaitTermination()
    return job.result() if args.show else None


def _compact(store: Store, _args: Namespace) -> None:
    """Rewrite the records in few files, and in as many buckets as are now configured."""
    store.require_records()
    store.records.compact()


def _superseded(store: Store, _args: Namespace) -> None:
    """List the store's folders that its current version no longer reads."""
    for table in store.tables.values():
        for folder in table.superseded_folders():
            print(folder)


def _format_query_list() -> str:
    lines = ["queries:"]
    for name, query in catalog.discover_queries().items():
        parameters = "".join(f" [{key}=]" for key in catalog.get_default_params(query))
        lines.append(f"  {name}{parameters}\n      {query.__doc__}")
    return "\n".join(lines)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dealmart", description="A sales-CRM data mart on Spark."
    )
    parser.add_argument(
        "--store", required=True, help="the folder of the stored tables"
    )
    parser.add_argument(
        "--feeds", help="where jobs find the feeds; queries look in the store"
    )
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, **options) -> ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        summary = handler.__doc__
        sub = commands.add_parser(name, help=summary, description=summary, **options)
        sub.set_defaults(handler=handler)
        return sub

    sub = command(_extract)
    sub.add_argument("modules", nargs="*", help="default: all")
    sub.add_argument("--full", action="store_true", help="ignore the saved progress")
    sub.add_argument("--through-run", type=int, help="stop after this run")
    command(_views)
    command(_materialize).add_argument(
        "views", nargs="*", help="default: all over records"
    )
    for handler in (_snapshot, _refresh):
        command(handler).add_argument(
            "date", nargs="?", help="YYYY-MM-DD (default: today)"
        )
    for handler in (_backlog, _merge_newest, _tombstones, _compact, _superseded):
        command(handler)
    command(_export_json).add_argument("target", help="the folder to write to")

    sub = command(_republish)
    sub.add_argument("csv", help="the folder of the CSV exports")
    sub.add_argument("json", help="the folder of the JSON bundle")
    sub.add_argument("date", nargs="?", help="YYYY-MM-DD (default: today)")

    sub = command(_land)
    sub.add_argument("target", help="the folder to write to")
    sub.add_argument(
        "--merge", action="store_true", help="also merge the records into the store"
    )

    sub = command(_export_csv)
    sub.add_argument("target", help="the folder to write to")
    sub.add_argument("views", nargs="*", help="default: all")

    sub = command(_rows)
    sub.add_argument("view", help=", ".join(views.view_names()))
    sub.add_argument("--limit", type=int, default=views.DEFAULT_ROW_LIMIT)
    command(_sql).add_argument("statement")

    sub = command(
        _query,
        epilog=_format_query_list(),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    sub.add_argument("name")
    sub.add_argument("settings", nargs="*", metavar="parameter=value")

    sub = command(_stream)
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    sub.add_argument("--files", type=int, help="the most files per feed in one batch")
    sub.add_argument(
        "--show", action="store_true", help="return the job's table when it ends"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        rows = args.handler(Store(spark or build_session(), args.store), args)
        if rows is not None and args.save:
            rows.write.parquet(args.save)
        elif rows is not None:
            for line in exports.collect_json_lines(rows, views.MAX_ROW_LIMIT):
                print(line)
    except (DealmartError, PySparkException) as error:
        print(f"dealmart: {error}", file=sys.stderr)
        return 1
    return 0
