"""Load, check and query a warehouse of exam results.

The exit status is 3 if a load rejected a file or an audit found a violation, so that a scheduler notices.
"""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from markbook.analytics.standard_reports import VIEWS
from markbook.loading.full_load import LoadOptions, bootstrap, load_all
from markbook.loading.loaders import (
    StepReport,
    read_dimensions,
    load_calendar,
    load_files,
    get_rejected_files,
)
from markbook.maintenance.migrations import migrate
from markbook.plans.directory import JOBS
from markbook.quality.audit import audit_star
from markbook.schemas import FEEDS
from markbook.scratch import materialize, temporary_scratch
from markbook.session import build_session
from markbook.sources.calendar import DEFAULT_YEARS, YearRange
from markbook.streaming.directory import STREAMS
from markbook.streaming.loads import start_csv_load
from markbook.streaming.replay import read_parquet_stream
from markbook.streaming.sink import WarehouseSink
from markbook.warehouse.catalog import Catalog
from markbook.warehouse.manifest import ConcurrentUpdateError
from markbook.warehouse.store import Warehouse
from markbook.warehouse.views import publish_views, query_view

SUCCESS, FAILURE, FINDINGS = 0, 1, 3

DEFAULT_NAMESPACE = "warehouse"
FEEDS_BY_LABEL = {feed.label: feed for feed in FEEDS}
# The years supported by the date dimension.
CALENDAR_YEARS = range(1900, 2101)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("markbook").setLevel(logging.INFO)
    try:
        return options.handler(options) or SUCCESS
    except (
        FileNotFoundError,
        LookupError,
        ConcurrentUpdateError,
        AnalysisException,
    ) as error:
        print(f"markbook: {error}", file=sys.stderr)
        return FAILURE


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    warehouse_args, year_args, csv_args, output_args, trigger_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument("warehouse", help="the folder that holds the warehouse")
    year_args.add_argument(
        "--first-year",
        type=_parse_year,
        default=DEFAULT_YEARS.first,
        help="the calendar's first year",
    )
    year_args.add_argument(
        "--last-year",
        type=_parse_year,
        default=DEFAULT_YEARS.last,
        help="the calendar's last year",
    )
    csv_args.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks in quoted CSV fields",
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    output_args.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet, instead of printing",
    )
    trigger_args.add_argument(
        "--interval", help="keep running at this interval, such as '5 minutes'"
    )

    parser = ArgumentParser(prog="markbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        summary: str,
        handler: Callable,
        *parents: ArgumentParser,
        **defaults: object,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler, **defaults)
        return subparser

    add_command(
        "reset",
        "drop everything and create the five tables, empty",
        _reset,
        warehouse_args,
    )
    add_command(
        "calendar",
        "add the missing days of some years to dim_date",
        _load_calendar,
        warehouse_args,
        year_args,
    )
    for load_parser in (
        add_command(
            "load",
            "load a folder of feeds, or resume doing so",
            _load_all,
            warehouse_args,
            year_args,
            csv_args,
            load=load_all,
        ),
        add_command(
            "bootstrap",
            "reset, then load a folder of feeds",
            _load_all,
            warehouse_args,
            year_args,
            csv_args,
            load=bootstrap,
        ),
    ):
        load_parser.add_argument(
            "source",
            help="the folder with schools*.csv, courses*.csv, students*.csv, grades*.csv",
        )
        load_parser.add_argument(
            "--grade-batches",
            type=int,
            default=1,
            help="in how many commits to store the grades",
        )
    for feed in FEEDS:
        feed_parser = add_command(
            f"load-{feed.label}",
            f"load files of {feed.label}",
            _load_feed,
            warehouse_args,
            csv_args,
            feed=feed,
        )
        feed_parser.add_argument(
            "path",
            help="a CSV file, a folder or glob of them, or a Parquet table of lines",
        )

    add_command(
        "rejected",
        "list the rejected files with their reasons",
        _list_rejected_files,
        warehouse_args,
        output_args,
    )
    add_command("audit", "check every constraint of the star", _audit, warehouse_args)
    add_command(
        "report", "show a standard report", _run_report, warehouse_args, output_args
    ).add_argument("view", choices=VIEWS)
    add_command(
        "sql", "query the tables and reports", _sql, warehouse_args, output_args
    ).add_argument("statement")
    add_command(
        "compact", "merge the small files of a table", _compact, warehouse_args
    ).add_argument("table")
    add_command(
        "superseded",
        "list the data files that no table reads any more",
        _list_superseded_files,
        warehouse_args,
    )
    add_command(
        "migrate", "apply the pending schema migrations", _migrate, warehouse_args
    )
    publish_parser = add_command(
        "publish",
        "keep the tables and reports in the metastore, for dashboards",
        _publish,
        warehouse_args,
    )
    publish_parser.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="the SQL database to hold them"
    )

    watch_parser = add_command(
        "watch",
        "load the CSV files that are new in a folder",
        _watch,
        warehouse_args,
        csv_args,
        trigger_args,
    )
    watch_parser.add_argument("feed", choices=FEEDS_BY_LABEL)
    watch_parser.add_argument(
        "inbox", help="the folder in which the feed's files arrive"
    )
    stream_parser = add_command(
        "stream",
        "run a streaming job on the Parquet files that are new",
        _stream,
        warehouse_args,
        trigger_args,
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "inbox", help="the folder with a subfolder per input table, such as grade_feed"
    )

    add_command("jobs", "list the ready-to-run jobs", _list_jobs)
    run_parser = add_command(
        "run",
        "run a job over a data folder, which it only reads",
        _run_job,
        output_args,
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "data_dir", help="a warehouse, or a folder with one <table>.parquet per table"
    )
    return parser


def _reset(options: Namespace) -> None:
    _warehouse(options).reset()


def _load_calendar(options: Namespace) -> int:
    with _warehouse(options).update() as update:
        report = load_calendar(update, YearRange(options.first_year, options.last_year))
    return _print_reports([report])


def _load_all(options: Namespace) -> int:
    years = YearRange(options.first_year, options.last_year)
    load_options = LoadOptions(years, options.grade_batches, options.multiline)
    return _print_reports(
        options.load(build_session(), options.source, options.warehouse, load_options)
    )


def _load_feed(options: Namespace) -> int:
    return _print_reports(
        [load_files(_warehouse(options), options.feed, options.path, options.multiline)]
    )


def _list_rejected_files(options: Namespace) -> None:
    _write_or_show(
        get_rejected_files(_warehouse(options)).orderBy("logged_at", "feed", "file_id"),
        options,
    )


def _audit(options: Namespace) -> int:
    snapshot = _warehouse(options).snapshot()
    with temporary_scratch(snapshot.spark):
        audit_results = materialize(
            audit_star(snapshot.table("fact_grades"), read_dimensions(snapshot)),
            "audit",
        )
        audit_results.orderBy("table_name", "rule").show(
            audit_results.count(), truncate=False
        )
        return SUCCESS if audit_results.filter("NOT passed").isEmpty() else FINDINGS


def _run_report(options: Namespace) -> None:
    _write_or_show(query_view(_attach_catalog(options), options.view), options)


def _sql(options: Namespace) -> None:
    _write_or_show(_attach_catalog(options).spark.sql(options.statement), options)


def _compact(options: Namespace) -> None:
    with _warehouse(options).update() as update:
        update.compact(options.table)


def _list_superseded_files(options: Namespace) -> None:
    warehouse = _warehouse(options)
    for name in warehouse.superseded_files():
        print(warehouse.root.path(name))


def _migrate(options: Namespace) -> None:
    for description in migrate(_warehouse(options)):
        print(description)


def _publish(options: Namespace) -> None:
    publish_views(_warehouse(options).register(options.namespace))


def _watch(options: Namespace) -> None:
    sink = WarehouseSink(_warehouse(options), options.interval)
    start_csv_load(
        sink, FEEDS_BY_LABEL[options.feed], options.inbox, options.multiline
    ).awaitTermination()


def _stream(options: Namespace) -> None:
    warehouse = _warehouse(options)
    start_query, tables = STREAMS[options.name]
    inputs = [
        read_parquet_stream(warehouse.spark, f"{options.inbox}/{table}", table)
        for table in tables
    ]
    start_query(WarehouseSink(warehouse, options.interval), *inputs).awaitTermination()


def _list_jobs(_: Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<26}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: Namespace) -> None:
    spark = build_session()
    with temporary_scratch(spark):
        _write_or_show(JOBS[options.job](spark, options.data_dir), options)


def _parse_year(text: str) -> int:
    if int(text) not in CALENDAR_YEARS:
        raise ArgumentTypeError(
            f"a year must lie between {CALENDAR_YEARS[0]} and {CALENDAR_YEARS[-1]}"
        )
    return int(text)


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _attach_catalog(options: Namespace) -> Catalog:
    """Register the warehouse's tables and report views under their SQL names for a read-only command."""
    warehouse = _warehouse(options)
    catalog = warehouse.attach(warehouse.namespace or DEFAULT_NAMESPACE)
    publish_views(catalog)
    return catalog


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _print_reports(reports: Sequence[StepReport]) -> int:
    for step, *counts in [StepReport._fields, *reports]:
        print(f"{step:<12}", *(f"{count:>15}" for count in counts))
    return FINDINGS if any(report.files_rejected for report in reports) else SUCCESS
