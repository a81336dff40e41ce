"""Command-line interface for scheduled jobs. Exits with status 1 if a table or check fails."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.model.tables import Tables
from cartlake.plans import incremental, layers, summaries
from cartlake.plans.daily_changes import apply_changes
from cartlake.plans.dashboard import build_dashboard
from cartlake.plans.outcomes import RunFailed
from cartlake.plans.publish import CONSUMER_SCHEMA, audit_marts, publish
from cartlake.plans.source_load import AcceptedRecords, load_exports, screen_exports
from cartlake.quality.audit import AuditFailed
from cartlake.registry import QUERIES, catalog, accepts_parameter
from cartlake.session import start_session
from cartlake.sources.csv_exports import CsvExports
from cartlake.sources.database import Database
from cartlake.sources.files import ParquetFolder, TableSource, read_file_stream
from cartlake.sources.lake import Lake
from cartlake.sources.schemas import SCHEMAS, SOURCE_TABLES
from cartlake.streaming.bronze import BronzeAppend
from cartlake.streaming.job import StreamJob
from cartlake.streaming.orders import DailyStatusCounts, OrderState, OverdueOrders
from cartlake.streaming.reviews import BadReviewAlerts, ReviewFact
from cartlake.streaming.sales import CategoryGmv

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

STREAMS: dict[str, type[StreamJob]] = {
    "order_state": OrderState,
    "status_daily_counts": DailyStatusCounts,
    "overdue_orders": OverdueOrders,
    "fact_reviews": ReviewFact,
    "bad_review_alerts": BadReviewAlerts,
    "category_gmv": CategoryGmv,
}

_MAX_DISPLAY_ROWS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its report."""
    arguments = _parse_args(argv)
    if arguments.command == "list":
        print(catalog())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)

    spark = start_session(f"cartlake {arguments.command}")
    try:
        report_df, exit_code = arguments.run(spark, arguments), 0
    except RunFailed as error:
        log.error("%s", error)
        report_df, exit_code = summaries.outcome_table(spark, error.outcomes), 1
    except (AuditFailed, OSError) as error:
        log.error("%s", error)
        report_df, exit_code = None, 1
    if report_df is not None:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=60)
    return exit_code


def _load_csv(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Refresh the source database from CSV exports, quarantining invalid records."""
    exports = CsvExports(spark, arguments.exports, arguments.pattern)
    database = Database.from_environment(spark, arguments.slices)
    database = replace(database, commit_rows=arguments.commit_rows)
    return load_exports(exports, database, Lake.at(spark, arguments.lake).quarantine)


def _ingest_bronze(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Ingest source tables into bronze."""
    bronze = Lake.at(spark, arguments.lake).bronze
    source = _get_full_load_source(spark, arguments)
    layers.ingest_bronze(source, bronze, layers.new_batch_id(), arguments.tables)
    return summaries.bronze_summary(bronze, arguments.tables)


def _build_silver(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Build the dimensions and facts from bronze."""
    lake = Lake.at(spark, arguments.lake)
    layers.build_silver(lake.bronze, lake.silver)
    return summaries.silver_summary(lake.silver)


def _build_gold(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Build the marts from silver."""
    lake = Lake.at(spark, arguments.lake)
    layers.build_gold(lake.silver, lake.gold)
    return summaries.gold_summary(lake.gold)


def _refresh(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run the daily bronze, silver and gold refresh, stopping after the first failed layer."""
    batch_id = arguments.batch_id or layers.new_batch_id()
    log.info("running batch %s", batch_id)
    source = _get_full_load_source(spark, arguments)
    outcomes = layers.refresh(source, Lake.at(spark, arguments.lake), batch_id)
    return summaries.refresh_summary(spark, outcomes, batch_id)


def _apply_changes(spark: SparkSession, arguments: Namespace) -> None:
    """Apply newly extracted order changes to bronze, the order facts and all marts."""
    updates_df = _get_source(spark, arguments).read("order_updates")
    rebuilt_months = apply_changes(
        Lake.at(spark, arguments.lake), updates_df, arguments.cut_off
    )
    log.info("rebuilt months: %s", rebuilt_months)


def _audit(spark: SparkSession, arguments: Namespace) -> None:
    """Check the stored marts' keys and control totals against the facts."""
    audit_marts(Lake.at(spark, arguments.lake))


def _publish(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Expose the marts as read-only views in a consumer schema."""
    views = publish(Lake.at(spark, arguments.lake).gold, arguments.schema)
    return summaries.published_summary(spark, views)


def _build_dashboard(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Compute and write the dashboard metrics from the refreshed lake."""
    return summaries.outcome_table(
        spark, build_dashboard(Lake.at(spark, arguments.lake))
    )


def _merge_orders(spark: SparkSession, arguments: Namespace) -> None:
    """Merge newly extracted changes into the current orders table, initialized from bronze."""
    lake = Lake.at(spark, arguments.lake)
    orders = incremental.CurrentOrders(spark, lake.live.path("orders"))
    orders.start_from(lake.bronze.read("shop_orders"))
    orders.merge(_get_source(spark, arguments).read("order_updates"), arguments.cut_off)


def _refresh_sales(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the months of the live sales mart that the change feed affects."""
    lake = Lake.at(spark, arguments.lake)
    sales = incremental.CurrentSales(
        spark, lake.live.path("mart_sales"), Tables.from_lake(lake)
    )
    sales.start()
    log.info(
        "rebuilt months: %s",
        sales.refresh(_get_source(spark, arguments).read("order_updates")),
    )


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Update a live table by streaming files from the landing zone."""
    lake = Lake.at(spark, arguments.lake)
    job_class = STREAMS[arguments.job]
    static_inputs = Tables.from_lake(lake).named(job_class.stored_inputs)
    _run_stream_job(
        job_class(spark, lake.live.path(arguments.job), **static_inputs), arguments
    )


def _stream_bronze(spark: SparkSession, arguments: Namespace) -> None:
    """Append a table's files from the landing zone to bronze."""
    _run_stream_job(
        BronzeAppend(Lake.at(spark, arguments.lake).bronze, arguments.table), arguments
    )


def _run_query(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Run a registered query (table, check, report or model) by name."""
    cli_options = {
        "lake_dir": arguments.lake,
        "cut_off": arguments.cut_off,
        "as_of": arguments.as_of,
    }
    query_options = {
        key: value
        for key, value in cli_options.items()
        if value and accepts_parameter(arguments.name, key)
    }
    result_df = QUERIES[arguments.name](spark, arguments.data, **query_options)
    if arguments.output is None:
        return result_df
    result_df.write.parquet(arguments.output)
    return None


def _get_source(spark: SparkSession, arguments: Namespace) -> TableSource:
    if arguments.source:
        return ParquetFolder(spark, arguments.source, check_columns=True)
    database = Database.from_environment(spark, arguments.slices)
    return replace(database, earlier=Lake.at(spark, arguments.lake).bronze)


def _get_full_load_source(spark: SparkSession, arguments: Namespace) -> TableSource:
    """Return the source for a full load. Also supports CSV exports, which have no change feed."""
    if not arguments.exports:
        return _get_source(spark, arguments)
    exports = CsvExports(spark, arguments.exports, arguments.pattern)
    if not any(map(exports.has_files, SOURCE_TABLES)):
        raise FileNotFoundError(f"there are no exports in {exports.folder}")
    quarantine = Lake.at(spark, arguments.lake).quarantine
    return AcceptedRecords(exports, screen_exports(exports, quarantine))


def _run_stream_job(job: StreamJob, arguments: Namespace) -> None:
    streams = [
        read_file_stream(job.spark, f"{arguments.landing}/{name}", name)
        for name in job.inputs
    ]
    job.start(
        *streams, every=arguments.every, partitions=arguments.partitions
    ).awaitTermination()


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if (
        arguments.command == "query"
        and accepts_parameter(arguments.name, "lake_dir")
        and not arguments.lake
    ):
        parser.error(f"{arguments.name} stores tables, so it needs --lake")
    if (
        arguments.command in ("bronze", "refresh")
        and arguments.source
        and arguments.exports
    ):
        parser.error("give either --source or --exports")
    return arguments


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    lake, database, source, landing = _build_parent_parsers()

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = _add_export_arguments(
        add_command("load-csv", _load_csv, lake, database), required=True
    )
    load.add_argument(
        "--commit-rows", type=int, default=Database.commit_rows, help="batch size"
    )
    bronze = _add_export_arguments(add_command("bronze", _ingest_bronze, lake, source))
    bronze.add_argument("--tables", nargs="+", choices=SCHEMAS, default=SOURCE_TABLES)
    add_command("silver", _build_silver, lake)
    add_command("gold", _build_gold, lake)
    refresh = _add_export_arguments(add_command("refresh", _refresh, lake, source))
    refresh.add_argument(
        "--batch-id", help="the run's label; that of a failed run resumes it"
    )

    add_command("audit", _audit, lake)
    add_command("publish", _publish, lake).add_argument(
        "--schema", default=CONSUMER_SCHEMA
    )
    add_command("dashboard", _build_dashboard, lake)

    for name, handler in (
        ("apply-changes", _apply_changes),
        ("merge-orders", _merge_orders),
    ):
        merge = add_command(name, handler, lake, source)
        merge.add_argument(
            "--cut-off", type=datetime.fromisoformat, help="last extract to take"
        )
    add_command("refresh-sales", _refresh_sales, lake, source)
    add_command("stream", _stream, lake, landing).add_argument("job", choices=STREAMS)
    add_command("stream-bronze", _stream_bronze, lake, landing).add_argument(
        "table", choices=SCHEMAS
    )

    subparsers.add_parser("list", help="Name every query and say what it is for.")
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="as shown by list"
    )
    query.add_argument(
        "--data", required=True, help="folder of Parquet source tables, or a lake"
    )
    query.add_argument(
        "--lake", help="root folder of the lake, for queries that store tables"
    )
    query.add_argument(
        "--cut-off", type=datetime.fromisoformat, help="end of a model's history"
    )
    query.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the time that counts as now"
    )
    query.add_argument(
        "--output", help="new folder for the whole result; by default, a preview"
    )
    return parser


def _add_export_arguments(
    parser: ArgumentParser, required: bool = False
) -> ArgumentParser:
    parser.add_argument(
        "--exports", required=required, help="read this folder of CSV files"
    )
    parser.add_argument(
        "--pattern", default=CsvExports.pattern, help="glob of a table's files"
    )
    return parser


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    lake = ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    database = ArgumentParser(add_help=False)
    database.add_argument(
        "--slices",
        type=int,
        default=Database.slices,
        help="database connections per table",
    )
    source = ArgumentParser(add_help=False, parents=[database])
    source.add_argument(
        "--source", help="folder of Parquet tables; by default, the database"
    )
    landing = ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="folder with a subfolder per table"
    )
    landing.add_argument(
        "--every", help='an interval such as "5 minutes"; by default, run once'
    )
    landing.add_argument(
        "--partitions", type=int, help="shuffle and state partitions of the job"
    )
    return lake, database, source, landing
