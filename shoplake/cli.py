"""The command line: one command per job, for people and for schedulers."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module
from pprint import pprint

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import queries
from shoplake.functions.dates import utc_now
from shoplake.operators.bronze import to_deliveries
from shoplake.operators.monitoring import get_slowest_runs
from shoplake.plans import (
    daily_load,
    erp,
    health,
    history,
    layers,
    publishing,
    raw_sales,
    recovery,
    retention,
    updates,
)
from shoplake.plans.audit import audit_warehouse
from shoplake.plans.increments import load_increment
from shoplake.plans.refresh import RefreshReport, refresh_warehouse
from shoplake.plans.reporting import REPORT_NAMES, Reports
from shoplake.plans.run_log import logged_run
from shoplake.plans.warehouse import TABLES, Warehouse
from shoplake.quality.rules import DEFAULT_RULES, read_rules
from shoplake.schemas import INPUT_TABLES
from shoplake.session import build_session
from shoplake.sources.feeds import SHOP_FEEDS
from shoplake.sources.http import Connection
from shoplake.sources.inputs import input_path, read_deliveries, read_input
from shoplake.sources.rest import LiveApi, fetch_endpoints, look_up_erp_orders
from shoplake.sources.synthetic import SampleShop
from shoplake.streaming.files import read_parquet_stream
from shoplake.streaming.orders import ingest_orders, replicate_orders, summarise_sales
from shoplake.streaming.requests import watch_requests

API_TOKEN_ENV_VAR = "SHOPLAKE_API_TOKEN"

# Each streaming job with the input table whose files it reads.
STREAMING_JOBS = {
    "order-ingest": (ingest_orders, "shop_orders"),
    "sales-summary": (summarise_sales, "shop_orders"),
    "order-replica": (replicate_orders, "order_changes"),
    "request-alerts": (watch_requests, "request_log"),
}


class Commands:
    """The commands, each a method whose docstring is its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.as_of = getattr(options, "as_of", None)
        self.warehouse = (
            Warehouse(spark, options.warehouse) if "warehouse" in options else None
        )

    def sample(self) -> None:
        """Write invented customers, products and orders as a new input folder."""
        shop = SampleShop(
            self.spark,
            self.as_of,
            self.options.customers,
            self.options.products,
            self.options.orders,
        )
        invented = {
            "customers": shop.customers(),
            "products": shop.products(),
            "orders": shop.orders(),
        }
        for entity, rows in invented.items():
            delivered = to_deliveries(rows, SHOP_FEEDS[entity], F.col("id"), self.as_of)
            delivered.write.parquet(input_path(self.options.output, f"shop_{entity}"))

    def refresh(self) -> RefreshReport:
        """Refresh the whole warehouse from delivered records, and from recorded API pages if asked."""
        pages = self._input("api_pages") if self.options.pages else None
        return self._load(
            partial(
                refresh_warehouse, pages=pages, view_database=self.options.view_database
            )
        )

    def fetch(self) -> RefreshReport:
        """Read the shop's API and refresh the whole warehouse from it. The token comes from SHOPLAKE_API_TOKEN."""
        api = LiveApi(self._connection(), self.options.page_size)
        feeds = list(SHOP_FEEDS.values())
        pages, cut_short = fetch_endpoints(
            self.spark, api, feeds, self.options.max_pages
        )
        report = refresh_warehouse(
            self.warehouse,
            self.as_of,
            pages=pages,
            view_database=self.options.view_database,
            hold_watermarks=cut_short,
        )
        report.findings.extend(
            f"{name} was cut short, so its watermark stays"
            for name in sorted(cut_short)
        )
        return report

    def fetch_erp(self) -> dict[str, int]:
        """Fetch ERP orders by name and load them into bronze and silver. The token comes from SHOPLAKE_API_TOKEN."""
        names = self.spark.read.text(self.options.names).toDF("order_name")
        return erp.load_erp(
            self.warehouse,
            look_up_erp_orders(LiveApi(self._connection()), names),
            self.as_of,
        )

    def daily_load(self) -> dict[str, int]:
        """Run the bronze, silver, gold and check tasks in order."""
        return self._load(daily_load.run_daily_load) | layers.load_gold_items(
            self.warehouse, self.as_of
        )

    def bronze(self) -> dict[str, int]:
        """Append the newly delivered records to bronze."""
        return self._load(daily_load.load_bronze)

    def silver(self) -> dict[str, int]:
        """Clean the new bronze records into silver."""
        return layers.load_silver(self.warehouse, self.as_of)

    def gold(self) -> dict[str, int]:
        """Load the dimensions and both facts from silver."""
        return layers.load_gold(self.warehouse, self.as_of) | layers.load_gold_items(
            self.warehouse, self.as_of
        )

    def check(self) -> None:
        """Fail if bronze is empty or silver lacks more than a tenth of its orders."""
        daily_load.check_load(self.warehouse)

    def updates(self) -> dict[str, int]:
        """Record the versions landed since the last update in the histories, and bring the star up to them."""
        history.record_histories(self.warehouse, self.as_of)
        return updates.apply_updates(self.warehouse, self.as_of)

    def marts(self) -> dict[str, int]:
        """Bring the summary marts up to date with silver."""
        return publishing.refresh_marts(self.warehouse, self.as_of)

    def erp(self) -> dict[str, int]:
        """Load the recorded ERP responses into bronze and silver."""
        return erp.load_erp(self.warehouse, self._input("erp_responses"), self.as_of)

    def raw_sales(self) -> list[str]:
        """Load raw order JSON into its daily sales summary."""
        return raw_sales.load_raw_sales(
            self.warehouse, self._input("raw_orders"), self.as_of
        )

    def replay(self) -> dict[str, int]:
        """Try the shop's dead letters once more, and land the records that are recovered."""
        recovery.replay_dead_letters(self.warehouse)
        return recovery.land_recovered(self.warehouse, self.as_of)

    def archive(self) -> None:
        """Move expired bronze rows and dead letters to their archives."""
        retention.apply_retention(self.warehouse, self.as_of)

    def compact(self) -> dict[str, list[int]]:
        """Merge the small files that streams and frequent loads leave behind. No other job may write meanwhile."""
        compacted = {
            name: retention.compact(self.warehouse.table(name)) for name in TABLES
        }
        return {
            name: partitions for name, partitions in compacted.items() if partitions
        }

    def report(self) -> DataFrame:
        """Show or write a report on the warehouse."""
        return getattr(Reports(self.warehouse, self.options.today), self.options.name)()

    def audit(self) -> DataFrame:
        """List the contracts, rules and keys that the stored tables violate."""
        return audit_warehouse(self.warehouse, utc_now(), self.options.rules)

    def health(self) -> DataFrame:
        """Show the size, freshness and status of every layer table."""
        return health.check_warehouse_health(self.warehouse)

    def runs(self) -> DataFrame:
        """Show the last week's slowest loads of this warehouse."""
        return get_slowest_runs(
            self.warehouse.read("run_log"), utc_now(), over_seconds=0
        )

    def stream(self) -> None:
        """Run a streaming job over the files of its input table, which must be a folder."""
        start, table = STREAMING_JOBS[self.options.job]
        rows = read_parquet_stream(
            self.spark, input_path(self.options.input, table), INPUT_TABLES[table]
        )
        start(self.warehouse, rows, every=self.options.every).awaitTermination()

    def query(self) -> DataFrame:
        """Run a ready-made query on an input folder, and show or write its result."""
        return discover_queries()[self.options.name](self.spark, self.options.input)

    def _connection(self) -> Connection:
        if API_TOKEN_ENV_VAR not in os.environ:
            raise SystemExit(f"set {API_TOKEN_ENV_VAR} to the API's token")
        options = self.options
        return Connection(
            options.url,
            os.environ[API_TOKEN_ENV_VAR],
            options.timeout,
            options.request_delay,
        )

    def _input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.options.input, name)

    def _load[Report](self, load: Callable[..., Report]) -> Report:
        delivered = read_deliveries(self.spark, self.options.input)
        limit = self.options.max_deliveries
        if self.options.incremental or limit is not None:
            return load_increment(self.warehouse, delivered, self.as_of, limit, load)[0]
        return load(self.warehouse, delivered=delivered, as_of=self.as_of)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of a session and an input folder in ``shoplake.queries``, by name."""
    modules = [
        import_module(found.name)
        for found in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in modules
        if module is not queries.common
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    """The commands with their options."""
    source = _build_option_group("--input", required=True, help="the input folder")
    stored = _build_option_group(
        "--warehouse", required=True, help="the warehouse folder"
    )
    timed = _build_option_group(
        "--as-of",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="the time of the run, in UTC",
    )
    incremental = _build_option_group(
        "--incremental",
        action="store_true",
        help="take only deliveries that no run has taken",
    )
    incremental.add_argument(
        "--max-deliveries",
        type=int,
        help="run incrementally, taking at most so many per entity",
    )
    views = _build_option_group(
        "--view-database", help="store the BI views in this database of the catalog"
    )
    output = _build_option_group(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    api = _build_option_group("--url", required=True, help="the base URL of the API")
    api.add_argument(
        "--timeout",
        type=float,
        default=Connection.timeout,
        help="seconds to wait for an answer",
    )
    api.add_argument(
        "--request-delay",
        type=float,
        default=Connection.request_delay,
        help="seconds between requests",
    )

    parser = argparse.ArgumentParser(
        prog="shoplake", description="A commerce data warehouse built from Spark jobs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        method: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=shared, help=method.__doc__, description=method.__doc__
        )
        command.set_defaults(run=method)
        return command

    sample = add(
        Commands.sample,
        timed,
        _build_option_group("--output", required=True, help="a new folder"),
    )
    sample.add_argument("--customers", type=int, default=SampleShop.customer_count)
    sample.add_argument("--products", type=int, default=SampleShop.product_count)
    sample.add_argument("--orders", type=int, default=SampleShop.order_count)
    refresh = add(Commands.refresh, source, stored, timed, incremental, views)
    refresh.add_argument(
        "--pages", action="store_true", help="also load the input folder's api_pages"
    )
    fetch = add(Commands.fetch, api, stored, timed, views)
    fetch.add_argument("--page-size", type=int, default=LiveApi.page_size)
    fetch.add_argument(
        "--max-pages", type=int, help="stop each endpoint after this many pages"
    )
    add(
        Commands.fetch_erp,
        api,
        stored,
        timed,
        _build_option_group(
            "--names", required=True, help="a text file of order names"
        ),
    )
    for method in (Commands.daily_load, Commands.bronze):
        add(method, source, stored, timed, incremental)
    for method in (
        Commands.silver,
        Commands.gold,
        Commands.updates,
        Commands.marts,
        Commands.replay,
        Commands.archive,
    ):
        add(method, stored, timed)
    for method in (Commands.erp, Commands.raw_sales):
        add(method, source, stored, timed)
    for method in (Commands.check, Commands.compact, Commands.health, Commands.runs):
        add(method, stored)
    report = add(
        Commands.report,
        stored,
        output,
        _build_option_group("name", choices=REPORT_NAMES),
    )
    report.add_argument(
        "--today",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="the date of the report",
    )
    audit = add(Commands.audit, stored, output)
    audit.add_argument(
        "--rules",
        type=read_rules,
        default=DEFAULT_RULES,
        help="a JSON file of rules for raw orders",
    )
    stream = add(
        Commands.stream,
        source,
        stored,
        _build_option_group("job", choices=STREAMING_JOBS),
    )
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute", instead of until drained',
    )
    query = add(Commands.query, source, output)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print what it reports. A failure ends the process with a non-zero status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shoplake").setLevel(logging.INFO)
    commands = Commands(SparkSession.getActiveSession() or build_session(), options)
    is_load = commands.warehouse and commands.as_of
    result = (
        _run_with_logging(commands, options.run) if is_load else options.run(commands)
    )
    if isinstance(result, DataFrame) and getattr(options, "output", None):
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=40)
    elif result:
        pprint(result, sort_dicts=False, width=120)


def _build_option_group(name: str, **settings: object) -> argparse.ArgumentParser:
    group = argparse.ArgumentParser(add_help=False)
    group.add_argument(name, **settings)
    return group


def _run_with_logging(
    commands: Commands, command: Callable[[Commands], object]
) -> object:
    with logged_run(commands.warehouse, command.__name__) as run:
        result = command(commands)
        rows = result.rows_added if isinstance(result, RefreshReport) else result
        run.records_processed = sum(rows.values()) if isinstance(rows, dict) else None
    return result
