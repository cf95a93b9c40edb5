"""The command line: `python -m icelane <command>`, or the same through spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame

from icelane.method import COMPONENT_COLUMNS, SCORED_YEARS, WEIGHTS, Method, YearRange
from icelane.plans.dashboard.analysis import analysis_run
from icelane.plans.dashboard.published import publish_datasets
from icelane.plans.dashboard.refresh import raw_to_dashboard
from icelane.plans.dashboard.relational import (
    database_refresh,
    export_views,
    score_database,
)
from icelane.plans.dashboard.views import publish_views
from icelane.plans.load.feeds import load_all
from icelane.plans.load.schema import (
    import_initial_tables,
    refresh_lookup_tables,
    migrate_tables,
    prepare_tables,
)
from icelane.plans.reports import REPORTS
from icelane.plans.routes.repair import route_table_repair
from icelane.plans.scoring.rescore import load_cargo_and_rescore
from icelane.plans.scoring.score_table import metrics_deduplicate, store_scores
from icelane.session import build_session
from icelane.sources.catalog import (
    ALL_TABLES,
    CARGO_REPORTS,
    ICE_FILES,
    LOOKUP_TABLES,
    STORED_TABLES,
)
from icelane.sources.csv_files import write_csv
from icelane.sources.database import Database
from icelane.sources.landing import read_landed_files
from icelane.sources.store import Store
from icelane.sources.tables import Source, has_table, read_as_written, read_table
from icelane.streaming.cargo import (
    stream_cargo_load,
    stream_feed_health,
    stream_trade_index,
)
from icelane.streaming.ice import stream_ice_alerts, stream_ice_load
from icelane.streaming.routes import stream_route_comparison, stream_route_pairing
from icelane.streaming.runner import Pace

Command = Callable[[Store, argparse.Namespace], DataFrame | None]

STREAMS = {
    "ice": stream_ice_load,
    "ice-alerts": stream_ice_alerts,
    "cargo": stream_cargo_load,
    "trade-index": stream_trade_index,
    "feed-health": stream_feed_health,
    "route-comparison": stream_route_comparison,
    "route-pairing": stream_route_pairing,
}


def _snapshot_existing_tables(store: Store) -> dict[str, DataFrame]:
    return store.snapshot(spec for spec in ALL_TABLES if store.table(spec).exists())


def _build_source(store: Store, args: argparse.Namespace) -> Source:
    """The input folder, with the landed CSV files as its ice feed if a folder of them is given."""
    if not args.ice_folder:
        return args.input
    spark = store.spark
    present = (spec for spec in ALL_TABLES if has_table(spark, args.input, spec))
    tables = {spec.name: read_as_written(spark, args.input, spec) for spec in present}
    return {**tables, ICE_FILES.name: read_landed_files(spark, args.ice_folder)}


def setup(store: Store, args: argparse.Namespace) -> None:
    """Create or migrate the stored tables, and copy in those of the input folder."""
    refresh_lookup_tables(store)
    prepare_tables(store, args.run_time)
    import_initial_tables(store)


def load(store: Store, args: argparse.Namespace) -> DataFrame:
    """Load the ice, cargo and route feeds."""
    refresh_lookup_tables(store)
    balance = load_all(
        store.spark, _build_source(store, args), store.root, args.run_time
    )
    import_initial_tables(store)
    return balance


def score(store: Store, args: argparse.Namespace) -> None:
    """Score all corridors and store the scores, in the store or in a relational database."""
    method = Method(args.years, args.weights)
    if args.jdbc_url:
        score_database(store.spark, Database(args.jdbc_url), args.run_time, method)
    else:
        store_scores(store, args.run_time, method)


def revise(store: Store, args: argparse.Namespace) -> None:
    """Load only the cargo reports, and rescore only the corridors that they change."""
    migrate_tables(store, args.run_time)
    reports = read_table(store.spark, args.input, CARGO_REPORTS)
    load_cargo_and_rescore(
        store, reports, args.run_time, Method(args.years, args.weights)
    )


def refresh(store: Store, args: argparse.Namespace) -> DataFrame:
    """Load, score, and give the dashboard; in a database, load the routes and give the scores."""
    feeds = _build_source(store, args)
    method = Method(args.years, args.weights)
    if args.jdbc_url:
        return database_refresh(
            store.spark, feeds, Database(args.jdbc_url), args.run_time, method
        )
    refresh_lookup_tables(store)
    dashboard = raw_to_dashboard(store.spark, feeds, store.root, args.run_time, method)
    import_initial_tables(store)
    return dashboard


def repair(store: Store, args: argparse.Namespace) -> DataFrame:
    """Remove repeated rows from the score table, and list the keys that had any."""
    migrate_tables(store, args.run_time)
    return metrics_deduplicate(store.spark, store.initial, store.root).filter(
        "versions > 1"
    )


def verify(store: Store, args: argparse.Namespace) -> DataFrame:
    """Make the input's mended and verified legs the store's routes, and count them by status."""
    return (
        route_table_repair(store.spark, args.input, store.root)
        .groupBy("status")
        .count()
    )


def analyse(store: Store, args: argparse.Namespace) -> None:
    """Write every dataset behind the charts, each to its own folder."""
    analysis_run(store.spark, store.initial, store.root, args.output).show(
        truncate=False
    )


def report(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run one report."""
    return REPORTS[args.name](store.spark, _snapshot_existing_tables(store))


def sql(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run a query over the tables and the two dashboard views."""
    tables = _snapshot_existing_tables(store)
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
    publish_views(store.spark, tables)
    return store.spark.sql(args.query)


def stream(store: Store, args: argparse.Namespace) -> DataFrame:
    """Follow a feed as its files arrive."""
    stamps = (
        {"run_time": args.run_time} if STREAMS[args.name] is stream_cargo_load else {}
    )
    pace = Pace(args.interval, args.files_per_batch)
    return STREAMS[args.name](store.spark, args.input, store.root, pace, **stamps)


def publish(store: Store, args: argparse.Namespace) -> None:
    """Publish both dashboard views and the scores, in the store or in a relational database."""
    if args.jdbc_url:
        export_views(
            store.spark, _snapshot_existing_tables(store), Database(args.jdbc_url)
        )
    else:
        publish_datasets(store)


def compact(store: Store, args: argparse.Namespace) -> None:
    """Rewrite the stored tables clustered and sorted, so they are smaller and quicker to read."""
    migrate_tables(store, args.run_time)
    for spec in STORED_TABLES:
        store.table(spec).compact()


def superseded(store: Store, args: argparse.Namespace) -> None:
    """List the old table versions, which may be expired once no job reads them."""
    for spec in (*STORED_TABLES, *LOOKUP_TABLES):
        for folder in store.table(spec).superseded():
            print(folder)


def year_range(text: str) -> YearRange:
    first, last = text.split("-")
    return YearRange(int(first), int(last))


def weights(text: str) -> dict[str, Decimal]:
    values = [Decimal(str(float(part))) for part in text.split(",")]
    return dict(
        Method(weights=dict(zip(COMPONENT_COLUMNS, values, strict=True))).weights
    )


def _add_job_argument(
    options: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> None:
    """Let the user pick one of the jobs by name, and say in the help what each does."""
    options.add_argument(
        "name", choices=jobs, metavar="name", help="one of those listed below"
    )
    options.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    stamping = argparse.ArgumentParser(add_help=False)
    stamping.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the time stamped on written rows (default: now, in UTC); repeat it on a restart",
    )
    scoring = argparse.ArgumentParser(add_help=False)
    scoring.add_argument(
        "--years", type=year_range, default=SCORED_YEARS, metavar="FIRST-LAST"
    )
    scoring.add_argument(
        "--weights", type=weights, default=WEIGHTS, metavar="ICE,TRADE,ROUTE,GEO"
    )
    relational = argparse.ArgumentParser(add_help=False)
    relational.add_argument(
        "--jdbc-url", help="a relational database to write to, not the store"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="a new folder for the result (default: show its first rows)"
    )
    result.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    parser = argparse.ArgumentParser(
        prog="icelane", description="Score polar sea corridors."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, required: Sequence[str], *shared: argparse.ArgumentParser
    ):
        text = command.__doc__
        options = commands.add_parser(
            command.__name__, help=text, description=text, parents=shared
        )
        options.formatter_class = argparse.RawDescriptionHelpFormatter
        options.add_argument(
            "--store", required="store" in required, help="the store's folder"
        )
        options.add_argument(
            "--input",
            required="input" in required,
            help="a folder of <table>.parquet: the feeds, and tables that the store lacks",
        )
        options.set_defaults(command=command)
        return options

    add(setup, ["store"], stamping)
    for loader in (
        add(load, ["store", "input"], stamping, result),
        add(refresh, ["input"], stamping, scoring, relational, result),
    ):
        loader.add_argument(
            "--ice-folder", help="take the ice feed from <region>/<name>.csv here"
        )
    add(score, [], stamping, scoring, relational)
    add(verify, ["store", "input"], result)
    add(revise, ["store", "input"], stamping, scoring)
    add(repair, ["store"], stamping, result)
    add(analyse, []).add_argument(
        "--output", required=True, help="the folder for the reports"
    )
    _add_job_argument(add(report, [], result), REPORTS)
    add(sql, [], result).add_argument("query")
    streaming = add(stream, ["store", "input"], stamping, result)
    _add_job_argument(streaming, STREAMS)
    streaming.add_argument(
        "--interval", help="keep running, like '1 minute' (default: catch up and stop)"
    )
    streaming.add_argument("--files-per-batch", type=int)
    add(publish, [], relational)
    add(compact, ["store"], stamping)
    add(superseded, ["store"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "jdbc_url" in args:
        if not (args.store or args.jdbc_url):
            parser.error("give --store or --jdbc-url")
    elif not (args.store or args.input):
        parser.error("give --store, --input or both")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("icelane").setLevel(logging.INFO)

    result = args.command(Store(build_session(), args.store, args.input), args)
    if result is None:
        return
    if not args.output:
        result.show(truncate=False)
    elif args.format == "csv":
        write_csv(result, args.output, mode="errorifexists")
    else:
        result.write.parquet(args.output)
