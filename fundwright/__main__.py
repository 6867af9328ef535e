"""Run a job or show a query: `python -m fundwright <command> ...`, or this file with `spark-submit`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fundwright.jobs import (
    clean,
    dashboard,
    feed,
    performance,
    profile,
    refresh,
    risk,
    summary,
    warehouse,
)
from fundwright.jobs.delivery import validate_delivery
from fundwright.jobs.increment import apply_delivery
from fundwright.jobs.standing_reports import publish_reports, read_report_metrics
from fundwright.operators.frames import create_report_df
from fundwright.plans.catalog import all_queries
from fundwright.session import session_builder
from fundwright.sources.parquet_files import write_table
from fundwright.sources.raw import RawSources
from fundwright.sources.retention import Retention
from fundwright.sources.schemas import EXTRACTS
from fundwright.sources.versions import Versions
from fundwright.streaming import prices, transactions
from fundwright.streaming.arrivals import read_raw_stream
from fundwright.tables import read_tables

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_STREAMS = {
    "nav": ("nav_history", prices.upsert_nav),
    "quotes": ("nav_feed", prices.track_quotes),
    "volume": ("investor_transactions", transactions.track_monthly_volume),
    "flows": ("investor_transactions", transactions.track_scheme_flows),
    "streaks": ("investor_transactions", transactions.track_sip_streaks),
}


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile, clean, load, analyse and report; resumes a run that was stopped."""
    return refresh.full_refresh(
        spark,
        args.source,
        args.output,
        skip_profile=args.skip_profile,
        strict=args.strict,
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Describe every CSV table in a raw folder."""
    return profile.profile_sources(spark, args.source, args.output)["source_profile"]


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the ten raw CSV extracts into processed CSV tables."""
    return clean.clean_sources(spark, args.source, args.output, strict=args.strict)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load, check and publish the warehouse."""
    return warehouse.load_warehouse(spark, args.source, args.output, strict=args.strict)


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split one dataset's CSV file, or folder of files, into accepted and quarantined records."""
    screened = validate_delivery(
        spark, args.source, args.dataset, args.output, strict=args.strict
    )
    return screened.quarantined.groupBy("reject_reason").count()


def _increment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a delivery of prices, transactions or asset reports to the warehouse and its reports."""
    return (
        apply_delivery(spark, args.source, args.output)
        .groupBy("table_name", "change_type")
        .count()
    )


def _standing_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the ten standing reports of the warehouse in the given folder."""
    return (
        read_report_metrics(publish_reports(spark, args.source))
        .groupBy("report")
        .count()
    )


def _expired(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the data of the warehouse or streamed table in the given folder that nobody can need any more."""
    folders = Retention(args.keep, timedelta(hours=args.grace_hours)).expired(
        Versions(spark, args.source)
    )
    listing = create_report_df(spark, [[folder] for folder in folders], "folder STRING")
    return write_table(listing, args.save_in, "expired") if args.save_in else listing


def _risk(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the risk, investor and concentration tables."""
    report = risk.run_risk_analytics(spark, args.source, args.output)["risk_report"]
    return report.orderBy("var_95_daily_return_pct")


def _scorecard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the fund scorecard, the regression report and the tracking errors."""
    card = performance.run_performance_analytics(
        spark, args.source, args.output, strict=args.strict
    )["fund_scorecard"]
    return card.select("score_rank", "amfi_code", "scheme_name", "fund_score").orderBy(
        "score_rank"
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the tables behind the dashboard."""
    return dashboard.export_dashboard(spark, args.source, args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the executive summary and the leaderboards."""
    return summary.write_report(spark, args.source, args.output)["leaderboards"]


def _extract_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one CSV extract per scheme from landed price responses."""
    return feed.write_extracts(
        spark, RawSources(spark, args.source)["nav_feed"], args.output
    )


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge landed price responses into the stored price history."""
    tables = read_tables(spark, args.source)
    return (
        feed.merge_feed(spark, tables.nav, tables.raw["nav_feed"], args.output)
        .groupBy("merge_action")
        .count()
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from a folder of arriving Parquet files."""
    dataset, start = _STREAMS[args.table]
    if (args.table == "flows") != (args.prices is not None):
        raise ValueError("--prices goes with the flows table, and only with it")
    priced = {"prices": read_tables(spark, args.prices).prices} if args.prices else {}
    arrivals = read_raw_stream(spark, dataset, args.source, args.files_per_batch)
    return start(arrivals, table_dir=args.output, every=args.every, **priced).finish()


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the three schemes with the best Sharpe ratio for a risk appetite."""
    return risk.recommend(spark, args.source, args.appetite).orderBy("pick_rank")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the result of a ready-made query, and optionally save it."""
    result = all_queries()[args.name](spark, args.source)
    return write_table(result, args.save_in, args.name) if args.save_in else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundwright", description="Mutual-fund analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, *, writes: bool = True, strict: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument("source", help="folder to read")
        if writes:
            command.add_argument("output", help="folder to write to")
        if strict:
            command.add_argument(
                "--strict", action="store_true", help="stop on invalid data"
            )
        command.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows of the result to print",
        )
        return command

    add(_refresh, strict=True).add_argument("--skip-profile", action="store_true")
    for run in (_clean, _load, _scorecard):
        add(run, strict=True)
    add(_screen, strict=True).add_argument("dataset", choices=EXTRACTS)
    for run in (
        _profile,
        _increment,
        _risk,
        _dashboard,
        _report,
        _extract_feed,
        _merge_feed,
    ):
        add(run)
    add(_standing_reports, writes=False)
    expired = add(_expired, writes=False)
    expired.add_argument(
        "--keep", type=int, default=Retention.versions, help="newest versions to keep"
    )
    expired.add_argument(
        "--grace-hours",
        type=float,
        default=24,
        help="how long a replaced version stays readable",
    )
    expired.add_argument(
        "--save-in",
        metavar="FOLDER",
        help="also write the list to FOLDER/expired as Parquet",
    )
    stream = add(_stream)
    stream.add_argument("table", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running, with a batch this often, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--prices", help="folder that holds the raw price history")
    add(_recommend, writes=False).add_argument("appetite", help="Low, Moderate or High")
    query = add(_query, writes=False)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--save-in",
        metavar="FOLDER",
        help="also write the result to FOLDER/<name> as Parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result. Missing or invalid input ends it with a message."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fundwright").setLevel(logging.INFO)
    try:
        args.run(session_builder().getOrCreate(), args).show(args.show, truncate=60)
    except ValueError as error:
        parser.exit(1, f"fundwright: {error}\n")


if __name__ == "__main__":
    main()
