"""Run a job against a warehouse of market prices and company filings."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tapehouse import Landing, Warehouse
from tapehouse.errors import TapehouseError
from tapehouse.functions.dates import utc_now
from tapehouse.operators.filing_index import (
    DATE_FORMATS,
    FIRST_YEAR,
    RECOVERY_DATE_FORMATS,
)
from tapehouse.plans import (
    data_tests,
    dimensions,
    filings,
    models,
    prices,
    research,
    runs,
)
from tapehouse.queries.catalog import QUERIES
from tapehouse.research import breakout
from tapehouse.session import build_session
from tapehouse.sources.landing import FILES_PER_BATCH
from tapehouse.streaming import loads, monitors
from tapehouse.tables import COMPANIES, FILING_INDEX, SYMBOLS

log = logging.getLogger(__name__)

_APPEND_TABLES = {
    table.name: table
    for table in (loads.STREAMED_PRICES, FILING_INDEX, loads.STREAMED_FILINGS)
}

# Maps each stream name to its (streaming job, source reader) pair.
_STREAMS = {
    "prices": (loads.stream_prices, Landing.stream_price_feed),
    "index": (loads.stream_index, Landing.stream_index_lines),
    "filings": (loads.stream_filings, Landing.stream_filing_bodies),
    "feed-quality": (monitors.stream_feed_quality, Landing.stream_price_feed),
    "feed-hours": (monitors.stream_feed_hours, Landing.stream_price_feed),
    "latest-bars": (monitors.stream_latest_bars, Landing.stream_price_feed),
    "fetch-outages": (monitors.stream_fetch_outages, Landing.stream_filing_bodies),
}

_OPTIONS = {
    "--as-of": dict(
        type=date.fromisoformat, help="the day to run for (default: today in UTC)"
    ),
    "--run-time": dict(
        type=datetime.fromisoformat, help="the download time to record (default: now)"
    ),
    "--from-year": dict(
        type=int, default=FIRST_YEAR, help="the first year of the index to load"
    ),
    "--repair": dict(
        action="store_true", help="also reload absent quarters and the latest one"
    ),
    "--seed": dict(
        help="the seed's file or folder (default: under the warehouse's seeds/)"
    ),
    "--seed-folder": dict(
        required=True, help="the folder for dim_ticker.csv and dim_cik.csv"
    ),
    "--folder": dict(
        required=True, help="the folder with one CSV file for each symbol"
    ),
    "--date-format": dict(
        action="append", help="a way of writing index dates, such as MM/dd/yyyy"
    ),
    "--entry-bars": dict(
        type=int, default=breakout.ENTRY_BARS, help="the look-back for buying"
    ),
    "--exit-bars": dict(
        type=int, default=breakout.EXIT_BARS, help="the look-back for selling"
    ),
    "--trade-cost": dict(
        type=float, default=breakout.TRADE_COST, help="the share lost on each trade"
    ),
    "--select": dict(
        action="append", choices=models.MODEL_INPUTS, help="build only this model"
    ),
    "--strict": dict(
        action="store_true", help="skip a model whose inputs fail their tests"
    ),
    "--every": dict(help='keep polling at this interval, such as "5 minutes"'),
    "--files-per-batch": dict(
        type=int, default=FILES_PER_BATCH, help="the size of a batch"
    ),
    "--output": dict(
        help="a new folder for the result as Parquet (default: show the first rows)"
    ),
    "stream": dict(choices=_STREAMS),
    "query": dict(choices=QUERIES, metavar="query", help="one of those listed below"),
    "table": dict(choices=_APPEND_TABLES),
}


@dataclass(frozen=True)
class _Command:
    summary: str
    options: Sequence[str]
    run: Callable[[argparse.Namespace], object]
    details: str | None = None


def _load_symbols(args: argparse.Namespace) -> DataFrame:
    seed_path = args.seed or dimensions.default_seed_path(args.warehouse, SYMBOLS)
    dimensions.ensure_symbol_seed(args.landing, seed_path)
    return dimensions.load_symbols(args.warehouse, seed_path)


def _export_companies(args: argparse.Namespace) -> str:
    seed_path = args.seed or dimensions.default_seed_path(args.warehouse, COMPANIES)
    return dimensions.export_company_seed(args.landing, seed_path)


def _recover_index(args: argparse.Namespace) -> dict[str, int]:
    date_formats = args.date_format or RECOVERY_DATE_FORMATS
    outcomes_df = filings.recover_rejected_lines(
        args.warehouse, args.landing, date_formats
    )
    return dict(sorted(outcomes_df.groupBy("outcome").count().collect()))


def _run_stream(args: argparse.Namespace) -> None:
    job_fn, reader_fn = _STREAMS[args.stream]
    if args.stream == "index":
        job_fn = partial(job_fn, date_formats=args.date_format or DATE_FORMATS)
    job_fn(
        args.warehouse, reader_fn(args.landing, args.files_per_batch), every=args.every
    ).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    query = QUERIES[args.query]
    time_params = inspect.signature(query).parameters.keys() & {"as_of", "run_time"}
    query = partial(query, **{name: getattr(args, name) for name in time_params})
    result_df = query(args.warehouse.spark, args.warehouse.root)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _compact(args: argparse.Namespace) -> list[str]:
    table = _APPEND_TABLES[args.table]
    args.warehouse.compact(table)
    return args.warehouse.superseded_folders(table)


_COMMANDS = {
    "bootstrap": _Command(
        "build and test all eight tables from the landed files",
        ["--as-of", "--run-time"],
        lambda args: str(
            runs.bootstrap(args.warehouse, args.landing, args.as_of, args.run_time)
        ),
    ),
    "refresh-dimensions": _Command(
        "publish both seeds as single files, load them and rebuild the crosswalk",
        ["--seed-folder"],
        lambda args: runs.refresh_dimensions(
            args.warehouse, args.landing, args.seed_folder
        ),
    ),
    "refresh-prices": _Command(
        "load new bars, then rebuild the quality table",
        ["--as-of"],
        lambda args: runs.refresh_prices(args.warehouse, args.landing, args.as_of),
    ),
    "refresh-filings": _Command(
        "load companies and the index, rebuild the queue and store its documents",
        ["--as-of", "--run-time"],
        lambda args: runs.refresh_filings(
            args.warehouse, args.landing, args.as_of, args.run_time
        ),
    ),
    "symbols": _Command(
        "load the symbol seed, first building it from the listings if need be",
        ["--seed"],
        _load_symbols,
    ),
    "companies": _Command(
        "replace the company table from the JSON files",
        [],
        lambda args: dimensions.load_companies(args.warehouse, args.landing),
    ),
    "export-companies": _Command(
        "write the company JSON as a CSV seed", ["--seed"], _export_companies
    ),
    "prices": _Command(
        "extend each listed symbol's history from the feed",
        ["--as-of"],
        lambda args: prices.ingest_prices(
            args.warehouse, args.landing.price_feed(), args.as_of
        ),
    ),
    "vendor-files": _Command(
        "extend the histories from plain vendor downloads, one file for each symbol",
        ["--folder", "--as-of"],
        lambda args: prices.ingest_vendor_files(
            args.warehouse, args.folder, args.as_of
        ),
    ),
    "backfill-prices": _Command(
        "fill holes in the stored histories from the feed",
        [],
        lambda args: prices.backfill_prices(args.warehouse, args.landing.price_feed()),
    ),
    "merge-prices": _Command(
        "apply the whole feed, corrections included",
        [],
        lambda args: prices.merge_prices(args.warehouse, args.landing.price_feed()),
    ),
    "validate-bars": _Command(
        "split the stored bars into a clean table and a quarantine",
        [],
        lambda args: prices.quarantine_bad_bars(args.warehouse),
    ),
    "price-versions": _Command(
        "rebuild the point-in-time history of closes",
        [],
        lambda args: prices.build_close_versions(
            args.warehouse, args.landing.price_feed()
        ),
    ),
    "rescore": _Command(
        "add late bars, and update the quality of only their tickers",
        ["--as-of"],
        lambda args: prices.backfill_and_rescore(
            args.warehouse, args.landing.price_feed(), args.as_of
        ),
    ),
    "quality": _Command(
        "rebuild and test the quality table",
        ["--as-of"],
        lambda args: models.build_quality(args.warehouse, args.as_of),
    ),
    "index": _Command(
        "load the pending quarters of the filing index",
        ["--as-of", "--from-year", "--repair", "--date-format"],
        lambda args: filings.ingest_index(
            args.warehouse,
            args.landing,
            args.as_of,
            args.from_year,
            args.repair,
            args.date_format or DATE_FORMATS,
        ),
    ),
    "audit-index": _Command(
        "quarantine the lines of the landed index files that cannot be loaded",
        ["--date-format"],
        lambda args: filings.audit_index_files(
            args.warehouse, args.landing, args.date_format or DATE_FORMATS
        ).show(truncate=False),
    ),
    "recover-index": _Command(
        "add the entries of rejected index lines that a more lenient reading can save",
        ["--date-format"],
        _recover_index,
    ),
    "filings": _Command(
        "store the queued documents that have been downloaded",
        ["--run-time"],
        lambda args: filings.ingest_filings(
            args.warehouse, args.landing.filing_bodies(), args.run_time
        ),
    ),
    "recover-filings": _Command(
        "store downloaded reports that another of the same day hid from the queue",
        ["--run-time"],
        lambda args: filings.recover_hidden_filings(
            args.warehouse, args.landing.filing_bodies(), args.run_time
        ),
    ),
    "models": _Command(
        "test their inputs, then rebuild the crosswalk, the quality table and the queue",
        ["--as-of", "--select", "--strict"],
        lambda args: models.build_models(
            args.warehouse, args.as_of, args.select, args.strict
        ),
    ),
    "backtest": _Command(
        "store the trades of the breakout strategy, and show the end of its equity curve",
        ["--entry-bars", "--exit-bars", "--trade-cost"],
        lambda args: research.backtest_breakout(
            args.warehouse,
            args.landing.corporate_actions(),
            args.entry_bars,
            args.exit_bars,
            args.trade_cost,
        ).tail(1),
    ),
    "test": _Command(
        "run the data tests; the exit status is 1 if any fails",
        [],
        lambda args: data_tests.run_data_tests(args.warehouse),
    ),
    "stream": _Command(
        "process newly landed files until there are no more",
        ["stream", "--every", "--files-per-batch"],
        _run_stream,
    ),
    "query": _Command(
        "run a ready-made query over the warehouse folder, changing nothing in it",
        ["query", "--as-of", "--run-time", "--output"],
        _run_query,
        "\n".join(
            f"  {name:30}{inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
    ),
    "compact": _Command(
        "rewrite a table as one folder, and list the folders that are no longer needed",
        ["table"],
        _compact,
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    now = utc_now()
    parser = argparse.ArgumentParser(prog="tapehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.summary,
            description=command.summary,
            epilog=command.details,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
        subparser.add_argument(
            "--landing", help="the folder of landed files (default: the same)"
        )
        for option in command.options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(as_of=now.date(), run_time=now)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected subcommand, print its result and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"tapehouse {args.command}")
    args.landing = Landing(spark, args.landing or args.warehouse)
    args.warehouse = Warehouse(spark, args.warehouse)
    try:
        outcome = _COMMANDS[args.command].run(args)
    except TapehouseError as error:
        log.error("%s", error)
        return 1
    for line in _format_outcome(outcome):
        print(line)
    return 1 if isinstance(outcome, data_tests.RuleReport) and not outcome.passed else 0


def _format_outcome(outcome: object) -> list[object]:
    if isinstance(outcome, DataFrame):
        return [f"{outcome.count()} rows written"]
    if isinstance(outcome, list):
        return outcome
    return [] if outcome is None else [outcome]
