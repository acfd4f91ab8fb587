"""The jobs as commands over a lake: ``python -m wattlake --lake <folder> <command>``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattlake import __version__
from wattlake.errors import ArgumentError, MissingColumnsError
from wattlake.jobs import dashboard, export, ingest, reports
from wattlake.selection import DEFAULT_QUERY_LIMIT, DEFAULT_ZONE, DEFAULT_ZONES
from wattlake.session import session_builder
from wattlake.sources.inputs import read_table, read_tables
from wattlake.sources.lake import Lake
from wattlake.sources.landing import read_json_folder

EXIT_OK, EXIT_NO_DATA, EXIT_REFUSED = 0, 1, 2


def _print_rows(rows: DataFrame) -> int:
    """Print and count tab-separated rows, holding one partition in memory at a time."""
    count = 0
    for count, row in enumerate(rows.toLocalIterator(), start=1):
        if count == 1:
            print(*rows.columns, sep="\t")
        print(*("" if value is None else value for value in row), sep="\t")
    return count


def _exit_code(has_data: bool) -> int:
    if not has_data:
        print("no data", file=sys.stderr)
    return EXIT_OK if has_data else EXIT_NO_DATA


def _finish_load(report: ingest.LoadReport) -> int:
    _print_rows(report.problems.select("message"))
    print(f"{report.rows_written} rows written, {report.problem_count} inputs skipped")
    return EXIT_OK


def _finish_export(result: export.Export) -> int:
    if result.folder:
        print(f"{result.row_count} rows exported to {result.folder}")
    return _exit_code(result.row_count > 0)


def _init(lake: Lake, _: argparse.Namespace) -> int:
    """Create the lake's folders and its empty price table."""
    lake.initialise()
    print(lake.bronze_dir, lake.silver_dir, lake.gold_dir, sep="\n")
    return EXIT_OK


def _ingest(lake: Lake, args: argparse.Namespace) -> int:
    """Land, clean and upsert fetched answers."""
    fetches, zones = read_tables(
        lake.spark, args.inputs, "price_fetches", "bidding_zones"
    )
    return _finish_load(
        ingest.ingest(
            lake, fetches, args.start, args.end, args.zones, args.save_bronze, zones
        )
    )


def _replay(lake: Lake, args: argparse.Namespace) -> int:
    """Upsert the landed payloads again, or those in a folder of JSON files."""
    files = (
        read_json_folder(lake.spark, args.folder)
        if args.folder
        else lake.bronze.files()
    )
    return _finish_load(ingest.replay(lake.store, files))


def _upsert(lake: Lake, args: argparse.Namespace) -> int:
    """Apply typed batches of new and corrected prices."""
    batches = read_table(lake.spark, args.inputs, "price_batches")
    return _finish_load(ingest.upsert_batches(lake.store, batches))


def _query(lake: Lake, args: argparse.Namespace) -> int:
    """Show the first stored prices of some zones and dates."""
    report = reports.query(lake.store, args.zones, args.start, args.end, args.limit)
    _print_rows(report.rows.drop("nok_per_kwh", "eur_per_kwh"))
    return _exit_code(report.has_data)


def _summary(lake: Lake, _: argparse.Namespace) -> int:
    """Show each zone's row count, date range and mean prices."""
    report = reports.summary(lake.store)
    _print_rows(report.rows)
    return _exit_code(report.has_data)


def _backtest(lake: Lake, args: argparse.Namespace) -> int:
    """Show the walk-forward errors of the week-earlier forecast."""
    report = reports.backtest(lake.store, args.zone, args.start, args.end)
    evaluated = _print_rows(report.rows)
    _print_rows(report.skipped)
    return _exit_code(evaluated > 0)


def _export(lake: Lake, args: argparse.Namespace) -> int:
    """Write stored prices as CSV or Parquet."""
    selection = args.zones, args.start, args.end
    return _finish_export(
        export.export(lake.store, lake.gold_dir, *selection, args.fmt, args.out)
    )


def _dashboard(lake: Lake, args: argparse.Namespace) -> int:
    """Publish the dashboard's panels for every market area."""
    zones = read_table(lake.spark, args.inputs, "bidding_zones")
    report = dashboard.refresh_dashboard(lake.store, zones, lake.gold_dir)
    print(f"panels published under {lake.gold_dir}/{dashboard.DASHBOARD}")
    return _exit_code(report.has_data)


def _view(lake: Lake, args: argparse.Namespace) -> int:
    """Show one panel of the dashboard for some zones and dates."""
    zones = read_table(lake.spark, args.inputs, "bidding_zones")
    view = dashboard.view(lake.store, zones, args.zones, args.start, args.end)
    _print_rows(view.panel(args.panel))
    return _exit_code(view.has_data)


def _download(lake: Lake, args: argparse.Namespace) -> int:
    """Write the dashboard's CSV download of some zones and dates."""
    zones = read_table(lake.spark, args.inputs, "bidding_zones")
    return _finish_export(
        export.download(
            lake.store, zones, lake.gold_dir, args.start, args.end, args.zones
        )
    )


def _problems(lake: Lake, _: argparse.Namespace) -> int:
    """List every input and record that loads have left out."""
    print(f"{_print_rows(lake.store.problems.read().orderBy('input', 'seq'))} problems")
    return EXIT_OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattlake", description="Hourly spot prices on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run, *, inputs=False, zones=None, dates=None
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        options.set_defaults(run=run)
        if inputs:
            options.add_argument(
                "--inputs", required=True, help="folder of the input tables"
            )
        if zones:
            options.add_argument(
                "--zones", default=zones, help="comma-separated zone codes"
            )
        if dates:
            options.add_argument(
                "--start", required=dates == "required", help="YYYY-MM-DD"
            )
            options.add_argument(
                "--end", required=dates == "required", help="YYYY-MM-DD, included"
            )
        return options

    command(_init)
    ingesting = command(_ingest, inputs=True, zones=DEFAULT_ZONES, dates="required")
    ingesting.add_argument(
        "--save-bronze", action=argparse.BooleanOptionalAction, default=True
    )
    command(_replay).add_argument(
        "--folder", help="loose JSON files instead of the bronze layer"
    )
    command(_upsert, inputs=True)
    querying = command(_query, zones=DEFAULT_ZONE, dates="required")
    querying.add_argument(
        "--limit", type=int, default=DEFAULT_QUERY_LIMIT, help="0 for all rows"
    )
    command(_summary)
    command(_backtest, dates="optional").add_argument(
        "--zone", help="every zone if omitted"
    )
    exporting = command(_export, zones=DEFAULT_ZONES, dates="optional")
    exporting.add_argument("--fmt", default="csv", help="csv or parquet")
    exporting.add_argument("--out", help="named after the zones and dates if omitted")
    command(_dashboard, inputs=True)
    panels = [*dashboard.PANELS, *dashboard.DETAIL_PANELS, dashboard.STORE_SUMMARY]
    viewing = command(_view, inputs=True, zones=DEFAULT_ZONES, dates="optional")
    viewing.add_argument("--panel", choices=panels, default="headline_figures")
    command(_download, inputs=True, zones=DEFAULT_ZONES, dates="optional")
    command(_problems)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, or 1 if there was no data, or 2 if the input was refused."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(Lake(session_builder().getOrCreate(), args.lake), args)
    except (ArgumentError, MissingColumnsError) as refusal:
        print(refusal, file=sys.stderr)
        return EXIT_REFUSED
