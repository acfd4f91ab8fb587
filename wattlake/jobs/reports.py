"""Read-only query, summary and backtest commands for a price store or DataFrame."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from wattlake.errors import ArgumentError
from wattlake.functions.times import WEEK_HOURS
from wattlake.operators import backtest as backtests
from wattlake.operators import summaries
from wattlake.schemas import PRICE_KEY
from wattlake.selection import (
    DEFAULT_QUERY_LIMIT,
    DateArg,
    Selection,
    ZonesArg,
    parse_date,
)
from wattlake.sources.store import Prices, select_prices

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A command's result rows, and whether any stored prices matched."""

    rows: DataFrame
    has_data: bool

    def __post_init__(self):
        if not self.has_data:
            log.warning("no data: no stored price matches")


@dataclass(frozen=True)
class BacktestReport(Report):
    """Backtest results. ``skipped`` lists zones with no data or too little for a single fold."""

    skipped: DataFrame


def filter_prices(
    prices: Prices, zones: ZonesArg = None, start: DateArg = None, end: DateArg = None
) -> DataFrame:
    """Filter prices by zone and inclusive UTC date range, sorted by zone and time."""
    return select_prices(prices, Selection.parse(zones, start, end)).orderBy(PRICE_KEY)


def query(
    prices: Prices,
    zones: ZonesArg,
    start: DateArg,
    end: DateArg,
    limit: int = DEFAULT_QUERY_LIMIT,
) -> Report:
    """Return the first ``limit`` matching prices (0 for all) for display, with the total count."""
    selection = Selection.parse(zones, start, end)
    if not (selection.start and selection.end):
        raise ArgumentError("a query needs a first and a last day")
    selected_prices = select_prices(prices, selection)
    total_rows = selected_prices.count()
    display_rows = summaries.list_prices(selected_prices, limit)
    return Report(
        display_rows.withColumn("total_rows", lit(total_rows).cast("long")),
        total_rows > 0,
    )


def summary(prices: Prices) -> Report:
    """Return the row count, date range and rounded mean prices for each stored zone."""
    all_prices = select_prices(prices, Selection())
    zone_stats = summaries.round_for_display(summaries.summarize_zones(all_prices))
    return Report(zone_stats.orderBy("zone"), not all_prices.isEmpty())


def backtest(
    prices: Prices,
    zone: str | None = None,
    start: DateArg = None,
    end: DateArg = None,
    season_lag: int = WEEK_HOURS,
) -> BacktestReport:
    """Backtest the seasonal baseline for one zone or all zones over an optional date range."""
    zones = () if zone is None else (zone.upper(),)
    history = select_prices(
        prices, Selection(zones, parse_date(start), parse_date(end))
    )
    requested_zones = history.sparkSession.range(1).select(
        explode(lit(list(zones)).cast("array<string>")).alias("zone")
    )
    skipped_zones = backtests.check_readiness(
        history, requested_zones, season_lag
    ).where(col("status") != "ok")
    return BacktestReport(
        backtests.build_report(history, season_lag),
        not history.isEmpty(),
        skipped_zones,
    )
