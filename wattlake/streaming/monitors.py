"""Forecast error and anomaly monitoring over a stream of stored prices.

Like the price table, the stream has one row per zone and start time. Rows may arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode
from pyspark.sql.streaming import StreamingQuery

from wattlake.functions.times import DAY_HOURS, WEEK_HOURS, utc_date, utc_month
from wattlake.jobs.gold import distinct_zone_days, read_prices_for_days
from wattlake.operators.anomalies import anomaly_alerts
from wattlake.operators.backtest import forecast_errors
from wattlake.operators.grid import with_earlier_prices
from wattlake.operators.rolling import compute_block_overlaps
from wattlake.operators.skew import join_lookup
from wattlake.schemas import PRICE_KEY
from wattlake.session import cached, ensure_checkpointed
from wattlake.sources.lake import Lake
from wattlake.sources.tables import KeyedTable
from wattlake.streaming.runner import start_stream

SERIES_SCHEMA = "zone string, time_start timestamp, nok_per_kwh double"
ALERTS_SCHEMA = f"{SERIES_SCHEMA}, z_score double"
MONTHLY_COUNTS_SCHEMA = "zone string, month date, count bigint"
FORECAST_ERRORS_SCHEMA = (
    "zone string, price_date date, scored bigint, mae double, rmse double"
)

_ZONE_MONTH_KEY = ["zone", "month"]


def _get_month_partitioned_table(
    lake: Lake, path: str, schema: str = SERIES_SCHEMA
) -> KeyedTable:
    return KeyedTable(lake.spark, path, schema, PRICE_KEY, utc_month("time_start"))


def get_forecast_errors_table(lake: Lake) -> KeyedTable:
    """Return the table of baseline forecast errors per zone and UTC date."""
    return lake.daily_table("forecast_errors", FORECAST_ERRORS_SCHEMA)


def _offset_dates_by_weeks(days_df: DataFrame, *week_offsets: int) -> DataFrame:
    """Shift each ``price_date`` by the given week offsets, returning one row per offset."""
    shifted_dates = [
        date_add("price_date", offset * WEEK_HOURS // DAY_HOURS)
        for offset in week_offsets
    ]
    return days_df.select("zone", explode(array(*shifted_dates)).alias("price_date"))


def score_forecasts(
    prices: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Score each price against the price one week earlier, regardless of arrival order.

    A new price is an actual on its own day and a forecast a week later; both days are rescored.
    """
    stream_dir = lake.stream_dir("forecast_errors")
    history_table = _get_month_partitioned_table(lake, f"{stream_dir}/prices")

    def process_batch(batch_df: DataFrame) -> None:
        history_table.merge(batch_df)
        with cached(distinct_zone_days(batch_df)) as days_df:
            history_df = read_prices_for_days(
                history_table, _offset_dates_by_weeks(days_df, -1, 0, 1)
            )
            forecasts_df = with_earlier_prices(
                history_df, {"yhat": WEEK_HOURS}
            ).dropna()
            errors_df = forecast_errors(
                forecasts_df, "zone", utc_date("time_start").alias("price_date")
            )
            affected_df = errors_df.join(
                _offset_dates_by_weeks(days_df, 0, 1),
                ["zone", "price_date"],
                "left_semi",
            )
            get_forecast_errors_table(lake).merge(affected_df)

    return start_stream(prices, stream_dir, process_batch, trigger_interval)


def get_alerts_table(lake: Lake) -> KeyedTable:
    """Return the table of price anomalies, based on all rows processed so far."""
    return _get_month_partitioned_table(
        lake, f"{lake.gold_dir}/anomaly_alerts", ALERTS_SCHEMA
    )


def _filter_by_zone_months(prices: DataFrame, months_df: DataFrame) -> DataFrame:
    with_month_df = prices.withColumn("month", utc_month("time_start"))
    return join_lookup(
        with_month_df, months_df, _ZONE_MONTH_KEY, "time_start", "left_semi"
    )


def _include_linked_months(
    months_df: DataFrame, overlaps_df: DataFrame, from_col: str, to_col: str
) -> DataFrame:
    """Return the given zone-month pairs plus those linked to them in ``overlaps_df``."""
    links_df = overlaps_df.select(
        "zone", col(from_col).alias("month"), col(to_col).alias("linked")
    )
    linked_months_df = links_df.join(months_df, _ZONE_MONTH_KEY, "left_semi").select(
        "zone", "linked"
    )
    return ensure_checkpointed(months_df.union(linked_months_df).distinct())


def raise_alerts(
    prices: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain three-sigma alerts, inserting, updating or deleting those affected by late rows.

    A new row affects rolling windows in its own month and in later months whose lookback overlaps
    it. A table of monthly row counts identifies those months and the earlier months needed to
    recompute them. Files for other months and zones are skipped, regardless of gaps in the data.
    """
    stream_dir = lake.stream_dir("anomaly_alerts")
    history_table = _get_month_partitioned_table(lake, f"{stream_dir}/prices")
    counts_table = KeyedTable(
        lake.spark, f"{stream_dir}/month_sizes", MONTHLY_COUNTS_SCHEMA, _ZONE_MONTH_KEY
    )

    def read_history(months_df: DataFrame) -> DataFrame:
        return _filter_by_zone_months(
            history_table.read_around(months_df.withColumnRenamed("month", "part")),
            months_df,
        )

    def process_batch(batch_df: DataFrame) -> None:
        history_table.merge(batch_df)
        months_df = batch_df.select("zone", utc_month("time_start").alias("month"))
        batch_months_df = ensure_checkpointed(months_df.distinct())
        counts_table.merge(
            read_history(batch_months_df).groupBy(*_ZONE_MONTH_KEY).count()
        )

        counts_df = counts_table.read_around(batch_months_df.select("zone")).join(
            batch_months_df, "zone", "left_semi"
        )
        overlaps_df = compute_block_overlaps(
            counts_df.withColumnRenamed("month", "block")
        )
        stale_months_df = _include_linked_months(
            batch_months_df, overlaps_df, "block", "borrower"
        )
        required_months_df = _include_linked_months(
            stale_months_df, overlaps_df, "borrower", "block"
        )
        with cached(
            _filter_by_zone_months(
                anomaly_alerts(read_history(required_months_df)), stale_months_df
            )
        ) as alerts_df:
            get_alerts_table(lake).replace(
                stale_months_df.withColumnRenamed("month", "part"), alerts_df
            )

    return start_stream(prices, stream_dir, process_batch, trigger_interval)
