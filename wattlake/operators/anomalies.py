"""Detect prices that deviate from their zone's rolling mean and group them into episodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    min_by,
    try_divide,
    when,
)

from wattlake.functions.numbers import nan_to_null
from wattlake.functions.times import add_hours
from wattlake.operators.rolling import MIN_VALUES, WINDOW_ROWS, with_rolling_stats

Z_SCORE_THRESHOLD = 3.0


def score_prices(
    prices: DataFrame,
    price_column: str = "nok_per_kwh",
    z_threshold: float = Z_SCORE_THRESHOLD,
    window_rows: int = WINDOW_ROWS,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Add the rolling statistics, the signed ``z_score`` and ``is_anomaly`` to every row."""
    deviation = col(price_column) - col("rolling_mean")
    return (
        with_rolling_stats(prices, price_column, window_rows, min_values)
        .withColumn("z_score", nan_to_null(try_divide(deviation, col("rolling_std"))))
        .withColumn("is_anomaly", coalesce(F.abs("z_score") > z_threshold, lit(False)))
    )


def flag_anomalies(
    prices: DataFrame,
    price_column: str = "nok_per_kwh",
    z_threshold: float = Z_SCORE_THRESHOLD,
    window_rows: int = WINDOW_ROWS,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Add ``is_anomaly``: whether the price's absolute rolling z-score exceeds ``z_threshold``.

    The flag is never null. It is false for a missing price, too few values or a zero-variance
    window, and on every row if the DataFrame has no such price column.
    """
    if price_column.lower() not in map(str.lower, prices.columns):
        return prices.withColumn("is_anomaly", lit(False))
    # Alias pass-through columns to avoid name collisions with the statistics columns.
    scoring_columns = ("zone", "time_start", price_column.lower())
    names = prices.drop("is_anomaly").columns
    aliases = [
        name if name.lower() in scoring_columns else f"_other_{n}"
        for n, name in enumerate(names)
    ]
    aliased = prices.drop("is_anomaly").toDF(*aliases)
    scored = score_prices(aliased, price_column, z_threshold, window_rows, min_values)
    return scored.select(*aliases, "is_anomaly").toDF(*names, "is_anomaly")


def anomaly_alerts(prices: DataFrame) -> DataFrame:
    """Return only the anomalous prices, with their signed z-scores."""
    anomalies = score_prices(prices).where("is_anomaly")
    return anomalies.select("zone", "time_start", "nok_per_kwh", "z_score")


def anomaly_summary(prices: DataFrame) -> DataFrame:
    """Return each zone's row, spike and dip counts, and the time of its latest anomaly."""
    is_anomaly = col("is_anomaly")
    z_score = col("z_score")
    return (
        score_prices(prices)
        .groupBy("zone")
        .agg(
            count("*").alias("row_count"),
            count_if(is_anomaly & (z_score > 0)).alias("spikes"),
            count_if(is_anomaly & (z_score < 0)).alias("dips"),
            F.max(when(is_anomaly, col("time_start"))).alias("last_anomaly"),
        )
    )


def _merge_runs(runs: DataFrame, partition_key: Column) -> DataFrame:
    """Merge each run into the one it ``continues``, within the same zone and partition key.

    A single sort computes both the merged ``run`` number and the partition's ``last_run``.
    """
    ordered_window = Window.partitionBy("zone", "part").orderBy("first_start")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_continuation = coalesce(
        col("continues") == lag("last_start").over(ordered_window), lit(False)
    )
    run_count = count_if("opens")
    return (
        runs.withColumn("part", partition_key)
        .withColumn("opens", ~is_continuation)
        .withColumns(
            {
                "run": run_count.over(ordered_window),
                "last_run": run_count.over(full_window),
            }
        )
        .groupBy("zone", "part", "run", "last_run")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("row_count").alias("row_count"),
            F.min("min_nok").alias("min_nok"),
            F.max("max_nok").alias("max_nok"),
            min_by("continues", "first_start").alias("continues"),
        )
    )


def anomaly_episodes(prices: DataFrame) -> DataFrame:
    """Return one row per run of consecutive anomalies, each at most an hour after the previous.

    Runs are first detected within each block. Only the first and last run of a block can cross a
    block boundary, so only those are merged across the zone.
    """
    is_within_hour = col("time_start") <= add_hours("previous_start", 1)
    single_row_runs = (
        score_prices(prices)
        .where("is_anomaly")
        .select(
            "zone",
            "block",
            col("time_start").alias("first_start"),
            col("time_start").alias("last_start"),
            lit(1).alias("row_count"),
            col("nok_per_kwh").alias("min_nok"),
            col("nok_per_kwh").alias("max_nok"),
            when(is_within_hour, col("previous_start")).alias("continues"),
        )
    )
    runs = _merge_runs(single_row_runs, col("block"))
    is_interior_run = (col("run") > 1) & (col("run") < col("last_run"))
    episodes = _merge_runs(runs, when(is_interior_run, col("part")))
    return episodes.drop("part", "run", "last_run", "continues")
