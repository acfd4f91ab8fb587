"""Write exports and downloads of stored prices, individually or in bulk from a request log."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, lit, unix_micros

from wattlake.functions.names import (
    DOWNLOAD_NAME_FORMAT,
    EXPORT_NAME_FORMAT,
    OPEN_BOUND,
)
from wattlake.functions.numbers import snap_to_zero
from wattlake.operators import requests as logged
from wattlake.operators import selections
from wattlake.operators.downloads import dealt_prices
from wattlake.operators.skew import join_lookup
from wattlake.operators.summaries import (
    DOWNLOAD_HEADINGS,
    list_prices_newest_first,
    select_raw_view,
)
from wattlake.schemas import PRICE_COLUMNS, PRICE_KEY, PRICE_SCHEMA
from wattlake.selection import (
    EXPORT_FORMATS,
    DateArg,
    Selection,
    ZonesArg,
    parse_format,
)
from wattlake.session import cached, ensure_checkpointed, checkpoint_with_sums
from wattlake.sources.formats import (
    format_csv_fields,
    parse_csv_timestamp,
    packed_csv_reads,
    read_files,
)
from wattlake.sources.published import SORT_KEY, NamedExportStore, publish
from wattlake.sources.store import Prices, select_prices

log = logging.getLogger(__name__)

DOWNLOADS = "downloads"
REQUESTED_EXPORTS = "requested_exports"
REQUESTED_DOWNLOADS = "requested_downloads"


@dataclass(frozen=True)
class Export:
    """The exported ``rows``, their count and the output ``folder`` (None if nothing was written)."""

    rows: DataFrame
    row_count: int
    folder: str | None

    def __post_init__(self):
        log.info(
            "exported %d rows to %s", self.row_count, self.folder or "nowhere: no data"
        )


def _date_bounds(selection: Selection) -> list:
    return [day or OPEN_BOUND for day in (selection.start, selection.end)]


def export(
    prices: Prices,
    gold_dir: str,
    zones: ZonesArg = None,
    start: DateArg = None,
    end: DateArg = None,
    file_format: str = "csv",
    path: str | None = None,
) -> Export:
    """Write the selected prices as CSV or Parquet, sorted by zone and time, and read them back.

    The export is named after its zones and dates unless a path is given, and overwrites any
    existing export at that location. Nothing is written if no rows match.
    """
    selection = Selection.parse(zones, start, end)
    file_format = parse_format(file_format)
    selected_prices = select_prices(prices, selection)
    spark = selected_prices.sparkSession
    row_count = selected_prices.count()
    if not row_count:
        return Export(selected_prices, 0, None)
    if path:
        publish(selected_prices.orderBy(PRICE_KEY), path, file_format)
    else:
        name = EXPORT_NAME_FORMAT % (
            "-".join(selection.zones),
            *_date_bounds(selection),
            file_format,
        )
        path = NamedExportStore(spark, gold_dir).publish(
            selected_prices.orderBy(PRICE_KEY), name, file_format
        )
    return Export(read_export(spark, path, file_format), row_count, str(path))


def read_export(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the export at ``path`` using the price schema."""
    return read_files(spark, str(path), parse_format(file_format), PRICE_SCHEMA)


def download(
    prices: Prices,
    known_zones: DataFrame,
    gold_dir: str,
    start: DateArg = None,
    end: DateArg = None,
    zones: ZonesArg = None,
) -> Export:
    """Write the raw-data view of some or all known zones as CSV and return it with row numbers.

    The file uses display names as headers. Its name lists the known ``zones`` and the date range.
    """
    selection = Selection.parse(zones, start, end)
    selected_prices = select_prices(prices, selection)
    known_prices = join_lookup(
        selected_prices, known_zones.select("zone"), ["zone"], "time_start", "left_semi"
    )
    spark = known_prices.sparkSession
    row_count = known_prices.count()
    raw_view = list_prices_newest_first(known_prices)
    if not row_count:
        return Export(raw_view, 0, None)
    zones_label = "_".join(selection.known_among(known_zones)) or OPEN_BOUND
    folder = NamedExportStore(spark, f"{gold_dir}/{DOWNLOADS}").publish(
        raw_view.drop("row_no").withColumnsRenamed(DOWNLOAD_HEADINGS),
        DOWNLOAD_NAME_FORMAT % (zones_label, *_date_bounds(selection)),
        "csv",
    )
    return Export(raw_view, row_count, folder)


def export_requests(requests: DataFrame, prices: DataFrame, gold_dir: str) -> DataFrame:
    """Write every export in a request log and return their names and row counts.

    Only existing exports with the same name are overwritten. Prices are scanned twice: once to
    count rows and once to write both formats.
    """
    export_store = NamedExportStore(
        prices.sparkSession, f"{gold_dir}/{REQUESTED_EXPORTS}"
    )
    daily_counts = logged.compute_daily_counts(prices)
    results = ensure_checkpointed(logged.answer_exports(requests, daily_counts))
    exports = logged.keep_latest_per_name(results)
    exports = exports.withColumn("folder", export_store.folder_name(col("name")))
    export_rows = logged.join_export_prices(exports.drop("name"), prices, daily_counts)
    with cached(export_rows.select("format", "folder", *PRICE_COLUMNS)) as export_rows:
        export_store.publish_all(exports, export_rows, PRICE_KEY, EXPORT_FORMATS)
    return results.select("request_id", col("name").alias("export_name"), "row_count")


def read_requested_export(
    spark: SparkSession, gold_dir: str, export_name: str
) -> DataFrame:
    """Read a named export written by ``export_requests``, using the price schema."""
    folder = NamedExportStore(spark, f"{gold_dir}/{REQUESTED_EXPORTS}").folder_of(
        export_name
    )
    return read_export(spark, folder, export_name.rpartition(".")[2])


def _download_stats(written_rows: DataFrame) -> DataFrame:
    return (
        written_rows.toDF(*DOWNLOAD_HEADINGS, "folder")
        .withColumn("time_utc", parse_csv_timestamp("time_utc"))
        .withColumn("nok_per_kwh", col("nok_per_kwh").cast("double"))
        .groupBy("folder")
        .agg(
            count("*").alias("row_count"),
            F.min("time_utc").alias("oldest_time"),
            F.max("time_utc").alias("newest_time"),
            snap_to_zero(avg("nok_per_kwh")).alias("avg_nok"),
        )
    )


def download_requests(
    requests: DataFrame, prices: DataFrame, known_zones: DataFrame, gold_dir: str
) -> DataFrame:
    """Write a CSV download for every logged dashboard selection that has prices.

    Return each request's ``download_name``, with statistics computed from the written files.
    """
    spark = prices.sparkSession
    export_store = NamedExportStore(spark, f"{gold_dir}/{REQUESTED_DOWNLOADS}")
    named_requests = selections.build_download_names(requests, known_zones)
    named_requests = ensure_checkpointed(
        named_requests.withColumn("folder", export_store.folder_name(col("name")))
    )
    latest_requests = logged.keep_latest_per_name(named_requests).withColumn(
        "format", lit("csv")
    )
    downloads, download_count = checkpoint_with_sums(latest_requests, lit(1))
    assigned_prices, non_empty_folders = dealt_prices(downloads, prices)
    raw_view = select_raw_view(assigned_prices, "folders").withColumn(
        SORT_KEY, unix_micros("time_utc")
    )
    # Format each price once, before exploding it into one row per download.
    formatted_rows = format_csv_fields(raw_view).withColumnsRenamed(DOWNLOAD_HEADINGS)
    download_rows = formatted_rows.withColumn("folder", explode("folders")).drop(
        "folders"
    )
    batch_dir = export_store.publish_all(
        downloads.join(non_empty_folders, "folder", "left_semi"),
        download_rows.withColumn("format", lit("csv")),
        [desc(SORT_KEY)],
        ["csv"],
        is_dealt_out=True,
    )

    request_folders = named_requests.select(
        "request_id", col("name").alias("download_name"), "folder"
    )
    # join_lookup evaluates the lookup eagerly, so the files are read inside this block.
    with packed_csv_reads(spark, download_count):
        written_rows = read_files(
            spark, f"{batch_dir}/csv", "csv", download_rows.drop(SORT_KEY).schema
        )
        results = join_lookup(
            request_folders, _download_stats(written_rows), ["folder"], "request_id"
        )
    return results.drop("folder")


def requested_download_folder(
    spark: SparkSession, gold_dir: str, download_name: str
) -> str:
    """Return the CSV output folder for a download written by ``download_requests``."""
    return NamedExportStore(spark, f"{gold_dir}/{REQUESTED_DOWNLOADS}").folder_of(
        download_name
    )
