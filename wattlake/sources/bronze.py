"""The bronze layer: raw payloads, stored unmodified for audit and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, trunc

from wattlake.selection import Selection
from wattlake.sources.tables import KeyedTable

ARCHIVE_SCHEMA = (
    "file_name string, zone string, delivery_date date, modified_at timestamp, "
    "fetch_id bigint, content string"
)


class BronzeArchive(KeyedTable):
    """Archive of raw payloads, one per delivery date and zone.

    Payloads are a few kilobytes each, so they are stored in Parquet, partitioned by month and
    sorted by file name, to avoid billions of small files.
    """

    def __init__(self, spark: SparkSession, path: str):
        month = trunc("delivery_date", "month")
        super().__init__(spark, path, ARCHIVE_SCHEMA, ["file_name"], month)

    def land(self, files_df: DataFrame) -> None:
        """Upsert payloads by file name, keeping the latest version of each."""
        self.merge(files_df, [desc("modified_at"), desc("fetch_id")])

    def files(self, selection: Selection | None = None) -> DataFrame:
        """Read the payloads for the selected zones and delivery dates."""
        selection = selection or Selection()
        return self.read(selection.matches_month("part")).where(
            selection.matches_delivery()
        )
