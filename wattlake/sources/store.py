"""The price table: one row per zone and start time, partitioned by UTC month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from wattlake.errors import RejectedBatchError, require_columns
from wattlake.functions.times import utc_month
from wattlake.operators.batches import APPLIED, validate_batches, normalize_batches
from wattlake.operators.cleaning import get_latest_prices, recency_ranking
from wattlake.schemas import BATCH_COLUMNS, PRICE_COLUMNS, PRICE_KEY, TABLE_SCHEMAS
from wattlake.selection import Selection
from wattlake.sources.tables import KeyedTable

SOURCE = "price_api"

# Track each row's source payload, if any, so that an older payload can never overwrite it.
LINEAGE_COLUMNS = {
    "received_at": "timestamp",
    "payload_id": "bigint",
    "file_name": "string",
    "seq": "int",
}
STORE_SCHEMA = ", ".join(
    [TABLE_SCHEMAS["spot_prices"], *map(" ".join, LINEAGE_COLUMNS.items())]
)
PROBLEMS_SCHEMA = "input string, seq int, reason string, message string"


class PriceStore(KeyedTable):
    """The price table at a given path, created on first write if it does not exist."""

    def __init__(self, spark: SparkSession, path: str, source: str = SOURCE):
        super().__init__(spark, path, STORE_SCHEMA, PRICE_KEY, utc_month("time_start"))
        self.source = source

    def prices(self, selection: Selection | None = None) -> DataFrame:
        """Read the selected prices, pruning files by month and zone. The result is unordered."""
        selection = selection or Selection()
        zone_filter = selection.matches_zone_range("low.zone", "high.zone")
        return select_prices(
            self.read(selection.matches_month("part") & zone_filter), selection
        )

    @property
    def problems(self) -> KeyedTable:
        """Load errors: one row per rejected ``input`` (with ``seq`` -1) or dropped record.

        An input is a file name, ``fetch <id>`` or ``batch <id>``. Reloading it replaces its rows.
        """
        return KeyedTable(
            self.spark, f"{self.path}/problems", PROBLEMS_SCHEMA, ["input", "seq"]
        )

    def create_view(self, name: str = "spot_prices") -> None:
        """Register the table's current snapshot as a temporary view."""
        self.read().drop(*LINEAGE_COLUMNS).createOrReplaceTempView(name)

    def upsert(self, batch_df: DataFrame) -> int:
        """Validate and upsert a batch, overwriting matching rows, and return its row count.

        The entire batch is rejected if it has a null zone or timestamp, or a duplicate key.
        """
        require_columns(batch_df, BATCH_COLUMNS)
        normalized_df = normalize_batches(batch_df.withColumn("batch_id", lit(0)))
        validation = validate_batches(normalized_df).first()
        if validation and validation.verdict != APPLIED:
            raise RejectedBatchError(f"the batch was refused: {validation.verdict}")
        self.upsert_checked(normalized_df)
        return validation.row_count if validation else 0

    def upsert_checked(self, df: DataFrame) -> None:
        """Upsert typed rows without validation. Keys must be non-null and unique."""
        self.merge(self._stamped(df.select(BATCH_COLUMNS)))

    def upsert_records(self, records_df: DataFrame) -> None:
        """Upsert valid records that include their payload's ``received_at`` and ID or file name.

        For each zone and hour, the latest payload takes precedence across incoming and stored
        rows, so writes are idempotent and order-independent.
        """
        latest_first = [
            col.desc_nulls_last() for col in recency_ranking(LINEAGE_COLUMNS)
        ]
        self.merge(self._stamped(get_latest_prices(records_df)), latest_first)

    def _stamped(self, df: DataFrame) -> DataFrame:
        audit_cols = {"source": lit(self.source), "ingested_at": current_timestamp()}
        return df.withColumns(audit_cols)


Prices = PriceStore | DataFrame


def select_prices(prices: Prices, selection: Selection) -> DataFrame:
    """Return the selected prices from a store or DataFrame, without metadata columns."""
    if isinstance(prices, PriceStore):
        return prices.prices(selection)
    return prices.where(selection.matches_price()).select(PRICE_COLUMNS)
