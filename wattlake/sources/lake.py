"""Storage layout and tables of a deployment's data lake."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import trunc

from wattlake.functions.times import utc_month
from wattlake.schemas import TABLE_SCHEMAS
from wattlake.session import new_scratch_path
from wattlake.sources.bronze import BronzeArchive
from wattlake.sources.store import PriceStore
from wattlake.sources.tables import KeyedTable
from wattlake.sources.versions import VersionedFolder

LEDGER_SCHEMA = "fetch_id bigint, fetched_at timestamp, verdict string, rows_written bigint, message string"
QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['raw_prices']}, reason string"
DAILY_MEANS_SCHEMA = "zone string, price_date date, row_count bigint, avg_nok_per_kwh double, refreshed boolean"


class Lake:
    """A data lake with bronze (raw), silver (clean) and gold (derived) layers under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bronze_dir = f"{self.root}/bronze"
        self.silver_dir = f"{self.root}/silver"
        self.gold_dir = f"{self.root}/gold"

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Lake":
        """Return a new, empty lake in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    def initialise(self) -> None:
        """Create the three layers and the empty price table if they do not exist."""
        for folder in (self.bronze_dir, self.silver_dir, self.gold_dir):
            VersionedFolder(self.spark, folder).create()
        self.store.create()

    @property
    def bronze(self) -> BronzeArchive:
        """The raw payload archive."""
        return BronzeArchive(self.spark, self.bronze_dir)

    @property
    def store(self) -> PriceStore:
        """The price table."""
        return PriceStore(self.spark, f"{self.silver_dir}/spot_prices")

    @property
    def fetch_ledger(self) -> KeyedTable:
        """Fetches processed by resumable ingests, with their outcomes."""
        path = f"{self.silver_dir}/fetch_ledger"
        return KeyedTable(
            self.spark, path, LEDGER_SCHEMA, ["fetch_id"], utc_month("fetched_at")
        )

    @property
    def quarantine(self) -> KeyedTable:
        """Raw records dropped during cleaning, with their rejection reasons."""
        path = f"{self.silver_dir}/quarantine"
        return KeyedTable(self.spark, path, QUARANTINE_SCHEMA, ["payload_id", "seq"])

    @property
    def daily_means(self) -> KeyedTable:
        """Row count and mean price per zone and UTC date."""
        return self.daily_table("daily_means", DAILY_MEANS_SCHEMA)

    def daily_table(self, name: str, schema: str) -> KeyedTable:
        """Return a gold table keyed by zone and date."""
        path = f"{self.gold_dir}/{name}"
        month = trunc("price_date", "month")
        return KeyedTable(self.spark, path, schema, ["zone", "price_date"], month)

    def stream_dir(self, name: str) -> str:
        """Return the directory for a stream's checkpoints and state tables."""
        return f"{self.root}/streams/{name}"
