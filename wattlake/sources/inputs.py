"""Readers for input tables, each a Parquet file or folder at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.schemas import TABLE_SCHEMAS
from wattlake.selection import DEFAULT_ZONE_LABELS

# By default a file stream ignores files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_default_zones(spark: SparkSession) -> DataFrame:
    """Create a fallback ``bidding_zones`` table with the five Norwegian zones."""
    rows = [(zone, label, "NO") for zone, label in DEFAULT_ZONE_LABELS.items()]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["bidding_zones"])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream with a size limit per micro-batch."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    # A file stream only accepts a single file through a glob, so wrap the name in braces.
    return reader.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{{{name}}}.parquet")
