"""Filter, deduplicate, clean and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except packing preserve the input columns, including any extra ones. Rows are never dropped solely
for a null or duplicate ID, long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wattlake.llm.decontamination import drop_contaminated
from wattlake.llm.near_duplicates import drop_near_duplicates
from wattlake.llm.quality_rules import drop_outliers
from wattlake.llm.queries import pack_documents, read_text_table
from wattlake.llm.secret_scan import redact_secrets
from wattlake.session import staged


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_outliers(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group, and all texts without words."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a full benchmark item or ten consecutive words of one."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, updating ``n_chars`` where the text changes."""
    return redact_secrets(docs, length_column="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its sequence position, treating null text as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
