"""Shared helpers for identifying, normalising and filtering documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, translate, xxhash64

from wattlake.llm.bloom import join_sparse
from wattlake.session import stored


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(documents: DataFrame) -> Column:
    """Build a join key from the document id and a hash of its text.

    The key is never null, and rows that share it have the same text, so results join back to the
    correct rows even when ids are null or duplicated.
    """
    fingerprint = xxhash64(documents["text"]).alias("fingerprint")
    return struct(documents["doc_id"], fingerprint).alias("document")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo ``num_folds``."""
    return crc32(col(id_col).cast("string")) % num_folds


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose key is in ``rejected.document``, preserving all columns."""
    rejected_keys = stored(rejected.select("document"))
    unmatched, bypassed = join_sparse(
        documents, document_key(documents), rejected_keys, "left_anti"
    )
    return unmatched.union(bypassed)
