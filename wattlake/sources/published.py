"""Named exports and downloads, published as folders of plain files that any tool can read."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from wattlake.errors import ArgumentError
from wattlake.session import run_concurrently
from wattlake.sources.formats import write_files
from wattlake.sources.paths import resolve_hadoop_path
from wattlake.sources.tables import KeyedTable

# Readers ignore names that start with an underscore.
EXPORT_MARKER = "_EXPORT"
HISTORY_FOLDER = "_history"
# File system limit on the length of a single path component.
MAX_NAME_BYTES = 255
# Optional column for sorting the rows of logged exports; dropped before writing.
SORT_KEY = "_sort_key"

# Path separators, glob characters, and characters that Spark escapes in partition folder names.
_RESERVED_CHARS = r"""\x00-\x1f\x7f"#%'*/:=?\\{}\[\]^"""
_PARTITION_COLUMN = "folder"
_DIGEST_LENGTH = 64


def publish(df: DataFrame, path: str, file_format: str) -> None:
    """Write an export to a staging folder, then rename it to ``path``.

    Any previous export is archived in the sibling ``HISTORY_FOLDER``. If the path contains
    anything else, it is left unchanged and ``ArgumentError`` is raised.
    """
    fs, target_path = resolve_hadoop_path(df.sparkSession, path)
    is_non_empty = (
        fs.exists(target_path) and fs.listStatusIterator(target_path).hasNext()
    )
    if is_non_empty and not fs.exists(target_path.suffix(f"/{EXPORT_MARKER}")):
        raise ArgumentError(f"{path} holds something other than an earlier export")
    attempt_path = target_path.getParent().suffix(
        f"/{HISTORY_FOLDER}/{uuid.uuid4().hex}"
    )
    staging_path = attempt_path.suffix("/draft")
    backup_path = attempt_path.suffix("/replaced")
    write_files(df, staging_path.toString(), file_format)
    fs.createNewFile(staging_path.suffix(f"/{EXPORT_MARKER}"))
    is_available = not fs.exists(target_path) or fs.rename(target_path, backup_path)
    if not (is_available and fs.rename(staging_path, target_path)):
        raise OSError(
            f"the export is complete in {staging_path}, but could not be put at {path}"
        )


class NamedExportStore:
    """Exports under one root, with an index of those whose path differs from their name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.index = KeyedTable(
            spark, f"{self.root}/index", "name string, path string", ["name"]
        )

    def folder_name(self, name: Column) -> Column:
        """Return the name if it is path-safe, otherwise a sanitised prefix plus a hash."""
        supports_unicode = (
            self.spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )
        non_ascii = r"\P{ASCII}"
        max_bytes = MAX_NAME_BYTES - len(f"{_PARTITION_COLUMN}=")
        has_invalid_chars = name.rlike(
            f"[{_RESERVED_CHARS}{'' if supports_unicode else non_ascii}]"
        )
        sanitised = regexp_replace(name, f"[{_RESERVED_CHARS}{non_ascii}]", "_")
        hashed_name = concat_ws(
            "-", sanitised.substr(1, max_bytes - _DIGEST_LENGTH - 1), sha2(name, 256)
        )
        return when(
            has_invalid_chars | (octet_length(name) > max_bytes), hashed_name
        ).otherwise(name)

    def publish(self, df: DataFrame, name: str, file_format: str) -> str:
        """Publish an export, replacing any with the same name, and return its folder."""
        entry_df = self.spark.sql("VALUES (1)").select(
            lit(name).alias("name"), self.folder_name(lit(name)).alias("path")
        )
        path = entry_df.first().path
        publish(df, f"{self.root}/{path}", file_format)
        if path != name:
            self.index.merge(entry_df)
        return f"{self.root}/{path}"

    def publish_all(
        self,
        exports_df: DataFrame,
        rows_df: DataFrame,
        order_by: Sequence[Column | str],
        formats: Sequence[str],
        is_dealt_out: bool = False,
    ) -> str:
        """Publish multiple exports in one job per format and return the batch folder.

        ``exports_df`` maps each ``name`` to the ``format`` and ``folder`` that identify its rows
        in ``rows_df``. Index entries for these names are upserted; all others are unchanged.
        Set ``is_dealt_out`` to skip the shuffle when each export's partitions are already ordered.
        """
        batch_dir = f"batch-{uuid.uuid4().hex}"

        def write_format(file_format: str) -> None:
            format_df = rows_df.where(col("format") == file_format).drop("format")
            sort = format_df.sortWithinPartitions if is_dealt_out else format_df.orderBy
            sorted_df = sort(_PARTITION_COLUMN, *order_by).drop(SORT_KEY)
            write_files(
                sorted_df,
                f"{self.root}/{batch_dir}/{file_format}",
                file_format,
                _PARTITION_COLUMN,
            )

        run_concurrently(
            self.spark, [partial(write_format, file_format) for file_format in formats]
        )
        path = format_string(
            f"{batch_dir}/%s/{_PARTITION_COLUMN}=%s", "format", _PARTITION_COLUMN
        )
        self.index.merge(exports_df.select("name", path.alias("path")))
        return f"{self.root}/{batch_dir}"

    def folder_of(self, name: str) -> str:
        """Return the folder of the latest export with this name."""
        in_key_range = (col("low.name") <= name) & (col("high.name") >= name)
        entry = self.index.read(in_key_range).where(col("name") == name).first()
        return f"{self.root}/{entry.path if entry else name}"
