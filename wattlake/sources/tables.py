"""Keyed, copy-on-write Parquet tables that rewrite only the files affected by a change.

Each table version has a manifest listing its data files with their minimum and maximum keys. The
manifest is also a Parquet table, so Spark can prune data files without opening them, and only the
matching file names are collected to the driver.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnull,
    lit,
    row_number,
    split,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattlake.operators.ordering import with_running_total
from wattlake.session import (
    cached,
    create_no_overwrite_writer,
    get_size_limit,
    estimate_sort_partitions,
)
from wattlake.sources.versions import Version, VersionedFolder


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    fields = StructType.fromDDL(schema)
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).where(lit(False)).select(*null_cols)


def _file() -> Column:
    """Return a row's source file path as ``<version>/rows/part=<partition>/<name>``."""
    return substring_index("_metadata.file_path", "/", -4).alias("file")


def _collect_file_names(manifest_df: DataFrame) -> set[str]:
    return {row.file for row in manifest_df.select("file").collect()}


def _prune_files_by_key_range(manifest_df: DataFrame, scope_df: DataFrame) -> DataFrame:
    """Return the manifest entries whose key range contains at least one scope key.

    Scope keys and file bounds are sorted together. A file matches if the running count of scope
    keys is higher at its upper bound than at its lower bound.
    """
    keys = [name for name in scope_df.columns if name != "part"]
    points_df = scope_df.select(
        "part", *keys, lit(0).alias("side"), lit(None).alias("file")
    )
    for bound, side in (("low", -1), ("high", 1)):
        bound_cols = [f"{bound}.{key}" for key in keys]
        points_df = points_df.union(
            manifest_df.select("part", *bound_cols, lit(side), "file")
        )
    running_counts_df = with_running_total(
        points_df, ["part"], [*keys, "side"], 1 - F.abs("side")
    )
    match_counts_df = running_counts_df.groupBy("file").agg(
        F.sum(col("side") * col("before")).alias("inside")
    )
    return manifest_df.join(match_counts_df.where("inside > 0"), "file", "left_semi")


class KeyedTable:
    """A table with one row per key, optionally partitioned by an expression over the key.

    Writes are atomic. Files are range-partitioned by key, so they are evenly sized regardless of
    skew. A *scope* is a DataFrame of values for the table's leading key columns and, if the table
    is partitioned, for its partition column ``part``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._partition = lit("all") if partition_expr is None else partition_expr
        self._folder = VersionedFolder(spark, path)

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.current().number > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._folder.commit(Version(), None)

    def read(self, file_filter: Column | None = None) -> DataFrame:
        """Read the table, optionally pruning files by a filter on ``part``, ``low`` and ``high``.

        The result is a snapshot, unaffected by later writes. A missing table reads as empty.
        """
        manifest_df = self._listing(self._folder.current())
        return self._scan(
            _collect_file_names(
                manifest_df if file_filter is None else manifest_df.where(file_filter)
            )
        )

    def read_around(self, scope_df: DataFrame) -> DataFrame:
        """Read all files that may match a scope. The result can include rows outside it."""
        manifest_df = self._listing(self._folder.current())
        return self._scan(
            _collect_file_names(self._candidates(manifest_df, self._as_scope(scope_df)))
        )

    def load(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must have unique keys."""
        base_version = self._folder.current()
        partitioned_df = self._laid_out(self._conformed(df), df.count())
        self._write(Version(base_version.number), partitioned_df, replaced=())

    def merge(self, updates_df: DataFrame, precedence: Sequence[Column] = ()) -> None:
        """Upsert rows by key, creating the table if it does not exist.

        When a key already exists, the row that sorts first by ``precedence`` is kept, with ties
        going to the incoming row. ``updates_df`` must have unique keys.
        """
        base_version = self._folder.current()
        updates_df = self._conformed(updates_df)
        dedup_window = Window.partitionBy("part", *self.keys).orderBy(
            *precedence, "is_stored"
        )
        with cached(updates_df):
            update_count = updates_df.count()
            if not base_version.subfolder:
                self._write(
                    base_version, self._laid_out(updates_df, update_count), replaced=()
                )
            elif update_count:
                scope_df = updates_df.select(*self.keys, self._partition.alias("part"))
                rewrite_files = self._files_to_rewrite(
                    base_version, self._as_scope(scope_df)
                )
                existing_df = self._scan(rewrite_files).withColumn(
                    "is_stored", lit(True)
                )
                combined_df = existing_df.union(
                    updates_df.withColumn("is_stored", lit(False))
                )
                partitioned_df = self._laid_out(
                    combined_df, existing_df.count() + update_count
                )
                deduped_df = partitioned_df.withColumn(
                    "rank", row_number().over(dedup_window)
                ).where("rank = 1")
                self._write(
                    base_version, deduped_df.drop("rank", "is_stored"), rewrite_files
                )

    def replace(self, scope_df: DataFrame, df: DataFrame) -> None:
        """Replace all stored rows in a scope with ``df``, deleting those missing from ``df``."""
        base_version = self._folder.current()
        scope_df = self._as_scope(scope_df)
        rewrite_files = (
            self._files_to_rewrite(base_version, scope_df)
            if base_version.subfolder
            else set()
        )
        existing_df = self._scan(rewrite_files)
        out_of_scope_df = self._with_part(existing_df).join(
            scope_df, scope_df.columns, "left_anti"
        )
        with cached(df):
            combined_df = self._conformed(df).union(self._conformed(out_of_scope_df))
            self._write(
                base_version,
                self._laid_out(combined_df, existing_df.count() + df.count()),
                rewrite_files,
            )

    def obsolete_files(self) -> DataFrame:
        """Return the ``path`` of each file to expire: superseded, or orphaned by a failed write."""
        current_version = self._folder.current()
        if not current_version.subfolder:
            return create_empty_df(self.spark, "path string")
        files_df = self.spark.read.load(
            f"{self.path}/v*/rows", "binaryFile", recursiveFileLookup=True
        )
        eligible_df = files_df.select(_file()).where(
            col("file") < f"v{current_version.number + 1:08d}"
        )
        unreferenced_df = eligible_df.join(
            self._listing(current_version), "file", "left_anti"
        )
        return unreferenced_df.select(
            concat(lit(f"{self.path}/"), "file").alias("path")
        )

    def _listing(self, version: Version) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        key_type = StructType([fields[name] for name in self.keys]).simpleString()
        schema = (
            f"file string, part string, bytes bigint, low {key_type}, high {key_type}"
        )
        if not version.subfolder:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{version.subfolder}/files"
        )

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{path}" for path in sorted(paths)))

    def _with_part(self, df: DataFrame) -> DataFrame:
        partition_expr = col("part") if "part" in df.columns else self._partition
        return df.withColumn("part", partition_expr.cast("string"))

    def _as_scope(self, scope_df: DataFrame) -> DataFrame:
        return self._with_part(scope_df).select(
            "part", *(k for k in self.keys if k in scope_df.columns)
        )

    def _is_small(self) -> Column:
        return col("bytes") < get_size_limit(self.spark, "smallFileBytes")

    def _candidates(self, manifest_df: DataFrame, scope_df: DataFrame) -> DataFrame:
        """Return the files in the scope's partitions that are small or match it by key range."""
        partition_files_df = manifest_df.join(
            scope_df.select("part").distinct(), "part", "left_semi"
        )
        if manifest_df.where(~self._is_small()).isEmpty():
            return partition_files_df
        overlapping_df = _prune_files_by_key_range(
            partition_files_df.where(~self._is_small()), scope_df
        )
        return overlapping_df.unionByName(partition_files_df.where(self._is_small()))

    def _files_to_rewrite(self, base_version: Version, scope_df: DataFrame) -> set[str]:
        """Return the files containing rows in the scope, so that new keys need no rewrite.

        Small files in the scope's partitions are also included for compaction, so that they do
        not accumulate with frequent small writes.
        """
        candidates_df = self._candidates(self._listing(base_version), scope_df)
        files = candidates_df.select(
            "file", xxhash64("file"), self._is_small()
        ).collect()
        rewrite_files = {file for file, _, is_small in files if is_small}
        if large_files := {
            file: path_hash for file, path_hash, is_small in files if not is_small
        }:
            # Paths are longer than keys, so shuffle their hashes. A collision costs one rewrite.
            scanned_df = self._with_part(
                self._scan(large_files).withColumn("_tag", xxhash64(_file()))
            )
            matched_df = (
                scanned_df.join(scope_df, scope_df.columns, "semi")
                .select("_tag")
                .distinct()
            )
            matched_hashes = {path_hash for (path_hash,) in matched_df.collect()}
            rewrite_files |= {
                file
                for file, path_hash in large_files.items()
                if path_hash in matched_hashes
            }
        return rewrite_files

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing ones with null."""
        input_cols = set(df.columns)
        return df.select(
            [
                (col(f.name) if f.name in input_cols else lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in StructType.fromDDL(self.schema)
            ]
        )

    def _laid_out(self, df: DataFrame, row_count: int) -> DataFrame:
        """Range-partition rows to co-locate equal keys and size the output files.

        This is the only shuffle of a write. Small writes are left for Spark to coalesce; large
        writes get a partition count based on their row count.
        """
        df = df.withColumn("part", self._partition)
        num_partitions = estimate_sort_partitions(self.spark, row_count)
        if num_partitions > self.spark.sparkContext.defaultParallelism:
            return df.repartitionByRange(num_partitions, "part", *self.keys)
        return df.repartitionByRange("part", *self.keys)

    def _key_ranges(self, folder: str) -> DataFrame:
        """Build manifest entries with the key range of each data file in a folder.

        ``min`` over a struct needs a sort aggregate, so a hash aggregate first reduces the rows to
        the bounds of the last key column. Its nulls are grouped separately, as ``min`` skips them.
        """
        *leading_keys, last_key = self.keys
        file_size = col("_metadata.file_size").alias("bytes")
        written_df = self._scan([folder]).select(
            "*", _file(), file_size, self._partition.alias("part")
        )
        bounds_df = written_df.groupBy(
            "file", "part", "bytes", *leading_keys, isnull(last_key)
        ).agg(
            struct(*leading_keys, F.min(last_key).alias(last_key)).alias("low"),
            struct(*leading_keys, F.max(last_key).alias(last_key)).alias("high"),
        )
        return bounds_df.groupBy("file", "part", "bytes").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )

    def _write(
        self, base_version: Version, df: DataFrame, replaced: Collection[str]
    ) -> None:
        subfolder = base_version.next_subfolder()
        writer = create_no_overwrite_writer(df.sortWithinPartitions("part", *self.keys))
        writer.partitionBy("part").parquet(f"{self.path}/{subfolder}/rows")

        retained_df = self._listing(base_version)
        added_df = self._key_ranges(f"{subfolder}/rows")
        if replaced:
            removed_files = explode(split(lit("\n".join(replaced)), "\n")).alias("file")
            retained_df = retained_df.join(
                self.spark.sql("SELECT 1").select(removed_files), "file", "left_anti"
            )
        manifest_df = retained_df.unionByName(self._with_part(added_df)).coalesce(1)
        create_no_overwrite_writer(manifest_df).parquet(
            f"{self.path}/{subfolder}/files"
        )
        self._folder.commit(base_version, subfolder)
