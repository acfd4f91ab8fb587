"""Join strategies for skewed data, where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from wattlake.operators.stages import estimate_size_bytes
from wattlake.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_size_limit,
    stored,
    checkpoint_with_sums,
)

LISTED_HOT_KEYS = 1_000


def _salt(salt_by: Column | str, salts: Column) -> Column:
    """Compute a deterministic salt, so a retried task sends its rows to the same partitions."""
    return pmod(xxhash64(salt_by), salts).cast("int")


def _row_bytes() -> Column:
    return octet_length(to_json(struct("*")))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a written or checkpointed table is below the session's broadcast threshold.

    The uncompressed size is measured, since estimates from file sizes can be far too low.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold <= 0 or (
        len(df._jdf.inputFiles()) and estimate_size_bytes(df) >= threshold
    ):
        return False
    return (df.agg(F.sum(_row_bytes())).first()[0] or 0) < threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table fits, or a sort-merge join otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def _checkpoint_and_check_size(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint the lookup and check whether it is below the broadcast threshold, in one pass."""
    checkpointed, size_bytes = checkpoint_with_sums(lookup, _row_bytes())
    return checkpointed, size_bytes < get_broadcast_threshold(lookup.sparkSession)


def _find_hot_keys(counts: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets needed to balance it.

    A key is hot if it has more than half the rows of an average shuffle partition, so there are
    always fewer hot keys than twice the number of partitions.
    """
    target_buckets = 2 * get_shuffle_partitions(counts.sparkSession)
    num_salts = ceil(
        col("count") * target_buckets / counts.agg(F.sum("count")).scalar()
    )
    return dict(
        counts.select(key_hash, num_salts.alias("salts")).where("salts > 1").collect()
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join that salts hot keys and replicates only their lookup rows.

    ``counts`` optionally provides a precomputed row ``count`` per key.
    """
    key_hash = xxhash64(
        *(col(f.name).try_cast(f.dataType) for f in rows.select(*join_keys).schema)
    )
    hot_keys = _find_hot_keys(
        rows.groupBy(*join_keys).count() if counts is None else counts, key_hash
    )
    if not hot_keys:
        return rows.join(lookup.hint("merge"), list(join_keys), how)
    hashes = ", ".join(f"{key}L" for key in hot_keys)
    map_entries = ", ".join(
        f"{key}L, {num_salts}" for key, num_salts in hot_keys.items()
    )
    num_salts = expr(f"if(_key IN ({hashes}), map({map_entries})[_key], 1)")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn("_key", key_hash).withColumn("_salt", salt).drop("_key")

    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1))).hint(
        "merge"
    )
    return (
        add_salt(rows, _salt(salt_by, num_salts))
        .join(replicated_lookup, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a large table to a much smaller lookup that may itself grow with the data.

    The lookup is eagerly checkpointed and measured. If it is small, it is broadcast to avoid a
    shuffle. Otherwise, both sides are shuffled, with the hot keys salted.
    """
    checkpointed, is_small = _checkpoint_and_check_size(lookup)
    if is_small:
        return rows.join(broadcast(checkpointed), list(join_keys), how)
    return join_salted(rows, checkpointed, join_keys, salt_by, how)


def join_materialized_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_lookup``, for a lookup that is already written or checkpointed."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(join_keys), how)
    return join_salted(rows, lookup, join_keys, salt_by, how, counts)


def with_group_totals(
    rows: DataFrame,
    group_keys: Sequence[str],
    salt_by: Column | str,
    *aggregates: Column,
    having: Column,
) -> DataFrame:
    """Add each group's count and aggregates to its rows, keeping groups that satisfy ``having``.

    A window would send a whole group to one task, so groups are aggregated before the shuffle.
    """
    groups = rows.groupBy(*group_keys).agg(count("*").alias("count"), *aggregates)
    totals = stored(groups.where(having))
    return join_materialized_lookup(rows, totals, group_keys, salt_by, counts=totals)


def join_on_demand(
    requests: DataFrame,
    rows: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed requests to a table that is too large to replicate in full.

    The requests are salted, and each key's rows are replicated only to the salt buckets that
    request it: none for an unused key, one for a rare key and all of them for a hot key.
    """
    num_salts = lit(get_size_limit(requests.sparkSession, "salts"))
    salted_requests = requests.withColumn("_salt", _salt(salt_by, num_salts))
    salted_keys, is_small = _checkpoint_and_check_size(
        salted_requests.select(*join_keys, "_salt").distinct()
    )
    replicated_rows = rows.join(
        salted_keys.hint("broadcast" if is_small else "merge"), list(join_keys)
    )
    return salted_requests.join(
        replicated_rows.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def join_on_demand_with_counts(
    requests: DataFrame,
    rows: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    counts: DataFrame,
) -> DataFrame:
    """Like ``join_on_demand``, where ``counts`` sums to each key's ``count`` of joined rows.

    The rows are shuffled once and replicated only by the join itself. A key that is hot on either
    side of the join has its rows distributed across tasks.
    """
    key_counts, is_small = _checkpoint_and_check_size(
        counts.groupBy(*join_keys).agg(F.sum("count").alias("count"))
    )
    candidate_rows = (
        rows.join(broadcast(key_counts), list(join_keys), "semi") if is_small else rows
    )
    return join_salted(candidate_rows, requests, join_keys, salt_by, counts=key_counts)


def split_hot_keys(
    rows: DataFrame, key: str, *subgroup_columns: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into rows with regular keys and rows with hot keys.

    A key is hot if it exceeds the row limit or, with ``subgroup_columns``, if any subgroup does.
    Each group in the first DataFrame fits in one task. The second needs a distributed algorithm
    and is None if there are no hot keys. If there are too many hot keys to list in a filter, all
    rows go to the second DataFrame.
    """
    max_rows = get_size_limit(rows.sparkSession, "hotKeyRows")
    hot_keys_df = (
        rows.groupBy(key, *subgroup_columns)
        .count()
        .where(col("count") > max_rows)
        .select(key)
        .distinct()
    )
    hot_keys = [row[key] for row in hot_keys_df.limit(LISTED_HOT_KEYS + 1).collect()]
    if not hot_keys:
        return rows, None
    if len(hot_keys) > LISTED_HOT_KEYS:
        return rows.where(lit(False)), rows
    is_hot = col(key).isin(hot_keys)
    return rows.where(~is_hot), rows.where(is_hot)
