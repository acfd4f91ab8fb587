"""Check each URL capture against the blocklists and allowlists in effect at its fetch time.

Lists arrive as a timestamped change log. Each change is valid until the next change to the same
entry, and captures are as-of joined to the resulting validity intervals on fetch time. The join key
is entry and month, so a capture only matches intervals from its own month, however long the entry's
history is. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    lead,
    least,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
)

from wattlake.functions.times import utc_month
from wattlake.llm.documents import ascii_lower
from wattlake.operators.skew import broadcast_if_small, join_materialized_lookup
from wattlake.operators.stages import evaluated_once
from wattlake.session import stored

# Supported actions in ascending priority, which breaks ties on the same entry and timestamp.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("list_name", "entry", "action", "valid_from", "valid_to")

# An optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[\w+.-]+:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^\s/?#:]*)[^/?#]*([^?#]*)"
)
_ENTRY_KEY = ["list_name", "entry"]


def _with_url_parts(df: DataFrame, url: Column) -> DataFrame:
    """Add the lowercased host ``labels`` and the path ``segments``, dropping rows with no host."""
    host, path = (regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return evaluated_once(
        df,
        labels=array_remove(split(ascii_lower(host), r"\."), ""),
        segments=array_remove(split(trim(path), "/"), ""),
    ).where(size("labels") > 0)


def _build_entry(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments).alias("entry")


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals in which each list entry blocks or allows.

    ``changes`` has ``list_name``, ``entry`` (a host with an optional path), ``action`` and
    ``effective_at``. Changes with no host, no timestamp or an action outside ``ACTIONS`` are
    ignored. A null ``list_name`` is treated as its own list. ``valid_to`` is null for entries that
    are still active. The next change is found within each month and then across months, so no
    single task processes an entry's full history.
    """
    priority = array_position(lit(list(ACTIONS)), col("action"))
    ranked = changes.select(*_ENTRY_KEY, priority.alias("strength"), "effective_at")
    deduplicated = (
        _with_url_parts(
            ranked.where("strength > 0 AND effective_at IS NOT NULL"), col("entry")
        )
        .groupBy(
            struct("list_name", _build_entry(col("labels"), col("segments"))).alias(
                "key"
            ),
            size("labels").alias("host_depth"),
            size("segments").alias("path_depth"),
            col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .agg(
            element_at(lit(list(ACTIONS)), F.max("strength").cast("int")).alias(
                "action"
            )
        )
        .withColumn("month", utc_month("valid_from"))
    )
    next_month_first = lead("opening").over(Window.partitionBy("key").orderBy("month"))
    first_by_month = deduplicated.groupBy("key", "month").agg(
        F.min("valid_from").alias("opening")
    )
    next_in_month = lead("valid_from").over(
        Window.partitionBy("key", "month").orderBy("valid_from")
    )
    return (
        deduplicated.join(
            first_by_month.withColumn("opening", next_month_first), ["key", "month"]
        )
        .withColumn("valid_to", coalesce(next_in_month, "opening"))
        .where(col("action") != "remove")
        .select("key.*", "action", "valid_from", "valid_to", "host_depth", "path_depth")
    )


def _generate_lookup_keys(
    captures: DataFrame, host_depth: int, path_depth: int
) -> DataFrame:
    """Explode each capture into all host suffix and path prefix pairs up to the given depths."""
    parsed = _with_url_parts(
        captures.where("capture.fetched_at IS NOT NULL"), col("capture.url")
    )
    suffix_lengths = sequence(lit(1), least(size("labels"), lit(host_depth)))
    prefix_lengths = sequence(lit(0), least(size("segments"), lit(path_depth)))
    host_suffix = F.slice("labels", -col("hosts"), col("hosts"))
    return (
        parsed.withColumn("hosts", explode(suffix_lengths))
        .withColumn("paths", explode(prefix_lengths))
        .select(
            "capture",
            _build_entry(host_suffix, F.slice("segments", 1, col("paths"))),
            utc_month("capture.fetched_at").alias("month"),
        )
    )


def _join_active_entries(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join probes to intervals, replicating intervals only to months with matching probes."""
    key_counts = stored(probes.groupBy("entry", "month").count())
    end_month = coalesce(utc_month("valid_to"), "month")
    by_month = join_materialized_lookup(
        intervals, key_counts.drop("count"), ["entry"], "valid_from"
    ).where(col("month").between(utc_month("valid_from"), end_month))
    lookup = stored(by_month)
    joined = join_materialized_lookup(
        probes, lookup, ["entry", "month"], "capture", counts=key_counts
    )
    fetched_at = col("capture.fetched_at")
    is_unexpired = col("valid_to").isNull() | (fetched_at < col("valid_to"))
    return joined.where((col("valid_from") <= fetched_at) & is_unexpired)


def apply_url_lists(
    captures: DataFrame, changes: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Return every capture with ``blocked`` and the ``VERDICT_COLUMNS`` of its best matching entry.

    ``captures`` needs an id, ``url`` and ``fetched_at``. Other columns are preserved unless an
    output column replaces them. An entry also matches its subdomains and subpaths. Precedence among
    active entries is longest host, then longest path, then block over allow, then the list name
    that sorts last. Captures with no matching entry, no host or no timestamp are not blocked. Rows
    with null or duplicate ids are evaluated independently. Empty ``captures`` returns no rows, and
    empty ``changes`` blocks nothing.
    """
    intervals = stored(build_validity_intervals(changes))
    host_depth, path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()
    df = captures.drop("blocked", *VERDICT_COLUMNS)
    fetched_at = df["fetched_at"].cast("timestamp").alias("fetched_at")
    capture_key = struct(df[id_column], df["url"], fetched_at).alias("capture")
    probes = _generate_lookup_keys(
        df.select(capture_key), host_depth or 1, path_depth or 0
    )
    precedence = struct(
        "host_depth", "path_depth", col("action") == "block", *VERDICT_COLUMNS
    )
    matches = _join_active_entries(probes, intervals).groupBy("capture")
    verdicts = broadcast_if_small(stored(matches.agg(F.max(precedence).alias("by"))))
    return df.join(verdicts, capture_key == verdicts["capture"], "left").select(
        df["*"],
        verdicts["by"]["action"].eqNullSafe("block").alias("blocked"),
        *(verdicts["by"][name].alias(name) for name in VERDICT_COLUMNS),
    )
