"""Benchmark contamination detection using a prefix-filtered set join in pure Spark SQL.

A benchmark window is a set of word shingles with their offsets. Any document span containing the
required fraction of them must contain one of the rarest few, called the window's prefix. Only
prefixes are joined, so a very common phrase generates no candidates unless a window has nothing
rarer. The corpus is scanned once, keeping only the words around shingles that also occur in the
benchmark.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sha2,
    sort_array,
    split,
    translate,
    unhex,
    when,
    xxhash64,
)

from wattlake.errors import ArgumentError
from wattlake.llm.bloom import BloomFilter
from wattlake.llm.documents import document_key, text_or_empty, exclude_documents
from wattlake.operators.skew import join_materialized_lookup
from wattlake.operators.stages import evaluated_once
from wattlake.session import staged, stored

# All non-alphanumeric ASCII characters. Any other character is part of a word.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def _with_words(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``words`` array, lowercasing ASCII letters."""
    spaces = " " * len(SEPARATORS)
    normalized = translate(
        text_or_empty(),
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + spaces,
    )
    return evaluated_once(df, words=array_remove(split(normalized, " "), "")).drop(
        "text"
    )


def _shingle_hash(words_col: str, start: Column, size: Column, max_size: int) -> Column:
    """Hash ``size`` words from ``start``. Collisions are safe, as verification compares words."""
    return xxhash64(
        *(when(size > i, get(words_col, start + i)) for i in range(max_size))
    )


def _explode_positions(last_position: Column) -> Column:
    """Generate one row per position from 0 to ``last_position`` inclusive, always including 0."""
    return explode(sequence(lit(0), greatest(last_position, lit(0))))


def _item_windows(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    items = _with_words(benchmark.select("item_id", "text")).where(F.size("words") > 0)
    length = least(F.size("words"), lit(window_words).cast("int"))
    starts = items.withColumn("start", _explode_positions(F.size("words") - length))
    windows = starts.select(
        "item_id", F.slice("words", col("start") + 1, length).alias("window")
    )
    return windows.withColumn("window_id", unhex(sha2(array_join("window", " "), 256)))


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    unique_windows = windows.select("window_id", "window").distinct()
    with_size = unique_windows.withColumn(
        "size", least(F.size("window"), lit(shingle_words))
    )
    exploded = with_size.withColumn(
        "offset", _explode_positions(F.size("window") - col("size"))
    )
    shingle = _shingle_hash("window", col("offset"), col("size"), shingle_words)
    return exploded.withColumn("shingle", shingle)


def _build_postings(documents: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return each possible occurrence of a benchmark shingle, with its surrounding words.

    Every input row also produces one row marked ``is_first``, which carries its word count. That
    row's shingle and context are null unless it is also a possible occurrence.
    """
    stats = shingles.agg(
        count("*"), collect_set("size"), F.max(F.size("window"))
    ).first()
    # The filter is probed for every word in the corpus, so false positives must be very rare.
    bloom_filter = BloomFilter(shingles, col("shingle"), stats[0], bits_per_key=256)
    sizes = sorted(stats[1]) or [1]
    context_radius = (stats[2] or 1) - 1

    position, size = col("position"), col("size")
    context_start = greatest(position - context_radius, lit(0))
    is_first = (position == 0) & (size == sizes[0])
    doc_shingles = (
        _with_words(documents.select(document_key(documents), "text"))
        .withColumn("size", explode(lit(sizes)))
        .withColumn("position", _explode_positions(F.size("words") - size))
        .withColumn("shingle", _shingle_hash("words", position, size, sizes[-1]))
    )
    might_match = col("maybe")
    context = F.slice("words", context_start + 1, 2 * context_radius + 1)
    flagged = bloom_filter.flag(doc_shingles, col("shingle"), "maybe")
    return flagged.where(is_first | might_match).select(
        "document",
        when(might_match, col("shingle")).alias("shingle"),
        "position",
        is_first.alias("is_first"),
        F.size("words").cast("bigint").alias("n_words"),
        context_start.alias("context_start"),
        when(might_match, context).alias("context"),
    )


def _prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles, one more than a match is allowed to miss.

    Shingles absent from the corpus count towards the prefix but are left out of the join.
    """
    num_shingles = F.size("window") - col("size") + 1
    rarest_first = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        join_materialized_lookup(
            shingles, frequencies, ["shingle"], "window_id", "left"
        )
        .withColumn(
            "needed", ceil(num_shingles * lit(containment).cast("decimal(7, 6)"))
        )
        .withColumn("rank", row_number().over(rarest_first))
        .where(
            (col("rank") <= num_shingles - col("needed") + 1) & col("count").isNotNull()
        )
        .select("shingle", "window_id", "window", "offset", "size", "needed")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates that lie within the document and meet the containment threshold."""
    length = F.size("window")
    start = col("position") - col("offset")
    size = col("size")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    span = F.slice("context", start - col("context_start") + 1, length)
    matching_positions = F.filter(
        sequence(lit(1), length - size + 1),
        lambda i: F.slice(span, i, size) == F.slice("window", i, size),
    )
    is_contained = (span == col("window")) | (
        F.size(matching_positions) >= col("needed")
    )
    return candidates.where(when(in_bounds, is_contained)).select(
        "document", "window_id", start.alias("start"), length.alias("length")
    )


class Overlaps(NamedTuple):
    """The result of ``find_overlaps``.

    ``matches`` has the ``document``, ``window_id``, ``start`` and ``length`` (in words) of every
    occurrence, with one row per matching prefix shingle. ``windows`` maps windows to their
    ``item_id``, and ``lengths`` has ``n_words`` for every input row.
    """

    matches: DataFrame
    windows: DataFrame
    lengths: DataFrame


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> Overlaps:
    """Find all document spans that match a window of a benchmark item.

    A window is ``window_words`` consecutive words, or the whole item if it is shorter or
    ``window_words`` is None. A span of the same length matches if at least a ``containment``
    fraction of the window's shingles occur at the same offsets; 1 requires identical words.

    Null and empty texts have no words and therefore no windows. Columns other than the ids and
    ``text`` are ignored. Texts are never truncated, and rows with null or duplicate ids are
    distinguished by their text. If either input is empty, there are no matches.
    """
    if not 0 < containment <= 1:
        raise ArgumentError("containment must be above 0 and at most 1")
    windows = stored(_item_windows(benchmark, window_words))
    shingles = stored(_window_shingles(windows, shingle_words))
    scanned = staged(_build_postings(documents, shingles))
    postings = scanned.where("shingle IS NOT NULL")
    frequencies = stored(postings.groupBy("shingle").count())
    prefixes = stored(_prefix_shingles(shingles, frequencies, containment))
    prefix_filter = BloomFilter(prefixes, col("shingle"), prefixes.count())
    probes = prefix_filter.where(
        postings, col("shingle"), lambda might_match: might_match
    )
    candidates = join_materialized_lookup(
        probes, prefixes, ["shingle"], "document", counts=frequencies
    )
    return Overlaps(
        stored(_verify_candidates(candidates)),
        windows.select("window_id", "item_id"),
        scanned.where("is_first").select("document", "n_words"),
    )


def contamination_report(overlaps: Overlaps) -> DataFrame:
    """Return ``document``, ``n_words``, ``n_hit`` and ``items`` for each input row.

    ``n_hit`` counts the words covered by matches. ``items`` lists the distinct matched item ids,
    sorted as strings. Items with a null id count towards ``n_hit`` but are not listed. Duplicate
    rows each get the same result.
    """
    word_index = explode(sequence("start", col("start") + col("length") - 1)).alias(
        "word"
    )
    matched_words = overlaps.matches.select("document", word_index)
    hit_counts = matched_words.groupBy("document").agg(
        count_distinct("word").alias("n_hit")
    )
    item_matches = join_materialized_lookup(
        overlaps.matches, overlaps.windows, ["window_id"], "document"
    )
    item_ids = sort_array(collect_set(col("item_id").cast("string"))).alias("items")
    return (
        overlaps.lengths.join(hit_counts, "document", "left")
        .join(item_matches.groupBy("document").agg(item_ids), "document", "left")
        .withColumn("n_hit", coalesce("n_hit", lit(0)))
        .withColumn("items", coalesce("items", array()))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop the documents matched by ``find_overlaps``, preserving all columns."""
    matches = find_overlaps(documents, benchmark, **kwargs).matches
    return exclude_documents(documents, matches.select("document").distinct())
