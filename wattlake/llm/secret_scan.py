"""Detect and redact credentials with a trigram inverted index, in pure Spark SQL.

Each rule's regex is compiled to a Boolean trigram query. Intersecting the posting lists yields
candidate documents, and the regex runs only on those, so extra rules add little cost. A rule with
no required trigram falls back to a full scan.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from wattlake.errors import ArgumentError
from wattlake.llm.bloom import join_sparse
from wattlake.llm.documents import ascii_lower, document_key, unique_column_name
from wattlake.llm.trigram_queries import (
    ANY_TEXT,
    TrigramQuery,
    can_match_empty,
    extract_required_trigrams,
)
from wattlake.session import stored

# Index texts in chunks of this many bytes to bound array sizes for long texts.
_PIECE_BYTES = 8_192


@dataclass(frozen=True)
class Rule:
    """A detection rule: a ``secret`` regex preceded by an optional ``context`` regex.

    Both must be valid in Java and Python. Leftmost non-overlapping matches are found first, then
    those with a secret shorter than ``min_length`` are dropped. Only the secret is redacted, not
    its context.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1

    def __post_init__(self):
        if can_match_empty(self.secret):
            raise ArgumentError(f"the rule {self.kind} would match the empty text")

    @property
    def pattern(self) -> str:
        """The full regex, with the secret in a capture group."""
        return f"(?:{self.context})({self.secret})"

    @property
    def query(self) -> TrigramQuery:
        """The trigram query a text must satisfy to be a candidate for this rule."""
        return extract_required_trigrams(self.pattern)


BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"[A-Za-z0-9+/=\r\n]{32,}", context=r"PRIVATE KEY-----\r?\n"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", context=r"(?<![\w-])"),
    Rule("url_password", r"[^\s:/@]+(?=@)", context=r"://[^\s:/@]+:", min_length=3),
)


def trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build one (``trigram``, ``document``) posting per ASCII trigram occurrence, lowercased.

    A full index can be persisted and reused with any rules. For a single scan, pass only the
    ``trigrams`` its rules need, which produces far fewer postings.
    """
    trigram = substring("piece", col("at"), lit(3)).cast("string")
    if trigrams is None:
        should_index = trigram.rlike(r"\A\p{ASCII}{3}\z")
    else:
        case_variants = (product(*({c, c.upper()} for c in term)) for term in trigrams)
        should_index = trigram.isin(
            sorted("".join(chars) for variants in case_variants for chars in variants)
        )
    chunk_starts = sequence(lit(1), F.length("bytes") - 2, lit(_PIECE_BYTES))
    return (
        documents.select(
            document_key(documents), col("text").cast("binary").alias("bytes")
        )
        .where(F.length("bytes") >= 3)
        .withColumn("start", explode(chunk_starts))
        .withColumn("piece", substring("bytes", col("start"), lit(_PIECE_BYTES + 2)))
        .withColumn("at", explode(sequence(lit(1), F.length("piece") - 2)))
        .where(should_index)
        .select(ascii_lower(trigram).alias("trigram"), "document")
    )


def _satisfies(term: TrigramQuery | str) -> Column:
    if isinstance(term, str):
        return array_contains("trigrams", term)
    return reduce(and_ if term.needs_all else or_, map(_satisfies, term.terms))


def find_candidates(postings: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """Return each ``document`` that satisfies a query, with the matching IDs in ``queries``."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    by_document = postings.where(col("trigram").isin(query_trigrams)).groupBy(
        "document"
    )
    matched_ids = array(
        [when(_satisfies(query), query_id) for query_id, query in queries.items()]
    )
    return (
        by_document.agg(collect_set("trigram").alias("trigrams"))
        .select(
            "document", array_compact(matched_ids.cast("array<int>")).alias("queries")
        )
        .where(size("queries") > 0)
    )


def _extract_matches(rule: Rule) -> Column:
    """Extract the preceding text (``gap``), full ``match`` and ``secret`` for each match."""
    pattern = lit(rule.pattern)
    secret_group = re.compile(rule.context).groups + 1
    return arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, secret_group).alias("secret"),
    )


def _verify_candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run the rules in each document's ``queries`` and return ``matches`` per ``rule``, or null."""
    matches_by_rule = [
        when(
            array_contains("queries", rule_id) & col("text").rlike(r.pattern),
            _extract_matches(r),
        )
        for rule_id, r in enumerate(rules)
    ]
    return texts.select(
        "document", posexplode(array(matches_by_rule)).alias("rule", "matches")
    )


def _compute_match_offsets(matches: DataFrame) -> DataFrame:
    """Convert each rule's gaps and matches to offsets, shuffling only their lengths."""
    parts = matches.select(
        "document", "rule", posexplode("matches").alias("number", "part")
    )
    lengths = parts.where("part.match IS NOT NULL").selectExpr(
        "document",
        "rule",
        "number",
        "length(part.gap) + length(part.match) AS step",
        "octet_length(part.gap) + octet_length(part.match) AS byte_step",
        "length(part.match) AS match_length",
        "length(part.secret) AS length",
        "octet_length(part.secret) AS byte_length",
    )
    window = Window.partitionBy("document", "rule").orderBy("number")
    end = F.sum("step").over(window)
    byte_end = F.sum("byte_step").over(window)
    return lengths.distinct().select(
        "document",
        "rule",
        (end - col("length")).alias("start"),
        end.alias("end"),
        (byte_end - col("byte_length")).alias("byte_start"),
        byte_end.alias("byte_end"),
        (end - col("match_length")).alias("match_start"),
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret: ``document``, ``rule`` (its index), ``kind``, ``start``, ``end``.

    Offsets are in code points and end-exclusive; ``byte_start`` and ``byte_end`` are in UTF-8
    bytes. ``match_start`` is the start of the full match, including the rule's context. ``index``
    may be a precomputed ``trigram_index`` of these documents.

    Null and empty texts have no matches, matches from duplicate rows are deduplicated, and extra
    columns are ignored. Long texts are not truncated, a null ID is treated as a regular ID, and
    empty input returns no rows.
    """
    queries = {
        rule_id: rule.query
        for rule_id, rule in enumerate(rules)
        if rule.query != ANY_TEXT
    }
    if index is None:
        index = trigram_index(
            documents, set().union(*(q.trigrams() for q in queries.values()))
        )
    texts = documents.select(document_key(documents), "text")
    candidates = stored(find_candidates(index, queries).toDF("suspect", "queries"))
    candidate_texts, _ = join_sparse(texts, texts["document"], candidates, "inner")
    matches = _verify_candidates(candidate_texts, rules)
    if unindexed_ids := [
        rule_id for rule_id in range(len(rules)) if rule_id not in queries
    ]:
        matches = matches.union(
            _verify_candidates(texts.withColumn("queries", lit(unindexed_ids)), rules)
        )
    spans = _compute_match_offsets(matches)
    min_length = lit([rule.min_length for rule in rules])[col("rule")]
    kind = lit([rule.kind for rule in rules])[col("rule")]
    return spans.where(col("end") - col("start") >= min_length).withColumn("kind", kind)


def _unredacted_ranges(spans: DataFrame) -> DataFrame:
    """Return each document's byte ranges to keep after merging overlapping or adjacent spans.

    ``stretches`` holds the range before each merged span; ``tail`` is the last span's end offset.
    """
    window = Window.partitionBy("document").orderBy("byte_start", "byte_end")
    previous_max_end = F.max("byte_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_merged_span = col("covered").isNull() | (col("covered") < col("byte_start"))
    gap = expr("named_struct('from', coalesce(covered, 0), 'to', byte_start)")
    return (
        spans.withColumn("covered", previous_max_end)
        .groupBy("document")
        .agg(
            sort_array(collect_list(when(starts_merged_span, gap))).alias("stretches"),
            F.max("byte_end").alias("tail"),
        )
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping or adjacent secrets share one placeholder. If ``length_column`` exists, it is
    updated with the new length of each redacted text.
    """
    key_col = unique_column_name(documents, "document")
    ranges_col = unique_column_name(documents, "cuts")
    unredacted = _unredacted_ranges(find_secrets(documents, rules))
    lookup = unredacted.select("document", struct("stretches", "tail")).toDF(
        key_col, ranges_col
    )
    ranges = col(ranges_col)
    text_bytes = col("text").cast("binary")

    def decode_range(source: Column, start: Column, end: Column) -> Column:
        return source.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    def redact(source: Column) -> Column:
        segments = transform(
            ranges["stretches"],
            lambda gap: decode_range(source, gap["from"], gap["to"]),
        )
        return concat_ws(
            placeholder,
            segments,
            decode_range(source, ranges["tail"], F.length(source)),
        )

    is_clean = ranges["tail"].isNull()
    # Bind the bytes to a lambda argument so the cast runs once per text, not once per secret.
    text = when(is_clean, col("text")).otherwise(
        transform(array(text_bytes), redact)[0]
    )
    joined, bypassed = join_sparse(
        documents, document_key(documents), stored(lookup), "left"
    )
    joined = joined.withColumn("text", text)
    if length_column in documents.columns:
        length = F.length("text").cast(documents.schema[length_column].dataType)
        length = when(is_clean, col(length_column)).otherwise(length)
        joined = joined.withColumn(length_column, length)
    return joined.drop(key_col, ranges_col).union(bypassed)
