"""Tests for the indexed secret scan against a brute-force regex scan. All credentials are fake."""

import hashlib
import random
import re

import pytest

from tests.comparing import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, without_broadcasts
from wattlake.errors import ArgumentError
from wattlake.llm import queries, secret_scan
from wattlake.llm.secret_scan import DEFAULT_RULES, Rule
from wattlake.llm.trigram_queries import ANY_TEXT, extract_required_trigrams

ACCESS = "AKIA" + "X" * 16
HEX = "0123456789abcdef" * 2
FAKE_SECRETS = {
    "private_key": "-----BEGIN PRIVATE KEY-----\n"
    + "Z" * 64
    + "\n-----END PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 12,
    "google_key": "AIza" + "x" * 35,
    "stripe_key": "sk_live_" + "x" * 16,
    "web_token": ".".join(["eyJ" + "x" * 9] * 3),
    "url_password": "ftp://nobody:madeup@host.example",
}
# Minimal reference version of the base rules: (pattern, secret capture group, minimum length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_base_spans(text, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def satisfies(term, text: str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        satisfies(subterm, text) for subterm in term.terms
    )


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", "aki kia"),
        ("api_?key", "api pi_ i_k _ke key pik ike"),
        (r"\bab[cd].*(?=no)xyz", "abc abd xyz"),
        ("(ab){2,}", "aba bab"),
        ("[0-9a-f]{24,}", ""),
        ("abc|x", ""),
        ("(abc)*", ""),
        ("a[^b]cé", ""),
    ],
)
def test_extracts_required_trigrams_from_pattern(pattern, trigrams):
    query = extract_required_trigrams(pattern)
    assert query.trigrams() == set(trigrams.split()) and (query == ANY_TEXT) == (
        not trigrams
    )


def test_trigram_queries_have_no_false_negatives_for_random_patterns():
    rng = random.Random(0)

    def generate_pattern(depth: int) -> str:
        if not depth:
            return rng.choice(
                ["a", "b", "aba", "bb", "[ab]", "[^a]", ".", "B", "(?!b)"]
            )
        template = rng.choice(
            ["{}{}", "{}{}", "({}|{})", "({})?{}", "({})+{}", "{}({}){{2}}"]
        )
        return template.format(generate_pattern(depth - 1), generate_pattern(depth - 1))

    texts = ["".join(rng.choices("abB", k=rng.randint(0, 12))) for _ in range(150)]
    for regex in (generate_pattern(rng.randint(1, 3)) for _ in range(600)):
        query = extract_required_trigrams(regex)
        assert all(satisfies(query, t) for t in texts if re.search(regex, t)), regex


def test_base_spans_match_reference_rules(spark):
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "=",
        " : ",
        '"',
        "abcde",
        "😀é",
        " ",
        "\n",
        "K",
    ]
    fragments += [ACCESS, ACCESS[:-1], HEX[:23], HEX[:24], "secret='", "toKen=abcdefg"]
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "token=token = abcdefgh", f'token = "{HEX}"']
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    texts += ["é" * 4_094 + " " * padding + ACCESS for padding in range(6)]
    texts.append(f"ü {ACCESS} " * 30_000)
    rows = [*enumerate(texts), (None, ACCESS), (None, ACCESS), (7, HEX)]
    with without_broadcasts(spark):
        findings_df = secret_scan.find_secrets(
            documents(spark, rows), secret_scan.BASE_RULES
        )
        expected = {
            (doc_id, *span)
            for doc_id, text in rows
            for span in reference_base_spans(text)
        }
        assert_same_rows(
            findings_df.select("document.doc_id", "kind", "start", "end"), expected
        )
    assert not re.search("Python|Arrow|Pandas", physical_plan(findings_df))


def test_prebuilt_index_supports_any_rules_and_determines_candidates(spark):
    docs_df = documents(
        spark, [*enumerate(FAKE_SECRETS.values()), (99, f"{ACCESS} {HEX}")]
    )
    index_df = secret_scan.trigram_index(docs_df).where("document.doc_id != 99")
    findings_df = secret_scan.find_secrets(docs_df, DEFAULT_RULES, index_df)
    assert_same_rows(
        findings_df.select("document.doc_id", "kind"),
        [*enumerate(FAKE_SECRETS), (99, "hex")],
    )
    unindexed_df = secret_scan.find_secrets(docs_df, [Rule("digits", "[0-9]{10}")])
    assert collect_rows(unindexed_df.orderBy("start"), "start") == [(21,), (37,)]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    expected = {
        f'😀 token = "{HEX}" é {ACCESS}': '😀 token = "*" é *',
        f"{HEX}{ACCESS}!": "*!",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = documents(spark, [(None, text) for text in expected] * 2)
    redacted_df = secret_scan.redact_secrets(docs_df, placeholder="*")
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df.select("text", "tail"), [(t, "mine") for t in expected.values()] * 2
    )


def test_rule_rejects_pattern_matching_empty_string():
    with pytest.raises(ArgumentError):
        Rule("nothing", "a*")


def test_secret_findings_counts_and_hashes_base_spans(spark, data_dir):
    expected = []
    for row in queries.read_text_table(spark, data_dir, "documents").collect():
        spans = reference_base_spans(row.text, whole_matches=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(queries.secret_findings(spark, data_dir).drop("spans"), expected)


def test_secret_findings_starts_assignment_span_at_keyword(spark, tmp_path):
    rows = [
        (1, f'😀 Token = "{HEX}" {FAKE_SECRETS["url_password"]}'),
        (2, "token=short"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:2:43,hex:11:43"
    expected = [(1, base_spans, f"{base_spans},url_password:58:64"), (2, "", "")]
    assert_same_rows(
        queries.secret_findings(spark, str(tmp_path)).select(
            "doc_id", "base_sha256", "spans"
        ),
        [
            (n, hashlib.sha256(hash_input.encode()).hexdigest(), spans)
            for n, hash_input, spans in expected
        ],
    )
