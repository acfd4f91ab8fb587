"""Tests for the as-of join against a per-capture changelog replay. All hosts and lists are fake."""

import random
from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql.functions import col, timestamp_seconds, to_date, unix_date

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_clashing_columns, without_broadcasts
from wattlake.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals


def timed(spark, rows, schema: str, time_column: str):
    """Build a DataFrame, converting each row's last value from epoch days to a timestamp."""
    df = spark.createDataFrame(rows, f"{schema}, {time_column} long")
    df = df.withColumn(time_column, timestamp_seconds(col(time_column) * 86_400))
    return with_clashing_columns(df)


def make_changes_df(spark, rows):
    return timed(
        spark, rows, "list_name string, entry string, action string", "effective_at"
    )


def classify_test_captures(spark, captures, changes):
    captures_df = timed(spark, captures, "page_id long, url string", "fetched_at")
    return apply_url_lists(captures_df, make_changes_df(spark, changes))


def reference_verdict(url: str, day: int, changes):
    state, url_parts = {}, urlsplit(url)
    for name, entry, action, effective_day in sorted(
        changes, key=lambda c: (c[3], ACTIONS.index(c[2]))
    ):
        if effective_day <= day:
            state[name, entry] = action
    matches = [
        (host.count("."), entry.count("/"), action == "block", name, entry)
        for (name, entry), action in state.items()
        for host, slash, path in [entry.partition("/")]
        if action != "remove" and f".{url_parts.hostname}".endswith(f".{host}")
        if f"{url_parts.path}/".startswith(f"{slash}{path}/")
    ]
    return max(matches)[2:] if matches else (False, None, None)


def test_validity_interval_ends_at_next_change_to_same_entry(spark):
    history = [
        ("block", 1),
        ("allow", 2),
        ("remove", 400),
        ("remove", 900),
        ("block", 900),
    ]
    changes = [("ads", "A.example.", *change) for change in history]
    changes += [("ads", "a.example", "block", None), ("ads", "a.example", "ban", 5)]
    changes += [
        ("ads", None, "block", 5),
        (None, "http://a.example/x/", "allow", 3),
    ] * 2
    intervals_df = build_validity_intervals(make_changes_df(spark, changes))
    day_columns = [unix_date(to_date(name)) for name in ("valid_from", "valid_to")]
    assert_same_rows(
        intervals_df.select("list_name", "entry", "action", *day_columns),
        [
            ("ads", "a.example", "block", 1, 2),
            ("ads", "a.example", "allow", 2, 400),
            ("ads", "a.example", "block", 900, None),
            (None, "a.example/x", "allow", 3, None),
        ],
    )


def test_verdicts_match_reference_replay_for_random_histories(spark):
    choice = random.Random(1).choice
    hosts = ["a.test", "www.a.test", "wa.test", "b.test"]
    paths = ["", "/x", "/x/y", "/xy"]
    days = range(0, 400, 20)
    entries = [choice(hosts) + choice(paths) for _ in range(90)]
    changes = [
        (choice("pq"), entry, choice(ACTIONS), choice(days)) for entry in entries
    ]
    captures = [
        (n, f"https://{choice(hosts)}{choice(paths)}?x=/y", choice(days))
        for n in range(400)
    ]
    with without_broadcasts(spark):
        assert_same_rows(
            classify_test_captures(spark, captures, changes).select(
                "page_id", "blocked", "list_name", "entry"
            ),
            [(n, *reference_verdict(url, day, changes)) for n, url, day in captures],
        )


def test_handles_edge_case_urls_timestamps_and_ids(spark):
    changes = [
        ("ads", "bad.example", "block", 10),
        ("ads", "bad.example", "remove", 20),
    ]
    expected = {
        ("HTTP://me:x@WWW.Bad.Example.:8080", 10): True,
        ("bad.example/" + "deep/" * 100_000, 19): True,
        ("http://bad.example", 9): False,
        ("http://bad.example", 20): False,
        ("http://bad.example", None): False,
        ("http://bad.example@good.example/bad.example", 15): False,
        ("", 15): False,
        (None, 15): False,
    }
    classified_df = classify_test_captures(
        spark, [(None, *capture) for capture in expected] * 2, changes
    )
    assert Counter(collect_rows(classified_df, "url", "blocked", "capture")) == Counter(
        [(url, blocked, "mine") for (url, _), blocked in expected.items()] * 2
    )


def test_empty_tables(spark):
    assert classify_test_captures(spark, [], [("ads", "a.test", "block", 1)]).isEmpty()
    assert collect_rows(
        classify_test_captures(spark, [(1, "a.test", 1)], []), "blocked"
    ) == [(False,)]
