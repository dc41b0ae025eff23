"""Tests for blocklist intervals and as-of verdicts, against hand-computed cases and log replay."""

import random
from datetime import datetime, timedelta

from tests.llm.corpus import preserves_clashing_columns, with_clashing_columns
from tickmark.llm.url_filter import flag_blocked_captures, build_validity_intervals


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2025, 1, 1) + timedelta(offset)


def build_entries_df(spark, rows: list[tuple]):
    timestamp_fields = "effective_at timestamp_ntz, expires_at timestamp_ntz"
    dated_rows = [(*row[:3], day(row[3]), day(row[4])) for row in rows]
    return spark.createDataFrame(
        dated_rows,
        f"list_name string, pattern string, action string, {timestamp_fields}",
    )


def build_captures_df(spark, rows: list[tuple]):
    indexed_rows = [
        (i, url, day(fetch_day)) for i, (url, fetch_day, *_) in enumerate(rows)
    ]
    return spark.createDataFrame(
        indexed_rows, "n long, url string, fetched_at timestamp_ntz"
    )


def collect_blocked_flags(
    spark, captures: list[tuple], entries: list[tuple]
) -> list[bool]:
    flagged_df = flag_blocked_captures(
        build_captures_df(spark, captures), build_entries_df(spark, entries)
    )
    return [row.blocked for row in flagged_df.orderBy("n").collect()]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        *[("ads", "A.example.", "block", 1, None)] * 2,
        ("ads", "*.a.example/", "remove", 3, None),
        ("ads", "a.example", " Block", 5, 7),
        ("ads", "a.example", "allow", 9, None),
        ("ads", "a.example", "remove", 9, None),
        ("ads", "a.example", "ponder", 10, None),
        ("ads", "a.example", None, 10, None),
        ("ads", "a.example", "block", None, None),
        ("ads", None, "block", 1, None),
    ]
    rows = (
        build_validity_intervals(build_entries_df(spark, entries))
        .orderBy("valid_from")
        .collect()
    )
    assert {row[:3] for row in rows} == {("ads", "a.example", "")}
    expected = [
        ("block", day(1), day(3)),
        ("block", day(5), day(7)),
        ("allow", day(9), None),
    ]
    assert [row[3:] for row in rows] == expected


def test_verdicts_match_hand_computed_values(spark):
    entries = [
        ("ads", "bad.example", "block", 10, 20),
        ("ads", "good.bad.example", "allow", 15, None),
        (None, "site.example/ads", "block", 0, None),
        ("ads", "2.3", "block", 0, None),
        ("ads", "[::1]", "block", 0, None),
    ]
    captures = [
        ("http://bad.example/", 9, False),
        *[("http://bad.example/", 10, True)] * 2,
        ("http://bad.example/", 20, False),
        ("HTTPS://me:pw@WWW.Bad.Example.:8080?q", 19, True),
        ("http://notbad.example/?to=http://a@bad.example", 12, False),
        ("http://bad.example@other.example/", 12, False),
        ("http://good.bad.example/", 14, True),
        ("http://good.bad.example/", 15, False),
        ("http://site.example/ads#top", 1, True),
        ("http://m.site.example/ads" + "/deep" * 50_000, 1, True),
        ("http://" + "a." * 50_000 + "bad.example", 12, True),
        ("http://site.example/adsense", 1, False),
        ("http://10.1.2.3/", 1, False),
        ("http://[::1]:80/", 1, True),
        ("http://bad.example/", None, False),
        ("", 12, False),
        (None, 12, False),
    ]
    assert collect_blocked_flags(spark, captures, entries) == [
        blocked for _, _, blocked in captures
    ]


def test_hot_host_with_long_history_matches_log_replay(stressed):
    rng = random.Random(0)
    actions = ["remove", "allow", "block"]
    patterns = ["x.example", "x.example/p", "m.x.example", "m.x.example/p/q"]
    entries = [
        (rng.choice("ab"), rng.choice(patterns), rng.choice(actions), start, stop)
        for start in rng.choices(range(60), k=200)
        for stop in [rng.choice([None, start, start + 3])]
    ]
    captures = [(f"//{rng.choice(patterns)}/z", rng.randrange(65)) for _ in range(400)]

    def precedence(entry: tuple) -> tuple:
        _, _, action, start, stop = entry
        return start, actions.index(action), stop is None, stop

    def replay(url: str, fetch_day: int) -> bool:
        host, _, path = url[2:].partition("/")
        history = sorted(
            (entry for entry in entries if entry[3] <= fetch_day), key=precedence
        )
        matching_rules = [
            (len(domain), len(prefix), action)
            for _, pattern, action, _, stop in {
                entry[:2]: entry for entry in history
            }.values()
            for domain, _, prefix in [pattern.partition("/")]
            if action != "remove" and (stop is None or fetch_day < stop)
            if host.endswith(domain) and path.startswith(prefix)
        ]
        return bool(matching_rules) and max(matching_rules)[2] == "block"

    assert collect_blocked_flags(stressed, captures, entries) == [
        replay(*capture) for capture in captures
    ]


def test_handles_empty_tables_and_clashing_columns(spark):
    entries = [("ads", "bad.example", "block", 0, None)]
    assert collect_blocked_flags(spark, [], entries) == []
    assert collect_blocked_flags(spark, [("http://bad.example", 1)], []) == [False]
    captures_df = with_clashing_columns(
        build_captures_df(spark, [("http://bad.example", 1)]), "host", "action"
    )
    entries_df = with_clashing_columns(build_entries_df(spark, entries))
    assert preserves_clashing_columns(flag_blocked_captures(captures_df, entries_df))
