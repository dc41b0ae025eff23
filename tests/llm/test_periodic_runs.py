"""Tests for periodic run detection on synthetic texts, checked against a brute-force search."""

import hashlib
import random
import time
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tickmark.llm.periodic_runs import collapse_runs
from tickmark.llm.square_catchers import detect_runs
from tickmark.llm.summaries import summarize_runs


def reference_runs(
    words: list, min_length: int = 24, min_periods: int = 3
) -> list[tuple]:
    _, word_ids = np.unique(np.array(words, object), return_inverse=True)
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        matches = word_ids[period:] == word_ids[:-period]
        edges = np.flatnonzero(np.diff(matches, prepend=False, append=False)).tolist()
        for start, stop in zip(edges[::2], edges[1::2]):
            if stop + period - start >= max(min_length, min_periods * period):
                periods.setdefault((start, stop + period - start), period)
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def reference_summary(words: list[bytes]) -> tuple:
    runs = reference_runs(words)
    dropped = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    collapsed = b" ".join(word for i, word in enumerate(words) if i not in dropped)
    runs_csv = "".join(
        f"{start},{length},{period}\n" for start, period, length in runs
    ).encode()
    top_run = [None] * 4
    if runs:
        start, period, length = max(runs, key=lambda run: Fraction(run[2], run[1]))
        top_run = start, length, period, 1000 * length // period
    return (
        len(runs),
        *top_run,
        hashlib.sha256(runs_csv).hexdigest(),
        hashlib.sha256(collapsed).hexdigest(),
    )


def repeated(parts: st.SearchStrategy) -> st.SearchStrategy:
    return st.builds(
        lambda chunks, times: "".join(chunks) * times,
        st.lists(parts),
        st.integers(1, 5),
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.recursive(st.text("abc", max_size=9), repeated, max_leaves=8),
    st.sampled_from([1, 5, 23, 24, 50]),
    st.integers(3, 4),
)
def test_runs_match_brute_force_on_nested_repetitions(text, min_length, min_periods):
    actual = sorted(detect_runs(text, min_length, min_periods))
    assert actual == reference_runs(list(text), min_length, min_periods)


def test_detects_minimum_length_run_for_every_period_and_offset():
    for period in range(1, 70):
        length = max(24, 3 * period)
        run = [i % period for i in range(length)]
        for start in range(130):
            prefix = range(-start, 0)
            assert list(detect_runs([*prefix, *run], 24, 3)) == [
                (start, period, length)
            ]
            assert not list(detect_runs([*prefix, *run[:-1]], 24, 3))


def test_runs_match_brute_force_on_fibonacci_words_and_mutated_repetitions():
    shorter, longer = "a", "ab"
    while len(longer) < 4000:
        shorter, longer = longer, longer + shorter
    texts, rng = [list(longer)], random.Random(0)
    for _ in range(60):
        texts.append(rng.choices("ab", [9, 1], k=rng.randint(30, 200)) * 9)
        texts[-1][rng.randrange(len(texts[-1]))] = "c"
    assert all(
        sorted(detect_runs(words, 24, 3)) == reference_runs(words) for words in texts
    )


def test_yields_run_at_first_mismatch_without_reading_ahead():
    stream = iter("a" * 30 + "bcd")
    assert next(detect_runs(stream, 24, 3)) == (0, 1, 30)
    assert list(stream) == ["c", "d"]


def test_long_nested_runs_do_not_take_quadratic_time():
    size, start_time = 50_000, time.process_time()
    runs = sorted(detect_runs(("a" * size + "b") * 3, 24, 3))
    inner_runs = [(i * (size + 1), 1, size) for i in range(3)]
    assert runs == sorted([(0, size + 1, 3 * size + 3), *inner_runs])
    assert time.process_time() - start_time < 20


def test_collapse_keeps_one_period_of_each_run(spark):
    long_text = prose(0, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        (" \t\n", ""),
        *[("say\n" + "no  " * 24 + "more", "say no more")] * 2,
        ("no " * 23, ("no " * 23).strip()),
        ("No no\N{NO-BREAK SPACE}é " * 12, "No no\N{NO-BREAK SPACE}é"),
        (("ha " * 30 + "oh ") * 3, "ha oh"),
        (f"{long_text} " * 3 + "end", f"{long_text} end"),
    ]
    rows = collapse_runs(documents(spark, [text for text, _ in cases])).collect()
    assert [row.collapsed for row in rows] == [collapsed for _, collapsed in cases]
    assert [tuple(run) for run in rows[3].runs] == [(1, 1, 24)]


def test_summaries_break_ties_without_rounding(spark):
    def periodic_text(seed: int, period: int, length: int) -> str:
        return " ".join(f"{seed}.{i % period}" for i in range(length))

    tied = f"{periodic_text(0, 8, 32)} {periodic_text(1, 6, 24)}"
    tied_when_rounded = f"{periodic_text(0, 1501, 4504)} {periodic_text(1, 1500, 4501)}"
    texts = [None, "", tied, tied, tied_when_rounded]
    rows = summarize_runs(documents(spark, [(None, text) for text in texts])).collect()
    assert [row[1:] for row in rows] == [
        reference_summary((t or "").encode().split()) for t in texts
    ]
    assert [row.start for row in rows] == [None, None, 0, 0, 4504]


def test_empty_input_clashing_columns_and_invalid_settings(spark):
    assert summarize_runs(documents(spark, [])).collect() == []
    docs = with_clashing_columns(documents(spark, ["a " * 30]), "runs", "collapsed")
    assert preserves_clashing_columns(collapse_runs(docs))
    with pytest.raises(ValueError, match="three periods"):
        collapse_runs(docs, min_periods=2)
