"""Tests for repeated passage detection and removal, against brute-force references."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tests.recording import recorded_plans
from tickmark.llm.queries import repeated_passages
from tickmark.llm.repeat_groups import find_repeat_groups, shared_passages
from tickmark.llm.repeats import _distinct_fragments, remove_repeats
from tickmark.llm.suffix_array import Fragment, maximal_repeats
from tickmark.llm.tables import read_table


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    """Return each text's remaining bytes and its number of removed spans."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(d[pos : pos + length]) for pos in range(len(d) - length + 1)]
        for d in encoded
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded, windows):
        removed_mask = bytearray(len(data))
        for pos, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                removed_mask[pos : pos + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append((remaining, (b"\0" + removed_mask).count(b"\0\1")))
    return results


def assert_removal_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    actual = remove_repeats(documents(spark, rows), length, **options).collect()
    expected = brute_force_remove_repeats([text for _, text in rows], length)
    assert Counter(
        (row.doc_id, bytes(row.kept), len(row.removed)) for row in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


context_strategy = st.text("ab", min_size=2, max_size=6).map(str.encode)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(context_strategy, context_strategy), max_size=16))
def test_maximal_repeats_and_occurrences_match_brute_force(contexts):
    fragments = [Fragment(left + b"#" + right, len(left)) for left, right in contexts]
    occurrences = defaultdict(list)
    for index, (data, anchor_offset) in enumerate(fragments):
        for start in range(anchor_offset + 1):
            for stop in range(max(anchor_offset + 1, start + 7), len(data) + 1):
                occurrences[data[start:stop]].append((index, start))
    expected = {
        text: positions
        for text, positions in occurrences.items()
        if len(positions) > 1
        and all(
            len(occurrences[other]) < len(positions)
            for other in occurrences
            if text in other and text != other
        )
    }
    repeats = list(maximal_repeats(fragments, 7))
    assert len(repeats) == len(expected)
    assert {repeat.text: sorted(repeat.places) for repeat in repeats} == expected


def test_removes_400_byte_repeat_and_keeps_399_byte_repeat(spark):
    long = prose(1, 200)[:400]
    short = prose(2, 200)[:399]
    docs = documents(spark, [f"A{long}B", f"C{long}D", f"E{short}F", f"G{short}H"])
    rows = remove_repeats(docs).orderBy("doc_id").collect()
    assert [row.kept.decode() for row in rows] == [
        "AB",
        "CD",
        f"E{short}F",
        f"G{short}H",
    ]
    assert [row.removed for row in rows] == [[(1, 401)], [(1, 401)], [], []]


def test_handles_edge_case_rows(spark):
    passage, split_text = prose(3, 90), prose(4, 100)
    rows = [
        (1, None),
        (2, ""),
        (None, f"no id {passage}"),
        (None, prose(5, 100)),
        *[(3, prose(6, 100))] * 2,
        (3, prose(7, 100)),
        *[(4, "too short to repeat")] * 2,
        (5, "a" * 400),
        (6, "b" * 401),
        (6, f"<{'c' * 1_000_000}>"),
        (7, "é" + "xyz" * 400 + "è"),
        (8, split_text[:300]),
        (9, split_text[300:]),
        (10, split_text),
        (11, f"{prose(8, 150_000)} {passage} {prose(9, 30)}"),
        (12, "ä" + prose(10, 90) + "é"),
        (13, "Ĥ" + prose(10, 90) + "è"),
    ]
    assert_removal_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [1, 9, 40])
def test_splitting_oversized_buckets_preserves_results(stressed, length):
    rng = random.Random(length)
    base = prose(length, 25)
    edited = [
        base[:pos] + "#" + base[pos + 2 :]
        for pos in rng.choices(range(len(base)), k=30)
    ]
    noise = ["".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(30)]
    rows = list(
        enumerate(edited + noise + [f"{n}{base[: length - 1]}{n}" for n in range(10)])
    )
    assert_removal_matches_brute_force(stressed, rows, length, bucket_limit=2)


def collect_groups_by_text(
    spark, texts: list[str | None], length: int, **options
) -> dict[str, set]:
    groups = defaultdict(set)
    for row in find_repeat_groups(documents(spark, texts), length, **options).collect():
        groups[row.repeat_id, texts[row.doc_id][row.start : row.stop]].add(
            (row.doc_id, row.start)
        )
    by_text = {text: occurrences for (_, text), occurrences in groups.items()}
    assert len(by_text) == len({repeat_id for repeat_id, _ in groups}) == len(groups)
    return by_text


def test_nested_long_repeats_are_reported_in_full(spark):
    core = prose(1, 1_000)
    texts = [f"1{core}2", f"3<{core}>4", f"5<{core}>6", f"7{core}8 and 9{core}0", None]
    assert collect_groups_by_text(spark, texts, 400) == {
        core: {(0, 1), (1, 2), (2, 2), (3, 1), (3, len(core) + 8)},
        f"<{core}>": {(1, 1), (2, 1)},
    }
    assert collect_groups_by_text(spark, [], 400) == {}


def test_groups_are_maximal_and_cover_every_repeated_window(stressed):
    rng, length = random.Random(0), 9
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(25)]
    texts += ["ab" * 30, texts[0] + texts[1], texts[1]]
    starts = [
        (doc_id, pos)
        for doc_id, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]

    def find_occurrences(substring: str) -> set:
        return {
            (doc_id, pos)
            for doc_id, pos in starts
            if texts[doc_id].startswith(substring, pos)
        }

    groups = collect_groups_by_text(stressed, texts, length, bucket_limit=20)
    for text, actual in groups.items():
        extensions = [
            *(text + letter for letter in "ab"),
            *(letter + text for letter in "ab"),
        ]
        assert actual == find_occurrences(text) and max(
            len(find_occurrences(ext)) for ext in extensions
        ) < len(actual)
    for window in {texts[doc_id][pos : pos + length] for doc_id, pos in starts}:
        count = len(find_occurrences(window))
        assert count == 1 or any(
            window in text and len(groups[text]) == count for text in groups
        )


def brute_force_passages(texts: dict[int, str | None], window_size: int) -> set[tuple]:
    """Extend each word window shared by two or more documents while all its occurrences match."""
    matches = {
        doc_id: list(re.finditer(rb"\S+", (text or "").encode()))
        for doc_id, text in texts.items()
    }
    # The doc ID is a unique sentinel that stops extension at both ends (index -1 wraps to it).
    words = {
        doc_id: [*(match[0] for match in doc_matches), doc_id]
        for doc_id, doc_matches in matches.items()
    }
    windows = defaultdict(list)
    groups = defaultdict(list)
    for doc_id, doc_words in words.items():
        for pos in range(len(doc_words) - window_size):
            windows[hash(tuple(doc_words[pos : pos + window_size]))].append(
                (doc_id, pos)
            )
    for occurrences in windows.values():
        alignment = tuple(
            (doc_id, pos - occurrences[0][1]) for doc_id, pos in occurrences
        )
        start, stop = occurrences[0][1], occurrences[0][1] + window_size
        if occurrences[0][0] == occurrences[-1][0] or any(
            a <= start < b for a, b in groups[alignment]
        ):
            continue
        while (
            len({words[doc_id][start + shift - 1] for doc_id, shift in alignment}) == 1
        ):
            start -= 1
        while len({words[doc_id][stop + shift] for doc_id, shift in alignment}) == 1:
            stop += 1
        groups[alignment].append((start, stop))
    passages = set()
    for alignment, spans in groups.items():
        for a, b in spans:
            byte_spans = [
                (k, matches[k][a + d].start(), matches[k][b + d - 1].end())
                for k, d in alignment
            ]
            passages |= {
                (*span, b - a, len(alignment), min(byte_spans)) for span in byte_spans
            }
    return passages


def normalise_passages(passages: dict[int, list]) -> set[tuple]:
    """Flatten per-document passages, replacing each group ID with the group's first occurrence."""
    rows = sorted(
        (doc_id, *passage)
        for doc_id, doc_passages in passages.items()
        for passage in doc_passages
    )
    first_occurrences = {row[4]: row[:3] for row in reversed(rows)}
    assert len(set(rows)) == len(rows)
    return {(*row[:4], row[5], first_occurrences[row[4]]) for row in rows}


def test_shared_passages_handles_edge_cases_and_oversized_buckets(stressed):
    rng = random.Random(0)
    base = prose(0, 40).split()
    self_repeat = prose(1, 20)
    texts = [
        None,
        "",
        f"{self_repeat} and {self_repeat}",
        "  é\t" + "\n".join(base),
        "la " * 40,
        "la " * 15,
    ]
    texts += [
        " ".join([*base[:pos], "x", *base[pos + 1 :]])
        for pos in rng.sample(range(40), 25)
    ]
    texts += [" ".join(rng.choices(["a", "b"], [3, 1], k=40)) for _ in range(15)]
    texts += [prose(2, 12), texts[3]]
    docs = documents(stressed, [*enumerate(texts), (len(texts) - 2, texts[-2])])
    actual = shared_passages(with_clashing_columns(docs), 10, bucket_limit=8).collect()
    with_duplicate = brute_force_passages(dict(enumerate([*texts, texts[-2]])), 10)
    expected = {passage for passage in with_duplicate if passage[0] < len(texts)}
    assert (
        normalise_passages({row.key.doc_id: row.passages for row in actual}) == expected
    )


def test_handles_empty_input_and_clashing_columns(spark):
    assert shared_passages(documents(spark, [])).collect() == []
    assert remove_repeats(documents(spark, [])).collect() == []
    docs = with_clashing_columns(documents(spark, [prose(1, 100)] * 2), "kept")
    assert preserves_clashing_columns(remove_repeats(docs))


@pytest.mark.parametrize("operator", [remove_repeats, shared_passages])
def test_full_texts_are_shuffled_once(stressed, operator):
    docs = documents(stressed, [f"{prose(n, 20)} {prose(0, 300)}" for n in (1, 2)])
    with recorded_plans() as plans:
        assert len(operator(docs).collect()) == 2
    exchanges = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    text_exchanges = [
        node
        for node in exchanges
        if re.search("(data|row)#", node) and "anchor" not in node
    ]
    assert len(text_exchanges) == 1


def test_fragments_in_singleton_buckets_are_not_fetched(spark, monkeypatch):
    fetch_counts = []

    def spy_distinct_fragments(*args):
        fragments = _distinct_fragments(*args)
        fetch_counts.append(fragments.count())
        return fragments

    monkeypatch.setattr(
        "tickmark.llm.repeats._distinct_fragments", spy_distinct_fragments
    )
    assert_removal_matches_brute_force(spark, list(enumerate([prose(0, 300)] * 3)), 400)
    assert fetch_counts == [0]


def test_heavily_duplicated_row_disables_bucketing(stressed):
    rows = [*[(None, prose(0, 100))] * 9, (1, f"<{prose(0, 100)}>"), (1, None), (2, "")]
    with recorded_plans() as plans:
        assert_removal_matches_brute_force(stressed, rows, 400)
    assert "Bucketed: true" not in "".join(plans)


def test_redistributing_hot_anchors_preserves_results(stressed, monkeypatch):
    monkeypatch.setattr("tickmark.llm.repeats._PROBED_SHARE", 1.0)
    texts = {
        n: f"{prose(n, 5)} {prose(0, 80)} {prose(10 + n % 3, 20)}" for n in range(1, 7)
    }
    with recorded_plans() as plans:
        assert_removal_matches_brute_force(stressed, list(texts.items()), 400)
    assert "hashpartitioning(dealt" in "".join(plans)
    actual = shared_passages(documents(stressed, list(texts.items()))).collect()
    expected = brute_force_passages(texts, 50)
    assert (
        normalise_passages({row.key.doc_id: row.passages for row in actual}) == expected
    )


def test_passage_extends_at_one_end_after_the_other_is_resolved(spark):
    common = prose(0, 1_500)
    prefix = prose(1, 60)
    suffix = prose(2, 60)
    texts = [common, *(f"{n} {prefix} {common} {n}" for n in (1, 2))]
    texts += [f"{n} {common} {suffix} {n}" for n in (3, 4)]
    actual = shared_passages(documents(spark, texts)).collect()
    expected = brute_force_passages(dict(enumerate(texts)), 50)
    assert (
        normalise_passages({row.key.doc_id: row.passages for row in actual}) == expected
    )


def test_null_type_columns_are_passed_through(spark):
    docs = spark.range(2).selectExpr("NULL AS doc_id", "NULL AS text", "id AS `a.b, c`")
    assert sorted(row[2:] for row in remove_repeats(docs).collect()) == [
        (0, [], b""),
        (1, [], b""),
    ]


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = [
        (
            doc.doc_id,
            size,
            size - len(remaining),
            n_spans,
            sha256(remaining).hexdigest(),
        )
        for doc, (remaining, n_spans) in zip(
            docs, brute_force_remove_repeats([doc.text for doc in docs], 400)
        )
        for size in [len(doc.text.encode())]
    ]
    actual = sorted(repeated_passages(spark, sample_dir).collect())
    assert [row[:5] for row in actual] == sorted(expected)

    expected_passages = brute_force_passages({doc.doc_id: doc.text for doc in docs}, 50)
    assert (
        normalise_passages({row.doc_id: row.passages for row in actual})
        == expected_passages
    )
    for row in actual:
        doc_passages = [
            passage for passage in expected_passages if passage[0] == row.doc_id
        ]
        covered = {
            pos for _, start, stop, *_ in doc_passages for pos in range(start, stop)
        }
        assert row[5:8] == (
            bool(doc_passages),
            len(covered),
            len({passage[-1] for passage in doc_passages}),
        )
